"""Geometry helpers on flat x, y, z columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance(ax: Column, ay: Column, az: Column, bx: Column, by: Column, bz: Column) -> Column:
    """Euclidean distance, summed in the order dx*dx + dy*dy + dz*dz, with no periodic wrap."""
    dx = ax - bx
    dy = ay - by
    dz = az - bz
    return F.sqrt(dx * dx + dy * dy + dz * dz)
