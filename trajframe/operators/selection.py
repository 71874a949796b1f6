"""Selections: which atom records a per-frame query starts from.

A :class:`Selection` is a frozen description (run, frame range and skips, spatial
region, atom types, atom ids) that turns into one Spark ``Column`` predicate, so a
selection is a single ``where`` that Catalyst can push into the Parquet scan.

Spatial rules
-------------
``corners`` drops an atom only when all three coordinates are strictly below the
lower corner, or all three strictly above the upper corner.  It is not a box test:
with lower (0,0,0) and upper (1,1,1) the point (99, 0.5, 0.5) is kept.

``box`` keeps an atom when lower <= coordinate <= upper on every bounded side.

A null bound, or a null field of a bound, is unbounded.  Every comparison with NaN
is false, so NaN never drops an atom under ``corners`` and never passes a bounded
side under ``box``.  Infinities compare as numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajframe.functions import nan_safe_gt, nan_safe_le, nan_safe_lt

REGIONS = ("corners", "box")

Bound = tuple[float | None, float | None, float | None]


def _clean_set(values: Iterable | None) -> tuple | None:
    """A sorted tuple of the distinct non-null values, or None for None."""
    if values is None:
        return None
    return tuple(sorted({v for v in values if v is not None}))


def _bound_cols(bound: Bound | None) -> tuple[Column, Column, Column] | None:
    if bound is None:
        return None
    x, y, z = (F.lit(v).cast("double") for v in bound)
    return x, y, z


def corners_keep(lower: Bound | None, upper: Bound | None) -> Column:
    """Predicate of the ``corners`` rule for literal bounds."""
    return corners_keep_cols(_bound_cols(lower), _bound_cols(upper))


def corners_keep_cols(lower: tuple[Column, Column, Column] | None, upper: tuple[Column, Column, Column] | None) -> Column:
    """``corners`` with bounds given as columns; a null column is an open side."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    keep = F.lit(True)
    if lower is not None:
        lx, ly, lz = lower
        below = nan_safe_lt(x, lx) & nan_safe_lt(y, ly) & nan_safe_lt(z, lz)
        keep = keep & ~F.coalesce(below, F.lit(False))
    if upper is not None:
        ux, uy, uz = upper
        above = nan_safe_gt(x, ux) & nan_safe_gt(y, uy) & nan_safe_gt(z, uz)
        keep = keep & ~F.coalesce(above, F.lit(False))
    return keep


def box_keep(lower: Bound | None, upper: Bound | None) -> Column:
    """Predicate of the ``box`` rule for literal bounds.

    Plain comparisons on the bounded sides come first: they reach the Parquet scan
    as pushed filters, so row groups outside the box are skipped.  They keep a
    superset of the box (Spark orders NaN above every number), and the NaN-guarded
    test after them decides.
    """
    plain = F.lit(True)
    for i, axis in enumerate(("x", "y", "z")):
        if lower is not None and lower[i] is not None:
            plain = plain & (F.col(axis) >= F.lit(float(lower[i])))
        if upper is not None and upper[i] is not None:
            plain = plain & (F.col(axis) <= F.lit(float(upper[i])))
    return plain & box_keep_cols(_bound_cols(lower), _bound_cols(upper))


def box_keep_cols(lower: tuple[Column, Column, Column] | None, upper: tuple[Column, Column, Column] | None) -> Column:
    """``box`` with bounds given as columns; a null column leaves that side open."""
    keep = F.lit(True)
    for axis, i in (("x", 0), ("y", 1), ("z", 2)):
        c = F.col(axis)
        if lower is not None:
            lo = lower[i]
            keep = keep & F.when(lo.isNull(), F.lit(True)).otherwise(F.coalesce(nan_safe_le(lo, c), F.lit(False)))
        if upper is not None:
            hi = upper[i]
            keep = keep & F.when(hi.isNull(), F.lit(True)).otherwise(F.coalesce(nan_safe_le(c, hi), F.lit(False)))
    return keep


def frames_keep(first: int | None, last: int | None, skip: Sequence[int | None] | None) -> Column:
    """first <= frame_no <= last (a None side is open), frame_no not in the skip set."""
    f = F.col("frame_no")
    keep = F.lit(True)
    if first is not None:
        keep = keep & (f >= F.lit(int(first)))
    if last is not None:
        keep = keep & (f <= F.lit(int(last)))
    skips = _clean_set(skip) or ()
    if skips:
        keep = keep & ~f.isin(list(skips))
    return keep


@dataclass(frozen=True)
class Selection:
    """The full selection every per-frame query starts from.

    All fields are optional.  ``skip``, ``atom_types`` and ``atom_ids`` are sets:
    repeats and nulls are ignored.  ``atom_types``/``atom_ids`` of None mean all, an
    empty list keeps nothing.  ``region`` must be ``corners`` or ``box`` whenever a
    bound is given.
    """

    run_id: int | None = None
    first: int | None = None
    last: int | None = None
    skip: tuple | None = None
    lower: Bound | None = None
    upper: Bound | None = None
    region: str | None = None
    atom_types: tuple | None = None
    atom_ids: tuple | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "skip", _clean_set(self.skip) or ())
        object.__setattr__(self, "atom_types", _clean_set(self.atom_types))
        object.__setattr__(self, "atom_ids", _clean_set(self.atom_ids))
        for name in ("lower", "upper"):
            b = getattr(self, name)
            if b is not None:
                object.__setattr__(self, name, tuple(None if v is None else float(v) for v in b))
        if self.region is not None and self.region not in REGIONS:
            raise ValueError(f"unknown region {self.region!r}; use 'corners' or 'box'")
        if self.has_bounds and self.region is None:
            raise ValueError("a bound is given, so region must be 'corners' or 'box'")

    @property
    def has_bounds(self) -> bool:
        return self.lower is not None or self.upper is not None

    def region_keep(self) -> Column:
        if not self.has_bounds:
            return F.lit(True)
        if self.region == "corners":
            return corners_keep(self.lower, self.upper)
        return box_keep(self.lower, self.upper)

    def predicate(self, use_id_list: bool = True) -> Column:
        """The whole selection as one predicate over the atom columns."""
        keep = frames_keep(self.first, self.last, self.skip)
        if self.run_id is not None:
            keep = keep & (F.col("run_id") == F.lit(int(self.run_id)))
        keep = keep & self.region_keep()
        if self.atom_types is not None:
            keep = keep & (F.col("atom_type").isin(list(self.atom_types)) if self.atom_types else F.lit(False))
        if use_id_list and self.atom_ids is not None:
            keep = keep & (F.col("atom_id").isin(list(self.atom_ids)) if self.atom_ids else F.lit(False))
        return keep


def select_atoms(atoms: DataFrame, selection: Selection) -> DataFrame:
    """Rows passing every condition of ``selection``, unchanged, repeats included.

    Atom id lists become a semi join against a one-column DataFrame; adaptive
    execution broadcasts that side only once its size is measured.
    """
    ids = selection.atom_ids
    if ids is not None:
        kept = atoms.where(selection.predicate(use_id_list=False))
        return select_atom_ids(kept, ids)
    return atoms.where(selection.predicate())


def select_frames(atoms: DataFrame, run_id: int | None = None, first: int | None = None,
                  last: int | None = None, skip: Sequence[int | None] | None = None) -> DataFrame:
    """Rows of a run (all runs for None) with first <= frame_no <= last, minus skipped frames."""
    keep = frames_keep(first, last, skip)
    if run_id is not None:
        keep = keep & (F.col("run_id") == F.lit(int(run_id)))
    return atoms.where(keep)


def exclude_corners(atoms: DataFrame, lower: Bound | None, upper: Bound | None) -> DataFrame:
    """Drop atoms beyond the lower corner on all three axes or beyond the upper one."""
    return atoms.where(corners_keep(lower, upper))


def select_box(atoms: DataFrame, lower: Bound | None, upper: Bound | None) -> DataFrame:
    """Keep atoms inside the axis-aligned box, faces included."""
    return atoms.where(box_keep(lower, upper))


def select_atom_types(atoms: DataFrame, types: Iterable[int | None]) -> DataFrame:
    """Rows whose type code is in ``types``; an empty list keeps nothing."""
    wanted = _clean_set(types) or ()
    if not wanted:
        return atoms.where(F.lit(False))
    return atoms.where(F.col("atom_type").isin(list(wanted)))


def select_atom_ids(atoms: DataFrame, ids: Iterable[int | None] | DataFrame, run_id: int | None = None) -> DataFrame:
    """Rows whose atom number is in ``ids`` (a list of any length, or a DataFrame of ``atom_id``).

    The ids are matched with a left semi join, so repeated ids never duplicate rows.
    """
    if run_id is not None:
        atoms = atoms.where(F.col("run_id") == F.lit(int(run_id)))
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col("atom_id").cast("bigint").alias("atom_id")).where(F.col("atom_id").isNotNull()).distinct()
        return atoms.join(wanted, "atom_id", "left_semi").select(*atoms.columns)
    values = _clean_set(ids) or ()
    if not values:
        return atoms.where(F.lit(False))
    spark = atoms.sparkSession
    wanted = spark.createDataFrame([(int(v),) for v in values], "atom_id bigint")
    return atoms.join(wanted, "atom_id", "left_semi").select(*atoms.columns)


def frame_positions(atoms: DataFrame, run_id: int, frame_no: int | None = None) -> DataFrame:
    """Positions of a run's atoms (one frame when given) as input for pair work; copies stay."""
    keep = F.col("run_id") == F.lit(int(run_id))
    if frame_no is not None:
        keep = keep & (F.col("frame_no") == F.lit(int(frame_no)))
    return atoms.where(keep).select("run_id", "frame_no", "x", "y", "z")
