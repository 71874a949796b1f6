"""Reading the trajectory tables.

The atom table has one row per atom per frame.  Rows are never assumed unique:
restarted runs repeat frames, and every copy counts as a separate atom unless an
operator says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FRAME_KEY = ["run_id", "frame_no"]

ATOM_COLUMNS = ["run_id", "frame_no", "atom_id", "atom_type", "x", "y", "z", "charge", "mass"]

ATOM_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("frame_no", T.IntegerType()),
        T.StructField("atom_id", T.LongType()),
        T.StructField("atom_type", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("charge", T.DoubleType()),
        T.StructField("mass", T.DoubleType()),
    ]
)

# Parsed text rows carry the file and line they came from in front of the atom columns.
PARSED_COLUMNS = ["chunk_id", "line_no"] + ATOM_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_atoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged atom table ``frame_atoms`` with its nine columns in order."""
    return read_table(spark, base_dir, "frame_atoms").select(*ATOM_COLUMNS)
