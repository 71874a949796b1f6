"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write intermediate or output tables put them below the folder the
cluster names in ``spark.checkpoint.dir``.  When a session has none (a laptop or a
test run), a folder below the SQL warehouse is used and recorded as the
checkpoint folder, so that ``DataFrame.checkpoint()`` and our written tables share
one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
HASH_JOIN_PARTITION = "64m"
"""Joins hash one side instead of sorting both only where each of its measured partitions is smaller than this."""

_written: list[str] = []
"""Tables that materialize() has written in this process and that no block of temporary_tables() deletes."""
_block: ContextVar[list[str]] = ContextVar("tables", default=_written)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "trajframe",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed join partitions (a hot frame or run) and turns joins into broadcast
    joins only after measuring the smaller side at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", HASH_JOIN_PARTITION)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs; the checkpoint folder when set."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"{CHECKPOINT_KEY} must name a folder that all machines share")
        # core settings cannot change at run time; the context's checkpoint folder can
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/trajframe-work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in a fresh folder below the work root and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()`` but stores columnar files,
    which are smaller and faster to write and scan than checkpointed rows; the
    folder lies in the shared checkpoint location, so it survives executor loss.
    Call :func:`release` once the final result is written.
    """
    path = new_work_dir(df.sparkSession, name)
    _block.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside the block when it ends."""
    tables: list[str] = []
    before = _block.set(tables)
    try:
        yield
    finally:
        _block.reset(before)
        _delete(spark, tables)


def release(spark: SparkSession) -> int:
    """Delete the tables that :func:`materialize` wrote in this process; frames built on them end with them."""
    return _delete(spark, _written)


def _delete(spark: SparkSession, tables: list[str]) -> int:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    n = len(tables)
    while tables:
        path = jvm.org.apache.hadoop.fs.Path(tables.pop())
        path.getFileSystem(conf).delete(path, True)
    return n
