"""Run one job from the command line and write its result as Parquet.

    python -m trajframe <job> <tables folder> <output folder> [--master local[*]]
    python -m trajframe --list

<job> is a job name of :mod:`trajframe.jobs` without the ``_job`` suffix, for
example ``frame_summary`` or ``sdh_fixed_width``.  On a cluster, leave out
``--master`` and submit with ``spark-submit -m trajframe`` or your scheduler's
equivalent; the session then comes from the cluster's configuration.
"""

from __future__ import annotations

import argparse
import sys

from trajframe import jobs


def job_names() -> list[str]:
    return sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job") and callable(getattr(jobs, name)))


def run(job: str, base_dir: str, out_dir: str, master: str | None = None) -> int:
    """Run ``job`` over the tables of ``base_dir`` and write its rows to ``out_dir``; returns the row count."""
    from pyspark.sql import SparkSession

    from trajframe.session import build_session, release

    fn = getattr(jobs, f"{job}_job", None)
    if fn is None:
        raise SystemExit(f"unknown job {job!r}; known jobs: {', '.join(job_names())}")
    spark = build_session(master=master) if master else SparkSession.builder.getOrCreate()
    result = fn(spark, base_dir)
    result.write.mode("errorifexists").parquet(out_dir)
    release(spark)
    return spark.read.parquet(out_dir).count()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trajframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.base_dir and args.out_dir):
        parser.error("job, tables folder and output folder are required")
    n = run(args.job, args.base_dir, args.out_dir, args.master)
    print(f"{args.job}: {n} rows written to {args.out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
