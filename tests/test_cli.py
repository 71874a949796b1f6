"""The command-line runner writes a job's rows as Parquet."""

from __future__ import annotations

from trajframe.__main__ import job_names, run


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "frame_summary" in names and "sdh_fixed_width" in names and "run_request_batch" in names


def test_run_writes_rows(spark, small_dir, scratch):
    out = f"{scratch}/cli-frame-summary"
    n = run("frame_summary", small_dir, out)
    assert n == spark.read.parquet(out).count() > 0
