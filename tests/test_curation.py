"""Curation of trajectories and sizes of staged files."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from trajframe import jobs
from trajframe.sources.tables import ATOM_COLUMNS


def plain(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v + 0.0 if isinstance(v, float) else v for v in row)


def curated_in_plain_python(atoms, parsed, chunks):
    seq = {c.chunk_id: c.seq for c in chunks.collect()}
    sources = defaultdict(set)
    for r in atoms.select(*ATOM_COLUMNS).collect():
        sources[r[0], r[1], (False, 0, 0)].add(plain(r))
    for chunk, *r in parsed.select("chunk_id", *ATOM_COLUMNS).collect():
        sources[r[0], r[1], (True, seq[chunk], chunk)].add(plain(r))
    best = {}
    for (run, frame, source), rows in sources.items():
        best[run, frame] = max(best.get((run, frame), (0,)), (len(rows), source, rows), key=lambda b: b[:2])
    sizes = defaultdict(Counter)
    for (run, _), (n, *_) in best.items():
        sizes[run][n] += 1
    kept, dropped = [], {}
    for (run, frame), (n, _, rows) in best.items():
        if len({r[2] for r in rows}) < n:
            dropped[run, frame] = "repeated_atom"
        elif any(v == "NaN" or math.isinf(v) for r in rows for v in r[4:7]):
            dropped[run, frame] = "nonfinite"
        elif n != max(sizes[run], key=lambda size: (sizes[run][size], size)):
            dropped[run, frame] = "wrong_size"
        else:
            kept += rows
    return sorted(kept), dropped


def test_curation_job_leaves_equal_frames(spark, small_dir):
    sizes = jobs.curate_trajectories_job(spark, small_dir).groupBy("run_id", "frame_no").count()
    assert sizes.groupBy("run_id").agg({"count": "min"}).join(sizes, "run_id").where("`min(count)` <> count").isEmpty()
