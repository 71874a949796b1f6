"""Test helpers: a small golden trajectory and result comparison against DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from trajframe.sources.tables import ATOM_SCHEMA

# A made-up four-frame trajectory for golden values.  Frame 1 is ordinary, frame 2
# has distances on bin edges, frame 3 one atom at a negative x, frame 4 is absent
# and frame 5 has no mass.
GOLDEN_ROWS = [
    (1, 1, 1, 1, 0.0, 0.0, 0.0, -1.0, 1.0),
    (1, 1, 2, 2, 3.0, 0.0, 0.0, 0.5, 2.0),
    (1, 1, 3, 1, 3.0, 4.0, 0.0, -0.5, 1.0),
    (1, 1, 4, 3, 3.0, 4.0, 12.0, 1.0, 4.0),
    (1, 2, 1, 1, 1.0, 1.0, 1.0, -1.0, 1.0),
    (1, 2, 2, 2, 2.0, 1.0, 1.0, 0.5, 2.0),
    (1, 2, 3, 1, 3.0, 1.0, 1.0, -0.5, 1.0),
    (1, 2, 4, 3, 4.0, 1.0, 1.0, 1.0, 4.0),
    (1, 3, 1, 1, -4.0, 1.0, 9.0, -1.0, 1.0),
    (1, 5, 5, 4, 0.0, 0.0, 0.0, 1.0, 0.0),
    (1, 5, 6, 4, 1.0, 2.0, 3.0, -1.0, 0.0),
]

# Made-up odd rows: an exact copy, a NaN and an infinite coordinate, a lone atom run.
ODD_ROWS = GOLDEN_ROWS + [
    (1, 1, 4, 3, 3.0, 4.0, 12.0, 1.0, 4.0),
    (2, 1, 1, 8, float("nan"), 1.0, 1.0, 0.0, 16.0),
    (2, 1, 2, 8, 1.0, 2.0, 3.0, 0.0, 16.0),
    (2, 1, 3, 1, float("inf"), 2.0, 3.0, 0.0, 1.0),
    (3, 7, 1, 6, 2.0, 2.0, 2.0, 0.1, 12.0),
]


def golden_atoms(spark, rows=None):
    return spark.createDataFrame(rows or GOLDEN_ROWS, ATOM_SCHEMA)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None or (isinstance(a, float) and pd.isna(a)) or (isinstance(b, float) and pd.isna(b)):
        return (a is None or (isinstance(a, float) and pd.isna(a))) and (b is None or (isinstance(b, float) and pd.isna(b)))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(sql: str, tables: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    con.close()
    return cols, out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (2, f"{v!r}") if not isinstance(v, (int, float)) else (1, f"{float(v):+.6e}") for v in row)


def assert_same_rows(spark_df, sql: str, base_dir: str, tables: list[str], rel: float = 1e-9) -> int:
    """Spark result equals the DuckDB result as a multiset, numbers within ``rel``."""
    got_cols = spark_df.columns
    got = rows_of(spark_df)
    cols, want = duck_rows(sql, {t: f"{base_dir}/{t}.parquet" for t in tables})
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    assert len(got) == len(want), (len(got), len(want))
    got_s = sorted(got, key=_sort_key)
    want_s = sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, str) and a == "NaN" or isinstance(b, str) and b == "NaN":
                assert a == b, (g, w)
            elif isinstance(a, list) or isinstance(b, list):
                assert a == b, (g, w)
            else:
                assert _close(a, b, rel=rel), (g, w)
    return len(got)
