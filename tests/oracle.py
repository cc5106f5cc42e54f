"""Run reference SQL with DuckDB and compare its rows with a Spark DataFrame."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["wire_docs", "class_pairs", "file_listing", "model_lines", "vector_lines"]


def duck_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _is_float(v) -> bool:
    return isinstance(v, float)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-6) -> None:
    """Rows of ``spark_df`` equal ``expected`` as a multiset, floats within tolerance."""
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {cols} vs {list(expected.columns)}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs SQL {len(exp)}"

    def key(row):
        return tuple(
            (0, "") if v is None else (1, "") if _is_float(v) else (2, str(v)) for v in row
        )

    got.sort(key=lambda r: (key(r), [v for v in r if _is_float(v)]))
    exp.sort(key=lambda r: (key(r), [v for v in r if _is_float(v)]))
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if _is_float(a) or _is_float(b):
                assert a is not None and b is not None, f"{c}: {a} vs {b} in {g} / {e}"
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{c}: {a} vs {b} in {g} / {e}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {e}"
