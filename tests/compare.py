"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from stallsight.sources.tables import TABLE_NAMES


def duckdb_rows(base_path: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "pending_uploads", "pending_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_path}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 2e-6) -> None:
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    left = _rows(spark_df.toPandas(), cols)
    right = _rows(duck_df, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        for col, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, a, b)
                if x is not None:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (col, a, b)
            else:
                assert x == y or (x is not None and y is not None and str(x) == str(y)), (col, a, b)
