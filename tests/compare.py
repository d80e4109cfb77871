"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("queue_records", "log_lines", "feed_captures", "doc_versions", "index_mappings")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names).astype(object)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}") + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    df = df[columns]
    return Counter(tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame.from_records([tuple(r) for r in sdf.collect()], columns=sdf.columns).astype(object)


def differences(spark_df, duck_df: pd.DataFrame, limit: int = 3) -> tuple[int, int, list, list]:
    cols = list(spark_df.columns)
    a = rows(spark_rows(spark_df), cols)
    b = rows(duck_df, cols)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return len(only_a), len(only_b), only_a[:limit], only_b[:limit]
