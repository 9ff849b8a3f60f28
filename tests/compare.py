"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (bool, int, str, dt.date)):
        return v
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in r)


def diff(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> str:
    """'' when equal; otherwise a short description of the first differences."""
    cols, want = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    if cols != df.columns:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    if not ordered:
        want, got = sorted(want, key=_key), sorted(got, key=_key)
    if want == got:
        return ""
    from collections import Counter
    cw, cg = Counter(want), Counter(got)
    only_sql = list((cw - cg).elements())[:5]
    only_spark = list((cg - cw).elements())[:5]
    if not only_sql and not only_spark:
        return f"same rows, different order ({len(got)} rows)"
    return (f"{len(got)} spark rows vs {len(want)} sql rows\n only in sql: {only_sql}\n"
            f" only in spark: {only_spark}")
