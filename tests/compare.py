"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def assert_same(df: DataFrame, sql: str, folder: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as a multiset unless ``ordered``)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, folder)
    assert scols == dcols, (scols, dcols)
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    if srows != drows:
        sset, dset = set(srows), set(drows)
        only_s = [r for r in srows if r not in dset][:5]
        only_d = [r for r in drows if r not in sset][:5]
        raise AssertionError(
            f"{len(srows)} vs {len(drows)} rows; only in Spark {only_s}; only in DuckDB {only_d}"
        )
    return len(srows)
