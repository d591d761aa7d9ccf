"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import collections
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ("trades_stream", "table_files", "trade_log", "feed_frames", "products")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (2, repr(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    proj = ", ".join(
        f'epoch_us("{c}") AS "{c}"' if t.startswith("TIMESTAMP") else f'"{c}"' for c, t in zip(cols, types)
    )
    rows = con.sql(f"SELECT {proj} FROM ({sql})").fetchall()
    return cols, [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> int:
    cols, expected = duckdb_rows(sql, tables_dir)
    got = spark_rows(df.select(*cols))
    e, g = collections.Counter(expected), collections.Counter(got)
    missing, extra = sorted((e - g).elements(), key=_sort_key), sorted((g - e).elements(), key=_sort_key)
    # Rows that differ only by float rounding (sums in another order) pair up.
    same = len(missing) == len(extra) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(missing, extra)
    )
    assert same, (
        f"{len(missing)} missing, {len(extra)} extra; e.g. missing {missing[:3]} extra {extra[:3]}"
    )
    return len(expected)
