"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 4)
    if isinstance(value, float):
        if value != value:
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, bytes):
        return value
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()]


def same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    if ordered:
        if spark_rows == sql_rows:
            return True, ""
        for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
            if a != b:
                return False, f"row {i}: spark {a} vs sql {b}"
        return False, f"lengths {len(spark_rows)} vs {len(sql_rows)}"
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(spark_rows)} vs {len(sql_rows)} rows; spark only {only_a}; sql only {only_b}"
