"""Compare a Spark job with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = (
    "sale_rows",
    "landed_lines",
    "monthly_rows",
    "load_files",
    "load_requests",
    "table_defs",
    "dated_loads",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, str) and type(v).__name__ in ("int", "int64", "Decimal"):
        return int(v) if float(v) == int(v) else float(v)
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    """(equal, message): multisets of rows after normalising floats and times."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = multiset(got, digits), multiset(expected, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a, only_b = a - b, b - a
    return False, (
        f"{sum(only_a.values())} rows only in Spark, {sum(only_b.values())} only in DuckDB; "
        f"e.g. {list(only_a)[:3]} / {list(only_b)[:3]}"
    )
