"""Repeated sales: reports on repeats and the current version of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "sale_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Expressed as ``max(struct(version, ...))`` per key, an aggregate with a
    map-side partial step, so a key repeated many times is reduced inside
    each task before the shuffle.  Rows equal in key and version are copies,
    so the choice is deterministic; the chosen row is returned whole.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])).alias("_latest")
    out = df.groupBy(key).agg(latest)
    return out.select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in others], F.col("_latest._v").alias(version)
    ).select(*df.columns)


def duplicate_sale_rows(df: DataFrame, key: str = "sale_id", version: str = "loaded_at") -> DataFrame:
    """Every key carried by two or more rows, with repeat statistics.

    ``exact_repeats`` is rows minus distinct rows (all columns compared, NULL
    equal to NULL and NaN equal to NaN, as Spark's grouping does).  Rows are
    shuffled once, by key; every grouping below keeps the key and so reuses
    that layout.
    """
    distinct_rows = df.repartition(key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("row_count"),
        F.count_distinct(version).alias("versions"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min(version).alias("first_loaded_at"),
        F.max(version).alias("last_loaded_at"),
    )
    return per_key.where(F.col("row_count") > 1).select(
        key,
        F.col("row_count").cast("bigint"),
        F.col("versions").cast("bigint"),
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
        "first_loaded_at",
        "last_loaded_at",
    )
