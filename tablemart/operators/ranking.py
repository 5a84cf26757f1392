"""Ranks and running totals over tables of any size.

A window without partition keys would bring all rows to one task.  Here the
rows are sorted in ranges, one for each task; a row's rank is its place in the
range plus the number of rows in the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemart.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], group: str | None = None, total: str | None = None) -> DataFrame:
    """``df`` with ``rank``, from 1 without gaps in the given order, among all
    rows or those of one value of ``group``.

    With ``total``, the name of a column of whole or decimal numbers, the rows
    also get ``total_before``: its sum over all rows ranked before.  Rows that
    are equal in ``order`` are ranked in any order.  The sorted rows are stored
    before they are numbered, so that all later steps see the same ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    within = [F.col(group)] if group else []
    ranged = df.repartitionByRange(*within, *order).sortWithinPartitions(*within, *order)
    # The number of the range stands in the bits above the place in it.
    stored = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    stored = stored.withColumn("_range", F.shiftrightunsigned("_place", 33))

    value = F.col(total) if total else F.lit(0)
    keys = ["_range", *([group] if group else [])]
    ranges = stored.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select(
        F.col("_range").alias("_of"), *[F.col(group).alias("_group") for _ in within], "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    same = F.col("_range") == F.col("_of")
    out = stored.join(earlier, same & F.col(group).eqNullSafe(F.col("_group")) if group else same)
    out = out.withColumn("rank", F.col("_rows_before") + F.col("_place") - F.col("_first") + 1)
    if total:
        here = Window.partitionBy(*keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("total_before", F.col("_sum_before") + F.coalesce(F.sum(value).over(here), F.lit(0)))
    return out.select(*df.columns, "rank", *(["total_before"] if total else []))
