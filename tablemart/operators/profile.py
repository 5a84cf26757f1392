"""A profile of every column of a table: gaps, extremes, frequent values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemart.operators.catalog import quote_ident


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Text that differs where values differ."""
    if isinstance(kind, T.TimestampType):
        # With the offset, as local times repeat when clocks are set back.
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(value == 0, F.lit(0).cast(kind)).otherwise(value).cast("string")  # 0.0 and -0.0 are one value
    return value.cast("string")


def _profile_column(df: DataFrame, position: int, field: T.StructField) -> DataFrame:
    value, kind = F.col("value"), field.dataType
    is_text = isinstance(kind, T.StringType)
    counted = df.select(F.col(quote_ident(field.name)).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.coalesce(F.sum(F.when(F.trim(value) == "", F.col("n"))), F.lit(0)) if is_text else F.lit(None).cast("bigint")
    top = F.max(F.when(value.isNotNull(), F.struct("n", _as_text(value, kind).alias("value"))))
    return counted.agg(
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"), blank.alias("blank_count"),
        F.count(value).alias("distinct_count"), top.alias("top"), F.min(value).alias("least"), F.max(value).alias("greatest"),
    ).select(
        F.lit(position).alias("position"), F.lit(field.name).alias("column_name"), "null_count", "blank_count", "distinct_count",
        F.col("top.value").alias("top_value"), F.coalesce("top.n", F.lit(0)).alias("top_count"),
        _as_text(F.col("least"), kind).alias("least_value"), _as_text(F.col("greatest"), kind).alias("greatest_value"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column of atomic type: position (from 1), column_name,
    null_count, blank_count (empty or only spaces; NULL for other types than
    text), distinct_count, top_value with its top_count, least_value and
    greatest_value.

    Counts are exact.  Equal values are counted in each task before they are
    brought together, so a very frequent one costs no more than others.  Each
    column is read and counted by itself, so a task holds the different values
    of one column only, however many the table has.
    """
    return reduce(DataFrame.unionByName, [_profile_column(df, i, f) for i, f in enumerate(df.schema.fields, 1)])
