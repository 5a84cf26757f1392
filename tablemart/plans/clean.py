"""Clean sales: current versions, one spelling per name, unusable sales set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart.functions.dates import is_iso_date
from tablemart.operators.dedupe import latest_versions
from tablemart.plans.etl import EtlOutputs, run_sales_etl
from tablemart.sources.files import write_files


def unusable_reason() -> Column:
    """Why a sale can't be reported on; NULL for a usable one."""
    price = F.col("price")
    return (
        F.when(~is_iso_date("sale_date"), "bad_date")
        .when(F.col("quantity").isNull(), "missing_quantity")
        .when(price.isNull(), "missing_price")
        .when(F.isnan(price) | (F.abs(price) == float("inf")), "bad_price")
    )


def unify_spelling(df: DataFrame, column: str) -> DataFrame:
    """Trim a text column and give values that differ only in case the spelling
    that most rows have (of equally frequent ones, the first in code point
    order).  Empty text becomes NULL.

    For columns of few different values, such as those that name folders: every
    task gets the list of spellings, so that no row has to move."""
    trimmed = F.trim(F.col(column))
    rows = df.withColumn(column, F.when(trimmed != "", trimmed)).withColumn("_lower", F.lower(column))
    counts = rows.where(F.col(column).isNotNull()).groupBy("_lower", column).agg(F.count(F.lit(1)).alias("n"))
    chosen = counts.groupBy("_lower").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("_spelling"))
    return rows.join(F.broadcast(chosen), "_lower", "left").withColumn(column, F.col("_spelling")).select(*df.columns)


def publish_clean_sales(spark: SparkSession, sales: DataFrame, output: str) -> EtlOutputs:
    """Publish the usable current sales as :func:`run_sales_etl` does.

    The current version of every sale is stored first, in
    ``<output>_current``, as several steps read it.  Unusable sales go to
    ``<output>_quarantine`` with their ``reason``.  Every folder is replaced
    whole.
    """
    base = output.rstrip("/")
    current = latest_versions(sales).withColumn("reason", unusable_reason())
    path = write_files(current, f"{base}_current", fmt="parquet")
    current = spark.read.schema(current.schema).parquet(path)
    write_files(current.where("reason IS NOT NULL"), f"{base}_quarantine", fmt="json")
    usable = current.where("reason IS NULL").drop("reason")
    return run_sales_etl(spark, unify_spelling(unify_spelling(usable, "category"), "region"), base)
