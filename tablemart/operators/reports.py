"""Grouped reports over enriched sales.

Every report is one ``groupBy().agg()``: Spark runs a partial aggregation in
each map task, shuffles only the per-task partial rows, then merges them, so
a group holding a large share of the rows never lands whole in one task.
Group keys are exact values: case, spaces and accents matter, and NULL and
the empty string are separate groups.  Sums and averages skip NULLs, are NULL
for a group with no value, and are NaN when a NaN is included.  Money is
rounded half up to cents after aggregation, from exact decimal sums, so a
result never depends on how the rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.functions.dates import is_iso_date, parse_iso_date
from tablemart.functions.money import money_mean, money_total


def row_count(df: DataFrame) -> DataFrame:
    """Exactly one row: ``total_rows`` (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def category_stats(enriched: DataFrame) -> DataFrame:
    """Per category: rows, units, unweighted average unit price, revenue."""
    return (
        enriched.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_mean("price").alias("avg_price"),
            money_total("price", "quantity").alias("total_revenue"),
        )
        .orderBy(F.asc_nulls_first("category"))
    )


def region_stats(enriched: DataFrame) -> DataFrame:
    """Per region: rows, revenue and average sale amount."""
    return (
        enriched.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            money_total("price", "quantity").alias("total_revenue"),
            money_mean("price", "quantity").alias("avg_sale_amount"),
        )
        .orderBy(F.asc_nulls_first("region"))
    )


def pair_stats(enriched: DataFrame) -> DataFrame:
    """Per (category, region) pair that occurs: rows and revenue, in any order."""
    return enriched.groupBy("category", "region").agg(
        F.count(F.lit(1)).alias("sale_count"),
        money_total("price", "quantity").alias("total_revenue"),
    )


def category_region_stats(enriched: DataFrame) -> DataFrame:
    """:func:`pair_stats` ordered by category and region."""
    return pair_stats(enriched).orderBy(F.asc_nulls_first("category"), F.asc_nulls_first("region"))


def daily_region_revenue(enriched: DataFrame) -> DataFrame:
    """Per (sale_date, region) that occurs: rows, revenue and average amount.

    Dates that don't parse form a group with a NULL date.
    """
    return enriched.groupBy("sale_date", "region").agg(
        F.count(F.lit(1)).alias("sale_count"),
        money_total("price", "quantity").alias("total_revenue"),
        money_mean("price", "quantity").alias("avg_sale_amount"),
    )


def product_revenue(enriched: DataFrame) -> DataFrame:
    """Per (product_name, category): unrounded revenue and units."""
    return enriched.groupBy("product_name", "category").agg(
        F.sum("total_sale_amount").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def price_band_counts(enriched: DataFrame) -> DataFrame:
    """Per price band: rows and revenue."""
    return enriched.groupBy("price_category").agg(
        F.count(F.lit(1)).alias("row_count"),
        money_total("price", "quantity").alias("total_revenue"),
    )


def region_price_band_stats(enriched: DataFrame) -> DataFrame:
    """Per (region, price band): rows, units and revenue."""
    return enriched.groupBy("region", "price_category").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        money_total("price", "quantity").alias("total_revenue"),
    )


def monthly_category_revenue(enriched: DataFrame) -> DataFrame:
    """Per (year, month of the sale date, category): rows, units, revenue.

    Rows whose date did not parse form groups with NULL year and month.
    """
    return (
        enriched.groupBy(
            F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), F.col("category")
        )
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            money_total("price", "quantity").alias("total_revenue"),
        )
    )


def invalid_sale_dates(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL date texts that are not valid ``yyyy-MM-dd`` dates."""
    return (
        sales.where(F.col("sale_date").isNotNull() & ~is_iso_date("sale_date"))
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def source_file_load_audit(sales: DataFrame) -> DataFrame:
    """Per landed source file: rows, distinct sales, load window, bad rows."""
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sale_id").alias("distinct_sales"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.when(~is_iso_date("sale_date"), 1)).alias("bad_date_rows"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("null_price_rows"),
    )


def monthly_partition_date_check(monthly: DataFrame) -> DataFrame:
    """Per (year, month) partition: rows, unparseable dates, dates elsewhere."""
    d = parse_iso_date("sale_date")
    other = d.isNotNull() & ((F.year(d) != F.col("year")) | (F.month(d) != F.col("month")))
    return monthly.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(d.isNull(), 1)).alias("unparseable_rows"),
        F.count(F.when(other, 1)).alias("other_month_rows"),
    )


def approx_distinct_products_by_category(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct product names.

    The sketch is mergeable, so it is built per map task and combined; the
    memory per group is fixed by ``rsd``, not by the number of products.
    """
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("product_name", rsd).cast("bigint").alias("approx_products"),
    )


def approx_amount_quantiles_by_region(
    enriched: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of single-sale amounts per region.

    NULL and NaN amounts are left out; ``n`` counts the amounts used.  The
    quantile sketch keeps a bounded summary per group and merges per task.
    """
    amt = F.col("total_sale_amount")
    usable = amt.isNotNull() & ~F.isnan(amt)
    value = F.when(usable, amt)
    pct = F.percentile_approx(value, list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return (
        enriched.groupBy("region")
        .agg(F.count(value).alias("n"), pct.alias("_p"))
        .select("region", "n", *[F.get(F.col("_p"), i).alias(n) for i, n in enumerate(names)])
    )


def late_sale_arrivals(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per (year, month) of the sale date: rows, rows loaded more than
    ``late_after_days`` days after the sale, and the longest delay in days.

    Days are counted on UTC calendar dates, whatever the session time zone;
    rows whose sale date does not parse are left out.
    """
    d = parse_iso_date("sale_date")
    delay = F.floor(F.unix_seconds("loaded_at") / 86400).cast("int") - F.unix_date(d)
    return (
        sales.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(delay > late_after_days, 1)).alias("late_rows"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` that differ only in case or surrounding spaces.

    One row per normalized value (lower case, spaces trimmed) that has two or
    more distinct stored spellings: the normalized text, the number of
    spellings and the rows carrying any of them.  NULL is left out.
    """
    norm = F.lower(F.trim(F.col(column)))
    per_spelling = df.where(F.col(column).isNotNull()).groupBy(norm.alias("normalized"), F.col(column)).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_spelling.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("variant_count"), F.sum("n").alias("row_count"))
        .where(F.col("variant_count") >= 2)
        .select(F.col("normalized").alias(f"normalized_{column}"), "variant_count", F.col("row_count").cast("bigint"))
    )


def sales_returns(enriched: DataFrame) -> DataFrame:
    """Per category: rows with a negative quantity (returns), the units
    returned (as a positive number) and the refunded amount (the negated sum
    of their sale amounts, rounded to cents); zero quantities are not
    returns.  Categories without returns are left out."""
    is_return = F.col("quantity") < 0
    returns = enriched.where(is_return)
    return returns.groupBy("category").agg(
        F.count(F.lit(1)).alias("return_rows"),
        (-F.sum("quantity")).cast("bigint").alias("returned_units"),
        money_total(-F.col("price"), "quantity").alias("refund_amount"),
    )
