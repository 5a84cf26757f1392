"""Top-k reports, global and per group.

A global top-k compiles to ``TakeOrderedAndProject``: each task keeps its own
k best rows and only those reach the final merge, so no full sort happens.
Per-group top-k ranks with ``row_number`` and filters ``rank <= k``; Spark
inserts a partial window-group limit below the shuffle, so every map task
forwards at most k rows per group and a hot group stays small.

Ordering: amounts descending with NaN first (Spark orders NaN above every
number) and NULL last; ties break on the remaining columns ascending with
NULL first, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemart.functions.money import money_total, round_money


def _order(desc_col: str, ties: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(desc_col)] + [F.asc_nulls_first(c) for c in ties]


def top_k(df: DataFrame, by: str, ties: Sequence[str], k: int = 5) -> DataFrame:
    """The k rows with the largest ``by``, ranked."""
    return df.orderBy(*_order(by, ties)).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], by: str, ties: Sequence[str], k: int = 5, rank_col: str = "rank"
) -> DataFrame:
    """For every group, its k rows with the largest ``by``; 1-based ``rank``."""
    w = Window.partitionBy(*group).orderBy(*_order(by, ties))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_sales_in_category(enriched: DataFrame, category: str = "Electronics", k: int = 5) -> DataFrame:
    """The k largest single sales of one category."""
    cols = ["product_name", "price", "quantity", "total_sale_amount", "region"]
    rows = enriched.where(F.col("category") == F.lit(category)).select(*cols)
    return top_k(rows, "total_sale_amount", ["product_name", "price", "quantity", "region"], k)


def rounded_product_revenue(product_rev: DataFrame) -> DataFrame:
    """Product revenue with ``total_revenue`` rounded half up to cents."""
    return product_rev.withColumn("total_revenue", round_money("total_revenue"))


def rounded_revenue_by_product(enriched: DataFrame) -> DataFrame:
    """Per (product_name, category): revenue as an exact decimal sum rounded
    to cents, and units."""
    return enriched.groupBy("product_name", "category").agg(
        money_total("price", "quantity").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def top_products_by_revenue(product_rev: DataFrame, k: int = 5) -> DataFrame:
    """The k (product, category) pairs with the most rounded revenue."""
    return top_k(rounded_product_revenue(product_rev), "total_revenue", ["product_name", "category"], k).select(
        "product_name", "category", "total_revenue", "total_quantity"
    )


def top_products_per_category(product_rev: DataFrame, k: int = 5) -> DataFrame:
    """For every category, its k products with the most rounded revenue."""
    ranked = top_k_per_group(rounded_product_revenue(product_rev), ["category"], "total_revenue", ["product_name"], k)
    return ranked.select("category", F.col("rank").cast("int"), "product_name", "total_revenue", "total_quantity")


def top_sales_per_region(enriched: DataFrame, k: int = 5) -> DataFrame:
    """For every region, its k largest single sales."""
    rows = enriched.select("region", "product_name", "price", "quantity", "total_sale_amount")
    ranked = top_k_per_group(rows, ["region"], "total_sale_amount", ["product_name", "price", "quantity"], k)
    return ranked.select(
        "region", F.col("rank").cast("int"), "product_name", "price", "quantity", "total_sale_amount"
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, full values; the scan stops once ``n`` rows are found."""
    return df.limit(n)
