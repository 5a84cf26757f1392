"""Row-level enrichment of sales rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.functions.dates import parse_iso_date
from tablemart.functions.money import DEFAULT_PRICE_BANDS, DEFAULT_PRICE_LABEL, price_band, sale_amount


def enrich_sales(
    df: DataFrame,
    bands: Sequence[tuple[float, str]] = DEFAULT_PRICE_BANDS,
    default_band: str = DEFAULT_PRICE_LABEL,
) -> DataFrame:
    """Parse ``sale_date`` in place and append ``total_sale_amount`` and
    ``price_category``.  Keeps every row and every other column; one
    projection, so Catalyst fuses it with the scan."""
    return df.withColumns(
        {
            "sale_date": parse_iso_date("sale_date"),
            "total_sale_amount": sale_amount("price", "quantity"),
            "price_category": price_band("price", bands, default_band),
        }
    )


def published_detail(enriched: DataFrame) -> DataFrame:
    """Columns of the published detail, in table order (partition keys last).

    The date is published as ``yyyy-MM-dd`` text and a source ``id`` column is
    published as ``sale_id``.
    """
    df = enriched
    if "sale_id" not in df.columns and "id" in df.columns:
        df = df.withColumnRenamed("id", "sale_id")
    return df.select(
        "sale_id",
        "product_name",
        "price",
        "quantity",
        F.date_format("sale_date", "yyyy-MM-dd").alias("sale_date"),
        "total_sale_amount",
        "price_category",
        "category",
        "region",
    )


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (NULL never matches)."""
    return df.where(F.col(column) == F.lit(value))
