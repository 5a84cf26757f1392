"""Amounts are exact in every report, and those that no decimal type holds count too."""

import datetime

import pytest

from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.operators import reports, topk
from tablemart.operators.enrich import enrich_sales
from tablemart.plans import etl
from tablemart.streaming import sales_stream


def _sales(spark, prices):
    # Made-up sales of one unit each, one product per price.
    at = datetime.datetime(2024, 1, 1)
    rows = [(i, f"p{i}", "A", p, 1, "2024-01-02", "N", "f", at) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, schemas.SALE_ROWS)


@pytest.mark.parametrize("prices", [[1e21], [1e21, 5.0]])
def test_totals_hold_every_amount(spark, tmp_path, prices):
    sales = _sales(spark, prices)
    row = reports.category_stats(enrich_sales(sales)).first()
    assert row.total_revenue == pytest.approx(sum(prices))
    assert row.avg_price == pytest.approx(sum(prices) / len(prices))

    etl.run_sales_etl(spark, sales, str(tmp_path / "out"))
    stored = spark.read.json(str(tmp_path / "out_region_stats")).first()
    assert stored.total_revenue == pytest.approx(sum(prices))

    sales.write.parquet(str(tmp_path / "source"))
    totals = str(tmp_path / "totals")
    sales_stream.start_pair_totals_stream(spark, str(tmp_path / "source"), totals, str(tmp_path / "cp")).awaitTermination()
    assert sales_stream.read_pair_totals(spark, totals).first().total_revenue == pytest.approx(sum(prices))


def test_largest_seller_ranks_first(spark):
    sales = _sales(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 1e21])
    top = topk.top_products_by_revenue(topk.rounded_revenue_by_product(enrich_sales(sales))).collect()
    assert top[0].product_name == "p6" and len(top) == 5


def test_daily_revenue_rounds_halves_away_from_zero(spark):
    for price, cents in ((20.135, 20.14), (-20.135, -20.14), (20.1349, 20.13)):
        row = reports.daily_region_revenue(enrich_sales(_sales(spark, [price]))).first()
        assert (row.total_revenue, row.avg_sale_amount) == (cents, cents)


def test_products_are_exact_in_every_report(spark, tmp_path):
    """9509.783 * 3615 = 34377865.545 exactly, but less as a binary product."""
    sales = _sales(spark, [9509.783]).withColumn("quantity", F.lit(3615))
    enriched, exact = enrich_sales(sales), 34377865.55
    grouped = (
        reports.category_stats,
        reports.region_stats,
        reports.category_region_stats,
        reports.daily_region_revenue,
        reports.price_band_counts,
        reports.region_price_band_stats,
        reports.monthly_category_revenue,
        topk.rounded_revenue_by_product,
    )
    for report in grouped:
        assert report(enriched).first().total_revenue == exact, report.__name__
    assert reports.region_stats(enriched).first().avg_sale_amount == exact
    returned = enrich_sales(sales.withColumn("quantity", F.lit(-3615)))
    assert reports.sales_returns(returned).first().refund_amount == exact

    out = etl.run_sales_etl(spark, sales, str(tmp_path / "out"))
    for folder in (out.category_stats, out.region_stats, out.category_region_stats):
        assert spark.read.json(folder).first().total_revenue == exact
    etl.publish_sales_tables(spark, out.detail, "exact_products")
    report = etl.sales_report(spark, "exact_products")
    assert report["top_products_by_revenue"].first().total_revenue == exact

    sales.write.parquet(str(tmp_path / "source"))
    totals = str(tmp_path / "totals")
    sales_stream.start_pair_totals_stream(spark, str(tmp_path / "source"), totals, str(tmp_path / "cp")).awaitTermination()
    assert sales_stream.read_pair_totals(spark, totals).first().total_revenue == exact
