"""Physical plans: filters and columns reach the scan, top-k avoids a full
sort, per-group top-k limits rows before the shuffle, reports aggregate
partially before shuffling."""

import contextlib
import io

from tablemart.operators.partitions import partition_rows
from tablemart.plans import jobs, monthly


def plan(df) -> str:
    """The physical plan text that ``DataFrame.explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_aggregates_partially_and_prunes_columns(spark, small_dir):
    p = plan(jobs.category_stats(spark, small_dir))
    assert "partial_count" in p
    assert "ReadSchema: struct<category:string,price:double,quantity:int>" in p


def test_category_filter_is_pushed_to_the_scan(spark, small_dir):
    p = plan(jobs.filter_category(spark, small_dir))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Electronics)]" in p


def test_global_top_k_takes_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(jobs.top_sales_in_category(spark, small_dir))
    assert "TakeOrderedAndProject" in plan(jobs.top_products_by_revenue(spark, small_dir))


def test_per_group_top_k_limits_before_shuffle(spark, small_dir):
    p = plan(jobs.top_sales_per_region(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_partition_filter_prunes(spark, small_dir):
    db, t = "plan_db", "m"
    monthly.create_monthly_table(spark, db, t)
    monthly.fill_by_partition(spark, db, t, jobs.monthly_rows(spark, small_dir))
    p = plan(partition_rows(spark, db, t, {"year": 2024, "month": 3}))
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p and "= 2024)" in p


def test_preview_stops_early(spark, small_dir):
    p = plan(jobs.preview_rows(spark, small_dir))
    assert "CollectLimit" in p or "GlobalLimit" in p or "LocalLimit" in p


def test_partitioned_write_rebalances_on_its_keys(spark, small_dir):
    from tablemart.operators.enrich import published_detail
    from tablemart.sources.files import cluster_for_write

    detail = published_detail(jobs.enriched_sales(spark, small_dir))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(cluster_for_write(detail, ["category", "region"], "rebalance"))
    assert "REPARTITION_BY_COL" in plan(cluster_for_write(detail, ["category", "region"], "repartition"))
    assert "Exchange" not in plan(cluster_for_write(detail, ["category"], None))
