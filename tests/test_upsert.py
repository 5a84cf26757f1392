"""Upserting sale versions: the latest arrival wins whole, whatever the
batching, and applying rows twice changes nothing."""

import datetime

from pyspark.sql import functions as F

from tablemart.operators.dedupe import duplicate_sale_rows, latest_versions
from tablemart.operators.upsert import upsert_current
from tablemart.sources.files import read_table_files


def test_batched_upserts_equal_one_merge(spark, odd_dir, tmp_path):
    rows = read_table_files(spark, odd_dir, "sale_rows")
    cut = F.lit(datetime.datetime(2025, 1, 1))
    first = upsert_current(spark, str(tmp_path / "v1"), rows.where(F.col("loaded_at") < cut))
    second = upsert_current(spark, str(tmp_path / "v2"), rows.where(F.col("loaded_at") >= cut), current=first)
    again = upsert_current(spark, str(tmp_path / "v3"), rows, current=second)
    once = latest_versions(rows)
    expected = sorted(map(repr, once.collect()))
    assert sorted(map(repr, second.collect())) == expected
    assert sorted(map(repr, again.collect())) == expected
    assert once.count() == rows.select("sale_id").distinct().count()


def test_latest_version_replaces_whole_row(spark):
    t0 = datetime.datetime(2024, 1, 1)
    # Made-up versions of one sale: the later one has NULL fields that must stay NULL.
    rows = spark.createDataFrame(
        [
            (1, "pen", "Office", 2.0, 3, "2024-01-01", "N", "a.csv", t0),
            (1, None, "Office", None, 4, None, "N", "b.csv", t0 + datetime.timedelta(days=1)),
            (1, None, "Office", None, 4, None, "N", "b.csv", t0 + datetime.timedelta(days=1)),
            (2, "cup", None, float("nan"), 1, "2024-01-02", None, "a.csv", t0),
        ],
        "sale_id BIGINT, product_name STRING, category STRING, price DOUBLE, quantity INT, sale_date STRING, region STRING, source_file STRING, loaded_at TIMESTAMP",
    )
    got = {r.sale_id: r for r in latest_versions(rows).collect()}
    assert got[1].product_name is None and got[1].price is None and got[1].quantity == 4 and got[1].source_file == "b.csv"
    dup = {r.sale_id: r for r in duplicate_sale_rows(rows).collect()}
    assert list(dup) == [1]
    assert (dup[1].row_count, dup[1].versions, dup[1].exact_repeats) == (3, 2, 1)


def test_table_upsert_rewrites_only_touched_buckets(spark, odd_dir):
    from tablemart.operators.upsert import BUCKET_COLUMN, upsert_into_table

    rows = read_table_files(spark, odd_dir, "sale_rows")
    cut = F.lit(datetime.datetime(2025, 1, 1))
    upsert_into_table(spark, "ups_db", "current_sales", rows.where(F.col("loaded_at") < cut), keys_per_bucket=50)
    upsert_into_table(spark, "ups_db", "current_sales", rows.where(F.col("loaded_at") >= cut), keys_per_bucket=50)
    result = upsert_into_table(spark, "ups_db", "current_sales", rows, keys_per_bucket=50)
    assert sorted(map(repr, result.collect())) == sorted(map(repr, latest_versions(rows).collect()))
    one = rows.where(F.col("sale_id") == rows.agg(F.min("sale_id")).first()[0])
    buckets_before = {r[BUCKET_COLUMN]: r.n for r in spark.table("ups_db.current_sales").groupBy(BUCKET_COLUMN).agg(F.count("*").alias("n")).collect()}
    upsert_into_table(spark, "ups_db", "current_sales", one, keys_per_bucket=50)
    buckets_after = {r[BUCKET_COLUMN]: r.n for r in spark.table("ups_db.current_sales").groupBy(BUCKET_COLUMN).agg(F.count("*").alias("n")).collect()}
    assert buckets_after == buckets_before


def test_table_keeps_its_own_bucket_width(spark):
    from tablemart.operators.upsert import BUCKET_COLUMN, upsert_into_table

    # Made-up versions of 40 sales, then later versions of five of them.
    first = spark.range(40).select(F.col("id").alias("sale_id"), F.lit(1).alias("quantity"), F.lit(1).alias("loaded_at"))
    later = first.where("sale_id < 5").withColumn("quantity", F.lit(2)).withColumn("loaded_at", F.lit(2))
    upsert_into_table(spark, "width_db", "current_sales", first, keys_per_bucket=10)
    files = {r.f for r in spark.table("width_db.current_sales").where(f"{BUCKET_COLUMN} > 0").select(F.input_file_name().alias("f")).collect()}
    merged = upsert_into_table(spark, "width_db", "current_sales", later, keys_per_bucket=3)
    assert merged.count() == 40 and merged.where("quantity = 2").count() == 5
    after = {r.f for r in spark.table("width_db.current_sales").where(f"{BUCKET_COLUMN} > 0").select(F.input_file_name().alias("f")).collect()}
    assert after == files
