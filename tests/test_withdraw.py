"""A withdrawn delivery leaves the published sales as if it had never arrived."""

import datetime
import os
from collections import Counter

import pytest

from tablemart import schemas
from tablemart.operators.dedupe import latest_versions
from tablemart.plans import etl, jobs, withdraw


def _rows(df):
    return Counter(map(repr, df.collect()))


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_sales_without_a_delivery(spark, request, tmp_path, folder):
    sales = jobs.sale_rows(spark, request.getfixturevalue(folder)).persist()
    first = sales.where("loaded_at > timestamp'2025-03-01'").agg({"source_file": "min"}).first()[0]
    db = f"withdrawn_{folder}"
    out = etl.publish_sales_run(spark, latest_versions(sales), str(tmp_path / "runs"), db)
    expected = etl.run_sales_etl(spark, latest_versions(sales.where(~sales.source_file.startswith(first))), str(tmp_path / "expected"))
    before = _files(out.detail)
    for _ in range(2):
        withdraw.withdraw_delivery(spark, sales, db, "sales_transformed", out, first)
        spark.catalog.clearCache()
        assert _rows(etl.read_detail(spark, out.detail)) == _rows(etl.read_detail(spark, expected.detail))
        for name in ("category_stats", "region_stats"):
            assert _rows(spark.read.json(getattr(out, name))) == _rows(spark.read.json(getattr(expected, name)))
        assert _rows(spark.table(f"{db}.sales_transformed")) == _rows(etl.read_detail(spark, expected.detail))
    after = _files(out.detail)
    assert {f for f in before if f in after}, "folders without affected sales keep their files"
    assert all(after[f] == t for f, t in before.items() if f in after)
    withdraw.withdraw_delivery(spark, sales, db, "sales_transformed", out, "no such file")
    assert _files(out.detail) == after


def test_withdrawal_reads_the_sales_once(spark, tmp_path):
    def sale(k, day, file, region):
        return (k, "pen", "A", 2.0, 1, "2024-01-05", region, file, datetime.datetime(2025, 1, day, tzinfo=datetime.timezone.utc))

    rows = [sale(k, 1, "a.csv", "N") for k in range(20)] + [sale(k, 2, "b.csv", "S") for k in range(15, 25)]
    sales, read = spark.createDataFrame(rows, schemas.SALE_ROWS), spark.sparkContext.accumulator(0)
    out = etl.publish_sales_run(spark, latest_versions(sales), str(tmp_path / "runs"), "withdrawn_once")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    withdraw.withdraw_delivery(spark, sales.mapInArrow(counted, sales.schema), "withdrawn_once", "sales_transformed", out, "b.")
    assert read.value == len(rows)
    assert sorted((r.sale_id, r.region) for r in etl.read_detail(spark, out.detail).collect()) == [(k, "N") for k in range(20)]
