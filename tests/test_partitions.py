"""Partition write sequences on year/month tables, for each storage format."""

import pytest
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.functions.specs import InvalidPartitionSpec
from tablemart.operators import catalog
from tablemart.operators.partitions import (
    append_partition,
    insert_overwrite_partition,
    load_partition,
    load_partition_file,
    partition_counts,
    table_rows,
)
from tablemart.plans import monthly


def _rows(spark, data):
    # Made-up monthly rows for the test, including NULL, '' and NaN values.
    return spark.createDataFrame(data, schemas.MONTHLY)


def _month(rows, m):
    return rows.where(F.col("month") == m)


def _counts(spark, db, t):
    return {(r.year, r.month): r.n for r in table_rows(spark, db, t).groupBy("year", "month").agg(F.count("*").alias("n")).collect()}


@pytest.fixture(scope="module")
def slices(spark):
    data = []
    for m, n in ((1, 5), (2, 4), (3, 6)):
        for i in range(n):
            data.append((m * 100 + i, None if i == 0 else ("" if i == 1 else f"p{i}"), float("nan") if i == 2 else i * 1.5, f"2024-0{m}-1{i}", 2024, m))
    return _rows(spark, data)


@pytest.mark.parametrize("storage", ["parquet", "orc", "textfile"])
def test_write_sequence(spark, slices, storage):
    db = f"seq_{storage}"
    t = "sales_data_sample"
    monthly.create_monthly_table(spark, db, t, storage=storage)
    m1, m2, m3 = (_month(slices, m) for m in (1, 2, 3))
    for _ in range(2):
        insert_overwrite_partition(spark, db, t, {"year": 2024, "month": 1}, m1)
        insert_overwrite_partition(spark, db, t, "year=2024,month=2", m2)
        assert _counts(spark, db, t) == {(2024, 1): 5, (2024, 2): 4}
    append_partition(spark, db, t, {"year": 2024, "month": 1}, m1)
    assert _counts(spark, db, t) == {(2024, 1): 10, (2024, 2): 4}
    insert_overwrite_partition(spark, db, t, {"year": 2024, "month": 1}, m3)
    assert _counts(spark, db, t) == {(2024, 1): 6, (2024, 2): 4}
    insert_overwrite_partition(spark, db, t, {"year": 2024, "month": 1}, m3.limit(0))
    assert _counts(spark, db, t) == {(2024, 2): 4}
    parts = {r.partition: r.row_count for r in partition_counts(spark, db, t).collect()}
    assert parts == {"year=2024/month=1": 0, "year=2024/month=2": 4}
    monthly.create_monthly_table(spark, db, t, storage=storage, if_exists="keep")
    assert _counts(spark, db, t) == {(2024, 2): 4}
    monthly.create_monthly_table(spark, db, t, storage=storage)
    append_partition(spark, db, t, {"year": 2024, "month": 2}, m2)
    assert _counts(spark, db, t) == {(2024, 2): 4}
    got = sorted(map(repr, table_rows(spark, db, t).collect()))
    expected = m2.collect()
    if storage == "textfile":
        expected = [r.asDict() | {"product": r.product or None} for r in expected]
        expected = [type(m2.first())(**e) for e in expected]
    assert got == sorted(map(repr, expected))
    assert catalog.table_storage(spark, db, t) == storage
    assert [c["column_name"] for c in catalog.describe_columns(spark, db, t)] == ["id", "product", "amount", "sale_date", "year", "month"]


def test_load_validates_spec_and_keeps_other_partitions(spark, slices, tmp_path):
    db, t = "loads", "sales_data_sample"
    monthly.create_monthly_table(spark, db, t)
    monthly.fill_by_partition(spark, db, t, slices)
    staged = slices.where("month = 3").drop("year", "month")
    with pytest.raises(InvalidPartitionSpec):
        load_partition(spark, db, t, "year=2024 OR 1=1,month=1", staged)
    with pytest.raises(InvalidPartitionSpec):
        load_partition(spark, db, t, "year=2024", staged)
    assert _counts(spark, db, t) == {(2024, 1): 5, (2024, 2): 4, (2024, 3): 6}
    assert load_partition(spark, db, t, "month=9, year='2024'", staged) == 6
    assert load_partition(spark, db, t, {"year": 2024, "month": 9}, staged) == 12
    assert load_partition(spark, db, t, "year=2024,month=9", staged, overwrite=True) == 6
    assert load_partition(spark, db, t, "year=2024,month=9", staged, overwrite=True) == 6
    assert _counts(spark, db, t) == {(2024, 1): 5, (2024, 2): 4, (2024, 3): 6, (2024, 9): 6}
    path = tmp_path / "batch.csv"
    path.write_text("1,pen,2.5,2024-05-01\n2,,3.0,\n")
    assert load_partition_file(spark, db, t, "year=2024,month=5", str(path)) == 2
    assert path.exists()


def test_seed_overwrites_only_input_partitions(spark, slices):
    db, t = "seed", "sales_data_sample"
    monthly.create_monthly_table(spark, db, t)
    insert_overwrite_partition(spark, db, t, {"year": 2023, "month": 12}, slices.limit(2))
    first = monthly.seed_monthly_table(spark, db, t, slices).collect()
    again = monthly.seed_monthly_table(spark, db, t, slices).collect()
    assert len(first) == len(again) == 15 + 2
    ids = [r.id for r in again]
    assert ids == sorted(ids)


@pytest.mark.parametrize("storage", ["textfile", "orc"])
def test_any_text_survives(spark, storage):
    texts = ["a\nb", "\r\n", "\\N", "\\", "\\n", "a\\\\nb\\", "x\u0001y", "\\1\u0000\\0", '"q"', " s ", "#c", None, "\n"]
    rows = _rows(spark, [(i, t, 1.5, t, 2024, 1 + i % 2) for i, t in enumerate(texts)])
    db, t = f"texts_{storage}", "sales_data_sample"
    monthly.create_monthly_table(spark, db, t, storage=storage)
    monthly.fill_by_partition(spark, db, t, rows)
    assert {r.id: (r.product, r.sale_date) for r in table_rows(spark, db, t).collect()} == {i: (t, t) for i, t in enumerate(texts)}
    append_partition(spark, db, t, "year=2024,month=5", rows)
    assert sorted(str(r.product) for r in table_rows(spark, db, t).where("month = 5").collect()) == sorted(map(str, texts))


def test_an_overwrite_is_counted_as_it_is_written(spark, slices, monkeypatch):
    db, t = "counted", "sales_data_sample"
    monthly.create_monthly_table(spark, db, t)
    monkeypatch.setattr("tablemart.operators.partitions.partition_row_count", None)
    for rows in (slices, slices.where("month = 3"), slices.limit(0), slices.where("false")):
        assert load_partition(spark, db, t, "year=2024,month=1", rows, overwrite=True) == rows.count()
