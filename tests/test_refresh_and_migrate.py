"""Refreshing, migrating, cleaning and compacting, on small made-up rows."""

import datetime
from pathlib import Path

import pytest

from tablemart import schemas
from tablemart.operators import catalog
from tablemart.operators.compact import compact_lines, folder_files
from tablemart.operators.migrate import migrate_table
from tablemart.operators.partitions import empty_partitions
from tablemart.plans import clean, monthly, refresh
from tablemart.session import Workspace


def sale(sale_id, date, day, price=2.0, quantity=3, category="A", region="N"):
    loaded = datetime.datetime(2025, 1, day, tzinfo=datetime.timezone.utc)
    return (sale_id, "pen", category, price, quantity, date, region, "f.csv", loaded)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.SALE_ROWS)



def month_files(spark, db, month):
    folder = catalog.table_location(spark, db, "m").removeprefix("file:")
    return {p.name for p in Path(folder, "year=2024", f"month={month}").glob("*.parquet")}


def test_refresh_moves_corrected_sales_and_keeps_other_months(spark):
    db = Workspace(spark, "refresh_test").create_database("s")
    first = frame(spark, sale(1, "2024-01-05", 1), sale(2, "2024-02-05", 1), sale(3, "no date", 1), sale(4, "2024-03-05", 5))
    second = frame(spark, sale(1, "2024-02-07", 2), sale(3, "2024-02-08", 2), sale(4, "2024-02-01", 2))
    refresh.refresh_monthly_sales(spark, db, "m", first)
    untouched = month_files(spark, db, 3)
    expected = [(1, 2024, 2), (2, 2024, 2), (3, 2024, 2), (4, 2024, 3)]
    for _ in range(2):  # a repeated batch changes nothing; sale 4 is older there than what is stored
        got = refresh.refresh_monthly_sales(spark, db, "m", second)
        assert sorted((r.id, r.year, r.month) for r in got.collect()) == expected
    assert month_files(spark, db, 3) == untouched
    assert month_files(spark, db, 1) == set()


def test_refresh_does_not_depend_on_the_order_of_batches(spark):
    rows = [frame(spark, sale(1, "2024-01-05", 1)), frame(spark, sale(1, "bad", 3)), frame(spark, sale(1, "2024-05-05", 2))]
    results = []
    for label, order in (("a", (0, 1, 2)), ("b", (2, 1, 0)), ("c", (1, 0, 2))):
        db = Workspace(spark, f"order_{label}").create_database("s")
        for k in order:
            got = refresh.refresh_monthly_sales(spark, db, "m", rows[k])
        results.append([tuple(r) for r in got.collect()])
    assert results == [[(1, "pen", 6.0, "bad", None, None)]] * 3


@pytest.mark.parametrize("external", [False, True])
def test_emptied_partitions_stay_registered(spark, tmp_path, external):
    db = Workspace(spark, "emptied").create_database("s")
    monthly.create_monthly_table(spark, db, "t", location=str(tmp_path / "t") if external else None)
    rows = [(k, "pen", 1.0, None, 2024, k) for k in (1, 2, 3)] + [(4, "pen", 1.0, None, None, None)]
    monthly.fill_by_partition(spark, db, "t", spark.createDataFrame(rows, schemas.MONTHLY))
    empty_partitions(spark, db, "t", [{"year": 2024, "month": 1}, {"year": 2024, "month": 2}, {"year": None, "month": None}])
    assert [r.id for r in spark.table(f"{db}.t").collect()] == [3]
    assert catalog.show_partitions(spark, db, "t").count() == 4


def test_purged_external_table_keeps_no_row_without_a_month(spark, tmp_path):
    db = Workspace(spark, "purged").create_database("s")
    for storage in ("parquet", "parquet", "orc"):
        for _ in range(2):  # the first time, the earlier table has no folder yet
            monthly.create_monthly_table(spark, db, "t", storage=storage, location=str(tmp_path / "t"))
        if (tmp_path / "t").exists():
            catalog.recover_partitions(spark, db, "t")
        assert spark.table(f"{db}.t").count() == 0
        monthly.fill_by_partition(spark, db, "t", spark.createDataFrame([(4, "pen", 1.0, None, None, None)], schemas.MONTHLY))
        assert spark.table(f"{db}.t").count() == 1


def test_migration_reports_values_that_do_not_fit(spark, tmp_path):
    db = Workspace(spark, "migration").create_database("s")
    monthly.create_monthly_table(spark, db, "t", storage="orc")
    rows = [(1, "7", 1.0, "2024-01-05", 2024, 1), (2, "pen", 1.0, "5.1.2024", 2024, 1), (2, "pen", 1.0, "5.1.2024", 2024, 1)]
    monthly.fill_by_partition(spark, db, "t", spark.createDataFrame(rows, schemas.MONTHLY))
    old = catalog.table_location(spark, db, "t").removeprefix("file:")
    got = migrate_table(spark, db, "t", "id BIGINT, code INT, sale_date DATE", str(tmp_path / "bad"), {"code": "product"})
    day = datetime.date(2024, 1, 5)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 7, day, 2024, 1), (2, None, None, 2024, 1), (2, None, None, 2024, 1)]
    assert [r.unconverted for r in spark.read.json(str(tmp_path / "bad")).collect()] == [["code", "sale_date"]] * 2
    assert catalog.table_storage(spark, db, "t") == "parquet" and not Path(old).exists()
    monthly.fill_by_partition(spark, db, "t", got.limit(1))  # the new table takes rows like any other
    assert spark.table(f"{db}.t").count() == 4


def test_failed_migration_leaves_the_table(spark, tmp_path):
    db = Workspace(spark, "failed").create_database("s")
    monthly.create_monthly_table(spark, db, "t")
    monthly.fill_by_partition(spark, db, "t", spark.createDataFrame([(1, "pen", 1.0, None, 2024, 1)], schemas.MONTHLY))
    with pytest.raises(catalog.CatalogError):
        migrate_table(spark, db, "t", "id BIGINT, year INT", str(tmp_path / "bad"))
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "pen", 1.0, None, 2024, 1)]
    assert [t.name for t in spark.catalog.listTables(db) if not t.isTemporary] == ["t"]


def test_clean_publishing_unifies_spellings_and_sets_sales_aside(spark, tmp_path):
    ok = "2024-01-05"
    rows = frame(
        spark,
        sale(1, ok, 1, category=" Toys"),
        sale(2, ok, 1, category="Toys"),
        sale(3, ok, 1, category="TOYS "),
        sale(4, ok, 1, category="  ", region="b"),
        sale(5, ok, 1, category=None, region="B"),
        sale(6, "5.1.2024", 1),
        sale(7, ok, 1, quantity=None),
        sale(8, ok, 1, price=None),
        sale(9, ok, 1, price=float("inf")),
        sale(10, "bad", 1),
        sale(10, ok, 2),
    )
    out = clean.publish_clean_sales(spark, rows, str(tmp_path / "out"))
    got = spark.read.schema(schemas.DETAIL).json(out.detail)
    names = {r.sale_id: (r.category, r.region) for r in got.collect()}
    assert names == {1: ("Toys", "N"), 2: ("Toys", "N"), 3: ("Toys", "N"), 4: (None, "B"), 5: (None, "B"), 10: ("A", "N")}
    reasons = {r.sale_id: r.reason for r in spark.read.json(str(tmp_path / "out_quarantine")).collect()}
    assert reasons == {6: "bad_date", 7: "missing_quantity", 8: "missing_price", 9: "bad_price"}


def test_unified_spellings_leave_rows_where_they_are(spark):
    rows = spark.range(0, 40, 1, 4).selectExpr("if(id % 4 = 0, 'TOYS', 'Toys ') AS category", "spark_partition_id() AS part")
    rows = rows.localCheckpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = clean.unify_spelling(rows, "category").selectExpr("category", "part", "spark_partition_id() AS now").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(got) == 40 and all(r.category == "Toys" and r.part == r.now for r in got)


def test_compaction_of_compressed_lines_goes_by_their_text(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('line ', id, repeat(' and more', 9)) AS value", "'a' AS k")
    rows.coalesce(1).write.partitionBy("k").text(str(tmp_path / "source"), compression="gzip")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which puts small files together again
    try:
        target = compact_lines(spark, str(tmp_path / "source"), str(tmp_path / "target"), ["k"], 10000)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    merged = spark.read.schema("value STRING, k STRING").text(target)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, rows.collect()))
    assert 1 < folder_files(merged, ["k"]).first().file_count <= 5  # about 43,000 bytes of text


def test_compaction_keeps_lines_and_limits_files(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('line ', id) AS value", "if(id % 4 = 0, 'x/y=1', '007') AS k")
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    for _ in range(2):
        rows.repartition(5).write.mode("append").partitionBy("k").text(source)
    read = spark.read.schema("value STRING, k STRING")
    for limit, most in ((1 << 20, {1}), (2000, {1, 2, 3})):
        merged = read.text(compact_lines(spark, source, target, ["k"], limit))
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, rows.union(rows).collect()))
        assert {r.file_count for r in folder_files(merged, ["k"]).collect()} <= most | ({4} if limit == 2000 else set())
