"""A created table starts empty, and column lists are checked strictly."""

import pytest

from tablemart import schemas
from tablemart.operators import catalog
from tablemart.plans import jobs, monthly
from tablemart.sources.files import land_csv, read_csv

ROW = [(1, "pen", 1.5, "2024-01-02", 2024, 1)]


@pytest.mark.parametrize("storage", ["parquet", "orc", "textfile"])
def test_files_at_the_default_place_are_not_read(spark, tmp_path, storage):
    db = f"starts_{storage}"
    catalog.create_database(spark, db, str(tmp_path / "db"))
    left = tmp_path / "db" / "t" / "year=2024" / "month=1"
    left.mkdir(parents=True)
    (left / "old").write_text("left by something else")
    monthly.create_monthly_table(spark, db, "t", storage=storage)
    assert spark.table(f"{db}.t").count() == 0
    monthly.fill_by_partition(spark, db, "t", spark.createDataFrame(ROW, schemas.MONTHLY))
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == ROW
    assert (left / "old").read_text() == "left by something else"


def test_replaced_table_loses_unregistered_folders(spark, tmp_path):
    place = str(tmp_path / "t")
    monthly.create_monthly_table(spark, "replaced_db", "t", location=place)
    rows = spark.createDataFrame(ROW, schemas.MONTHLY)
    rows.withColumnRenamed("year", "year").write.partitionBy("year", "month").mode("append").parquet(place)
    monthly.create_monthly_table(spark, "replaced_db", "t", location=place)
    catalog.recover_partitions(spark, "replaced_db", "t")
    assert spark.table("replaced_db.t").count() == 0


def test_foreign_folder_is_refused(spark, tmp_path):
    (tmp_path / "notes").write_text("not a table")
    with pytest.raises(catalog.CatalogError):
        monthly.create_monthly_table(spark, "foreign_db", "t", location=str(tmp_path))
    assert (tmp_path / "notes").read_text() == "not a table"


@pytest.mark.parametrize("columns", ["bigint", "a:int", "struct<a:int>"])
def test_types_are_no_column_lists(spark, columns):
    with pytest.raises(Exception):
        catalog.parse_columns(spark, columns)


def test_column_lists(spark):
    parsed = catalog.parse_columns(spark, "id BIGINT, `a b` DECIMAL(10,2), m MAP<STRING, INT>")
    assert parsed.fieldNames() == ["id", "a b", "m"]


def test_landed_csv_keeps_line_breaks_and_quotes(spark, tmp_path):
    text = 'two\nlines, "quoted" and a back\\slash \\N'
    row = (1, text, "A", 1.0, 2, "2024-01-02", "N")
    land_csv(spark.createDataFrame([row], schemas.SALES_CSV), str(tmp_path / "csv"))
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "csv"), schemas.SALES_CSV).collect()] == [row]


def test_literal_rows_replace_only_their_partitions(spark, small_dir):
    got = jobs.insert_literal_rows(spark, small_dir)
    assert sorted(r.id for r in got.where("year = 2024 AND month <= 2").collect()) == [1, 2, 3, 4, 5]
    others = "NOT (year = 2024 AND month <= 2)"
    assert got.where(others).count() == jobs.monthly_rows(spark, small_dir).where(others).count()


def test_repeated_publishing_leaves_nothing_stale(spark, small_dir):
    got = jobs.publish_twice_is_stable(spark, small_dir)
    detail = got.where("table_name = 'sales_transformed'")
    pairs = jobs.write_partitioned_detail(spark, small_dir)
    assert sorted(map(repr, detail.select("category", "region", "row_count").collect())) == sorted(map(repr, pairs.collect()))
