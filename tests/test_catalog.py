"""Catalog behaviour: external tables keep their files, partitions are
discovered and recovered, definitions are validated and applied in order."""

import os

import pytest
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.operators import catalog
from tablemart.operators.enrich import enrich_sales, published_detail
from tablemart.plans import definitions, etl
from tablemart.sources.files import write_files

# Made-up sales rows for the test, with awkward partition values.
SALES = [
    (1, "pen", "007", 1.5, 2, "2024-01-02", "a/b=c", "f1", None),
    (2, "cup", "", 120.0, 1, "2024-01-03", "Zone=7", "f1", None),
    (3, "mug", None, 600.0, 1, "bad", "é s%:#", "f2", None),
    (4, "ink", "Office", None, 3, "2024-02-29", "North", "f2", None),
]


@pytest.fixture(scope="module")
def detail(spark):
    rows = spark.createDataFrame(SALES, schemas.SALE_ROWS)
    return published_detail(enrich_sales(rows))


def _pairs(df):
    return sorted((repr(r.category), repr(r.region), r.n) for r in df.groupBy("category", "region").agg(F.count("*").alias("n")).collect())


def test_external_table_drop_keeps_files(spark, detail, tmp_path):
    path = str(tmp_path / "detail")
    write_files(detail, path, partition_by=["category", "region"])
    catalog.register_external(spark, "ext_db", "sales_transformed", schemas.DETAIL, path, partition_by=["category", "region"])
    before = _pairs(spark.table("ext_db.sales_transformed"))
    files_before = sorted(os.path.relpath(os.path.join(r, f), path) for r, _, fs in os.walk(path) for f in fs)
    catalog.drop_table(spark, "ext_db", "sales_transformed")
    assert not catalog.table_exists(spark, "ext_db", "sales_transformed")
    files_after = sorted(os.path.relpath(os.path.join(r, f), path) for r, _, fs in os.walk(path) for f in fs)
    assert files_after == files_before
    catalog.register_external(spark, "ext_db", "sales_transformed", schemas.DETAIL, path, partition_by=["category", "region"])
    assert _pairs(spark.table("ext_db.sales_transformed")) == before
    assert sum(n for *_, n in before) == 4
    listing = sorted(r.partition for r in catalog.show_partitions(spark, "ext_db", "sales_transformed").collect())
    assert "category=007/region=a%2Fb%3Dc" in listing
    assert "category=__HIVE_DEFAULT_PARTITION__/region=Zone%3D7" in listing
    assert "category=__HIVE_DEFAULT_PARTITION__/region=é s%25%3A%23" in listing


def test_recover_adds_new_folders(spark, detail, tmp_path):
    path = str(tmp_path / "detail")
    write_files(detail.where("sale_id <= 2"), path, partition_by=["category", "region"])
    catalog.register_external(spark, "rec_db", "t", schemas.DETAIL, path, partition_by=["category", "region"])
    write_files(detail.where("sale_id > 2"), path, mode="append", partition_by=["category", "region"])
    assert spark.table("rec_db.t").count() == 2
    catalog.recover_partitions(spark, "rec_db", "t")
    assert spark.table("rec_db.t").count() == 4


def test_publish_registers_all_four_outputs(spark, detail, tmp_path):
    rows = spark.createDataFrame(SALES, schemas.SALE_ROWS)
    out = etl.run_sales_etl(spark, rows, str(tmp_path / "sales"))
    etl.publish_sales_tables(spark, out.detail, "pub_db")
    report = {r.table_name: (r.is_partitioned, r.partition_count, r.row_count) for r in etl.published_table_report(spark, "pub_db").collect()}
    assert report == {
        "sales_transformed": (True, 4, 4),
        "sales_category_stats": (False, 0, 4),
        "sales_region_stats": (False, 0, 4),
        "sales_category_region_stats": (True, 3, 4),
    }
    cols = catalog.describe_columns(spark, "pub_db", "sales_transformed")
    assert [c["column_name"] for c in cols] == schemas.DETAIL.fieldNames()
    assert [c["is_partition"] for c in cols] == [False] * 7 + [True, True]
    etl.publish_sales_tables(spark, out.detail, "pub_db")
    assert spark.table("pub_db.sales_transformed").count() == 4


def test_create_table_keep_and_replace(spark):
    catalog.create_table(spark, "ct_db", "t", "id INT, v STRING", "year INT", comment="first", properties={"created_by": "a"})
    spark.sql("INSERT INTO ct_db.t PARTITION (year = 1) SELECT 1, 'x'")
    catalog.create_table(spark, "ct_db", "t", "id INT", "year INT", if_exists="keep")
    assert spark.table("ct_db.t").count() == 1
    catalog.create_table(spark, "ct_db", "t", "id INT, v STRING", "year INT", comment="second", properties={"created_by": "b"})
    assert spark.table("ct_db.t").count() == 0
    assert spark.catalog.getTable("ct_db.t").description == "second"
    assert catalog.table_properties(spark, "ct_db", "t")["created_by"] == "b"
    with pytest.raises(catalog.CatalogError):
        catalog.create_table(spark, "ct_db", "u", "id INT", "year INT", storage="avro")
    with pytest.raises(catalog.CatalogError):
        catalog.create_table(spark, "ct_db", "u", "id INT, year INT", "year INT")


def test_external_location_replaced_with_its_data(spark, tmp_path):
    loc = str(tmp_path / "ext")
    catalog.create_table(spark, "loc_db", "t", "id INT", "year INT", location=loc)
    spark.sql("INSERT INTO loc_db.t PARTITION (year = 1) SELECT 1")
    assert catalog.table_type(spark, "loc_db", "t") == "EXTERNAL"
    catalog.create_table(spark, "loc_db", "t", "id INT", "year INT", location=loc)
    spark.sql("INSERT INTO loc_db.t PARTITION (year = 1) SELECT 2")
    assert [r.id for r in spark.table("loc_db.t").collect()] == [2]


def test_definitions_validity(spark, tmp_path):
    # Made-up table definitions for the test.
    rows = [
        (1, "d_one", "a", "id INT, tags ARRAY<STRING>, m MAP<STRING,STRING>, p DECIMAL(12,2)", "dt STRING", None, None, "c1", "me"),
        (2, "d_one", "b", "id INT", "", "parquet", None, None, "me"),
        (3, "d_one", "c", "id INT, amount MONEY", "year INT", "parquet", None, None, "me"),
        (4, "d_one", "d", "id INT", "ID INT", "parquet", None, None, "me"),
        (5, "d_one", "e", "id INT", "year INT", "avro", None, None, "me"),
        (6, "D_ONE", "A", "`order` INT, `select` STRING", "`group` STRING", "TextFile", "loc/a", "c2", "you"),
        (7, "d_two", "f", "id INT", "year INT", "ORC", None, None, "me"),
        (8, "d_three", "two words", "id INT", "year INT", None, None, None, "me"),
        (9, "d_three", " g ", "id INT", "year INT", None, None, None, "me"),
        (10, "d_thré", "g", "id INT", "year INT", None, None, None, "me"),
        (11, "d_three", "h", "bigint", "year INT", None, None, None, "me"),
        (12, "d_three", "h", "a:int", "year INT", None, None, None, "me"),
        (13, "d_three", "h", "id BIGINT NOT NULL", "year INT", None, None, None, "me"),
        (14, "d_three", "h", "id BIGINT", "year INT COMMENT 'x'", None, None, None, "me"),
    ]
    defs = spark.createDataFrame(
        rows,
        "def_id BIGINT, database STRING, table_name STRING, columns STRING, partition_columns STRING, "
        "storage STRING, location STRING, comment STRING, created_by STRING",
    )
    outcomes = definitions.create_tables_from_definitions(
        spark, defs, database_of=lambda n: "defs_" + n.strip().lower(), location_of=lambda p: str(tmp_path / p)
    )
    assert [o.applied for o in outcomes] == [True, False, False, False, False, True, True] + [False] * 7
    assert not spark.catalog.databaseExists("defs_d_three")
    cols = catalog.describe_columns(spark, "defs_d_one", "a")
    assert [(c["column_name"], c["data_type"], c["is_partition"]) for c in cols] == [
        ("order", "int", False), ("select", "string", False), ("group", "string", True)
    ]
    assert catalog.table_storage(spark, "defs_d_one", "a") == "textfile"
    assert catalog.table_type(spark, "defs_d_one", "a") == "EXTERNAL"
    assert spark.catalog.getTable("defs_d_one.a").description == "c2"
    assert catalog.table_storage(spark, "defs_d_two", "f") == "orc"


def test_from_rows_coerces_literals(spark):
    from tablemart.sources.files import from_rows

    df = from_rows(spark, [(1, "a", 3, "2024-01-01", 2024, 1), (2, None, 1.5, None, "2024", "2")], "id BIGINT, product STRING, amount DOUBLE, sale_date STRING, year INT, month INT")
    assert [tuple(r) for r in df.collect()] == [(1, "a", 3.0, "2024-01-01", 2024, 1), (2, None, 1.5, None, 2024, 2)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_from_rows_refuses_values_that_do_not_fit(spark, ansi):
    from tablemart.sources.files import from_rows

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for value in ("x", 2**40, "1.5.2"):
            with pytest.raises(Exception, match="no int for column n"):
                from_rows(spark, [(1,), (value,)], "n INT").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_save_as_table_replaces_and_exposes_view(spark, detail):
    first = catalog.save_as_table(spark, detail, "sat_db", "sales_transformed", partition_by=["category", "region"])
    again = catalog.save_as_table(spark, detail, "sat_db", "sales_transformed", partition_by=["category", "region"])
    assert again.count() == first.count() == 4
    assert again.columns[-2:] == ["category", "region"]
    assert spark.sql("SELECT count(*) AS n FROM sales_transformed_temp_view").first().n == 4
    names = [r.tableName for r in catalog.show_tables(spark, "sat_db").collect()]
    assert names == ["sales_transformed"]


def test_workspace_names_and_drop(spark):
    from tablemart.session import Workspace

    ws = Workspace(spark, "unit")
    other = Workspace(spark, "unit")
    phys = ws.create_database("Sample_DB")
    other.create_database("sample_db")
    assert ws.logical(phys) == "sample_db" and other.logical(phys) is None
    assert ws.path("a", "b").startswith(ws.root) and ws.root != other.root
    ws.drop()
    assert ws.databases() == [] and len(other.databases()) == 1
    other.drop()
