"""Rows of the listing and preview jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablemart.operators.topk import preview_rows
from tablemart.plans import etl, jobs
from tests.oracle_compare import compare


def test_listings_agree_with_the_described_tables(spark, small_dir):
    described = {(r.database, r.table_name, r.storage) for r in jobs.create_tables_from_definitions(spark, small_dir).collect()}
    assert described
    tables = [tuple(r) for r in jobs.list_tables(spark, small_dir).collect()]
    assert sorted(tables) == sorted((d, t) for d, t, _ in described)
    properties = jobs.table_location_and_properties(spark, small_dir).collect()
    assert {(r.database, r.table_name, r.storage) for r in properties} == described
    names = [r.namespace for r in jobs.list_databases(spark, small_dir).collect()]
    assert len(names) == len(set(names)) and {d for d, _ in tables} | {"default"} <= set(names)


def test_preview_returns_whole_rows_of_the_table(spark, small_dir):
    sales = jobs.sale_rows(spark, small_dir)
    got = preview_rows(sales, 5)
    assert got.columns == sales.columns and got.count() == 5
    assert got.exceptAll(sales).count() == 0


def test_landed_lines_are_published_with_amounts(spark, small_dir):
    got = jobs.landing_to_published_detail(spark, small_dir)
    assert got.count() == jobs.read_sales_csv(spark, small_dir).count()
    wrong = "price * quantity IS DISTINCT FROM total_sale_amount AND NOT isnan(price)"
    assert got.where(wrong).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_inspection_counts_and_shows_the_published_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.inspect_table(spark, data_dir).persist()
    sizes = got.withColumn("sample_size", F.size("sample_rows").cast("long")).drop("sample_rows")
    ok, message = compare(sizes, data_dir, Path(__file__).with_name("inspected_tables.sql").read_text())
    assert ok, message
    columns = {table: schema.fieldNames() for table, schema, *_ in etl.PUBLISHED_TABLES}
    for row in got.collect():
        assert all(sorted(json.loads(r)) == sorted(columns[row.table_name]) for r in row.sample_rows)
