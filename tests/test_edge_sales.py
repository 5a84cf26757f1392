"""Edge cases of the sales reports on a small CSV that the test writes:
band boundaries, NULL and bad fields, path-unsafe partition values."""

import math

import pytest

from tablemart import schemas
from tablemart.operators import reports
from tablemart.operators.enrich import enrich_sales, published_detail
from tablemart.plans import etl
from tablemart.sources.files import read_csv

EDGE_CSV = """id,product_name,category,price,quantity,sale_date,region
1,at-500,A,500.00,1,2024-02-29,N
2,under-500,A,499.99,2,2024-03-01,N
3,at-100,A,100.00,3,2024-03-02,S
4,under-100,B,99.99,4,2024-03-03,S
5,no-price,B,,5,2024-03-04,S
6,no-quantity,B,10.00,,2024-03-05,N
7,bad-date,B,1.00,1,2024-02-30,N
8,"comma, name",007,2.50,2,2024-03-06,a/b=c
9,no-category,,4.02,1,2024-03-07,N
10,bad-price,C,abc,1,2024-03-08,S
"""

CSV_SCHEMA = "id INT, product_name STRING, category STRING, price DOUBLE, quantity INT, sale_date STRING, region STRING"


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("edge")
    (d / "sales.csv").write_text(EDGE_CSV)
    return enrich_sales(read_csv(spark, str(d / "sales.csv"), CSV_SCHEMA))


def _nan_eq(a, b):
    return (a is None and b is None) or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b)) or a == b


def test_every_row_kept_and_enriched(edge):
    rows = {r.id: r for r in edge.collect()}
    assert len(rows) == 10
    assert [rows[i].price_category for i in range(1, 11)] == ["Expensive", "Medium", "Medium"] + ["Cheap"] * 7
    assert [i for i in rows if rows[i].total_sale_amount is None] == [5, 6, 10]
    assert [i for i in rows if rows[i].sale_date is None] == [7]
    assert rows[8].product_name == "comma, name" and rows[8].category == "007"


def test_category_stats_edge(edge):
    got = [tuple(r) for r in reports.category_stats(edge).collect()]
    assert got == [
        (None, 1, 1, 4.02, 4.02),
        ("007", 1, 2, 2.5, 5.0),
        ("A", 3, 6, 366.66, 1799.98),
        ("B", 4, 10, 37.0, 400.96),
        ("C", 1, 1, None, None),
    ]


def test_region_stats_edge(edge):
    got = [tuple(r) for r in reports.region_stats(edge).collect()]
    assert got == [("N", 5, 1505.0, 376.25), ("S", 4, 699.96, 349.98), ("a/b=c", 1, 5.0, 5.0)]


def test_group_counts_sum_to_input(edge):
    assert sum(r.sale_count for r in reports.category_region_stats(edge).collect()) == 10


def test_partitioned_round_trip_keeps_awkward_values(spark, edge, tmp_path):
    out = str(tmp_path / "sales")
    etl.run_sales_etl(spark, edge.withColumnRenamed("id", "sale_id"), out)
    back = etl.read_detail(spark, out)
    cats = sorted((r.category or "<null>") for r in back.select("category").distinct().collect())
    assert cats == ["007", "<null>", "A", "B", "C"]
    regions = {r.region for r in back.select("region").distinct().collect()}
    assert "a/b=c" in regions
    expected = sorted(tuple(r) for r in published_detail(edge.withColumnRenamed("id", "sale_id")).collect())
    assert sorted(tuple(r) for r in back.select(*schemas.DETAIL.fieldNames()).collect()) == expected
    cat = {r.category: r for r in spark.read.schema(schemas.CATEGORY_STATS).json(out + "_category_stats").collect()}
    assert cat["A"].avg_price == 366.66 and cat["C"].avg_price is None


def test_empty_detail_folder_reads_as_no_rows(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    assert etl.read_detail(spark, str(empty)).count() == 0


def test_land_csv_modes(spark, edge, tmp_path):
    from pyspark.errors import AnalysisException

    from tablemart.sources.files import land_csv

    out = str(tmp_path / "landed")
    rows = edge.select("id", "product_name", "category", "price", "quantity", "region")
    land_csv(rows, out, mode="error")
    before = sorted(p.name for p in (tmp_path / "landed").iterdir())
    with pytest.raises(AnalysisException):
        land_csv(rows.limit(1), out, mode="error")
    assert sorted(p.name for p in (tmp_path / "landed").iterdir()) == before
    land_csv(rows.limit(2), out, mode="overwrite")
    back = read_csv(spark, out, "id INT, product_name STRING, category STRING, price DOUBLE, quantity INT, region STRING")
    assert back.count() == 2
    full = tmp_path / "full"
    land_csv(rows, str(full), mode="overwrite")
    again = read_csv(spark, str(full), "id INT, product_name STRING, category STRING, price DOUBLE, quantity INT, region STRING")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows.collect()))
