"""Publishing by whole runs, replacing tables, and ranks over ranges of rows."""

import pytest
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.operators import catalog
from tablemart.operators.partitions import append_rows
from tablemart.operators.ranking import number_rows
from tablemart.plans import etl


@pytest.fixture(autouse=True)
def no_earlier_views(spark):
    """Temporary views belong to the session, so the listing of every database has them."""
    for t in spark.catalog.listTables():
        if t.isTemporary:
            spark.catalog.dropTempView(t.name)


def _content(spark, db):
    return {t: sorted(map(repr, spark.table(f"{db}.{t}").collect())) for t, *_ in etl.PUBLISHED_TABLES}


@pytest.mark.parametrize("output", ["detail", "category_stats", "region_stats", "category_region_stats"])
def test_a_failed_run_leaves_all_tables(spark, small_dir, tmp_path, output):
    sales = spark.read.parquet(f"{small_dir}/sale_rows.parquet")
    db, folder = f"failing_{output}", str(tmp_path / "runs")
    etl.publish_sales_run(spark, sales.where("sale_id % 2 = 0"), folder, db)
    before = _content(spark, db)

    def fail(name):
        if name == output:
            raise OSError("made-up failure of the test")

    with pytest.raises(OSError):
        etl.publish_sales_run(spark, sales, folder, db, written=fail)
    assert _content(spark, db) == before
    assert {t.name for t in spark.catalog.listTables(db)} == set(before)
    if output == "detail":
        etl.publish_sales_run(spark, sales, folder, db)
        assert len(_content(spark, db)["sales_transformed"]) == sales.count()
        assert {t.name for t in spark.catalog.listTables(db)} == set(before)


def _detail_bytes(folder):
    return sum(p.stat().st_size for p in folder.glob("run-*/sales/category=*/region=*/part-*"))


def _sales(spark, n):
    """Made-up sales of one category and region."""
    made = ("id AS sale_id", "concat('pen ', id % 7) AS product_name", "'A' AS category", "id % 100 / 4D AS price", "int(id % 9) AS quantity")
    rest = ("'2024-01-05' AS sale_date", "'N' AS region", "'a.csv' AS source_file", "timestamp'2025-01-01' AS loaded_at")
    return spark.range(n).selectExpr(*made, *rest)


def _text_bytes(sales):
    line = F.to_json(F.struct(*etl.published_detail(etl.enrich_sales(sales)).drop(*etl.DETAIL_KEYS).columns))
    return etl.published_detail(etl.enrich_sales(sales)).agg(F.sum(F.octet_length(line) + 1)).first()[0]


def test_repeated_runs_store_their_detail_compressed(spark, tmp_path):
    sales = _sales(spark, 5000)
    for _ in range(2):
        etl.publish_sales_run(spark, sales, str(tmp_path), "compressed")
    assert 0 < _detail_bytes(tmp_path) < 2 * _text_bytes(sales) / 3
    assert spark.table("compressed.sales_transformed").count() == 5000


def test_a_failed_run_leaves_little_behind(spark, tmp_path):
    sales = _sales(spark, 5000)

    def fail(name):
        if name == "detail":
            raise OSError("made-up failure of the test")

    with pytest.raises(OSError):
        etl.publish_sales_run(spark, sales, str(tmp_path), "left_behind", written=fail)
    assert 0 < _detail_bytes(tmp_path) < _text_bytes(sales) / 3


def test_tables_keep_their_names_if_one_cannot_be_replaced(spark):
    for name, value in (("a", 1), ("b", 2), ("new_a", 3)):
        catalog.save_as_table(spark, spark.range(value), "replacing", name, view=False)
    with pytest.raises(Exception, match="new_b"):
        catalog.replace_tables(spark, "replacing", {"a": "new_a", "b": "new_b"})
    assert {t.name: spark.table(f"replacing.{t.name}").count() for t in spark.catalog.listTables("replacing")} == {"a": 1, "b": 2, "new_a": 3}
    catalog.replace_tables(spark, "replacing", {"a": "new_a"})
    assert {t.name: spark.table(f"replacing.{t.name}").count() for t in spark.catalog.listTables("replacing")} == {"a": 3, "b": 2}


def test_appended_partitions_need_no_recovery(spark, small_dir, tmp_path):
    detail = etl.published_detail(etl.enrich_sales(spark.read.parquet(f"{small_dir}/sale_rows.parquet")))
    catalog.register_external(spark, "appending", "detail", schemas.DETAIL, str(tmp_path / "detail"), partition_by=etl.DETAIL_KEYS, recover=False)
    append_rows(spark, "appending", "detail", detail)
    assert spark.table("appending.detail").count() == detail.count()


def test_ranks_and_totals_within_groups(spark):
    rows = [(k % 3 and "ab"[k % 2] or None, k * 37 % 101, k % 7) for k in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, n int").repartition(5)
    got = number_rows(df, [F.desc("v"), F.col("n")], "g", "n").collect()
    assert len(got) == len(rows)
    for group in {r[0] for r in rows}:
        ranked = sorted((r for r in got if r.g == group), key=lambda r: r["rank"])
        assert [(r.v, r.n) for r in ranked] == sorted(((v, n) for g, v, n in rows if g == group), key=lambda r: (-r[0], r[1]))
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r.total_before for r in ranked] == [sum(r.n for r in ranked[:i]) for i in range(len(ranked))]
    assert number_rows(df.limit(0), [F.col("v")]).count() == 0
