"""Streaming jobs survive a stop and restart without loss or duplication."""

import datetime
import os

from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.operators import reports
from tablemart.operators.enrich import enrich_sales
from tablemart.plans import etl
from tablemart.sources import landed
from tablemart.streaming import sales_stream as ss


def _sales(spark):
    # Made-up sales rows for the test: repeats, NULL keys and a NaN price.
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(60):
        rows.append((i % 40, f"p{i % 7}", [None, "", "A", "B"][i % 4], float("nan") if i == 5 else 10.0 + i,
                     i % 5, "2024-01-02", ["N", "S", ""][i % 3], f"f{i % 3}", base + datetime.timedelta(hours=i)))
    return spark.createDataFrame(rows, schemas.SALE_ROWS)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _waves(df, src, cuts):
    ts = F.col("loaded_at")
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > F.lit(lo))
        if hi is not None:
            cond = cond & (ts <= F.lit(hi))
        df.where(cond).write.mode("append").parquet(src)
        yield
        lo = hi


CUTS = [datetime.datetime(2024, 1, 1, 20), datetime.datetime(2024, 1, 2, 10)]


def test_streaming_etl_restart_exactly_once(spark, tmp_path):
    rows = _sales(spark)
    src, detail, cp = str(tmp_path / "src"), str(tmp_path / "detail"), str(tmp_path / "cp")
    for _ in _waves(rows, src, CUTS):
        _run(ss.start_sales_etl_stream(spark, src, detail, cp))
    _run(ss.start_sales_etl_stream(spark, src, detail, cp))
    got = sorted(map(repr, etl.read_detail(spark, detail).collect()))
    batch = str(tmp_path / "batch")
    etl.run_sales_etl(spark, rows, batch)
    assert got == sorted(map(repr, etl.read_detail(spark, batch).collect()))
    assert len(got) == 60


def test_streaming_pair_totals_equal_batch(spark, tmp_path):
    rows = _sales(spark)
    src, totals, cp = str(tmp_path / "src"), str(tmp_path / "totals"), str(tmp_path / "cp")
    for _ in _waves(rows, src, CUTS):
        _run(ss.start_pair_totals_stream(spark, src, totals, cp))
    got = sorted(map(repr, ss.read_pair_totals(spark, totals).collect()))
    expected = sorted(map(repr, reports.category_region_stats(enrich_sales(rows)).collect()))
    assert got == expected


def test_streaming_landed_ingest_each_file_once(spark, tmp_path):
    base = datetime.datetime(2024, 1, 1)
    lines = []
    for f in range(4):
        landed_at = base + datetime.timedelta(days=f // 2)  # two files land at the same instant
        lines.append((f * 100, f"in/{f}.csv", 1, "id,product_name,category,price,quantity,sale_date,region", landed_at))
        for n in range(2, 6):
            line = f"{f}{n},x,c,1.5,{n},2024-01-0{n},N" if n != 3 else f"{f}{n},x,c,abc,1,2024-01-01,N"
            lines.append((f * 100 + n, f"in/{f}.csv", n, line, landed_at))
    df = spark.createDataFrame(lines, ss.LANDED_LINES_SCHEMA)
    src, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    for day in (0, 1):
        df.where(F.col("landed_at") == F.lit(base + datetime.timedelta(days=day))).write.mode("append").parquet(src)
        _run(ss.start_landed_ingest_stream(spark, src, out, cp))
    _run(ss.start_landed_ingest_stream(spark, src, out, cp))
    got = sorted(map(tuple, ss.read_ingested_records(spark, out).collect()))
    assert got == sorted(map(tuple, landed.parse_landed_lines(df).collect()))
    assert len(got) == 16
    q = sorted(map(tuple, ss.read_ingested_quarantine(spark, out).collect()))
    assert q == sorted(map(tuple, landed.quarantine_landed_lines(df).collect()))
    assert len(q) == 4


def test_files_of_any_age_are_read(spark, tmp_path):
    rows = _sales(spark).limit(30)
    src, detail, cp = tmp_path / "src", str(tmp_path / "detail"), str(tmp_path / "cp")
    rows.coalesce(1).write.parquet(str(src))
    _run(ss.start_sales_etl_stream(spark, str(src), detail, cp))
    before = set(src.glob("*.parquet"))
    rows.coalesce(1).write.mode("append").parquet(str(src))
    (late,) = set(src.glob("*.parquet")) - before
    ten_days_ago = datetime.datetime.now().timestamp() - 10 * 86400
    os.utime(late, (ten_days_ago, ten_days_ago))
    _run(ss.start_sales_etl_stream(spark, str(src), detail, cp))
    assert etl.read_detail(spark, detail).count() == 60
