"""Product classes, revenue as known, the daily forecast, column profiles and
repeated loads, each against plain Python over the same rows."""

import datetime
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tablemart.operators.profile import profile_table
from tablemart.plans import jobs

UTC = datetime.timezone.utc


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return [r.asDict() | {"loaded_at": r.loaded_at.astimezone(UTC)} for r in jobs.sale_rows(spark, data_dir).collect()]


def _date(text):
    try:
        return datetime.date.fromisoformat(text) if text and len(text) == 10 and text[4] == text[7] == "-" else None
    except ValueError:
        return None


def _cents(amounts):
    return float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _amount(r):
    if r["price"] is None or r["quantity"] is None or not math.isfinite(r["price"]):
        return None
    return Decimal(repr(r["price"])) * r["quantity"]


def test_product_classes(spark, data_dir, sales):
    amounts = defaultdict(list)
    for r in sales:
        if _amount(r) is not None:
            amounts[r["product_name"]].append(_amount(r))
    revenue = {p: _cents(a) for p, a in amounts.items()}
    ranked = sorted(revenue, key=lambda p: (-revenue[p], p is not None, (p or "").encode()))
    total = sum(Decimal(repr(v)) for v in revenue.values() if v > 0)
    expected, before = {}, Decimal(0)
    for rank, p in enumerate(ranked, 1):
        label = "C" if revenue[p] <= 0 or before >= total * 95 / 100 else "A" if before < total * 80 / 100 else "B"
        before += max(Decimal(repr(revenue[p])), 0)
        expected[p] = (revenue[p], rank, pytest.approx(float(before / total)), label)
    got = jobs.product_abc_classes(spark, data_dir).collect()
    assert len(got) == len(expected)
    assert {r.product_name: tuple(r)[1:] for r in got} == expected


def test_revenue_as_known(spark, data_dir, sales):
    expected = {}
    closing = {(r["loaded_at"].year, r["loaded_at"].month) for r in sales}
    for month in closing:
        known = {}
        for r in sales:
            if (r["loaded_at"].year, r["loaded_at"].month) <= month:
                known[r["sale_id"]] = max(known.get(r["sale_id"], r), r, key=lambda x: x["loaded_at"])
        groups = defaultdict(list)
        for r in known.values():
            sold = _date(r["sale_date"])
            groups[sold and sold.replace(day=1)].append(_amount(r))
        for sold, amounts in groups.items():
            known_amounts = [a for a in amounts if a is not None]
            expected[datetime.date(*month, 1), sold] = (len(amounts), _cents(known_amounts) if known_amounts else None)
    got = jobs.monthly_revenue_as_known(spark, data_dir).collect()
    assert len(got) == len(expected)
    assert {(r.closing_month, r.sale_month): (r.sale_count, r.total_revenue) for r in got} == expected


def test_forecast(spark, data_dir, sales):
    month, following = datetime.date(2025, 12, 1), datetime.date(2026, 1, 1)
    latest = {}
    for r in sales:
        latest[r["sale_id"]] = max(latest.get(r["sale_id"], r), r, key=lambda x: x["loaded_at"])
    counts = defaultdict(Counter)
    for r in latest.values():
        if _date(r["sale_date"]):
            counts[(r["category"] or "").strip(" ").lower() or None][_date(r["sale_date"])] += 1
    expected = {}
    for category, days in counts.items():
        if min(days) < month:
            weeks = min(8, -(-(month - min(days)).days // 7))
            for k in range((following - month).days):
                day = month + datetime.timedelta(days=k)
                same = [day - datetime.timedelta(days=7 * w) for w in range(1, 14)]
                mean = sum(days[d] for d in [d for d in same if d < month][:8]) / weeks
                expected[category, day] = (pytest.approx(mean), days[day])
    got = jobs.forecast_daily_sales(spark, data_dir).collect()
    assert len(got) == len(expected)
    assert {(r.category, r.day): (r.forecast, r.actual) for r in got} == expected


def test_profile(spark, data_dir, sales):
    def same(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value + 0 if isinstance(value, float) else value

    got = {r.column_name: r for r in jobs.profile_sales_table(spark, data_dir).collect()}
    assert sorted(got, key=lambda name: got[name].position) == list(sales[0])
    for name, r in got.items():
        values = [row[name] for row in sales]
        counts = Counter(same(v) for v in values if v is not None)
        text = name in ("product_name", "category", "sale_date", "region", "source_file")
        blank = sum(v is not None and not v.strip(" ") for v in values) if text else None
        top = max(counts.values(), default=0)
        assert (r.null_count, r.blank_count, r.distinct_count, r.top_count) == (values.count(None), blank, len(counts), top), name
        if text:
            assert counts[r.top_value] == top
            assert (r.least_value, r.greatest_value) == (min(counts, key=str.encode), max(counts, key=str.encode))


def test_profile_reads_one_column_at_a_time(spark, tmp_path):
    spark.range(9).selectExpr("id AS a", "id % 2 AS b", "if(id = 3, NULL, '') AS c").write.parquet(str(tmp_path / "t"))
    got = profile_table(spark.read.parquet(str(tmp_path / "t")))
    assert [tuple(r)[1:7] for r in got.orderBy("position").collect()] == [("a", 0, None, 9, "8", 1), ("b", 0, None, 2, "0", 5), ("c", 1, 8, 1, "", 8)]
    read = re.findall(r"ReadSchema: struct<([^>]*)>", got._jdf.queryExecution().toString())
    assert read and all("," not in columns for columns in read)


def test_repeated_loads(spark, data_dir):
    loads = sorted(jobs.dated_loads(spark, data_dir).collect(), key=lambda r: (r.requested_at, r.request_id))
    stored = defaultdict(list)
    for r in loads:
        if r.overwrite:
            stored[r.year, r.month].clear()
        stored[r.year, r.month].append(r)
    rows = Counter(r.file_path for r in jobs.read_table_files(spark, data_dir, "load_files").select("file_path").collect())
    by_file = defaultdict(list)
    for standing in stored.values():
        for r in standing:
            by_file[r.file_path].append(r)
    expected = {
        f: (len(s), sorted(r.request_id for r in s), len({(r.year, r.month) for r in s}), rows[f], rows[f] * (len(s) - 1))
        for f, s in by_file.items()
        if len(s) > 1 and rows[f]
    }
    got = jobs.double_loaded_files(spark, data_dir).collect()
    assert {r.file_path: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
