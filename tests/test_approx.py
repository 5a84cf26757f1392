"""Approximate reports stay within their allowed error of the exact answer."""

import math

import duckdb
import pytest

from tablemart.plans import jobs


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_distinct_products_within_five_percent(spark, mid_dir, odd_dir, which):
    d = mid_dir if which == "mid" else odd_dir
    exact = {
        c: (n, k)
        for c, n, k in duckdb.sql(
            f"SELECT category, count(*), count(DISTINCT product_name) FROM '{d}/sale_rows.parquet' GROUP BY 1"
        ).fetchall()
    }
    got = {r.category: (r.row_count, r.approx_products) for r in jobs.approx_distinct_products_by_category(spark, d).collect()}
    assert set(got) == set(exact)
    for c, (n, k) in exact.items():
        assert got[c][0] == n
        assert abs(got[c][1] - k) <= max(1, 0.05 * k), (c, got[c], k)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_amount_quantiles_within_one_percent_of_rank(spark, mid_dir, odd_dir, which):
    d = mid_dir if which == "mid" else odd_dir
    amounts: dict = {}
    for region, price, qty in duckdb.sql(f"SELECT region, price, quantity FROM '{d}/sale_rows.parquet'").fetchall():
        amounts.setdefault(region, [])
        if price is not None and qty is not None and not math.isnan(price * qty):
            amounts[region].append(price * qty)
    got = {r.region: r for r in jobs.approx_sale_amount_quantiles_by_region(spark, d).collect()}
    assert set(got) == set(amounts)
    for region, vals in amounts.items():
        vals.sort()
        n = len(vals)
        r = got[region]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert v is None
                continue
            exact_rank = math.ceil(q * n)
            assert v in vals, (region, q, v)
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)  # ranks this value occupies
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (region, q, v, exact_rank, lo, hi)
