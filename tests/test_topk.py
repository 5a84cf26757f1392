"""Top-k ordering against a plain Python sort: amounts descending with NaN
first and NULL last, ties by the remaining columns ascending, NULL first."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tablemart.operators.enrich import enrich_sales
from tablemart.operators.topk import top_sales_in_category, top_sales_per_region

_row = st.tuples(
    st.sampled_from(["N", "S", "", None]),
    st.sampled_from(["a", "b", None]),
    st.sampled_from([1.0, 2.5, 500.0, None, float("nan")]),
    st.sampled_from([1, 2, 0, None]),
    st.sampled_from(["Electronics", "electronics", None]),
)


def _asc(v):
    """Ascending key with NULL first and NaN after every number."""
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def _desc_amount(v):
    """Descending key with NaN first and NULL last."""
    if v is None:
        return (2, 0)
    if math.isnan(v):
        return (0, 0)
    return (1, -v)


def _amount(price, qty):
    return None if price is None or qty is None else price * qty


def _norm(rows):
    return sorted(repr(tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r)) for r in rows)


@settings(max_examples=6, deadline=None)
@given(st.lists(_row, min_size=0, max_size=60))
def test_per_region_and_category_top_k(spark, rows):
    # Made-up sales rows for the test, with many ties, NULLs and NaN prices.
    data = [(i, p, c, price, q, "2024-01-01", r, "f", None) for i, (r, p, price, q, c) in enumerate(rows)]
    df = enrich_sales(spark.createDataFrame(data, "sale_id BIGINT, product_name STRING, category STRING, price DOUBLE, quantity INT, sale_date STRING, region STRING, source_file STRING, loaded_at TIMESTAMP"))

    expected = []
    for region in {r for r, *_ in rows}:
        mine = [(p, price, q, _amount(price, q)) for r, p, price, q, _c in rows if r == region]
        mine.sort(key=lambda t: (_desc_amount(t[3]), _asc(t[0]), _asc(t[1]), _asc(t[2])))
        expected += [(region, i + 1, *t) for i, t in enumerate(mine[:5])]
    assert _norm(top_sales_per_region(df).collect()) == _norm(expected)

    cat = [(p, price, q, _amount(price, q), r) for r, p, price, q, c in rows if c == "Electronics"]
    cat.sort(key=lambda t: (_desc_amount(t[3]), _asc(t[0]), _asc(t[1]), _asc(t[2]), _asc(t[4])))
    got = [tuple(x) for x in top_sales_in_category(df).collect()]
    assert _norm(got) == _norm(cat[:5])
    if len({repr(c) for c in cat}) == len(cat):  # no fully equal rows: the order is fixed
        assert [repr(g) for g in got] == [repr(c) for c in cat[:5]]
