"""Column functions: strict dates, price bands, money rounding, CSV fields,
partition specs."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemart.functions.csvtext import csv_fields, parse_decimal_text, parse_integer_text
from tablemart.functions.dates import is_iso_date, parse_iso_date
from tablemart.functions.money import money_mean, money_total, price_band, sale_amount
from tablemart.functions.specs import InvalidPartitionSpec, parse_spec, spec_columns


def test_strict_dates(spark):
    texts = ["2024-02-29", "2024-02-30", "2023-02-29", "15.03.2024", "2024/03/15", "2024-3-5",
             " 2024-03-05", "2024-03-05 ", "N/A", "", None, "20240605", "2024-09-15T10:15:00", "12024-01-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(
        "d", parse_iso_date("d").alias("p"), is_iso_date("d").alias("ok")
    ).collect()
    got = {r.d: (r.p.isoformat() if r.p else None, r.ok) for r in rows}
    assert got["2024-02-29"] == ("2024-02-29", True)
    for bad in texts[1:]:
        assert got[bad] == (None, False), bad


def test_price_bands_and_amounts(spark):
    rows = [(500.0, 1), (499.99, 2), (100.0, 3), (99.99, 4), (None, 5), (float("nan"), 1), (0.0, 0), (10.0, None), (-3.0, -2)]
    out = spark.createDataFrame(rows, "price double, quantity int").select(
        price_band("price").alias("band"), sale_amount("price", "quantity").alias("amt")
    ).collect()
    assert [r.band for r in out] == ["Expensive", "Medium", "Medium", "Cheap", "Cheap", "Expensive", "Cheap", "Cheap", "Cheap"]
    assert out[0].amt == 500.0 and out[4].amt is None and math.isnan(out[5].amt) and out[7].amt is None
    assert out[8].amt == 6.0


def test_money_aggregates_round_half_up_exactly(spark):
    df = spark.createDataFrame(
        [("a", 20.13), ("a", 20.14), ("a", 20.13), ("a", 20.14), ("b", 1.005), ("c", None), ("d", float("nan")), ("d", 1.0)],
        "k string, v double",
    )
    got = {r.k: (r.t, r.m) for r in df.groupBy("k").agg(money_total("v").alias("t"), money_mean("v").alias("m")).collect()}
    assert got["a"] == (80.54, 20.14)
    assert got["b"] == (1.01, 1.01)
    assert got["c"] == (None, None)
    assert math.isnan(got["d"][0]) and math.isnan(got["d"][1])


def test_money_total_is_partitioning_independent(spark):
    vals = [(i % 7, 0.1 * (i % 13) + 0.01 * (i % 3)) for i in range(2000)]
    df = spark.createDataFrame(vals, "k int, v double")
    a = sorted(df.repartition(1).groupBy("k").agg(money_total("v").alias("t")).collect())
    b = sorted(df.repartition(17).groupBy("k").agg(money_total("v").alias("t")).collect())
    assert a == b


CSV_LINES = [
    # Made-up landed lines for the test, covering quoting and dirty fields.
    ("1,a,b,2.5,3,2024-01-01,N", ["1", "a", "b", "2.5", "3", "2024-01-01", "N"]),
    (',x,,,,,', ["", "x", "", "", "", "", ""]),
    ('2,"x, ""y""",c,1,1,d,r', ["2", 'x, "y"', "c", "1", "1", "d", "r"]),
    ("junk", ["junk"]),
    ("1,2,3,4,5,6,7,", ["1", "2", "3", "4", "5", "6", "7", ""]),
    ('"",""""', ["", '"']),
]


@pytest.mark.parametrize("line,fields", CSV_LINES)
def test_csv_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "l string").select(csv_fields("l").alias("f")).first().f == fields


# Made-up lines with quoting corner cases: text after a closing quote, an
# unterminated quote, quotes inside unquoted text, doubled quotes at the end.
CORNER_LINES = ['"ab"c,d', '"a""b"x,y', '"abc,def', '"a""b,c', 'ab"c,"d"', '"ab""', '"a"b"c",z', ' "q",r', '"', 'x,"']


def test_csv_corner_cases_follow_python_csv(spark):
    import csv

    rows = spark.createDataFrame([(i, l) for i, l in enumerate(CORNER_LINES)], "i int, l string")
    got = {r.i: r.f for r in rows.select("i", csv_fields("l").alias("f")).collect()}
    for i, line in enumerate(CORNER_LINES):
        assert got[i] == next(csv.reader([line])), line


def test_numeric_text(spark):
    cases = [(" 42 ", 42, 42.0), ("+7", 7, 7.0), ("-0", 0, -0.0), ("1e2", None, 100.0), ("3.0", None, 3.0),
             ("abc", None, None), ("$12.50", None, None), ("12,50", None, None), ("NaN", None, "nan"),
             ("٣", None, None), ("9223372036854775808", None, 9.223372036854776e18), ("1e400", None, None),
             (".5", None, 0.5), ("", None, None), ("5\n", None, None), ("5\r", None, None), ("5.0\n", None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string").select(
        parse_integer_text(F.col("t"), "bigint").alias("i"), parse_decimal_text(F.col("t")).alias("d")
    )
    for (text, i, d), r in zip(cases, df.collect()):
        assert r.i == i, text
        if d == "nan":
            assert math.isnan(r.d)
        else:
            assert r.d == d, text


def test_parse_spec_rules():
    assert parse_spec("year=2024,month=3") == {"year": 2024, "month": 3}
    assert parse_spec(" Month = 07 , YEAR='2024'") == {"year": 2024, "month": 7}
    for bad in ["yr=2024,month=7", "year=2024", "year=2024,month=3,day=1", "year=2024,year=2025",
                "year=2024 OR 1=1,month=1", "", "year=20x4,month=1", "year=2024;month=1", "year=,month=1"]:
        with pytest.raises(InvalidPartitionSpec):
            parse_spec(bad)


_spec_part = st.one_of(
    st.sampled_from(["year", "month", "Year", " MONTH ", "yr", "day", ""]).flatmap(
        lambda k: st.sampled_from(["2024", "07", "'3'", " 12 ", "x", "", "1=1", "-5", "99999999999", "7\n", "'7'\n", "'7\n'"]).map(lambda v: f"{k}={v}")
    ),
    st.sampled_from(["junk", "", "="]),
)


_spec = st.lists(_spec_part, min_size=0, max_size=4).map(",".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(_spec, min_size=1, max_size=300))
def test_spec_column_agrees_with_python_parser(spark, specs):
    cols = spec_columns(F.col("s"))
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(specs)], "i int, s string").select(
        "i", cols["valid"].alias("v"), cols["year"].alias("y"), cols["month"].alias("m")
    ).collect()
    for r in rows:
        spec = specs[r.i]
        try:
            e = parse_spec(spec)
            expected = (True, e["year"], e["month"])
        except InvalidPartitionSpec:
            expected = (False, None, None)
        assert (r.v, r.y, r.m) == expected, spec


def test_fields_of_oddly_quoted_lines(spark):
    from tablemart.functions.csvtext import csv_fields

    # Made-up lines with quotes that most files don't have.
    cases = {
        '"a"b,c': ["ab", "c"],
        '"a"b"c,d': ['ab"c', "d"],
        '"a,b': ["a,b"],
        'x"a,b"': ['x"a', 'b"'],
        'a,"b"\r': ["a", "b\r"],
        '"",': ["", ""],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in rows} == cases
