"""Landed CSV lines: parsing and quarantine equal a plain Python reading
with the csv module."""

import csv
import datetime
import math
import re

import pytest

from tablemart.plans import jobs
from tablemart.sources import landed
from tablemart.sources.files import read_table_files


def _int(s, bits):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def _dbl(s):
    t = s.strip(" ")
    if t == "NaN":
        return float("nan")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def _date_ok(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        datetime.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        return True
    except ValueError:
        return False


def brute_force(lines):
    parsed, bad = [], []
    for fp, no, line in lines:
        if no == 1 or line == "":
            continue
        f = next(csv.reader([line]))
        g = [None if x == "" else x for x in (f + [None] * 7)[:7]]
        parsed.append((fp, no, g[0] and _int(g[0], 64), g[1], g[2], g[3] and _dbl(g[3]), g[4] and _int(g[4], 32), g[5], g[6]))
        if len(f) != 7:
            reason = "field_count"
        elif f[0] == "":
            reason = "missing_id"
        elif _int(f[0], 64) is None or (f[3] and _dbl(f[3]) is None) or (f[4] and _int(f[4], 32) is None):
            reason = "bad_number"
        elif f[5] != "" and not _date_ok(f[5]):
            reason = "bad_date"
        else:
            reason = None
        if reason:
            bad.append((fp, no, line, reason))
    return parsed, bad


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


# Made-up landed lines for the test: header variants, junk, short and long
# rows, localized numbers, quoted fields and bad dates.
LINES = [
    ("a.csv", 1, "﻿ID,NAME,CAT,PRICE,QTY,DATE,REGION"),
    ("a.csv", 2, '1,"Pen, blue ""fine""",Office,1.50,2,2024-01-02,North'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "#### export truncated ####"),
    ("a.csv", 5, ",No id,Toys,3,1,2024-01-02,East"),
    ("a.csv", 6, '2,Cup,Kitchen,"12,50",1,2024-01-02,East'),
    ("a.csv", 7, "3,Cup,Kitchen,$12.50,ten,2024-02-30,East"),
    ("a.csv", 8, "4,Cup,Kitchen, 12.50 ,3.0,2024-01-02, East"),
    ("a.csv", 9, "5,Cup,Kitchen,NaN,1e2,15.03.2024,"),
    ("a.csv", 10, " 6 ,Cup,,,,,"),
    ("a.csv", 11, "7,Cup,Kitchen,1,1,2024-01-02,East,extra"),
    ("a.csv", 12, "8,Cup,Kitchen,1,1"),
    ("a.csv", 13, "9,Cup,Kitchen,1,٣,2024-1-5,East"),
    ("b.csv", 1, "id,product_name,category,price,quantity,sale_date,region"),
    ("b.csv", 2, "99999999999999999999,Cup,Kitchen,1e400,2147483648,2024-01-02,East"),
    ("b.csv", 3, "10,Cup,Kitchen,1,1,2024-01-02,East"),
    ("b.csv", 4, "10,Cup,Kitchen,1,1,2024-01-02,East"),
    ("b.csv", 5, "  ,Cup,Kitchen,1,1,2024-01-02,East"),
    ("b.csv", 6, "11,Cup,Kitchen, ,1,2024-01-02,East"),
]


def test_parse_and_quarantine_small(spark):
    df = spark.createDataFrame(LINES, "file_path string, line_no int, line string")
    exp_parsed, exp_bad = brute_force(LINES)
    assert sorted(map(_key, landed.parse_landed_lines(df).collect())) == sorted(map(_key, exp_parsed))
    assert sorted(map(tuple, landed.quarantine_landed_lines(df).collect())) == sorted(exp_bad)
    good = landed.clean_landed_records(df).count()
    assert good + len(exp_bad) == len(exp_parsed)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parse_real_lines(spark, small_dir, odd_dir, which):
    df = read_table_files(spark, small_dir if which == "small" else odd_dir, "landed_lines")
    lines = [tuple(r) for r in df.select("file_path", "line_no", "line").collect()]
    exp_parsed, exp_bad = brute_force(lines)
    assert sorted(map(_key, landed.parse_landed_lines(df).collect())) == sorted(map(_key, exp_parsed))
    assert sorted(map(tuple, landed.quarantine_landed_lines(df).collect())) == sorted(exp_bad)


def test_ingest_writes_both_parts_once(spark, tmp_path):
    df = spark.createDataFrame(LINES, "file_path string, line_no int, line string")
    out = str(tmp_path / "ingested")
    landed.ingest_landed_lines(df, out)
    landed.ingest_landed_lines(df, out)
    _, exp_bad = brute_force(LINES)
    assert sorted(map(tuple, landed.read_quarantine(spark, out).collect())) == sorted(exp_bad)
    assert landed.read_good(spark, out).count() == landed.clean_landed_records(df).count()


def test_lines_with_very_many_quotes(spark, tmp_path):
    """Long runs of doubled quotes, closed and not, parse like any other field."""
    many = '""' * 200_000  # made-up text for the test
    lines = ["header", f'1,"{many}",c,2.5,3,2024-01-01,N', f'2,a,c,2.5,3,2024-01-01,"{many}', f'3,"{many}"x,c']
    rows = [(i, "f", i, line, None) for i, line in enumerate(lines, 1)]
    schema = "line_id long, file_path string, line_no int, line string, landed_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "landed_lines.parquet"))
    parsed = {r.line_no: r for r in jobs.read_sales_csv(spark, str(tmp_path)).collect()}
    quotes = '"' * 200_000
    assert (parsed[2].product_name, parsed[2].price) == (quotes, 2.5)
    assert (parsed[3].region, parsed[4].product_name, parsed[4].price) == (quotes, quotes + "x", None)
    assert [(r.line_no, r.reason) for r in jobs.quarantine_bad_csv_rows(spark, str(tmp_path)).collect()] == [(4, "field_count")]
