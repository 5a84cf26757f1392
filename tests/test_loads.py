"""The planned application of a load-request log equals applying the
requests one by one."""

import collections
import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemart.functions.specs import InvalidPartitionSpec, parse_spec
from tablemart.operators import catalog
from tablemart.operators.partitions import partition_counts, table_rows
from tablemart.plans import monthly

REQ_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP, database STRING, table_name STRING, "
    "file_path STRING, spec STRING, overwrite BOOLEAN"
)
FILE_SCHEMA = "file_path STRING, row_no INT, id BIGINT, product STRING, amount DOUBLE, sale_date STRING"


def sequential(requests, files, targets):
    """Apply requests one at a time, in order: the definition of the result."""
    by_file = collections.defaultdict(list)
    for f in files:
        by_file[f[0]].append(f[2:])
    tables = {t: collections.defaultdict(list) for t in targets}
    out = {}
    for r in sorted(requests, key=lambda r: (r[1], r[0])):
        key = (r[2].strip().lower(), r[3].strip().lower())
        try:
            spec = parse_spec(r[5])
        except InvalidPartitionSpec:
            spec = None
        if key not in tables or spec is None:
            out[r[0]] = ("rejected", None, None, None, None)
            continue
        rows = by_file.get(r[4], [])
        part = (spec["year"], spec["month"])
        if r[6]:
            tables[key][part] = list(rows)
        else:
            tables[key][part].extend(rows)
        out[r[0]] = ("applied", part[0], part[1], len(rows), len(tables[key][part]))
    return out, tables


def _ts(h):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=37 * h)


# Made-up staged files and requests for the test: retries, equal timestamps,
# an empty file, bad specs, a misspelt table and NULL overwrite flags.
FILES = [("f1", i, 100 + i, f"p{i}", float(i), "2024-03-01") for i in range(1, 4)] + [
    ("f2", i, 200 + i, None, None, None) for i in range(1, 6)
] + [("f3", 1, 300, "x", 1.0, "2024-07-02"), ("f3", 2, 300, "x", 1.0, "2024-07-02")]
REQUESTS = [
    (1, _ts(0), "sample_db", "sales_data_sample", "f1", "year=2024,month=3", False),
    (2, _ts(1), " SAMPLE_DB", "Sales_Data_Sample ", "f1", "month=3, year='2024'", None),
    (3, _ts(2), "sample_db", "sales_data_sample", "f2", "year=2024,month=3", True),
    (4, _ts(2), "sample_db", "sales_data_sample", "f3", "year=2024,month=03", False),
    (5, _ts(3), "sample_db", "sales_data_smaple", "f1", "year=2024,month=3", False),
    (6, _ts(4), "sample_db", "sales_data_sample", "f1", "yr=2024,month=3", True),
    (7, _ts(5), "sample_db", "sales_monthly", "missing", "year=2024,month=7", True),
    (8, _ts(6), "sample_db", "sales_monthly", "f3", "year=2024,month=7", False),
    (9, _ts(7), "sample_db", "sales_monthly", "missing", "year=2024,month=7", True),
    (10, _ts(8), "sample_db", "sales_data_sample", "f1", "year=2024,month=4", True),
    (11, _ts(8), "sample_db", "sales_data_sample", "f1", "year=2024,month=4", True),
    (12, _ts(9), "sample_db", "sales_data_sample", "f2", "", False),
    (13, _ts(9) + datetime.timedelta(hours=5), "sample_db", "sales_data_sample", "f2", "year=2025,month=1", False),
    (14, _ts(9) + datetime.timedelta(days=3), "sample_db", "sales_data_sample", "f1", "year=2024,month=3", False),
]


@pytest.fixture(scope="module")
def applied(spark):
    db = "plan_loads"
    targets = {}
    for t in ("sales_data_sample", "sales_monthly"):
        monthly.create_monthly_table(spark, db, t)
        targets[("sample_db", t)] = catalog.qualified(db, t)
    reqs = spark.createDataFrame(REQUESTS, REQ_SCHEMA)
    files = spark.createDataFrame(FILES, FILE_SCHEMA)
    decisions = monthly.apply_partition_loads(spark, reqs, files, targets)
    return db, decisions.collect()


def test_decisions_match_sequential(applied):
    _db, decisions = applied
    expected, _ = sequential(REQUESTS, FILES, [("sample_db", "sales_data_sample"), ("sample_db", "sales_monthly")])
    got = {r.request_id: (r.status, r.year, r.month, r.rows_loaded, r.partition_rows) for r in decisions}
    assert got == expected


def test_contents_match_sequential(spark, applied):
    db, _ = applied
    _, tables = sequential(REQUESTS, FILES, [("sample_db", "sales_data_sample"), ("sample_db", "sales_monthly")])
    for (_, t), parts in tables.items():
        expected = sorted((*row, y, m) for (y, m), rows in parts.items() for row in rows)
        got = sorted(tuple(r) for r in table_rows(spark, db, t).collect())
        assert [tuple(map(repr, r)) for r in got] == [tuple(map(repr, r)) for r in expected], t
        listed = {r.partition: r.row_count for r in partition_counts(spark, db, t).collect()}
        assert listed == {f"year={y}/month={m}": len(rows) for (y, m), rows in parts.items()}


def test_real_request_log(spark, odd_dir):
    from tablemart.sources.files import read_table_files

    reqs_df = read_table_files(spark, odd_dir, "load_requests")
    files_df = read_table_files(spark, odd_dir, "load_files")
    db = "plan_loads_odd"
    targets = {}
    for t in ("sales_data_sample", "sales_monthly"):
        monthly.create_monthly_table(spark, db, t)
        targets[("sample_db", t)] = catalog.qualified(db, t)
    decisions = monthly.apply_partition_loads(spark, reqs_df, files_df, targets)
    reqs = [tuple(r) for r in reqs_df.select(*[c.split()[0] for c in REQ_SCHEMA.split(", ")]).collect()]
    reqs = [(r[0], r[1], r[2], r[3], r[4], r[5], bool(r[6])) for r in reqs]
    files = [tuple(r) for r in files_df.select("file_path", "row_no", "id", "product", "amount", "sale_date").collect()]
    expected, tables = sequential(reqs, files, list(targets))
    got = {r.request_id: (r.status, r.year, r.month, r.rows_loaded, r.partition_rows) for r in decisions.collect()}
    assert got == expected
    for (_, t), parts in tables.items():
        n = sum(len(v) for v in parts.values())
        assert table_rows(spark, db, t).count() == n


def test_log_applied_on_top_of_existing_rows(spark):
    from tablemart import schemas
    from tablemart.operators.partitions import insert_overwrite_partition

    db = "plan_loads_existing"
    targets = {}
    for t in ("sales_data_sample", "sales_monthly"):
        monthly.create_monthly_table(spark, db, t)
        targets[("sample_db", t)] = catalog.qualified(db, t)
    # Made-up rows already stored before the log runs.
    before = {(2024, 3): [(900, "old", 1.0, "2024-03-09")] * 2, (2024, 4): [(901, "old", 2.0, "2024-04-09")]}
    for (y, m), rows in before.items():
        insert_overwrite_partition(
            spark, db, "sales_data_sample", {"year": y, "month": m}, spark.createDataFrame(rows, schemas.MONTHLY_DATA)
        )
    reqs = spark.createDataFrame(REQUESTS, REQ_SCHEMA)
    files = spark.createDataFrame(FILES, FILE_SCHEMA)
    decisions = {r.request_id: r for r in monthly.apply_partition_loads(spark, reqs, files, targets).collect()}
    expected, tables = sequential(REQUESTS, FILES, list(targets))
    # Replay with the stored rows as the starting content.
    start = {("sample_db", "sales_data_sample"): collections.defaultdict(list, {k: list(v) for k, v in before.items()}),
             ("sample_db", "sales_monthly"): collections.defaultdict(list)}
    by_file = collections.defaultdict(list)
    for f in FILES:
        by_file[f[0]].append(f[2:])
    for r in sorted(REQUESTS, key=lambda r: (r[1], r[0])):
        if expected[r[0]][0] != "applied":
            continue
        key = (r[2].strip().lower(), r[3].strip().lower())
        part = expected[r[0]][1:3]
        if r[6]:
            start[key][part] = list(by_file.get(r[4], []))
        else:
            start[key][part].extend(by_file.get(r[4], []))
        assert decisions[r[0]].partition_rows == len(start[key][part]), r[0]
    for (_, t), parts in start.items():
        want = sorted(repr((*row, y, m)) for (y, m), rows in parts.items() for row in rows)
        assert sorted(repr(tuple(x)) for x in table_rows(spark, db, t).collect()) == want, t


_request = st.tuples(
    st.integers(0, 400),  # minutes after the start: several requests may share a chunk or a timestamp
    st.sampled_from(["sales_data_sample", "sales_monthly", "nope"]),
    st.sampled_from(["f1", "f2", "f3", "missing"]),
    st.sampled_from(["year=2024,month=3", "year=2024,month=4", "month=3,year=2024", "yr=1,month=1"]),
    st.sampled_from([True, False, None]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(_request, min_size=1, max_size=40), st.sampled_from(["minute", "hour"]))
def test_random_logs_match_sequential(spark, log, chunk):
    reqs = [
        (i + 1, datetime.datetime(2024, 1, 1) + datetime.timedelta(minutes=m), "sample_db", t, f, s, o)
        for i, (m, t, f, s, o) in enumerate(log)
    ]
    targets = {("sample_db", "sales_data_sample"): "`x`.`a`", ("sample_db", "sales_monthly"): "`x`.`b`"}
    # Rows already stored before the log: 3 in a/(2024, 3).
    existing = spark.createDataFrame([("`x`.`a`", 2024, 3, 3)], "target STRING, year INT, month INT, n BIGINT")
    got = monthly.plan_partition_loads(
        spark, spark.createDataFrame(reqs, REQ_SCHEMA), spark.createDataFrame(FILES, FILE_SCHEMA), targets, existing, chunk
    ).collect()
    by_file = collections.Counter(f[0] for f in FILES)
    state = collections.Counter({("`x`.`a`", 2024, 3): 3})
    expected = {}
    for r in sorted(reqs, key=lambda r: (r[1], r[0])):
        phys = targets.get((r[2], r[3]))
        try:
            spec = parse_spec(r[5])
        except InvalidPartitionSpec:
            spec = None
        if phys is None or spec is None:
            expected[r[0]] = ("rejected", None, None)
            continue
        key = (phys, spec["year"], spec["month"])
        n = by_file.get(r[4], 0)
        state[key] = n if r[6] else state[key] + n
        expected[r[0]] = ("applied", n, state[key])
    assert {r.request_id: (r.status, r.rows_loaded, r.partition_rows) for r in got} == expected
