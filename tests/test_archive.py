"""Moving a year to the archive: whole, repeatable, and safe to fail."""

from collections import Counter

import pytest

from tablemart import schemas
from tablemart.operators import catalog
from tablemart.operators.partitions import append_partition, table_rows
from tablemart.plans import archive, jobs, monthly


def _rows(df):
    return Counter(map(repr, df.collect()))


def test_job_keeps_every_row(spark, odd_dir):
    got = jobs.archive_closed_year(spark, odd_dir).persist()
    assert _rows(got.drop("table_name")) == _rows(jobs.monthly_rows(spark, odd_dir))
    assert {(r.table_name, r.year == 2024) for r in got.select("table_name", "year").distinct().collect()} == {
        ("sales_data_sample", False), ("sales_2024", True)
    }


@pytest.mark.parametrize("step", ["write_files", "catalog.replace_tables", "remove_partitions"])
def test_a_failed_move_can_be_repeated(spark, tmp_path, monkeypatch, step):
    db, table, folder = f"moving_{step[:5]}", "sales", str(tmp_path / "archive")
    rows = spark.createDataFrame([(k, None if k % 5 == 0 else "p", 1.5, "d", 2023 + k % 3, 1 + k % 4) for k in range(60)] * 2, schemas.MONTHLY)
    monthly.create_monthly_table(spark, db, table)
    monthly.fill_by_partition(spark, db, table, rows)
    with monkeypatch.context() as broken:
        broken.setattr(f"tablemart.plans.archive.{step}", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.archive_year(spark, db, table, 2024, f"{db}_old", folder)
    late = rows.where("year = 2024 AND id < 20")  # loaded before the move is repeated
    append_partition(spark, db, table, "year=2024,month=2", late)
    expected = _rows(rows.where("year = 2024").drop("year", "month").unionByName(late.drop("year", "month")))
    for _ in range(2):
        assert archive.archive_year(spark, db, table, 2024, f"{db}_old", folder) == "sales_2024"
        assert _rows(table_rows(spark, f"{db}_old", "sales_2024").drop("year", "month")) == expected
        assert _rows(table_rows(spark, db, table)) == _rows(rows.where("year <> 2024"))
        assert not [s for s in catalog.partition_specs(spark, db, table) if s["year"] == "2024"]
