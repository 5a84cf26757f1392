"""Moving a closed year's partitions from a year/month table to an archive table.

The move can fail anywhere and be repeated.  Each run that finds new rows writes
the archive anew, next to the list of all source files whose rows it holds, and
the archive table turns to both at once.  A repeated run knows from this list
which rows have arrived, and removes the partitions from the source table last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.functions.specs import render_spec
from tablemart.operators import catalog
from tablemart.sources.files import write_files

KEYS = tuple(schemas.MONTHLY_PARTITIONS.fieldNames())


def _moved_files(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Files whose rows the archive table holds; the list lies beside its data."""
    run = catalog.table_location(spark, database, table).removesuffix("/data")
    return spark.read.schema("file STRING").parquet(f"{run}/moved")


def _publish_archive(spark: SparkSession, database: str, table: str, folder: str, rows: DataFrame, moved: DataFrame) -> None:
    run = uuid.uuid4().hex[:12]
    path = f"{folder.rstrip('/')}/{table}-{run}"
    write_files(moved, f"{path}/moved", fmt="parquet", mode="error")
    write_files(rows, f"{path}/data", fmt="parquet", mode="error", partition_by=KEYS, cluster="rebalance")
    catalog.register_external(spark, database, f"{table}_{run}", schemas.MONTHLY, f"{path}/data", partition_by=KEYS, fmt="parquet")
    catalog.replace_tables(spark, database, {table: f"{table}_{run}"})


def remove_partitions(spark: SparkSession, database: str, table: str, specs: list[dict[str, int]]) -> None:
    """Drop partitions of a managed table, with their files."""
    if specs:
        clauses = ", ".join(f"PARTITION ({render_spec(s)})" for s in specs)
        spark.sql(f"ALTER TABLE {catalog.qualified(database, table)} DROP IF EXISTS {clauses}")


def archive_year(spark: SparkSession, database: str, table: str, year: int, archive_database: str, folder: str) -> str:
    """Move all partitions of ``year`` into ``archive_database.sales_<year>`` and
    return that table's name.

    ``table`` is a managed table of the monthly columns; the archive's files go
    to new folders in ``folder``.  Rows that are loaded into an archived month
    later join the archive in the next run, which writes the year anew.  A run
    that finds no partition of the year changes nothing.
    """
    archive = f"sales_{year}"
    catalog.create_database(spark, archive_database)
    found = [{k: int(v) for k, v in s.items()} for s in catalog.partition_specs(spark, database, table) if s["year"] == str(year)]
    source = spark.table(catalog.qualified(database, table)).where(F.col("year") == year)
    source = source.select(*schemas.MONTHLY.fieldNames(), F.col("_metadata.file_path").alias("file"))
    if not catalog.table_exists(spark, archive_database, archive):
        _publish_archive(spark, archive_database, archive, folder, source.drop("file"), source.select("file").distinct())
    elif found:
        moved = _moved_files(spark, archive_database, archive)
        fresh = source.join(moved, "file", "left_anti")
        if not fresh.isEmpty():
            kept = spark.table(catalog.qualified(archive_database, archive))
            files = moved.unionByName(fresh.select("file").distinct())
            _publish_archive(spark, archive_database, archive, folder, kept.unionByName(fresh.drop("file")), files)
    remove_partitions(spark, database, table, found)
    return archive
