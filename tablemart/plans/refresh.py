"""A monthly sales table kept current as sales and corrections arrive.

The files also hold when each row was loaded, which decides between versions
of a sale.  They belong to the table ``<table>_versions``; the sales table is
a second name for the same folder, without that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.functions.dates import parse_iso_date
from tablemart.functions.money import sale_amount
from tablemart.operators import catalog
from tablemart.operators.dedupe import latest_versions
from tablemart.operators.partitions import empty_partitions, overwrite_partitions
from tablemart.session import ensure_checkpoint_dir

VERSION_COLUMNS = f"{schemas.MONTHLY_DATA_DDL}, loaded_at TIMESTAMP"


def monthly_versions(sales: DataFrame) -> DataFrame:
    """Sales rows in the table's columns; a date that is none has no month."""
    date = parse_iso_date("sale_date")
    return sales.select(
        F.col("sale_id").alias("id"),
        F.col("product_name").alias("product"),
        sale_amount().alias("amount"),
        "sale_date",
        "loaded_at",
        F.year(date).alias("year"),
        F.month(date).alias("month"),
    )


def _months(df: DataFrame, year: str = "year", month: str = "month") -> set[tuple]:
    """The distinct months of some rows: one entry per table partition."""
    return {tuple(r) for r in df.select(year, month).distinct().collect()}


def _in_months(months: set[tuple]) -> Column:
    """Condition on partition columns alone, so other months are not read."""
    number = F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(-1))
    return number.isin([-1 if y is None else y * 12 + m for y, m in months])


def refresh_monthly_sales(spark: SparkSession, database: str, table: str, sales: DataFrame) -> DataFrame:
    """Merge arriving sales rows into the table and return it.

    A sale is the row with the greatest ``loaded_at`` among all that ever
    arrived, in whatever order, so a batch can be applied again, also after a
    refresh that failed midway.  Only months that gain, change or lose a sale
    are rewritten.
    """
    versions = f"{table}_versions"
    catalog.create_table(spark, database, versions, VERSION_COLUMNS, schemas.MONTHLY_PARTITIONS_DDL, if_exists="keep")
    stored = spark.table(catalog.qualified(database, versions))
    ensure_checkpoint_dir(spark)
    known = stored.select("id", F.col("loaded_at").alias("old_at"), F.col("year").alias("old_year"), F.col("month").alias("old_month"))
    changes = (
        latest_versions(monthly_versions(sales), "id")
        .join(known, "id", "left")
        .where(F.col("old_at").isNull() | (F.col("loaded_at") > F.col("old_at")))
        .checkpoint()
    )
    touched = _months(changes) | _months(changes.where("old_at IS NOT NULL"), "old_year", "old_month")
    if touched:
        # A failed refresh can leave two versions of a sale, which both match.
        newest = changes.select(*stored.columns).dropDuplicates(["id"])
        kept = stored.where(_in_months(touched)).join(changes.select("id"), "id", "left_anti")
        rows = kept.select(*stored.columns).unionByName(newest).checkpoint()
        overwrite_partitions(spark, database, versions, rows)
        emptied = touched - _months(rows)
        empty_partitions(spark, database, versions, [{"year": y, "month": m} for y, m in emptied])
    folder = catalog.table_location(spark, database, versions)
    keys = schemas.MONTHLY_PARTITIONS.fieldNames()
    catalog.register_external(spark, database, table, schemas.MONTHLY, folder, partition_by=keys, fmt="parquet")
    return spark.table(catalog.qualified(database, table))
