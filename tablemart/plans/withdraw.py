"""Taking a bad delivery back out of the published sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart import schemas
from tablemart.operators import catalog
from tablemart.operators.enrich import enrich_sales
from tablemart.plans.etl import DETAIL_KEYS, EtlOutputs, write_detail, write_summaries
from tablemart.session import Workspace, ensure_checkpoint_dir
from tablemart.sources.files import write_files


def _folder_keys(row: str) -> list[Column]:
    """Category and region as folders have them: an empty one is NULL."""
    return [F.when(F.col(f"{row}.{k}") != "", F.col(f"{row}.{k}")).alias(f"touched_{k}") for k in DETAIL_KEYS]


def versions_without(sales: DataFrame, delivery: str) -> DataFrame:
    """Per sale: ``remaining``, its latest version that did not come with the
    delivery, and ``lost``, the category and region of its latest version if that
    one did.  Each is NULL if there is none."""
    withdrawn = F.startswith("source_file", F.lit(delivery))
    columns = [c for c in sales.columns if c not in ("sale_id", "loaded_at", "source_file")]
    kept = F.max(F.when(~withdrawn, F.struct("loaded_at", *columns))).alias("remaining")
    gone = F.max(F.when(withdrawn, F.struct("loaded_at", *DETAIL_KEYS))).alias("lost")
    replaced = F.coalesce(F.col("lost.loaded_at") >= F.col("remaining.loaded_at"), F.col("remaining.loaded_at").isNull())
    return sales.groupBy("sale_id").agg(kept, gone).select("sale_id", "remaining", F.when(replaced, F.col("lost")).alias("lost"))


def withdraw_delivery(spark: SparkSession, sales: DataFrame, database: str, table: str, out: EtlOutputs, delivery: str) -> None:
    """Bring published current sales to what they would be without the rows
    whose ``source_file`` begins with ``delivery``.

    ``sales`` are all rows that ever arrived, and ``table`` names the published
    detail ``out.detail``.  A sale shows its latest remaining version, or goes if
    it has none.  Only category and region folders that lose or gain a sale are
    rewritten.  Withdrawing a delivery again changes nothing.

    ``sales`` are read once: what remains of each sale is stored in a folder of
    the run's own, as several steps read it.
    """
    ensure_checkpoint_dir(spark)
    found = versions_without(sales, delivery)
    path = write_files(found, Workspace(spark, "withdrawal").path("versions"), fmt="parquet")
    versions = spark.read.schema(found.schema).parquet(path)
    lost = versions.where("lost IS NOT NULL")
    back = lost.where("remaining IS NOT NULL")
    touched = lost.select(*_folder_keys("lost")).unionByName(back.select(*_folder_keys("remaining"))).distinct().checkpoint()
    if touched.isEmpty():
        return
    remaining = versions.where("remaining IS NOT NULL").select("sale_id", "remaining.*")
    # One row for each folder, so every task can have the list.
    same = [F.when(F.col(k) != "", F.col(k)).eqNullSafe(F.col(f"touched_{k}")) for k in DETAIL_KEYS]
    rows = remaining.join(F.broadcast(touched), same[0] & same[1], "left_semi")
    write_detail(rows, out.detail, options={"partitionOverwriteMode": "dynamic"})

    # A folder without a remaining sale gets no rows above; one name for each reaches the driver.
    filled = versions.where("remaining IS NOT NULL").select(*_folder_keys("remaining")).distinct()
    emptied = {tuple(r) for r in touched.exceptAll(filled).collect()}
    catalog.register_external(spark, database, table, schemas.DETAIL, out.detail, partition_by=DETAIL_KEYS)
    folders = [r.partition for r in catalog.show_partitions(spark, database, table).collect()]
    specs = catalog.partition_specs(spark, database, table)
    empty = [f for f, s in zip(folders, specs) if tuple(s[k] for k in DETAIL_KEYS) in emptied]
    catalog.overwrite_with_nothing(spark, database, table, empty)
    write_summaries(enrich_sales(remaining), out)
