"""Current-state table of sales keyed by ``sale_id``.

An upsert merges arriving versions into the current table: the union of
both is reduced to the last-arrived version per key (see
:func:`tablemart.operators.dedupe.latest_versions`) and written as the next
snapshot.  Because the rule is "greatest ``loaded_at`` wins" and rows equal in
key and ``loaded_at`` are copies, the result does not depend on how the
versions were batched, and applying any rows twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart.operators import catalog
from tablemart.operators.dedupe import latest_versions
from tablemart.operators.partitions import overwrite_partitions
from tablemart.session import ensure_checkpoint_dir


def merge_latest(current: DataFrame | None, updates: DataFrame, key: str = "sale_id", version: str = "loaded_at") -> DataFrame:
    """Latest version per key over the current rows plus the updates."""
    cols = updates.columns
    both = updates if current is None else current.select(*cols).unionByName(updates)
    return latest_versions(both, key, version)


def upsert_current(
    spark: SparkSession,
    snapshot_path: str,
    updates: DataFrame,
    current: DataFrame | None = None,
    key: str = "sale_id",
    version: str = "loaded_at",
) -> DataFrame:
    """Write ``merge_latest(current, updates)`` as a new snapshot and return it.

    ``current`` is the previous snapshot (``None`` for an empty table).  The
    new snapshot goes to its own folder, so the previous one stays readable
    until the caller switches over.
    """
    merged = merge_latest(current, updates, key, version)
    merged.write.mode("error").parquet(snapshot_path)
    return spark.read.schema(merged.schema).parquet(snapshot_path)


BUCKET_COLUMN = "key_bucket"
WIDTH_PROPERTY = "upsert.keys_per_bucket"


def upsert_into_table(
    spark: SparkSession,
    database: str,
    table: str,
    updates: DataFrame,
    key: str = "sale_id",
    version: str = "loaded_at",
    keys_per_bucket: int = 100_000,
) -> DataFrame:
    """Merge ``updates`` into a current-state catalog table with integer keys.

    The table is partitioned by ranges of ``keys_per_bucket`` keys, so that an
    upsert of keys that lie together, such as recent ones, reads and rewrites
    few buckets.  The width is stored with the table when it is created, and
    later calls use the stored one whatever they pass.  The touched buckets
    and the updates are reduced to the latest version per key, the result is
    checkpointed (the table is both read and written), and one dynamic
    partition overwrite replaces those buckets.  Returns the table without the
    bucket column.
    """
    cols = updates.columns
    name = catalog.qualified(database, table)
    exists = catalog.table_exists(spark, database, table)
    if exists:
        keys_per_bucket = int(catalog.table_properties(spark, database, table)[WIDTH_PROPERTY])
    bucket = F.floor(F.col(key) / F.lit(keys_per_bucket)).cast("bigint")
    if exists:
        # One number for each touched bucket, so that the scan lists only these.
        touched = [r[0] for r in updates.select(bucket).distinct().collect()]
        current = spark.table(name).where(F.col(BUCKET_COLUMN).isin(touched)).select(*cols)
        ensure_checkpoint_dir(spark)
        merged = merge_latest(current, updates, key, version).withColumn(BUCKET_COLUMN, bucket).checkpoint(eager=True)
    else:
        width = {WIDTH_PROPERTY: str(keys_per_bucket)}
        catalog.create_table(spark, database, table, updates.schema, f"{BUCKET_COLUMN} BIGINT", properties=width)
        merged = latest_versions(updates, key, version).withColumn(BUCKET_COLUMN, bucket)
    overwrite_partitions(spark, database, table, merged)
    return spark.table(name).select(*cols)
