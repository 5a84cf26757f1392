"""Row layout: co-locating rows that share keys before a partitioned write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by_keys(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-redistribute so all rows with equal keys share one partition."""
    return df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)


def partition_layout(clustered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key combination: rows and the number of partitions holding them."""
    return (
        clustered.withColumn("_pid", F.spark_partition_id())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_pid").cast("int").alias("partitions_holding"))
    )
