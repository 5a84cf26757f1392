"""Merging the small files of a partitioned dataset of text lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart.sources.files import write_files

FILE_BYTES = 64 << 20


def compact_lines(spark: SparkSession, source: str, target: str, keys: Sequence[str], file_bytes: int = FILE_BYTES) -> str:
    """Copy a dataset of text lines (such as JSON) under ``key=value`` folders
    into ``target``, with at most one file per started ``file_bytes`` in each
    folder, and return ``target``.

    Lines are copied as they are, into files of plain text; those of the source
    may be compressed.  The source is only read, so its rows stay readable
    whatever happens; switch readers, or a table's location, to the target
    afterwards.
    """
    schema = "value STRING, " + ", ".join(f"`{k}` STRING" for k in keys)
    lines = spark.read.schema(schema).option("basePath", source).text(source)
    sizes = lines.groupBy(*keys).agg(F.sum(F.octet_length("value") + 1).alias("size"))
    # One row for each folder, so every task can have the list and lines move only once.
    pieces = F.broadcast(sizes.select(*[F.col(k).alias(f"_{k}") for k in keys], F.ceil(F.col("size") / file_bytes).alias("_pieces")))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    spread = F.pmod(F.xxhash64("_metadata.file_path", "value"), "_pieces")
    placed = lines.join(pieces, same).select("value", *keys, F.when(F.col("_pieces") > 1, spread).alias("_piece"))
    return write_files(placed.repartition(*keys, "_piece").drop("_piece"), target, fmt="text", partition_by=keys)


def folder_files(dataset: DataFrame, keys: Sequence[str], *totals) -> DataFrame:
    """Per folder of a dataset read from files: rows, ``totals`` and data files."""
    rows = dataset.withColumn("_file", F.col("_metadata.file_path"))
    count = F.count(F.lit(1)).alias("row_count")
    return rows.groupBy(*keys).agg(count, *totals, F.count_distinct("_file").alias("file_count"))
