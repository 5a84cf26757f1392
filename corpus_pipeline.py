"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the data folder.  Its result is stored before the next one reads it.  A run that
is given the folder of one that failed goes on at the stage that it failed in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablemart.llm import decontamination, mixing, quality_rules, sharding, simhash
from tablemart.session import Workspace
from tablemart.sources.files import finished_write

SHARDS = 40


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights."""
    return mixing.repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.add_shard(docs, sharding.even_tree(SHARDS))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    Stages are stored in ``folder``, by default a new one; those that are
    complete there are read and not run again, so use one folder for one corpus.
    """
    folder = folder or Workspace(spark, "corpus").path("stages")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = finished_write(spark, f"{folder}/stage{number}-*")
        if path is None:
            # What a failed attempt has left is neither read nor in the way.
            path = f"{folder}/stage{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
