"""Corpus jobs over the tables of a data folder: each takes the session and the
folder and returns the whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemart.llm import (
    archives,
    credentials,
    decontamination,
    divergence,
    language_id,
    licenses,
    mixing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    url_rules,
)
from tablemart.session import Workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict per document."""
    ledger, name = quality_rules.quality_ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = F.col(f"{name}.failed")
    return ledger.select(
        "doc_id",
        *[f"{name}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes(failed, "base-1")).alias("base_failed"),
        quality_rules.passes(failed, "standard-1").alias("kept"),
        failed.alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).drop("place")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard among 41."""
    placed = sharding.shard_table(_table(spark, data_dir, "documents"), sharding.even_tree(40))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def _joined(spans: Column) -> Column:
    each = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    return F.array_join(each, ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and all spans, with a digest
    of the four common kinds for comparing runs."""
    base = [k.name for k in personal_data.KINDS[:4]]
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    common = F.filter("spans", lambda s: s.kind.isin(base))
    return found.select(
        "doc_id",
        *[_count(k).alias(f"n_{k}") for k in base],
        F.sha2(_joined(common), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component it is linked to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _held_out() -> Column:
    """A third of the documents, chosen by id, that language profiles never see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    profiles = language_id.learn_profiles(docs.where(~_held_out()))
    found = language_id.predict_language(docs, profiles)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages"))
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts of the sure forms, and all spans with
    those that only count together, with a digest of the sure ones."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))
    sure = F.filter("spans", lambda s: s.kind.isin(list(credentials.SURE)))
    return found.select(
        "doc_id",
        *[_count(k).alias(f"n_{k}") for k in credentials.SURE],
        F.sha2(_joined(sure), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in documents, exact or with few edits."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts in documents with coverage and position."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source: the other sources by how much their words
    differ, and the terms that the source uses more than its language does."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, as the archives give them back."""
    index = archives.write_archives(_table(spark, data_dir, "pages"), Workspace(spark, "archives").path("pages"))
    records = archives.read_records(index, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
