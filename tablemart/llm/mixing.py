"""Mixing sources to target weights, with a limit on repetition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablemart.llm.columns import column, free_name, word_count
from tablemart.session import ensure_checkpoint_dir

MAX_EPOCHS = 3.0
SAMPLE_BUCKETS = 4096  # parts of a source in which documents are drawn separately


def ranked_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), source: str = "source") -> DataFrame:
    """``sources`` with a ``weight`` column: the weights in turn, in order of
    the source's code points, a NULL source last.  One row per source."""
    rank = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), (rank % len(weights)).cast("int")))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS, total: Column | None = None) -> DataFrame:
    """Targets of sources with columns ``source_size`` and ``weight``.

    The total (default: the sum of all sizes) is shared by weight.  A source
    whose share would exceed ``max_epochs`` times its size is clamped there and
    its excess goes to the others by weight, until none is above.  Clamping
    happens in order of size by weight, so the last state follows from running
    sums: with the first k sources clamped, the rest share what is left, and
    the first k at which the next source stays within its limit is the answer.
    If every source is clamped, less than the total is reached.

    There is one row per source, so the single ordered pass is small.
    """
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    every = Window.partitionBy()
    order = Window.orderBy("full_at", "source_key")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / (
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    ranked = (
        sources.withColumn("cap", cap)
        .withColumn("total", total if total is not None else F.sum("source_size").over(every).cast("double"))
        .withColumn("full_at", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("level", F.when(F.col("weight") > 0, level))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(every))
    )
    share = F.col("weight") * F.col("level.level")
    target = F.when(F.col("weight") <= 0, 0.0).otherwise(F.least(F.col("cap"), F.coalesce(share, F.col("cap"))))
    return ranked.withColumn("target", target).drop("cap", "total", "full_at", "level")


def _place(seed: int, doc_id: str, text: str, source: str) -> Column:
    """Place of a document in the seeded shuffle, from 0 on."""
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.crc32(content), F.col(source)), 1)


def mix_sources(
    docs: DataFrame,
    weights: Callable[[DataFrame], DataFrame] = ranked_weights,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 7,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    buckets: int = SAMPLE_BUCKETS,
) -> DataFrame:
    """How much of every document a mix of the sources takes, in words.

    Returns doc_id, size, source_size, target (of the source), taken and place
    (in the shuffle).  A source whose target is 2.3 times its size takes all
    its documents twice and the first ones of a seeded shuffle once more, until
    the target is reached; the last of these is taken in part, so that the sum
    meets the target to the word.  ``weights`` maps the table of sources to one
    with weights.

    The shuffle order is a hash, and running sums are taken first over
    ``buckets`` ranges of it per source and then within each range, so that a
    source of any size is spread over many tasks.  Equal input gives equal
    output.  A NULL source is a source; a NULL text has size 0 and is taken 0
    times; rows equal in id, text and source follow each other in the shuffle.
    Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        # A key that is never NULL joins and groups NULL sources like others.
        F.concat(F.when(F.col(source).isNull(), "1").otherwise("0"), F.coalesce(F.col(source), F.lit(""))).alias("source_key"),
        word_count(F.col(text)).alias("size"),
        _place(seed, doc_id, text, source).alias("place"),
    )
    sized = sized.withColumn("bucket", F.col("place") % buckets).checkpoint()
    ranges = sized.groupBy("source_key", "source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = ranges.groupBy("source_key", "source").agg(F.sum("bucket_size").alias("source_size"))
    targets = fill_targets(weights(sources), max_epochs).drop("source", "weight")
    before = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranges.drop("source")
        .withColumn("words_before", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
        .join(targets, "source_key")
        .drop("bucket_size")
    )
    earlier = Window.partitionBy("source_key", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    drawn_before = F.col("words_before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    extra = F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), extra - F.col("drawn_before")))
    return (
        sized.join(ranges, ["source_key", "bucket"])
        .withColumn("drawn_before", drawn_before)
        .withColumn("whole", whole)
        .select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).cast("long").alias("taken"), "place")
    )


def repeat_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: every document as many times as :func:`mix_sources`
    takes it, with the columns of ``docs``.

    Texts stay whole: the one document of a source that is taken in part is
    written if half of it or more is due.  Documents without words are left out.
    Of rows equal in id, text and source one is repeated for all.
    """
    place, copies, rows = (free_name(docs, n) for n in ("place", "copies", "rows"))
    mix = mix_sources(docs, seed=seed, **options).groupBy("place")
    mix = mix.agg(F.round(F.try_divide(F.sum("taken"), F.max("size"))).cast("int").alias(copies), F.count(F.lit(1)).alias(rows))
    mix = mix.withColumnRenamed("place", place).where(F.col(copies) > 0).checkpoint()
    out = docs.withColumn(place, _place(seed, "doc_id", "text", "source")).join(mix, place)
    if not mix.where(F.col(rows) > 1).isEmpty():
        out = out.where(F.col(rows) == 1).unionByName(out.where(F.col(rows) > 1).dropDuplicates([place]))
    return out.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*[column(docs, c) for c in docs.columns])
