"""Grouping of words that are one letter apart, as misspellings are.

All prefixes of the words are nodes of a trie, all suffixes those of a trie of
the reversed words, and both are numbered.  Leaving out one letter of a word
leaves a prefix and a suffix, which their two node numbers stand for.  Two words
that leave the same pair differ in that letter alone; a word that itself falls
into the same pair, cut where the letter was, lacks it.  One equality join of
number pairs so finds all neighbours and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.llm.columns import column
from tablemart.llm.vocabulary import counted_batches, term_table
from tablemart.session import ensure_checkpoint_dir

MIN_LETTERS = 5
MIN_COUNT = 3
MIN_RATIO = 2

# Letters are A-Z, a-z and U+00C0 to U+00FF, single bytes in Latin-1.
_WORDS = term_table(bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))

# How a word falls into a pair: cut between two letters, or without one letter.
# Leaving out any letter of a run gives the same word; only the first one counts.
_CUT, _WITHOUT, _WITHOUT_AGAIN = 0, 1, 2


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Characters beyond Latin-1 become question marks, which part words too.
    return counted_batches(batches, lambda text: ((), text.encode("latin-1", "replace").translate(_WORDS).split()), [])


def _shared(a: str, b: str, most: int) -> int:
    """Number of letters, at most ``most``, that both words begin with."""
    n, most = 0, min(len(a), len(b), most)
    while n < most and a[n] == b[n]:
        n += 1
    return n


def _open_nodes(ends: list) -> dict[int, tuple[str, list[int]]]:
    """For each partition but the first: the last word before it, and numbers
    for that word's prefixes that go on in the partition.  They are negative,
    to differ from the numbers that tasks give."""
    opened, nodes, given = {}, [], 0
    for before, after in zip(ends, ends[1:]):
        # Prefixes that were open at the start of a partition and still are at its end.
        nodes = nodes[: _shared(before.first, before.last, len(nodes))]
        shared = _shared(before.last, after.first, len(after.first))
        nodes = nodes[:shared] + [-given - k for k in range(1, shared - len(nodes) + 1)]
        given += shared
        opened[after.part] = (before.last, nodes)
    return opened


def _numbered(words: DataFrame, name: str) -> DataFrame:
    """``id`` and the numbers of all prefixes of ``word``, from the empty one to
    the whole word, for stored ``words`` whose partitions are sorted ranges.

    Sorted words show each node first where they leave the word before.  The
    driver gets two words of each partition, for prefixes that continue in the
    next one.
    """
    ends = words.groupBy(F.spark_partition_id().alias("part")).agg(F.min("word").alias("first"), F.max("word").alias("last"))
    ends = ends.orderBy("part").collect()
    opened = _open_nodes(ends)
    following = {a.part: opened[b.part] for a, b in zip(ends, ends[1:])}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, nodes = opened.get(part, ("", []))
        last, going_on = following.get(part, ("", []))
        fresh = (part << 40) + 1
        for batch in batches:
            found = []
            for word in batch["word"].to_pylist():
                nodes = nodes[: _shared(before, word, len(nodes))]
                nodes += going_on[len(nodes) : _shared(last, word, len(going_on))]
                more = len(word) - len(nodes)
                nodes = nodes + list(range(fresh, fresh + more))
                fresh += more
                found.append([0, *nodes])
                before = word
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.list_(pa.int64()))], ["id", name])

    return words.mapInArrow(number, f"id bigint, {name} array<bigint>")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of nodes that each word falls into."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            columns = [[], [], [], [], []]
            for word, n, number, ahead, behind in zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns)):
                letters = np.frombuffer(word.encode("latin-1"), np.uint8)
                again = np.concatenate([[False], letters[1:] == letters[:-1]])
                prefix, suffix = np.array(ahead), np.array(behind)[::-1]
                columns[0] += [prefix, prefix[:-1]]
                columns[1] += [suffix, suffix[1:]]
                columns[2].append(np.concatenate([np.full(len(prefix), _CUT), np.where(again, _WITHOUT_AGAIN, _WITHOUT)]))
                columns[3].append(np.full(2 * len(word) + 1, n))
                columns[4].append(np.full(2 * len(word) + 1, number))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["prefix", "suffix", "kind", "n", "id"])


def _neighbours(pairs: DataFrame) -> DataFrame:
    """``id``, the number of near words and the most frequent one.

    A pair holds at most one word for each letter there is and one cut word.
    """
    members = F.collect_list(F.struct("id", "kind", "n"))
    together = pairs.groupBy("prefix", "suffix").agg(members.alias("members")).where(F.size("members") > 1)
    each = together.select("members", F.explode("members").alias("m"))
    this, kind = F.col("m.id"), F.col("m.kind")
    near = F.filter("members", lambda o: (o.id != this) & ((o.kind + kind == _CUT + _WITHOUT) | (F.least(o.kind, kind) > _CUT)))
    best = F.array_max(F.transform("near", lambda o: F.struct(o.n.alias("n"), (-o.id).alias("minus_id"))))
    found = each.select("m.id", near.alias("near")).select("id", F.size("near").cast("long").alias("n_near"), best.alias("best"))
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and the last word that following the forms from it leads to.

    Each round doubles the steps taken, and a form is always more frequent than
    its word, so few rounds do.
    """
    found = forms.select("id", F.col("form_id").alias("root_id")).checkpoint()
    while True:
        on = found.select(F.col("id").alias("root_id"), F.col("root_id").alias("further"))
        next_one = found.join(on, "root_id", "left").select("id", F.coalesce("further", "root_id").alias("root_id"), "further").checkpoint()
        found = next_one.drop("further")
        if next_one.where(F.col("further").isNotNull()).isEmpty():
            return found


def spelling_variants(
    docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Words of the texts with those that differ by one letter.

    Words are runs of letters up to U+00FF, of which only A-Z are lower-cased,
    with ``min_letters`` letters and ``min_count`` occurrences at least.  Near
    words differ by exactly one inserted, deleted or replaced letter.  Per word:
    occurrences ``n``, near words ``n_near``, the most frequent of them as its
    ``form`` (of equals the first in code-point order) if that is ``min_ratio``
    times as frequent, else NULL, its ``form_n``, and the ``root``: the word at
    which following the forms ends, itself if it has none.

    A NULL text has no words, repeated rows count each time, and words may be of
    any length.  An empty table gives no rows.  Other columns are not read.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, so that forms end in a root")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(column(docs, text).alias("text")).where("text IS NOT NULL")
    counted = texts.mapInArrow(_count_words, "term binary, n bigint, docs bigint")
    counted = counted.select(F.decode("term", "ISO-8859-1").alias("word"), "n").where(F.length("word") >= min_letters)
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).checkpoint()

    # Numbers follow the order of the words, so the smaller one comes first in it.
    ahead = words.repartitionByRange("word").sortWithinPartitions("word")
    ahead = ahead.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    behind = ahead.select("id", F.reverse("word").alias("word")).repartitionByRange("word").sortWithinPartitions("word").checkpoint()
    both = ahead.join(_numbered(ahead, "ahead"), "id").join(_numbered(behind, "behind"), "id")
    pairs = both.select("word", "n", "id", "ahead", "behind").mapInArrow(_pairs, "prefix bigint, suffix bigint, kind bigint, n bigint, id bigint")

    enough = F.col("best.n") >= min_ratio * F.col("n")
    near = ahead.join(_neighbours(pairs), "id", "left").select(
        "word", "n", "id", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.minus_id")).alias("form_id"), F.when(enough, F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(near.where("form_id IS NOT NULL"))
    named = near.join(roots, "id", "left")
    for kind in ("form", "root"):
        named = named.join(ahead.select(F.col("id").alias(f"{kind}_id"), F.col("word").alias(kind)), f"{kind}_id", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
