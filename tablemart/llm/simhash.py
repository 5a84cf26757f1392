"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.llm.columns import free_name
from tablemart.llm.components import connected_components
from tablemart.llm.tokens import text_bytes, text_slices
from tablemart.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
GROUP_LIMIT = 4096  # fingerprints compared with each other in one place
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the XXH64 values
    of the text's shingles, repeats included.  A text with fewer words than a
    shingle is one shingle; one without words gives 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                data = data.tobytes()
                values = [fingerprint(data[a:b], shingle_words) for a, b in zip(offsets[:-1], offsets[1:])]
                found = pa.array(np.array(values, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def _halves(bits: list[int]) -> tuple[list[int], list[int]]:
    return bits[: len(bits) // 2], bits[len(bits) // 2 :]


def _variants(values: np.ndarray, keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-wildcard variants: for either half of ``bits`` and each bit of it,
    the value of the half without that bit, combined with ``keys``.

    Returns key, fingerprint and the bits that are not yet part of the key.
    """
    out_keys, out_rest = [], []
    for half, other in (_halves(list(bits)), _halves(list(bits))[::-1]):
        rest = np.uint64(sum(1 << b for b in other))
        mask = np.uint64(sum(1 << b for b in half))
        for bit in half:
            masked = values & mask & ~np.uint64(1 << bit)
            out_keys.append(_combine(_combine(keys, np.uint64(bit + 1)), masked))
            out_rest.append(np.full(len(values), rest))
    return np.concatenate(out_keys), np.tile(values, len(out_keys)), np.concatenate(out_rest)


def _combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (b + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``max_bits`` connect, without
    listing all such pairs: each value is linked once, when it is reached."""
    open_ = np.arange(len(values))
    left, right = [], []
    while len(open_):
        queue, open_ = [open_[0]], open_[1:]
        while queue and len(open_):
            at = queue.pop()
            near = np.bitwise_count(values[open_] ^ values[at]) <= max_bits
            reached, open_ = open_[near], open_[~near]
            left.append(np.full(len(reached), values[at]))
            right.append(values[reached])
            queue.extend(reached)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


_CLOSE = 8  # groups up to this size are compared by array shifts, larger ones singly
_LINKS = "key bigint, rest bigint, a bigint, b bigint"


def _group_links(max_bits: int, limit: int):
    """Turn sorted (key, rest, fingerprint) rows into links within each key.

    A key with more than ``limit`` fingerprints gives them back unlinked, with
    b NULL, to be indexed by more bits; it is never held in memory.
    """

    def table(key, rest, a, b) -> pa.RecordBatch:
        columns = [pa.array(x.view(np.int64)) for x in (key, rest, a)]
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([*columns, b], ["key", "rest", "a", "b"])

    def linked(key, rest, fp) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        sizes = np.diff(edges)
        left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        size_at = np.repeat(sizes, sizes)
        for shift in range(1, _CLOSE):
            near = (key[shift:] == key[:-shift]) & (size_at[shift:] <= _CLOSE)
            near = np.flatnonzero(near)
            near = near[np.bitwise_count(fp[near] ^ fp[near + shift]) <= max_bits]
            left.append(fp[near])
            right.append(fp[near + shift])
        for k in np.flatnonzero((sizes > _CLOSE) & (sizes <= limit)):
            a, b = _forest(fp[edges[k] : edges[k + 1]], max_bits)
            left.append(a)
            right.append(b)
        left, right = np.concatenate(left), np.concatenate(right)
        none = np.zeros(len(left), np.uint64)
        yield table(none, none, np.minimum(left, right), np.maximum(left, right))
        for k in np.flatnonzero(sizes > limit):
            part = slice(edges[k], edges[k + 1])
            yield table(key[part], rest[part], fp[part], None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)] * 3
        overflowing = None  # the key whose first rows have been given back
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("key", "rest", "fingerprint")]
            held = [np.concatenate(x) for x in zip(held, new)]
            if overflowing is not None:
                more = int(np.argmax(held[0] != overflowing)) if (held[0] != overflowing).any() else len(held[0])
                if more:
                    yield table(*[x[:more] for x in held], None)
                    held = [x[more:] for x in held]
                if not len(held[0]):
                    continue
                overflowing = None
            last = int(np.argmax(held[0] == held[0][-1])) if len(held[0]) else 0
            if last:
                yield from linked(*[x[:last] for x in held])
                held = [x[last:] for x in held]
            if len(held[0]) > limit:
                overflowing = held[0][0]
                yield table(*held, None)
                held = [x[:0] for x in held]
        if len(held[0]):
            yield from linked(*held)

    return run


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (up
    to 3) of each other, directly or over others.

    With at most three different bits, one half of the bits differs in at most
    one.  So every fingerprint is indexed by each half with each of its bits
    left out, and fingerprints under the same key are compared.  A key with
    too many fingerprints is indexed again in the same way by the half that is
    not yet part of it.  After three levels at most eight bits and three
    wildcards are free, which 2048 fingerprints exhaust, so groups are bounded
    whatever the data.
    """
    if not 0 <= max_bits <= 3 or limit < 2048:
        raise ValueError("max_bits is 0 to 3, and limit is at least 2048")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1 << 14):
                part = batch.slice(first, 1 << 14)
                key, rest, fp = (part.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("key", "rest", "a"))
                for free in np.unique(rest):
                    of = rest == free
                    bits = np.array([b for b in range(64) if int(free) >> b & 1])
                    found = _variants(fp[of], key[of], bits)
                    columns = [pa.array(x.view(np.int64)) for x in (found[0], found[2], found[1])]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "rest", "fingerprint"])

    level = distinct.select(F.lit(0).cast("long").alias("key"), F.lit(-1).cast("long").alias("rest"), F.col("fingerprint").alias("a"))
    links = None
    while True:
        indexed = level.mapInArrow(index, "key bigint, rest bigint, fingerprint bigint")
        grouped = indexed.repartition("key").sortWithinPartitions("key")
        found = grouped.mapInArrow(_group_links(max_bits, limit), _LINKS).distinct().checkpoint()
        here = found.where("b IS NOT NULL").select("a", "b")
        links = here if links is None else links.unionByName(here)
        level = found.where("b IS NULL").select("key", "rest", "a")
        if level.isEmpty():
            return links


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint and component_id of every document: the smallest
    doc_id that links of at most ``max_bits`` different bits reach.

    Equal fingerprints are merged before the search, so a group of copies of
    any size costs as much as one document.  A NULL text counts as empty;
    all empty texts have fingerprint 0 and so are linked.  Repeated rows give a
    row each.  A NULL doc_id is no candidate for component_id, which is NULL if
    a component has no other.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, text, doc_id, shingle_words).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    groups = groups.join(roots, groups.fingerprint == roots.node, "left")
    groups = groups.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, **options) -> DataFrame:
    """One document of each component of near-duplicates, the one with the
    smallest doc_id, with the columns of ``docs``.

    Different texts may share a doc_id: they are documents of their own, told
    apart by a hash of the text, and each stays if it is the first of its
    component.  Of rows equal in both one stays.  Documents without a doc_id
    can't be told apart and all stay.
    """
    name, repeated = free_name(docs, "document"), free_name(docs, "repeated")
    document = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    docs = docs.withColumn(name, F.when(F.col("doc_id").isNotNull(), document))
    ids = near_duplicates(docs, doc_id=name, **options).where("doc_id IS NOT NULL").checkpoint()
    firsts = ids.where("doc_id = component_id").groupBy("doc_id").agg((F.count(F.lit(1)) > 1).alias(repeated))
    kept = docs.join(firsts.withColumnRenamed("doc_id", name), name)
    out = kept.where(~F.col(repeated)).drop(name, repeated).unionByName(docs.where(F.col(name).isNull()).drop(name))
    if firsts.where(F.col(repeated)).isEmpty():
        return out
    return out.unionByName(kept.where(F.col(repeated)).dropDuplicates([name]).drop(name, repeated))
