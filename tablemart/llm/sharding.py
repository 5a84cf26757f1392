"""Placement of documents in a weighted tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tablemart.llm.columns import free_name
from tablemart.session import ensure_checkpoint_dir

SLOT_BUCKETS = 1024  # parts of a shard that are numbered separately
FIRST_SHARDS = 40


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its relative capacity."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, regions: int = 5, racks: int = 2, founded: int = FIRST_SHARDS) -> tuple[Shard, ...]:
    """The tree of ``shards`` equal shards, numbered from 0.

    The first ``founded`` ones stand in runs over regions and racks.  Later ones
    are added by :func:`grow`, so from there on the tree for one more shard takes
    documents only into that shard.
    """
    first = min(shards, founded)
    tree = tuple(Shard(s * regions * racks // first // racks, s * regions * racks // first % racks, s) for s in range(first))
    for _ in range(shards - first):
        tree = grow(tree)
    return tree


def grow(tree: Sequence[Shard], weight: float = 1.0) -> tuple[Shard, ...]:
    """The tree with one more shard, in a region of its own.

    No other region's inner weights change, so documents move only from the
    old regions into the new shard, never between old shards.
    """
    region = max((s.region for s in tree), default=-1) + 1
    return (*tree, Shard(region, 0, max((s.shard for s in tree), default=-1) + 1, weight))


def _draw(key: Column, path: str, weight: float) -> Column:
    """Exponential waiting time with the node's weight as its rate; the node
    with the shortest time wins with a chance proportional to its weight."""
    mantissa = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 12).cast("double")
    return -F.log((mantissa + 0.5) / float(1 << 52)) / F.lit(float(weight))


def _descend(key: Column, nodes: dict[str, tuple[float, Column]]) -> Column:
    """The value of the node with the shortest draw; ties go to the first path."""
    if len(nodes) == 1:
        return next(iter(nodes.values()))[1]
    best = F.least(*[F.struct(_draw(key, path, w).alias("draw"), F.lit(path).alias("path")) for path, (w, _) in nodes.items()])

    def choose(best: Column) -> Column:
        out = F.lit(None).cast("int")
        for path, (_, value) in nodes.items():
            out = F.when(best.path == path, value).otherwise(out)
        return out

    return F.get(F.transform(F.array(best), choose), F.lit(0))


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Shard of a key: a weighted draw among regions, then among the region's
    racks, then among the rack's shards.

    A node's weight is the sum of its shards' weights, and a draw depends only
    on the key and the node.  So when weights change in one rack, documents
    move only into or out of the nodes on the way to it.  A NULL key is a key
    like any other.
    """
    key = F.coalesce(key.cast("string"), F.lit("null"))
    regions: dict[int, dict[int, list[Shard]]] = {}
    for s in tree:
        if s.weight > 0:
            regions.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    by_region = {}
    for region, racks in regions.items():
        by_rack = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{s.shard}": (s.weight, F.lit(s.shard)) for s in shards}
            by_rack[f"{region}/{rack}"] = (sum(s.weight for s in shards), _descend(key, leaves))
        by_region[f"{region}"] = (sum(w for w, _ in by_rack.values()), _descend(key, by_rack))
    return _descend(key, by_region)


def add_shard(docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id") -> DataFrame:
    """``docs`` with a ``shard`` column, in one pass without a shuffle.

    Rows with equal keys share a shard; NULL keys do too.  A column that is
    already named ``shard`` is replaced.
    """
    return docs.withColumn("shard", shard_of(F.col(key), tree))


def add_slots(rows: DataFrame, order: Sequence[str], shard: str = "shard", buckets: int = SLOT_BUCKETS) -> DataFrame:
    """``rows`` with a ``slot`` column that counts from 0 without gaps per shard.

    A shard can hold any number of rows, so it is numbered in ``buckets`` parts
    by hash of the ``order`` columns: each part starts where the parts before
    it end.  Rows equal in all ``order`` columns are numbered in any order.
    ``rows`` is read twice and should be narrow or stored.
    """
    bucket, first = free_name(rows, "bucket"), free_name(rows, "first_slot")
    rows = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = rows.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias(first))
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    within = Window.partitionBy(shard, bucket).orderBy(*order)
    out = rows.join(starts, [shard, bucket]).withColumn("slot", F.col(first) + F.row_number().over(within) - 1)
    return out.drop(bucket, first)


def shard_table(docs: DataFrame, tree: Sequence[Shard], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Placement of every document: doc_id, size (UTF-8 bytes of the text plus
    a header of 16), text_crc32, shard, slot, and grown_shard, its shard once
    the tree has one more.

    A NULL text has no bytes.  Repeated rows share a shard and get slots of
    their own; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grow(tree)).alias("grown_shard"),
    ).checkpoint()
    return add_slots(placed, ["doc_id", "text_crc32"])
