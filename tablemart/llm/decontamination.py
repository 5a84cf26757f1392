"""Benchmark passages inside documents, found within an edit distance.

The CGK embedding walks over a token sequence and at each step writes the
current token and then stays or moves on, by a random bit that depends on step
and token.  Two sequences at a small edit distance soon walk in step again, so
their embeddings differ in few places.  Some sampled places of the embedding
form a key.  Each item is embedded from places all over it, so that edits at its
ends or anywhere else leave some keys whole; where a document has a key of an
item, the two are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.llm.alignment import align, least_distances
from tablemart.llm.columns import column, union_all
from tablemart.llm.tokens import Tokens, characters_before, lower_bytes, mix, ngram_codes, text_slices, tokenize, tokenize_text
from tablemart.session import ensure_checkpoint_dir

MAX_EDITS = 0.2  # edits per token of an item
BLOCK_BYTES = 6_000_000  # of benchmark text that a task holds at once, about 10,000 items of 100 words
_CHUNK = 1 << 14  # windows embedded at once, so that the arrays stay in cache


@dataclass(frozen=True)
class Walk:
    """One random walk of ``steps`` steps (up to 32), read forward from the first token of
    a window or backward from its last; each row of ``samples`` is a key."""

    seed: int
    steps: int
    backward: bool
    samples: tuple[tuple[int, ...], ...]


def make_walks(steps: int, walks: int = 6, keys: int = 4, sampled: int = 5, seed: int = 11) -> tuple[Walk, ...]:
    """Walks for items of at least ``steps`` tokens, which a walk never leaves.

    Half are read in either direction, so that an edit spoils only the keys of
    the walks that come to it.
    """
    random = np.random.default_rng(seed + steps)
    # One place from each stretch of the walk, as neighbours often hold one token.
    stretches = np.linspace(0, steps, sampled + 1).astype(int)
    places = [tuple(tuple(random.integers(stretches[:-1], stretches[1:]).tolist()) for _ in range(keys)) for _ in range(walks)]
    return tuple(Walk(seed + k, steps, k % 2 == 1, p) for k, p in enumerate(places))


STRIDE = 2  # tokens between the places of an item from which walks begin
# Items are embedded by the longest walk that they can hold.
TIERS = (make_walks(12), make_walks(8))
MIN_TOKENS = 8  # shorter items are found by pieces that no edit touches
# A short item says nothing about a document if all documents together would hold
# it this often by chance.
CHANCE = 0.1


def embed(codes: np.ndarray, walk: Walk, count: int) -> list[np.ndarray]:
    """Keys of the windows that start at the first ``count`` tokens.

    ``codes`` goes on for ``walk.steps`` tokens behind these.  All walks are
    followed from their last step to the first: what a walk collects from a
    token on is what it collects from that token or the next one a step later.
    """
    tokens = (codes >> np.uint64(32)).astype(np.uint32)
    moves = mix(codes, walk.seed).astype(np.uint32)
    keys = [np.zeros(len(codes), np.uint32) for _ in walk.samples]
    for step in reversed(range(walk.steps)):
        left = count + step
        moved = np.uint32(0) - ((moves[:left] >> np.uint32(step)) & np.uint32(1))  # all bits or none
        for k, places in enumerate(walk.samples):
            if step < max(places):
                stay, go = keys[k][:left], keys[k][1 : left + 1]
                keys[k] = stay ^ ((stay ^ go) & moved)
            if step in places:
                keys[k] = keys[k][:left] * np.uint32(0x9E3779B1) + tokens[:left]
    return [k[:count] ^ (k[:count] >> np.uint32(15)) for k in keys]


@dataclass
class _Keys:
    """Items and places in them by key, with a table that rules out most other keys."""

    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    table: np.ndarray = field(init=False)

    def __post_init__(self):
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.items, self.places = self.keys[order], self.items[order].astype(np.int32), self.places[order].astype(np.int32)
        bits = min(22, max(16, len(self.keys).bit_length() + 6))
        self.table = np.zeros(1 << bits, bool)
        self.table[self.keys & np.uint32(len(self.table) - 1)] = True

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in ``keys``, the items that have the key there, and where they have it."""
        maybe = np.flatnonzero(self.table[keys & np.uint32(len(self.table) - 1)])
        first = np.searchsorted(self.keys, keys[maybe], "left")
        count = np.searchsorted(self.keys, keys[maybe], "right") - first
        at = np.repeat(maybe, count)
        within = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
        entry = np.repeat(first, count) + within
        return at, self.items[entry].astype(np.int64), self.places[entry]


def _pair(codes: np.ndarray, items: np.ndarray) -> np.ndarray:
    return (((codes ^ (items * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(42)).astype(np.int64)


class BenchmarkIndex:
    """Keys of benchmark items, and the search for items in tokenised texts."""

    def __init__(self, texts: list[str], max_edits: float = MAX_EDITS):
        self.items = [tokenize_text(t).codes for t in texts]
        self.lengths = np.array([len(i) for i in self.items], np.int64)
        self.max_edits = max_edits
        self.holds = np.zeros(1 << 22, bool)  # hashed (item, token) pairs
        for number, codes in enumerate(self.items):
            self.holds[_pair(codes, np.array([number], np.uint64))] = True
        self.walks: list[tuple[Walk, list[_Keys]]] = []
        self.pieces = self._short_items()
        longer = 1 << 60
        for tier in TIERS:
            steps = tier[0].steps
            members = np.flatnonzero((self.lengths >= steps) & (self.lengths < longer))
            longer = steps
            if not len(members):
                continue
            # Walks begin at every second place and at the last that holds one.
            begins = [np.union1d(np.arange(0, n - steps + 1, STRIDE), n - steps) for n in self.lengths[members]]
            items, places = np.repeat(members, [len(b) for b in begins]), np.concatenate(begins)
            first = np.repeat(np.cumsum(self.lengths[members]) - self.lengths[members], [len(b) for b in begins])
            for walk in tier:
                codes = [self.items[i][::-1] if walk.backward else self.items[i] for i in members]
                codes = np.concatenate([*codes, np.zeros(steps, np.uint64)])
                keys = embed(codes, walk, len(codes) - steps)
                self.walks.append((walk, [_Keys(k[first + places], items, places) for k in keys]))

    def _short_items(self) -> list[tuple[int, _Keys]]:
        """Keys of items too short for a walk, by number of tokens in the key.

        An item is cut into one piece more than it may have edits, so one piece
        stays whole; without edits the piece is the item.
        """
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for item in np.flatnonzero((self.lengths > 0) & (self.lengths < MIN_TOKENS)).tolist():
            codes = self.items[item]
            count = min(int(self.max_edits * len(codes)) + 1, len(codes))
            cuts = np.linspace(0, len(codes), count + 1).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(b - a, []).append((int(ngram_codes(codes[a:b], b - a)[0]) & 0xFFFFFFFF, item, a))
        return [(n, _Keys(*(np.array(c, t) for c, t in zip(zip(*p), (np.uint32, np.int64, np.int64))))) for n, p in pieces.items()]

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Distinct (token position, item) pairs at which an item may start."""
        found = [np.zeros((0, 2), np.int64)]
        for n, table in self.pieces:
            at, items, places = table.matches(ngram_codes(codes, n).astype(np.uint32))
            found.append(np.stack([at - places, items], axis=1))
        for backward in (False, True):
            ordered = np.concatenate([codes[::-1] if backward else codes, np.zeros(64, np.uint64)])
            for first in range(0, len(codes), _CHUNK):
                count = min(_CHUNK, len(codes) - first)
                for walk, tables in self.walks:
                    if walk.backward == backward:
                        part = ordered[first : first + count + walk.steps]
                        for table, keys in zip(tables, embed(part, walk, count)):
                            at, items, places = table.matches(keys)
                            at = at + first - places
                            if backward:
                                at = len(codes) - at - self.lengths[items]
                            found.append(np.stack([at, items], axis=1))
        found = np.concatenate(found)
        order = np.unique(found[:, 0] * len(self.items) + found[:, 1])
        return np.stack([order // len(self.items), order % len(self.items)], axis=1)

    def _plausible(self, codes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Which candidate windows hold enough of their item's tokens: each edit
        adds at most one token that the item lacks."""
        keep = np.zeros(len(pairs), bool)
        for first in range(0, len(pairs), _CHUNK // 4):
            at, items = pairs[first : first + _CHUNK // 4].T
            width = np.minimum(self.lengths[items], 48)
            places = at[:, None] + np.arange(48)
            counted = (np.arange(48) < width[:, None]) & (places >= 0) & (places < len(codes))
            window = codes[np.clip(places, 0, len(codes) - 1)]
            shared = (self.holds[_pair(window, items.astype(np.uint64)[:, None])] & counted).sum(1)
            keep[first : first + len(at)] = shared >= width - (self.max_edits * self.lengths[items]).astype(int)
        return keep

    def _close(self, codes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Which candidate windows are within the item's edits, if the text around
        them, also of other rows, may be used."""
        keep = np.zeros(len(pairs), bool)
        order = np.argsort(pairs[:, 1], kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(pairs[order, 1])) + 1) if len(pairs) else ():
            item = pairs[group[0], 1]
            edits = int(self.max_edits * self.lengths[item])
            for first in range(0, len(group), 256):
                part = group[first : first + 256]
                keep[part] = least_distances(self.items[item], codes, pairs[part, 0], edits + 1) <= edits
        return keep

    def search(self, tokens: Tokens) -> list[tuple[int, int, int, int, int]]:
        """Row, item, first and last+1 token and edit distance of each passage.

        Of passages of one item that overlap, the closest is returned.
        """
        pairs = self.candidates(tokens.codes)
        pairs = pairs[self._plausible(tokens.codes, pairs)]
        pairs = pairs[self._close(tokens.codes, pairs)]
        if not len(pairs):
            return []
        # A window that begins before its row or after it belongs to the row
        # that holds its middle.
        middle = np.clip(pairs[:, 0] + self.lengths[pairs[:, 1]] // 2, 0, len(tokens.codes) - 1)
        rows = np.searchsorted(tokens.rows, middle, side="right") - 1
        starts: dict[tuple[int, int], list[int]] = {}
        for row, (at, item) in zip(rows.tolist(), pairs.tolist()):
            starts.setdefault((row, item), []).append(at)
        found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for (row, item), begins in starts.items():
            first, last = int(tokens.rows[row]), int(tokens.rows[row + 1])
            hits = self._compare(tokens.codes[first:last], [at - first for at in begins], item)
            found[row, item] = [(d, a + first, b + first) for d, a, b in hits]
        out = []
        for (row, item), hits in found.items():
            kept: list[tuple[int, int, int]] = []
            for d, a, b in sorted(hits):
                if all(b <= c or a >= e for _, c, e in kept):
                    kept.append((d, a, b))
            out += [(row, item, a, b, d) for d, a, b in kept]
        return out

    def _compare(self, text: np.ndarray, begins: list[int], item: int) -> list[tuple[int, int, int]]:
        """Edit distances and places of the item near the tokens ``begins``, in
        ascending order, where it is close enough."""
        pattern = self.items[item]
        n = len(pattern)
        edits = int(self.max_edits * n)
        hits: list[tuple[int, int, int]] = []
        groups: list[list[int]] = []
        for at in begins:
            if hits and at < hits[-1][2]:
                continue
            if at >= 0 and np.array_equal(text[at : at + n], pattern):
                hits.append((0, at, at + n))
            elif groups and at - groups[-1][0] <= edits:
                groups[-1].append(at)
            else:
                groups.append([at])
        # Passages that begin so close together overlap, and one wider band finds the best.
        for group in groups:
            spread = group[-1] - group[0]
            best = align(pattern, text, group[0] + spread // 2, edits + 1 + (spread + 1) // 2)
            if best.distance <= edits:
                hits.append((best.distance, best.start, best.end))
        return hits


def _blocks(benchmark: DataFrame, text: str, size: int) -> list[DataFrame]:
    """The distinct texts ``t`` of the benchmark with a ``key``, in blocks of about ``size`` bytes."""
    texts = benchmark.select(F.sha2(F.col(text), 256).alias("key"), F.col(text).alias("t")).where("t IS NOT NULL").distinct()
    blocks = -(-(texts.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // size)
    return [texts.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block) for block in range(blocks)]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    max_edits: float = MAX_EDITS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, start and end (code
    points, end exclusive) and distance (token edits).

    An item matches where at most ``max_edits`` of its tokens differ; case and
    punctuation are ignored.  This holds for items of any length, so one of a few
    everyday words is found wherever these stand.  The benchmark is searched in
    blocks of bounded size, each in one pass over the documents that shuffles
    none of them.  With more than one block, each pass runs and stores what it
    found before the next begins, so that no more than one is held at a time.

    A document gives a row for each passage and none if it is clean, empty or
    NULL; repeated documents and repeated items give a row each.  Other columns
    are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key string, start bigint, end bigint, distance int"

    def searcher(keys: list[str], index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    data, offsets = lower_bytes(part.column("text"))
                    tokens = tokenize(data, offsets)
                    hits = index.search(tokens)
                    spans = []
                    for row, _, first, last, _ in hits:
                        edges = np.array([tokens.starts[first], tokens.ends[last - 1]])
                        spans.append(characters_before(data, int(offsets[row]), edges).tolist())
                    columns = [
                        part.column("doc_id").take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([keys[h[1]] for h in hits]),
                        pa.array([s[0] for s in spans], pa.int64()),
                        pa.array([s[1] for s in spans], pa.int64()),
                        pa.array([h[4] for h in hits], pa.int32()),
                    ]
                    if hits:
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "start", "end", "distance"])

        return run

    blocks = _blocks(benchmark, text, block_bytes)
    found = [docs.sparkSession.createDataFrame([], schema)] if not blocks else []
    for block in blocks:
        items = block.collect()
        hits = rows.mapInArrow(searcher([i.key for i in items], BenchmarkIndex([i.t for i in items], max_edits)), schema)
        found.append(_stored(hits) if len(blocks) > 1 else hits)
    named = benchmark.select(F.sha2(F.col(text), 256).alias("key"), F.col(item_id).alias("item_id"))
    return union_all(found).join(named, "key").select("doc_id", "item_id", "start", "end", "distance")


def _stored(found: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(found.sparkSession)
    return found.checkpoint()


def _telling(docs: DataFrame, texts: list[str], chance: float) -> list[str]:
    """The items that no document is likely to hold by chance.

    Items of :data:`MIN_TOKENS` tokens always are.  For shorter ones the tokens
    of all documents are counted: the expected number of places is that of all
    tokens times the share of each of the item's tokens.
    """
    codes = [tokenize_text(t).codes for t in texts]
    short = [c for c in codes if 0 < len(c) < MIN_TOKENS]
    if not short:
        return texts
    wanted = np.unique(np.concatenate(short))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, tokens = np.zeros(len(wanted) + 1, np.int64), 0
        for batch in batches:
            for part in text_slices(batch):
                there = tokenize(*lower_bytes(part.column("text"))).codes
                at = np.searchsorted(wanted, there)
                same = wanted[np.minimum(at, len(wanted) - 1)] == there
                found += np.bincount(at[same], minlength=len(found))
                tokens += len(there)
        found[-1] = tokens
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["token", "n"])

    counted = docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect()
    n = {r.token: r.n for r in counted}
    total = max(n.get(len(wanted), 0), 1)

    def expected(item: np.ndarray) -> float:
        return total * float(np.prod([n.get(int(t), 0) / total for t in np.searchsorted(wanted, item)]))

    return [t for t, c in zip(texts, codes) if len(c) >= MIN_TOKENS or len(c) and expected(c) < chance]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS, block_bytes: int = BLOCK_BYTES, chance: float = CHANCE
) -> DataFrame:
    """Documents that hold no passage of the benchmark, with their own columns.

    An item of a few common words, such as a one-word answer, stands in many
    texts that know nothing of the benchmark.  Only items that all documents
    together hold less than ``chance`` times by chance count as passages.

    A benchmark of one block is searched in the pass that returns the documents.
    For a larger one, the texts that hold a passage are stored block by block
    and their documents left out by a join.
    """

    def sift(index: BenchmarkIndex, clean: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    hits = index.search(tokenize(*lower_bytes(part.column("text"))))
                    keep = np.full(part.num_rows, clean)
                    keep[[h[0] for h in hits]] = not clean
                    yield part.filter(pa.array(keep))

        return run

    blocks = _blocks(benchmark, "text", block_bytes)
    texts = docs.select(F.sha2("text", 256).alias("key"), "text")
    found = []
    for block in blocks:
        index = BenchmarkIndex(_telling(docs, [i.t for i in block.collect()], chance), max_edits)
        if len(blocks) == 1:
            clean = docs.mapInArrow(sift(index, True), docs.schema)
            return clean.select(*[column(clean, c) for c in clean.columns])
        found.append(_stored(texts.mapInArrow(sift(index, False), texts.schema).select("key").distinct()))
    if not found:
        return docs
    found = union_all(found)
    return docs.join(found, F.sha2(docs["text"], 256) == found["key"], "left_anti")
