"""How far the sources of a language differ in their words.

Every source's share of each frequent term is compared with every other
source's.  Only a term's count in a source decides its share, so the terms of a
block are marked in indicator columns, one for each source and count that
occurs there.  The product of these columns with their transpose holds, for each
two sources, how many terms have which two counts; each such cell is then priced
once by the difference of the two shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemart.llm.columns import column
from tablemart.llm.vocabulary import counted_batches, term_table
from tablemart.session import ensure_checkpoint_dir

MIN_DOCS = 30
TOP_TERMS = 50
# Shares are whole numbers of billionths; each count gets five more occurrences.
UNIT = 1_000_000_000
ADDED = 5
# Terms of a language that are compared in one group of rows, and indicator
# columns of one matrix product.
BLOCK_TERMS = 1024
BLOCK_COLUMNS = 512

# In UTF-8 all letters beyond ASCII consist of bytes from 0x80 on.
_TERMS = term_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_COUNTS = "lang string, source string, term binary, n bigint, docs bigint"
_FOUND = "lang string, source string, part string, item binary, value bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return counted_batches(batches, lambda text, lang, source: ((lang, source), text.translate(_TERMS).split()), ["lang", "source"])


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    whole = total + ADDED * terms
    return np.array([1 + UNIT * (c + ADDED) // whole for c in counts.tolist()], np.int64)


def _add_distances(counts: np.ndarray, totals: list[int], terms: int, out: np.ndarray) -> None:
    """Add to ``out`` the distances of all pairs of sources over the terms
    (rows) of ``counts``, whose columns are the sources."""
    levels = [np.unique(counts[:, s], return_inverse=True) for s in range(counts.shape[1])]
    width = sum(len(values) for values, _ in levels)
    if width > BLOCK_COLUMNS and len(counts) > 1:
        half = len(counts) // 2
        _add_distances(counts[:half], totals, terms, out)
        _add_distances(counts[half:], totals, terms, out)
        return
    marks = np.zeros((len(counts), width), np.float32)  # exact: far fewer than 2**24 rows
    owner, share, at = np.empty(width, np.int64), np.empty(width, np.int64), 0
    for s, (values, place) in enumerate(levels):
        marks[np.arange(len(counts)), at + place] = 1
        owner[at : at + len(values)], share[at : at + len(values)] = s, _shares(values, totals[s], terms)
        at += len(values)
    blocks = [slice(a, a + BLOCK_COLUMNS) for a in range(0, width, BLOCK_COLUMNS)]
    for a in blocks:
        first, rows = np.unique(owner[a], return_index=True)
        for b in blocks:
            second, columns = np.unique(owner[b], return_index=True)
            joint = (marks[:, a].T @ marks[:, b]).astype(np.int64)
            joint *= np.abs(share[a][:, None] - share[b][None, :])
            out[np.ix_(first, second)] += np.add.reduceat(np.add.reduceat(joint, rows, axis=0), columns, axis=1)


def _compare(top: int):
    def compare(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].to_pylist()
        totals, kept = sources["total"].to_pylist(), sources["terms"][0].as_py()
        place = {name: s for s, name in enumerate(names)}
        rows = sorted(zip(terms["term"].to_pylist(), terms["sources"].to_pylist()))
        counts = np.zeros((len(rows), len(names)), np.int64)
        for r, (_, found) in enumerate(rows):
            for f in found:
                counts[r, place[f["source"]]] = f["n"]
        everywhere = counts.sum(axis=1)
        distance = np.zeros((len(names), len(names)), np.int64)
        if rows:
            # Terms of like frequency have like counts, so fewer columns.
            _add_distances(counts[np.argsort(everywhere)], totals, kept, distance)
        found = [(a, "pair", b.encode(), int(distance[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
        usual = _shares(everywhere, sources["lang_total"][0].as_py(), kept)
        for s, name in enumerate(names):
            more = np.where(counts[:, s] > 0, _shares(counts[:, s], totals[s], kept) - usual, 0)
            best = np.argsort(-more, kind="stable")[:top]
            found += [(name, "term", rows[r][0], int(more[r])) for r in best if more[r] > 0]
        columns = list(zip(*found)) or [[], [], [], []]
        types = [pa.string(), pa.string(), pa.binary(), pa.int64()]
        lang = pa.array([key[0].as_py()] * len(found), pa.string())
        return pa.Table.from_arrays([lang, *(pa.array(c, t) for c, t in zip(columns, types))], ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Ranked comparison of the sources of each language.

    Terms are runs of letters, those beyond ASCII included, of which only A-Z
    are lower-cased; a language keeps those in at least ``min_docs`` of its
    documents.  For each lang and source, part ``pair`` ranks all other sources
    of the language by the summed difference of their term shares, and part
    ``term`` the ``top_terms`` terms that the source uses more than its language
    does.  Shares are in billionths, exact whole numbers throughout.

    NULL in any column counts as the empty text.  Sources without a frequent
    term are compared too; in a language without one all distances are 0.
    Repeated rows count each time, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    empty = F.lit("")
    names = [F.coalesce(column(docs, c), empty).alias(n) for c, n in ((lang, "lang"), (source, "source"))]
    texts = docs.select(F.coalesce(column(docs, text), empty).cast("binary").alias("text"), *names)
    # Rows of a term are brought together once, for both groupings.
    counted = texts.mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    terms = by_term.where(F.col("docs") >= min_docs).select("lang", "term", "sources").checkpoint()

    totals = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select(*names).distinct().join(totals, ["lang", "source"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    lang_totals = sources.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(kept, "lang", "left")
    blocks = F.ceil(F.coalesce("terms", F.lit(0)) / BLOCK_TERMS)
    langs = lang_totals.select("lang", "lang_total", F.coalesce("terms", F.lit(0)).alias("terms"), F.greatest(blocks, F.lit(1)).alias("blocks")).checkpoint()

    spread = terms.join(langs.select("lang", "blocks"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).drop("blocks")
    beside = sources.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = spread.groupBy("lang", "block").cogroup(beside.groupBy("lang", "block")).applyInArrow(_compare(top_terms), _FOUND)
    summed = found.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
