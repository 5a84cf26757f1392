"""Language of texts by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order.  A text is given
the language whose profile orders the text's own most frequent n-grams most
alike: the sum of the places by which they differ is smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemart.llm.tokens import text_slices

PROFILE_SIZE = 300
LONGEST = 3  # letters in an n-gram
UNKNOWN = "und"
_GAP = 1  # stands between words; a code point that is no letter


class Letters:
    """Texts as lower-case letters with one gap around each word."""

    def __init__(self):
        self.known = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)

    def ngrams(self, text: str) -> np.ndarray:
        """All n-grams of up to three letters or gaps, as numbers; none for a
        text without letters.  A gap is only at an n-gram's ends."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        letter = self.known[codes]
        codes = np.where(letter, codes, _GAP).astype(np.int64)
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[:-1] |= letter[1:]
        codes = codes[keep]
        grams = [codes[codes != _GAP]]
        joined = codes
        for n in range(2, LONGEST + 1):
            joined = (joined[:-1] << 21) | codes[n - 1 :]
            whole = np.ones(len(joined), bool)
            for k in range(1, n - 1):
                whole &= codes[k : k + len(joined)] != _GAP
            if n == 2:
                whole = (codes[:-1] != _GAP) | (codes[1:] != _GAP)
            grams.append(joined[whole])
        return np.concatenate(grams)


def most_frequent(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order; ties by number."""
    values, counts = np.unique(grams, return_counts=True)
    if len(values) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:size]


@dataclass
class Profiles:
    """Place of every n-gram in each language's profile; the profile's size
    stands for an n-gram that it lacks."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def of(cls, ranked: dict[str, list[int]], size: int = PROFILE_SIZE) -> Profiles:
        languages = sorted(ranked)
        grams = np.unique(np.concatenate([np.zeros(0, np.int64), *[np.array(g, np.int64) for g in ranked.values()]]))
        places = np.full((len(grams) + 1, len(languages)), size, np.int64)
        for k, language in enumerate(languages):
            listed = np.array(ranked[language], np.int64)
            places[np.searchsorted(grams, listed), k] = np.arange(len(listed))
        return cls(languages, grams, places, size)

    def predict(self, grams: np.ndarray) -> tuple[str, float]:
        """Closest language, ties by name, and 1 less its distance as a share
        of the largest possible."""
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(grams, self.size)
        at = np.searchsorted(self.grams, own)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        places = self.places[at]
        apart = np.where(places == self.size, self.size, np.abs(places - np.arange(len(own))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(own))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages in ``lang``, from every labelled text.

    n-grams are counted per slice of text and language before the shuffle;
    what reaches the driver is one profile per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            for part in text_slices(batch):
                by_language: dict[str, list[np.ndarray]] = {}
                for text, language in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    by_language.setdefault(language, []).append(letters.ngrams(text))
                for language, grams in by_language.items():
                    values, counts = np.unique(np.concatenate(grams), return_counts=True)
                    columns = [pa.array([language] * len(values), pa.string()), pa.array(values), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    ranked: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: r.place):
        ranked.setdefault(row.lang, []).append(row.gram)
    return Profiles.of(ranked, size)


def predict_language(docs: DataFrame, profiles: Profiles, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document.

    A text that is NULL or has no letters is ``und`` with score 0, and so is
    every text if there are no profiles.  Repeated rows give a row each; other
    columns are not read.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            for part in text_slices(batch):
                found = [profiles.predict(letters.ngrams(t or "")) for t in part.column("text").to_pylist()]
                columns = [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
