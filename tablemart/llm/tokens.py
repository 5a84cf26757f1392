"""Vectorised tokenisation of Arrow text columns.

A whole batch of documents is tokenised at once: every token gets a 64-bit
code computed from its bytes, and n-grams are combinations of codes, so no
Python string is made per token.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # text handled at once; a longer document is a slice of its own
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text, to bound memory."""
    offsets = _offsets(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def _offsets(column: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset of each row; NULL is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = _offsets(column)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`text_bytes`, with letters of all alphabets in lower case.  Each
    character gives one character, so that places in code points stay right."""
    return text_bytes(pc.utf8_lower(column))


@dataclass
class Tokens:
    """Tokens of a batch: code, first and last+1 byte; ``rows[r]:rows[r+1]``
    are the tokens of row ``r``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


_LETTERS = np.array([c if c >= 128 or chr(c).isalnum() else 0 for c in range(256)], np.uint8)


# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, Tai,
# Javanese, kana and bopomofo, Han and Yi.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x2E80, 0x312F), (0x31A0, 0x31FF),
    (0x3400, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF),
)
_JOINERS = "\u200c\u200d"  # shape letters inside a word
_SEPARATOR, _LETTER, _ALONE = range(3)


@cache
def _character_classes() -> np.ndarray:
    """By code point: separator, letter of a word, or a token of its own."""
    kinds = [_LETTER if unicodedata.category(chr(c))[0] in "LMN" else _SEPARATOR for c in range(0x40000)]
    classes = np.array(kinds, np.uint8)
    for first, last in _UNSPACED:
        classes[first : last + 1] *= _ALONE
    classes[[ord(c) for c in _JOINERS]] = _LETTER
    return classes


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of bytes and class of each non-ASCII character."""
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at]
    size = 2 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
    point = lead.astype(np.int64) & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        point[more] = point[more] << 6 | data[at[more] + k] & 0x3F
    return at, size, _character_classes().take(point, mode="clip")


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes (the finaliser of splitmix64)."""
    x = codes + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tokenize(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Tokens are runs of letters and digits of any alphabet, and the single
    characters of scripts that are written without spaces; punctuation, symbols
    and spaces separate them.  ``data`` is in lower case."""
    letters = _LETTERS[data]
    at, size, kinds = _wide_characters(data)
    for k in range(4):
        letters[at[(kinds == _SEPARATOR) & (size > k)] + k] = 0
    inside = letters != 0
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True  # no token spans two rows
    alone = kinds == _ALONE
    edge[at[alone]] = edge[at[alone] + size[alone]] = True
    cuts = np.flatnonzero(edge)
    keep = inside[cuts[:-1]]
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    if not len(starts):
        return Tokens(np.zeros(0, np.uint64), starts, ends, np.zeros(len(offsets), np.int64))
    # Polynomial hash: byte times a power of the multiplier by place in the token.
    place = np.arange(len(data), dtype=np.int32) - np.repeat(cuts[:-1].astype(np.int32), np.diff(cuts))
    power = np.full(int(place.max()) + 1, _MULTIPLIER)
    power = np.multiply.accumulate(power)
    terms = letters.astype(np.uint64) * power[place]
    codes = mix(np.add.reduceat(terms, cuts[:-1])[keep])
    return Tokens(codes, starts, ends, np.searchsorted(starts, offsets))


def tokenize_text(text: str) -> Tokens:
    return tokenize(*lower_bytes(pa.array([text])))


def ngram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Code of the n tokens from each position on; shorter than ``codes`` by n-1."""
    count = max(0, len(codes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _MULTIPLIER + codes[k : k + count]
    return mix(out)


class CodeFilter:
    """Quick test which codes may be in a small set, before an exact lookup."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes)
        bits = max(16, int(len(self.codes)).bit_length() + 6)
        self.mask = np.uint64((1 << bits) - 1)
        self.table = np.zeros(1 << bits, bool)
        self.table[(self.codes & self.mask).astype(np.int64)] = True

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Positions whose code is in the set."""
        maybe = np.flatnonzero(self.table[(codes & self.mask).astype(np.int64)])
        return maybe[np.isin(codes[maybe], self.codes)]


def characters_before(data: np.ndarray, start: int, positions: np.ndarray) -> np.ndarray:
    """Byte positions of one row (from byte ``start``) as code point positions."""
    if not len(positions):
        return positions
    lead = np.cumsum((data[start : int(positions.max())] & 0xC0) != 0x80)
    lead = np.concatenate([[0], lead])
    return lead[positions - start]
