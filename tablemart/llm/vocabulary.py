"""Counts of terms that tasks gather from their texts before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa

# Distinct terms that a task holds at once; it passes its counts on beyond this.
HELD_TERMS = 1 << 20


def term_table(letters: bytes) -> bytes:
    """Translation of single bytes: A-Z to small letters, the other ``letters``
    to themselves and everything else to a space."""
    keep = set(letters)
    return bytes(b + 32 if 65 <= b <= 90 and b in keep else b if b in keep else 32 for b in range(256))


def counted_batches(
    batches: Iterator[pa.RecordBatch], terms: Callable[..., tuple[tuple, list[bytes]]], key_fields: list[str]
) -> Iterator[pa.RecordBatch]:
    """For ``terms(*row)``, a key and the terms of a row: per key and term the
    occurrences ``n`` and the rows ``docs`` that have it.

    A term can come several times, as counts are passed on when too many are
    held: sum them.
    """
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def emit() -> Iterator[pa.RecordBatch]:
        for key, (n, docs) in held.items():
            found = list(n)
            for at in range(0, len(found), 1 << 16):
                part = found[at : at + (1 << 16)]
                columns = [pa.array([k] * len(part), pa.string()) for k in key]
                columns += [pa.array(part, pa.binary()), pa.array([n[t] for t in part], pa.int64()), pa.array([docs[t] for t in part], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*key_fields, "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            key, found = terms(*row)
            n, docs = held.setdefault(key, (Counter(), Counter()))
            before = len(n)
            n.update(found)
            docs.update(set(found))
            size += len(n) - before
            if size > HELD_TERMS:
                yield from emit()
                size = 0
    yield from emit()
