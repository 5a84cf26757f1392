"""Credentials in texts.

Some strings are secrets by their form.  Others, such as a bare random string,
mean little alone; they are reported only when the parts that make a usable
credential stand close together: an access identifier, a secret and an endpoint.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.llm.tokens import characters_before, text_bytes, text_slices

SCOPE_CHARS = 400  # parts of one credential lie within so many bytes
# Sure forms, in the order in which equal starts are listed.
SURE = ("assign", "access", "hex")
# Weak parts: an identifier other than the sure ones, a bare secret, and a host
# to use them at.
WEAK = ("identifier", "bare_secret", "endpoint")

# All characters in the patterns are ASCII, so they run on UTF-8 bytes.  This
# one runs on text whose ASCII letters are lower-cased.
_ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{32,}")
_IDENTIFIER = re.compile(rb"(?:client_id|access_key_id|user(?:name)?|login|account)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.@=-]{4,})")
_BARE = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}+={0,2}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(rb"(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+")
_RANDOM = tuple(re.compile(p) for p in (rb"[0-9]", rb"[A-Z]", rb"[a-z]"))


Span = tuple[int, int]


def sure_spans(text: bytes, lower: bytes) -> dict[str, list[Span]]:
    """Spans that are secrets by their form alone, in bytes."""
    return {
        "assign": [m.span() for m in _ASSIGN.finditer(lower) if m.end(1) - m.start(1) >= 8],
        "access": [m.span() for m in _ACCESS.finditer(text)],
        "hex": [m.span() for m in _HEX.finditer(text)],
    }


def _joined(spans: list[Span]) -> list[Span]:
    """The same places as sorted, disjoint spans: a secret can lie in another."""
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _overlaps(span: Span, others: list[Span]) -> bool:
    """Whether the span shares a character with one of sorted, disjoint ones."""
    at = bisect_left(others, (span[1], 0))
    return at > 0 and others[at - 1][1] > span[0]


def _near(span: Span, others: list[Span], scope: int) -> bool:
    """Interval join of one span with sorted, disjoint ones: is any within reach?"""
    at = bisect_left(others, (span[0], 0))
    behind = at < len(others) and others[at][0] - span[1] <= scope
    return behind or (at > 0 and span[0] - others[at - 1][1] <= scope)


def linked_spans(text: bytes, lower: bytes, sure: dict[str, list[Span]], scope: int = SCOPE_CHARS) -> dict[str, list[Span]]:
    """Weak parts that have complementary parts within ``scope`` bytes.

    A bare secret needs an identifier (weak or sure) nearby.  An identifier
    needs a secret, bare or assigned, and an endpoint needs both.
    """
    taken = _joined([s for spans in sure.values() for s in spans])
    names = [s for s in (m.span() for m in _IDENTIFIER.finditer(lower)) if not _overlaps(s, taken)]
    identifiers = _joined(names + sure["access"])
    if not identifiers:
        return {kind: [] for kind in WEAK}
    bare = [m.span() for m in _BARE.finditer(text) if all(p.search(m.group()) for p in _RANDOM)]
    bare = [s for s in bare if not _overlaps(s, taken)]
    secrets = _joined(bare + sure["assign"] + sure["hex"])
    return {
        "identifier": [s for s in names if _near(s, secrets, scope)],
        "bare_secret": [s for s in bare if _near(s, identifiers, scope)],
        "endpoint": [
            s for s in (m.span() for m in _ENDPOINT.finditer(lower)) if _near(s, identifiers, scope) and _near(s, secrets, scope)
        ],
    }


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", scope: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of kind, start and
    end (code points, end exclusive), by start, then kind as listed.

    NULL and empty texts have no spans; repeated rows and ids give a row each;
    other columns are not read.  Each document is searched on its own, and a
    scope reaches across lines but never across documents.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = (*SURE, *WEAK)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans_of(data: np.ndarray) -> list[dict]:
        content = data.tobytes()
        lower = content.lower()
        sure = sure_spans(content, lower)
        found = sure | linked_spans(content, lower, sure, scope)
        places = sorted((s, k, e) for k, kind in enumerate(kinds) for s, e in found[kind])
        if not places:
            return []
        edges = characters_before(data, 0, np.array([(s, e) for s, _, e in places]))
        return [{"kind": kinds[k], "start": int(a), "end": int(b)} for (_, k, _), (a, b) in zip(places, edges)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                spans = pa.array([spans_of(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], span)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), spans], ["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")
