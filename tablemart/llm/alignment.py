"""Banded edit alignment of a token pattern inside a longer token sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Alignment:
    """``distance`` edits turn the pattern into tokens ``start:end`` of the
    text; ``matched`` pattern tokens are found there unchanged."""

    distance: int
    matched: int
    start: int
    end: int


def align(pattern: np.ndarray, text: np.ndarray, at: int, band: int) -> Alignment:
    """Best alignment of the whole pattern with the text around position ``at``.

    Only cells within ``band`` places of the diagonal that starts at ``at`` are
    computed, so time and memory are pattern length times band.  Text before
    the first and after the last aligned token costs nothing.
    """
    n, width = len(pattern), 2 * band + 1
    at = int(at)
    places = np.arange(width)
    far = np.int64(1 << 30)
    low = at - band  # row i, cell c stands for text position low + i + c
    padded = np.zeros(n + width, np.uint64)
    inside = np.zeros(n + width, bool)
    first, last = max(low, 0), min(low + n + width, len(text))
    if last > first:
        padded[first - low : last - low] = text[first:last]
        inside[first - low : last - low] = True
    cost = np.empty((n + 1, width), np.int64)
    position = low + places
    cost[0] = np.where((position >= 0) & (position <= len(text)), 0, far)
    for i in range(1, n + 1):
        same = (padded[i - 1 : i - 1 + width] == pattern[i - 1]) & inside[i - 1 : i - 1 + width]
        step = cost[i - 1] + np.where(inside[i - 1 : i - 1 + width], ~same, far)
        step[:-1] = np.minimum(step[:-1], cost[i - 1, 1:] + 1)
        step = np.minimum(step, far)
        # Skipping text tokens moves right within the row, one edit each.
        cost[i] = np.minimum.accumulate(step - places) + places
        position = low + i + places
        cost[i][(position < 0) | (position > len(text))] = far
    c = int(np.argmin(cost[n]))
    distance = int(cost[n, c])
    if distance >= far:
        return Alignment(n, 0, at, at)
    i, matched, start, end = n, 0, None, None
    while i > 0:
        here = cost[i, c]
        same = inside[i - 1 + c] and padded[i - 1 + c] == pattern[i - 1]
        if inside[i - 1 + c] and cost[i - 1, c] + (not same) == here:
            if same:
                matched += 1
                start = low + i - 1 + c
                end = end if end is not None else start + 1
            i -= 1
        elif c + 1 < width and cost[i - 1, c + 1] + 1 == here:
            i, c = i - 1, c + 1
        else:
            c -= 1
    return Alignment(distance, matched, at if start is None else start, at if end is None else end)


def bridge(pattern: np.ndarray, text: np.ndarray, open_end: bool = False) -> tuple[int, int, int]:
    """Edits, unchanged tokens and text tokens used to turn the whole pattern into
    the text, or with ``open_end`` into the text up to the place that fits best."""
    n, width = len(pattern), len(text)
    if np.array_equal(pattern, text[:n] if open_end else text):
        return 0, n, n
    if not n or not width:
        return n + width, 0, width
    edit = 1 << 32  # fewest edits first, then most unchanged tokens
    moves = np.arange(width + 1) * edit
    cost = moves.copy()
    for token in pattern:
        step = cost + edit
        step[1:] = np.minimum(step[1:], cost[:-1] + np.where(text == token, -1, edit))
        cost = np.minimum.accumulate(step - moves) + moves
    end = int(np.argmin(cost)) if open_end else width
    matched = int(-cost[end] % edit)
    return (int(cost[end]) + matched) // edit, matched, end


def least_distances(pattern: np.ndarray, text: np.ndarray, starts: np.ndarray, band: int) -> np.ndarray:
    """Distances that :func:`align` finds around each of ``starts``, computed side by side."""
    n, width = len(pattern), 2 * band + 1
    places = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 29)
    position = np.asarray(starts)[:, None] - band + np.arange(n + width)
    inside = (position >= 0) & (position < len(text))
    padded = text[np.clip(position, 0, len(text) - 1)]
    valid = (position >= 0) & (position <= len(text))
    cost = np.where(valid[:, :width], np.int32(0), far)
    for i in range(1, n + 1):
        here = slice(i - 1, i - 1 + width)
        step = cost + np.where(inside[:, here], padded[:, here] != pattern[i - 1], far)
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(np.minimum(step, far) - places, axis=1) + places
        cost[~valid[:, i : i + width]] = far
    least = cost.min(axis=1)
    return np.where(least < far, least, n)
