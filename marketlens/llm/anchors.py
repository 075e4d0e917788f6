"""Minimiser sampling: select a sparse set of suffixes that covers every window of a text.

A window's anchor is the position of its n-gram with the smallest hash (its minimiser). This depends
only on the window's content, so identical windows have anchors at the same relative offset.
Adjacent windows usually share an anchor: 100-byte windows yield about one anchor per 35 bytes.
Hashes are only used to select positions, never to test texts for equality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_WINDOW_BATCH_SIZE = 1 << 15
# The low bits of each hash are replaced with its position, so the minimum also encodes the argmin.
_POSITION_MASK = np.uint64((1 << 20) - 1)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Anchors(NamedTuple):
    """Anchor n-gram hashes and positions. Each anchor's windows span ``[start, end)``."""

    gram: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray


def gram_bytes(window_size: int) -> int:
    """Return the n-gram size in bytes: the largest power of two up to half the window size.

    This makes chance matches rare while keeping anchors sparse.
    """
    return 1 << max(0, (window_size // 2).bit_length() - 1)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Anchors]:
    """Yield ordered batches of anchors for all windows that do not cross a text boundary."""
    gram_size = gram_bytes(window_size)
    is_valid_start = np.zeros(len(data), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        is_valid_start[start : max(start, end - window_size + 1)] = True
    for base in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _gram_hashes(
            data[base : base + _WINDOW_BATCH_SIZE + window_size - 1], gram_size
        )
        positions = _sliding_argmin(hashes, window_size - gram_size + 1)
        positions[~is_valid_start[base : base + len(positions)]] = -1
        run_boundaries = np.flatnonzero(positions[1:] != positions[:-1]) + 1
        first = np.append(0, run_boundaries)
        last = np.append(run_boundaries, len(positions)) - 1
        is_valid = positions[first] >= 0
        first, last, anchor_positions = (
            first[is_valid],
            last[is_valid],
            positions[first[is_valid]],
        )
        anchor_hashes = hashes[anchor_positions].view(np.int64)
        yield Anchors(
            anchor_hashes,
            base + anchor_positions,
            base + first,
            base + last + window_size,
        )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    hashes = data.astype(np.uint64) * np.uint64(_ODD_MULTIPLIER)
    width = 1
    while width < gram_size:
        combined = hashes[:-width] * np.uint64(pow(_ODD_MULTIPLIER, width, 1 << 64))
        combined += hashes[width:]
        hashes, width = combined, 2 * width
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)
