"""Front coding and longest common prefix (LCP) aware merging of sorted suffix runs.

The merge uses the LCP loser tree of Bingmann, Sanders and Schimek, "Communication-Efficient String
Sorting" (IPDPS 2020).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import zstandard

# Fields: LCP length, tail length, left context length, route, rank, block, offset.
_ENTRY_HEADER = struct.Struct("<HHHIqII")
_COUNT = struct.Struct("<I")


class Suffix(NamedTuple):
    """A truncated suffix (``text``) and its left context (``lead``).

    Suffixes that may share a window have the same routing key, ``route``, which determines the
    node that merges them. ``rank`` is the sort key of the source document.
    """

    text: bytes
    lead: bytes
    route: int
    rank: int
    block: int
    offset: int


# An (LCP length, suffix) pair, where the LCP is with the previous suffix in the sorted run.
Entry = tuple[int, Suffix]


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def pack_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix shared with each predecessor."""
    headers = [_COUNT.pack(len(suffixes))]
    payloads = []
    previous = b""
    for text, context, route, rank, block, offset in suffixes:
        lcp = common_prefix(previous, text)
        tail = text[lcp:]
        headers.append(
            _ENTRY_HEADER.pack(lcp, len(tail), len(context), route, rank, block, offset)
        )
        payloads += (context, tail)
        previous = text
    return zstandard.compress(b"".join(headers + payloads), 1)


def unpack_run(run: bytes) -> Iterator[Entry]:
    """Decompress a packed run and lazily decode its entries."""
    data = zstandard.decompress(run)
    end = _COUNT.size + _COUNT.unpack_from(data)[0] * _ENTRY_HEADER.size
    text = b""
    headers = _ENTRY_HEADER.iter_unpack(data[_COUNT.size : end])
    for lcp, tail_len, context_len, route, rank, block, offset in headers:
        start = end
        tail_start = end + context_len
        end = end + context_len + tail_len
        text = text[:lcp] + data[tail_start:end]
        yield lcp, Suffix(text, data[start:tail_start], route, rank, block, offset)


def merge_runs(runs: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single sorted run with updated LCP lengths.

    Each tree node stores the losing run, and each run tracks the LCP of its head with the suffix
    it lost to. Along the previous winner's path, all LCPs are relative to that winner, so the
    head with the longer LCP sorts first. Bytes are compared only on a tie, starting after the
    common prefix.
    """
    runs = list(runs)
    num_runs, sentinel = len(runs), (-1, None)
    if not num_runs:
        return
    lcps, heads = map(list, zip(*(next(run, sentinel) for run in runs)))

    def break_tie(first: int, second: int) -> tuple[int, int]:
        if lcps[first] < 0:
            return first, second
        left = heads[first].text
        right = heads[second].text
        lcp = common_prefix(left, right, lcps[first])
        if left[lcp : lcp + 1] > right[lcp : lcp + 1]:
            first, second = second, first
        lcps[second] = lcp
        return first, second

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        pair = sorted(
            winners[2 * node : 2 * node + 2], key=lcps.__getitem__, reverse=True
        )
        is_tie = lcps[pair[0]] == lcps[pair[1]]
        winners[node], losers[node] = break_tie(*pair) if is_tie else pair

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], sentinel)
        node = winner + num_runs
        while node := node >> 1:
            opponent = losers[node]
            if lcps[opponent] > lcps[winner]:
                winner, losers[node] = opponent, winner
            elif lcps[opponent] == lcps[winner]:
                winner, losers[node] = break_tie(winner, opponent)
