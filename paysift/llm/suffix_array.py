"""Build the enhanced suffix array of a text shard and find maximal repeats with a stack scan."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cmp_to_key
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from paysift.llm.words import (
    ragged_arange,
    sliding_uint64,
    mix,
    sizes_to_offsets,
    run_starts,
)

_LEFT_DIVERSE = (
    256  # Sentinel for a preceding byte that is missing or differs between suffixes.
)
_MAX_KEY_BYTES = 1 << 24


class Segment(NamedTuple):
    """A text segment that occurs ``copies`` times, with the suffix ranges this shard owns."""

    copies: int
    owned_from: list[int]
    owned_to: list[int]
    text: bytes


@dataclass(frozen=True)
class Subtree:
    """A contiguous range of the suffix array whose suffixes share a prefix.

    Stores each suffix's segment index and offset, its preceding byte, and the length of its longest
    common prefix (LCP) with the next suffix.
    """

    suffixes: list[tuple[int, int]]
    left_bytes: list[int]
    common_prefixes: list[int]

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield the length and first and last suffix index of each maximal repeat, innermost first.

        The stack holds the open LCP intervals (Abouelhoda, Kurtz and Ohlebusch, 2004).
        Every interval is right-maximal, and is maximal if its preceding bytes differ.
        """
        stack = []
        for last, lcp in enumerate([*self.common_prefixes, 0]):
            first, left_byte = last, self.left_bytes[last]
            while stack and stack[-1][0] >= lcp:
                length, first, interval_left_byte = stack.pop()
                left_byte = (
                    left_byte if left_byte == interval_left_byte else _LEFT_DIVERSE
                )
                if length > lcp and length >= min_length and left_byte == _LEFT_DIVERSE:
                    yield length, first, last
            stack.append((lcp, first, left_byte))

    def longest_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (segment index, offset, length) of the longest maximal repeat at each suffix."""
        pending, next_index = [], 0
        for length, first, last in self.maximal_repeats(min_length):
            pending.extend(range(next_index, last + 1))
            next_index = last + 1
            while pending and pending[-1] >= first:
                yield *self.suffixes[pending.pop()], length


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` bytes."""
    if width >= 8:
        hashes, span = sliding_uint64(data)[:-7].copy(), 8
    else:
        hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
        span = 1
    while step := min(span, width - span):
        hashes = mix(hashes[:-step]) + hashes[step:]
        span = span + step
    return mix(hashes)


def build_subtrees(segments: Sequence[Segment], min_length: int) -> Iterator[Subtree]:
    """Sort this shard's suffixes into subtrees, skipping those with no maximal repeat.

    Suffixes are bucketed by their first ``min_length`` bytes. A bucket needs sorting only if it has
    at least two occurrences that are not all preceded by the same byte. A duplicated segment is
    inserted twice, which is enough for the scan to detect the repeat.
    """
    data = b"".join(segment.text for segment in segments)
    offsets = sizes_to_offsets([len(segment.text) for segment in segments])
    ranges = [
        (i, *r) for i, s in enumerate(segments) for r in zip(s.owned_from, s.owned_to)
    ]
    range_segment_ids, starts, ends = np.array(ranges).T
    segment_ids = np.repeat(range_segment_ids, ends - starts)
    positions = np.repeat(
        offsets[range_segment_ids] + starts, ends - starts
    ) + ragged_arange(ends - starts)

    hashes = window_hashes(data, min_length)[positions]
    order = np.argsort(hashes)
    segment_ids = segment_ids[order]
    positions = positions[order]
    bucket_starts = run_starts(hashes[order])
    left_bytes = np.frombuffer(data, np.uint8)[positions - 1].astype(np.int16)
    left_bytes[positions == offsets[segment_ids]] = _LEFT_DIVERSE
    copy_counts = np.array([min(segment.copies, 2) for segment in segments], np.int32)[
        segment_ids
    ]

    max_left_byte = np.maximum.reduceat(left_bytes, bucket_starts)
    is_left_diverse = (max_left_byte == _LEFT_DIVERSE) | (
        max_left_byte != np.minimum.reduceat(left_bytes, bucket_starts)
    )
    needs_sort = is_left_diverse & (np.add.reduceat(copy_counts, bucket_starts) > 1)
    for low, high in zip(
        bucket_starts[needs_sort], np.append(bucket_starts[1:], len(order))[needs_sort]
    ):
        rows = np.repeat(np.arange(low, high), copy_counts[low:high])
        slices = list(
            map(
                slice, positions[rows].tolist(), offsets[segment_ids[rows] + 1].tolist()
            )
        )
        suffix_order = _argsort_suffixes(data, slices)
        rows = rows[suffix_order]
        yield Subtree(
            list(
                zip(
                    segment_ids[rows].tolist(),
                    (positions[rows] - offsets[segment_ids[rows]]).tolist(),
                )
            ),
            left_bytes[rows].tolist(),
            [
                _common_prefix_length(a, b)
                for a, b in pairwise(data[slices[i]] for i in suffix_order)
            ],
        )


def _argsort_suffixes(data: bytes, slices: list[slice]) -> list[int]:
    """Return the indices that sort the suffixes.

    Suffixes are materialised as sort keys if they fit in ``_MAX_KEY_BYTES``. Otherwise, as can
    happen with periodic text, they are compared pairwise to limit memory use.
    """
    if sum(s.stop - s.start for s in slices) <= _MAX_KEY_BYTES:
        return sorted(range(len(slices)), key=lambda i: data[slices[i]])
    return sorted(
        range(len(slices)),
        key=cmp_to_key(lambda i, j: -(data[slices[i]] < data[slices[j]])),
    )


def _common_prefix_length(a: bytes, b: bytes) -> int:
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
