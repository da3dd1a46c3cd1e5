"""Enhanced suffix array construction and maximal repeat detection for one bucket of fragments.

Suffixes that share a prefix form a longest common prefix (LCP) interval of the array, and these intervals nest as
a tree. A single stack-based scan traverses the tree bottom-up. An interval is a maximal repeat if its suffixes
are not all preceded by the same byte
(Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the preceding byte: either the preceding bytes differ, or the suffix starts its fragment.
_DIVERSE = -1


class Fragment(NamedTuple):
    """A byte string identified by `content`, with its bucket's anchor at `offset`."""

    content: int
    data: bytes
    offset: int


class Suffix(NamedTuple):
    """The suffix of fragment `content` beginning at `start`, along with its preceding byte."""

    data: bytes
    content: int
    start: int
    before: int


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def build_suffix_array(fragments: Sequence[Fragment], min_length: int) -> list[Suffix]:
    """Return the sorted suffixes at which a maximal repeat can start.

    All occurrences of a repeat start the same distance before the anchor, at a point where two fragments diverge
    when read backward from the anchor. Suffixes at any other distance are skipped.
    """
    reversed_prefixes = sorted(data[:offset][::-1] for _, data, offset in fragments)
    distances = {
        common_prefix_length(left, right) for left, right in pairwise(reversed_prefixes)
    }
    return sorted(
        Suffix(data[start:], content_id, start, data[start - 1] if start else _DIVERSE)
        for content_id, data, offset in fragments
        for distance in distances
        if 0 <= (start := offset - distance) <= len(data) - min_length
    )


def find_maximal_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, Sequence[Suffix]]]:
    """Yield the length and all occurrences of each maximal repeat of at least `min_length` bytes."""
    lcp_array = [
        common_prefix_length(left.data, right.data)
        for left, right in pairwise(suffixes)
    ] + [0]
    open_intervals: list[tuple[int, int, int]] = []
    for rank, (suffix, lcp) in enumerate(zip(suffixes, lcp_array)):
        left_bound, prev_byte = rank, suffix.before
        while open_intervals and open_intervals[-1][0] >= lcp:
            length, left_bound, interval_prev_byte = open_intervals.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else _DIVERSE
            if length > lcp and prev_byte == _DIVERSE:
                yield length, suffixes[left_bound : rank + 1]
        if lcp >= min_length:
            open_intervals.append((lcp, left_bound, prev_byte))
