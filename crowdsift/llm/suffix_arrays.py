"""Task-local routines for bucketing, sorting and matching suffixes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BITS = 16
_CHUNK_OFFSETS = np.arange(2 << _CHUNK_BITS, dtype=np.uint64)

MIN_DEPTH = 2 * _NGRAM_BYTES
MAX_DEPTH = 1 << _CHUNK_BITS


def _max_anchor_offset(depth: int) -> int:
    return (depth - _NGRAM_BYTES + 1) // 2


def anchor_bytes(depth: int) -> int:
    """Return the anchor length in bytes, slightly more than half of ``depth``."""
    return depth - _max_anchor_offset(depth) + 1


def find_anchor_runs(data: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive suffixes of at least ``depth`` bytes into runs that share an anchor.

    A suffix's anchor is a substring of its first ``depth`` bytes, positioned by the 8-byte n-gram
    with the minimum hash (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024), so suffixes that
    share that prefix have equal anchors. Returns the start offsets of the runs and their anchors.
    """
    max_offset = _max_anchor_offset(depth)
    starts = []
    anchors = []
    for offset in range(0, len(data) - depth + 1, 1 << _CHUNK_BITS):
        num_suffixes = min(len(data) - depth + 1 - offset, 1 << _CHUNK_BITS)
        ngrams = np.ndarray(
            num_suffixes + 2 * max_offset - 1, "<u8", data, offset, strides=1
        )
        minimizers = (ngrams * _HASH_MULTIPLIER & ~_CHUNK_OFFSETS[-1]) | _CHUNK_OFFSETS[
            : len(ngrams)
        ]
        window_size = 1
        while step := min(window_size, 2 * max_offset - window_size):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size = window_size + step
        positions = (minimizers & _CHUNK_OFFSETS[-1]).view(np.int64)
        positions -= max_offset * (
            positions - _CHUNK_OFFSETS[:num_suffixes].view(np.int64) >= max_offset
        )
        run_starts = np.append(0, np.flatnonzero(positions[1:] != positions[:-1]) + 1)
        starts.append(run_starts + offset)
        anchors.append(positions[run_starts] + offset)
    return np.concatenate(starts), np.concatenate(anchors)


def build_suffix_array(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sort order as indices into ``starts``, and the LCP array: the length of each
    suffix's longest common prefix with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)
    order = np.argsort(prefixes[starts].view(f"S{depth}").ravel(), kind="stable")
    sorted_prefixes = prefixes[starts[order]]
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that starts earlier in the text.

    Searches for all suffixes at once, using pointer jumping to skip entries already ruled out.
    """
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero((match_lengths > 0) & (positions[pointers] > positions))
    while len(active):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        is_later = positions[pointers[active]] > positions[active]
        active = active[(match_lengths[active] > 0) & is_later]
    return match_lengths


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest match with any suffix that starts earlier.

    That match is with the previous or the next smaller position in suffix order (Crochemore and
    Ilie, "Computing Longest Previous Factor in linear time and applications", 2008).
    """
    lcp_with_next = np.roll(lcp, -1)
    lcp_with_next_smaller = _lcp_with_previous_smaller(
        positions[::-1], lcp_with_next[::-1]
    )[::-1]
    return np.maximum(_lcp_with_previous_smaller(positions, lcp), lcp_with_next_smaller)
