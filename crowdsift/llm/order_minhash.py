"""Order MinHash sketches and banded edit distance.

Both represent a text as a sequence of shingles (lowercase word n-grams). The sketch follows
Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh32_intdigest

WORD_HASH_DTYPE = np.dtype("<u4")

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 16


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(text: str) -> np.ndarray:
    """Lowercase the text, split it on whitespace and hash each word."""
    words = text.lower().encode().split()
    return np.fromiter(map(xxh32_intdigest, words), WORD_HASH_DTYPE, len(words))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of ``size`` words. A shorter text produces a single shingle."""
    num_shingles = max(len(word_hashes) - size + 1, 1)
    hashes = np.ones(num_shingles, np.uint64)
    for offset in range(min(size, len(word_hashes))):
        hashes = hashes * _GOLDEN_GAMMA + word_hashes[offset : offset + num_shingles]
    return hashes


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its occurrence index."""
    order = np.argsort(hashes, kind="stable")
    positions = np.arange(len(hashes), dtype=np.uint64)
    sorted_hashes = hashes[order]
    group_starts = np.maximum.accumulate(
        positions * np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    )
    occurrences = np.empty_like(positions)
    occurrences[order] = positions - group_starts
    return _splitmix64_finalize(hashes + _splitmix64_finalize(occurrences + 1))


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a pseudorandom permutation of labelled shingles."""
    return _splitmix64_finalize(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    ) | np.uint64(1)


def sketch(
    labelled_shingles: np.ndarray, multipliers: np.ndarray, sample_size: int
) -> np.ndarray:
    """For each multiplier, hash the ``sample_size`` lowest-ranked shingles in text order."""
    num_samples = min(sample_size, len(labelled_shingles))
    batch_size = max(_HASH_BATCH_SIZE // len(labelled_shingles), 1)
    positions = np.empty((len(multipliers), num_samples), np.intp)
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * labelled_shingles
        for sample_index in range(num_samples):
            positions[start : start + batch_size, sample_index] = min_positions = (
                ranks.argmin(axis=1)
            )
            ranks[np.arange(len(ranks)), min_positions] = np.iinfo(np.uint64).max
    entries = multipliers
    for sampled in labelled_shingles[np.sort(positions, axis=1)].T:
        entries = entries * _GOLDEN_GAMMA + sampled
    return entries.view(np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    max_length = min(len(left), len(right))
    start = 0
    chunk_size = 256
    while start < max_length:
        stop = min(start + chunk_size, max_length)
        mismatches = left[start:stop] != right[start:stop]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return start + first_mismatch
        start, chunk_size = stop, 4 * chunk_size
    return max_length


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    For each edit count, tracks the furthest row reached on each diagonal, restricted to the band
    from which the end is still reachable (Ukkonen, "Algorithms for approximate string
    matching", 1985). Memory is linear, and time is quadratic in the actual distance.
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits:
        return False
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    origin = max_edits + 1
    last_row = np.minimum(len(left), len(right) - diagonals)
    furthest_rows = np.full(len(diagonals), -2)
    furthest_rows[origin] = -1
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = origin + max(-edits, target_diagonal - remaining_edits)
        high = origin + min(edits, target_diagonal + remaining_edits) + 1
        next_rows = (
            np.maximum(furthest_rows[low:high], furthest_rows[low + 1 : high + 1]) + 1
        )
        rows = np.minimum(
            np.maximum(next_rows, furthest_rows[low - 1 : high - 1]), last_row[low:high]
        )
        columns = rows + diagonals[low:high]
        matches = left.take(rows, mode="clip") == right.take(columns, mode="clip")
        for index in np.flatnonzero(matches & (rows < last_row[low:high])):
            rows[index] += _common_prefix_length(
                left[rows[index] :], right[columns[index] :]
            )
        furthest_rows[low:high] = rows
        if furthest_rows[origin + target_diagonal] == len(left):
            return True
    return False
