"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many values are packed into the other 60, lowest bits first.
Ids are encoded in word-aligned blocks, so each block can be decoded independently. Each id is
stored as ``id + 1``. An id too large for 15 bits would increase the bit width of adjacent values,
so it is stored as the escape code 0, with ``id - ESCAPE_THRESHOLD`` after the block's last id.
"""

from __future__ import annotations

import numpy as np

IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = (1 << 15) - 1

# Values per word and bits per value, indexed by selector.
_SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
_PAYLOAD_BITS = 60


def _block_sizes(count: int) -> np.ndarray:
    return np.minimum(count - np.arange(0, count, IDS_PER_BLOCK), IDS_PER_BLOCK)


def _build_id_mask(id_counts: np.ndarray, escape_counts: np.ndarray) -> np.ndarray:
    """Build a mask that is true for ids and false for overflow values, given per-block counts."""
    return np.repeat(
        np.tile([True, False], len(id_counts)),
        np.column_stack([id_counts, escape_counts]).ravel(),
    )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most values into one word."""
    selectors = np.full(len(values), len(_SELECTOR_COUNTS), np.uint8)
    window_max = np.append(values, np.zeros(2 * _SELECTOR_COUNTS[0], values.dtype))
    window_size = 1
    for count, width in zip(
        _SELECTOR_COUNTS[::-1], _SELECTOR_BIT_WIDTHS[::-1], strict=True
    ):
        if count > window_size:  # The count at most doubles, so two windows cover it.
            window_max = np.maximum(
                window_max[: window_size - count], window_max[count - window_size :]
            )
            window_size = count
        fits = window_max[: len(values)] < 1 << width
        if not fits.any():
            break
        selectors -= fits
    return selectors


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids, returning the packed words and the word count of each block."""
    block_sizes = _block_sizes(len(ids))
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    escape_counts = np.bincount(
        escape_indices // IDS_PER_BLOCK, minlength=len(block_sizes)
    )
    codes = ids.astype(np.uint32) + 1
    codes[escape_indices] = 0
    is_id = _build_id_mask(block_sizes, escape_counts)
    values = np.empty(len(is_id), np.uint32)
    values[is_id], values[~is_id] = codes, ids[escape_indices] - ESCAPE_THRESHOLD

    # Greedy selection is sequential within a block, so vectorize each step across blocks.
    selectors = _find_densest_selectors(values)
    is_word_start = np.zeros(len(values), bool)
    densest_by_remaining = np.searchsorted(
        -_SELECTOR_COUNTS, -np.arange(2 * IDS_PER_BLOCK + 1)
    )
    block_ends = np.cumsum(block_sizes + escape_counts)
    cursors = block_ends - block_sizes - escape_counts
    ends = block_ends
    while len(cursors):
        chosen_selectors = np.maximum(
            selectors[cursors], densest_by_remaining[ends - cursors]
        )
        selectors[cursors], is_word_start[cursors] = chosen_selectors, True
        cursors = cursors + _SELECTOR_COUNTS[chosen_selectors]
        cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selectors[word_starts]
    words = selectors.astype("<u8") << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(_SELECTOR_COUNTS[selector]):
            packed |= (
                values[slot:][starts].astype(np.uint64)
                << slot * _SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] = packed
    return words, np.diff(np.searchsorted(word_starts, block_ends), prepend=0)


def decode(words: np.ndarray, words_per_block: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` ids from consecutive blocks, given the word count of each block."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = np.append(0, np.cumsum(_SELECTOR_COUNTS[selectors]))
    values = np.empty(word_starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = _SELECTOR_BIT_WIDTHS[selector]
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(_SELECTOR_COUNTS[selector]):
            values[slot:][starts] = (packed >> slot * width) & ((1 << width) - 1)

    block_sizes = _block_sizes(count)
    is_id = _build_id_mask(
        block_sizes,
        np.diff(word_starts[np.cumsum(words_per_block)], prepend=0) - block_sizes,
    )
    codes = values[is_id]
    ids = codes - 1
    ids[codes == 0] = values[~is_id] + ESCAPE_THRESHOLD
    return ids
