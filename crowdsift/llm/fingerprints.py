"""Document fingerprinting with closed syncmers, using only built-in Spark SQL functions.

A k-gram (``k`` consecutive words) is an anchor if its first or last s-gram has the minimum hash of
all its s-grams (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only
on the k-gram itself, so a passage has the same anchors wherever it appears. About two in
``k - s + 1`` k-grams are selected, including at least one in any ``k - s`` consecutive k-grams.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    concat,
    get,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crowdsift.functions.sharing import bind
from crowdsift.llm.corpus import text_or_empty

# Thai, kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u9fff"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def extract_syncmers(text: Column, k: int = 8, s: int = 2) -> Column:
    """Extract anchors in text order, each with its starting word ``position`` and its ``hash``.

    The text is padded at both ends, so every word is covered by an anchor even in short texts,
    and the first positions are negative. A text with no words has no anchors.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def select_anchors(words: Column, sgram_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            min_edge_hash = least(sgram_hashes[start], sgram_hashes[start + (k - s)])
            return min_edge_hash == array_min(
                F.slice(sgram_hashes, start + 1, k - s + 1)
            )

        def build_anchor(start: Column) -> Column:
            kgram_hash = xxhash64(F.slice(sgram_hashes, start + 1, k - s + 1))
            return struct((start - (k - 1)).alias("position"), kgram_hash.alias("hash"))

        starts = when(size(words) > 2 * (k - 1), sequence(lit(0), size(words) - k))
        return transform(
            F.filter(starts.otherwise(array()), is_closed_syncmer), build_anchor
        )

    def hash_sgrams(words: Column) -> Column:
        starts = sequence(lit(0), size(words) - s)
        return transform(
            starts, lambda start: xxhash64(*[words[start + i] for i in range(s)])
        )

    padding = array_repeat(lit(""), k - 1)
    padded = concat(padding, regexp_extract_all(text, lit(_WORD_PATTERN), 0), padding)
    return bind(
        padded, lambda words: bind(hash_sgrams(words), partial(select_anchors, words))
    )


def fingerprint_documents(docs: DataFrame, k: int = 8, s: int = 2) -> DataFrame:
    """Add an ``anchors`` column computed from the full text; empty for null or empty text.

    Rows are processed independently without a shuffle, so identical texts get identical anchors.
    An existing ``anchors`` column is overwritten.
    """
    return docs.withColumn("anchors", extract_syncmers(text_or_empty(), k, s))


def to_hex_fingerprint(anchors: Column) -> Column:
    """Encode a fingerprint as eight hex digits per anchor, for storage and equality checks."""
    high_bits = transform(anchors["hash"], lambda value: shiftrightunsigned(value, 32))
    return array_join(transform(high_bits, lambda bits: lpad(F.hex(bits), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints' anchor hashes; 1 if both are empty."""
    intersection_size = size(array_intersect(one["hash"], other["hash"]))
    union_size = size(array_union(one["hash"], other["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def matching_positions(one: Column, other: Column) -> Column:
    """Locate each shared anchor's first occurrence in both texts: ``position``, ``other_position``.

    Matches are sorted by position in the first text. Matches from the same copied passage have a
    constant offset between the two positions.
    """

    def tag_anchors(anchors: Column, side: int) -> Column:
        # Negate the first text's positions so the two first occurrences are adjacent when sorted.
        return transform(
            anchors,
            lambda a: struct(
                a["hash"].alias("hash"),
                lit(side).alias("side"),
                (a.position * side).alias("at"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def match_previous(current: Column, index: Column) -> Column:
            previous = get(merged, index - 1)
            positions = struct(
                (-previous.at).alias("position"), current.at.alias("other_position")
            )
            return when(
                (previous["hash"] == current["hash"]) & (previous.side < current.side),
                positions,
            )

        return sort_array(array_compact(transform(merged, match_previous)))

    return bind(
        sort_array(concat(tag_anchors(one, -1), tag_anchors(other, 1))), find_matches
    )
