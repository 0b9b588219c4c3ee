"""Score document quality against per-language baselines, using only Spark SQL functions.

Each document has two histograms: character classes and its language's most frequent words. Both are
compared with the language baseline by Jensen-Shannon distance. Short texts have more sampling
noise, so the thresholds loosen as counts decrease and are not applied below a minimum count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    find_in_set,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from crowdsift.functions.sharing import bind
from crowdsift.llm.corpus import (
    wrap_input_columns,
    unwrap_input_columns,
    checkpoint_and_clean_shuffles,
    text_or_empty,
)
from crowdsift.operators.skew import broadcast_if_small, top_k_per_key

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_ALL_LETTERS_PATTERN = r"\A[\p{L}\p{M}]+\z"
# Character class patterns. Characters that match none of them count as symbols.
_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Listing the characters enables a table lookup, which is much faster than a Unicode property match.
_LATIN_LOWERCASE_OR_SPACE_PATTERN = (
    "[ abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ]+"
)
_PUNCTUATION_PATTERN = r"""[.,;:?'"()«»\-\u2010-\u201f、。，]+"""
_UPPERCASE_PATTERN = r"\p{Lu}+"
_WHITESPACE_PATTERN = r"[\s\p{Z}]+"
_NUMBER_PATTERN = r"\p{N}+"
_NUM_CHAR_CLASSES = 6

# DuckDB SQL equivalent of the base counts and the length and repetition rule. Assumes unique ids.
BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), echoes AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(echoes.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN echoes USING (doc_id)
"""


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance from the baseline for a histogram of ``n >= min_count`` items.

    The limit is ``sqrt(distance ** 2 + noise / n)``, as sampling adds about ``1 / n`` per bin.
    """

    distance: float
    noise: float
    min_count: int

    def exceeded(self, distance: Column, count: Column) -> Column:
        """Return whether ``distance`` exceeds the threshold, or false if null (no baseline)."""
        max_distance = sqrt(self.distance**2 + try_divide(lit(self.noise), count))
        return coalesce(
            (count >= self.min_count) & (distance > max_distance), lit(False)
        )


CHAR_CLASS_THRESHOLD = DistanceThreshold(distance=0.16, noise=4.0, min_count=200)
WORD_FREQUENCY_THRESHOLD = DistanceThreshold(distance=0.24, noise=9.0, min_count=100)


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0.0), lambda total, count: total + count)


def jensen_shannon_distance(counts: Column, baseline: Column) -> Column:
    """Return the distance (0 to 1) from the baseline distribution, or null if all counts are 0."""

    def compute_term(p: Column, q: Column) -> Column:
        p_term, q_term = (
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(x) for x in (p, q)
        )
        return (p_term + q_term) / 2

    def compute_terms(total: Column) -> Column:
        return zip_with(
            transform(counts, lambda n: try_divide(n, total)), baseline, compute_term
        )

    return sqrt(F.abs(_array_sum(bind(_array_sum(counts), compute_terms))))


def _count_char_classes(text: Column) -> Column:
    """Count spaces, lowercase letters, punctuation, uppercase letters, numbers and symbols.

    Each class is removed as it is counted, so later patterns scan less text. A run of digits counts
    once, so a single long number cannot get a short text rejected. Other whitespace is ignored.
    """

    def strip_and_count(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            symbols = regexp_replace(
                regexp_replace(remaining, _WHITESPACE_PATTERN, ""), _NUMBER_PATTERN, ""
            )
            return array(regexp_count(remaining, lit(_NUMBER_PATTERN)), length(symbols))

        def prepend_count(stripped: Column) -> Column:
            return concat(
                array(length(remaining) - length(stripped)),
                strip_and_count(stripped, patterns[1:]),
            )

        return bind(regexp_replace(remaining, patterns[0], ""), prepend_count)

    def build_histogram(num_spaces: Column, remaining: Column) -> Column:
        space_and_lowercase_counts = array(
            num_spaces, length(text) - length(remaining) - num_spaces
        )
        return concat(
            space_and_lowercase_counts,
            strip_and_count(remaining, [_PUNCTUATION_PATTERN, _UPPERCASE_PATTERN]),
        )

    other_chars = regexp_replace(text, _LATIN_LOWERCASE_OR_SPACE_PATTERN, "")
    other_chars = regexp_replace(other_chars, _LOWERCASE_PATTERN, "")
    space_count = octet_length(text) - octet_length(replace(text, lit(" ")))
    return bind(
        space_count,
        lambda num_spaces: bind(other_chars, partial(build_histogram, num_spaces)),
    )


def _words(text: Column) -> Column:
    # Skip the slow regex in the common case where the only whitespace is spaces and newlines.
    has_other_whitespace = reduce(or_, [text.contains(char) for char in "\t\x0b\x0c\r"])
    normalized = when(has_other_whitespace, regexp_replace(text, r"[\x09-\x0D]", " "))
    normalized = normalized.otherwise(replace(text, lit("\n"), lit(" ")))
    return array_remove(split(normalized, " "), "")


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Count occurrences of each common word, with a final bin for all other words."""

    def build_histogram(ranks: Column, matches: Column) -> Column:
        remaining_counts = transform(
            common_words, lambda _, i: size(array_remove(matches, i + 1))
        )
        word_counts = transform(
            remaining_counts, lambda remaining: size(matches) - remaining
        )
        return concat(word_counts, array(size(ranks) - size(matches)))

    word_ranks = bind(
        array_join(common_words, ","),
        lambda common_csv: transform(words, lambda word: find_in_set(word, common_csv)),
    )
    return bind(
        word_ranks,
        lambda ranks: bind(
            array_remove(ranks, 0), lambda matches: build_histogram(ranks, matches)
        ),
    )


def _find_adjacent_duplicates(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the items that match an adjacent item in sorted order. An item may appear twice."""

    def collect_matches(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, size(sorted_items))
        pairs = zip_with(
            sorted_items, next_items, lambda a, b: when(is_match(a, b), array(a, b))
        )
        return flatten(array_compact(pairs))

    return bind(sort_array(items), collect_matches)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Candidates are found by sorting integers that pack a 32-bit hash with a position, then verified
    against the actual words to rule out hash collisions.
    """
    position_mask = (1 << 32) - 1

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - 3)
    packed = transform(
        starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 32) + start
    )
    candidates = _find_adjacent_duplicates(
        packed, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    trigrams = transform(array_distinct(candidates), unpack_trigram)
    duplicates = _find_adjacent_duplicates(trigrams, lambda a, b: a.run == b.run)
    covered_positions = flatten(
        transform(duplicates, lambda x: array(x.start, x.start + 1, x.start + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _compute_base_counts(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(regexp_replace(text, _NON_SYMBOL_PATTERN, "")),
        "n_dup_lines": bind(
            lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }


def _normalize_counts(counts: Column) -> Column:
    return bind(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def compute_language_baselines(
    docs: DataFrame, common_words: int = 24, min_documents: int = 10
) -> DataFrame:
    """Compute a baseline over all of ``docs`` for each ``lang`` with at least ``min_documents``.

    ``classes`` holds the median proportion of each character class, which is robust to low-quality
    documents. ``words`` lists the most frequent alphabetic words of any length. ``word_shares``
    holds their relative frequencies, plus a final bin for all other words. Texts with low lexical
    diversity are excluded from the word statistics. The row with a null ``lang`` holds the
    character class baseline across all texts.
    """
    texts = docs.filter("text != ''").select("lang", text_or_empty().alias("text"))

    # Quantize to ten-thousandths to limit the distinct values the exact median keeps in memory.
    proportions = texts.select(
        "lang",
        bind(_count_char_classes(col("text")), _normalize_counts).alias("shares"),
    )
    medians = [
        median(floor(col("shares")[i] * 10_000)) for i in range(_NUM_CHAR_CLASSES)
    ]
    group_keys = array_distinct(array("lang", lit(None)))
    class_baselines = (
        proportions.select(explode(group_keys).alias("lang"), "shares")
        .groupBy("lang")
        .agg(array(*medians).alias("medians"), F.count("*").alias("documents"))
        .filter(isnull("lang") | (col("documents") >= min_documents))
        .select("lang", _normalize_counts(col("medians")).alias("classes"))
    )

    def null_if_repetitive(words: Column) -> Column:
        return when(size(array_distinct(words)) >= 3 * sqrt(size(words)), words)

    word_counts = (
        texts.filter(isnotnull("lang"))
        .select(
            "lang", explode(bind(_words(col("text")), null_if_repetitive)).alias("word")
        )
        .groupBy("lang", "word")
        .agg(F.count("*").alias("uses"))
    )
    # Reference the count to block predicate pushdown, so the regex runs once per recurring word
    # rather than once per occurrence.
    alphabetic_words = word_counts.filter(
        when(col("uses") > 1, col("word")).rlike(_ALL_LETTERS_PATTERN)
    )
    top_words = (
        top_k_per_key(alphabetic_words, ["lang"], [desc("uses"), "word"], common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("position", "word", "uses"))).alias("top"))
        .join(word_counts.groupBy("lang").agg(F.sum("uses").alias("all_uses")), "lang")
    )
    counts = concat("top.uses", array(col("all_uses") - _array_sum(col("top.uses"))))
    word_baselines = top_words.select(
        "lang",
        col("top.word").alias("words"),
        _normalize_counts(counts).alias("word_shares"),
    )
    return checkpoint_and_clean_shuffles(
        class_baselines.join(word_baselines, "lang", "left")
    )


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    class_limit: DistanceThreshold = CHAR_CLASS_THRESHOLD,
    word_limit: DistanceThreshold = WORD_FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Add each document's base counts, its two baseline distances and a ``kept`` flag.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    over half of their words in repeated trigrams. Other texts are kept unless a distance exceeds
    its threshold. ``references`` is the output of ``compute_language_baselines`` and is computed
    from ``docs`` by default. If a document's language is null or has no baseline, it falls back to
    the global character class baseline and its ``word_distance`` is null. Duplicate rows are each
    counted and get the same result. Existing output columns are overwritten. Empty input gives
    empty output.
    """
    references = compute_language_baselines(docs) if references is None else references
    global_baseline = references.filter(isnull("lang")).select("classes").first()
    fallback = lit(global_baseline.classes if global_baseline else None).cast(
        "array<double>"
    )
    df = wrap_input_columns(docs, col("lang").alias("lang")).join(
        broadcast_if_small(references), "lang", "left"
    )

    def compute_metrics(text: Column, words: Column) -> Column:
        return struct(
            *[
                n.cast("bigint").alias(name)
                for name, n in _compute_base_counts(text, words).items()
            ],
            _count_char_classes(text).alias("class_counts"),
            _count_common_words(words, col("words")).alias("word_counts"),
        )

    metrics = bind(
        text_or_empty("row.text"),
        lambda text: bind(_words(text), partial(compute_metrics, text)),
    )
    # Use a generator so the optimizer does not recompute the metrics for each column and filter.
    df = df.select("row", "classes", "word_shares", inline(array(metrics)))

    n_words = col("n_words")
    class_counts = col("class_counts")
    word_counts = col("word_counts")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    quality_columns = {
        "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        "class_distance": jensen_shannon_distance(
            class_counts, coalesce("classes", fallback)
        ),
        "word_distance": jensen_shannon_distance(word_counts, col("word_shares")),
    }
    is_rejected = (
        col("base_failed")
        | class_limit.exceeded(col("class_distance"), _array_sum(class_counts))
        | word_limit.exceeded(col("word_distance"), _array_sum(word_counts))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = df.withColumns(quality_columns).withColumn("kept", ~is_rejected)
    return unwrap_input_columns(
        scored_docs,
        *count_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )
