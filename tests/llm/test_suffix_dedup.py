"""Substring deduplication removes exactly the repeated bytes found by a brute-force search."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdsift.llm.jobs import repeated_passages
from crowdsift.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from crowdsift.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    replace_words,
    generate_prose,
    table,
)
from tests.support import add_files, collect_records, values


def brute_force_dedup(texts, length, keep_first):
    """Yield the remaining bytes and removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngrams = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    seen = set()
    for data, doc_ngrams in zip(encoded, ngrams, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for start, ngram in enumerate(doc_ngrams):
            removed_mask[start : start + length] |= (
                ngram in seen if keep_first else counts[ngram] > 1
            )
            seen.add(ngram)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), spans


def make_corpus(length):
    """Build synthetic texts sharing passages of about ``length`` bytes, plus a very common one."""
    rng = Random(length)
    source = generate_prose("source", 3_000)
    common_passage = generate_prose("common", 60)
    excerpts = [
        f"{i}<{source[start : start + rng.randint(length - 2, length + 2)]}>{i}"
        for i, start in enumerate(rng.sample(range(15_000), 40))
    ]
    overlapping_texts = [
        f"{generate_prose(i, 25, 'de')} {common_passage} {generate_prose(-i, 25, 'ru')}"
        for i in range(60)
    ]
    low_entropy_texts = ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(4)]
    long_text = generate_prose("long", 12_000, "ru")
    return [
        *excerpts[:20],
        source,
        *excerpts[20:],
        *overlapping_texts,
        *low_entropy_texts,
        *EDGE_CASE_TEXTS,
        replace_words(source, *range(0, 3_000, 37))[:5_000],
        long_text + long_text[30_000:45_000],
        generate_prose("split", 80)[:150],
        generate_prose("split", 80)[150:300],
        generate_prose("split", 80),
        overlapping_texts[3],
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(b"\0a\xff"), min_size=6, max_size=60).map(bytes))
def test_longest_previous_factors(data):
    depth = 6
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffix_array, lcp = build_suffix_array(data, np.arange(len(prefixes)), depth)
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    for start, factor in zip(
        suffix_array, longest_previous_factors(suffix_array, lcp), strict=True
    ):
        match_lengths = [
            len(commonprefix([prefixes[start], previous]))
            for previous in prefixes[:start]
        ]
        assert factor == max(match_lengths, default=0)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(("length", "part_size"), [(200, 1024), (200, 3), (17, 8)])
def test_removal_matches_brute_force(
    spark, side_by_side, length, part_size, keep_first
):
    def check(length, part_size, keep_first):
        texts = make_corpus(length)
        docs = documents(spark, texts).repartition(3)
        deduped_df = remove_repeats(
            docs, length, keep_first=keep_first, part_size=part_size
        )
        rows = sorted(collect_records(deduped_df), key=lambda row: row["doc_id"])
        for row, (expected_bytes, expected_spans) in zip(
            rows, brute_force_dedup(texts, length, keep_first), strict=True
        ):
            assert (row["removed"], row["kept_bytes"]) == (
                expected_spans,
                expected_bytes,
            )
            assert row["text"] == (
                texts[row["doc_id"]] and expected_bytes.decode(errors="ignore")
            )

    side_by_side(check)


def test_duplicate_rows_tie_for_first_occurrence_and_null_ids_sort_last(spark):
    text = generate_prose("text")
    deduped_df = remove_repeats(
        documents(
            spark, [make_doc(None, text), make_doc(7, text), *[make_doc(3, text)] * 2]
        )
    )
    assert values(deduped_df, "doc_id", "text") == [
        (None, ""),
        (3, text),
        (3, text),
        (7, ""),
    ]


def test_report_includes_byte_counts_and_digests(spark, tmp_path):
    repeated_text = "é" * 100
    rows = [
        make_doc(1, f"a{repeated_text}b{repeated_text}"),
        make_doc(2, "é" * 99),
        make_doc(3, None),
        *[make_doc(4, generate_prose(4))] * 2,
    ]
    report_df = repeated_passages(spark, add_files(tmp_path, documents=table(rows)))
    empty_digest = sha256().hexdigest()
    size = len(generate_prose(4))
    assert values(report_df, *report_df.columns) == [
        (1, 402, 400, 2, sha256(b"ab").hexdigest()),
        (2, 198, 0, 0, sha256(("é" * 99).encode()).hexdigest()),
        (3, 0, 0, 0, empty_digest),
        *[(4, size, size, 1, empty_digest)] * 2,
    ]
