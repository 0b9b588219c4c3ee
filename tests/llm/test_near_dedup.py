"""Near-duplicate classes match those found by brute-force pairwise alignment."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdsift.llm import order_minhash
from crowdsift.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    replace_words,
    generate_prose,
)
from tests.support import values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_item != right_item),
                )
            )
    return row[-1]


def brute_force_classes(texts):
    words = [(text or "").lower().encode().split() for text in texts]
    shingles = [[tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))] for w in words]
    shingle_sets, classes = [set(doc_shingles) for doc_shingles in shingles], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        max_distance = max(len(shingles[a]), len(shingles[b])) // 5
        if (
            classes[a] != classes[b]
            and len(shingle_sets[a] - shingle_sets[b]) <= max_distance
        ):
            if edit_distance(shingles[a], shingles[b]) <= max_distance:
                min_id, max_id = sorted((classes[a], classes[b]))
                classes = [
                    min_id if class_id == max_id else class_id for class_id in classes
                ]
    return classes


def signature_agreement(left, right):
    multipliers = order_minhash.generate_hash_multipliers(2_000)
    left_signature, right_signature = (
        order_minhash.sketch(
            order_minhash.label_occurrences(np.uint64(sequence)), multipliers, 2
        )
        for sequence in (left, right)
    )
    return np.mean(left_signature == right_signature)


SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=14)


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_alignment_matches_full_edit_distance(left, right, max_distance):
    actual = order_minhash.is_within_edit_distance(
        np.array(left), np.array(right), max_distance
    )
    assert actual == (edit_distance(left, right) <= max_distance)


def test_signature_is_sensitive_to_order_and_repetition():
    items = list(range(200))
    assert signature_agreement(items, items) == 1
    assert signature_agreement(items, items[::-1]) == 0
    assert signature_agreement(items, items[100:] + items[:100]) == pytest.approx(
        0.5, abs=0.05
    )
    assert signature_agreement(items, items + items) == pytest.approx(0.25, abs=0.05)
    assert signature_agreement(
        items, [*items[:160], *range(500, 540)]
    ) == pytest.approx(4 / 9, abs=0.05)


def test_classes_match_brute_force(spark):
    rng = Random(5)
    passage = generate_prose("passage", 100)
    common_text = generate_prose("popular", 104)
    chain = [
        replace_words(generate_prose("chain", 104), *range(4, 4 + 24 * step, 6))
        for step in range(5)
    ]
    halves = generate_prose("first half", 60), generate_prose("second half", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *[generate_prose(i) for i in range(10)],
        # Texts that share a passage are near-duplicates only if they have little other content.
        *[
            f"{passage} {generate_prose(i, rng.randint(5, 90), 'de')}"
            for i in range(50)
        ],
        *[
            replace_words(common_text, *rng.sample(range(104), i % 8), tag=i)
            for i in range(60)
        ],
        *[" ".join(common_text.split()[:n_words]) for n_words in (30, 36, 60, 75, 90)],
        generate_prose("at the threshold", 104),
        replace_words(generate_prose("at the threshold", 104), 10, 20, 30, 40),
        generate_prose("just beyond", 104),
        replace_words(generate_prose("just beyond", 104), 0, 10, 20, 30, 40),
        " ".join(halves),
        " ".join(halves[::-1]),
        generate_prose(0).upper().replace(" ", "\n  "),
        *["again " * count for count in (50, 58, 100)],
    ]
    rng.shuffle(texts)
    classes_df = near_duplicate_classes(documents(spark, texts).repartition(3))
    expected = [
        (i, class_id, i == class_id)
        for i, class_id in enumerate(brute_force_classes(texts))
    ]
    assert values(classes_df, "doc_id", "class_id", "kept") == expected


def test_keeps_one_row_per_class_with_null_or_duplicate_ids(spark):
    long_text = generate_prose("long", 30_000)
    other_text = generate_prose("other")
    rows = [
        make_doc(None, long_text),
        *[make_doc(5, replace_words(long_text, 7, 29_000))] * 2,
        *[make_doc(None, other_text)] * 2,
    ]
    different_suffix_doc = make_doc(
        6, f"{long_text[:100_000]} {generate_prose('ending', 15_000)}"
    )
    classes_df = near_duplicate_classes(documents(spark, [*rows, different_suffix_doc]))
    assert values(classes_df, "class_id", "doc_id", "kept") == [
        (None, None, False),
        (None, None, True),
        (5, None, False),
        (5, 5, False),
        (5, 5, True),
        (6, 6, True),
    ]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=80)
