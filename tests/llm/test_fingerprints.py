"""Fingerprint anchors are closed syncmers that cover every word and match across offsets."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, xxhash64

from crowdsift.llm.fingerprints import (
    to_hex_fingerprint,
    fingerprint_documents,
    likeness,
    matching_positions,
    extract_syncmers,
)
from tests.llm.support import documents, generate_prose
from tests.support import collect_records


def compare_fingerprints(spark, compare_fn, left, right):
    pair_df = spark.createDataFrame([(left, right)], "one string, other string")
    return pair_df.select(
        compare_fn(extract_syncmers(col("one")), extract_syncmers(col("other")))
    ).first()[0]


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (4, 3)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [generate_prose("long", 600), "one", "a a a a a a a a a a a a b"]
    rows = collect_records(
        fingerprint_documents(documents(spark, texts), k, s).orderBy("doc_id")
    )
    for text, row in zip(texts, rows, strict=True):
        words = [""] * (k - 1) + text.split() + [""] * (k - 1)
        smers_df = spark.createDataFrame(
            [words[i : i + s] for i in range(len(words) - s + 1)]
        )
        smer_hashes = [value for (value,) in smers_df.select(xxhash64("*")).collect()]
        windows = {
            i - (k - 1): smer_hashes[i : i + k - s + 1]
            for i in range(len(words) - k + 1)
        }
        expected = [
            start
            for start, hashes in windows.items()
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert [anchor["position"] for anchor in row["anchors"]] == expected
        assert expected[0] <= 0 and expected[-1] + k >= len(text.split())
        assert all(
            current - previous <= k - s for previous, current in pairwise(expected)
        )


def test_fingerprint_is_deterministic_and_detects_single_word_change(spark):
    text = generate_prose("text", 5_000)
    docs = fingerprint_documents(
        documents(spark, [text, text, f"{text}s", None, "", " \n"])
    )
    original, duplicate, edited, *blank = (
        row[0] for row in docs.select(to_hex_fingerprint(docs.anchors)).collect()
    )
    assert original == duplicate != edited and blank == ["", "", ""]


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_prose(seed, 1_000) for seed in "abc")
    assert (
        compare_fingerprints(spark, likeness, text_a, text_a)
        == compare_fingerprints(spark, likeness, "", "")
        == 1
    )
    assert (
        compare_fingerprints(spark, likeness, text_a, text_b)
        == compare_fingerprints(spark, likeness, text_a, "")
        == 0
    )
    half_overlap_score = compare_fingerprints(
        spark, likeness, f"{text_a} {text_b}", f"{text_c} {text_a}"
    )
    assert half_overlap_score == pytest.approx(1 / 3, abs=0.05)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    assert compare_fingerprints(spark, likeness, cjk_text, cjk_text[5:]) > 0.8


def test_matching_positions_reflect_passage_offset(spark):
    passage = generate_prose("passage", 60)
    left = f"{generate_prose('a', 30)} {passage} {generate_prose('b', 10)} {passage} {generate_prose('c', 10)}"
    right = f"{generate_prose('d', 100)} {passage} {generate_prose('e', 10)}"
    matches = compare_fingerprints(spark, matching_positions, left, right)
    assert {match.other_position - match.position for match in matches} == {70}
    assert 30 <= matches[0].position < 36 and 76 < matches[-1].position <= 82
