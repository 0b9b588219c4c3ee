"""Round-trip tests for token files: stored token IDs must match the tokenizer output."""

import json
import zlib
from dataclasses import replace
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from crowdsift.llm import simple8b
from crowdsift.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, stored_tokens
from crowdsift.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    reference_token_ids,
    generate_prose,
    table,
)
from tests.support import add_files, collect_records, settings_of, values

RUNS = st.tuples(st.integers(0, 32), st.integers(1, 700))


@settings(deadline=None)
@given(st.lists(RUNS, max_size=8))
def test_simple8b_round_trip(runs):
    rng = np.random.default_rng(0)
    random_ids = [rng.integers(1 << bits, size=count) for bits, count in runs]
    boundary_ids = (
        [simple8b.ESCAPE_THRESHOLD] * 300 + [simple8b.ESCAPE_THRESHOLD - 1, 2**32 - 1]
        if runs
        else []
    )
    ids = np.concatenate([*random_ids, boundary_ids]).astype(np.uint32)
    words, block_word_counts = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(words, block_word_counts, len(ids)), ids)
    if len(tail_ids := ids[simple8b.IDS_PER_BLOCK :]):
        decoded_tail = simple8b.decode(
            words[block_word_counts[0] :], block_word_counts[1:], len(tail_ids)
        )
        assert np.array_equal(decoded_tail, tail_ids)


def test_simple8b_packs_max_ids_per_word():
    def encode_words(ids):
        return simple8b.encode(np.array(ids, np.uint32))[0].tolist()

    assert encode_words([0] * 60) == [2 << 60 | (1 << 60) - 1]
    assert encode_words([9, 40_000, 30_000]) == [
        12 << 60 | 7_233 << 45 | 30_001 << 30 | 0 << 15 | 10
    ]
    assert [
        word >> 60 for word in encode_words([14] * 15 + [4_094] * 5 + [4_095] * 5)
    ] == [5, 11, 12, 15]


def assert_round_trip(spark, output_dir, vocabulary, texts):
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        write_token_files(
            documents(spark, texts).repartition(3), vocabulary, str(output_dir)
        )
    records = sorted(
        collect_records(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )
    expected = reference_token_ids(vocabulary, texts)
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in records] == expected
    offsets = [0, *accumulate(map(len, expected))][:-1]
    assert [(row["doc_id"], row["start"]) for row in records] == list(
        enumerate(offsets)
    )


@pytest.mark.parametrize(
    "vocabulary",
    [BYTE_VOCABULARY, WORD_VOCABULARY, replace(BYTE_VOCABULARY, specials_as_text=True)],
    ids=["bytes", "words", "specials as text"],
)
def test_stored_ids_match_full_text_tokenization(spark, tmp_path, vocabulary):
    # Synthetic texts that cover every pair of adjacent character classes.
    fragments = [
        *"aZé7Σ中😀\u0301.,;!?$_-'\n\t\r\x1f\x85\xa0  \u3000    ",
        "'s",
        "<|endoftext|>",
    ]
    rng = Random(7)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2_000)
    ]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "no\uffffcharacter",
        generate_prose("long", 20_000, "de"),
    ]
    assert_round_trip(spark, tmp_path / "token files", vocabulary, texts)


def test_custom_tokenizer_receives_unsplit_texts(spark, tmp_path):
    definition = json.loads(BYTE_VOCABULARY.definition())
    definition["normalizer"] = {"type": "Prepend", "prepend": "Start"}
    (tmp_path / "other.json").write_text(json.dumps(definition))
    vocabulary = replace(BYTE_VOCABULARY, file=str(tmp_path / "other.json"))
    assert_round_trip(
        spark, tmp_path / "tokens", vocabulary, [generate_prose(1), *EDGE_CASE_TEXTS]
    )


def test_reads_only_complete_files_listed_in_manifest(spark, tmp_path):
    rows = [
        make_doc(None, "last"),
        make_doc(9, None),
        *[make_doc(-4, "said twice")] * 2,
    ]
    data_dir = add_files(tmp_path, documents=table(rows))
    output_dir = tmp_path / "tokens"
    report_df = stored_tokens(spark, data_dir, output=str(output_dir))
    token_file = next(output_dir.glob("*.s8b"))
    (output_dir / "tokens-000000-lost.s8b").write_text(
        "made-up remains of a lost executor"
    )

    duplicate_crc, empty_crc, last_crc = (
        zlib.crc32(np.array(ids, "<u4"))
        for ids in reference_token_ids(BYTE_VOCABULARY, ["said twice", None, "last"])
    )
    expected = [
        (None, 7, 2, last_crc),
        (-4, 0, 3, duplicate_crc),
        (-4, 3, 3, duplicate_crc),
        (9, 6, 1, empty_crc),
    ]
    assert values(report_df, *report_df.columns) == expected
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        stored_tokens(spark, data_dir, output=str(output_dir))
    token_file.write_bytes(token_file.read_bytes()[:-8])
    with pytest.raises(PythonException, match="not a complete token file"):
        read_token_files(spark, str(output_dir)).collect()
