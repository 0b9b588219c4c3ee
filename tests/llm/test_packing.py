"""Packing assigns each token to exactly one sequence and never crosses document boundaries."""

from collections import Counter

import numpy as np
import pytest

from crowdsift.llm.jobs import WORD_VOCABULARY, packed_pieces
from crowdsift.llm.packing import pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    reference_token_ids,
    generate_prose,
    table,
)
from tests.support import add_files, collect_records, settings_of, values


def brute_force_packing(texts, max_length):
    for doc_id, ids in enumerate(reference_token_ids(WORD_VOCABULARY, texts)):
        start = 0
        while start < len(ids):
            length = min(1 << (len(ids) - start).bit_length() - 1, max_length)
            yield -length, doc_id, start, len(ids), ids[start : start + length]
            start += length


def test_sequences_buckets_and_batches_match_brute_force(spark):
    texts = [*[generate_prose(i, 3 * i) for i in range(150)], *EDGE_CASE_TEXTS]
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 11}):
        packed_df = pack_documents(
            documents(spark, texts).repartition(3), WORD_VOCABULARY, 64, 256
        )
    rows = collect_records(packed_df.orderBy("sequence_id"))
    tokens_per_bucket = Counter()
    for sequence_id, (row, expected) in enumerate(
        zip(rows, sorted(brute_force_packing(texts, 64)), strict=True)
    ):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (
            -row["length"],
            row["doc_id"],
            row["start"],
            row["doc_tokens"],
            ids,
        ) == expected
        assert (row["sequence_id"], row["batch"]) == (
            sequence_id,
            tokens_per_bucket[row["length"]] // 256,
        )
        tokens_per_bucket[row["length"]] += row["length"]


def test_report_splits_documents_into_power_of_two_lengths(spark, tmp_path):
    rows = [make_doc(1, "a " * 4_100), make_doc(None, None), *[make_doc(2, "a")] * 2]
    report_df = packed_pieces(spark, add_files(tmp_path, documents=table(rows)))
    assert values(
        report_df, "sequence_id", "doc_id", "start", "length", "doc_tokens", "offset"
    ) == [
        (0, 1, 0, 2_048, 4_101, 0),
        (1, 1, 2_048, 2_048, 4_101, 0),
        (2, 1, 4_096, 4, 4_101, 0),
        (3, 2, 0, 2, 2, 0),
        (4, 2, 0, 2, 2, 0),
        (5, 1, 4_100, 1, 4_101, 0),
        (6, None, 0, 1, 1, 0),
    ]


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), WORD_VOCABULARY, 1_000, 2_000)
