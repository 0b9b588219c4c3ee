"""Each stage's output feeds the next, and packed sequences contain exactly the mixed documents."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crowdsift.llm.jobs import WORD_VOCABULARY
from crowdsift.llm.mixing import mix_sources
from tests.llm.support import (
    make_doc,
    documents,
    replace_words,
    reference_token_ids,
    generate_prose,
    table,
)
from tests.support import add_files, collect_records, settings_of


def test_removes_low_quality_and_duplicate_text_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_rows = [
        make_doc(i, generate_prose(i, 900), source="hot" if i % 5 else "cold")
        for i in range(40)
    ]
    passage = generate_prose("passage", 60)
    unique_text = generate_prose("own", 200)
    injected_rows = [
        make_doc(100, "too short"),
        make_doc(101, " | ".join(generate_prose("made-up junk", 200).split())),
        make_doc(102, clean_rows[1]["text"]),
        make_doc(103, replace_words(clean_rows[2]["text"], 10, 400)),
        make_doc(104, f"{generate_prose('first', 200)}:{passage}", source="hot"),
        make_doc(105, f"{unique_text} {passage}", source="hot"),
        make_doc(106, clean_rows[3]["text"][:1_000] + clean_rows[4]["text"][:1_000]),
    ]
    data_dir = add_files(tmp_path, documents=table(clean_rows + injected_rows))
    sequences = collect_records(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "stages"))
    )
    filtered, near_deduped, substring_deduped, mixed = (
        pq.read_table(tmp_path / f"stages/{name}.parquet").sort_by("doc_id").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert filtered == clean_rows + injected_rows[2:]
    assert near_deduped == clean_rows + injected_rows[4:]
    assert substring_deduped == [
        *clean_rows,
        injected_rows[4],
        make_doc(105, f"{unique_text} ", source="hot"),
    ]
    assert all(row in substring_deduped for row in mixed)
    assert 0.27 < np.mean([row["source"] == "cold" for row in mixed]) < 0.4

    actual, expected = Counter(), Counter()
    for row in sequences:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        actual.update(
            (row["doc_id"], *indexed_token)
            for indexed_token in enumerate(ids, row["start"])
        )
    for row, ids in zip(
        mixed,
        reference_token_ids(WORD_VOCABULARY, [r["text"] for r in mixed]),
        strict=True,
    ):
        expected.update(
            (row["doc_id"], *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected


@pytest.mark.parametrize("stored", [True, False], ids=["stored", "direct"])
def test_sequence_ids_follow_mix_order(spark, tmp_path, stored):
    rows = [
        make_doc(i, generate_prose(i, 200 + 7 * i), source="hot" if i < 54 else "cold")
        for i in range(60)
    ]
    docs = documents(spark, rows)
    mix_order = [
        row["doc_id"]
        for row in collect_records(mix_sources(docs).orderBy("slot", "offset"))
    ]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": 4,
    }
    with settings_of(spark, small_files_conf):
        mixed_df = corpus_pipeline.mix_to_weights(spark, docs, "unused")
        if stored:
            mixed_df.write.parquet(str(tmp_path / "mixed"))
            mixed_df = spark.read.parquet(str(tmp_path / "mixed"))
        packed_df = corpus_pipeline.pack_sequences(spark, mixed_df, "unused")

    token_counts = [
        len(ids)
        for ids in reference_token_ids(WORD_VOCABULARY, [row["text"] for row in rows])
    ]
    expected = [(2_048, i) for i in mix_order for _ in range(token_counts[i] // 2_048)]
    expected += [
        (1 << bit, i)
        for bit in range(10, -1, -1)
        for i in mix_order
        if token_counts[i] >> bit & 1
    ]
    sequences = collect_records(packed_df.orderBy("sequence_id"))
    assert [(row["length"], row["doc_id"]) for row in sequences] == expected
