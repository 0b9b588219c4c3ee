"""Operators and stages handle nulls, duplicates, long texts, name collisions and empty input."""

from functools import partial
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from corpus_pipeline import STAGES
from crowdsift.llm.fingerprints import fingerprint_documents
from crowdsift.llm.html_extraction import extract_main_text
from crowdsift.llm.jobs import BYTE_VOCABULARY
from crowdsift.llm.language_id import identify_languages, train_language_model
from crowdsift.llm.mixing import mix_sources
from crowdsift.llm.near_dedup import near_duplicate_classes
from crowdsift.llm.quality import assess_quality
from crowdsift.llm.sharding import assign_shards
from crowdsift.llm.suffix_dedup import remove_repeats
from crowdsift.llm.token_files import read_token_files, write_token_files
from crowdsift.runtime import output_folder
from tests.llm.support import EDGE_CASE_ROWS, table
from tests.support import add_files

INTERNAL_COLUMNS = (
    "row id digest size draw position place bucket node class parent words data spans left start "
    "end part share period slots name verdict sketch _key _id _bucket _own extra_0 a.b"
).split()
RESULT_COLUMNS = (
    "kept n_words score slot shard offset removed class_id anchors epoch ids".split()
)


def through_files(docs):
    output_dir = output_folder(docs.sparkSession, None)
    write_token_files(docs, BYTE_VOCABULARY, output_dir)
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "extraction": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "fingerprints": fingerprint_documents,
    "repeats": remove_repeats,
    "mix": partial(mix_sources, max_epochs=1, slots=10**6),
    "classes": near_duplicate_classes,
    "quality": assess_quality,
    "files": through_files,
    "shards": partial(assign_shards, shards=5),
    "languages": lambda docs: identify_languages(
        docs, train_language_model(docs, steps=5)
    ),
}


def awkward(spark, base_dir, rows):
    input_table = table(rows)
    for name in (*INTERNAL_COLUMNS, *RESULT_COLUMNS):
        input_table = input_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    data_dir = add_files(base_dir / uuid4().hex, documents=input_table)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_operator_preserves_all_rows(spark, side_by_side, tmp_path, rows, name):
    def check(rows, name):
        result = OPERATORS[name](awkward(spark, tmp_path, rows)).toArrow()
        assert result["doc_id"].sort() == table(rows)["doc_id"].sort()
        assert len(set(result.column_names)) == result.num_columns
        if name != "files":
            assert all(
                set(result[column].to_pylist()) <= {column}
                for column in INTERNAL_COLUMNS
            )

    side_by_side(check)


@pytest.mark.parametrize("name", dict(STAGES))
@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stage_preserves_input_columns(spark, side_by_side, tmp_path, rows, name):
    def check(rows, name):
        docs = awkward(spark, tmp_path, rows)
        output_df = dict(STAGES)[name](spark, docs, "unused")
        result = output_df.toArrow()
        assert bool(len(result)) == bool(rows)
        if name != "packing":
            assert output_df.dtypes == docs.dtypes
            extra_columns = (*INTERNAL_COLUMNS, *RESULT_COLUMNS)
            assert all(
                set(result[column].to_pylist()) <= {column} for column in extra_columns
            )

    side_by_side(check)
