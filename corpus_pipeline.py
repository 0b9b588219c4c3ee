"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage writes Parquet that the next stage reads, which avoids recomputation and makes
intermediate results easy to inspect. All stages except the last preserve their input columns,
regardless of column names. Nulls, long texts and duplicate rows are handled as documented by each
operator. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    regexp_extract,
    size,
    when,
)

from crowdsift.llm.corpus import read_documents
from crowdsift.llm.jobs import WORD_VOCABULARY
from crowdsift.llm.mixing import mix_sources
from crowdsift.llm.near_dedup import near_duplicate_classes
from crowdsift.llm.packing import pack_documents
from crowdsift.llm.quality import assess_quality
from crowdsift.llm.suffix_dedup import remove_repeats
from crowdsift.runtime import build_session, output_folder

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def _get_safe_column_names(docs: DataFrame) -> list[str]:
    """Return column names that cannot collide with an operator's output columns."""
    indexed_columns = enumerate(docs.columns)
    return [
        name if name.lower() in _OPERATOR_INPUT_COLUMNS else f"extra_{i}"
        for i, name in indexed_columns
    ]


def _rename_to_safe_columns(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_get_safe_column_names(docs))


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(*_get_safe_column_names(docs)).toDF(*docs.columns)


def _get_row_order(docs: DataFrame) -> list[Column]:
    """Return sort keys for the write order of file-backed rows, or else the current row order.

    Spark scans the largest files first, so file-backed rows are sorted by the partition number
    and file counter in their file names.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata.row_index)
    except AnalysisException:
        return [monotonically_increasing_id()]
    file_numbers = [
        regexp_extract(metadata.file_name, p, 1)
        for p in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    ]
    return [
        *(number.try_cast("bigint") for number in file_numbers),
        metadata.file_name,
        metadata.row_index,
    ]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, short, repetitive or atypical of their language."""
    return _restore_input_columns(
        docs, assess_quality(_rename_to_safe_columns(docs)).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return _restore_input_columns(
        docs, near_duplicate_classes(_rename_to_safe_columns(docs)).filter("kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. All other documents are unchanged.
    """
    deduped_df = remove_repeats(_rename_to_safe_columns(docs))
    has_removals = size("removed") > 0
    if "n_chars" in docs.columns:
        n_chars_col = _get_safe_column_names(docs)[docs.columns.index("n_chars")]
        deduped_df = deduped_df.withColumn(
            n_chars_col, when(has_removals, length("text")).otherwise(col(n_chars_col))
        )
    return _restore_input_columns(
        docs, deduped_df.filter(~has_removals | col("text").rlike(r"\S"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning rows in mixing order."""
    return _restore_input_columns(
        docs, mix_sources(_rename_to_safe_columns(docs)).orderBy("slot", "offset")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into token sequences with power-of-two lengths.

    Sequences of each length are numbered and batched in row order, as set by the mixing stage.
    """
    return pack_documents(docs, WORD_VOCABULARY, order=_get_row_order(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Stage outputs are written to the new directory ``output``, which defaults to a location under
    ``spark.checkpoint.dir``.
    """
    output_dir = output_folder(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = spark.read.parquet(f"{output_dir}/{name}.parquet")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds the documents table")
    parser.add_argument("output", help="a new folder for the stages' tables")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
