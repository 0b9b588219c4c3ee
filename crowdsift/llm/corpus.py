"""Corpus readers and helpers for passing arbitrary input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from crowdsift.runtime import materialize

# Identifies and orders documents even when IDs are null or duplicated. See ``document_key``.
DOCUMENT_KEY_COLUMNS = ["id", "digest"]

_MAX_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column_name, lit("")))


def bytes_or_empty(column_name: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(column_name, lit("")).cast("binary")


def document_key() -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY_COLUMNS``. Keys match only if both ID and text match."""
    doc_id = col("doc_id").cast("bigint")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id, bytes_or_empty()).alias("digest"),
    ]


def wrap_input_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(struct("*").alias("row"), *columns)


def unwrap_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing same-named ones in place."""
    input_columns = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in input_columns}
    return df.select(*(columns | {name: col(name) for name in result_columns}).values())


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark delete its upstream shuffle files.

    Those files would otherwise stay on disk until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
