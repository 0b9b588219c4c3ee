"""Jobs that run each operator on a full table in a data directory and return compact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from crowdsift.llm.corpus import bytes_or_empty, read_documents, read_pages
from crowdsift.llm.html_extraction import extract_main_text
from crowdsift.llm.language_id import identify_languages, train_language_model
from crowdsift.llm.mixing import mix_sources
from crowdsift.llm.near_dedup import near_duplicate_classes
from crowdsift.llm.packing import pack_documents
from crowdsift.llm.quality import assess_quality
from crowdsift.llm.sharding import assign_shards
from crowdsift.llm.suffix_dedup import remove_repeats
from crowdsift.llm.token_files import read_token_files, write_token_files
from crowdsift.llm.tokenization import Vocabulary
from crowdsift.runtime import output_folder

BYTE_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=2)
WORD_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1)

_RECORD_HEADER_BYTES = 8


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_pages(spark, data_dir))
    return pages.select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated bytes and spans in each document, and hash the remaining content."""
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    docs = remove_repeats(texts, keep_first=False)
    n_removed = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return docs.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mix, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag one per cluster to keep."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality against the corpus baseline for its language."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return assess_quality(docs).drop("text", "lang")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = BYTE_VOCABULARY.file,
    end_id: int = BYTE_VOCABULARY.end_id,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and list their contents with a checksum per document."""
    output_dir = output_folder(spark, output)
    write_token_files(
        read_documents(spark, data_dir), Vocabulary(tokenizer, end_id), output_dir
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_places(spark: SparkSession, data_dir: str, *, shards: int = 24) -> DataFrame:
    """Shuffle the documents into shards, and return each one's position, size and checksum.

    The ``law`` column names the balancing strategy: equal row counts per shard. Adding a shard
    would reassign all rows, so ``grown_shard`` is always null.
    """
    docs = assign_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), shards
    )
    return docs.select(
        "doc_id",
        (length(bytes_or_empty()).cast("bigint") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(bytes_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = WORD_VOCABULARY.file,
    end_id: int = WORD_VOCABULARY.end_id,
) -> DataFrame:
    """Pack the corpus, and return the chunks with checksums. Each chunk has its own sequence."""
    return pack_documents(
        read_documents(spark, data_dir), Vocabulary(tokenizer, end_id)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
        "batch",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and run it on all of them.

    The other 25% are marked ``held_out`` based on a checksum of the id. Documents with a null id
    are never held out.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
