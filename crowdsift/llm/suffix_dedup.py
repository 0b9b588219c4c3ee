"""Exact substring deduplication using a partitioned suffix array and longest previous factors.

Suffixes with the same first ``min_bytes`` bytes share an anchor, so the suffix array can be
bucketed by anchor without losing a match. Adjacent suffixes usually have the same anchor and are
shuffled together as one *chunk* of text. The algorithm has three steps:

1. Count chunks by hash. A chunk that is alone in its bucket has no matches, and identical chunks
   are represented by their first occurrence. No text is shuffled in this step.
2. Extract the remaining chunks and sort their suffixes. A suffix whose longest previous factor is
   at least ``min_bytes`` starts a duplicate. Skewed buckets are split into parts that are sorted
   separately, and each part's first occurrences are then compared across parts by hash.
3. Merge the duplicate spans of each document and remove them from its text.

When text is compared by hash, two 64-bit hashes must match: the anchor hash and the content hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from crowdsift.functions.sharing import evaluate_once
from crowdsift.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    bytes_or_empty,
    wrap_input_columns,
    document_key,
    unwrap_input_columns,
    checkpoint_and_clean_shuffles,
)
from crowdsift.llm.suffix_arrays import (
    MAX_DEPTH,
    MIN_DEPTH,
    anchor_bytes,
    find_anchor_runs,
    longest_previous_factors,
    build_suffix_array,
)
from crowdsift.operators.skew import lookup_join

_POSITION_SCHEMA = "id bigint, digest bigint, start bigint"
_CHUNK_SCHEMA = f"{_POSITION_SCHEMA}, suffixes bigint, repeats bigint, bucket bigint, content bigint"
_CHUNK_DATA_SCHEMA = f"{_POSITION_SCHEMA}, suffixes bigint, bucket bigint, part bigint, split boolean, data binary"
_MATCH_SCHEMA = f"{_POSITION_SCHEMA}, end bigint, bucket bigint, firsts array<bigint>"
_CONTENT_KEY_COLUMNS = ["bucket", "content"]
_DOCUMENTS_PER_BATCH = 1024
_CHUNKS_PER_SORT = 256


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64, len(starts)).view(
        np.int64
    )


def _split_into_chunks(data: bytes, min_bytes: int) -> np.ndarray:
    """Return a text's chunk metadata as five rows: start, suffixes, repeats, bucket and content.

    Consecutive identical chunks, as in periodic text, collapse into one with a ``repeats`` count.
    """
    if len(data) < min_bytes:
        return np.empty((5, 0), np.int64)
    starts, anchors = find_anchor_runs(data, min_bytes)
    ends = np.append(starts[1:], len(data) - min_bytes + 1)
    hashes = _hash_byte_ranges(data, starts, ends + min_bytes - 1)
    run_starts = np.append(0, np.flatnonzero(hashes[1:] != hashes[:-1]) + 1)
    repeats = np.append(run_starts[1:], len(starts)) - run_starts
    buckets = _hash_byte_ranges(
        data, anchors[run_starts], anchors[run_starts] + anchor_bytes(min_bytes)
    )
    return np.array(
        [
            starts[run_starts],
            (ends - starts)[run_starts],
            repeats,
            buckets,
            hashes[run_starts],
        ]
    )


def _generate_chunk_metadata(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    names = [
        *DOCUMENT_KEY_COLUMNS,
        "start",
        "suffixes",
        "repeats",
        *_CONTENT_KEY_COLUMNS,
    ]
    for batch in batches:
        for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
            docs = batch.slice(offset, _DOCUMENTS_PER_BATCH)
            chunks = [
                _split_into_chunks(data.as_py(), min_bytes) for data in docs["data"]
            ]
            doc_indices = np.repeat(
                np.arange(len(docs)), [doc_chunks.shape[1] for doc_chunks in chunks]
            )
            keys = docs.select(DOCUMENT_KEY_COLUMNS).take(doc_indices)
            yield pa.record_batch([*keys.columns, *np.hstack(chunks)], names)


def _extract_chunk_data(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _DOCUMENTS_PER_BATCH):
            docs = batch.slice(offset, _DOCUMENTS_PER_BATCH)
            texts, doc_indices = (
                docs["data"].to_pylist(),
                docs["wanted"].value_parent_indices(),
            )
            candidates = pa.RecordBatch.from_struct_array(docs["wanted"].flatten())
            starts = candidates["start"].to_numpy()
            ends = starts + candidates["suffixes"].to_numpy() + min_bytes - 1
            byte_ranges = np.column_stack([doc_indices, starts, ends]).tolist()
            data = pa.array(
                [texts[doc_index][start:end] for doc_index, start, end in byte_ranges],
                pa.binary(),
            )
            columns = [
                *docs.select(DOCUMENT_KEY_COLUMNS).take(doc_indices).columns,
                *candidates.columns,
                data,
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY_COLUMNS, *candidates.column_names, "data"]
            )


def _rebatch_by_bucket_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted chunks into small batches without splitting a ``(bucket, part)`` group."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        keys = np.column_stack([chunks["bucket"], chunks["part"]])
        offset = 0
        for boundary in (
            np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        ).tolist():
            if boundary - offset >= _CHUNKS_PER_SORT:
                yield chunks[offset:boundary]
                offset = boundary
        pending = [chunks[offset:]]
    yield from filter(len, pending)


def _match(
    chunks: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes, then yield duplicate spans and, for split buckets, first-occurrence hashes."""
    chunks = chunks.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    data = b"".join(chunks["data"].to_pylist())
    counts = chunks["suffixes"].to_numpy()
    chunk_indices = np.repeat(np.arange(len(chunks)), counts)
    data_offsets = np.arange(len(chunk_indices)) + chunk_indices * (min_bytes - 1)
    chunk_offsets = (
        np.arange(len(chunk_indices)) - (np.cumsum(counts) - counts)[chunk_indices]
    )
    doc_offsets = chunks["start"].to_numpy()[chunk_indices] + chunk_offsets

    order, lcp = build_suffix_array(data, data_offsets, min_bytes)
    has_earlier_match = np.empty(len(order), bool)
    has_earlier_match[order] = longest_previous_factors(order, lcp) >= min_bytes
    is_duplicate = has_earlier_match.copy()
    if (
        not keep_first
    ):  # In reverse order, a repeat's first occurrence has a previous factor too.
        is_duplicate[order] |= longest_previous_factors(-order, lcp) >= min_bytes

    def build_match_batch(
        indices: np.ndarray, start: pa.Array, end: pa.Array, first_hashes: pa.Array
    ):
        doc_id, digest, bucket = (
            chunks.select([*DOCUMENT_KEY_COLUMNS, "bucket"]).take(indices).columns
        )
        names = [*DOCUMENT_KEY_COLUMNS, "start", "end", "bucket", "firsts"]
        return pa.record_batch(
            [doc_id, digest, start, end, bucket, first_hashes], names
        )

    extends_span = is_duplicate & np.roll(is_duplicate, 1) & (chunk_offsets > 0)
    is_start = is_duplicate & ~extends_span
    is_end = is_duplicate & ~np.roll(extends_span, -1)
    null_hashes = pa.nulls(is_start.sum(), pa.list_(pa.int64()))
    yield build_match_batch(
        chunk_indices[is_start],
        doc_offsets[is_start],
        doc_offsets[is_end] + min_bytes,
        null_hashes,
    )

    is_split = np.asarray(chunks["split"])
    if len(split_indices := np.flatnonzero(is_split)):
        positions = data_offsets[is_split[chunk_indices]]
        is_first = ~has_earlier_match[is_split[chunk_indices]]
        hashes = np.zeros(len(positions), np.int64)
        hashes[is_first] = _hash_byte_ranges(
            data, positions[is_first], positions[is_first] + min_bytes
        )
        list_offsets = np.append(0, np.cumsum(counts[split_indices]))
        first_hashes = pa.ListArray.from_arrays(
            list_offsets, pa.array(hashes, mask=~is_first)
        )
        yield build_match_batch(
            split_indices,
            chunks["start"].take(split_indices),
            pa.nulls(len(split_indices), pa.int64()),
            first_hashes,
        )


def _aggregate_distinct_chunks(chunks: DataFrame) -> DataFrame:
    """Return each distinct chunk's count (``copies``) and first occurrence (``first``)."""
    first = F.min(struct(*DOCUMENT_KEY_COLUMNS, "start", "suffixes")).alias("first")
    return chunks.groupBy(*_CONTENT_KEY_COLUMNS).agg(
        F.sum("repeats").alias("copies"), first
    )


def _find_exact_duplicate_spans(
    chunks: DataFrame, distinct_chunks: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the byte spans of duplicate chunks, skipping first occurrences if ``keep_first``."""
    start = col("start")
    suffixes = col("suffixes")
    is_retained = (
        struct(*DOCUMENT_KEY_COLUMNS, "start", "suffixes") == col("first")
    ) & lit(keep_first)
    return (
        chunks.join(distinct_chunks.filter("copies > 1"), _CONTENT_KEY_COLUMNS)
        .filter(~is_retained | (col("repeats") > 1))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            when(is_retained, start + suffixes).otherwise(start).alias("start"),
            (start + suffixes * col("repeats") + min_bytes - 1).alias("end"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, keep_first: bool, part_size: int
) -> DataFrame:
    """Return the byte spans to remove as ``start`` and ``end`` offsets. Spans may overlap."""
    chunks = texts.mapInArrow(
        partial(_generate_chunk_metadata, min_bytes=min_bytes), _CHUNK_SCHEMA
    )
    candidate_buckets = (
        chunks.groupBy("bucket")
        .agg(F.sum("repeats").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    chunks = checkpoint_and_clean_shuffles(
        lookup_join(chunks, candidate_buckets, "bucket")
    )
    distinct_chunks = checkpoint_and_clean_shuffles(_aggregate_distinct_chunks(chunks))

    bucket_sizes = (
        distinct_chunks.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    num_parts = ceil(col("size") / part_size)
    partition_columns = [
        col("bucket"),
        pmod("content", num_parts).alias("part"),
        (num_parts > 1).alias("split"),
    ]
    candidates = (
        lookup_join(distinct_chunks, bucket_sizes, "bucket")
        .select("first.*", *partition_columns)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(struct("start", "suffixes", "bucket", "part", "split")))
        .toDF(*DOCUMENT_KEY_COLUMNS, "wanted")
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket_part(batches):
            yield from _match(batch, min_bytes, keep_first)

    matches = checkpoint_and_clean_shuffles(
        texts.join(candidates, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .mapInArrow(
            partial(_extract_chunk_data, min_bytes=min_bytes), _CHUNK_DATA_SCHEMA
        )
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part")
        .mapInArrow(match_partition, _MATCH_SCHEMA)
    )
    first_occurrences = (
        matches.select(
            *DOCUMENT_KEY_COLUMNS,
            "start",
            "bucket",
            posexplode("firsts").alias("step", "content"),
        )
        .filter(isnotnull("content"))
        .withColumns(
            {"start": expr("start + step"), "suffixes": lit(1), "repeats": lit(1)}
        )
    )
    distinct_across_parts = _aggregate_distinct_chunks(first_occurrences).hint(
        "rebalance"
    )
    return (
        matches.filter(isnotnull("end"))
        .select(*DOCUMENT_KEY_COLUMNS, "start", "end")
        .unionByName(
            _find_exact_duplicate_spans(chunks, distinct_chunks, min_bytes, keep_first)
        )
        .unionByName(
            _find_exact_duplicate_spans(
                first_occurrences, distinct_across_parts, min_bytes, keep_first
            )
        )
    )


def _remove_spans(data: bytes, spans: pa.StructArray) -> dict:
    starts, ends = (np.sort(offsets) for offsets in spans.flatten())
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    kept_bytes = b"".join(
        data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True)
    )
    removed = list(zip(starts, ends, strict=True))
    return {
        "text": kept_bytes.decode(errors="ignore"),
        "kept_bytes": kept_bytes,
        "removed": removed,
    }


def _remove_spans_column(data: Column, spans: Column) -> Column:
    """Return a struct of the remaining text and merged spans, or null if ``spans`` is null."""

    @arrow_udf(
        "text string, kept_bytes binary, removed array<struct<start: long, end: long>>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        fields = {
            "text": pa.string(),
            "kept_bytes": pa.binary(),
            "removed": pa.list_(span_type),
        }
        pairs = zip(texts, span_lists, strict=True)
        results = (
            (
                _remove_spans(text.as_py(), doc_spans.values)
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans in pairs
        )
        return pa.array(results, pa.struct(fields), size=len(texts))

    return remove_spans_udf(when(spans.isNotNull(), data), spans)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    keep_first: bool = True,
    part_size: int = 1024,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by offset within the document. Matches may overlap
    but never span documents, and all are computed on the original input. If ``keep_first`` is
    false, the first occurrence is removed too. Rows with the same id and text are duplicates that
    tie for first occurrence. Null, empty and short texts are unchanged. ``part_size`` is the
    approximate maximum number of chunks from one bucket that are sorted together, and does not
    affect the result.

    Returns:
        Every input row, with the merged byte spans in ``removed`` and the remaining bytes in
        ``kept_bytes``. ``text`` is decoded from those bytes, dropping any partially removed
        character. These columns overwrite existing ones of the same name. An empty input returns
        no rows.
    """
    if not MIN_DEPTH <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from {MIN_DEPTH} to {MAX_DEPTH}")
    texts = docs.select(*document_key(), bytes_or_empty().alias("data"))
    spans = _find_repeated_spans(texts, min_bytes, keep_first, part_size)
    spans_by_doc = checkpoint_and_clean_shuffles(
        spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_list(struct("start", "end")).alias("spans")
        )
    )

    data = bytes_or_empty("row.text")
    output_columns = {
        "text": coalesce("left.text", "row.text"),
        "kept_bytes": coalesce("left.kept_bytes", data),
        "removed": coalesce("left.removed", array()),
    }
    joined = wrap_input_columns(docs, *document_key()).join(
        spans_by_doc, DOCUMENT_KEY_COLUMNS, "left"
    )
    joined = joined.withColumn(
        "left", evaluate_once(_remove_spans_column(data, col("spans")))
    )
    return unwrap_input_columns(joined.withColumns(output_columns), *output_columns)
