"""Build unpadded, single-document training sequences by power-of-two decomposition.

Each document is split into chunks by the binary representation of its length. Equal-length chunks
form a bucket from which batches are drawn (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from crowdsift.llm.corpus import div, checkpoint_and_clean_shuffles
from crowdsift.llm.tokenization import (
    TokenizedBatch,
    Vocabulary,
    to_binary_array,
    map_tokenized,
)
from crowdsift.operators.skew import broadcast_if_small

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "part bigint, rank bigint"
)


def _split_into_chunks(
    batches: Iterator[TokenizedBatch], max_length: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into chunks, each with a ``rank`` in its length bucket."""
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    running_counts = np.zeros_like(chunk_sizes)
    for batch in batches:
        counts = batch.lengths[:, None] // chunk_sizes
        counts[:, 1:] %= 2
        flat_indices = np.repeat(np.arange(counts.size), counts.ravel())
        doc_indices, bucket_indices = np.divmod(flat_indices, len(chunk_sizes))
        lengths = chunk_sizes[bucket_indices]
        starts = (
            np.cumsum(lengths)
            - lengths
            - (np.cumsum(batch.lengths) - batch.lengths)[doc_indices]
        )
        rank_offsets = (running_counts + np.cumsum(counts, axis=0) - counts).ravel()[
            flat_indices
        ]
        running_counts += counts.sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch.doc_ids.take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": batch.lengths[doc_indices],
                "ids": to_binary_array(batch.ids, lengths),
                "part": np.full(len(flat_indices), TaskContext.get().partitionId()),
                "rank": rank_offsets
                + np.where(bucket_indices == 0, starts // max_length, 0),
            }
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
    *,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Split each document, including its EOS token, into sequences of power-of-two length.

    A document yields as many full ``max_length`` sequences as possible, then one per set bit of the
    remainder, longest first. Null or empty text yields one sequence containing only the EOS token.
    Duplicate rows each yield their own sequences, null ids sort last, and empty input gives empty
    output. Only ``doc_id``, ``text`` and ``order`` are read.

    Args:
        order: ascending sort keys for the documents. Ties are broken by ``doc_id``.

    Returns:
        One row per sequence: its ``doc_id``, its ``start`` offset in the document's ``doc_tokens``,
        its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. ``sequence_id``
        is a zero-based index, ordered by descending length and then by document order. ``batch`` is
        zero-based per bucket, and all but a bucket's last batch hold exactly ``batch_tokens``.
    """
    if (
        min(max_length, batch_tokens) < 1
        or max_length.bit_count() > 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    chunks = checkpoint_and_clean_shuffles(
        map_tokenized(
            docs,
            vocabulary,
            lambda batches: _split_into_chunks(batches, max_length),
            _CHUNK_SCHEMA,
            order,
        )
    )

    # The windows see only one row per bucket and partition, regardless of the chunk count.
    counts = chunks.groupBy("length", "part").agg(count("*").alias("n"))
    global_window = Window.orderBy(desc("length"), "part")
    bucket_window = Window.partitionBy("length").orderBy("part")
    offsets = counts.select(
        "length",
        "part",
        (F.sum("n").over(global_window) - col("n")).alias("before"),
        (F.sum("n").over(bucket_window) - col("n")).alias("before_in_bucket"),
    )
    rank, length = col("rank"), col("length")
    return chunks.join(broadcast_if_small(offsets), ["length", "part"]).select(
        (col("before") + rank).alias("sequence_id"),
        length,
        div((col("before_in_bucket") + rank) * length, batch_tokens).alias("batch"),
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )
