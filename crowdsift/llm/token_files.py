"""Read and write a corpus on executors as binary files of Simple-8b encoded token ids.

A file is a sequence of little-endian 64-bit integers::

    the encoded blocks
    the offset of each block and the end offset, in words
    for each document: its doc_id, a null flag (1 if doc_id is null), and its token count
    the number of blocks, the number of documents, and the ``MAGIC`` bytes

The Parquet table ``manifest`` lists the files in order. Each task attempt writes its own file and
the manifest is committed last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crowdsift.llm import simple8b
from crowdsift.llm.simple8b import IDS_PER_BLOCK
from crowdsift.llm.tokenization import (
    TOKEN_ID_DTYPE,
    TokenizedBatch,
    Vocabulary,
    to_binary_array,
    map_tokenized,
    slice_by_size,
)
from crowdsift.sources.folders import Folder

MAGIC = b"S8BTOK01"

_INT64_DTYPE = np.dtype("<i8")
_IDS_PER_READ = 1 << 20


def _write_file(
    sink: pa.NativeFile, batches: Iterator[TokenizedBatch]
) -> tuple[int, int]:
    """Write one token file and return its document and token counts."""
    block_sizes = []
    entries = []
    pending = np.empty(0, TOKEN_ID_DTYPE)

    def write_blocks(ids: np.ndarray) -> None:
        words, sizes = simple8b.encode(ids)
        sink.write(words.tobytes())
        block_sizes.append(sizes)

    for batch in batches:
        pending = np.concatenate([pending, batch.ids])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
        doc_ids = batch.doc_ids
        entries.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_null(), batch.lengths])
        )
    write_blocks(pending)

    offsets = np.append(0, np.cumsum(np.concatenate(block_sizes)))
    doc_table = np.concatenate(entries)
    footer = np.concatenate(
        [offsets, doc_table.ravel(), [len(offsets) - 1, len(doc_table)]]
    )
    sink.write(footer.astype(_INT64_DTYPE).tobytes() + MAGIC)
    return len(doc_table), int(doc_table[:, 2].sum())


def _read_file(source: pa.NativeFile, token_offset: int) -> Iterator[pa.RecordBatch]:
    def read_int64s(start: int, count: int) -> np.ndarray:
        width = _INT64_DTYPE.itemsize
        return np.frombuffer(
            source.read_at(int(count) * width, int(start) * width), _INT64_DTYPE
        )

    trailer_start = source.size() // _INT64_DTYPE.itemsize - 3
    if trailer_start < 0 or read_int64s(trailer_start + 2, 1).tobytes() != MAGIC:
        raise ValueError("not a complete token file")
    num_blocks, num_docs = read_int64s(trailer_start, 2)
    offsets = read_int64s(trailer_start - 3 * num_docs - num_blocks - 1, num_blocks + 1)
    doc_ids, is_null, lengths = (
        read_int64s(trailer_start - 3 * num_docs, 3 * num_docs).reshape(-1, 3).T
    )
    starts = np.append(0, np.cumsum(lengths))

    for doc_slice in slice_by_size(lengths, _IDS_PER_READ):
        start_block = starts[doc_slice.start] // IDS_PER_BLOCK
        end_block = -(-starts[doc_slice.stop] // IDS_PER_BLOCK)
        words = read_int64s(
            offsets[start_block], offsets[end_block] - offsets[start_block]
        ).view("<u8")
        skipped_tokens = start_block * IDS_PER_BLOCK
        count = min(end_block * IDS_PER_BLOCK, starts[-1]) - skipped_tokens
        ids = simple8b.decode(
            words, np.diff(offsets[start_block : end_block + 1]), count
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[doc_slice], mask=is_null[doc_slice] == 1),
                "start": starts[doc_slice] + token_offset,
                "n_tokens": lengths[doc_slice],
                "ids": to_binary_array(
                    ids[starts[doc_slice.start] - skipped_tokens :], lengths[doc_slice]
                ),
            }
        )


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, path: str) -> None:
    """Tokenize each text, append the end-of-document token, and write the ids in ``doc_id`` order.

    ``path`` must be a new directory that Spark and PyArrow can both access from every executor. A
    null or empty text produces only the end-of-document token, null ``doc_id`` values sort last,
    and duplicate rows are all written. An empty input produces an empty manifest. Only ``doc_id``
    and ``text`` are read.
    """
    folder = Folder(docs.sparkSession, path)
    folder.make("")
    uri = folder.uri

    def write_partition(batches: Iterator[TokenizedBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"tokens-{partition_id:06d}-{uuid4().hex}.s8b"
        fs, file_path = FileSystem.from_uri(f"{uri}/{name}")
        with fs.open_output_stream(file_path) as sink:
            num_docs, num_tokens = _write_file(sink, chain([first_batch], batches))
        entry = {
            "part": partition_id,
            "file": name,
            "n_documents": num_docs,
            "n_tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    schema = "part bigint, file string, n_documents bigint, n_tokens bigint"
    manifest = map_tokenized(docs, vocabulary, write_partition, schema)
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. Each task decodes a few blocks at a time.
    """
    uri = Folder(spark, path).uri
    manifest = spark.read.parquet(f"{path}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, file_path = FileSystem.from_uri(f"{uri}/{entry['file']}")
            with fs.open_input_file(file_path) as source:
                yield from _read_file(source, entry["start"])

    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "part")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return partitioned_manifest.mapInArrow(read_partition, schema)
