"""Deterministically shuffle rows into evenly sized shards, using only Spark SQL functions.

Rows are indexed in ``doc_id`` order, and a Feistel network permutes the indices (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). A row's shard and slot therefore depend only on its
index, the row count and the seed, not on the cluster or the input partitioning.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crowdsift.functions.sharing import bind
from crowdsift.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    wrap_input_columns,
    div,
    document_key,
    unwrap_input_columns,
)
from crowdsift.operators.skew import with_global_rank

_FEISTEL_STEPS = 8


def permute_index(index: Column, count: int, seed: int = 0) -> Column:
    """Apply a seeded pseudorandom permutation to the indices from 0 to ``count - 1``.

    The Feistel network permutes a slightly larger domain and is reapplied until the result is in
    range (cycle walking). The walk is bounded by the padding size, which is below ``sqrt(count)``.
    """
    height = isqrt(max(count - 1, 0)) + 1
    width = max(-(-count // height), 1)
    padding = height * width - count

    def apply_round(value: Column, round_number: Column) -> Column:
        left, right = div(value, width), value % width
        shift = pmod(
            xxhash64(lit(seed).cast("bigint"), round_number, right), lit(height)
        )
        return right * height + (left + shift) % height

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_STEPS)), value, apply_round)

    def cycle_walk(start: Column) -> Column:
        in_range_value = aggregate(
            array_repeat(start, padding),
            start,
            lambda value, _: when(value < count, value).otherwise(apply_feistel(value)),
        )
        return when(start < count, start).otherwise(in_range_value)

    return bind(apply_feistel(index.cast("bigint")), cycle_walk)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row. Rows with duplicate or null ids are ordered by text hash,
    and duplicate rows each get their own position. Text length and null texts do not affect
    balancing. Existing output columns are overwritten. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ranked = with_global_rank(
        wrap_input_columns(docs, *document_key()), DOCUMENT_KEY_COLUMNS
    )
    permuted = ranked.withColumn(
        "place", permute_index(col("position") - 1, ranked.count(), seed)
    )
    permuted_index = col("place")
    sharded_docs = permuted.withColumns(
        {
            "shard": (permuted_index % shards).cast("int"),
            "slot": div(permuted_index, shards),
        }
    )
    return unwrap_input_columns(sharded_docs, "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks may write one shard. Reading its files in name order yields rows in slot order.
    """
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
