"""Skew-tolerant joins, rankings and row replication."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from crowdsift.functions.stats import total
from crowdsift.functions.text import ColumnOrName
from crowdsift.runtime import materialize

COPIES_PER_BLOCK = 100_000
BROADCAST_BYTES = 64 << 20
ROWS_PER_SLICE = 50_000
_COUNTED_BUCKETS = 1_024
_TASKS_PER_SPLIT = 16
# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION_ID = 1 << 33


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str, how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. The lookup is therefore rebalanced first, and the
    join uses a temporary copy of the join key that is hidden from downstream operators. In a semi
    join, the optimizer would eliminate that copy.
    """
    lookup = lookup.withColumnRenamed(on, "_key").hint("rebalance")
    return df.withColumn("_key", col(on)).join(lookup, "_key", how).drop("_key")


def rebalance_with_salt(
    df: DataFrame, by: str, salt_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Rebalance on ``by``, keeping each small group in one task and salting the large ones.

    Rebalancing alone cannot split one map task's output for a group, which is the task's entire
    input when the data is sorted by group. A first pass, reading only ``by`` and ``salt_cols``,
    finds each group's maximum row count per task. The group is then salted into enough slices to
    reduce that count to about ``ROWS_PER_SLICE``.

    Rows with equal ``salt_cols`` share a slice, unless they alone exceed the slice size. Such rows
    may be exact duplicates that hashing cannot separate, so they are distributed round-robin over
    dedicated slices. This costs an extra pass and an extra shuffle of only those rows. In both
    cases, slice assignment is deterministic across task retries.
    """
    # Count by hash bucket to keep the first pass small regardless of key cardinality.
    salt_hash = xxhash64(*salt_cols)
    bucket = pmod(salt_hash, lit(_COUNTED_BUCKETS))
    all_buckets = lit(None)
    bucketed = df.select(by, explode(array(bucket, all_buckets)).alias("_bucket"))
    partition_counts = bucketed.groupBy(by, "_bucket", spark_partition_id()).count()
    skew_stats = (
        partition_counts.groupBy(by, "_bucket")
        .agg(F.max("count").alias("_most"), F.sum("count").alias("_rows"))
        .filter(col("_most") > ROWS_PER_SLICE)
        .toArrow()
    )
    if not skew_stats.num_rows:
        return df.hint("rebalance", by)
    skewed_groups = (
        df.sparkSession.createDataFrame(skew_stats)
        .groupBy(by)
        .agg(
            F.ceil(F.max("_most") / ROWS_PER_SLICE).alias("_slices"),
            collect_set("_bucket").alias("_crowded"),
        )
    )
    joined = df.join(broadcast(skewed_groups), by, "left")
    is_hot = array_contains("_crowded", bucket).eqNullSafe(True)
    salted = joined.filter(~is_hot).select(
        *df.columns, pmod(salt_hash, "_slices").alias("_slice")
    )
    if num_hot_rows := sum(
        row["_rows"] for row in skew_stats.to_pylist() if row["_bucket"] is not None
    ):
        num_partitions = ceil(num_hot_rows / ROWS_PER_SLICE)
        hot_rows = joined.filter(is_hot).select(*df.columns).repartition(num_partitions)
        salted = salted.unionByName(
            hot_rows.withColumn("_slice", -1 - spark_partition_id())
        )
    return salted.hint("rebalance", by, "_slice").drop("_slice")


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    (size_bytes,) = df.agg(total(octet_length(to_json(struct("*"))))).first()
    return size_bytes <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits in ``max_bytes``, else a merge hint.

    Spark's own runtime size check happens only after the other side of the join has been shuffled.
    """
    df = materialize(df)
    return broadcast(df) if _fits_size_limit(df, max_bytes) else df.hint("merge")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, on: str, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return rows whose key is in ``keys``, shuffling only if the keys are too big to broadcast."""
    distinct_keys = materialize(keys.select(on).distinct())
    if _fits_size_limit(distinct_keys, max_bytes):
        return df.join(broadcast(distinct_keys), on, "semi").select(*df.columns)
    return lookup_join(df, distinct_keys, on)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores. Use before expensive per-row work."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(cores, splits * _TASKS_PER_SPLIT))
        if 0 < splits < cores
        else df
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``position``, limited map-side first."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def global_top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with ``position`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def with_global_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global row number as ``position`` without a single-partition sort.

    Rows are range-partitioned, and only the partition row counts are collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = call_function("div", col("_id"), lit(_ROWS_PER_PARTITION_ID)).cast(
        "int"
    )
    sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = lit(list(offsets)).cast("array<bigint>")[partition_id]
    position = offset + col("_id") % _ROWS_PER_PARTITION_ID + 1
    return ordered.withColumn("position", position).drop("_id")


def expand_copies(df: DataFrame, block: int = COPIES_PER_BLOCK) -> DataFrame:
    """Replicate each row ``copies`` times, adding a 1-based ``copy`` index.

    Rows with more than ``block`` copies are split into blocks that are exploded in parallel.
    """
    copies = col("copies")

    def explode_range(source: DataFrame, first: Column, last: Column) -> DataFrame:
        return source.select(*df.columns, explode(sequence(first, last)).alias("copy"))

    start = col("_start")
    blocks = (
        df.filter(copies > block)
        .withColumn(
            "_start", explode(sequence(lit(1), copies, lit(block).cast("bigint")))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    unsplit = explode_range(df.filter(copies.between(1, block)), lit(1), copies)
    return unsplit.unionByName(
        explode_range(blocks, start, least(start + block - 1, copies))
    )


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``df.exceptAll(other)`` without holding all copies of a row in one task's memory."""
    signed = df.withColumn("copies", lit(1)).unionByName(
        other.withColumn("copies", lit(-1))
    )
    net_counts = signed.groupBy(*df.columns).agg(F.sum("copies").alias("copies"))
    return expand_copies(net_counts).select(*df.columns)
