"""Skew-resistant ordered operations that avoid processing all of a key's rows in one task.

Each key's rows are range-bucketed by sort order. Per-bucket partial aggregates are accumulated
into a starting value for each bucket, so that the buckets can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    unix_micros,
)

from crowdsift.functions.text import ColumnOrName, column
from crowdsift.functions.times import MICROS_PER_SECOND, MINUTE, floor_time
from crowdsift.operators.skew import expand_copies, lookup_join

RunningAggregate = tuple[Callable[[str], Column], ColumnOrName]


def cumulative_window(
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    *,
    inclusive: bool = True,
) -> WindowSpec:
    """Return a window over a key's preceding rows, plus the current row if ``inclusive``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    bucket: Column | None,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key.

    Args:
        aggregates: maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and its input.
        bucket: sub-partitions each key and must be non-decreasing along ``order_by``. Pass ``None``
            if the input is already aggregated to a few rows per key and time window.
        inclusive: whether to include the current row.
    """

    def accumulate(source: DataFrame, window: WindowSpec) -> DataFrame:
        running_cols = {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }
        return source.withColumns(running_cols)

    df = df.withColumns(
        {name: column(value) for name, (_, value) in aggregates.items()}
    )
    if bucket is None:
        return accumulate(df, cumulative_window(keys, order_by, inclusive=inclusive))

    df = df.withColumn("_bucket", bucket)
    partials = df.groupBy(*keys, "_bucket").agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
    )
    seed_rows = accumulate(
        partials, cumulative_window(keys, ["_bucket"], inclusive=False)
    )
    seeded = df.withColumn("_own", lit(True)).unionByName(
        seed_rows.withColumn("_own", lit(False)), allowMissingColumns=True
    )
    window = cumulative_window(
        [*keys, "_bucket"], ["_own", *order_by], inclusive=inclusive
    )
    return accumulate(seeded, window).filter("_own").drop("_own", "_bucket")


def with_row_number_by_time(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number ``position`` per key, ordered by ``ts`` and then ``tiebreakers``.

    All other columns are dropped so that duplicates can be shuffled as one row with a count.
    """
    order_by = ["ts", *tiebreakers]
    counts = df.groupBy(*keys, *order_by).agg(count("*").alias("copies"))
    running_counts = with_running_aggregates(
        counts,
        keys,
        order_by,
        {"_through": (F.sum, "copies")},
        bucket=floor_time("ts", MINUTE),
    )
    position = col("_through") - col("copies") + col("copy")
    return expand_copies(running_counts).select(
        *keys, position.alias("position"), *order_by
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    *,
    forward: bool = False,
    bucket_seconds: int | None = MINUTE,
) -> DataFrame:
    """Add ``match``, the key's latest event at or before ``time_col``, or null if there is none.

    With ``forward``, match the first event at or after it. ``events`` must contain the join keys
    and ``ts``; its non-key columns form the ``match`` struct, and timestamp ties resolve to the
    greatest struct. Uses a union and a running maximum, so no row-event pairs are generated.
    """
    sign = -1 if forward else 1
    value_cols = [name for name in events.columns if name not in keys]
    candidates = (
        events.withColumn("_at", unix_micros("ts") * sign)
        .groupBy(*keys, "_at")
        .agg(
            F.max(struct("_at", *value_cols)).alias("match"), lit(False).alias("_asks")
        )
    )
    left_rows = df.withColumns(
        {"_at": unix_micros(time_col) * sign, "_asks": lit(True)}
    )
    matched = with_running_aggregates(
        left_rows.unionByName(candidates, allowMissingColumns=True),
        keys,
        ["_at", "_asks"],
        {"match": (F.max, "match")},
        bucket=(
            floor(col("_at") / (bucket_seconds * MICROS_PER_SECOND))
            if bucket_seconds
            else None
        ),
    )
    match = col("match").dropFields("_at")
    return matched.filter("_asks").select(*df.columns, match.alias("match"))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's time intervals that overlap or are less than ``gap_seconds`` apart.

    ``bounds`` names the start and end timestamp columns. The input must already be
    aggregated to a few rows per key and time window.
    """
    start, end = bounds
    previous_end = F.max(end).over(cumulative_window(keys, bounds, inclusive=False))
    has_gap = (
        unix_micros(start) - unix_micros(previous_end)
        >= gap_seconds * MICROS_PER_SECOND
    )
    return (
        intervals.withColumn("_apart", has_gap)
        .withColumn("_group", count_if("_apart").over(cumulative_window(keys, bounds)))
        .groupBy(*keys, "_group")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *aggregates)
        .drop("_group")
    )


def exact_percentile(
    df: DataFrame, key: str, value: str, percent: int, bucket_width: int
) -> DataFrame:
    """Compute the exact, linearly interpolated ``percentile`` of an integer column per key.

    Spark's built-in aggregate holds all of a key's distinct values in memory. This ranks them in
    buckets of ``bucket_width`` instead and keeps only the two around the target rank.
    """
    counts = df.groupBy(key, value).agg(count("*").alias("_count"))
    target_ranks = counts.groupBy(key).agg(
        ((F.sum("_count") - 1) * percent).alias("_hundredths")
    )
    ranked = with_running_aggregates(
        counts,
        [key],
        [value],
        {"_through": (F.sum, "_count")},
        bucket=floor(col(value) / bucket_width),
    )
    lower_rank = call_function("div", col("_hundredths"), lit(100))
    neighbours = lookup_join(ranked, target_ranks, key).filter(
        (col("_through") > lower_rank)
        & (col("_through") - col("_count") <= lower_rank + 1)
    )
    offset = (
        (F.max(value) - F.min(value)).cast("double")
        * (F.max("_hundredths") % 100)
        / 100
    )
    return neighbours.groupBy(key).agg((F.min(value) + offset).alias("percentile"))
