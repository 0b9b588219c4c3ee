"""Point-in-time session features, computed incrementally at each tick as requests arrive.

Recomputing a window at every tick would cost O(requests * ticks). Instead, each request is reduced
to a delta, and running totals give the features at any tick. Those totals also form a compact
summary from which a window can be resumed without re-aggregating its earlier requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    lit,
    log2,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from crowdsift.functions.network import ja4_rarity
from crowdsift.functions.stats import total
from crowdsift.functions.times import FIVE_MINUTES
from crowdsift.operators.features import (
    FEATURES,
    SESSION_KEY,
    STANDARD_SPEC,
    PARTIAL_AGGREGATES,
    slice_summary_aggregates,
    earliest,
    merge_slices,
    select_feature_inputs,
    explode_segments_and_referrers,
    build_partial_aggregates,
)
from crowdsift.operators.ordered import cumulative_window
from crowdsift.operators.skew import broadcast_if_small
from crowdsift.runtime import materialize

SUMMARY_TYPE = (
    "struct<requests bigint, timed_requests bigint, failures bigint, ttfb_sum double, "
    "ttfb_count bigint, buffer_sum double, buffer_count bigint, first_time bigint, "
    "last_time bigint, gap_squares bigint, first_bitrate bigint, last_bitrate bigint, "
    "bitrate_changes bigint, ja4_rarity_score double, asn bigint, unique_segments bigint, "
    "referrers bigint, referred bigint, information double>"
)

_SLICE_KEY = (*SESSION_KEY, "slice")
_SERIES_KEY = (*_SLICE_KEY, "is_time")
_WINDOW_KEY = (*SESSION_KEY, "start")
_VALUE_KEY = (*_WINDOW_KEY, "is_segment", "value")
_DIVERSITY_TOTAL_COLUMNS = ("unique_segments", "referrers", "referred", "information")


def _find_arrived_predecessors(
    ticks: np.ndarray, is_series_start: np.ndarray, *, ties: bool
) -> np.ndarray:
    """Return the index of each row's nearest predecessor in its series with an earlier tick, or -1.

    If ``ties`` is true, a predecessor with the same tick also qualifies.
    """
    predecessors = np.where(is_series_start, -1, np.arange(len(ticks)) - 1)
    pending = np.flatnonzero(predecessors >= 0)
    while pending.size:
        candidate_ticks = ticks[predecessors[pending]]
        row_ticks = ticks[pending]
        pending = pending[
            candidate_ticks > row_ticks if ties else candidate_ticks >= row_ticks
        ]
        predecessors[pending] = predecessors[predecessors[pending]]
        pending = pending[predecessors[pending] >= 0]
    return predecessors


def _compute_insertion_costs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's insertion cost and the indices of rows that may neighbour later batches.

    The cost of a series is a sum over adjacent pairs: the squared gap for timestamps, and 1 for each
    bitrate change. Inserting a row between two others replaces their pair with two new pairs.
    """
    ticks = batch["tick"].to_numpy()
    values = batch["value"].to_numpy()
    is_time = batch["is_time"].to_numpy(zero_copy_only=False)
    is_series_start = np.arange(len(batch)) == 0
    for key in _SERIES_KEY:
        is_series_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    left = _find_arrived_predecessors(ticks, is_series_start, ties=True)
    reversed_right = _find_arrived_predecessors(
        ticks[::-1], np.roll(is_series_start, -1)[::-1], ties=False
    )[::-1]
    right = np.where(reversed_right >= 0, len(batch) - 1 - reversed_right, -1)

    def compute_pair_cost(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        diff = np.where((first >= 0) & (second >= 0), values[second] - values[first], 0)
        return np.where(is_time, diff * diff, diff != 0)

    indices = np.arange(len(batch))
    carryover_indices = np.flatnonzero(
        (right < 0) & (indices >= np.flatnonzero(is_series_start)[-1])
    )
    return (
        compute_pair_cost(left, indices)
        + compute_pair_cost(indices, right)
        - compute_pair_cost(left, right),
        carryover_indices,
    )


def _add_insertion_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``cost`` to batches of sorted series, carrying over at most one row per tick."""
    carryover = None
    for batch in batches:
        combined = batch if carryover is None else pa.concat_batches([carryover, batch])
        costs, carryover_indices = _compute_insertion_costs(combined)
        if carryover is not None:
            costs[: len(carryover)] -= _compute_insertion_costs(carryover)[0]
        yield combined.append_column("cost", pa.array(costs))
        carryover = combined.take(carryover_indices)


def _compute_sequence_deltas(observations: DataFrame) -> DataFrame:
    """Compute the deltas to ``gap_squares`` and ``bitrate_changes`` per slice and tick."""
    # Simultaneous requests have a zero gap, so the timestamp series needs no request ID tiebreaker.
    stacked_series = F.expr("stack(2, true, NULL, micros, false, request_id, bitrate)")
    points = (
        observations.select(
            *_SLICE_KEY,
            "micros",
            "tick",
            stacked_series.alias("is_time", "tie", "value"),
        )
        .filter("value IS NOT NULL")
        .groupBy(*_SERIES_KEY, "micros", "tie", "value")
        .agg(F.min("tick").alias("tick"))
        .repartition(*_SERIES_KEY)
        .sortWithinPartitions(*_SERIES_KEY, "micros", "tie", "value")
        .select(*_SERIES_KEY, "tick", "value")
    )
    points_with_cost = points.mapInArrow(
        _add_insertion_costs, f"{points.schema.toDDL()}, cost bigint"
    )
    return points_with_cost.groupBy(*_SLICE_KEY, "tick").agg(
        total("cost", col("is_time")).alias("gap_squares"),
        total("cost", ~col("is_time")).alias("bitrate_changes"),
    )


def _get_window_ticks(observations: DataFrame) -> DataFrame:
    return observations.select(*_WINDOW_KEY, "tick").distinct()


def _summarize_slices_by_tick(observations: DataFrame) -> DataFrame:
    """Compute each slice's cumulative summary as of every tick in its window."""
    bitrate = when(
        col("bitrate").isNotNull(), struct("micros", "request_id", "bitrate")
    )
    tick_aggregates = observations.groupBy(*_SLICE_KEY, "tick").agg(
        *build_partial_aggregates(),
        F.min("micros").alias("first_time"),
        F.max("micros").alias("last_time"),
        F.min(bitrate).alias("first_bitrate"),
        F.max(bitrate).alias("last_bitrate"),
        earliest("ja4").alias("ja4"),
        earliest("asn").alias("asn"),
    )
    slice_tick_spine = (
        observations.groupBy(*_WINDOW_KEY)
        .agg(collect_set("slice").alias("slice"), collect_set("tick").alias("tick"))
        .withColumn("slice", explode("slice"))
        .withColumn("tick", explode("tick"))
    )
    columns_by_agg = {
        F.sum: [*PARTIAL_AGGREGATES, "gap_squares", "bitrate_changes"],
        F.min: ["first_time", "first_bitrate", "ja4", "asn"],
        F.max: ["last_time", "last_bitrate"],
    }
    # Only spine rows have a non-null start, so they sort after the deltas for the same tick.
    running_window = cumulative_window(_SLICE_KEY, ["tick", "start"])
    return (
        tick_aggregates.unionByName(
            _compute_sequence_deltas(observations), allowMissingColumns=True
        )
        .unionByName(slice_tick_spine, allowMissingColumns=True)
        .withColumns(
            {
                name: agg(name).over(running_window)
                for agg, names in columns_by_agg.items()
                for name in names
            }
        )
        .filter("start IS NOT NULL AND requests > 0")
        .withColumns(
            {
                "first_bitrate": col("first_bitrate.bitrate"),
                "last_bitrate": col("last_bitrate.bitrate"),
                "ja4_rarity_score": ja4_rarity(col("ja4.ja4")),
                "asn": col("asn.asn"),
                "window_seconds": lit(FIVE_MINUTES),
            }
        )
    )


def _prepare_observations(requests: DataFrame) -> DataFrame:
    return select_feature_inputs(requests, STANDARD_SPEC, "tick").withColumns(
        {
            "tick": unix_seconds("tick"),
            "start": col("slice") - pmod("slice", lit(FIVE_MINUTES)),
        }
    )


def _get_prior_observations(
    observations: DataFrame, prior_summaries: DataFrame, history: DataFrame
) -> DataFrame:
    """Return historical occurrences, with a null tick, of values that recur in resumed windows."""
    current_values = (
        explode_segments_and_referrers(observations)
        .join(prior_summaries, list(_WINDOW_KEY), "semi")
        .select(*_VALUE_KEY)
    )
    prior_values = explode_segments_and_referrers(
        _prepare_observations(history.withColumn("tick", lit(None).cast("timestamp")))
    )
    return prior_values.join(
        broadcast_if_small(current_values.distinct()), list(_VALUE_KEY), "semi"
    )


def _compute_diversity_by_tick(
    observations: DataFrame, occurrences: DataFrame, prior_totals: DataFrame
) -> DataFrame:
    """Compute each window's distinct segment count and referrer entropy as of every tick."""

    def n_log2_n(count: Column) -> Column:
        return when(count > 0, count * log2(count)).otherwise(0.0)

    new_count = col("count")
    running_count = col("through")
    is_referrer = ~col("is_segment")
    deltas = {
        "unique_segments": count_if(col("is_segment") & (running_count == new_count)),
        "referrers": count_if(is_referrer & (running_count == new_count)),
        "referred": total(new_count, is_referrer),
        "information": total(
            n_log2_n(running_count) - n_log2_n(running_count - new_count), is_referrer
        ),
    }
    running_window = cumulative_window(_WINDOW_KEY, ["tick", "wanted"])
    entropy = log2("referred") - col("information") / col("referred")
    return (
        occurrences.groupBy(*_VALUE_KEY, "tick")
        .count()
        .withColumn(
            "through", F.sum(new_count).over(cumulative_window(_VALUE_KEY, ["tick"]))
        )
        .filter(isnotnull("tick"))
        .groupBy(*_WINDOW_KEY, "tick")
        .agg(*[delta.alias(name) for name, delta in deltas.items()])
        .unionByName(prior_totals, allowMissingColumns=True)
        .unionByName(
            _get_window_ticks(observations).withColumn("wanted", lit(True)),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                name: coalesce(F.sum(name).over(running_window), lit(0))
                for name in deltas
            }
        )
        .filter("wanted")
        .withColumn(
            "referrer_entropy", when(col("referrers") > 1, entropy).otherwise(0.0)
        )
    )


def compute_features_by_tick(
    requests: DataFrame,
    prior_summaries: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute five-minute features over the requests up to and including each ``tick`` timestamp.

    Each row also includes its ``summary``. ``prior_summaries`` holds the latest summary of each
    window to resume. All ``requests`` for those windows must be later in event time than the
    summarized requests, and no earlier in tick. ``history`` holds their earlier requests and is
    used only to look up recurring segments and referrers.
    """
    observations = materialize(_prepare_observations(requests))
    summary_aggs = slice_summary_aggregates()
    slices = _summarize_slices_by_tick(observations)
    occurrences = explode_segments_and_referrers(observations)
    prior_totals = observations.select(*_WINDOW_KEY).limit(0)
    if prior_summaries is not None:
        start = unix_seconds("window_start").alias("start")
        prior_summaries = prior_summaries.select(*SESSION_KEY, start, "summary.*")
        leading_slice_columns = {
            "slice": col("start") - 1,
            "window_seconds": lit(FIVE_MINUTES),
        }
        leading_slices = (
            _get_window_ticks(observations)
            .join(prior_summaries, list(_WINDOW_KEY))
            .withColumns(leading_slice_columns)
        )
        slices = slices.unionByName(leading_slices, allowMissingColumns=True)
        occurrences = occurrences.unionByName(
            _get_prior_observations(observations, prior_summaries, history)
        )
        prior_totals = prior_summaries.select(*_WINDOW_KEY, *_DIVERSITY_TOTAL_COLUMNS)

    window_summary = struct(
        *[expr.alias(name) for name, expr in summary_aggs.items()]
    ).alias("whole")
    return (
        merge_slices(
            slices,
            [*_WINDOW_KEY, "tick", "window_seconds"],
            STANDARD_SPEC,
            window_summary,
        )
        .join(
            _compute_diversity_by_tick(observations, occurrences, prior_totals).hint(
                "merge"
            ),
            [*_WINDOW_KEY, "tick"],
        )
        .select(
            *SESSION_KEY,
            timestamp_seconds("start").alias("window_start"),
            timestamp_seconds(col("start") + FIVE_MINUTES).alias("window_end"),
            timestamp_seconds("tick").alias("tick"),
            "requests",
            *FEATURES,
            struct("whole.*", *_DIVERSITY_TOTAL_COLUMNS).alias("summary"),
        )
    )
