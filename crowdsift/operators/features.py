"""Compute the ten behavioural features per session and time window.

A replayed session id can heavily skew the log, so no step collects all of a session's requests:

1. Duplicate requests are pre-aggregated into one weighted row before the shuffle.
2. Order-dependent metrics are computed within 30-second slices.
3. Slice summaries are merged into windows, adding the gaps and bitrate changes that cross
   slice boundaries. Overlapping windows reuse the same slices.
4. Paths and referrers are counted separately, partitioned by value to spread the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    nanvl,
    pmod,
    sequence,
    sqrt,
    stack,
    stddev_pop,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from crowdsift.functions.network import asn_type, ja4_rarity
from crowdsift.functions.stats import entropy, total
from crowdsift.functions.text import (
    finite_number,
    parse_integer,
    is_non_empty,
    null_if_empty,
)
from crowdsift.functions.times import FIVE_MINUTES, MINUTE, floor_time, window_start
from crowdsift.operators.ordered import cumulative_window
from crowdsift.operators.skew import lookup_join

SLICE_SECONDS = 30
SLIDING_HOPS = FIVE_MINUTES // SLICE_SECONDS
SESSION_KEY = ("channel_id", "session_id")
SESSION_WINDOW_KEY = (*SESSION_KEY, "window_start")
FEATURES = (
    "reqs_per_min",
    "unique_segments",
    "avg_ttfb_ms",
    "cadence_std_ms",
    "non200_rate",
    "cmcd_bl_avg",
    "cmcd_br_changes",
    "ja4_rarity_score",
    "asn_type",
    "referrer_entropy",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != "asn_type")

# Additive aggregates that roll up from requests to slices and from slices to windows.
PARTIAL_AGGREGATES = {
    "requests": "count(*)",
    "timed_requests": "count_if(timed)",
    "failures": "count_if(failed)",
    "ttfb_sum": "sum(ttfb)",
    "ttfb_count": "count(ttfb)",
    "buffer_sum": "sum(buffer)",
    "buffer_count": "count(buffer)",
}
_FRAME_KEY = [*SESSION_KEY, "frame", "window_seconds"]
_DIVERSITY_FEATURES = ("unique_segments", "referrer_entropy")
_STDDEV_EPSILON = 1e-9


@dataclass(frozen=True)
class FeatureSpec:
    """Feature set definition. String fields are SQL expressions over the request log's columns."""

    segment: str
    ttfb: str
    failed: str
    timed: str
    sample_deviation: bool
    buffer_if_unreported: float | None


STANDARD_SPEC = FeatureSpec(
    segment="if(endswith(path, '.ts') OR endswith(path, '.m4s'), path, NULL)",
    ttfb="nullif(ttfb_ms, 0)",
    failed="coalesce(status, 200) != 200",
    timed="true",
    sample_deviation=True,
    buffer_if_unreported=0.0,
)
STRICT_SPEC = FeatureSpec(
    segment="coalesce(path, '')",
    ttfb="coalesce(ttfb_ms, 0)",
    failed="status IS DISTINCT FROM 200",
    timed="event_type <=> 'segment_request'",
    sample_deviation=False,
    buffer_if_unreported=None,
)


def filter_identified_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a non-empty channel id and session id."""
    return requests.filter(is_non_empty("channel_id") & is_non_empty("session_id"))


def select_feature_inputs(
    requests: DataFrame, spec: FeatureSpec, *extra_cols: str
) -> DataFrame:
    """Project requests to the feature input columns. ``slice`` is in epoch seconds."""
    return filter_identified_requests(requests).select(
        *SESSION_KEY,
        *extra_cols,
        unix_seconds(floor_time("ts", SLICE_SECONDS)).alias("slice"),
        unix_micros("ts").alias("micros"),
        "request_id",
        "ja4",
        "asn",
        parse_integer(col("cmcd")["br"]).alias("bitrate"),
        finite_number(col("cmcd")["bl"]).alias("buffer"),
        null_if_empty("referrer").alias("referrer"),
        expr(spec.segment).alias("segment"),
        expr(spec.ttfb).cast("double").alias("ttfb"),
        expr(spec.failed).alias("failed"),
        expr(spec.timed).alias("timed"),
    )


def build_partial_aggregates() -> list[Column]:
    """Return the additive aggregate expressions over the feature inputs."""
    return [expr(sql).alias(name) for name, sql in PARTIAL_AGGREGATES.items()]


def earliest(name: str) -> Column:
    """Aggregate to a struct whose last field is the column's value on the earliest request."""
    return F.min(struct("micros", "request_id", name))


def _sum_counters() -> list[Column]:
    return [F.sum(name).alias(name) for name in PARTIAL_AGGREGATES]


def _slices(inputs: DataFrame) -> DataFrame:
    # Put the slice first because Spark sorts fastest on a leading numeric key.
    keys = ["slice", *SESSION_KEY]
    order_by = ["micros", "request_id", "bitrate"]
    deduplicated = inputs.groupBy(*keys, *order_by, "ja4", "asn").agg(
        *build_partial_aggregates()
    )
    preceding = cumulative_window(keys, order_by, inclusive=False)
    time = when(col("timed_requests") > 0, col("micros"))
    bitrate = col("bitrate")
    with_previous = deduplicated.select(
        "*",
        (time - F.max(time).over(preceding)).alias("gap"),
        last(bitrate, ignorenulls=True).over(preceding).alias("previous_bitrate"),
        F.count(bitrate).over(preceding).alias("earlier_bitrates"),
    )
    bitrate_order = when(bitrate.isNotNull(), col("earlier_bitrates"))
    return with_previous.groupBy(*keys).agg(
        *_sum_counters(),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.sum(col("gap") * col("gap")).alias("gap_squares"),
        min_by(bitrate, bitrate_order).alias("first_bitrate"),
        max_by(bitrate, bitrate_order).alias("last_bitrate"),
        count_if(bitrate != col("previous_bitrate")).alias("bitrate_changes"),
        ja4_rarity(earliest("ja4")["ja4"]).alias("ja4_rarity_score"),
        earliest("asn")["asn"].alias("asn"),
    )


def _cadence_stddev_ms(spec: FeatureSpec) -> Column:
    """Aggregate the stddev of request gaps, using exact sums so a constant cadence is exactly 0."""
    gap_count = F.sum("timed_requests") - 1
    degrees_of_freedom = gap_count - 1 if spec.sample_deviation else gap_count
    boundary_gap = col("bridge").cast("decimal(13,0)")
    sum_sq = total("gap_squares") + total(boundary_gap * boundary_gap)
    span = (F.max("last_time") - F.min("first_time")).cast("decimal(13,0)")
    variance = (
        (gap_count * sum_sq - span * span).cast("double")
        / gap_count
        / degrees_of_freedom
    )
    return when(gap_count > 1, sqrt(variance) / 1000).otherwise(0.0)


def slice_summary_aggregates() -> dict[str, Column]:
    """Return aggregates for ``merge_slices`` that roll slices up into a single slice summary."""
    slice_with_bitrate = when(isnotnull("first_bitrate"), col("slice"))
    return {
        **{name: F.sum(name) for name in PARTIAL_AGGREGATES},
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
        "gap_squares": total("gap_squares") + total(col("bridge") * col("bridge")),
        "first_bitrate": min_by("first_bitrate", slice_with_bitrate),
        "last_bitrate": max_by("last_bitrate", slice_with_bitrate),
        "bitrate_changes": total("bitrate_changes") + count_if("switched"),
        "ja4_rarity_score": min_by("ja4_rarity_score", "slice"),
        "asn": min_by("asn", "slice"),
    }


def merge_slices(
    slices: DataFrame, keys: Sequence[str], spec: FeatureSpec, *extra_aggs: Column
) -> DataFrame:
    """Merge slice summaries into eight features. ``keys`` must include ``window_seconds``."""
    preceding = cumulative_window(keys, ["slice"], inclusive=False)
    previous_bitrate = last("last_bitrate", ignorenulls=True).over(preceding)
    with_boundaries = slices.select(
        "*",
        (col("first_time") - F.max("last_time").over(preceding)).alias("bridge"),
        (col("first_bitrate") != previous_bitrate).alias("switched"),
    )

    def mean(name: str, default: float | None) -> Column:
        average = try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
        return coalesce(average, lit(default))

    return with_boundaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.sum("timed_requests").alias("timed_requests"),
        (F.sum("requests") / (col("window_seconds") / MINUTE)).alias("reqs_per_min"),
        mean("ttfb", 0.0).alias("avg_ttfb_ms"),
        _cadence_stddev_ms(spec).alias("cadence_std_ms"),
        (F.sum("failures") / F.sum("requests")).alias("non200_rate"),
        mean("buffer", spec.buffer_if_unreported).alias("cmcd_bl_avg"),
        (total("bitrate_changes") + count_if("switched")).alias("cmcd_br_changes"),
        min_by("ja4_rarity_score", "slice").alias("ja4_rarity_score"),
        asn_type(min_by("asn", "slice")).alias("asn_type"),
        *extra_aggs,
    )


def explode_segments_and_referrers(inputs: DataFrame) -> DataFrame:
    """Unpivot each request's non-null segment and referrer into ``is_segment, value`` rows."""
    stacked = stack(lit(2), lit(True), "segment", lit(False), "referrer")
    return inputs.select("*", stacked.alias("is_segment", "value")).filter(
        "value IS NOT NULL"
    )


def _assign_frames(df: DataFrame, lengths: Sequence[int], hops: int) -> DataFrame:
    """Add ``frame``, the start of each group of ``hops`` windows that may contain the row's slice.

    Partitioning by frame instead of window shuffles a row at most twice, regardless of overlap.
    """
    slice_start = col("slice")
    frames = [
        struct(
            (slice_start - pmod(slice_start, lit(length)) - offset * length).alias(
                "frame"
            ),
            lit(length).alias("window_seconds"),
        )
        for length in lengths
        for offset in range(min(hops, 2))
    ]
    return df.select("*", inline(array(*frames)))


def _start(hop: int | str, hops: int) -> str:
    """Return a SQL expression for the start of the frame's window at index ``hop``."""
    return f"(frame + window_seconds DIV {hops} * {hop})"


def _window_contains_slice(hop: int | str, hops: int) -> Column:
    """Return whether the frame's window at index ``hop`` contains the row's slice."""
    return expr(f"slice - {_start(hop, hops)} BETWEEN 0 AND window_seconds - 1")


def _compute_diversity_features(
    inputs: DataFrame, lengths: Sequence[int], hops: int
) -> DataFrame:
    """Compute each frame's ``variety`` array: distinct segments and referrer entropy per window."""
    value_counts = (
        _assign_frames(explode_segments_and_referrers(inputs), lengths, hops)
        .groupBy(*_FRAME_KEY, "is_segment", "value")
        .agg(
            *[
                count_if(_window_contains_slice(hop, hops)).alias(f"seen_{hop}")
                for hop in range(hops)
            ]
        )
    )

    def aggregate_diversity(count: Column) -> Column:
        return struct(
            count_if(col("is_segment") & (count > 0)).alias("unique_segments"),
            entropy(when(~col("is_segment") & (count > 0), count)).alias(
                "referrer_entropy"
            ),
        )

    window_metrics = [aggregate_diversity(col(f"seen_{hop}")) for hop in range(hops)]
    return value_counts.groupBy(*_FRAME_KEY).agg(
        array(*window_metrics).alias("variety")
    )


def compute_window_features(
    requests: DataFrame,
    spec: FeatureSpec = STANDARD_SPEC,
    *,
    lengths: Sequence[int] = (FIVE_MINUTES,),
    hops: int = 1,
) -> DataFrame:
    """Compute features per channel, session and non-empty epoch-aligned window.

    Args:
        lengths: window lengths in seconds. Additional lengths need no extra scan or shuffle.
        hops: number of windows that start within one window length; 1 gives tumbling windows.
    """
    if hops < 1 or any(
        length <= 0 or length % (hops * SLICE_SECONDS) for length in lengths
    ):
        raise ValueError(
            f"windows must start a multiple of {SLICE_SECONDS} seconds apart"
        )
    inputs = select_feature_inputs(requests, spec)
    slices = (
        _assign_frames(_slices(inputs), lengths, hops)
        .repartition(*_FRAME_KEY)
        .withColumn("hop", explode(sequence(lit(0), lit(hops - 1))))
        .filter(_window_contains_slice("hop", hops))
    )
    start = expr(_start("hop", hops))
    diversity = col("variety")[col("hop")]
    return (
        merge_slices(slices, [*_FRAME_KEY, "hop"], spec)
        .join(
            _compute_diversity_features(inputs, lengths, hops).hint("merge"),
            _FRAME_KEY,
            "left",
        )
        .withColumns(
            {name: coalesce(diversity[name], lit(0)) for name in _DIVERSITY_FEATURES}
        )
        .select(
            *SESSION_KEY,
            timestamp_seconds(start).alias("window_start"),
            timestamp_seconds(start + col("window_seconds")).alias("window_end"),
            "window_seconds",
            "requests",
            "timed_requests",
            *FEATURES,
        )
    )


def compute_consistency(requests: DataFrame) -> DataFrame:
    """Score country and reported throughput consistency (0 to 1) per session and five minutes."""
    windowed = filter_identified_requests(requests).select(
        *SESSION_KEY,
        window_start(),
        null_if_empty("country").alias("country"),
        finite_number(col("cmcd")["mtp"]).alias("mtp"),
    )
    geo_consistency = (
        windowed.groupBy(*SESSION_WINDOW_KEY, "country")
        .agg(F.count("country").alias("located"))
        .groupBy(*SESSION_WINDOW_KEY)
        .agg(try_divide(F.max("located"), F.sum("located")).alias("geo_consistency"))
        .fillna({"geo_consistency": 1.0})
    )
    mtp_score = greatest(nanvl(1 - stddev_pop("mtp") / avg("mtp"), lit(0.0)), lit(0.0))
    mtp_consistency = windowed.groupBy(*SESSION_WINDOW_KEY).agg(
        F.count("mtp").alias("mtp_samples"),
        when(avg("mtp") > 0, mtp_score).otherwise(0.0).alias("cmcd_mtp_consistency"),
    )
    return geo_consistency.join(mtp_consistency, list(SESSION_WINDOW_KEY))


def with_channel_z_scores(features: DataFrame) -> DataFrame:
    """Add per-channel z-scores as ``z_<feature>``; null if the stddev is near zero or undefined."""
    channel_stats = features.groupBy("channel_id").agg(
        *[avg(name).alias(f"mean_{name}") for name in NUMERIC_FEATURES],
        *[stddev_samp(name).alias(f"std_{name}") for name in NUMERIC_FEATURES],
    )

    def z_score(name: str) -> Column:
        stddev = col(f"std_{name}")
        score = F.round((col(name) - col(f"mean_{name}")) / stddev, 6)
        return when(stddev >= _STDDEV_EPSILON, score).alias(f"z_{name}")

    with_stats = lookup_join(features, channel_stats, "channel_id")
    return with_stats.select(*features.columns, *map(z_score, NUMERIC_FEATURES))
