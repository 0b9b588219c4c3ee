"""Player telemetry analytics and cross-checks against the request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from crowdsift.functions.actions import outcome_severity
from crowdsift.functions.stats import total
from crowdsift.functions.text import finite_number, is_non_empty
from crowdsift.functions.times import (
    FIVE_MINUTES,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    window_start,
)
from crowdsift.operators.features import (
    SESSION_KEY,
    SESSION_WINDOW_KEY,
    filter_identified_requests,
)
from crowdsift.operators.ordered import asof_join, cumulative_window
from crowdsift.operators.player import (
    player_events,
    filter_segment_loads,
    stalls,
    throughput,
)
from crowdsift.runtime import materialize
from crowdsift.sources.tables import read_table

INITIAL_BITRATE = 1500


def throughput_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each session's download throughput EWMA exactly as the player does.

    Each segment load updates the average with a smoothing factor of 0.3, rounding at every step.
    """
    return throughput(player_events(read_table(spark, data_dir, "player_beacons")))


def _with_session_start(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add the session's first event time. Also joining on minute limits skew from long sessions."""
    minute = floor_time("ts", MINUTE).alias("clock_minute")
    session_starts = (
        events.groupBy("session_id", minute)
        .agg(F.min("ts").alias("start"))
        .withColumn("start", F.min("start").over(Window.partitionBy("session_id")))
    )
    return df.select("*", minute).join(session_starts, ["session_id", "clock_minute"])


def player_session_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a playback snapshot per session and minute, counted from the session's first event.

    Each has the cumulative event count and the latest playhead, buffer, bitrate and throughput.
    """
    events = player_events(read_table(spark, data_dir, "player_beacons"))
    events = events.filter(is_non_empty("session_id"))
    metrics = {
        "playhead": col("playhead_s"),
        "buffer": col("buffer_len_ms"),
        "bitrate": when(col("event_type") == "level_switched", col("bitrate")),
    }
    per_timestamp = (
        events.unionByName(throughput(events), allowMissingColumns=True)
        .groupBy("session_id", "ts")
        .agg(
            count("event_type").alias("events"),
            max_by("avg_kbps", "position").alias("throughput"),
            *[F.max(expr).alias(name) for name, expr in metrics.items()],
        )
    )

    def last_non_null(col_name: str) -> Column:
        sample = struct("ts", col(col_name).alias("value"))
        return F.max(when(col(col_name).isNotNull(), sample)).alias(col_name)

    elapsed = unix_micros("ts") - unix_micros("start")
    per_minute = (
        _with_session_start(per_timestamp, events)
        .groupBy(
            "session_id",
            (floor(elapsed / (MINUTE * MICROS_PER_SECOND)) + 1).alias("minute_no"),
        )
        .agg(
            F.sum("events").alias("events"),
            floor(F.max(elapsed) / 1000).alias("elapsed_ms"),
            *map(last_non_null, [*metrics, "throughput"]),
        )
    )
    running_window = cumulative_window(["session_id"], ["minute_no"])

    def forward_fill(col_name: str, default: int | None = None) -> Column:
        return coalesce(F.max(col_name).over(running_window)["value"], lit(default))

    return per_minute.select(
        "session_id",
        "minute_no",
        F.sum("events").over(running_window).alias("total_events"),
        "elapsed_ms",
        forward_fill("playhead").alias("playhead_s"),
        forward_fill("buffer").alias("buffer_len_ms"),
        forward_fill("bitrate", INITIAL_BITRATE).alias("current_bitrate"),
        forward_fill("throughput", 0).alias("avg_throughput"),
    )


def correlate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each session's requests with its player events, stalls and last challenge outcome.

    Requests without player events indicate a session that fetches video but never plays it.
    """
    events = filter_identified_requests(
        player_events(read_table(spark, data_dir, "player_beacons"))
    )

    def tag_events(df: DataFrame, kind: str) -> DataFrame:
        return df.select(*SESSION_KEY, "ts", lit(kind).alias("kind"))

    windows = materialize(
        tag_events(
            filter_identified_requests(read_table(spark, data_dir, "cdn_log")),
            "request",
        )
        .unionByName(tag_events(events, "player"))
        .unionByName(stalls(events), allowMissingColumns=True)
        .groupBy(*SESSION_KEY, window_start())
        .agg(
            count_if(col("kind") == "request").alias("requests"),
            count_if(col("kind") == "player").alias("player_events"),
            count("micros").alias("stalls"),
            (total("micros") / 1000).alias("stall_ms"),
        )
        .filter("requests > 0")
    )
    latest_outcomes = (
        read_table(spark, data_dir, "edge_challenges")
        .groupBy("session_id", floor_time("ts", FIVE_MINUTES).alias("ts"))
        .agg(
            F.max(struct("ts", outcome_severity(), "outcome"))["outcome"].alias(
                "outcome"
            )
        )
    )
    joined = asof_join(windows, latest_outcomes, ["session_id"], "window_start")
    return joined.select(*windows.columns, col("match.outcome").alias("last_outcome"))


def playback_validation(
    spark: SparkSession, data_dir: str, *, tolerance: float = 3
) -> DataFrame:
    """Validate the throughput reported in a session's requests against its player's measurements.

    URL telemetry is easier to forge than a matching stream of segment loads. Each five-minute
    window with a reported value is ``unverified`` if it has no segment loads, ``consistent`` if the
    two values are within a factor of ``tolerance``, and ``inconsistent`` otherwise.
    """
    reported_throughput = (
        filter_identified_requests(read_table(spark, data_dir, "cdn_log"))
        .groupBy(*SESSION_KEY, window_start())
        .agg(avg(finite_number(col("cmcd")["mtp"])).alias("claimed_kbps"))
        .filter("claimed_kbps IS NOT NULL")
    )
    measured_throughput = (
        filter_segment_loads(
            player_events(read_table(spark, data_dir, "player_beacons"))
        )
        .groupBy(*SESSION_KEY, window_start())
        .agg((F.sum(col("bytes") * 8.0) / F.sum("load_time_ms")).alias("measured_kbps"))
    )
    reported = col("claimed_kbps")
    measured = col("measured_kbps")
    within_tolerance = reported.between(measured / tolerance, measured * tolerance)
    verdict = when(measured.isNull(), "unverified").when(within_tolerance, "consistent")
    joined = reported_throughput.join(
        measured_throughput, list(SESSION_WINDOW_KEY), "left"
    )
    return joined.withColumn("verdict", verdict.otherwise("inconsistent"))
