"""Player telemetry: typed events, download throughput and stalls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    struct,
    to_json,
    try_divide,
    unix_micros,
    when,
)

from crowdsift.functions.text import digits, finite_number, is_non_empty
from crowdsift.functions.times import MINUTE, floor_time, parse_iso, stamped_id
from crowdsift.operators.features import SESSION_KEY
from crowdsift.operators.messages import (
    filter_accepted,
    missing_field_reason,
    filter_rejected,
)
from crowdsift.operators.ordered import with_row_number_by_time, with_running_aggregates
from crowdsift.operators.smoothing import CHUNK_SAMPLES, with_moving_average
from crowdsift.runtime import materialize

_ENVELOPE_FIELDS = ("session_id", "viewer_id", "channel_id", "event_type")


def validate_beacons(beacons: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to beacons that are missing a required envelope field."""
    return beacons.withColumn(
        "reject_reason", missing_field_reason([*_ENVELOPE_FIELDS, "ts"])
    )


def incomplete_beacons(beacons: DataFrame) -> DataFrame:
    """Return rejected beacons with their ``reject_reason`` and ``data`` serialised as JSON."""
    return filter_rejected(validate_beacons(beacons)).withColumn(
        "data", to_json("data")
    )


def player_events(beacons: DataFrame) -> DataFrame:
    """Flatten valid beacons into typed events.

    An entry in a beacon's free-form ``data`` overrides the envelope field of the same name, but
    the event id is always derived from the envelope.
    """

    def get_field(name: str) -> Column:
        return col("data")[name]

    buffer_ms = coalesce(
        digits(get_field("buffer_len_ms")), digits(get_field("buffer_length"))
    )
    return filter_accepted(validate_beacons(beacons)).select(
        stamped_id("session_id", "ts").alias("event_id"),
        coalesce(parse_iso(get_field("ts")), "ts").alias("ts"),
        *[coalesce(get_field(name), name).alias(name) for name in _ENVELOPE_FIELDS],
        *[digits(get_field(name)).alias(name) for name in ("bitrate", "stall_ms")],
        buffer_ms.alias("buffer_len_ms"),
        get_field("error_code").alias("error_code"),
        *[digits(get_field(name)).alias(name) for name in ("segment_sn", "bytes")],
        *[
            finite_number(get_field(name)).alias(name)
            for name in ("load_time_ms", "ttfb_ms")
        ],
        finite_number(get_field("current_time")).alias("playhead_s"),
    )


def filter_segment_loads(events: DataFrame) -> DataFrame:
    """Return ``segment_loaded`` events with a session id, a byte count and a positive load time."""
    return events.filter(
        is_non_empty("session_id")
        & (col("event_type") == "segment_loaded")
        & col("bytes").isNotNull()
        & (col("load_time_ms") > 0)
    )


def throughput(events: DataFrame, chunk_samples: int = CHUNK_SAMPLES) -> DataFrame:
    """Return each segment load with its ``position`` in the session, ``kbps`` and ``avg_kbps``."""
    loads = filter_segment_loads(events)
    raw_kbps = try_divide(col("bytes") * 8.0, col("load_time_ms") / 1000) / 1000
    kbps = floor(coalesce(F.round(raw_kbps), lit(float("inf"))))
    samples = with_row_number_by_time(
        loads.withColumn("kbps", kbps), ["session_id"], ["kbps"]
    )
    return with_moving_average(materialize(samples), chunk_samples)


def stalls(events: DataFrame) -> DataFrame:
    """Return one row per ``stall_start`` that is directly followed by a ``stall_end``.

    Starts sort before ends with the same timestamp. The result has the session key, the start
    ``ts`` and the stall duration in ``micros``.
    """
    is_start = col("event_type") == "stall_start"
    is_end = col("event_type") == "stall_end"
    stall_flags = (
        events.filter(is_start | is_end)
        .groupBy(*SESSION_KEY, "ts")
        .agg(F.max(is_start).alias("starts"), F.max(is_end).alias("ends"))
    )
    with_previous = with_running_aggregates(
        stall_flags,
        SESSION_KEY,
        ["ts"],
        {"previous": (F.max, struct("ts", "starts", "ends"))},
        bucket=floor_time("ts", MINUTE),
        inclusive=False,
    )
    previous = col("previous")
    start_ts = when(col("starts"), col("ts")).when(~previous["ends"], previous["ts"])
    return with_previous.filter(col("ends") & start_ts.isNotNull()).select(
        *SESSION_KEY,
        start_ts.alias("ts"),
        (unix_micros("ts") - unix_micros(start_ts)).alias("micros"),
    )
