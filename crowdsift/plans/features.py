"""Behavioural features of sessions, computed from the stored request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from crowdsift.functions.times import FIVE_MINUTES, HOUR
from crowdsift.operators.features import (
    FEATURES,
    NUMERIC_FEATURES,
    SESSION_WINDOW_KEY,
    SLIDING_HOPS,
    STRICT_SPEC,
    with_channel_z_scores,
    compute_consistency,
    compute_window_features,
)
from crowdsift.runtime import materialize
from crowdsift.sources.tables import read_table

HORIZONS = {30: "30s", FIVE_MINUTES: "5m", HOUR: "1h"}


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten behavioural features per session and five-minute window.

    These are the inputs to every scorer: request rate, distinct segments, response time, timing
    regularity, errors, buffer length, bitrate changes, fingerprint, network and referrer diversity.
    """
    requests = read_table(spark, data_dir, "cdn_log")
    return compute_window_features(requests).select(*SESSION_WINDOW_KEY, *FEATURES)


def session_features_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strict feature set, whose timing features use only segment requests.

    This stops manifest polling from masking lockstep request timing. A missing status counts as an
    error, a missing response time as 0, and an unreported buffer length stays null.
    """
    requests = read_table(spark, data_dir, "cdn_log")
    return compute_window_features(requests, STRICT_SPEC).select(
        *SESSION_WINDOW_KEY, *FEATURES
    )


def sliding_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over five-minute windows that slide every thirty seconds.

    The overlap lets a burst that crosses one window's boundary fall entirely within another.
    """
    requests = read_table(spark, data_dir, "cdn_log")
    return compute_window_features(requests, hops=SLIDING_HOPS).select(
        *SESSION_WINDOW_KEY, *FEATURES
    )


def multi_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over 30s, 5m and 1h windows, from shared partial aggregates."""
    features = compute_window_features(
        read_table(spark, data_dir, "cdn_log"), lengths=[*HORIZONS]
    )
    horizon_labels = map_from_arrays(lit([*HORIZONS]), lit([*HORIZONS.values()]))
    horizon = horizon_labels[col("window_seconds")].alias("horizon")
    return features.select(horizon, *SESSION_WINDOW_KEY, *FEATURES)


def consistency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the consistency of each session's country and reported throughput.

    ``geo_consistency`` is the share of the most frequent country. ``cmcd_mtp_consistency`` is 1
    minus the throughput's coefficient of variation. Rotating proxies lower both.
    """
    return compute_consistency(read_table(spark, data_dir, "cdn_log"))


def channel_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each session's features as z-scores against its own channel.

    An outlier on one channel may be normal on another, such as a low-latency channel.
    """
    z_scores = with_channel_z_scores(materialize(session_features(spark, data_dir)))
    return z_scores.select(
        *SESSION_WINDOW_KEY, *[f"z_{name}" for name in NUMERIC_FEATURES]
    )
