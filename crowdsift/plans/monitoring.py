"""Monitoring and alerts for detection quality, the request feed and the scoring service."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    regexp_extract,
    try_divide,
    unix_micros,
)

from crowdsift.functions.actions import is_enforced
from crowdsift.functions.stats import approx_quantiles, total
from crowdsift.functions.times import (
    DEFAULT_AS_OF,
    FIVE_MINUTES,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    TimeRange,
    ceil_time,
    floor_time,
    add_seconds,
)
from crowdsift.operators.access_log import parse_access_log
from crowdsift.operators.alerts import AlertRule, find_alerts, compute_rolling_counts
from crowdsift.operators.attribution import RISKY_SCORE_THRESHOLD
from crowdsift.operators.labels import session_labels
from crowdsift.operators.messages import (
    filter_accepted,
    count_messages_per_minute,
    feed_health,
    parse_requests,
)
from crowdsift.operators.ordered import exact_percentile
from crowdsift.operators.skew import lookup_join, with_global_rank
from crowdsift.sources.tables import read_access_log, read_table

DETECTION_ALERTS = (
    AlertRule("fp_warning", "fp_rate", 0.02, hold_minutes=5),
    AlertRule("fp_critical", "fp_rate", 0.05, hold_minutes=5),
    AlertRule("recall_drop", "recall", 0.85, hold_minutes=10, below=True),
)
FEED_ALERTS = (
    AlertRule("malformed_messages", "malformed_rate", 0.01, hold_minutes=1),
    AlertRule("missing_fields", "incomplete_rate", 0.02, hold_minutes=2),
    AlertRule("overload", "events_per_second", 15_000, hold_minutes=1),
)
SCORING_ENDPOINT = "POST /api/v1/score"


def detection_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: Sequence[AlertRule] = DETECTION_ALERTS,
) -> DataFrame:
    """Find sustained periods with a high false-positive rate or low recall.

    Rules can use two metrics, each computed every minute over the trailing hour. ``fp_rate`` is the
    fraction of high-risk decisions on sessions labelled legitimate. ``recall`` is the fraction of
    decisions on known bots that resulted in a challenge or block.
    """
    time_range = TimeRange(end=as_of)
    labels = session_labels(read_table(spark, data_dir, "manual_reviews"))
    window_bounds = {
        "first_minute": ceil_time("ts", MINUTE),
        "last_minute": add_seconds(floor_time("ts", MINUTE), HOUR),
    }
    decision_counts = (
        read_table(spark, data_dir, "decision_log", time_range)
        .withColumns(window_bounds)
        .groupBy("session_id", *window_bounds)
        .agg(
            count("*").alias("decisions"),
            count_if(col("score") > RISKY_SCORE_THRESHOLD).alias("risky"),
            count_if(is_enforced()).alias("enforced"),
        )
    )
    is_bot = col("is_bot")
    rolling_counts = compute_rolling_counts(
        lookup_join(decision_counts, labels, "session_id", "left"),
        risky=total("risky"),
        wronged=total("risky", ~is_bot),
        bots=total("decisions", is_bot),
        caught=total("enforced", is_bot),
    )
    series = rolling_counts.filter(time_range.covers("minute")).withColumns(
        {
            "fp_rate": try_divide("wronged", "risky"),
            "recall": try_divide("caught", "bots"),
        }
    )
    return find_alerts(series, rules)


def ingest_latency_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds_s: Sequence[int] = (10, 15),
    hold_minutes: int = 2,
) -> DataFrame:
    """Find periods when ingestion latency was too high for the ten-second detection target.

    The metric is the exact per-minute p95 of the delay between event time and arrival time.
    """
    latencies = filter_accepted(
        parse_requests(read_table(spark, data_dir, "cdn_messages"), [])
    ).select(
        floor_time("received_at", MINUTE).alias("minute"),
        (unix_micros("received_at") - unix_micros("ts")).alias("micros"),
    )
    p95 = exact_percentile(
        latencies, "minute", "micros", 95, bucket_width=MICROS_PER_SECOND // 4
    )
    rules = [
        AlertRule(str(threshold), "p95_s", threshold, hold_minutes)
        for threshold in thresholds_s
    ]
    return find_alerts(
        p95.withColumn("p95_s", col("percentile") / MICROS_PER_SECOND), rules
    ).select(
        col("alert").cast("int").alias("threshold_s"),
        "started_at",
        "fired_at",
        "ended_at",
        col("worst_value").alias("worst_p95_s"),
    )


def feed_health_alerts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[AlertRule] = FEED_ALERTS
) -> DataFrame:
    """Find periods when the request feed was overloaded or had too many invalid messages.

    Rejected messages are never scored, so sustained rejections leave a detection gap. Rules can use
    per-minute ``messages``, ``events_per_second``, ``malformed_rate`` and ``incomplete_rate``.
    """
    parsed = parse_requests(read_table(spark, data_dir, "cdn_messages"), [])
    return find_alerts(feed_health(count_messages_per_minute(parsed)), rules)


def api_error_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    text_files: str | None = None,
    max_rate: float = 0.1,
    hold_minutes: int = 3,
) -> DataFrame:
    """Find periods when the rolling five-minute API error rate stayed above ``max_rate``."""
    series = compute_rolling_counts(
        parse_access_log(read_access_log(spark, data_dir, text_files))
        .withColumn("first_minute", ceil_time("ts", MINUTE))
        .withColumn("last_minute", add_seconds("first_minute", FIVE_MINUTES - MINUTE)),
        calls=count("*"),
        errors=count_if(col("status") >= 400),
    ).withColumn("rate", col("errors") / col("calls"))
    alerts = find_alerts(
        series, [AlertRule("api_errors", "rate", max_rate, hold_minutes)]
    )
    return alerts.drop("alert").withColumnRenamed("worst_value", "worst_rate")


def api_latency_percentiles(
    spark: SparkSession, data_dir: str, *, text_files: str | None = None
) -> DataFrame:
    """Report call counts, error counts and approximate latency percentiles per endpoint."""
    calls = parse_access_log(read_access_log(spark, data_dir, text_files))
    return calls.groupBy("endpoint").agg(
        count("*").alias("calls"),
        count_if(col("status").between(400, 499)).alias("client_errors"),
        count_if(col("status").between(500, 599)).alias("server_errors"),
        *approx_quantiles("seconds", suffix="_s"),
    )


def api_heavy_callers(
    spark: SparkSession,
    data_dir: str,
    *,
    text_files: str | None = None,
    k: int = 10,
    max_calls: int = 1000,
) -> DataFrame:
    """Return the top ``k`` callers of the scoring service, plus any that exceed ``max_calls``.

    Every log line containing the scoring endpoint is counted, including malformed lines.
    """
    callers = (
        read_access_log(spark, data_dir, text_files)
        .filter(col("line").contains(SCORING_ENDPOINT))
        .groupBy(regexp_extract("line", "[^ \t]+", 0).alias("caller"))
        .agg(count("*").alias("calls"))
        .withColumn("over_limit", col("calls") > max_calls)
    )
    sort_order = [desc("calls"), "caller"]
    top_within_limit = callers.filter("NOT over_limit").orderBy(*sort_order).limit(k)
    ranked = with_global_rank(
        callers.filter("over_limit").unionByName(top_within_limit), sort_order
    )
    heavy_callers = ranked.filter(col("over_limit") | (col("position") <= k))
    return heavy_callers.select("caller", "position", "calls", "over_limit")
