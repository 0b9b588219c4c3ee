"""Dashboard panels, session lookups and periodic reports on the decision table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    month,
    try_divide,
    year,
)

from crowdsift.functions.actions import action_counts
from crowdsift.functions.stats import (
    approx_quantiles,
    mean_score,
    p95_score,
    rounded_mean_score,
    rounded_p95_score,
)
from crowdsift.functions.times import (
    DAY,
    DEFAULT_AS_OF,
    HOUR,
    MINUTE,
    TimeRange,
    floor_time,
    get_report_range,
    get_window_range,
    utc_day,
    window_start,
)
from crowdsift.operators.enforcement import (
    DECISION_PRECEDENCE,
    to_decision_state,
    is_unexpired,
)
from crowdsift.operators.scoring import with_reason_text
from crowdsift.operators.skew import filter_by_keys, global_top_k, top_k_per_key
from crowdsift.sources.tables import read_table
from crowdsift.streaming.job import StreamOptions
from crowdsift.streaming.rollups import ViewerRollup


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("total_decisions"),
        count_distinct("session_id").alias("unique_sessions"),
        count_distinct("channel_id").alias("active_channels"),
    ]


def analytics_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Summarise the whole platform in one row: decisions, sessions, channels, actions and risk."""
    return read_table(
        spark, data_dir, "decision_log", get_report_range(as_of, hours)
    ).agg(
        *_volume_aggregates(),
        *action_counts(),
        rounded_mean_score().alias("avg_score"),
        rounded_p95_score().alias("p95_score"),
    )


def requests_per_5m(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    rollup: str | None = None,
) -> DataFrame:
    """Count all requests per five-minute window, for the traffic chart.

    If ``start`` or ``end`` is set, only windows that start in ``[start, end)`` are read.
    ``rollup`` is an output directory of ``stream_viewer_5m``, to read instead of the raw log.
    """
    time_range = get_window_range(start, end)
    if rollup:
        sessions = ViewerRollup(spark, StreamOptions(output=rollup)).result(time_range)
        return sessions.groupBy("window_start").agg(F.sum("reqs").alias("reqs"))
    requests = read_table(spark, data_dir, "cdn_log", time_range)
    return requests.groupBy(window_start()).agg(count("*").alias("reqs"))


def detection_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Count decisions per action and hour, for the overview chart."""
    decisions = read_table(
        spark, data_dir, "decision_log", get_report_range(as_of, hours)
    )
    return decisions.groupBy(floor_time("ts", HOUR).alias("hour_start")).agg(
        *action_counts()
    )


def throughput_per_minute(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 1,
) -> DataFrame:
    """Compute the decision rate and p95 risk score per minute, for the performance chart."""
    decisions = read_table(
        spark, data_dir, "decision_log", get_report_range(as_of, hours)
    )
    return decisions.groupBy(floor_time("ts", MINUTE).alias("minute_start")).agg(
        (count("*") / MINUTE).alias("events_per_second"),
        p95_score().alias("p95_risk_score"),
    )


def recent_decisions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF, k: int = 50
) -> DataFrame:
    """Return the latest ``k`` decisions, scanning older data only if the last day has too few."""
    decisions = read_table(
        spark, data_dir, "decision_log", TimeRange.last(as_of, days=1)
    )
    if decisions.limit(k).count() < k:
        decisions = read_table(spark, data_dir, "decision_log", TimeRange(end=as_of))
    output_columns = ["channel_id", "session_id", "score", "action"]
    return global_top_k(
        decisions.select("ts", *output_columns), [desc("ts"), *output_columns], k
    )


def top_risk_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 1,
    k: int = 100,
) -> DataFrame:
    """List the riskiest recent decisions for moderators. A session may appear more than once."""
    decisions = read_table(
        spark, data_dir, "decision_log", get_report_range(as_of, hours)
    )
    formatted_decisions = with_reason_text(decisions).select(
        "session_id", "channel_id", "score", "reasons", "action", "ts"
    )
    sort_order = [
        desc("score"),
        desc("ts"),
        "session_id",
        "channel_id",
        "action",
        "reasons",
    ]
    return global_top_k(formatted_decisions, sort_order, k)


def session_details(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    session: str | None = None,
    k: int = 50,
) -> DataFrame:
    """Return each active session's latest ``k`` decisions, with its current score and action.

    A session is active for an hour after its last decision. Inactive sessions are excluded.
    """

    def read_decisions(time_range: TimeRange) -> DataFrame:
        decisions = to_decision_state(
            read_table(spark, data_dir, "decision_log", time_range)
        )
        return (
            decisions
            if session is None
            else decisions.filter(col("session_id") == session)
        )

    recent = read_decisions(TimeRange.last(as_of, hours=1))
    session_history = filter_by_keys(
        read_decisions(TimeRange(end=as_of)), recent, "session_id"
    )
    newest_first = [desc(name) for name in DECISION_PRECEDENCE]
    window = Window.partitionBy("session_id").orderBy(*newest_first)
    current_columns = {
        f"current_{name}": first(name).over(window) for name in ("score", "action")
    }
    output_columns = [
        "session_id",
        "position",
        "ts",
        "score",
        "reasons",
        "action",
        "model_version",
    ]
    return (
        top_k_per_key(session_history, ["session_id"], newest_first, k)
        .withColumns(
            {**current_columns, "live": first(is_unexpired(as_of)).over(window)}
        )
        .filter("live")
        .select(*output_columns, *current_columns)
    )


def weekly_review(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
) -> DataFrame:
    """Summarise the week in one row: volume, risk, block and challenge rates, and throughput."""

    def action_rate(action: str) -> Column:
        rate = try_divide(count_if(col("action") == action), count("*"))
        return rate.alias(f"{action}_rate")

    return read_table(
        spark, data_dir, "decision_log", TimeRange.last(as_of, days=days)
    ).agg(
        count("*").alias("total_decisions"),
        mean_score().alias("avg_risk_score"),
        action_rate("block"),
        action_rate("challenge"),
        (count("*") / (days * DAY)).alias("avg_events_per_second"),
        p95_score().alias("p95_risk_score"),
    )


def monthly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 3,
) -> DataFrame:
    """Count decisions, sessions and channels per calendar month, for capacity planning."""
    decisions = read_table(
        spark, data_dir, "decision_log", TimeRange.last(as_of, months=months)
    )
    day = utc_day("ts")
    return decisions.groupBy((year(day) * 100 + month(day)).alias("year_month")).agg(
        *_volume_aggregates()
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per channel and day, over the full decision history."""
    decisions = read_table(spark, data_dir, "decision_log")
    return decisions.groupBy("channel_id", utc_day("ts").alias("dt")).agg(
        count("*").alias("decisions"), *approx_quantiles("score")
    )
