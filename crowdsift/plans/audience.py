"""Per-channel audience metrics: raw and bot-adjusted viewer counts, and traffic sources."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from crowdsift.functions.actions import (
    ACTIONS,
    ASSUMED_PASS_RATE,
    STANDARD_THRESHOLDS,
    action_counts,
    action_severity,
    adjusted_viewers,
)
from crowdsift.functions.stats import (
    entropy,
    mean_score,
    rounded_mean_score,
    rounded_score,
)
from crowdsift.functions.text import is_non_empty, null_if_empty
from crowdsift.functions.times import (
    DEFAULT_AS_OF,
    FIVE_MINUTES,
    MINUTE,
    TimeRange,
    ceil_time,
    floor_time,
    add_seconds,
    get_report_range,
    window_start,
)
from crowdsift.operators.attribution import (
    aggregate_pairs_by_channel_and_source,
    find_risky_sessions,
)
from crowdsift.operators.enforcement import DECISION_TTL_SECONDS
from crowdsift.operators.features import (
    SESSION_KEY,
    SESSION_WINDOW_KEY,
    filter_identified_requests,
    compute_window_features,
)
from crowdsift.operators.ordered import asof_join
from crowdsift.operators.scoring import apply_scorer
from crowdsift.operators.skew import lookup_join, filter_by_keys, top_k_per_key
from crowdsift.sources.tables import read_table

TOP_NETWORKS = 10
TOP_COUNTRIES = 20
_CHANNEL_WINDOW_KEYS = ["channel_id", "window_start"]


def _read_recent_decisions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    hours: int,
    channel: str | None = None,
) -> DataFrame:
    decisions = read_table(
        spark, data_dir, "decision_log", get_report_range(as_of, hours)
    )
    return (
        decisions if channel is None else decisions.filter(col("channel_id") == channel)
    )


def _aggregate_audience(decisions: DataFrame, viewers: Column) -> DataFrame:
    totals = decisions.groupBy("channel_id").agg(
        viewers.alias("raw_viewers"),
        *action_counts(),
        rounded_mean_score().alias("avg_risk_score"),
    )
    adjusted = adjusted_viewers().alias("adjusted_viewers")
    return totals.select(
        "channel_id", "raw_viewers", adjusted, *ACTIONS.values(), "avg_risk_score"
    )


def _top_sources(
    decisions: DataFrame, requests: DataFrame, k: int, *source_cols: str
) -> DataFrame:
    """Return each channel's ``k`` most active values per source column, with report metrics."""
    totals = aggregate_pairs_by_channel_and_source(decisions, requests, *source_cols)
    partition_keys = [
        "channel_id",
        *[isnull(source_col) for source_col in source_cols[1:]],
    ]
    pairs = col("pairs")
    return top_k_per_key(
        totals, partition_keys, [desc("pairs"), *source_cols], k
    ).withColumns(
        {
            "sessions": pairs,
            "viewer_count": pairs,
            "avg_score": rounded_score(col("thousandths"), pairs),
        }
    )


def _collect_top_k(k: int, source_col: str, *metric_cols: str) -> Column:
    """Aggregate the top ``k`` values of ``source_col`` and their metrics into a ranked array."""
    entry = struct("position", struct(source_col, *metric_cols).alias("entry"))
    top_k_entry = when(isnotnull(source_col) & (col("position") <= k), entry)
    return sort_array(collect_list(top_k_entry))["entry"]


def audience_count(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Go from the request log to each channel's real audience.

    Every session counts once, with the action of its latest five-minute window that ended in the
    last ``hours``. Only the days of those hours are read, and only the latest windows are scored.
    """
    report_range = get_report_range(as_of, hours)
    scan_range = TimeRange(
        report_range.start - timedelta(seconds=FIVE_MINUTES), report_range.end
    )
    window_end = add_seconds(floor_time("ts", FIVE_MINUTES), FIVE_MINUTES)
    requests = (
        filter_identified_requests(read_table(spark, data_dir, "cdn_log", scan_range))
        .filter(report_range.covers(window_end))
        .withColumn("session_window", struct(window_end.alias("end"), *SESSION_KEY))
    )
    latest_windows = requests.groupBy(*SESSION_KEY).agg(
        struct(F.max(window_end).alias("end"), *SESSION_KEY).alias("session_window")
    )
    features = compute_window_features(
        filter_by_keys(requests, latest_windows, "session_window")
    )
    return _aggregate_audience(apply_scorer(features), count("*"))


def channel_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
    channel: str | None = None,
) -> DataFrame:
    """Report each channel's raw and adjusted viewers, action counts, top ASNs and top countries.

    The action counts and ``adjusted_viewers`` count stored decisions rather than sessions, so they
    can exceed ``raw_viewers``. See ``channel_top_asns`` and ``channel_geo_distribution`` for how
    the rankings are computed.
    """
    decisions = _read_recent_decisions(spark, data_dir, as_of, hours, channel)
    requests = read_table(spark, data_dir, "cdn_log")
    ranked = _top_sources(
        decisions, requests, max(TOP_NETWORKS, TOP_COUNTRIES), "asn", "country"
    )
    top_lists = ranked.groupBy("channel_id").agg(
        _collect_top_k(TOP_NETWORKS, "asn", "sessions", "avg_score").alias("top_asns"),
        _collect_top_k(TOP_COUNTRIES, "country", "viewer_count").alias(
            "geo_distribution"
        ),
    )
    report = _aggregate_audience(decisions, count_distinct("session_id")).join(
        top_lists, "channel_id", "left"
    )
    return report.withColumns(
        {name: coalesce(name, array()) for name in top_lists.columns[1:]}
    )


def channel_top_asns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
    k: int = TOP_NETWORKS,
) -> DataFrame:
    """Return the top ``k`` ASNs for each channel's recent audience, with their mean risk score.

    ``sessions`` is activity-weighted: it counts pairs of a recent decision and any request from the
    same session. ``distinct_sessions`` counts each session once.
    """
    decisions = _read_recent_decisions(spark, data_dir, as_of, hours)
    ranked = _top_sources(decisions, read_table(spark, data_dir, "cdn_log"), k, "asn")
    return ranked.select(
        "channel_id", "position", "asn", "sessions", "distinct_sessions", "avg_score"
    )


def channel_geo_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
    k: int = TOP_COUNTRIES,
) -> DataFrame:
    """Return the top ``k`` countries for each channel's recent audience.

    ``viewer_count`` is activity-weighted: it counts pairs of a recent decision and any request from
    the same session. ``distinct_sessions`` counts each session once.
    """
    decisions = _read_recent_decisions(spark, data_dir, as_of, hours)
    ranked = _top_sources(
        decisions, read_table(spark, data_dir, "cdn_log"), k, "country"
    )
    return ranked.select(
        "channel_id", "position", "country", "viewer_count", "distinct_sessions"
    )


def channel_metrics_by_band(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Report each channel's recent audience by score band, ignoring the stored action."""
    band_counts = (
        _read_recent_decisions(spark, data_dir, as_of, hours)
        .groupBy("channel_id")
        .agg(
            count_distinct("session_id").alias("unique_viewers"),
            *action_counts(STANDARD_THRESHOLDS.action("score")),
            mean_score().alias("avg_risk_score"),
        )
    )
    adjusted = floor(col("counted") + col("challenged") * ASSUMED_PASS_RATE)
    return band_counts.withColumn("adjusted_viewers", adjusted).select(
        "channel_id",
        "unique_viewers",
        "adjusted_viewers",
        *ACTIONS.values(),
        "avg_risk_score",
    )


def _count_concurrent_viewers(
    active_sessions: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Count sessions per channel and window, raw and adjusted by decisions active at window end."""
    latest_decision = F.max(struct("ts", action_severity(), "action")).alias("decision")
    next_window_end = ceil_time("ts", FIVE_MINUTES).alias("ts")
    window_decisions = decisions.groupBy(*SESSION_KEY, next_window_end).agg(
        latest_decision
    )
    window_end = add_seconds("window_start", FIVE_MINUTES)
    decision = col("match.decision")
    is_within_ttl = add_seconds(decision["ts"], DECISION_TTL_SECONDS) > window_end
    action = when(is_within_ttl, decision["action"]).otherwise("count")
    return (
        asof_join(
            active_sessions,
            window_decisions,
            SESSION_KEY,
            window_end,
            bucket_seconds=None,
        )
        .groupBy(*_CHANNEL_WINDOW_KEYS)
        .agg(count("*").alias("ccv_raw"), *action_counts(action))
        .select(
            *_CHANNEL_WINDOW_KEYS, "ccv_raw", adjusted_viewers().alias("ccv_adjusted")
        )
    )


def channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's concurrent viewers and source diversity per five-minute window.

    Viewbotting shows up as a gap between ``ccv_raw`` and ``ccv_adjusted``, a drop in
    ``geo_entropy``, and a rise in ``asn_concentration`` (the top ASN's share of sessions).
    """
    requests = filter_identified_requests(
        read_table(spark, data_dir, "cdn_log")
    ).select("*", window_start())
    sources = expr(
        "stack(2, nullif(country, ''), NULL, NULL, nullif(asn, 0)) AS (country, asn)"
    )
    sessions = col("sessions")
    source_stats = (
        requests.select(*SESSION_WINDOW_KEY, sources)
        .groupBy(*_CHANNEL_WINDOW_KEYS, "country", "asn")
        .agg(count_distinct("session_id").alias("sessions"))
        .groupBy(*_CHANNEL_WINDOW_KEYS)
        .agg(
            entropy(when(col("country").isNotNull(), sessions)).alias("geo_entropy"),
            F.max(when(col("asn").isNotNull(), sessions).otherwise(0)).alias(
                "on_top_network"
            ),
        )
    )
    active_sessions = requests.select(*SESSION_WINDOW_KEY).distinct()
    return (
        _count_concurrent_viewers(
            active_sessions, read_table(spark, data_dir, "decision_log")
        )
        .join(source_stats, _CHANNEL_WINDOW_KEYS)
        .withColumn("asn_concentration", col("on_top_network") / col("ccv_raw"))
        .drop("on_top_network")
    )


def chat_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chat activity with viewers per five-minute window. Low engagement suggests bots."""
    audience = (
        filter_identified_requests(read_table(spark, data_dir, "cdn_log"))
        .groupBy("channel_id", window_start())
        .agg(count_distinct("session_id").alias("viewers"))
    )
    chat = (
        read_table(spark, data_dir, "chat_events")
        .filter(is_non_empty("channel_id") & (col("event_type") == "message"))
        .groupBy("channel_id", window_start())
        .agg(
            count("*").alias("messages"),
            (count("*") / (FIVE_MINUTES / MINUTE)).alias("chat_msg_rate"),
            count_distinct(null_if_empty("user_id")).alias("unique_chatters"),
        )
    )
    joined = audience.join(chat, _CHANNEL_WINDOW_KEYS, "full").fillna(0)
    return joined.withColumn(
        "chatters_per_viewer", try_divide("unique_chatters", "viewers")
    )


def viewer_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_arrivals: int = 3,
    factor: int = 5,
    baseline_minutes: int = 30,
) -> DataFrame:
    """Detect spikes in new sessions per channel and count the risky sessions in each.

    A minute is a spike if it has at least ``min_arrivals`` new sessions and more than ``factor``
    times the per-minute average over the preceding ``baseline_minutes``.
    """
    risky_sessions = find_risky_sessions(read_table(spark, data_dir, "decision_log"))
    arrivals = (
        filter_identified_requests(read_table(spark, data_dir, "cdn_log"))
        .groupBy(*SESSION_KEY)
        .agg(floor_time(F.min("ts"), MINUTE).alias("minute_start"))
    )
    arrivals_per_minute = (
        lookup_join(
            arrivals,
            risky_sessions.withColumn("risky", lit(True)),
            "session_id",
            "left",
        )
        .groupBy("channel_id", "minute_start")
        .agg(count("*").alias("arrivals"), count("risky").alias("risky_arrivals"))
    )
    window_spec = Window.partitionBy("channel_id").orderBy(unix_seconds("minute_start"))
    prior_count = F.sum("arrivals").over(
        window_spec.rangeBetween(-baseline_minutes * MINUTE, -1)
    )
    arrival_count = col("arrivals")
    return (
        arrivals_per_minute.withColumn("prior_arrivals", coalesce(prior_count, lit(0)))
        .filter(arrival_count >= min_arrivals)
        .filter(arrival_count * baseline_minutes > col("prior_arrivals") * factor)
        .select(
            "channel_id", "minute_start", "arrivals", "prior_arrivals", "risky_arrivals"
        )
    )
