"""Security audits and bot farm investigation reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from crowdsift.functions.stats import thousandths, total
from crowdsift.functions.text import is_non_empty, null_if_empty
from crowdsift.functions.times import DEFAULT_AS_OF, TimeRange
from crowdsift.operators.attribution import (
    find_farms,
    aggregate_pairs_by_source,
    find_risky_sessions,
)
from crowdsift.operators.ordered import with_row_number_by_time
from crowdsift.operators.scoring import with_reason_text
from crowdsift.operators.skew import lookup_join, global_top_k, top_k_per_key
from crowdsift.runtime import materialize
from crowdsift.sources.tables import read_table

MIN_FARM_SIZE = 3


def session_timeline(
    spark: SparkSession, data_dir: str, *, session: str | None = None
) -> DataFrame:
    """Number each session's requests by event time, regardless of arrival order."""
    session_filter = (
        is_non_empty("session_id") if session is None else col("session_id") == session
    )
    requests = read_table(spark, data_dir, "cdn_log").filter(session_filter)
    return with_row_number_by_time(requests, ["session_id"], ["request_id"])


def suspicious_ips(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 1,
    max_per_session: float = 100,
) -> DataFrame:
    """Find IPs averaging over ``max_per_session`` requests per session in the last ``hours``."""
    return (
        read_table(spark, data_dir, "cdn_log", TimeRange.last(as_of, hours=hours))
        .fillna("", ["client_ip", "session_id"])
        .groupBy("client_ip")
        .agg(
            count("*").alias("request_count"),
            count_distinct("session_id").alias("unique_sessions"),
        )
        .withColumn(
            "requests_per_session", col("request_count") / col("unique_sessions")
        )
        .filter(col("requests_per_session") > max_per_session)
    )


def suspicious_asns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_pairs: int = 1000,
    min_risk: float = 0.5,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most active ASNs with a high average risk score over the last month.

    ``session_count`` measures activity: it counts (decision, request) pairs joined on session.
    An ASN must have more than ``min_pairs`` pairs, with an average score above ``min_risk``.
    """
    decisions = read_table(
        spark, data_dir, "decision_log", TimeRange.last(as_of, months=1)
    )
    asn_stats = aggregate_pairs_by_source(
        decisions, read_table(spark, data_dir, "cdn_log"), "asn"
    )
    pair_count = col("pairs")
    score_sum = col("thousandths")
    is_high_risk = score_sum > pair_count.cast("decimal(19,0)") * round(min_risk * 1000)
    suspicious = asn_stats.filter((pair_count > min_pairs) & is_high_risk).select(
        "asn",
        pair_count.alias("session_count"),
        "distinct_sessions",
        (score_sum.cast("double") / pair_count / 1000).alias("avg_risk_score"),
    )
    return global_top_k(suspicious, [desc("session_count"), "asn"], k)


def attack_patterns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    min_risk: float = 0.7,
    k: int = 10,
) -> DataFrame:
    """Rank the most frequent reason lists among the last month's decisions above ``min_risk``."""
    decisions = read_table(
        spark, data_dir, "decision_log", TimeRange.last(as_of, months=1)
    )
    patterns = (
        with_reason_text(decisions.filter(col("score") > min_risk))
        .groupBy("reasons")
        .agg(
            count("*").alias("occurrence_count"),
            count_distinct("session_id").alias("unique_sessions"),
        )
    )
    return global_top_k(patterns, [desc("occurrence_count"), "reasons"], k)


def bot_farms(
    spark: SparkSession, data_dir: str, *, min_size: int = MIN_FARM_SIZE
) -> DataFrame:
    """Find bot farms: connected components of risky sessions that share IPs or signatures.

    Only risky sessions form edges, which excludes real viewers behind a shared carrier gateway.
    """
    risky_sessions = find_risky_sessions(read_table(spark, data_dir, "decision_log"))
    return find_farms(read_table(spark, data_dir, "cdn_log"), risky_sessions, min_size)


def _aggregate_farm_traffic(requests: DataFrame, farms: DataFrame) -> DataFrame:
    distinct_cols = {
        "addresses": "client_ip",
        "fingerprints": "ja4",
        "channels": "channel_id",
    }
    clients = requests.groupBy("session_id", *distinct_cols.values()).agg(
        count("*").alias("requests"),
        F.sum("resp_bytes").alias("resp_bytes"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    clients = materialize(lookup_join(clients, farms, "session_id"))
    traffic = clients.groupBy("farm_id", "farm_size").agg(
        F.sum("requests").alias("requests"),
        total("resp_bytes").alias("resp_bytes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[
            count_distinct(null_if_empty(source)).alias(name)
            for name, source in distinct_cols.items()
        ],
    )
    channels = (
        clients.filter(is_non_empty("channel_id"))
        .groupBy("farm_id", col("channel_id").alias("top_channel"))
        .agg(F.sum("requests").alias("requests"))
    )
    top_channels = top_k_per_key(
        channels, ["farm_id"], [desc("requests"), "top_channel"]
    )
    return traffic.join(
        top_channels.select("farm_id", "top_channel"), "farm_id", "left"
    )


def bot_farm_profiles(
    spark: SparkSession, data_dir: str, *, min_size: int = MIN_FARM_SIZE
) -> DataFrame:
    """Summarise each farm's size, infrastructure, top channel, active period and challenges."""
    farms = materialize(bot_farms(spark, data_dir, min_size=min_size))

    def aggregate_by_farm(table_name: str, **aggs: Column) -> DataFrame:
        by_session = read_table(spark, data_dir, table_name).groupBy("session_id")
        session_totals = by_session.agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )
        by_farm = session_totals.join(farms, "session_id").groupBy("farm_id")
        return by_farm.agg(*[F.sum(name).alias(name) for name in aggs])

    score_totals = aggregate_by_farm(
        "decision_log", thousandths=F.sum(thousandths()), decisions=count("*")
    )
    challenge_counts = aggregate_by_farm(
        "edge_challenges",
        challenges=count("*"),
        challenges_passed=count_if(col("outcome") == "pass"),
    )
    avg_scores = score_totals.selectExpr(
        "farm_id", "thousandths / decisions / 1000 AS avg_score"
    )
    return (
        _aggregate_farm_traffic(read_table(spark, data_dir, "cdn_log"), farms)
        .join(avg_scores, "farm_id")
        .join(challenge_counts, "farm_id", "left")
        .fillna(0, ["challenges", "challenges_passed"])
    )
