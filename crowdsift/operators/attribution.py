"""Attribution of decisions to their sessions' traffic sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from crowdsift.functions.actions import STANDARD_THRESHOLDS
from crowdsift.functions.stats import thousandths
from crowdsift.functions.text import empty_if_null, is_non_empty
from crowdsift.operators.components import find_components_by_shared_value
from crowdsift.operators.skew import lookup_join, filter_by_keys

RISKY_SCORE_THRESHOLD = STANDARD_THRESHOLDS.challenge
_CHANNEL_SALT_BUCKETS = 256


def _source_or_default(name: str) -> Column:
    """Return the ``asn`` or ``country`` column, filling nulls with 0 or an empty string."""
    filled_columns = {
        "asn": coalesce("asn", lit(0)),
        "country": empty_if_null("country"),
    }
    return filled_columns[name].alias(name)


def _aggregate_decisions(decisions: DataFrame, *keys: str) -> DataFrame:
    return decisions.groupBy("session_id", *keys).agg(
        count("*").alias("decisions"), F.sum(thousandths()).alias("thousandths")
    )


def _aggregate_requests(
    requests: DataFrame, decisions: DataFrame, *sources: str
) -> DataFrame:
    """Count requests per session and source, for sessions that have a decision.

    Each source column is a separate grouping set, in which the other source columns are null.
    """

    def build_grouping_key(source: str) -> Column:
        return struct(
            *[
                when(lit(name == source), _source_or_default(name)).alias(name)
                for name in sources
            ]
        )

    matched_requests = filter_by_keys(requests, decisions, "session_id")
    by_source = matched_requests.select(
        "session_id", inline(array(*map(build_grouping_key, sources)))
    )
    return by_source.groupBy("session_id", *sources).agg(count("*").alias("requests"))


def _aggregate_pairs(session_totals: DataFrame, *keys: str) -> DataFrame:
    request_count = col("requests")
    return session_totals.groupBy(*keys).agg(
        F.sum(col("decisions") * request_count).alias("pairs"),
        count("*").alias("distinct_sessions"),
        F.sum(col("thousandths").cast("decimal(18,0)") * request_count).alias(
            "thousandths"
        ),
    )


def aggregate_pairs_by_source(
    decisions: DataFrame, requests: DataFrame, source: str
) -> DataFrame:
    """Aggregate all same-session (decision, request) pairs by ``asn`` or ``country``.

    Per-session counts are multiplied, so the pairs are never materialized. The result has the
    number of ``pairs``, their ``distinct_sessions`` and the sum of their scores in ``thousandths``.
    """
    session_totals = lookup_join(
        _aggregate_requests(requests, decisions, source),
        _aggregate_decisions(decisions),
        "session_id",
    )
    return _aggregate_pairs(session_totals, source)


def aggregate_pairs_by_channel_and_source(
    decisions: DataFrame, requests: DataFrame, *sources: str
) -> DataFrame:
    """Compute the ``aggregate_pairs_by_source`` totals for each decision channel.

    Each output row has exactly one of the ``sources`` set. A session with many channels and networks
    fans out to every combination of the two, so the join is salted by channel to mitigate skew.
    A single-channel session gets one salt value and is not replicated.
    """
    salt = pmod(xxhash64("channel_id"), lit(_CHANNEL_SALT_BUCKETS))
    channel_decisions = _aggregate_decisions(decisions, "channel_id").withColumn(
        "salt", salt
    )
    session_salts = decisions.select("session_id", salt.alias("salt")).distinct()
    salted_requests = _aggregate_requests(requests, decisions, *sources).join(
        session_salts, "session_id"
    )
    return _aggregate_pairs(
        salted_requests.join(channel_decisions, ["session_id", "salt"]),
        "channel_id",
        *sources,
    )


def find_risky_sessions(
    decisions: DataFrame, min_score: float = RISKY_SCORE_THRESHOLD
) -> DataFrame:
    """Return the distinct IDs of sessions with any decision scoring at least ``min_score``."""
    risky_decisions = decisions.filter(
        is_non_empty("session_id") & (col("score") >= min_score)
    )
    return risky_decisions.select("session_id").distinct()


def find_farms(
    requests: DataFrame, risky_sessions: DataFrame, min_size: int
) -> DataFrame:
    """Cluster risky sessions into bot farms of at least ``min_size`` sessions.

    Sessions are linked by a shared IP address or a shared signature (channel, ASN and JA4
    fingerprint). Returns ``session_id``, ``farm_id`` (the farm's minimum session ID) and
    ``farm_size``.
    """
    ip_address = when(is_non_empty("client_ip"), array("client_ip"))
    signature = when(
        is_non_empty("channel_id") & is_non_empty("ja4") & (col("asn") != 0),
        array("channel_id", col("asn").cast("string"), "ja4"),
    )
    clients = requests.select(
        "session_id", "client_ip", "channel_id", "asn", "ja4"
    ).distinct()
    link_keys = (
        lookup_join(clients, risky_sessions, "session_id")
        .select("session_id", explode(array(ip_address, signature)).alias("trait"))
        .filter(col("trait").isNotNull())
    )
    members = find_components_by_shared_value(link_keys, "session_id", "trait")
    members = members.withColumnRenamed("component", "farm_id")
    farm_sizes = members.groupBy("farm_id").agg(count("*").alias("farm_size"))
    farms = lookup_join(
        members, farm_sizes.filter(col("farm_size") >= min_size), "farm_id"
    )
    return farms.select("session_id", "farm_id", "farm_size")
