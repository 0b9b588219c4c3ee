"""CDN log enrichment: CMCD telemetry, ASN details, session keys and fingerprint rarity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    map_entries,
    size,
    sort_array,
    transform,
    when,
)

from crowdsift.functions.cmcd import cmcd_from_query
from crowdsift.functions.network import device_fingerprint
from crowdsift.functions.text import is_non_empty, null_if_empty
from crowdsift.functions.times import DEFAULT_AS_OF, TimeRange
from crowdsift.operators.ip_ranges import with_asn_info
from crowdsift.runtime import materialize, output_folder
from crowdsift.sources.store import Table
from crowdsift.sources.tables import event_table, read_table

_TELEMETRY_SOURCES = ("logged", "recovered", "missing")


def with_recovered_telemetry(requests: DataFrame) -> DataFrame:
    """Fill an empty ``cmcd`` from the URL; ``cmcd_source`` is logged, recovered or missing."""
    is_logged = coalesce(size("cmcd") > 0, lit(False))
    decoded = requests.withColumn("_found", when(~is_logged, cmcd_from_query("query")))
    is_recovered = size("_found") > 0
    source = (
        when(is_logged, "logged").when(is_recovered, "recovered").otherwise("missing")
    )
    backfilled_cmcd = when(is_recovered, col("_found")).otherwise(col("cmcd"))
    return decoded.withColumns({"cmcd_source": source, "cmcd": backfilled_cmcd}).drop(
        "_found"
    )


def with_session_key(requests: DataFrame) -> DataFrame:
    """Add ``session_key`` and ``key_source``, preferring CMCD, then cookie, then fingerprint."""
    cmcd_sid = null_if_empty(col("cmcd")["sid"])
    cookie_id = null_if_empty("cookie_id")
    source = when(cmcd_sid.isNotNull(), "cmcd").when(cookie_id.isNotNull(), "cookie")
    return requests.withColumns(
        {
            "key_source": source.otherwise("fingerprint"),
            "session_key": coalesce(cmcd_sid, cookie_id, device_fingerprint()),
        }
    )


def cmcd_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill player telemetry from request URLs where the edge did not decode it.

    Writes the full backfilled log and ``cmcd_coverage``, which counts the rows per channel with
    logged, recovered or missing telemetry. Returns the rows with recovered telemetry.
    """
    root = output_folder(spark, output)
    log_table = event_table(spark, root, "cdn_log", "cmcd_source string")
    log_table.replace(with_recovered_telemetry(read_table(spark, data_dir, "cdn_log")))
    backfilled = log_table.read()
    source = col("cmcd_source")
    coverage = backfilled.groupBy("channel_id").agg(
        *[count_if(source == name).alias(name) for name in _TELEMETRY_SOURCES]
    )
    Table(spark, root, "cmcd_coverage", coverage.schema.toDDL(), time=None).replace(
        coverage
    )

    sorted_entries = sort_array(map_entries("cmcd"))
    pairs = transform(
        sorted_entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
    return backfilled.filter(source == "recovered").select(
        "ts",
        "request_id",
        "channel_id",
        "session_id",
        size("cmcd").alias("pairs"),
        array_join(pairs, ";").alias("cmcd_text"),
    )


def enrich_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the ASN, operator, country and hosting flag of its client IP.

    If IP ranges overlap, the narrowest is used, as it is the most specific assignment.
    """
    requests = read_table(spark, data_dir, "cdn_log").select(
        "ts", "request_id", "client_ip"
    )
    return with_asn_info(requests, read_table(spark, data_dir, "ip_asn"))


def resolve_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all requests by a session key, including those logged without a session id.

    ``rescued_requests`` counts requests with no session id, which detection would otherwise skip.
    """
    keyed_requests = with_session_key(read_table(spark, data_dir, "cdn_log"))
    return keyed_requests.groupBy("key_source", "session_key").agg(
        count("*").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_distinct(null_if_empty("session_id")).alias("logged_sessions"),
        count_if(~is_non_empty("session_id")).alias("rescued_requests"),
    )


def ja4_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = 24,
) -> DataFrame:
    """Count recent requests per JA4 fingerprint, with its rarity relative to the most frequent."""
    counts = materialize(
        read_table(spark, data_dir, "cdn_log", TimeRange.last(as_of, hours=hours))
        .filter(is_non_empty("ja4"))
        .groupBy("ja4")
        .agg(
            count("*").alias("requests"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    max_requests = counts.agg(F.max("requests")).scalar()
    return counts.withColumn("rarity", 1 - col("requests") / max_requests)
