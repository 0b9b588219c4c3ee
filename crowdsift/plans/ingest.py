"""Parsing, validation and loading of the raw feeds. Every load is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)

from crowdsift.functions.stats import total
from crowdsift.functions.text import empty_if_null, is_non_empty
from crowdsift.functions.times import (
    FIVE_MINUTES,
    MICROS_PER_SECOND,
    floor_time,
    utc_day,
)
from crowdsift.operators.messages import (
    filter_accepted,
    deduplicate_requests,
    parse_decisions,
    parse_requests,
    filter_rejected,
    request_dedup_keys,
)
from crowdsift.operators.player import incomplete_beacons, player_events
from crowdsift.operators.scoring import VERDICT_COLUMNS, with_reason_text
from crowdsift.runtime import cached, run_concurrently, materialize, output_folder
from crowdsift.sources.outputs import beacon_quarantine, player_event_table, quarantine
from crowdsift.sources.tables import event_table, read_table

_REJECT_REASONS = ("malformed", "missing_id", "bad_ts")


def parse_cdn_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw request messages into typed rows, with a ``reject_reason`` for invalid ones."""
    messages = read_table(spark, data_dir, "cdn_messages")
    cmcd_columns = {f"cmcd_{key}": col("cmcd")[key] for key in ("sid", "br", "bl")}
    parsed = parse_requests(messages).withColumns(cmcd_columns)
    fields = parsed.drop(*messages.columns, "reject_reason", "cmcd").columns
    is_accepted = col("reject_reason").isNull()
    output_columns = [when(is_accepted, col(name)).alias(name) for name in fields]
    return parsed.select("msg_id", "reject_reason", *output_columns)


def cdn_data_quality(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute request feed quality metrics per five-minute arrival window, and quarantine rejects.

    A message is a duplicate if any earlier message has the same request id and timestamp, with no
    lookback limit. ``age_seconds`` is how far the latest request lags behind the window end.
    """
    feed = read_table(spark, data_dir, "cdn_messages")
    parsed = materialize(parse_requests(feed, ["request_id"]))
    quarantine_table = quarantine(spark, output_folder(spark, output), "cdn_messages")
    quarantine_table.append_missing(filter_rejected(parsed), ["msg_id"])

    arrival_window = floor_time("received_at", FIVE_MINUTES).alias("window_start")
    reason = col("reject_reason")
    is_valid_with_id = reason.isNull() & is_non_empty("request_id")
    unique_counts = (
        parsed.filter(is_valid_with_id)
        .groupBy("request_id", "ts")
        .agg(F.min("received_at").alias("received_at"))
        .groupBy(arrival_window)
        .agg(count("*").alias("originals"))
    )
    window_metrics = parsed.groupBy(arrival_window).agg(
        count("*").alias("messages"),
        *[count_if(reason == name).alias(name) for name in _REJECT_REASONS],
        count_if(is_valid_with_id).alias("traceable"),
        F.max(when(reason.isNull(), col("ts"))).alias("newest_ts"),
    )
    duplicate_count = col("traceable") - coalesce("originals", lit(0))
    message_count = col("messages")
    age_micros = (
        unix_micros("window_start")
        + FIVE_MINUTES * MICROS_PER_SECOND
        - unix_micros("newest_ts")
    )
    return window_metrics.join(unique_counts, "window_start", "left").select(
        "window_start",
        "messages",
        *_REJECT_REASONS,
        duplicate_count.alias("duplicates"),
        (col("malformed") / message_count).alias("malformed_rate"),
        ((col("missing_id") + col("bad_ts")) / message_count).alias("incomplete_rate"),
        (duplicate_count / message_count).alias("duplicate_rate"),
        "newest_ts",
        (age_micros / MICROS_PER_SECOND).alias("age_seconds"),
    )


def dedup_cdn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered requests, recording the number of deliveries in ``copies``.

    The deduplication key is the request id and timestamp. Rows without an id cannot be
    deduplicated, so they all pass through without a shuffle.
    """
    requests = read_table(spark, data_dir, "cdn_log")
    value_columns = ["channel_id", "session_id", "host", "path", "status", "ttfb_ms"]
    deduplicated = (
        requests.filter(is_non_empty("request_id"))
        .groupBy("ts", "request_id")
        .agg(
            count("*").alias("copies"), F.min(struct(*value_columns)).alias("survivor")
        )
        .select("ts", "request_id", "copies", "survivor.*")
    )
    requests_without_id = requests.filter(~is_non_empty("request_id")).withColumn(
        "copies", lit(1)
    )
    return deduplicated.unionByName(requests_without_id.select(*deduplicated.columns))


def load_cdn_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally load the request feed into the stored log, skipping existing requests.

    A new output is seeded from ``cdn_log``. Invalid messages are quarantined, and files are written
    only for days with new rows. Returns the seeded, added and total row counts per day and channel.
    """
    root = output_folder(spark, output)
    log_table = event_table(spark, root, "cdn_log", "msg_id bigint")
    quarantine_table = quarantine(spark, root, "cdn_messages")
    history = read_table(spark, data_dir, "cdn_log").selectExpr(
        "*", "bigint(NULL) AS msg_id"
    )
    with cached(parse_requests(read_table(spark, data_dir, "cdn_messages"))) as parsed:
        run_concurrently(
            spark,
            lambda: log_table.seed(history),
            lambda: quarantine_table.append_missing(
                filter_rejected(parsed), ["msg_id"]
            ),
        )
        log_table.append_missing(deduplicate_requests(parsed), request_dedup_keys())
    return (
        log_table.read()
        .groupBy(
            utc_day("ts").alias("dt"), empty_if_null("channel_id").alias("channel_id")
        )
        .agg(
            count_if(col("msg_id").isNull()).alias("rows_before"),
            count("msg_id").alias("rows_added"),
            count("*").alias("rows_after"),
            total("resp_bytes").alias("resp_bytes"),
        )
    )


def load_decision_feeds(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append both producers' messages to the decision table, skipping those already loaded.

    A new output is seeded from ``decision_log``. Returns the rows loaded from messages.
    """
    root = output_folder(spark, output)
    log_table = event_table(spark, root, "decision_log", "msg_id bigint", "feed string")
    quarantine_table = quarantine(spark, root, "decision_messages")
    history = read_table(spark, data_dir, "decision_log").selectExpr(
        "*", "bigint(NULL) AS msg_id", "string(NULL) AS feed"
    )
    with cached(
        parse_decisions(read_table(spark, data_dir, "decision_messages"))
    ) as parsed:
        run_concurrently(
            spark,
            lambda: log_table.seed(history),
            lambda: quarantine_table.append_missing(
                filter_rejected(parsed), ["msg_id"]
            ),
        )
        log_table.append_missing(filter_accepted(parsed), ["msg_id"])
    loaded = with_reason_text(log_table.read().filter(col("msg_id").isNotNull()))
    return loaded.select(
        "msg_id", "feed", "ts", "session_id", "channel_id", *VERDICT_COLUMNS
    )


def ingest_player_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate player beacons, flatten their payloads and load the ``player_events`` table.

    Beacons with missing envelope fields are quarantined. Returns the table after the load.
    """
    root = output_folder(spark, output)
    beacons = read_table(spark, data_dir, "player_beacons")
    table = player_event_table(spark, root)
    quarantine_table = beacon_quarantine(spark, root)
    run_concurrently(
        spark,
        lambda: table.append_missing(player_events(beacons)),
        lambda: quarantine_table.append_missing(incomplete_beacons(beacons)),
    )
    return table.read()
