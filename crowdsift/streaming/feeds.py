"""Streaming ingestion of the live feeds and health monitoring of the request feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, struct

from crowdsift.functions.text import empty_if_null, null_if_empty
from crowdsift.functions.times import ALL_TIME, TimeRange, utc_day
from crowdsift.operators.enforcement import validate_orders
from crowdsift.operators.messages import (
    filter_accepted,
    count_messages_per_minute,
    feed_health,
    deduplicate_requests,
    parse_decisions,
    parse_events,
    parse_requests,
    filter_rejected,
    request_dedup_keys,
)
from crowdsift.operators.player import incomplete_beacons, player_events
from crowdsift.runtime import cached, run_concurrently
from crowdsift.sources.kafka import Broker, create_broker
from crowdsift.sources.outputs import beacon_quarantine, player_event_table, quarantine
from crowdsift.sources.schemas import LAYOUTS, MESSAGE_SCHEMA
from crowdsift.sources.store import Table
from crowdsift.sources.tables import event_table
from crowdsift.streaming.job import (
    DRAIN_OPTIONS,
    RequestStreamJob,
    StreamJob,
    StreamOptions,
)

_TOPIC_PREFIX = "topic:"


class RequestLoader(RequestStreamJob):
    """Ingests requests into the request log, deduplicating redeliveries."""

    name = "request_log"

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
    ) -> None:
        super().__init__(spark, options, broker)
        self.log = self.own(event_table(spark, self.root, "cdn_log", "msg_id bigint"))
        self.rejects = self.own(
            quarantine(spark, self.root, "cdn_messages"), one_pass=False
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_requests(batch_df)) as parsed:
            requests = deduplicate_requests(parsed)
            run_concurrently(
                self.spark,
                lambda: self.log.append_missing(
                    requests, request_dedup_keys(), batch_id
                ),
                lambda: self.rejects.append(filter_rejected(parsed), batch_id),
            )

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.log.read(time_range).select(
            "ts", "request_id", "channel_id", "session_id", "path"
        )


class FeedHealth(RequestStreamJob):
    """Stores each micro-batch's message counts by arrival minute and aggregates them on read."""

    name = "feed_health"

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
    ) -> None:
        super().__init__(spark, options, broker)
        schema = (
            "minute timestamp, messages bigint, malformed bigint, incomplete bigint"
        )
        self.counts = self.table("counts", schema, time="minute")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(
            count_messages_per_minute(parse_requests(batch_df, [])), batch_id
        )

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return feed_health(self.counts.read(time_range))


class _FeedSpec(NamedTuple):
    """A feed's target tables, validation functions and reporting columns."""

    table: Table
    kind: str
    entity: str = "session_id"
    usable: Callable[[DataFrame], DataFrame] = lambda df: df
    rejects: Table | None = None
    unusable: Callable[[DataFrame], DataFrame] | None = None


def _build_feed_specs(
    spark: SparkSession, root: str, configure: Callable[[Table], Table]
) -> dict[str, _FeedSpec]:
    return {
        "player_beacons": _FeedSpec(
            configure(player_event_table(spark, root)),
            "event_type",
            usable=player_events,
            rejects=configure(beacon_quarantine(spark, root)),
            unusable=incomplete_beacons,
        ),
        "chat_events": _FeedSpec(
            configure(event_table(spark, root, "chat_events")), "event_type", "user_id"
        ),
        "edge_challenges": _FeedSpec(
            configure(event_table(spark, root, "edge_challenges")), "outcome"
        ),
        "decision_messages": _FeedSpec(
            configure(
                event_table(spark, root, "decision_log", "msg_id bigint", "feed string")
            ),
            "action",
            usable=lambda messages: filter_accepted(parse_decisions(messages)),
            rejects=configure(quarantine(spark, root, "decision_messages")),
            unusable=lambda messages: filter_rejected(parse_decisions(messages)),
        ),
        "enforcement_actions": _FeedSpec(
            configure(
                event_table(spark, root, "enforcement_actions", "expires_at timestamp")
            ),
            "action",
            usable=lambda actions: filter_accepted(validate_orders(actions)),
            rejects=configure(quarantine(spark, root, "enforcement_actions")),
            unusable=lambda actions: filter_rejected(validate_orders(actions)),
        ),
    }


class FeedLoader(StreamJob):
    """Ingests the five non-request feeds into tables in a single data directory.

    ``places`` overrides a feed's source with another data directory or a broker ``topic:<name>``.
    """

    name = "feeds"
    inputs = (
        "player_beacons",
        "chat_events",
        "edge_challenges",
        "decision_messages",
        "enforcement_actions",
    )

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
        places: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, options)
        self.broker = broker
        self.places = dict(places or {})
        if unknown_feeds := self.places.keys() - set(self.inputs):
            raise ValueError(f"there are no such feeds: {sorted(unknown_feeds)}")
        if not broker and any(
            location.startswith(_TOPIC_PREFIX) for location in self.places.values()
        ):
            raise ValueError("a feed from a topic needs a broker")
        self.feeds = _build_feed_specs(
            spark, self.root, partial(self.own, one_pass=False)
        )
        schema = f"feed string, {MESSAGE_SCHEMA}, reject_reason string"
        self.unreadable = self.table("rejected_messages", schema, time="received_at")

    def sources(self, data_dir: str) -> list[DataFrame]:
        def read_source(name: str, location: str) -> DataFrame:
            if not location.startswith(_TOPIC_PREFIX):
                return self.files_of(location, name)
            messages = self.broker.messages(
                self.spark, location.removeprefix(_TOPIC_PREFIX)
            )
            return (
                messages
                if LAYOUTS[name].schema == MESSAGE_SCHEMA
                else parse_events(messages, name)
            )

        return [
            read_source(name, self.places.get(name, data_dir)) for name in self.inputs
        ]

    def prepare(self, *streams: DataFrame) -> DataFrame:
        named_streams = zip(self.inputs, streams, strict=True)
        struct_streams = [
            stream.select(struct("*").alias(name)) for name, stream in named_streams
        ]
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), struct_streams
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        writes, rejected_dfs = [], []
        with cached(batch_df):
            for name, feed in self.feeds.items():
                feed_df = batch_df.filter(isnotnull(name)).select(f"{name}.*")
                if "reject_reason" in feed_df.columns:
                    rejected_df = filter_rejected(feed_df).withColumn("feed", lit(name))
                    rejected_dfs.append(rejected_df.select(*self.unreadable.columns))
                    feed_df = filter_accepted(feed_df)
                writes.append((feed.table, feed.usable(feed_df)))
                if feed.rejects:
                    writes.append((feed.rejects, feed.unusable(feed_df)))
            if rejected_dfs:
                writes.append((self.unreadable, reduce(DataFrame.union, rejected_dfs)))
            self.append(batch_id, *writes)

    def result(self) -> DataFrame:
        stored_dfs = [
            feed.table.read().select(
                lit(name).alias("feed"),
                empty_if_null(feed.kind).alias("kind"),
                null_if_empty(feed.entity).alias("entity"),
                "ts",
            )
            for name, feed in self.feeds.items()
        ]
        quarantined_dfs = [
            feed.rejects.read().select(lit(name))
            for name, feed in self.feeds.items()
            if feed.rejects
        ]
        quarantined_counts = (
            reduce(
                DataFrame.union, quarantined_dfs, self.unreadable.read().select("feed")
            )
            .groupBy("feed", lit("quarantined").alias("status"))
            .agg(count("*").alias("row_count"))
        )
        return (
            reduce(DataFrame.union, stored_dfs)
            .groupBy(
                "feed", lit("stored").alias("status"), utc_day("ts").alias("dt"), "kind"
            )
            .agg(
                count("*").alias("row_count"),
                count_distinct("entity").alias("entities"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
            .unionByName(quarantined_counts, allowMissingColumns=True)
        )


def stream_load_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Load the request feed continuously into a log that the batch jobs can read.

    Redelivered requests are deduplicated no matter how long after the original they arrive.
    """
    return RequestLoader(spark, options, create_broker(kafka_servers)).run(data_dir)


def stream_load_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    places: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load player events, chat, challenge results, decisions and enforcement orders continuously.

    The ``feeds`` output directory can be used as the ``data_dir`` for reports. Invalid rows are
    quarantined with a reject reason; duplicates and late rows are kept. Each feed is read from
    ``data_dir`` unless ``places`` maps its name to another directory, or to ``topic:<name>`` for
    JSON messages on the broker. Returns each feed's stored row statistics by day and kind, and its
    quarantined row count.
    """
    return FeedLoader(spark, options, create_broker(kafka_servers), places).run(
        data_dir
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Track the request feed's per-minute throughput and reject rates for the live dashboard."""
    return FeedHealth(spark, options, create_broker(kafka_servers)).run(data_dir)
