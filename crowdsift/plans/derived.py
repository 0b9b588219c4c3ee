"""Retention and erasure for job output tables.

The data directory here is the output directory of load and streaming jobs. Each job table in it
is copied to the same relative path under ``output``. Only current rows are copied, so no data
remains in superseded batches. Deleting the source is left to its owner.

Enforcement orders and active enforcement snapshots are neither cleaned nor copied.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from crowdsift.functions.stats import total
from crowdsift.functions.times import DEFAULT_AS_OF, before, timestamp_literal, to_utc
from crowdsift.operators.privacy import (
    DeletionList,
    build_counts_row,
    write_verified_copy,
)
from crowdsift.plans.storage import for_each_table
from crowdsift.runtime import output_folder
from crowdsift.sources.outputs import beacon_quarantine, player_event_table, quarantine
from crowdsift.sources.store import Table
from crowdsift.sources.tables import read_table
from crowdsift.streaming import detection, feeds, rollups, serving, sessions
from crowdsift.streaming.job import StreamOptions

_ROLLUPS = ("viewer_5m", "channel_1h")


def _get_retention_column(kind: str, table: Table) -> str:
    """Return the name of the timestamp column that determines a row's age for retention."""
    if kind in _ROLLUPS:
        return "window_start" if "window_start" in table.columns else "last_activity"
    return "received_at" if kind == "quarantine" else "ts"


def get_stored_tables(spark: SparkSession, root: str) -> dict[str, list[Table]]:
    """Return the job output tables under ``root``, grouped by kind."""
    options = StreamOptions(output=root)
    reported_detection = serving.ReportedDetection(spark, options)
    decision_jobs = [
        detection.Detection(spark, options),
        detection.HybridDetection(spark, options),
        detection.SlidingEnforcement(spark, options),
        serving.PromotedDetection(spark, options),
        reported_detection,
    ]
    early_scores = detection.EarlyScores(spark, options)
    late_events = detection.LateEvents(spark, options)
    request_loader = feeds.RequestLoader(spark, options)
    feed_loader = feeds.FeedLoader(spark, options)
    viewer_job = rollups.ViewerRollup(spark, options)
    channel_job = rollups.ChannelRollup(spark, options)
    visits = sessions.Visits(spark, options)
    followup = sessions.ChallengeFollowup(spark, options)
    feed_tables = {name: feed.table for name, feed in feed_loader.feeds.items()}
    request_jobs = [*decision_jobs, early_scores, late_events]
    load_dirs = [root, feed_loader.root]
    raw_feeds = ("cdn_messages", "score_requests", "decision_messages")
    return {
        "player_events": [player_event_table(spark, folder) for folder in load_dirs],
        "rejected_beacons": [beacon_quarantine(spark, folder) for folder in load_dirs],
        "live_requests": [
            *[job.requests for job in request_jobs],
            late_events.late,
            request_loader.log,
        ],
        "quarantine": [
            *[job.rejects for job in (*request_jobs, request_loader)],
            *[
                quarantine(spark, folder, name)
                for folder in load_dirs
                for name in raw_feeds
            ],
            feed_loader.unreadable,
        ],
        "viewer_5m": [viewer_job.rollup],
        "channel_1h": [channel_job.rollup],
        "live_decisions": [job.decisions for job in decision_jobs],
        # Companion tables use their main table's cleanup rule but are excluded from its counts.
        "live_requests companions": [
            feed_tables["chat_events"],
            feed_tables["edge_challenges"],
            followup.answers,
        ],
        "viewer_5m companions": [
            viewer_job.sums,
            late_events.windows,
            early_scores.scores,
            early_scores.summaries,
            visits.filed,
            visits.growing,
        ],
        "channel_1h companions": [channel_job.sums],
        "live_decisions companions": [
            *[job.audit for job in decision_jobs],
            reported_detection.log,
            feed_tables["decision_messages"],
        ],
    }


def _write_cleaned_copies(
    spark: SparkSession,
    data_dir: str,
    root: str,
    kinds: tuple[str, ...],
    clean_fn: Callable[[str, Table, Table], DataFrame],
    aggregates: list[Column],
) -> DataFrame:
    """Call ``clean_fn(kind, source, target)`` on each stored table and aggregate metrics by kind."""
    tables = get_stored_tables(spark, data_dir)

    def clean_table(kind: str, table: Table) -> DataFrame:
        return clean_fn(
            kind, table, replace(table, root=root + table.root.removeprefix(data_dir))
        )

    def clean_kind(kind: str) -> DataFrame:
        for table in filter(Table.has_batches, tables.get(f"{kind} companions", [])):
            clean_table(kind, table)
        sources = list(filter(Table.has_batches, tables[kind])) or tables[kind][:1]
        return reduce(
            DataFrame.union, [clean_table(kind, table) for table in sources]
        ).agg(*aggregates)

    return for_each_table(spark, kinds, clean_kind)


def retained_folder(output: str, as_of: datetime) -> str:
    """Return the directory where ``expire_stored_tables`` writes retained rows."""
    return f"{output}/{to_utc(as_of):%Y%m%dT%H%M%S}"


def expire_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    event_days: int = 90,
    rollup_years: int = 2,
) -> DataFrame:
    """Expire stored events and quarantines after ``event_days``, and rollups after ``rollup_years``.

    Retained rows are written to a directory named after ``as_of``, so reruns are idempotent. Rows
    with a null timestamp are retained, as their age is unknown. Returns the counts of rows removed
    and kept.
    """

    def apply_retention(kind: str, source: Table, target: Table) -> DataFrame:
        time_column = _get_retention_column(kind, source)
        retention = (
            {"months": 12 * rollup_years} if kind in _ROLLUPS else {"days": event_days}
        )
        is_expired = coalesce(
            col(time_column) <= timestamp_literal(before(as_of, **retention)),
            lit(False),
        )
        rows_before, rows_removed = write_verified_copy(
            source.read(), target, is_expired
        )
        (oldest_micros,) = target.read().agg(unix_micros(F.min(time_column))).first()
        counts = build_counts_row(
            target, rows_removed=rows_removed, rows_kept=rows_before - rows_removed
        )
        return counts.withColumn(
            "oldest_ts", timestamp_micros(lit(oldest_micros).cast("bigint"))
        )

    root = retained_folder(output_folder(spark, output), as_of)
    kinds = (
        "player_events",
        "rejected_beacons",
        "live_requests",
        "quarantine",
        *_ROLLUPS,
    )
    totals = [total(name).alias(name) for name in ("rows_removed", "rows_kept")]
    oldest_ts = F.min("oldest_ts").alias("oldest_ts")
    report = _write_cleaned_copies(
        spark, data_dir, root, kinds, apply_retention, [*totals, oldest_ts]
    )
    return report.select(timestamp_literal(as_of).alias("as_of"), "*")


def erase_from_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    viewers: DataFrame,
    output: str | None = None,
    beacon_dir: str | None = None,
) -> DataFrame:
    """Apply deletion requests to the jobs' stored events, quarantines, rollups and decisions.

    ``viewers`` has a ``viewer_id`` column. Their sessions are looked up in the stored player
    events, or in the raw beacons of the data directory ``beacon_dir``. A quarantined payload is
    deleted if it contains one of those session ids. Decisions must be retained, so their session id
    is masked instead. Returns the before, removed, masked and after row counts per table kind.
    """
    if beacon_dir:
        events = read_table(spark, beacon_dir, "player_beacons")
    else:
        tables = get_stored_tables(spark, data_dir)
        beacon_tables = [*tables["player_events"], *tables["rejected_beacons"]]
        viewer_sessions = [
            table.read().select("viewer_id", "session_id") for table in beacon_tables
        ]
        events = reduce(DataFrame.union, viewer_sessions)
    deletion_list = DeletionList(viewers, events)

    def apply_erasure(kind: str, source: Table, target: Table) -> DataFrame:
        return deletion_list.erase(source.read(), target, mask=kind == "live_decisions")

    kinds = ("player_events", "rejected_beacons", "live_requests", "quarantine")
    kinds += ("viewer_5m", "live_decisions")
    count_columns = ("rows_before", "rows_removed", "rows_masked", "rows_after")
    totals = [total(name).alias(name) for name in count_columns]
    return _write_cleaned_copies(
        spark, data_dir, output_folder(spark, output), kinds, apply_erasure, totals
    )
