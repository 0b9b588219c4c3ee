"""Streaming jobs that sessionize requests into visits and match challenges to their answers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from crowdsift.functions.actions import outcome_severity
from crowdsift.functions.text import is_non_empty
from crowdsift.functions.times import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    add_seconds,
)
from crowdsift.operators.enforcement import filter_valid_orders
from crowdsift.operators.ordered import asof_join, merge_intervals
from crowdsift.operators.skew import lookup_join
from crowdsift.runtime import cached
from crowdsift.sources.tables import read_table
from crowdsift.streaming.job import DRAIN_OPTIONS, StreamJob, StreamOptions

IDLE_TIMEOUT_SECONDS = HOUR

_VISIT_COLUMNS = ("session_id", "first_seen", "last_activity")
_LATEST_VALUE_COLUMNS = ("channel_id", "ja4")
_ORDER_COLUMNS = ("session_id", "issued_at", "expires_at")
_LONG_ORDER_SECONDS = 7 * DAY
_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)


def _filter_to_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    return lookup_join(df, sessions.select("session_id").distinct(), "session_id")


class Visits(StreamJob):
    """Groups each session's requests into visits using a one-hour inactivity timeout.

    Visits are merged as intervals, so individual requests are not stored. Active visits are held in
    a snapshot whose size scales with the live audience. A visit is archived after
    ``resting_batches`` batches without an update, and the archived row is marked as replaced if a
    late request reopens it.
    """

    name = "visits"
    inputs = ("cdn_log",)

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        resting_batches: int = 30,
    ) -> None:
        super().__init__(spark, options)
        self.resting_batches = resting_batches
        visit_schema = (
            "session_id string, first_seen timestamp, last_activity timestamp, "
            "request_count bigint, channel_id struct<ts timestamp, value string>, "
            "ja4 struct<ts timestamp, value string>"
        )
        layout = {"time": "last_activity", "order": ["last_activity"]}
        self.filed = self.table(
            "visits", f"{visit_schema}, replaced boolean", key=_VISIT_COLUMNS, **layout
        )
        self.growing = self.table(
            "growing", f"{visit_schema}, last_batch bigint", time=None
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.filter(is_non_empty("session_id")).select(
            "session_id", "ts", *_LATEST_VALUE_COLUMNS
        )

    def process(self, df: DataFrame, batch: int) -> None:
        def with_timestamp(name: str) -> Column:
            return when(is_non_empty(name), struct("ts", col(name).alias("value")))

        # Pre-aggregate by clock hour: gaps within it are below the timeout and cannot split a visit.
        partial_visits = df.groupBy(
            "session_id", floor_time("ts", IDLE_TIMEOUT_SECONDS).alias("hour")
        ).agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_activity"),
            count("*").alias("request_count"),
            *[
                F.max(with_timestamp(name)).alias(name)
                for name in _LATEST_VALUE_COLUMNS
            ],
        )
        with cached(partial_visits.drop("hour")) as new_visits:
            self._merge(new_visits, batch)

    def _merge(self, new_visits: DataFrame, batch: int) -> None:
        lookback_start = add_seconds("first_seen", -IDLE_TIMEOUT_SECONDS)
        candidates = self.filed.read_since(new_visits, lookback_start, before=batch)
        reopened = _filter_to_sessions(
            candidates.filter("NOT replaced"), new_visits
        ).drop("replaced")
        updated = new_visits.unionByName(reopened).withColumn(
            "last_batch", lit(batch).cast("bigint")
        )
        merged = merge_intervals(
            updated.unionByName(self.growing.read(before=batch)),
            ["session_id"],
            ("first_seen", "last_activity"),
            IDLE_TIMEOUT_SECONDS,
            [
                F.sum("request_count").alias("request_count"),
                *[
                    F.max(name).alias(name)
                    for name in (*_LATEST_VALUE_COLUMNS, "last_batch")
                ],
            ],
        )
        is_inactive = col("last_batch") <= batch - self.resting_batches
        with cached(merged):
            to_archive = (
                merged.filter(is_inactive)
                .drop("last_batch")
                .withColumn("replaced", lit(False))
            )
            tombstones = reopened.withColumn("replaced", lit(True))
            self.filed.append(to_archive.unionByName(tombstones), batch)
            self.growing.replace(merged.filter(~is_inactive), batch)

    def result(self) -> DataFrame:
        # The snapshot is written last, so both tables are complete up to its batch.
        next_batch = 1 + max(
            (batch.last for batch in self.growing.live_batches()[""]), default=0
        )
        archived = self.filed.read(before=next_batch).filter("NOT replaced")
        visits = archived.unionByName(
            self.growing.read(before=next_batch), allowMissingColumns=True
        )
        latest_values = [
            col(name)["value"].alias(name) for name in _LATEST_VALUE_COLUMNS
        ]
        return visits.select(*_VISIT_COLUMNS, "request_count", *latest_values)


def with_latest_decision(visits: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add the action and score of the latest decision between each visit's start and timeout."""
    visits = visits.withColumn(
        "timeout", add_seconds("last_activity", IDLE_TIMEOUT_SECONDS)
    )
    cutoff_ts = timestamp_micros(unix_micros("timeout") - 1)
    decision_lookup = decisions.select("session_id", "ts", "score", "action")
    decision = when(col("match.ts") >= col("first_seen"), col("match"))
    return (
        asof_join(visits, decision_lookup, ["session_id"], cutoff_ts)
        .withColumns(
            {"current_action": decision["action"], "risk_score": decision["score"]}
        )
        .drop("timeout", "match")
    )


class ChallengeFollowup(StreamJob):
    """Matches each challenge order to its earliest answer before expiry, in any arrival order."""

    name = "challenge_followup"
    inputs = ("enforcement_actions", "edge_challenges")

    def __init__(
        self, spark: SparkSession, options: StreamOptions = DRAIN_OPTIONS
    ) -> None:
        super().__init__(spark, options)
        answer_schema = "session_id string, ts timestamp, outcome string"
        self.answers = self.table("answers", answer_schema, order=["ts"])
        # Partition orders by expiry date so that lookups for an answer can prune earlier dates.
        # Long-lived orders share a single partition.
        is_short_lived = col("expires_at") <= add_seconds(
            "issued_at", _LONG_ORDER_SECONDS
        )
        partition_ts = when(is_short_lived, greatest("issued_at", "expires_at"))
        self.orders = self.table(
            "orders",
            "session_id string, issued_at timestamp, expires_at timestamp, outcome string, "
            "answered_at timestamp",
            time=partition_ts.otherwise(timestamp_literal(_MAX_TIMESTAMP)),
            key=_ORDER_COLUMNS,
        )

    def prepare(self, actions: DataFrame, challenges: DataFrame) -> DataFrame:
        orders = filter_valid_orders(actions).filter(col("action") == "challenge")
        issued = orders.withColumnRenamed("ts", "issued_at").select(*_ORDER_COLUMNS)
        answers = challenges.select(*self.answers.columns)
        return issued.unionByName(answers, allowMissingColumns=True).filter(
            is_non_empty("session_id")
        )

    def process(self, df: DataFrame, batch: int) -> None:
        with cached(df.distinct()) as deduplicated:
            self._match(deduplicated, batch)

    def orders_open_at(self, answers: DataFrame, batch: int) -> DataFrame:
        """Read orders from earlier batches that expire soon after an answer or are long-lived."""
        answer_ts = col("ts")
        max_ts = timestamp_literal(_MAX_TIMESTAMP)
        expiry_ranges = stack(
            lit(2),
            answer_ts,
            add_seconds(answer_ts, _LONG_ORDER_SECONDS),
            max_ts,
            max_ts,
        )
        return self.orders.read_during(
            answers.select(expiry_ranges.alias("start", "end")), before=batch
        )

    def answers_during(self, orders: DataFrame, batch: int) -> DataFrame:
        """Read answers from earlier batches, coarsely filtered to the orders' active intervals."""
        intervals = orders.select("issued_at", "expires_at").toDF("start", "end")
        return self.answers.read_during(intervals, before=batch)

    def _match(self, df: DataFrame, batch: int) -> None:
        new_orders = df.filter("issued_at IS NOT NULL").select(*_ORDER_COLUMNS)
        new_answers = df.filter("issued_at IS NULL").select(*self.answers.columns)
        prior_orders = _filter_to_sessions(
            self.orders_open_at(new_answers, batch), new_answers
        )
        prior_answers = _filter_to_sessions(
            self.answers_during(new_orders, batch), new_orders
        )
        prior_matches = prior_orders.filter("answered_at IS NOT NULL").selectExpr(
            "session_id", "answered_at AS ts", "outcome"
        )
        answers = new_answers.unionByName(prior_answers).unionByName(prior_matches)
        matched = asof_join(
            new_orders.unionByName(prior_orders.select(*_ORDER_COLUMNS)).distinct(),
            answers.select("session_id", "ts", outcome_severity(), "outcome"),
            ["session_id"],
            "issued_at",
            forward=True,
        )
        answer = when(col("match.ts") < col("expires_at"), col("match"))
        outcome = coalesce(answer["outcome"], lit("no_answer"))
        results = matched.withColumns({"outcome": outcome, "answered_at": answer["ts"]})
        self.append(batch, (self.answers, new_answers), (self.orders, results))

    def result(self) -> DataFrame:
        return self.orders.read()


def stream_session_activity(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = DRAIN_OPTIONS
) -> DataFrame:
    """Track each session's visits and their final decisions, using a one-hour inactivity timeout.

    Decisions are joined at read time because they may arrive after a visit's last request.
    """
    visits = Visits(spark, options).run(data_dir)
    return with_latest_decision(visits, read_table(spark, data_dir, "decision_log"))


def stream_challenge_followup(
    spark: SparkSession, data_dir: str, *, options: StreamOptions = DRAIN_OPTIONS
) -> DataFrame:
    """Match each challenge order to the viewer's answer, or mark it ``no_answer``."""
    return ChallengeFollowup(spark, options).run(data_dir)
