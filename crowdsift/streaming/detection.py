"""Streaming detection on the CDN request feed."""

from __future__ import annotations

import logging
import time
from abc import abstractmethod
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    map_filter,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from crowdsift.functions.actions import STANDARD_THRESHOLDS, Cuts
from crowdsift.functions.times import (
    ALL_TIME,
    FIVE_MINUTES,
    TimeRange,
    floor_time,
    timestamp_literal,
    add_seconds,
    window_start,
)
from crowdsift.models.isolation_forest import (
    INPUT_FEATURES,
    IsolationForest,
    fit_forest,
    get_forest_table,
)
from crowdsift.models.registry import with_promoted_models
from crowdsift.operators.arrival_features import SUMMARY_TYPE, compute_features_by_tick
from crowdsift.operators.enforcement import build_orders_from_scores
from crowdsift.operators.features import (
    SESSION_KEY,
    SESSION_WINDOW_KEY,
    SLIDING_HOPS,
    STANDARD_SPEC,
    STRICT_SPEC,
    compute_window_features,
)
from crowdsift.operators.messages import (
    filter_accepted,
    parse_requests,
    filter_rejected,
)
from crowdsift.operators.scoring import (
    CONSERVATIVE_RULES,
    DETECTION_RULES,
    VERDICT_COLUMNS,
    Ensemble,
    Scorer,
    apply_scorer,
    with_reason_text,
)
from crowdsift.operators.skew import broadcast_if_small, top_k_per_key
from crowdsift.runtime import cached, run_concurrently, materialize, output_folder
from crowdsift.sources.exports import write_export
from crowdsift.sources.kafka import Broker, create_broker
from crowdsift.sources.outputs import ORDER_SCHEMA, quarantine
from crowdsift.sources.schemas import SESSION_SORT_ORDER
from crowdsift.sources.store import Table
from crowdsift.sources.tables import read_table
from crowdsift.streaming.job import (
    DRAIN_OPTIONS,
    RequestStreamJob,
    StreamOptions,
    filter_to_groups,
    recall,
    union_with_group_history,
)

logger = logging.getLogger(__name__)

TICK_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 30

_REQUEST_SCHEMA = (
    "msg_id bigint, received_at timestamp, window_start timestamp, channel_id string, "
    "session_id string, ts timestamp, request_id string, referrer string, path string, "
    "status int, ttfb_ms bigint, asn bigint, ja4 string, cmcd map<string,string>, "
    "event_type string"
)
_SESSION_SCHEMA = "channel_id string, session_id string"
_SESSION_WINDOW_SCHEMA = f"{_SESSION_SCHEMA}, window_start timestamp"
_VERDICT_SCHEMA = "score double, confidence double, reasons array<string>, action string, model_version string"
_PUBLISHED_FEATURES = (
    "reqs_per_min",
    "cadence_std_ms",
    "non200_rate",
    "ja4_rarity_score",
    "asn_type",
    "cmcd_bl_avg",
)


def _epoch_to_timestamp(epoch_seconds: int) -> Column:
    return timestamp_seconds(lit(epoch_seconds))


def _filter_closed_windows(df: DataFrame, closed_range: TimeRange) -> DataFrame:
    """Keep rows whose ``window_start`` is at least five minutes before ``closed_range`` ends."""
    max_window_start = closed_range.end and closed_range.end - timedelta(
        seconds=FIVE_MINUTES
    )
    return df.filter(TimeRange(end=max_window_start).covers("window_start"))


class RequestFeedJob(RequestStreamJob):
    """Parses the request feed, quarantines rejects and stores requests in hourly partitions."""

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
    ) -> None:
        super().__init__(spark, options, broker)
        self.rejects = self.own(
            quarantine(spark, self.root, "cdn_messages"), one_pass=False
        )
        layout = {
            "time": "window_start",
            "hourly": True,
            "order": ["window_start", *SESSION_KEY],
        }
        self.requests = self.table(
            "requests", _REQUEST_SCHEMA, one_pass=False, **layout
        )

    @abstractmethod
    def update(self, new_requests: DataFrame, batch_id: int) -> None:
        """Update the results with a micro-batch's accepted requests."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        telemetry = map_filter("cmcd", lambda key, _: key.isin("bl", "br"))
        parsed = parse_requests(batch_df, self.requests.columns).withColumn(
            "cmcd", telemetry
        )
        with cached(parsed.select("*", window_start())) as messages:
            run_concurrently(
                self.spark,
                lambda: self.requests.append(filter_accepted(messages), batch_id),
                lambda: self.rejects.append(filter_rejected(messages), batch_id),
                lambda: self.update(filter_accepted(messages), batch_id),
            )

    def whole_windows(self, new_requests: DataFrame, batch_id: int) -> DataFrame:
        """Union new requests with stored requests for the same session and five-minute window."""
        return union_with_group_history(
            self.requests, new_requests, SESSION_WINDOW_KEY, batch_id
        )


class Detection(RequestFeedJob):
    """Maintains one decision with reasons per session and five-minute window.

    Decisions are timestamped at the window end and written as JSON with an audit copy. In
    continuous mode, a window stays pending until the feed advances past its end, because a partial
    window would look slow and regular and be expensive to rescore on every trigger. All pending
    windows are flushed when the input ends or goes idle. A request that arrives after its window
    was scored re-emits the decision with a higher ``revision``, and reads return only the latest.
    """

    name = "detection"
    details = (
        "features struct<reqs_per_min double, cadence_std_ms double, non200_rate double, "
        "ja4_rarity_score double, asn_type string, cmcd_bl_avg double>"
    )
    # Maximum time from the start of a request's five-minute bucket to the end of its last window.
    reach = timedelta(seconds=FIVE_MINUTES)

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
        *,
        scorer: Scorer = DETECTION_RULES,
        cuts: Cuts = STANDARD_THRESHOLDS,
    ) -> None:
        super().__init__(spark, options, broker)
        self.scorer, self.cuts = scorer, cuts
        schema = f"{_SESSION_SCHEMA}, ts timestamp, {_VERDICT_SCHEMA}, {self.details}, revision bigint"
        self.decisions, self.audit = (
            self.table(
                name, schema, hourly=True, key=SESSION_SORT_ORDER, file_format="json"
            )
            for name in ("decisions", "audit")
        )
        self.held = self.table(
            "held_back", "after timestamp, last_batch bigint", time=None
        )
        self._quiet_since = time.monotonic() if options.every else None

    def features(
        self,
        new_requests: DataFrame,
        to_score: DataFrame,
        closed_range: TimeRange,
        batch_id: int,
    ) -> DataFrame:
        """Compute features for windows ending in ``closed_range`` with a request in ``to_score``.

        Windows that ended at or before the request's ``since`` are up to date and may be skipped.
        """
        history = recall(
            self.requests,
            _filter_closed_windows(to_score, closed_range).select(*SESSION_WINDOW_KEY),
            batch_id,
        )
        return compute_window_features(
            _filter_closed_windows(new_requests, closed_range).unionByName(history)
        )

    def scored(self, features: DataFrame) -> DataFrame:
        """Score the features, adding the verdict and ``details`` columns."""
        scores = apply_scorer(features, self.scorer, self.cuts)
        return scores.withColumn("features", struct(*_PUBLISHED_FEATURES))

    def outputs(self, decisions: DataFrame) -> list[tuple[Table, DataFrame]]:
        """Return the (table, DataFrame) pairs to write for new decisions."""
        return [(self.decisions, decisions), (self.audit, decisions)]

    def publish(self, decisions: DataFrame, revision: int) -> None:
        """Write decisions to all outputs."""
        self.append(revision, *self.outputs(decisions))
        if self.broker:
            self.broker.publish(decisions, self.broker.decision_topic)
            self.broker.publish(decisions, self.broker.audit_topic)

    def update(self, new_requests: DataFrame, batch_id: int) -> None:
        closed_range = ALL_TIME
        if self.options.every:
            (max_received_at,) = new_requests.agg(
                unix_seconds(F.max("received_at"))
            ).first()
            if max_received_at is None:
                return
            closed_range = TimeRange(
                end=datetime.fromtimestamp(
                    max_received_at - ALLOWED_LATENESS_SECONDS, UTC
                )
            )
            self._quiet_since = time.monotonic()
        # Micro-batches use odd revisions, reserving the next even revision for ``finish``.
        self._decide(
            new_requests.select(*self.requests.columns),
            closed_range,
            batch_id,
            revision=2 * batch_id + 1,
        )

    def between_batches(self) -> None:
        if (
            self._quiet_since
            and time.monotonic() - self._quiet_since >= self.options.idle_seconds
        ):
            self._quiet_since = None
            self.finish()

    def finish(self) -> None:
        if pending_state := self.held.read().first():
            batch_id = pending_state["last_batch"] + 1
            self._decide(
                self.requests.empty(), ALL_TIME, batch_id, revision=2 * batch_id
            )

    def _decide(
        self,
        new_requests: DataFrame,
        closed_range: TimeRange,
        batch_id: int,
        revision: int,
    ) -> None:
        """Score and publish windows in ``closed_range`` that have new requests or were pending."""
        to_score = new_requests.withColumn("since", col("ts"))
        pending_state = (
            self.held.read(before=revision).select(unix_seconds("after")).first()
        )
        if pending_state:
            previous_cutoff = datetime.fromtimestamp(pending_state[0], UTC)
            pending_range = TimeRange(
                start=previous_cutoff - self.reach + timedelta(seconds=1)
            )
            pending_requests = self.requests.read(pending_range, before=batch_id)
            to_score = to_score.unionByName(
                pending_requests.withColumn(
                    "since", greatest("ts", timestamp_literal(previous_cutoff))
                )
            )
        if (
            closed_range.end
        ):  # Save before publishing so a crash cannot lose a pending window.
            self.held.replace(
                self.held.row(after=closed_range.end, last_batch=batch_id), revision
            )
        features = self.features(
            new_requests, to_score, closed_range, batch_id
        ).withColumnRenamed("window_end", "ts")
        self.scorer = self.scorer.refreshed()
        decisions = self.scored(features.filter(closed_range.covers("ts")))
        decisions = decisions.withColumn("revision", lit(revision).cast("bigint"))
        with cached(decisions.select(*self.decisions.columns)) as output_df:
            self.publish(output_df, revision)
        if pending_state and not closed_range.end:
            self.held.replace(self.held.empty(), revision)

    def final(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the latest revision of each decision in ``time_range``, with reasons as text."""
        return with_reason_text(self.decisions.read(time_range)).drop("revision")

    def export_final(self, target: str, time_range: TimeRange = ALL_TIME) -> None:
        """Export each decision's latest audit record to a new directory as plain JSON files."""
        write_export(self.audit.read(time_range), "json", target)

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.final(time_range).select("*", "features.*").drop("features")


class HybridDetection(Detection):
    """Averages the rule score with a saved anomaly model's score, falling back to rules only."""

    name = "hybrid_detection"
    details = "rule_score double, model_score double"

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
        *,
        model: str | None = None,
        scorer: Scorer = DETECTION_RULES,
        cuts: Cuts = STANDARD_THRESHOLDS,
    ) -> None:
        super().__init__(spark, options, broker, scorer=scorer, cuts=cuts)
        self.parts = {
            "rule_score": scorer.score(),
            "model_score": lit(None).cast("double"),
        }
        if model is None:
            return
        try:
            forest = IsolationForest.load(spark, model)
            if not forest.trees:
                raise ValueError("there is no fitted forest")
            self.scorer = Ensemble([(scorer, 1), (forest, 1)])
            self.parts["model_score"] = forest.score()
        except (PySparkException, Py4JJavaError, ValueError) as error:
            logger.warning(
                "Scoring by rules alone, as %s cannot be loaded: %s", model, error
            )

    def scored(self, features: DataFrame) -> DataFrame:
        return apply_scorer(features, self.scorer, self.cuts).withColumns(self.parts)

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.final(time_range).select(
            *SESSION_SORT_ORDER, *self.parts, *VERDICT_COLUMNS
        )


class SlidingEnforcement(Detection):
    """Rescores each session every thirty seconds and builds enforcement orders from the scores."""

    name = "sliding_enforcement"
    details = "reason string, duration_seconds bigint, expires_at timestamp, challenge_issued boolean"
    reach = timedelta(seconds=2 * FIVE_MINUTES)

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
        *,
        scorer: Scorer = CONSERVATIVE_RULES,
        cuts: Cuts = STANDARD_THRESHOLDS,
    ) -> None:
        super().__init__(spark, options, broker, scorer=scorer, cuts=cuts)
        self.orders = self.table(
            "current_orders",
            ORDER_SCHEMA,
            hourly=True,
            key=["session_id"],
            precedence=["ts", "channel_id"],
        )

    def features(
        self,
        new_requests: DataFrame,
        to_score: DataFrame,
        closed_range: TimeRange,
        batch_id: int,
    ) -> DataFrame:
        def with_adjacent_bucket(df: DataFrame, offset: int) -> DataFrame:
            bucket_starts = array(
                "window_start", add_seconds("window_start", offset * FIVE_MINUTES)
            )
            return df.withColumn("window_start", explode(bucket_starts))

        # A sliding window starts in its request's five-minute bucket or the previous one, and
        # extends into the bucket after the one it starts in.
        start_buckets = (
            _filter_closed_windows(with_adjacent_bucket(to_score, -1), closed_range)
            .filter(add_seconds("window_start", 2 * FIVE_MINUTES) > col("since"))
            .groupBy(*SESSION_WINDOW_KEY)
            .agg(F.min("since").alias("since"))
        )
        history = recall(
            self.requests,
            with_adjacent_bucket(start_buckets, 1).drop("since"),
            batch_id,
        )
        return (
            compute_window_features(
                new_requests.unionByName(history), STRICT_SPEC, hops=SLIDING_HOPS
            )
            .withColumn("window_start", floor_time("window_start", FIVE_MINUTES))
            .join(start_buckets, list(SESSION_WINDOW_KEY))
            .filter("window_end > since")
        )

    def scored(self, features: DataFrame) -> DataFrame:
        return build_orders_from_scores(apply_scorer(features, self.scorer), self.cuts)

    def outputs(self, decisions: DataFrame) -> list[tuple[Table, DataFrame]]:
        newest_first = [desc(name) for name in self.orders.precedence]
        latest_orders = top_k_per_key(decisions, ["session_id"], newest_first)
        return [*super().outputs(decisions), (self.orders, latest_orders)]

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.final(time_range).drop(
            "confidence", "model_version", "duration_seconds"
        )


class EarlyScores(RequestFeedJob):
    """Records each window's running score at every ten-second tick in which it received requests.

    Windows with in-order requests are updated incrementally from a stored summary. A window is
    fully recomputed only when a request arrives out of order or after five minutes of inactivity.
    """

    name = "early_scores"

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
    ) -> None:
        super().__init__(spark, options, broker)
        schema = (
            f"{_SESSION_WINDOW_SCHEMA}, tick timestamp, requests bigint, score double, "
            "reasons array<string>, action string, provisional boolean"
        )
        self.scores = self.table(
            "scores",
            schema,
            time="window_start",
            hourly=True,
            key=[*SESSION_WINDOW_KEY, "tick"],
        )
        summary_schema = (
            f"{_SESSION_WINDOW_SCHEMA}, tick timestamp, summary {SUMMARY_TYPE}"
        )
        self.summaries = self.table("summaries", summary_schema, time=None)

    def update(self, new_requests: DataFrame, batch_id: int) -> None:
        tick = add_seconds(floor_time("received_at", TICK_SECONDS), TICK_SECONDS)
        has_received_at = isnotnull("received_at")
        requests = new_requests.filter(has_received_at).select(
            *self.requests.columns, tick.alias("tick")
        )
        min_tick, max_tick = requests.agg(
            *[unix_seconds(agg_fn("tick")) for agg_fn in (F.min, F.max)]
        ).first()
        if min_tick is None:
            return
        previous_tick = _epoch_to_timestamp(min_tick - TICK_SECONDS)
        summaries = self.summaries.read(before=batch_id)
        if batch_id == 0:
            features = compute_features_by_tick(requests)
        else:
            affected_windows = self._touched(requests, summaries)
            history = self.requests.read_beside(
                affected_windows, before=batch_id
            ).filter(has_received_at)
            recompute_keys = affected_windows.filter("NOT resumes").select(
                *SESSION_WINDOW_KEY
            )
            replayed_requests = filter_to_groups(
                history, broadcast_if_small(recompute_keys)
            )
            # Ticks before this batch keep their scores, so they can be collapsed into one tick.
            requests = requests.unionByName(
                replayed_requests.withColumn("tick", greatest(tick, previous_tick))
            )
            features = compute_features_by_tick(
                requests, affected_windows.filter("resumes"), history
            )

        updated_features = materialize(features.filter(col("tick") > previous_tick))
        scores = apply_scorer(updated_features).withColumn(
            "provisional", expr("tick < window_end")
        )
        all_summaries = summaries.unionByName(
            updated_features.select(*summaries.columns)
        )
        recent_summaries = all_summaries.filter(
            col("tick") > _epoch_to_timestamp(max_tick - FIVE_MINUTES)
        )
        latest_summaries = top_k_per_key(
            recent_summaries, SESSION_WINDOW_KEY, [desc("summary.requests")]
        )
        run_concurrently(
            self.spark,
            lambda: self.scores.append(scores, batch_id),
            lambda: self.summaries.replace(latest_summaries, batch_id),
        )

    def _touched(self, requests: DataFrame, summaries: DataFrame) -> DataFrame:
        """Return affected windows and any ``summary``; ``resumes`` marks incremental updates."""
        in_order = expr(
            "unix_micros(first_ts) > summary.last_time AND first_tick >= tick"
        )
        return materialize(
            requests.groupBy(*SESSION_WINDOW_KEY)
            .agg(F.min("ts").alias("first_ts"), F.min("tick").alias("first_tick"))
            .join(summaries, list(SESSION_WINDOW_KEY), "left")
            .select(
                *SESSION_WINDOW_KEY,
                "summary",
                in_order.eqNullSafe(True).alias("resumes"),
            )
        )

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the scores for windows that start in ``time_range``."""
        return with_reason_text(self.scores.read(time_range))

    def enforceable(self, as_of: datetime) -> DataFrame:
        """Return the latest score for each window that had closed by ``as_of``.

        An open window looks slow and regular only because it is incomplete, so its scores are for
        display only.
        """
        as_of_range = TimeRange(end=as_of)
        closed_scores = (
            self.scores.read()
            .withColumn("ts", add_seconds("window_start", FIVE_MINUTES))
            .filter(as_of_range.covers("ts") & as_of_range.covers("tick"))
        )
        latest_scores = top_k_per_key(closed_scores, SESSION_WINDOW_KEY, [desc("tick")])
        return latest_scores.select(*SESSION_SORT_ORDER, "score", "reasons", "action")


class LateEvents(RequestFeedJob):
    """Writes requests that exceed their window's allowed lateness to a separate table.

    Lateness is based on broker arrival time, so a replay marks the same requests as late.
    """

    name = "late_events"

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
        *,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ) -> None:
        super().__init__(spark, options, broker)
        self.deadline = add_seconds("window_start", FIVE_MINUTES + lateness_seconds)
        self.late = self.table(
            "late_requests",
            _REQUEST_SCHEMA,
            one_pass=False,
            time="received_at",
            hourly=True,
        )
        self.windows = self.table(
            "windows",
            f"{_SESSION_WINDOW_SCHEMA}, on_time bigint, late bigint, cadence_std_ms double",
            time="window_start",
            hourly=True,
            key=SESSION_WINDOW_KEY,
        )

    def update(self, new_requests: DataFrame, batch_id: int) -> None:
        is_on_time = col("received_at") <= self.deadline
        requests = self.whole_windows(new_requests, batch_id).withColumn(
            "on_time", is_on_time
        )
        on_time_count = col("timed_requests")
        windows = compute_window_features(
            requests, replace(STANDARD_SPEC, timed="on_time")
        ).withColumns(
            {"on_time": on_time_count, "late": col("requests") - on_time_count}
        )
        self.append(
            batch_id,
            (self.windows, windows),
            (self.late, new_requests.filter(~is_on_time)),
        )

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the request counts for windows that start in ``time_range``."""
        return self.windows.read(time_range)


def stream_detect_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    scorer: Scorer = DETECTION_RULES,
    cuts: Cuts = STANDARD_THRESHOLDS,
    models: str | None = None,
    final_audit: str | None = None,
) -> DataFrame:
    """Emit one decision with reasons per session and five-minute window, plus an audit copy.

    The output tables and broker topics retain every numbered revision of a decision.
    ``final_audit`` is a new directory that receives only the latest revisions once the input ends.
    """
    scorer = with_promoted_models(spark, scorer, models)
    job = Detection(
        spark, options, create_broker(kafka_servers), scorer=scorer, cuts=cuts
    )
    decisions = job.run(data_dir)
    if final_audit:
        job.export_final(final_audit)
    return decisions


def stream_hybrid_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    model: str | None = None,
    scorer: Scorer = DETECTION_RULES,
    cuts: Cuts = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Score the live feed with an ensemble of the rules and an anomaly model.

    ``model`` is an output directory of ``score_anomaly``. If it cannot be loaded, scoring falls
    back to rules only. If it is omitted, the first run fits an isolation forest on the stored
    request log, and restarts reuse that forest.
    """
    options = replace(options, output=output_folder(spark, options.output))
    forest_table = get_forest_table(spark, options.output)
    if model is None and not forest_table.has_batches():
        features = compute_window_features(read_table(spark, data_dir, "cdn_log"))
        forest_table.replace(
            fit_forest(
                materialize(features.select(*SESSION_WINDOW_KEY, *INPUT_FEATURES))
            )
        )
    broker = create_broker(kafka_servers)
    model = model or options.output
    job = HybridDetection(spark, options, broker, model=model, scorer=scorer, cuts=cuts)
    return job.run(data_dir)


def stream_sliding_enforcement(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    scorer: Scorer = CONSERVATIVE_RULES,
    cuts: Cuts = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Rescore each session every thirty seconds and emit audited enforcement orders.

    Defaults to the conservative rules because these orders affect viewers directly.
    """
    job = SlidingEnforcement(
        spark, options, create_broker(kafka_servers), scorer=scorer, cuts=cuts
    )
    return job.run(data_dir)


def stream_early_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish provisional scores every ten seconds, instead of waiting for a window to close.

    These scores are for display and do not trigger enforcement. ``EarlyScores.enforceable``
    returns only the scores of closed windows.
    """
    return EarlyScores(spark, options, create_broker(kafka_servers)).run(data_dir)


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Count on-time and late requests per window, computing cadence from on-time requests only."""
    job = LateEvents(
        spark, options, create_broker(kafka_servers), lateness_seconds=lateness_seconds
    )
    return job.run(data_dir)
