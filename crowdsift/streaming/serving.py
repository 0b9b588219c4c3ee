"""Pipelines that connect live detection to upstream retraining and downstream reporting."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crowdsift.functions.actions import (
    INCIDENT_THRESHOLDS,
    STANDARD_THRESHOLDS,
    Cuts,
    Incident,
)
from crowdsift.functions.times import ALL_TIME, DEFAULT_AS_OF, TimeRange, before
from crowdsift.models.registry import (
    PromotedModelScorer,
    ModelRegistry,
    with_promoted_models,
)
from crowdsift.operators.features import compute_window_features
from crowdsift.operators.scoring import DETECTION_RULES, Scorer, apply_scorer
from crowdsift.plans.dashboards import session_details
from crowdsift.plans.learning import retrain_and_promote
from crowdsift.runtime import run_concurrently, materialize, output_folder
from crowdsift.sources.folders import Folder
from crowdsift.sources.kafka import Broker, create_broker
from crowdsift.sources.schemas import SESSION_SORT_ORDER
from crowdsift.sources.store import Table
from crowdsift.sources.tables import event_table, live_decision_log, read_table
from crowdsift.streaming.detection import Detection
from crowdsift.streaming.job import DRAIN_OPTIONS, StreamOptions

# Standard thresholds, raised for an incident in the hour before the default report time.
CUTS_WITH_INCIDENT = Cuts(
    incidents=(
        Incident(before(DEFAULT_AS_OF, hours=1), DEFAULT_AS_OF, INCIDENT_THRESHOLDS),
    )
)
_UNROUNDED_RULES = replace(DETECTION_RULES, decimals=None)


class ReportedDetection(Detection):
    """Detection job that also maintains a data directory's ``decision_log`` table for reports."""

    name = "reported_detection"

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions = DRAIN_OPTIONS,
        broker: Broker | None = None,
        *,
        report_dir: str | None = None,
        scorer: Scorer = DETECTION_RULES,
        cuts: Cuts = STANDARD_THRESHOLDS,
    ) -> None:
        super().__init__(spark, options, broker, scorer=scorer, cuts=cuts)
        self.report_dir = report_dir or self.root
        self.log = self.own(live_decision_log(spark, self.report_dir))

    def sources(self, data_dir: str) -> list[DataFrame]:
        """Return the request stream, first seeding the decision table from ``data_dir`` if new."""
        self.claim_output()
        table_dir = Folder(self.spark, self.log.path)
        checkpoint_dir = Folder(self.spark, self.checkpoint)
        if not table_dir.exists():
            table_dir.write_text("_writer", checkpoint_dir.uri)
        if (
            not table_dir.exists("_writer")
            or table_dir.read_text("_writer") != checkpoint_dir.uri
        ):
            raise ValueError(
                f"{table_dir.path} was not started with the checkpoint {checkpoint_dir.path}"
            )
        if not self.log.is_seeded():
            history = read_table(self.spark, data_dir, "decision_log")
            self.log.seed(history.withColumn("revision", lit(None).cast("bigint")))
        return super().sources(data_dir)

    def outputs(self, decisions: DataFrame) -> list[tuple[Table, DataFrame]]:
        return [*super().outputs(decisions), (self.log, decisions)]


class PromotedDetection(Detection):
    """Scores with a ``PromotedModelScorer`` and records which model and thresholds applied."""

    name = "promoted_detection"
    details = "rule_score double, model_since timestamp, incident boolean"
    scorer: PromotedModelScorer

    def scored(self, features: DataFrame) -> DataFrame:
        return apply_scorer(features, self.scorer, self.cuts).withColumns(
            {
                "rule_score": DETECTION_RULES.risk(),
                "model_since": self.scorer.since(),
                "incident": self.cuts.in_incident(),
            }
        )

    def result(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.final(time_range)


def stream_detect_to_report(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    report_dir: str | None = None,
    scorer: Scorer = DETECTION_RULES,
    cuts: Cuts = STANDARD_THRESHOLDS,
    models: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write live detection results to the decision table and return session details from it.

    The table is ``decision_log`` in ``report_dir``, which defaults to the job's output directory.
    It is seeded from the table in ``data_dir``, and the seeded rows are never replaced. Any report
    can use ``report_dir`` as its data directory while the job runs, and reads revised decisions
    without duplicates.
    """
    scorer = with_promoted_models(spark, scorer, models)
    broker = create_broker(kafka_servers)
    job = ReportedDetection(
        spark, options, broker, report_dir=report_dir, scorer=scorer, cuts=cuts
    )
    job.run(data_dir)
    return session_details(spark, job.report_dir, as_of=as_of)


def score_with_promoted_model(
    spark: SparkSession,
    data_dir: str,
    *,
    options: StreamOptions = DRAIN_OPTIONS,
    kafka_servers: str | None = None,
    cuts: Cuts = CUTS_WITH_INCIDENT,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Retrain, then score the stored log and live stream with point-in-time models and thresholds.

    Each window is scored by the latest model promoted before the window ends, falling back to the
    rules if there is none or it cannot be loaded. The stream picks up new promotions as they occur.
    Decisions for the stored log are written to ``decision_log``, and every decision records the
    version of its scorer.
    """
    root = output_folder(spark, options.output)
    retrain_and_promote(spark, data_dir, output=root, as_of=as_of)
    scorer = PromotedModelScorer(ModelRegistry(spark, root), _UNROUNDED_RULES)
    broker = create_broker(kafka_servers)
    job = PromotedDetection(
        spark, replace(options, output=root), broker, scorer=scorer, cuts=cuts
    )
    features = compute_window_features(read_table(spark, data_dir, "cdn_log"))
    scored_log = job.scored(features.withColumnRenamed("window_end", "ts"))

    def write_log_decisions() -> DataFrame:
        decisions = materialize(scored_log)
        event_table(spark, root, "decision_log").merge(decisions, SESSION_SORT_ORDER)
        return decisions

    def select_output(source: str, decisions: DataFrame) -> DataFrame:
        decision_cols = ["rule_score", "model_since", "score", "incident", "action"]
        return decisions.select(
            lit(source).alias("source"), *SESSION_SORT_ORDER, *decision_cols
        )

    log_decisions, live_decisions = run_concurrently(
        spark, write_log_decisions, lambda: job.run(data_dir)
    )
    return select_output("log", log_decisions).unionByName(
        select_output("live", live_decisions)
    )
