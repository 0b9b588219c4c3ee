"""Model registry that tracks trained classifiers and which one is serving."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from crowdsift.functions.times import timestamp_literal, to_utc
from crowdsift.models.classifier import LogisticScorer
from crowdsift.models.evaluation import EvaluationMetrics
from crowdsift.operators.scoring import DETECTION_RULES, Scorer
from crowdsift.sources.store import Table

logger = logging.getLogger(__name__)

_METRICS_SCHEMA = "validation_sessions bigint, auc double, precision double, recall double, fp_rate double"


class ModelRegistry:
    """Stores saved ``models`` and ``model_trials`` (one row per retraining run) under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        models_schema = f"model_version string, definition string, {_METRICS_SCHEMA}"
        trials_schema = (
            "trained_at timestamp, serving_version string, serving_auc double, "
            f"model_version string, {_METRICS_SCHEMA}, promoted boolean"
        )
        self._models = Table(
            spark, root, "models", models_schema, time=None, key=["model_version"]
        )
        self._trials = Table(spark, root, "model_trials", trials_schema, time=None)

    def save(self, model: LogisticScorer, quality: EvaluationMetrics) -> None:
        """Save a model and its validation metrics, keyed by model version."""
        model_row = self._models.row(
            model_version=model.version, definition=model.to_json(), **quality._asdict()
        )
        self._models.append(model_row)

    def load(self, version: str) -> LogisticScorer:
        """Load a saved model by version, raising ``KeyError`` if it does not exist."""
        model_row = self.models().filter(col("model_version") == version).first()
        if model_row is None:
            raise KeyError(f"no model {version} in {self._models.path}")
        return LogisticScorer.from_json(model_row["definition"])

    def models(self) -> DataFrame:
        """Return one row per saved model, with its definition and validation metrics."""
        return self._models.read()

    def trials(self) -> DataFrame:
        """Return one row per retraining run, with the serving model, challenger and outcome."""
        return self._trials.read()

    def last_trained(self) -> datetime | None:
        """Return the time of the latest retraining run, or ``None`` if there has been none."""
        return self.trials().agg(F.max("trained_at")).toArrow()[0][0].as_py()

    def promotions(self) -> list[tuple[datetime, str]]:
        """Return ``(trained_at, model_version)`` for each promoted model, oldest first."""
        promoted_trials = self.trials().filter("promoted").toArrow().to_pylist()
        return sorted(
            (trial["trained_at"], trial["model_version"]) for trial in promoted_trials
        )

    def serving(self, as_of: datetime | None = None) -> Scorer:
        """Return the last model promoted before ``as_of``, falling back to the detection rules."""
        versions = [
            version
            for trained_at, version in self.promotions()
            if not as_of or trained_at < to_utc(as_of)
        ]
        return self.load(versions[-1]) if versions else DETECTION_RULES

    def record_trial(
        self,
        trained_at: datetime,
        serving: tuple[Scorer, EvaluationMetrics],
        challenger: tuple[LogisticScorer, EvaluationMetrics],
        *,
        promoted: bool,
    ) -> None:
        """Save the challenger and the trial outcome. If promoted, it serves after ``trained_at``."""
        (serving_model, serving_metrics), (challenger_model, challenger_metrics) = (
            serving,
            challenger,
        )
        self.save(challenger_model, challenger_metrics)
        trial_row = self._trials.row(
            trained_at=to_utc(trained_at),
            serving_version=serving_model.version,
            serving_auc=serving_metrics.auc,
            model_version=challenger_model.version,
            promoted=promoted,
            **challenger_metrics._asdict(),
        )
        self._trials.append(trial_row)


class PromotedModelScorer(Scorer):
    """Point-in-time scorer that applies the last model promoted before each row's ``ts``.

    Falls back to ``rules`` before the first promotion and for any model that fails to load.
    """

    def __init__(
        self, registry: ModelRegistry, rules: Scorer = DETECTION_RULES
    ) -> None:
        self._registry, self._rules = registry, rules
        self.version = rules.version
        self.confidence = rules.confidence
        self._promotions = registry.promotions()
        self._terms = [
            (trained_at, self._loaded(version))
            for trained_at, version in self._promotions
        ]

    def _loaded(self, version: str) -> Scorer:
        try:
            return self._registry.load(version)
        except (
            PySparkException,
            Py4JJavaError,
            KeyError,
            TypeError,
            ValueError,
        ) as error:
            logger.warning(
                "Scoring by rules, as model %s cannot be loaded: %s", version, error
            )
            return self._rules

    def _in_force(
        self, build_expr: Callable[[datetime | None, Scorer], Column]
    ) -> Column:
        expr = build_expr(None, self._rules)
        for trained_at, scorer in self._terms:
            expr = when(
                col("ts") > timestamp_literal(trained_at),
                build_expr(trained_at, scorer),
            ).otherwise(expr)
        return expr

    def since(self) -> Column:
        """Return the training time of each row's serving model, or null before any promotion."""
        return self._in_force(lambda trained_at, _: lit(trained_at).cast("timestamp"))

    def risk(self) -> Column:
        return self._in_force(lambda _, scorer: scorer.risk())

    def reasons(self) -> Column:
        return self._in_force(lambda _, scorer: scorer.reasons())

    def score(self) -> Column:
        return self._in_force(lambda _, scorer: scorer.score())

    def verdict(self) -> dict[str, Column]:
        return super().verdict() | {
            "confidence": self._in_force(
                lambda _, scorer: lit(float(scorer.confidence))
            ),
            "model_version": self._in_force(lambda _, scorer: lit(scorer.version)),
        }

    def refreshed(self) -> Scorer:
        all_loaded = all(scorer is not self._rules for _, scorer in self._terms)
        if all_loaded and self._registry.promotions() == self._promotions:
            return self
        return PromotedModelScorer(self._registry, self._rules)


def with_promoted_models(
    spark: SparkSession, scorer: Scorer, registry_path: str | None
) -> Scorer:
    """Wrap ``scorer`` so that models promoted in ``registry_path``, if given, take precedence."""
    return (
        PromotedModelScorer(ModelRegistry(spark, registry_path), scorer)
        if registry_path
        else scorer
    )
