"""A bot classifier trained on human-labelled sessions.

Spark ML fits a logistic regression. Only its coefficients are stored, so scoring is a column
expression that works in streaming queries and ensembles like any rule-based scorer.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from crowdsift.operators.scoring import DETECTION_RULES, Scorer
from crowdsift.operators.skew import lookup_join
from crowdsift.runtime import materialize

VALIDATION_PER_MILLE = 225
_REGULARIZATION = 0.05
_TOLERANCE = 1e-3
# Round away floating-point noise from distributed summation order, so training is reproducible.
_COEFFICIENT_DECIMALS = 6
_HEAVY_TAILED_FEATURES = (
    "reqs_per_min",
    "unique_segments",
    "avg_ttfb_ms",
    "cadence_std_ms",
    "cmcd_bl_avg",
    "cmcd_br_changes",
)
# Model inputs as SQL expressions over the ten features. The rule conditions supply thresholds.
FEATURE_EXPRESSIONS = (
    *[f"log1p(least(greatest({name}, 0), 1e12))" for name in _HEAVY_TAILED_FEATURES],
    "non200_rate",
    "ja4_rarity_score",
    "referrer_entropy",
    "asn_type = 'unknown'",
    *[rule.condition for rule in DETECTION_RULES.rules],
)


def _feature_column(term: str) -> Column:
    return coalesce(expr(term).cast("double"), lit(0.0))


@dataclass(frozen=True)
class LogisticScorer(Scorer):
    """A logistic model of the probability that a session window belongs to a bot."""

    intercept: float
    weights: Mapping[str, float]
    confidence: float = 0.8

    @property
    def version(self) -> str:
        """Version derived from a hash of the parameters, so identical models share a version."""
        return f"logistic_{hashlib.sha256(self.to_json().encode()).hexdigest()[:12]}"

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LogisticScorer:
        """Deserialize a model from the output of ``to_json``."""
        return cls(**json.loads(text))

    def risk(self) -> Column:
        margin = lit(self.intercept)
        for term, weight in self.weights.items():
            margin += _feature_column(term) * weight
        return 1 / (1 + exp(-margin))

    def reasons(self) -> Column:
        """Return the reasons for the detection rules that fire and have a positive model weight."""
        positive_reasons = [
            r.reason
            for r in DETECTION_RULES.rules
            if self.weights.get(r.condition, 0) > 0
        ]
        return array_intersect(
            DETECTION_RULES.reasons(), lit(positive_reasons).cast("array<string>")
        )


def with_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``is_bot`` label and a ``split`` of ``train``, ``validation`` or ``unlabelled``.

    The train/validation split hashes only the session id, so it is stable across training runs.
    """
    is_validation = pmod(xxhash64("session_id"), lit(1000)) < VALIDATION_PER_MILLE
    split = when(col("is_bot").isNull(), "unlabelled").when(is_validation, "validation")
    labelled = lookup_join(features, labels, "session_id", "left")
    return labelled.withColumn("split", split.otherwise("train"))


def fit_classifier(labelled: DataFrame) -> LogisticScorer:
    """Fit on the ``train`` split. If either class is missing, predict the smoothed bot rate.

    A session's total weight is the square root of its window count: a long session provides more
    evidence than a short one, but still has only one label.
    """
    train = labelled.filter("split = 'train'")
    weights = train.groupBy("session_id").agg((1 / sqrt(count("*"))).alias("weight"))
    examples = materialize(
        lookup_join(train, weights, "session_id").select(
            col("is_bot").cast("double").alias("label"),
            array_to_vector(array(*map(_feature_column, FEATURE_EXPRESSIONS))).alias(
                "features"
            ),
            "weight",
        )
    )
    bot_count, viewer_count = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (bot_count and viewer_count):
        return LogisticScorer(math.log((bot_count + 1) / (viewer_count + 1)), {})
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    model = estimator.fit(examples)
    coefficients = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    return LogisticScorer(
        round(model.intercept, _COEFFICIENT_DECIMALS),
        dict(zip(FEATURE_EXPRESSIONS, coefficients, strict=True)),
    )
