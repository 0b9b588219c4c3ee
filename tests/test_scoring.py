"""Test rule sets, ensembles and action thresholds against hand-calculated results."""

import pytest
from pyspark.sql.functions import array, col, lit

from crowdsift.functions.actions import INCIDENT_THRESHOLDS, Cuts, adjusted_viewers
from crowdsift.operators.enforcement import build_orders_from_scores
from crowdsift.operators.scoring import (
    CONSERVATIVE_RULES,
    DETECTION_RULES,
    REQUEST_RULES,
    Ensemble,
    RuleScorer,
    Scorer,
    apply_scorer,
)
from tests.support import decision, frame, values

# Boundary values for the detection rules; none of them triggers a rule.
BORDERLINE_FEATURES = {
    "reqs_per_min": 5.0,
    "unique_segments": 10,
    "cadence_std_ms": 20.0,
    "non200_rate": 0.1,
    "cmcd_bl_avg": 10_000.0,
    "cmcd_br_changes": 11,
    "ja4_rarity_score": 0.7,
    "asn_type": "residential",
    "referrer_entropy": 0.5,
}


@pytest.fixture
def verdict(spark):
    def score_features(scorer, **overrides):
        features = {
            name: lit(value)
            for name, value in {**BORDERLINE_FEATURES, **overrides}.items()
        }
        return apply_scorer(spark.range(1).withColumns(features), scorer).first()

    return score_features


@pytest.mark.parametrize(
    ("changes", "reasons", "score", "action"),
    [
        ({}, [], 0, "count"),
        ({"reqs_per_min": 20.0}, [], 0, "count"),
        ({"asn_type": "hosting"}, ["datacenter_asn"], 0.4, "suppress"),
        ({"cadence_std_ms": 19.9}, ["lockstep_cadence"], 0.3, "suppress"),
        ({"non200_rate": 0.11}, ["high_error_rate"], 0.2, "count"),
        ({"reqs_per_min": 20.2}, ["unusual_request_rate"], 0.15, "count"),
        ({"ja4_rarity_score": 0.9}, ["uncommon_ja4"], 0.25, "count"),
        ({"cmcd_bl_avg": 10_001.0}, ["cmcd_inconsistent"], 0.2, "count"),
        ({"cmcd_bl_avg": 10_001.0, "cmcd_br_changes": 10}, [], 0, "count"),
        ({"cmcd_bl_avg": None}, [], 0, "count"),
        ({"referrer_entropy": 0.49}, ["low_referrer_entropy"], 0.1, "count"),
        ({"unique_segments": 11}, ["impossible_segment_ratio"], 0.3, "suppress"),
    ],
)
def test_each_detection_rule_at_its_threshold(verdict, changes, reasons, score, action):
    row = verdict(DETECTION_RULES, **changes)
    assert (row.reasons, row.score, row.action) == (reasons, score, action)


def test_action_uses_unrounded_score(verdict):
    row = verdict(
        DETECTION_RULES, asn_type="hosting", cadence_std_ms=5.0, referrer_entropy=0.0
    )
    assert (row.score, row.action) == (0.8, "challenge")


def test_rule_sets_score_constant_cadence_differently(verdict):
    constant_cadence = {
        "cadence_std_ms": 0.0,
        "reqs_per_min": 60.0,
        "unique_segments": 30,
    }
    scorers = (DETECTION_RULES, REQUEST_RULES, CONSERVATIVE_RULES)
    assert [verdict(scorer, **constant_cadence).score for scorer in scorers] == [
        0.45,
        1.0,
        0.3,
    ]


class ErrorRateScorer(Scorer):
    version, confidence = "errors_v1", 0.5

    def risk(self):
        return col("non200_rate")

    def reasons(self):
        return array(lit("high_error_rate"), lit("any_errors"))


@pytest.mark.parametrize("scale", [1, 0.25])
def test_ensemble_accepts_custom_scorer_and_normalizes_weights(verdict, scale):
    row = verdict(
        Ensemble([(DETECTION_RULES, scale), (ErrorRateScorer(), 3 * scale)]),
        non200_rate=1.0,
    )
    assert row.score == pytest.approx(0.8)
    assert row.reasons == ["any_errors", "high_error_rate"]
    assert (row.confidence, row.model_version) == (0.5, "ensemble_2")


@pytest.mark.parametrize("weights", [[], [0], [2, -1]])
def test_ensemble_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Ensemble([(DETECTION_RULES, weight) for weight in weights])


def test_rule_scorer_from_config(verdict):
    rules = [
        {"reason": "slow", "weight": 1, "condition": "reqs_per_min < 6"},
        {
            "reason": "undecidable",
            "weight": 0.5,
            "condition": "nullif(reqs_per_min, 5) > 0",
        },
    ]
    row = verdict(
        RuleScorer.from_config({"rules": rules, "confidence": 1, "version": "mine"})
    )
    assert (row.score, row.reasons, row.model_version) == (1, ["slow"], "mine")
    assert verdict(RuleScorer([], 1, "none")).reasons == []


def test_thresholds_must_be_ascending():
    with pytest.raises(ValueError, match="rise"):
        Cuts(challenge=0.9, block=0.8)


def test_orders_use_custom_thresholds_and_durations(spark):
    decisions = frame(
        spark, "decision_log", [decision(score=s) for s in (0.0, 0.8, 0.9)]
    )
    orders = build_orders_from_scores(decisions, INCIDENT_THRESHOLDS, {"block": 3600})
    assert values(orders, "reason", "action", "duration_seconds") == [
        ("risk_score_0.000", "count", 300),
        ("risk_score_0.800", "challenge", 300),
        ("risk_score_0.900", "block", 3600),
    ]
    with pytest.raises(ValueError, match="ban"):
        build_orders_from_scores(decisions, durations={"ban": 1})


def test_adjusted_viewers_are_rounded_down_in_floating_point(spark):
    counts = spark.sql("FROM VALUES (800, 80), (0, 90) AS counts(counted, challenged)")
    assert values(counts.withColumn("adjusted", adjusted_viewers()), "adjusted") == [
        62,
        856,
    ]
