"""Scorers that map session features to a risk score, reason codes and an action.

Scorers only build column expressions, so multiple scorers can be evaluated in a single pass.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    expr,
    least,
    lit,
    sort_array,
    when,
)

from crowdsift.functions.actions import STANDARD_THRESHOLDS, Cuts
from crowdsift.functions.text import join_with_commas

VERDICT_COLUMNS = ("score", "confidence", "reasons", "action", "model_version")


class Scorer(ABC):
    """Base class for scorers. Subclass it to use a custom model in any scoring job."""

    version: str
    confidence: float

    @abstractmethod
    def risk(self) -> Column:
        """Return the raw risk score in [0, 1] that determines the action."""

    @abstractmethod
    def reasons(self) -> Column:
        """Return the array of reason codes that explain the risk score."""

    def score(self) -> Column:
        """Return the risk score written to the output."""
        return self.risk()

    def verdict(self) -> dict[str, Column]:
        """Return the expression for each verdict column except ``action``."""
        return {
            "score": self.score(),
            "confidence": lit(float(self.confidence)),
            "reasons": self.reasons(),
            "model_version": lit(self.version),
        }

    def refreshed(self) -> Scorer:
        """Return an up-to-date scorer. Streaming jobs call this before every micro-batch."""
        return self


class Rule(NamedTuple):
    """A rule that adds ``weight`` to the risk when the features match the SQL ``condition``."""

    reason: str
    weight: float
    condition: str


def fired_reasons(conditions: Sequence[tuple[str, str]]) -> Column:
    """Return the reasons of the matching ``(reason, SQL condition)`` pairs, in input order."""
    reasons = [when(expr(condition), reason) for reason, condition in conditions]
    return array_compact(array(*reasons).cast("array<string>"))


@dataclass(frozen=True)
class RuleScorer(Scorer):
    """Scorer that sums the weights of matching rules in list order, capped at 1.

    The sum is a 64-bit float and the action is chosen before rounding to ``decimals``. For example,
    0.4 + 0.3 + 0.1 is reported as 0.8 but falls just below the block threshold.
    """

    rules: Sequence[Rule]
    confidence: float
    version: str
    decimals: int | None = None

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> RuleScorer:
        """Build a scorer from a mapping keyed by field name, such as a parsed JSON config."""
        return cls(
            **{**config, "rules": tuple(Rule(**rule) for rule in config["rules"])}
        )

    def risk(self) -> Column:
        total_weight = lit(0.0)
        for rule in self.rules:
            total_weight += when(expr(rule.condition), float(rule.weight)).otherwise(
                0.0
            )
        return least(total_weight, lit(1.0))

    def reasons(self) -> Column:
        return fired_reasons([(rule.reason, rule.condition) for rule in self.rules])

    def score(self) -> Column:
        return (
            self.risk()
            if self.decimals is None
            else F.round(self.risk(), self.decimals)
        )


class Ensemble(Scorer):
    """Weighted mean of several scorers, with the union of their reasons and minimum confidence."""

    def __init__(self, members: Sequence[tuple[Scorer, float]]) -> None:
        weights = [weight for _, weight in members]
        if sum(weights) <= 0 or min(weights) < 0:
            raise ValueError(
                "an ensemble needs weights that are not negative and not all zero"
            )
        self.members = tuple(members)
        self.confidence = min(scorer.confidence for scorer, _ in members)
        self.version = f"ensemble_{len(members)}"

    def risk(self) -> Column:
        weighted_sum = sum(scorer.score() * weight for scorer, weight in self.members)
        return weighted_sum / sum(weight for _, weight in self.members)

    def reasons(self) -> Column:
        all_reasons = concat(*[scorer.reasons() for scorer, _ in self.members])
        return sort_array(array_distinct(all_reasons))


# Built-in rules, each defined by a reason code, a weight and a SQL condition.
_DATACENTER_RULE = Rule("datacenter_asn", 0.4, "asn_type = 'hosting'")
_LOCKSTEP_RULE = Rule("lockstep_cadence", 0.3, "cadence_std_ms < 20")
_ERROR_RATE_RULE = Rule("high_error_rate", 0.2, "non200_rate > 0.1")
_FINGERPRINT_RULE = Rule("uncommon_ja4", 0.25, "ja4_rarity_score > 0.7")
_TELEMETRY_RULE = Rule(
    "cmcd_inconsistent", 0.2, "cmcd_bl_avg > 10000 AND cmcd_br_changes > 10"
)
_REFERRER_RULE = Rule("low_referrer_entropy", 0.1, "referrer_entropy < 0.5")

DETECTION_RULES = RuleScorer(
    rules=(
        _DATACENTER_RULE,
        _LOCKSTEP_RULE,
        _ERROR_RATE_RULE,
        Rule("unusual_request_rate", 0.15, "reqs_per_min NOT BETWEEN 5 AND 20"),
        _FINGERPRINT_RULE,
        _TELEMETRY_RULE,
        _REFERRER_RULE,
        Rule("impossible_segment_ratio", 0.3, "unique_segments > 2 * reqs_per_min"),
    ),
    confidence=0.8,
    version="v2.0_advanced",
    decimals=3,
)
REQUEST_RULES = RuleScorer(
    rules=(
        _DATACENTER_RULE,
        _LOCKSTEP_RULE,
        _ERROR_RATE_RULE,
        Rule("unusual_request_rate", 0.15, "reqs_per_min NOT BETWEEN 3 AND 25"),
        _FINGERPRINT_RULE,
        _TELEMETRY_RULE,
        _REFERRER_RULE,
        Rule(
            "impossible_segment_ratio",
            0.3,
            "unique_segments > 3 * double(greatest(floor(reqs_per_min / 10), 1))",
        ),
        Rule("perfect_timing_pattern", 0.4, "cadence_std_ms = 0 AND reqs_per_min > 10"),
    ),
    confidence=0.8,
    version="v2.0_api",
    decimals=3,
)
CONSERVATIVE_RULES = RuleScorer(
    rules=(
        _DATACENTER_RULE,
        Rule("lockstep_cadence", 0.3, "cadence_std_ms < 10"),
        _ERROR_RATE_RULE,
        Rule("cmcd_inconsistent", 0.25, "cmcd_bl_avg > 10000 AND non200_rate > 0.05"),
    ),
    confidence=0.9,
    version="rules_v1.0",
)


def apply_scorer(
    features: DataFrame,
    scorer: Scorer = DETECTION_RULES,
    thresholds: Cuts = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Score each feature row and add the ``VERDICT_COLUMNS``."""
    scored = features.withColumns({"_risk": scorer.risk(), **scorer.verdict()})
    return scored.withColumn("action", thresholds.action("_risk")).drop("_risk")


def with_reason_text(decisions: DataFrame) -> DataFrame:
    """Format the ``reasons`` array as a comma-separated string for reports."""
    return decisions.withColumn("reasons", join_with_commas("reasons"))
