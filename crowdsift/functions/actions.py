"""Enforcement actions, their risk thresholds and the audience metrics derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, count_if, floor, lit, when

from crowdsift.functions.text import ColumnOrName, column
from crowdsift.functions.times import timestamp_literal

# Actions in order of increasing severity, mapped to their count columns in reports.
ACTIONS = {
    "count": "counted",
    "suppress": "suppressed",
    "challenge": "challenged",
    "block": "blocked",
}
# Challenge outcomes, from best to worst.
OUTCOMES = ("pass", "unsolved", "fail")
# Fraction of challenged sessions that audience metrics assume are real viewers.
ASSUMED_PASS_RATE = 0.7


class Incident(NamedTuple):
    """A threshold override for the half-open interval ``[start, end)``."""

    start: datetime
    end: datetime
    cuts: Cuts

    def holds(self) -> Column:
        """Check whether a row's ``ts`` falls within the incident."""
        return (col("ts") >= timestamp_literal(self.start)) & (
            col("ts") < timestamp_literal(self.end)
        )


@dataclass(frozen=True)
class Cuts:
    """Minimum risk score for each action. If incidents overlap, the last takes precedence."""

    suppress: float = 0.3
    challenge: float = 0.5
    block: float = 0.8
    incidents: tuple[Incident, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.suppress <= self.challenge <= self.block <= 1:
            raise ValueError(f"cuts must rise within 0 to 1: {self}")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> Cuts:
        """Build thresholds from a config keyed by field name, with ISO 8601 incident times."""
        incidents = tuple(
            Incident(
                *map(datetime.fromisoformat, (i["start"], i["end"])), cls(**i["cuts"])
            )
            for i in config.get("incidents", ())
        )
        return cls(**{**config, "incidents": incidents})

    def action(self, risk: ColumnOrName) -> Column:
        """Return the most severe action whose threshold the risk score meets."""
        risk = column(risk)
        action = (
            when(risk >= self.block, "block")
            .when(risk >= self.challenge, "challenge")
            .when(risk >= self.suppress, "suppress")
            .otherwise("count")
        )
        for incident in self.incidents:
            action = when(incident.holds(), incident.cuts.action(risk)).otherwise(
                action
            )
        return action

    def in_incident(self) -> Column:
        """Check whether a row's ``ts`` falls within any incident."""
        return reduce(
            or_, [incident.holds() for incident in self.incidents], lit(False)
        )


STANDARD_THRESHOLDS = Cuts()
INCIDENT_THRESHOLDS = Cuts(challenge=0.7, block=0.9)


def action_severity() -> Column:
    """Return the rank of ``action`` as ``severity``; higher is more severe."""
    return array_position(lit(list(ACTIONS)), col("action")).alias("severity")


def outcome_severity() -> Column:
    """Return the rank of ``outcome`` as ``severity``; higher is worse."""
    return array_position(lit(list(OUTCOMES)), col("outcome")).alias("severity")


def is_enforced() -> Column:
    """Check whether ``action`` is visible to the viewer (challenge or block)."""
    return col("action").isin("challenge", "block")


def action_counts(action: ColumnOrName = "action") -> list[Column]:
    """Return the ``counted``, ``suppressed``, ``challenged`` and ``blocked`` aggregates."""
    return [
        count_if(column(action) == name).alias(label) for name, label in ACTIONS.items()
    ]


def adjusted_viewers() -> Column:
    """Return ``counted`` plus the ``challenged`` sessions expected to pass, rounded down."""
    return col("counted") + floor(col("challenged") * ASSUMED_PASS_RATE)
