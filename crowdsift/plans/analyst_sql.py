"""Ad hoc SQL queries over the source tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crowdsift.functions.times import DEFAULT_AS_OF, to_utc
from crowdsift.sources.tables import read_table

TABLES = (
    "cdn_log",
    "player_beacons",
    "chat_events",
    "edge_challenges",
    "decision_log",
    "enforcement_actions",
    "manual_reviews",
    "ip_asn",
)

# Per channel, count the sessions with CDN requests in the last 24 hours, how many of them sent no
# player beacons, and how many of those were never flagged by a scorer.
SILENT_SESSIONS_BY_CHANNEL = """
WITH watching AS (
    SELECT DISTINCT channel_id, session_id
    FROM cdn_log
    WHERE channel_id != '' AND session_id != ''
        AND ts BETWEEN :as_of - INTERVAL 24 HOURS AND :as_of
),
playing AS (SELECT DISTINCT session_id, true AS played FROM player_beacons),
stopped AS (SELECT DISTINCT session_id, true AS caught FROM decision_log WHERE action != 'count')
SELECT
    channel_id,
    count(*) AS sessions,
    count_if(played IS NULL) AS silent_sessions,
    count_if(played IS NULL AND caught IS NULL) AS silent_and_uncaught
FROM watching LEFT JOIN playing USING (session_id) LEFT JOIN stopped USING (session_id)
GROUP BY channel_id
"""


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = SILENT_SESSIONS_BY_CHANNEL,
    parameters: Mapping[str, object] | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run an ad hoc SQL query against the tables in ``TABLES``.

    ``:name`` markers are bound to ``parameters`` without string interpolation, and ``:as_of`` is
    always available. The statement runs as a subquery, so anything but a query is a syntax error.
    Tables are exposed as CTEs scoped to this statement.
    """
    table_names = [
        name for name in TABLES if re.search(rf"\b{name}\b", statement, re.IGNORECASE)
    ]
    query = f"SELECT * FROM (\n{statement.strip().removesuffix(';')}\n)"
    if table_names:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in table_names
        )
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return spark.sql(query, {"as_of": to_utc(as_of), **(parameters or {})}, **tables)
