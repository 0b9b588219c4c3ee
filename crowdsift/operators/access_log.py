"""Parser for the scoring service's HTTP access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    ltrim,
    regexp_replace,
    split,
    substr,
    substring_index,
    try_to_timestamp,
)

from crowdsift.functions.sharing import evaluate_once
from crowdsift.operators.skew import ensure_min_parallelism

_LOG_LINE_PATTERN = (
    r"\A *+\S++ - - \[\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}\] "
    r'"[^\s"]++ [^\s"]++ [^\s"]++" \d++ \d++ "[^"]*+" ".*" \d++(\.\d++)?\z'
)
_PATH_ID_PATTERN = "(/api/v1/(?:channels|sessions)/)[^/]+"


def parse_access_log(log_lines: DataFrame) -> DataFrame:
    """Parse ``ts``, ``endpoint``, ``status`` and ``seconds``, dropping malformed lines.

    The expected format is ``ADDRESS - - [TIME] "METHOD TARGET PROTOCOL" STATUS BYTES "REFERRER"
    "AGENT" SECONDS``. The endpoint is the method and path, with channel and session IDs
    normalized to ``{id}``.
    """
    tokens = col("words")
    timestamp = try_to_timestamp(
        concat(tokens[3], tokens[4]), lit("'['dd/MMM/yyyy:HH:mm:ssZ']'")
    )
    path = regexp_replace(
        substring_index(tokens[6], "?", 1), _PATH_ID_PATTERN, "$1{id}"
    )
    return (
        ensure_min_parallelism(log_lines)
        .filter(col("line").rlike(_LOG_LINE_PATTERN))
        .withColumn("words", evaluate_once(split(ltrim("line"), " ", 10)))
        .select(
            evaluate_once(timestamp).alias("ts"),
            concat_ws(" ", substr(tokens[5], lit(2)), path).alias("endpoint"),
            tokens[8].try_cast("double").alias("status"),
            substring_index(tokens[9], " ", -1).try_cast("double").alias("seconds"),
        )
        .filter(col("ts").isNotNull())
    )
