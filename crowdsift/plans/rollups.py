"""Rollups of the request log and decision table that can be queried instead of the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stack,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from crowdsift.functions.stats import thousandths
from crowdsift.functions.text import digits, is_non_empty, null_if_empty
from crowdsift.functions.times import DAY, HOUR, floor_time, utc_day, window_start
from crowdsift.operators.features import SESSION_KEY, SESSION_WINDOW_KEY
from crowdsift.runtime import output_folder
from crowdsift.sources.folders import Folder
from crowdsift.sources.store import Table
from crowdsift.sources.tables import read_table

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def viewer_5m_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate path, response time and buffer length metrics per session and five-minute window.

    No rows are dropped: null strings are treated as empty, and null or unparseable numbers as 0.
    """
    requests = read_table(spark, data_dir, "cdn_log").fillna("").fillna(0)
    buffer_len = digits(col("cmcd")["bl"])
    metrics = requests.groupBy(*SESSION_KEY, window_start()).agg(
        count("*").alias("reqs"),
        avg("ttfb_ms").alias("avg_ttfb_ms"),
        stddev_samp("ttfb_ms").alias("ttfb_std_ms"),
        count_if(col("status") != 200).alias("non200s"),
        avg(when(buffer_len < 2**32, buffer_len).otherwise(0)).alias("avg_buffer_len"),
        F.max(struct("ts", "request_id", "ja4"))["ja4"].alias("ja4_sample"),
    )
    # Count separately to avoid shuffling the other aggregation buffers with each distinct value.
    distinct_counts = requests.groupBy(*SESSION_KEY, window_start()).agg(
        count_distinct("path").alias("unique_segments"),
        count_distinct("referrer").alias("uniq_referrers"),
    )
    leading_cols = [*SESSION_WINDOW_KEY, "reqs", "unique_segments", "uniq_referrers"]
    remaining_cols = [name for name in metrics.columns if name not in leading_cols]
    return metrics.join(distinct_counts, list(SESSION_WINDOW_KEY)).select(
        *leading_cols, *remaining_cols
    )


class HourlyChannelStats:
    """Incremental channel statistics that stay exact across batches and late-arriving rows.

    The state holds partial sums per channel, hour and session. Unlike final averages and distinct
    counts, these can be merged in any order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = (
            "channel_id string, window_start timestamp, session_id string, decisions bigint, "
            "thousandths bigint, blocks bigint"
        )
        self._state = Table(
            spark,
            root,
            "hourly_channel_state",
            schema,
            time="window_start",
            order=SESSION_WINDOW_KEY,
        )

    def merge(self, decisions: DataFrame, batch: int) -> None:
        """Merge a batch of decisions into the state. Idempotent per batch number."""
        partial_sums = decisions.groupBy(*SESSION_KEY, window_start(HOUR)).agg(
            count("*").alias("decisions"),
            F.sum(thousandths()).alias("thousandths"),
            count_if(col("action") == "block").alias("blocks"),
        )
        self._state.append(partial_sums, batch)

    def totals(self) -> DataFrame:
        """Return exact totals per channel at ``hour`` and ``day`` grain, using only the state."""
        periods = stack(
            lit(2),
            lit("hour"),
            "window_start",
            lit("day"),
            floor_time("window_start", DAY),
        )
        return (
            self._state.read()
            .select("*", periods.alias("grain", "period"))
            .groupBy("grain", "channel_id", col("period").alias("window_start"))
            .agg(
                count_distinct("session_id").alias("unique_viewers"),
                F.sum("decisions").alias("decisions"),
                (F.sum("thousandths") / F.sum("decisions") / 1000).alias(
                    "avg_risk_score"
                ),
                F.sum("blocks").alias("blocked_sessions"),
            )
        )


def merge_hourly_channel_stats(
    spark: SparkSession, data_dir: str, *, batch: int, output: str | None = None
) -> DataFrame:
    """Merge a numbered batch of decisions into the hourly statistics and return exact totals."""
    stats = HourlyChannelStats(spark, output_folder(spark, output))
    stats.merge(read_table(spark, data_dir, "decision_log"), batch)
    return stats.totals()


def approx_viewer_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Estimate each channel's distinct sessions and IPs by day, month and all time.

    HyperLogLog sketches are stored per channel and day, and all periods are computed from those
    alone, so reach can still be reported after the raw log has expired.

    ``load`` identifies the input log and defaults to its folder URI. Different loads accumulate.
    When a load is reprocessed, each day uses its maximum request count and the union of its
    sessions and IPs across all runs.
    """
    load = load or Folder(spark, data_dir).uri
    sketch_table = Table(
        spark,
        output_folder(spark, output),
        "daily_reach",
        "channel_id string, day date, load string, requests bigint, sessions binary, "
        "addresses binary, checksum decimal(38,0)",
        time=None,
    )
    sketch_cols = {"sessions": "session_id", "addresses": "client_ip"}
    sketches = [
        hll_sketch_agg(null_if_empty(source), _SKETCH_PRECISION).alias(name)
        for name, source in sketch_cols.items()
    ]
    checksum = F.sum(xxhash64(*sketch_cols.values()).cast("decimal(28,0)")).alias(
        "checksum"
    )
    daily_sketches = (
        read_table(spark, data_dir, "cdn_log")
        .filter(is_non_empty("channel_id"))
        .groupBy("channel_id", utc_day("ts").alias("day"))
        .agg(lit(load).alias("load"), count("*").alias("requests"), *sketches, checksum)
    )
    sketch_table.append_missing(
        daily_sketches, ["channel_id", "day", "load", "checksum"]
    )
    periods = expr(
        "stack(3, 'day', string(day), 'month', left(string(day), 7), 'all', 'all')"
    )
    return (
        sketch_table.read()
        .groupBy("channel_id", "day", "load")
        .agg(
            F.max("requests").alias("requests"),
            *[hll_union_agg(c).alias(c) for c in sketch_cols],
        )
        .select("*", periods.alias("grain", "period"))
        .groupBy("channel_id", "grain", "period")
        .agg(
            F.sum("requests").alias("requests"),
            *[
                hll_sketch_estimate(hll_union_agg(c)).alias(f"approx_{c}")
                for c in sketch_cols
            ],
        )
    )
