"""Storage, retention, backup and export jobs. None of them modifies its source data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    when,
)

from crowdsift.functions.stats import total
from crowdsift.functions.times import (
    DEFAULT_AS_OF,
    TimeRange,
    before,
    timestamp_literal,
    to_utc,
    utc_day,
)
from crowdsift.operators.scoring import with_reason_text
from crowdsift.runtime import run_concurrently, output_folder
from crowdsift.sources.exports import FORMATS, read_export, write_export
from crowdsift.sources.schemas import validate_schema
from crowdsift.sources.tables import event_table, read_table

STORED_TABLES = ("cdn_log", "chat_events", "edge_challenges", "decision_log")
RAW_EVENT_TABLES = ("cdn_log", "player_beacons", "chat_events", "edge_challenges")
EXPORTED_TABLES = ("decision_log", "enforcement_actions")
DEFAULT_RESTORE_POINT = datetime(2024, 1, 31, 14, 30, tzinfo=UTC)


def for_each_table(
    spark: SparkSession, table_names: Iterable[str], job: Callable[[str], DataFrame]
) -> DataFrame:
    """Run a job on each table concurrently and union the reports, tagged with ``table_name``."""

    def run_job(name: str) -> DataFrame:
        return job(name).select(lit(name).alias("table_name"), "*")

    reports = run_concurrently(spark, *[partial(run_job, name) for name in table_names])
    return reduce(DataFrame.unionByName, reports)


def _time_range_aggregates(
    min_alias: str = "first_ts", max_alias: str = "last_ts"
) -> list[Column]:
    return [F.min("ts").alias(min_alias), F.max("ts").alias(max_alias)]


def store_event_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the event and decision tables, partitioned by day and sorted by entity and time.

    Input that fails schema validation is rejected. Only the partitions present in the input are
    overwritten. Returns summary statistics for each stored partition.
    """
    root = output_folder(spark, output)

    def store_table(name: str) -> DataFrame:
        validate_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)
        table = event_table(spark, root, name)
        table.replace(read_table(spark, data_dir, name))
        entity_count = count_distinct(table.order[0]).alias("entities")
        by_day = table.read().groupBy(utc_day("ts").alias("dt"))
        return by_day.agg(
            count("*").alias("row_count"), entity_count, *_time_range_aggregates()
        )

    return for_each_table(spark, STORED_TABLES, store_table)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    event_days: int = 90,
    hot_decision_months: int = 6,
    decision_years: int = 7,
) -> DataFrame:
    """Expire old raw events, and move old decisions to cold storage until they also expire.

    Retained rows are written to ``hot`` and ``cold`` in a folder named after ``as_of``, so reruns
    are idempotent. Rows with a null timestamp have no known age and stay hot. Returns row counts
    per table and tier, with retained rows counted from the written output.
    """
    root = f"{output_folder(spark, output)}/{to_utc(as_of):%Y%m%dT%H%M%S}"

    def has_reached_age(**age: int) -> Column:
        return col("ts") <= timestamp_literal(before(as_of, **age))

    def apply_table_retention(name: str) -> DataFrame:
        if name in RAW_EVENT_TABLES:
            tier_expr = when(has_reached_age(days=event_days), "expired")
            tiers = ["hot"]
        else:
            tier_expr = when(has_reached_age(months=12 * decision_years), "expired")
            tiers = ["hot", "cold"]
            tier_expr = tier_expr.when(
                has_reached_age(months=hot_decision_months), "cold"
            )
        df = read_table(spark, data_dir, name).withColumn(
            "tier", tier_expr.otherwise("hot")
        )
        tiered_df = df.filter("tier = 'expired'").select("tier", "ts")
        for tier in tiers:
            table = event_table(spark, f"{root}/{tier}", name)
            table.seed(df.filter(col("tier") == tier))
            tiered_df = tiered_df.unionByName(
                table.read().select(lit(tier).alias("tier"), "ts")
            )
        time_range_aggs = _time_range_aggregates("oldest_ts", "newest_ts")
        return tiered_df.groupBy("tier").agg(
            count("*").alias("row_count"), *time_range_aggs
        )

    return for_each_table(
        spark, [*RAW_EVENT_TABLES, "decision_log"], apply_table_retention
    )


def restore_decisions_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    backup: str | None = None,
    point: datetime = DEFAULT_RESTORE_POINT,
    output: str | None = None,
) -> DataFrame:
    """Run a point-in-time restore of the decision table from a backup.

    A full backup is taken first, unless ``backup`` already contains one. The restored table is
    written to a folder named after the restore point.
    """
    backup_table = event_table(spark, output_folder(spark, backup), "decision_log")
    if not backup_table.is_seeded():
        backup_table.seed(read_table(spark, data_dir, "decision_log"))
    root = f"{output_folder(spark, output)}/{to_utc(point):%Y%m%dT%H%M%S.%f}"
    restored_table = event_table(spark, root, "decision_log")
    restored_table.seed(backup_table.read(TimeRange(end=point)))
    return with_reason_text(restored_table.read())


def export_table(
    spark: SparkSession, data_dir: str, *, table: str, file_format: str, target: str
) -> DataFrame:
    """Export one table as JSON, CSV or Parquet to a new folder.

    Reads the export back and returns control totals that the recipient can use to verify it.
    """
    df = read_table(spark, data_dir, table)
    write_export(df, file_format, target)
    null_count = sum(col(name).isNull().cast("int") for name in df.columns)
    string_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "array<string>")
    ]
    return read_export(spark, file_format, target, df.schema).agg(
        lit(file_format).alias("file_format"),
        count("*").alias("row_count"),
        total(null_count).alias("null_cells"),
        total(length(concat_ws("", *string_cols))).alias("text_chars"),
        *(_time_range_aggregates() if "ts" in df.columns else []),
    )


def export_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export decisions and enforcement orders in all three formats, one folder for each."""
    root = output_folder(spark, output)

    def export_all_formats(name: str) -> DataFrame:
        export = partial(export_table, spark, data_dir, table=name)
        jobs = [
            partial(export, file_format=fmt, target=f"{root}/{name}/{fmt}")
            for fmt in FORMATS
        ]
        return reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))

    return for_each_table(spark, EXPORTED_TABLES, export_all_formats)
