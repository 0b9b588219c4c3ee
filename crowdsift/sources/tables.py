"""Batch and streaming readers for the input tables in a data directory.

A table lives at ``<data_dir>/<name>.parquet`` and can be a single file, a directory of files, or a
table written by another crowdsift job, so one job's ``output`` can be the next job's ``data_dir``.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from crowdsift.functions.times import ALL_TIME, TimeRange, to_utc
from crowdsift.sources.batches import FULL_SUFFIX, Batch
from crowdsift.sources.folders import Folder
from crowdsift.sources.schemas import SESSION_SORT_ORDER, LAYOUTS
from crowdsift.sources.store import Table

# Limit the micro-batch size so that a backlog is processed in batches the cluster can cache.
_BATCH_BYTES_PER_CORE = 256 << 20
_BATCH_FILE_PATTERN = r"/(dt=[^/]+)/batch=(\d+)([^/]*)/[^/]+$"


def event_table(
    spark: SparkSession, root: str, name: str, *extra_columns: str
) -> Table:
    """Return an input table definition, partitioned by UTC day and sorted by entity and time."""
    layout = LAYOUTS[name]
    schema = ", ".join([layout.schema, *extra_columns])
    return Table(spark, root, name, schema, order=layout.order, followed=True)


def live_decision_log(spark: SparkSession, root: str) -> Table:
    """Return the live decision table, where a later ``revision`` supersedes earlier ones."""
    return replace(
        event_table(spark, root, "decision_log", "revision bigint"),
        key=SESSION_SORT_ORDER,
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Read rows with ``ts`` in ``time_range`` using the declared schema and partition pruning."""
    table = event_table(spark, data_dir, name)
    if table.has_batches():
        source_table = (
            live_decision_log(spark, data_dir) if table.is_revised() else table
        )
        return source_table.read(time_range).select(*table.columns)
    df = spark.read.schema(table.schema).parquet(table.path)
    if time_range != ALL_TIME:
        df = df.filter(time_range.covers("ts"))
    if time_range.start and "dt" in df.columns:
        df = df.filter(col("dt") >= to_utc(time_range.start).date())
    if time_range.end and "dt" in df.columns:
        df = df.filter(col("dt") <= to_utc(time_range.end).date())
    return df.select(*table.columns)


def _get_initial_batches(table: Table, checkpoint: str | None) -> list[str]:
    """Return the overwrite and compacted batch directories live when the stream first started."""
    manifest_name = f"{table.name}-at-start.json"
    checkpoint_dir = Folder(table.spark, checkpoint) if checkpoint else None
    if checkpoint_dir and checkpoint_dir.exists(manifest_name):
        return json.loads(checkpoint_dir.read_text(manifest_name))
    live_batches = table.live_batches().items()
    batch_dirs = [
        b.folder(partition)
        for partition, batches in live_batches
        for b in batches
        if not b.is_plain
    ]
    if checkpoint_dir:
        checkpoint_dir.write_text(manifest_name, json.dumps(batch_dirs))
    return batch_dirs


def _is_new(initial_batches: list[str]) -> Column:
    """Build a predicate that skips superseded or duplicate files and fails on a later overwrite."""
    path = col("_metadata.file_path")
    partition, batch_id, suffix = (
        regexp_extract(path, _BATCH_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    high_water_marks = {
        part: Batch.named(name).last
        for part, name in (f.split("/") for f in initial_batches)
    }
    high_water_mark = from_json(
        lit(json.dumps(high_water_marks)), "map<string,bigint>"
    )[partition]
    initial_dirs = from_json(lit(json.dumps(initial_batches)), "array<string>")
    is_initial_batch = array_contains(
        initial_dirs, concat(partition, lit("/batch="), batch_id, suffix)
    )
    error_message = concat(
        path, lit(" replaces rows that were streamed already; start a new stream")
    )
    return (
        when(batch_id.try_cast("bigint") <= high_water_mark, is_initial_batch)
        .when(suffix == FULL_SUFFIX, raise_error(error_message))
        .otherwise(suffix == "")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the table's current snapshot, followed by any rows appended later.

    A stream cannot retract rows, so it fails if a date partition it has read is overwritten, and
    tables of revised decisions are rejected. The initial batches are recorded in ``checkpoint``.
    """
    table = event_table(spark, data_dir, name)
    if table.is_revised():
        raise ValueError(
            f"{table.path} revises its rows, which a stream would count twice"
        )
    reader = spark.readStream.schema(LAYOUTS[name].schema).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    folder = Folder(spark, table.path)
    if folder.is_file():
        return reader.parquet(
            f"{data_dir}/{{{name}.parquet}}"
        )  # A single file requires a glob.
    df = reader.parquet(table.path)
    if folder.children(prefix="[!_.]") and not table.has_batches():
        return df
    return df.filter(_is_new(_get_initial_batches(table, checkpoint))).select(
        *table.columns
    )


def read_access_log(
    spark: SparkSession, data_dir: str, text_path: str | None = None
) -> DataFrame:
    """Read access log lines from text files if a path is given, otherwise from the log table."""
    if text_path:
        return spark.read.text(text_path).select(col("value").alias("line"))
    return read_table(spark, data_dir, "api_access_log")
