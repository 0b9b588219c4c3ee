"""Test output tables for idempotent writes, crash recovery and partition overwrites."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from crowdsift.functions.times import DAY, TimeRange, utc_day
from crowdsift.sources.batches import Batch, select_batches_to_compact, live
from crowdsift.sources.folders import Folder
from crowdsift.sources.store import Table
from crowdsift.sources.tables import event_table, read_table
from tests.support import (
    T,
    at,
    crash_on_call,
    list_data_files,
    decision,
    frame,
    merging_every,
    values,
)

SCHEMA = "ts timestamp, session_id string, score double"


@pytest.fixture
def rows(spark):
    def make_decisions_df(*specs):
        records = [
            decision(days * DAY, session_id=name, score=score)
            for days, name, score in specs
        ]
        return frame(spark, "decision_log", records)

    return make_decisions_df


@pytest.fixture
def table(spark, tmp_path):
    return lambda **layout: Table(spark, str(tmp_path), "scores", SCHEMA, **layout)


def test_unwritten_table_is_empty(table):
    assert table().read().dtypes == [
        tuple(field.split()) for field in SCHEMA.split(", ")
    ]
    assert table().read().isEmpty()


@pytest.mark.parametrize(
    "layout", [{}, {"time": None}, {"hourly": True, "file_format": "json"}]
)
def test_append_is_idempotent_per_batch_id(table, rows, layout):
    for batch_id in (0, 1, 1, 0):
        table(**layout).append(rows((0, "a", batch_id), (-1, "b", batch_id)), batch_id)
    assert values(table(**layout).read(), "score") == [0, 0, 1, 1]
    assert values(table(**layout).read(before=1), "score") == [0, 0]


def test_retry_completes_write_interrupted_between_partitions(table, rows, tmp_path):
    three_days_df = rows((0, "a", 0), (-1, "b", 0), (-2, "c", 0))
    with crash_on_call(Folder, "publish", 2), pytest.raises(OSError):
        table().seed(three_days_df)
    assert table().read().count() == 1
    table().seed(three_days_df)
    assert values(table().read(), "session_id") == ["a", "b", "c"]
    assert not list(tmp_path.rglob("_staging*"))


def test_replace_preserves_other_partitions_and_existing_files(table, rows, tmp_path):
    table().append(rows((0, "old", 0), (-1, "kept", 0)))
    existing_files = list_data_files(tmp_path)
    table().replace(rows((0, "new", 0)))
    table().append(rows((0, "later", 0)))
    assert values(table().read(), "session_id") == ["kept", "later", "new"]
    assert existing_files < list_data_files(tmp_path)
    (superseded_path,) = table().superseded()
    assert superseded_path.endswith("dt=2024-02-01/batch=0000000001")


def test_append_missing_preserves_source_duplicates(table, rows):
    table().append_missing(rows((0, "a", 0), (0, "a", 0)))
    table().append_missing(rows((0, "a", 0), (0, "a", 0), (0, "a", 0), (-1, "b", 0)))
    table().append_missing(rows((0, "a", 1), (0, "c", 1)), ["session_id"])
    assert values(table().read(), "session_id") == ["a", "a", "a", "b", "c"]


def test_keyed_table_returns_latest_revision_before_and_after_compaction(table, rows):
    keyed_table = table(key=["session_id"], hourly=True)
    for batch_id in (9, 10):
        keyed_table.append(
            rows((0, "a", batch_id), (0, f"only {batch_id}", 0)), batch_id
        )
    expected = [("a", 10), ("only 10", 0), ("only 9", 0)]
    assert values(keyed_table.read(), "session_id", "score") == expected
    keyed_table.compact(T.date())
    assert len(keyed_table.read().inputFiles()) == 1
    assert values(keyed_table.read(), "session_id", "score") == expected
    keyed_table.append(rows((0, "a", 11)), 11)
    assert values(keyed_table.read(), "session_id", "score") == [
        ("a", 11),
        *expected[1:],
    ]


def test_snapshots_can_be_empty_and_cleanup_skips_previous_runs(table, rows, tmp_path):
    table(time=None).replace(rows((0, "from an earlier run", 0)))
    previous_run_files = list_data_files(tmp_path)
    snapshot_table = table(time=None, keep_seconds=0)
    for _ in range(3):
        snapshot_table.replace(rows())
    assert snapshot_table.read().isEmpty()
    assert previous_run_files <= list_data_files(tmp_path)
    assert len(snapshot_table.superseded()) == 2


def test_superseded_snapshot_stays_readable_during_retention_period(table, rows):
    snapshot_table = table(time=None)
    snapshot_table.replace(rows((0, "held", 0)))
    snapshot_df = snapshot_table.read()
    for _ in range(12):
        snapshot_table.replace(rows())
    assert values(snapshot_df, "session_id") == ["held"]


def test_compaction_bounds_folder_count_for_a_day_of_ten_second_batches():
    active_batches, max_active = [], 0
    for batch_id in range(8_640):
        if to_compact := select_batches_to_compact(active_batches, max_merges=2):
            active_batches = live(
                [
                    *active_batches,
                    Batch.named(f"batch={Batch.merging(to_compact).label}"),
                ]
            )
        active_batches.append(Batch(batch_id, batch_id))
        max_active = max(max_active, len(active_batches))
    assert [
        n for batch in active_batches for n in range(batch.first, batch.last + 1)
    ] == [*range(8_640)]
    assert max_active < 70


@pytest.mark.parametrize("followed", [False, True])
def test_compaction_preserves_rows_and_cleans_up_only_without_consumers(
    table, rows, followed
):
    keyed_table = table(
        key=["session_id"], streamed=True, followed=followed, keep_seconds=0
    )
    with merging_every(2):
        for batch_id in (0, 1, 2, 3, 4, 4, 5):
            keyed_table.append(
                rows((0, "a", batch_id), (0, f"only {batch_id}", batch_id)), batch_id
            )
    assert values(keyed_table.read(), "score") == [0, 1, 2, 3, 4, 5, 5]
    assert values(keyed_table.read(before=5), "score") == [0, 1, 2, 3, 4, 4]
    assert len(keyed_table.read().inputFiles()) == 3
    assert len(keyed_table.superseded()) == (6 if followed else 0)


def test_late_row_lookup_reads_only_matching_window(spark, table):
    def make_decisions_df(*offsets):
        return frame(spark, "decision_log", [decision(seconds) for seconds in offsets])

    table().append(make_decisions_df(*range(-2_400, 300, 150)))
    same_window_df = table().read_beside(make_decisions_df(-2_399, 10))
    assert values(same_window_df, "ts") == [at(-2_400), at(-2_250), at(0), at(150)]


def test_time_range_prunes_partitions_and_files_are_sorted(spark, rows, tmp_path):
    input_df = rows((0, "b", 0), (0, "a", 0), (-1, "c", 0), (-3, "d", 0), (400, "e", 0))
    event_table(spark, str(tmp_path), "decision_log").append(input_df)
    recent_df = read_table(spark, str(tmp_path), "decision_log", TimeRange(at(-60), T))
    (file,) = recent_df.inputFiles()
    assert pq.ParquetFile(file).read()["session_id"].to_pylist() == ["a", "b"]


def test_time_range_prunes_externally_written_partitions(spark, rows, tmp_path):
    input_df = rows((0, "a", 0), (-3, "b", 0)).withColumn("dt", utc_day(col("ts")))
    input_df.write.partitionBy("dt").parquet(f"{tmp_path}/decision_log.parquet")
    # Corrupt the out-of-range partition so the read fails unless it is pruned.
    Path(tmp_path, "decision_log.parquet/dt=2024-01-29/part-9.parquet").write_text(
        "damaged"
    )
    recent_df = read_table(
        spark, str(tmp_path), "decision_log", TimeRange.last(T, hours=1)
    )
    assert values(recent_df, "session_id") == ["a"]
