"""Test that query plans avoid unnecessary reads and distribute hot keys across tasks."""

import json
import re
from collections import Counter, defaultdict
from functools import partial
from os import SEEK_END
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    timestamp_micros,
    timestamp_seconds,
    udf,
    unix_micros,
    when,
    xxhash64,
)

from crowdsift.cli import Job, discover_jobs
from crowdsift.functions.times import DAY
from crowdsift.operators.ip_ranges import with_asn_info
from crowdsift.operators.privacy import DeletionList
from crowdsift.operators.skew import broadcast_if_small, lookup_join, filter_by_keys
from crowdsift.runtime import shared_folder
from crowdsift.sources.schemas import SESSION_SORT_ORDER, LAYOUTS
from crowdsift.sources.store import Table
from crowdsift.sources.tables import read_table
from tests.support import (
    T,
    add_files,
    assert_rows_equal,
    beacon,
    list_data_files,
    decision,
    order,
    request,
    review,
    settings_of,
    values,
)

ROWS = 90_000
HALF_HOT_KEY_ROWS = ROWS / 3 / 2
BUSY_DAY_ROWS = 4_000
TASK_END_PREFIX = b'{"Event":"SparkListenerTaskEnd"'
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.files.minPartitionNum": 8,
}


def get_query_plan(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write synthetic tables: a third of the rows share a session, another third are identical."""
    data_dir = tmp_path_factory.mktemp("skewed")
    bucket = col("id") % 3
    event_id = when(bucket == 0, 0).otherwise(col("id"))

    def to_string(column):
        return column.cast("string")

    df = spark.range(ROWS, numPartitions=8).select(
        timestamp_micros(unix_micros(lit(T)) - event_id * 40_000).alias("ts"),
        when(bucket < 2, "hot")
        .otherwise(to_string(event_id % 5_000))
        .alias("session_id"),
        when(bucket < 2, "hot").otherwise(to_string(event_id % 50)).alias("channel_id"),
        *[
            to_string(event_id).alias(name)
            for name in ("request_id", "referrer", "viewer_id")
        ],
        when(bucket < 2, to_string(event_id)).otherwise("gateway").alias("client_ip"),
        concat(event_id, lit(".ts")).alias("path"),
        when(event_id % 2 == 0, "stall_start")
        .otherwise("stall_end")
        .alias("event_type"),
        (event_id % 1_000 / 1_000).alias("score"),
        array(lit("x")).alias("reasons"),
        lit("block").alias("action"),
        lit("pass").alias("outcome"),
    )
    for name in ("cdn_log", "decision_log", "edge_challenges", "player_beacons"):
        df.write.parquet(f"{data_dir}/{name}.parquet")
    blocks = [order(-DAY, session_id="hot", duration_seconds=2 * DAY)]
    reviews = [review("bot", -DAY, "hot")]
    ranges = [{"ip_start": "10.0.0.0", "ip_end": "10.9.0.0", "asn": 1}]
    return add_files(
        data_dir, manual_reviews=reviews, enforcement_actions=blocks, ip_asn=ranges
    )


@pytest.fixture
def rows_shuffled(spark, skewed_dir):
    """Return a job runner that reports shuffle records read per task, grouped by stage."""

    def measure_shuffle_reads(job: Job, data_dir: str = skewed_dir) -> list[list[int]]:
        (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        with event_log.open("rb") as events, settings_of(spark, CLUSTER_LIKE_CONF):
            events.seek(0, SEEK_END)
            job(spark, data_dir).write.save(format="noop", mode="append")
            spark._jsc.sc().listenerBus().waitUntilEmpty()
            tasks = [
                json.loads(line) for line in events if line.startswith(TASK_END_PREFIX)
            ]
        reads_by_stage = defaultdict(list)
        for task in tasks:
            read_metrics = task.get("Task Metrics", {}).get("Shuffle Read Metrics", {})
            reads_by_stage[task["Stage ID"]].append(
                read_metrics.get("Total Records Read", 0)
            )
        return list(reads_by_stage.values())

    return measure_shuffle_reads


@pytest.mark.parametrize(
    "name",
    [
        "block_compliance",
        "bot_farm_profiles",
        "challenge_pass_rates",
        "channel_features",
        "channel_report",
        "correlate_sessions",
        "dedup_cdn_log",
        "detection_alerts",
        "multi_horizon_features",
        "player_session_analytics",
        "review_queue",
        "score_enriched_sessions",
        "session_details",
        "session_timeline",
        "sliding_session_features",
        "viewer_5m_extended",
    ],
)
def test_each_task_reads_less_than_half_of_hot_key_rows(rows_shuffled, name):
    assert 0 < max(map(max, rows_shuffled(discover_jobs()[name]))) < HALF_HOT_KEY_ROWS


@pytest.fixture
def busy_day_dir(tmp_path):
    """Write synthetic tables with a high-volume, one-session day and a low-volume day in one file."""
    hot_rows = [
        request(-3_600 - 20 * n, request_id=str(n), cmcd={"br": "1"})
        for n in range(BUSY_DAY_ROWS)
    ]
    normal_rows = [request(-3 * DAY + 60 * n, session_id=str(n)) for n in range(50)]
    empty_tables = dict.fromkeys(
        ["player_beacons", "chat_events", "edge_challenges", "decision_log"], []
    )
    with patch(
        "crowdsift.operators.skew.ROWS_PER_SLICE", BUSY_DAY_ROWS // 40, create=True
    ):
        yield add_files(
            tmp_path / "input", cdn_log=[*hot_rows, *normal_rows], **empty_tables
        )


@pytest.mark.parametrize(
    "name",
    ["pseudonymize_events", "cmcd_backfill", "apply_retention", "store_event_tables"],
)
def test_skewed_day_from_one_file_is_written_by_multiple_tasks(
    rows_shuffled, busy_day_dir, name
):
    assert (
        0
        < max(map(max, rows_shuffled(discover_jobs()[name], busy_day_dir)))
        < BUSY_DAY_ROWS / 4
    )


@pytest.mark.parametrize("sorted_by", [SESSION_SORT_ORDER, ("ts",)])
def test_write_sorts_rows_and_splits_only_skewed_days(
    spark, busy_day_dir, tmp_path, sorted_by
):
    add_files(
        Path(busy_day_dir),
        cdn_log=2 * [request(ts=None), request(-3_600, session_id=None)],
    )
    df = read_table(spark, busy_day_dir, "cdn_log")
    table = Table(
        spark, str(tmp_path), "copy", LAYOUTS["cdn_log"].schema, order=sorted_by
    )
    with settings_of(spark, CLUSTER_LIKE_CONF):
        table.append(df)
    assert_rows_equal(table.read(), df)
    assert len(list_data_files(f"{table.path}/dt=2024-01-29")) == 1
    skewed_day_files = list_data_files(f"{table.path}/dt=2024-01-31")
    assert len(skewed_day_files) > 8
    for file in skewed_day_files:
        keys = pq.ParquetFile(file).read(list(sorted_by)).drop_null()
        assert keys == keys.sort_by([(name, "ascending") for name in sorted_by])


@pytest.fixture
def largest_task(spark, rows_shuffled, tmp_path):
    """Return a job runner that reports the maximum shuffle records read by any task.

    The runner supplies the rows as one input file and asserts that the job stores them all.
    """

    def measure_max_shuffle_read(job_name: str, table: str, rows: list[dict]) -> int:
        tables = dict.fromkeys(LAYOUTS, ()) | {table: rows}
        data_dir = add_files(tmp_path / "input", **tables)
        output = tmp_path / "output"
        with patch("crowdsift.operators.skew.ROWS_PER_SLICE", len(rows) // 40):
            stages = rows_shuffled(
                partial(discover_jobs()[job_name], output=str(output)), data_dir
            )
        (table_path,) = output.rglob(f"{table}.parquet")
        assert_rows_equal(
            *(
                read_table(spark, str(root), table)
                for root in (table_path.parent, data_dir)
            )
        )
        return max(map(max, stages))

    return measure_max_shuffle_read


@pytest.mark.parametrize("session", ["replayed", None])
def test_backfill_splits_skewed_minute_of_one_session(largest_task, session):
    hot_rows = [
        request(n / 100, session_id=session, cmcd={"br": "1"})
        for n in range(BUSY_DAY_ROWS)
    ]
    assert 0 < largest_task("cmcd_backfill", "cdn_log", hot_rows) < BUSY_DAY_ROWS / 4


def test_retention_splits_skewed_minute_of_one_session(largest_task):
    hot_rows = [request(request_id=str(n)) for n in range(BUSY_DAY_ROWS)]
    assert 0 < largest_task("apply_retention", "cdn_log", hot_rows) < BUSY_DAY_ROWS / 4


def test_retention_splits_null_timestamp_beacons_differing_only_in_data_column(
    largest_task,
):
    hot_rows = [
        beacon(ts=None, data={"segment_sn": str(n), "bytes": None})
        for n in range(BUSY_DAY_ROWS)
    ]
    assert (
        0
        < largest_task("apply_retention", "player_beacons", hot_rows)
        < BUSY_DAY_ROWS / 4
    )


@pytest.mark.parametrize("table", ["cdn_log", "chat_events"])
def test_store_event_tables_splits_skewed_minute_of_one_channel(largest_task, table):
    hot_rows = [request(n / 100, session_id=None) for n in range(BUSY_DAY_ROWS)]
    assert 0 < largest_task("store_event_tables", table, hot_rows) < BUSY_DAY_ROWS / 4


@pytest.mark.parametrize("table", ["cdn_log", "decision_log"])
def test_store_event_tables_splits_duplicate_rows(largest_task, table):
    hot_rows = BUSY_DAY_ROWS * [
        decision(cmcd={"sid": "s", "br": None}, reasons=["b", "a"])
    ]
    normal_rows = [decision(n * 60, session_id=None) for n in range(-70, 10)]
    assert (
        0
        < largest_task("store_event_tables", table, [*hot_rows, *normal_rows])
        < BUSY_DAY_ROWS / 4
    )


def test_duplicates_are_split_when_skewed_in_only_one_partition(
    spark, rows_shuffled, tmp_path
):
    ids = spark.range(BUSY_DAY_ROWS, numPartitions=50).union(
        spark.range(101, numPartitions=1)
    )
    df = ids.select(timestamp_seconds(col("id") % 2).alias("ts"))
    table = Table(spark, str(tmp_path), "times", "ts timestamp")
    with patch("crowdsift.operators.skew.ROWS_PER_SLICE", 100):
        stages = rows_shuffled(lambda *_: table.append(df) or table.read())
    assert_rows_equal(table.read(), df)
    assert 0 < max(map(max, stages)) < BUSY_DAY_ROWS / 4


def test_low_volume_session_stays_in_one_file_when_hot_session_is_split(
    spark, tmp_path
):
    hot_rows = [request(n / 100) for n in range(BUSY_DAY_ROWS)]
    normal_rows = [request(n, session_id="quiet") for n in range(50)]
    df = read_table(
        spark, add_files(tmp_path, cdn_log=[*hot_rows, *normal_rows]), "cdn_log"
    )
    table = Table(
        spark,
        str(tmp_path),
        "copy",
        LAYOUTS["cdn_log"].schema,
        order=SESSION_SORT_ORDER,
    )
    with settings_of(spark, CLUSTER_LIKE_CONF), patch(
        "crowdsift.operators.skew.ROWS_PER_SLICE", 100
    ):
        table.append(df)
    parts = [
        pq.ParquetFile(file).read(["session_id"])
        for file in list_data_files(table.path)
    ]
    file_counts = Counter(
        session for part in parts for session in part[0].unique().to_pylist()
    )
    assert file_counts["quiet"] == 1 and file_counts["s"] > 8


def test_one_pass_write_evaluates_each_row_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda x: call_count.add(1) or x, "bigint")
    df = spark.range(10, numPartitions=1).select(
        timestamp_seconds(counting_udf("id")).alias("ts")
    )
    Table(spark, str(tmp_path), "times", "ts timestamp", one_pass=True).append(df)
    assert call_count.value == 10


def test_erasure_without_broadcast_splits_hot_session(rows_shuffled):
    def mark_for_deletion(spark, data_dir):
        beacons = read_table(spark, data_dir, "player_beacons")
        deletion_list = DeletionList(beacons, beacons, broadcast_bytes=0)
        return deletion_list.mark(read_table(spark, data_dir, "cdn_log"))

    assert 0 < max(map(max, rows_shuffled(mark_for_deletion))) < HALF_HOT_KEY_ROWS


def test_range_join_without_broadcast_splits_hot_ip_block(rows_shuffled):
    def enrich_with_asn(spark, data_dir):
        requests = read_table(spark, data_dir, "cdn_log").withColumn(
            "client_ip", lit("10.0.0.1")
        )
        return with_asn_info(requests, read_table(spark, data_dir, "ip_asn"), 0)

    assert 0 < max(map(max, rows_shuffled(enrich_with_asn))) < HALF_HOT_KEY_ROWS


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, capsys):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(ROWS, numPartitions=8).select(
        join_key, xxhash64("id").alias("value")
    )
    with settings_of(spark, CLUSTER_LIKE_CONF):
        joined = lookup_join(df, df.groupBy("key").count(), "key")
        assert len(joined.toArrow()) == ROWS
    assert "skew=true" in get_query_plan(joined, capsys)


def test_broadcasts_only_when_measured_size_is_within_threshold(spark, capsys):
    for threshold, expected in ((10_000, True), (100, False)):
        joined = spark.range(10**9).join(
            broadcast_if_small(spark.range(100), threshold), "id"
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined, capsys)) == expected


def test_filter_by_keys_returns_same_rows_above_and_below_threshold(spark):
    for threshold in (10_000, 100):
        filtered = filter_by_keys(
            spark.range(500), spark.range(100).union(spark.range(5)), "id", threshold
        )
        assert values(filtered, "id") == list(range(100))


def test_channel_report_scans_log_once_and_filters_before_aggregating(
    spark, sample_dir, capsys
):
    nodes = get_query_plan(
        discover_jobs()["channel_report"](spark, sample_dir), capsys, "simple"
    ).splitlines()
    (scan_index,) = [
        i for i, node in enumerate(nodes) if "FileScan" in node and "asn" in node
    ]
    downstream = [
        node
        for node in nodes[:scan_index]
        if re.search("Join|Aggregate|Exchange", node)
    ]
    assert "LeftSemi" in downstream[-1] and "partial_count" in downstream[-2]


def test_scoring_stays_in_jvm_and_pushes_down_time_filter(spark, sample_dir, capsys):
    plan = get_query_plan(discover_jobs()["audience_count"](spark, sample_dir), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|collect_(list|set)", plan)
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(ts" in filters for filters in pushed_filters
    )
    assert not re.search("ReadSchema: .*(user_agent|query|client_ip)", plan)


def test_message_json_is_parsed_once_with_pruned_schema(spark, sample_dir, capsys):
    plan = get_query_plan(
        discover_jobs()["feed_health_alerts"](spark, sample_dir), capsys, "simple"
    )
    assert plan.count("from_json") == 1 and "user_agent" not in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a SparkSession on a cluster with no checkpoint directory.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
