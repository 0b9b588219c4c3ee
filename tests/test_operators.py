"""Compare distributed operators with brute-force results on inputs sized to force partitioning."""

import math
from collections import Counter
from ipaddress import IPv4Address
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, timestamp_seconds

from crowdsift.operators.alerts import AlertRule, find_alerts
from crowdsift.operators.arrival_features import compute_features_by_tick
from crowdsift.operators.components import find_components_by_shared_value
from crowdsift.operators.features import FEATURES, compute_window_features
from crowdsift.operators.ip_ranges import with_asn_info
from crowdsift.operators.ordered import asof_join, exact_percentile
from crowdsift.operators.skew import expand_copies, with_global_rank, subtract_rows
from crowdsift.operators.smoothing import WARMUP_SAMPLES, with_moving_average
from tests.support import assert_rows_equal, at, frame, request, settings_of, values


def make_df(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(data) for name, data in columns.items()})
    )


def reference_ewma(speeds):
    averages = [0]
    for speed in speeds:
        ewma = 0.7 * averages[-1] + 0.3 * speed
        averages.append(math.floor(ewma) + (ewma % 1 >= 0.5) if averages[-1] else speed)
    return averages[1:]


@pytest.mark.parametrize("chunk_samples", [WARMUP_SAMPLES, 250, 10_000])
def test_chunked_ewma_matches_sequential_ewma(spark, chunk_samples):
    rng = Random(1)
    sessions = {
        "short": [1000, 2000, 500],
        "noisy": [rng.randint(0, 90_000) for _ in range(1_000)],
        # The rounded EWMA converges just above or below a constant speed, depending on history.
        "from above": [9_000] + [500] * 900,
        "from below": [1] + [500] * 900,
        "late start": [0] * 400 + [70_000] + [0] * 400,
        "huge": [2**62, 2**55] + [2**60] * 700,
    }
    expected = sorted(
        (session_id, position, speed, average)
        for session_id, speeds in sessions.items()
        for position, (speed, average) in enumerate(
            zip(speeds, reference_ewma(speeds)), start=1
        )
    )
    session_ids, positions, speeds, _ = zip(*rng.sample(expected, len(expected)))
    samples = make_df(spark, session_id=session_ids, position=positions, kbps=speeds)
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        smoothed = with_moving_average(samples, chunk_samples)
        assert (
            values(smoothed, "session_id", "position", "kbps", "avg_kbps") == expected
        )
    assert reference_ewma(sessions["short"]) == [1000, 1300, 1060]


def test_incremental_features_match_full_recomputation_at_every_tick(spark):
    rng = Random(2)
    rows = [
        request(
            rng.randint(0, 700) / 10,
            request_id=rng.choice([None, "a", "b"]),
            resp_bytes=rng.randint(1, 25),
            path=f"{rng.randint(0, 90)}.ts",
            referrer=rng.choice(["", "x", "x", "y"]),
            ja4=rng.choice([None, "bot", "t" * 20]),
            asn=rng.choice([None, 1, 16509]),
            cmcd={"br": rng.choice(["1", "2", "auto", str(2**63 - 1), str(-(2**63))])},
        )
        for _ in range(300)
    ]
    requests = frame(spark, "cdn_log", rows).withColumn(
        "tick", timestamp_seconds("resp_bytes")
    )
    cutoffs = requests.select(col("tick").alias("cutoff")).distinct()
    snapshots = requests.join(cutoffs, col("tick") <= col("cutoff"))
    expected = compute_window_features(
        snapshots.withColumn("session_id", col("cutoff").cast("string"))
    )
    # Use Arrow batches much smaller than a slice so its series state must carry across batches.
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = compute_features_by_tick(requests).withColumn(
            "session_id", col("tick").cast("string")
        )
        assert_rows_equal(
            *[df.select("session_id", *FEATURES) for df in (actual, expected)]
        )


def test_connected_components_of_long_chains_and_large_stars(spark):
    shuffled = Random(3).sample(range(1_000, 1_200), 200)
    chains = [range(200), shuffled]
    edges = [
        (node, f"chain {chain_id}, link {position + offset}")
        for chain_id, chain in enumerate(chains)
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(node, "gateway") for node in range(2_000, 2_500)] * 2 + [
        (9_999, "alone")
    ]
    nodes, traits = zip(*edges)
    result = find_components_by_shared_value(
        make_df(spark, id=nodes, trait=traits), "id", "trait"
    )
    assert Counter(values(result, "component")) == {0: 200, 1_000: 200, 2_000: 500}
    assert all(
        node // 1_000 * 1_000 == root
        for node, root in values(result, "id", "component")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_asn_lookup_selects_narrowest_range_with_and_without_broadcast(
    spark, broadcast_bytes
):
    rng = Random(4)
    starts = [rng.randrange(300_000) for _ in range(150)]
    ranges = [
        (start, start + rng.randrange(2 ** rng.randint(1, 17))) for start in starts
    ]
    addresses = [
        max(bound + step, 0) for pair in ranges for bound in pair for step in (-1, 0, 1)
    ]

    def lookup_asn(address):
        matches = [
            (b - a, a, asn) for asn, (a, b) in enumerate(ranges) if a <= address <= b
        ]
        return min(matches)[2] if matches else None

    asn_rows = [
        {
            "ip_start": str(IPv4Address(start)),
            "ip_end": str(IPv4Address(end)),
            "asn": asn,
        }
        for asn, (start, end) in enumerate(ranges)
    ]
    requests = [request(client_ip=str(IPv4Address(ip)), asn=ip) for ip in addresses]
    result = with_asn_info(
        frame(spark, "cdn_log", requests),
        frame(spark, "ip_asn", asn_rows),
        broadcast_bytes,
    )
    assert values(result, "asn", "range_asn") == [
        (ip, lookup_asn(ip)) for ip in sorted(addresses)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_across_empty_buckets(spark, forward):
    rng = Random(5)
    query_times = [rng.randrange(0, 3_000, 10) for _ in range(200)]
    events = [(rng.randrange(500, 2_500, 250), rng.randrange(9)) for _ in range(20)]
    sign = -1 if forward else 1

    def find_match(query_ts):
        candidates = [
            (sign * ts, value) for ts, value in events if sign * ts <= sign * query_ts
        ]
        return max(candidates)[1] if candidates else None

    left = make_df(spark, key=["k"] * 200, asked=query_times, ts=map(at, query_times))
    event_times, event_values = zip(*events)
    right = make_df(spark, key=["k"] * 20, ts=map(at, event_times), value=event_values)
    joined = asof_join(left, right, ["key"], "ts", forward=forward)
    assert values(joined, "asked", "match.value") == [
        (ts, find_match(ts)) for ts in sorted(query_times)
    ]


def test_exact_percentile_interpolates_like_numpy(spark):
    rng = Random(6)
    groups = {
        n: [rng.randint(-40, 40) ** 3 for _ in range(n)] for n in (1, 2, 21, 22, 500)
    }
    keys, numbers = zip(
        *[(key, value) for key, group in groups.items() for value in group]
    )
    result = exact_percentile(
        make_df(spark, key=keys, value=numbers), "key", "value", 95, 1_000
    )
    expected = {key: np.percentile(group, 95) for key, group in groups.items()}
    assert dict(values(result, "key", "percentile")) == pytest.approx(expected)


def test_global_rank_is_consecutive_across_partitions(spark):
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        ranked = with_global_rank(spark.range(1_000), [desc("id")])
    assert ranked.rdd.getNumPartitions() > 1
    assert values(ranked, "id", "position") == [(i, 1_000 - i) for i in range(1_000)]


def test_expand_copies_distributes_large_counts_across_partitions(spark):
    copies = expand_copies(make_df(spark, copies=[-1, 0, 1, 10, 11, 95]), block=10)
    expected = [(count, copy + 1) for count in (1, 10, 11, 95) for copy in range(count)]
    assert values(copies, "copies", "copy") == expected
    tasks = copies.withColumn("task", spark_partition_id()).filter("copies = 95")
    assert len(set(values(tasks, "task"))) > 1


def test_subtract_rows_handles_duplicates_and_nulls(spark):
    result = subtract_rows(
        make_df(spark, x=[1, 1, 1, 2, None, None]), make_df(spark, x=[1, None, 3])
    )
    assert values(result, "x") == [None, 1, 1, 2]


def test_alert_spans_midnight_and_ends_at_gap(spark):
    midnight_offset = -45
    rates = {-2: 0.2, -1: 0.9, 0: 0.3, 2: 0.5, 3: 0.5, 4: None, 5: 0.5, 6: 0.5, 7: 0.1}
    minutes = {offset: at((midnight_offset + offset) * 60) for offset in rates}
    series = make_df(spark, minute=minutes.values(), rate=rates.values())
    alerts = find_alerts(series, [AlertRule("high", "rate", 0.1, hold_minutes=2)])
    assert values(alerts, *alerts.columns) == [
        ("high", minutes[-2], minutes[0], minutes[0], 0.9)
    ]
