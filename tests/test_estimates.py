"""Test that approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit
from crowdsift.functions.times import DAY, add_seconds
from crowdsift.plans.dashboards import approx_score_quantiles
from crowdsift.plans.monitoring import api_latency_percentiles
from crowdsift.plans.rollups import approx_viewer_reach
from tests.support import (
    T,
    add_files,
    list_data_files,
    collect_records,
    request,
    run_duckdb_sql,
    values,
)


def assert_quantiles(estimates, sorted_values):
    assert estimates == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        assert sorted_values[0] <= estimate <= sorted_values[-1]
        assert bisect_left(sorted_values, estimate) <= (quantile + 0.01) * len(
            sorted_values
        )
        assert bisect_right(sorted_values, estimate) >= (quantile - 0.01) * len(
            sorted_values
        )


def index_by_key(table, num_key_columns):
    rows = [tuple(row.values()) for row in table]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_score_quantiles_are_within_error_bounds(spark, data_dir):
    reference_sql = "SELECT channel_id, ts::DATE, list(score ORDER BY score) FROM decision_log GROUP BY ALL"
    expected = index_by_key(run_duckdb_sql(reference_sql, data_dir).to_pylist(), 2)
    actual = index_by_key(collect_records(approx_score_quantiles(spark, data_dir)), 2)
    assert actual.keys() == expected.keys()
    for key, (scores,) in expected.items():
        count, *estimates = actual[key]
        assert count == len(scores)
        assert_quantiles(estimates, scores)


def assert_reach(spark, data_dir, output=None):
    reference_sql = """
        SELECT channel_id, grain, if(width = 0, 'all', left(ts::VARCHAR, width)), count(*),
            count(DISTINCT nullif(session_id, '')), count(DISTINCT nullif(client_ip, ''))
        FROM cdn_log, (VALUES ('day', 10), ('month', 7), ('all', 0)) AS grains(grain, width)
        WHERE channel_id <> '' GROUP BY ALL
    """
    expected = index_by_key(run_duckdb_sql(reference_sql, data_dir).to_pylist(), 3)
    actual = index_by_key(
        collect_records(approx_viewer_reach(spark, data_dir, output=output)), 3
    )
    assert actual.keys() == expected.keys()
    for key, (request_count, *distinct_counts) in expected.items():
        assert actual[key][0] == request_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_reach_is_within_error_bounds(spark, data_dir):
    assert_reach(spark, data_dir)


def test_reach_sketches_stay_small_at_high_cardinality(spark, tmp_path):
    spark.range(600_000).select(
        add_seconds(lit(T), col("id") % 3 * -DAY).alias("ts"),
        lit("ch").alias("channel_id"),
        (col("id") % 250_000).cast("string").alias("session_id"),
        lit("").alias("client_ip"),
    ).write.parquet(f"{tmp_path}/cdn_log.parquet")
    assert_reach(spark, str(tmp_path), f"{tmp_path}/reach")
    assert (
        sum(file.stat().st_size for file in list_data_files(tmp_path / "reach"))
        < 3 * 2 * 16_384
    )


def test_reach_is_preserved_after_raw_log_expires(spark, tmp_path):
    rows_before_expiry = [
        request(-DAY, session_id="a"),
        request(0, session_id="b"),
        request(1, session_id="c"),
    ]
    rows_after_expiry = [rows_before_expiry[-1], request(DAY, session_id="a")]
    for name, rows in (("whole", rows_before_expiry), ("aged", rows_after_expiry)):
        data_dir = add_files(tmp_path / name, cdn_log=rows)
        reach_df = approx_viewer_reach(
            spark, data_dir, output=f"{tmp_path}/reach", load="one log"
        )
    assert values(reach_df.filter("grain = 'all'"), "requests", "approx_sessions") == [
        (4, 3)
    ]


def test_reach_merges_multiple_logs_idempotently(spark, tmp_path):
    data_dirs = [
        add_files(
            tmp_path / name,
            cdn_log=[request(session_id=f"{name}{n}") for n in range(count)],
        )
        for name, count in (("east", 30), ("west", 20))
    ]
    for data_dir in (*data_dirs, data_dirs[0]):
        reach_df = approx_viewer_reach(spark, data_dir, output=f"{tmp_path}/reach")
    assert values(reach_df.filter("grain = 'day'"), "requests", "approx_sessions") == [
        (50, 50)
    ]
