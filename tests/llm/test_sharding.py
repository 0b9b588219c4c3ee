"""The shuffle is a deterministic permutation that distributes rows evenly across shards."""

from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crowdsift.llm.jobs import shard_places
from crowdsift.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.support import make_doc, documents, table
from tests.support import add_files, assert_rows_equal, list_data_files, values


def permutation(spark, count, seed=0):
    positions_df = spark.range(count).select(permute_index(col("id"), count, seed))
    return positions_df.toArrow().column(0).to_numpy()


def test_cycle_walking_permutes_any_count(spark):
    counts = [1, 2, 3, 5, 7, 16, 17, 31, 1_025]
    permuted_dfs = [
        spark.range(n).select(lit(n), permute_index(col("id"), n)) for n in counts
    ]
    combined_df = reduce(DataFrame.union, permuted_dfs).toDF("count", "place")
    assert values(combined_df, "count", "place") == [
        (n, position) for n in counts for position in range(n)
    ]


def test_indices_beyond_32_bits_stay_in_range(spark):
    count = 10**13 + 7
    tail_df = spark.range(count - 500, count).withColumn(
        "place", permute_index(col("id"), count)
    )
    positions = values(tail_df, "place")
    assert (
        len(set(positions)) == 500
        and 0 <= positions[0] < count / 20 < positions[-1] < count
    )


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds(spark):
    positions = permutation(spark, 10_007)
    reseeded_positions = permutation(spark, 10_007, seed=1)
    for reference in (
        np.arange(len(positions)),
        np.roll(positions, 1),
        reseeded_positions,
    ):
        assert abs(np.corrcoef(positions, reference)[0, 1]) < 0.05
    assert 0.03 < np.mean(positions[1:] % 24 == positions[:-1] % 24) < 0.055


def test_shard_assignment_follows_row_number_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [make_doc(7 * i - 100, "copy" if i % 3 else f"text {i}") for i in range(500)]
    sharded_df = assign_shards(documents(spark, rows), 6, seed=3)
    assert_rows_equal(
        assign_shards(documents(spark, rows[::-1]).repartition(5), 6, seed=3),
        sharded_df,
    )
    positions = [
        6 * slot + shard
        for _, shard, slot in values(sharded_df, "doc_id", "shard", "slot")
    ]
    assert positions == permutation(spark, 500, seed=3).tolist()

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in enumerate([84, 84, 83, 83, 83, 83]):
        files = sorted(list_data_files(tmp_path / f"shards/shard={shard}"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_report_includes_sizes_and_checksums(spark, tmp_path):
    report_df = shard_places(
        spark, add_files(tmp_path, documents=table([None, "123456789", "é"]))
    )
    assert values(
        report_df, "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    ) == [
        (0, 8, 0, "rows", 0, None),
        (1, 17, 0xCBF43926, "rows", 0, None),
        (2, 10, 0x0E048D3E, "rows", 0, None),
    ]
    assert values(report_df, "shard") == [0, 1, 2]
