"""Isolation forest anomaly detection: sessions isolated by few random splits are anomalous.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Spark draws each tree's sample from
all rows, builds the trees in parallel and scores in Arrow batches. All randomness comes from a
hash or a fixed seed, so the same input always produces the same forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crowdsift.operators.features import SESSION_WINDOW_KEY
from crowdsift.operators.scoring import Scorer, fired_reasons
from crowdsift.operators.skew import top_k_per_key
from crowdsift.sources.store import Table

INPUT_FEATURES = (
    "reqs_per_min",
    "cadence_std_ms",
    "non200_rate",
    "ja4_rarity_score",
    "cmcd_bl_avg",
    "referrer_entropy",
)
NUM_TREES = 100
SAMPLES_PER_TREE = 256
MAX_DEPTH = 8
# Trees use a binary heap layout: the root is node 1, and node n has children 2n and 2n + 1.
_NODE_SLOTS_PER_TREE = 2 ** (MAX_DEPTH + 1)
_NODE_SCHEMA = "tree bigint, node bigint, input bigint, threshold double, path double"
_EXPLANATION_RULES = (
    ("low_cadence_variance", "cadence_std_ms < 20"),
    ("uncommon_ja4", "ja4_rarity_score > 0.8"),
    ("elevated_error_rate", "non200_rate > 0.05"),
)


def _input_columns() -> list[Column]:
    """Clamp and cast features to float32, which removes rounding noise from summation order."""
    float_max = float(np.finfo(np.float32).max)
    return [
        greatest(least(name, lit(float_max)), lit(-float_max)).cast("float").alias(name)
        for name in INPUT_FEATURES
    ]


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of additional splits to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow_tree(sample: pa.Table) -> pa.Table:
    """Build a tree with random splits. A leaf's ``path`` is relative to the average path length."""
    tree = sample["tree"][0].as_py()
    seed = sample["seed"][0].as_py()
    rng = np.random.default_rng([seed, tree])
    points = np.column_stack(
        [sample[name].to_numpy() for name in INPUT_FEATURES]
    ).astype(np.float64)
    depth_limit = math.ceil(math.log2(len(points)))
    avg_length = _average_path_length(len(points))
    nodes, stack = [], [(1, points)]
    while stack:
        node, node_points = stack.pop()
        depth = node.bit_length() - 1
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == depth_limit or not splittable_features.size:
            path_length = (
                (depth + _average_path_length(len(node_points))) / avg_length
                if avg_length
                else 1.0
            )
            nodes.append((tree, node, 0, math.inf, path_length))
            continue
        feature = int(splittable_features[rng.integers(splittable_features.size)])
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        is_above = node_points[:, feature] > threshold
        nodes.append((tree, node, feature, threshold, 0.0))
        stack += [
            (2 * node, node_points[~is_above]),
            (2 * node + 1, node_points[is_above]),
        ]
    return pa.table(
        list(zip(*nodes, strict=True)), ["tree", "node", "input", "threshold", "path"]
    )


def fit_forest(
    features: DataFrame, key_columns: Sequence[str] = SESSION_WINDOW_KEY, seed: int = 0
) -> DataFrame:
    """Fit the forest and return its nodes. The input is scanned twice.

    Each row is assigned to just enough trees to give every tree about twice its sample size in
    candidates, and each tree keeps those with the lowest hashes. ``key_columns`` must uniquely
    identify a row.
    """
    target_count = 2 * SAMPLES_PER_TREE * NUM_TREES
    num_rows = max(features.count(), 1)
    hash_bucket = pmod(
        xxhash64(lit(seed), *key_columns), lit(max(num_rows, target_count))
    )
    tree_offset = explode(
        sequence(lit(1), lit(min(NUM_TREES, math.ceil(target_count / num_rows))))
    )
    candidates = (
        features.filter(hash_bucket < target_count)
        .select(*key_columns, *_input_columns(), tree_offset.alias("offer"))
        .withColumns(
            {"tree": (hash_bucket + col("offer")) % NUM_TREES, "seed": lit(seed)}
        )
        .select(
            "tree",
            "seed",
            xxhash64("tree", "seed", *key_columns).alias("draw"),
            *INPUT_FEATURES,
        )
    )
    samples = top_k_per_key(candidates, ["tree"], ["draw"], SAMPLES_PER_TREE)
    return samples.groupBy("tree").applyInArrow(_grow_tree, _NODE_SCHEMA)


def get_forest_table(spark: SparkSession, root: str) -> Table:
    """Return the table that stores the forest's nodes."""
    return Table(spark, root, "isolation_forest", _NODE_SCHEMA, time=None)


class IsolationForest(Scorer):
    """Scorer for a fitted forest. Risk ranges from 0.25 to 0.75, so it never blocks on its own."""

    version = "isolation_forest_v2.1"
    confidence = 0.8

    def __init__(self, nodes: pa.Table) -> None:
        tree = nodes["tree"].to_numpy()
        node = nodes["node"].to_numpy()
        self.trees = len(np.unique(tree))
        self._splits = np.zeros((NUM_TREES, _NODE_SLOTS_PER_TREE), np.int8)
        self._thresholds = np.full((NUM_TREES, _NODE_SLOTS_PER_TREE), np.inf)
        self._paths = np.zeros((NUM_TREES, _NODE_SLOTS_PER_TREE))
        self._splits[tree, node] = nodes["input"].to_numpy()
        self._thresholds[tree, node] = nodes["threshold"].to_numpy()
        # Leaf thresholds are infinite, so traversal continues left from a leaf to MAX_DEPTH.
        is_leaf = np.isinf(nodes["threshold"].to_numpy())
        terminal_slots = node[is_leaf] << (
            MAX_DEPTH - np.log2(node[is_leaf]).astype(np.int64)
        )
        self._paths[tree[is_leaf], terminal_slots] = nodes["path"].to_numpy()[is_leaf]

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> IsolationForest:
        """Load the latest forest saved under ``root``, or an empty forest if none exists."""
        nodes = (
            get_forest_table(spark, root)
            .read()
            .limit(NUM_TREES * _NODE_SLOTS_PER_TREE)
            .toArrow()
        )
        if len(nodes) == NUM_TREES * _NODE_SLOTS_PER_TREE or any(
            column.null_count for column in nodes.columns
        ):
            raise ValueError(f"what is saved under {root} is not an isolation forest")
        return cls(nodes)

    @cached_property
    def anomaly(self) -> Column:
        """Anomaly score from 0 to 1. A shorter average path length gives a higher score."""
        splits = self._splits
        thresholds = self._thresholds
        path_lengths = self._paths
        num_trees = max(self.trees, 1)

        @arrow_udf("double")
        def anomaly_score_udf(inputs: pa.Array) -> pa.Array:
            values = np.concatenate([column.to_numpy() for column in inputs.flatten()])
            row_indices = np.arange(len(inputs))
            total_length = np.zeros(len(inputs))
            for feature, threshold, path_length in zip(
                splits, thresholds, path_lengths, strict=True
            ):
                offset = feature.astype(np.intp) * len(row_indices)
                node = np.ones_like(row_indices)
                for _ in range(MAX_DEPTH):
                    node = 2 * node + (
                        values[offset[node] + row_indices] > threshold[node]
                    )
                total_length += path_length[node]
            return pa.array(2.0 ** (-total_length / num_trees))

        return anomaly_score_udf(struct(*_input_columns()))

    def risk(self) -> Column:
        return (0.5 + self.anomaly) / 2

    def reasons(self) -> Column:
        return fired_reasons(_EXPLANATION_RULES)
