"""The player's exponentially weighted moving average (EWMA) of download throughput.

The EWMA is rounded after every sample, so it has no closed form and each value depends on the
previous one. However, the effect of the initial state decays: after a warm-up, any initial state
converges to one of a few adjacent values. Sessions of any length can thus be split into chunks:

1. Compute each chunk's end state for every candidate post-warm-up state, in parallel.
2. Resolve the actual states in one sequential pass over only the warm-up samples.
3. Compute each chunk's EWMA from its actual initial state, again in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

CHUNK_SAMPLES = 20_000
# Enough steps for 0.7 ** steps to shrink the range of a bigint to less than one.
WARMUP_SAMPLES = 160
_SPEED_UPPER_BOUND = 2.0**64
_CHUNK_KEYS = ["session_id", "chunk"]
_END_STATES_SCHEMA = "session_id string, chunk bigint, head array<double>, settled array<double>, ends array<double>"


def _ewma_step(previous: float, kbps: float) -> float:
    if previous == 0:
        return kbps
    integer_part, fraction = divmod(0.7 * previous + 0.3 * kbps, 1.0)
    return integer_part + (fraction >= 0.5)


def _compute_candidate_end_states(chunk: pa.Table) -> pa.Table:
    """Return the chunk's possible post-warm-up EWMA states and the end state for each."""
    samples = chunk.sort_by("position")["speed"].to_pylist()
    warmup = samples[:WARMUP_SAMPLES]
    remaining = samples[WARMUP_SAMPLES:]
    # The update is monotonic for positive states, so the two extremes bound all candidates.
    value = reduce(_ewma_step, warmup, 1.0)
    upper_bound = reduce(_ewma_step, warmup, _SPEED_UPPER_BOUND)
    candidates = {reduce(_ewma_step, warmup, 0.0)}
    while value <= upper_bound:
        candidates.add(value)
        value = max(value + 1, math.nextafter(value, math.inf))
    end_states = {state: reduce(_ewma_step, remaining, state) for state in candidates}
    key = {name: chunk[name][:1] for name in _CHUNK_KEYS}
    return pa.table(
        {
            **key,
            "head": [warmup],
            "settled": [[*end_states]],
            "ends": [[*end_states.values()]],
        }
    )


def _resolve_end_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each chunk's actual EWMA end state by scanning each session's chunks in order."""
    state = 0.0
    for batch in batches:
        end_states = []
        for row in batch.to_pylist():
            warmup_state = reduce(
                _ewma_step, row["head"], state if row["chunk"] else 0.0
            )
            state = row["ends"][row["settled"].index(warmup_state)]
            end_states.append(state)
        yield batch.select(_CHUNK_KEYS).append_column(
            "speed", pa.array(end_states, pa.float64())
        )


def _compute_ewma(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the EWMA over sorted rows, resetting the state wherever ``restart`` is true."""
    average = 0.0
    for batch in batches:
        averages = []
        restarts = batch["restart"].to_numpy(zero_copy_only=False).tolist()
        for restart, speed in zip(
            restarts, batch["speed"].to_numpy().tolist(), strict=True
        ):
            average = speed if restart else _ewma_step(average, speed)
            averages.append(average)
        yield batch.append_column("average", pa.array(averages, pa.float64()))


def _build_chunk_seed_rows(full_chunks: DataFrame) -> DataFrame:
    """Build one seed row per full chunk that initializes the next chunk with its end state."""
    return (
        full_chunks.select(*_CHUNK_KEYS, "position", "speed")
        .groupBy(*_CHUNK_KEYS)
        .applyInArrow(_compute_candidate_end_states, _END_STATES_SCHEMA)
        .repartition("session_id")
        .sortWithinPartitions(*_CHUNK_KEYS)
        .mapInArrow(
            _resolve_end_states, "session_id string, chunk bigint, speed double"
        )
        .withColumns({"chunk": col("chunk") + 1, "restart": lit(True)})
    )


def with_moving_average(
    samples: DataFrame, chunk_samples: int = CHUNK_SAMPLES
) -> DataFrame:
    """Add ``avg_kbps`` to samples that have ``session_id``, a 1-based ``position`` and ``kbps``.

    The input is read several times, so it should be materialized.
    """
    if chunk_samples < WARMUP_SAMPLES:
        raise ValueError(f"a chunk needs at least {WARMUP_SAMPLES} samples to settle")
    position = col("position")
    chunked = samples.withColumns(
        {
            "chunk": floor((position - 1) / chunk_samples),
            "speed": col("kbps").cast("double"),
            "restart": position == 1,
        }
    )
    full_chunk_keys = chunked.filter(position % chunk_samples == 0).select(*_CHUNK_KEYS)
    if not full_chunk_keys.isEmpty():
        seed_rows = _build_chunk_seed_rows(
            chunked.join(full_chunk_keys, _CHUNK_KEYS, "semi")
        )
        chunked = chunked.unionByName(seed_rows, allowMissingColumns=True)
    ordered = chunked.repartition(*_CHUNK_KEYS).sortWithinPartitions(
        *_CHUNK_KEYS, position.asc_nulls_first()
    )
    smoothed = ordered.mapInArrow(
        _compute_ewma, f"{chunked.schema.toDDL()}, average double"
    )
    average = floor("average").alias("avg_kbps")
    return smoothed.filter(position.isNotNull()).select(*samples.columns, average)
