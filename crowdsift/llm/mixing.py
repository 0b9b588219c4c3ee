"""Weighted interleaving of sources with Pfair scheduling, using only Spark SQL functions.

Each source is a stream of fixed-size blocks. With weight ``w``, its block ``j`` is released at slot
``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``, and every slot is assigned to the
released block with the earliest deadline (Baruah et al., "Proportionate Progress", 1996). After any
number of slots, every source is then less than one block from its target share.

The schedule is periodic, and its period does not grow with the number of sources. Sources with a
quota below one slot per period are grouped by similar weight (the ``team`` column). A group is
scheduled as one source and its members are served round-robin, which still keeps each of their
blocks between its release and deadline.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    count,
    create_map,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from crowdsift.functions.sharing import bind
from crowdsift.llm.corpus import (
    bytes_or_empty,
    wrap_input_columns,
    div,
    unwrap_input_columns,
)
from crowdsift.operators.ordered import with_running_aggregates
from crowdsift.operators.skew import broadcast_if_small, expand_copies
from crowdsift.runtime import materialize

_GROUPS_PER_DOUBLING = 4
_LOW_QUOTA_THRESHOLD = (
    1 - 1e-9
)  # One slot per period, minus a floating-point tolerance.


def _release_slot(block: Column, share: Column, period: Column) -> Column:
    return div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: Column) -> Column:
    return div((block + 1) * period + share - 1, share)


def _schedule_earliest_deadline_first(shares: Column, period: Column) -> Column:
    """Return the share index assigned to each slot of one period. Ties go to the lowest index."""

    def assign_slot(state: Column, slot: Column) -> Column:
        def compute_priority(block: Column, index: Column) -> Column:
            is_released = _release_slot(block, shares[index], period) <= slot
            return when(
                is_released,
                _deadline_slot(block, shares[index], period) * period + index,
            )

        def update_state(selected: Column) -> Column:
            served = transform(
                state.served, lambda n, index: n + (index == selected).cast("int")
            )
            assignments = concat(state.turns, array(selected))
            return struct(served.alias("served"), assignments.alias("turns"))

        return bind(
            (array_min(transform(state.served, compute_priority)) % period).cast("int"),
            update_state,
        )

    initial_state = struct(array_repeat(lit(0), F.size(shares)), array())
    initial_state = initial_state.cast(
        "struct<served: array<bigint>, turns: array<int>>"
    )
    return aggregate(
        sequence(lit(0), period - 1),
        initial_state,
        assign_slot,
        lambda state: state.turns,
    )


def _add_start_offsets(df: DataFrame, key: str, size: Column) -> DataFrame:
    """Add ``start``, the total size of the preceding rows with the same key in ``draw`` order."""
    # Bucket by the hash's leading bits so even the largest key splits into several ranges per task.
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    bucket = shiftright("draw", 64 - bucket_bits)
    with_end_offsets = with_running_aggregates(
        df, [key], ["draw", "source"], {"end": (F.sum, size)}, bucket=bucket
    )
    return with_end_offsets.withColumn("start", col("end") - size)


def _assign_source_group(quota: Column) -> Column:
    """Return a source's group key, which is unique if ``quota`` is at least one slot per period."""
    weight_bucket = when(
        quota < _LOW_QUOTA_THRESHOLD,
        F.round(log2("weight") * _GROUPS_PER_DOUBLING).cast("int"),
    )
    return struct(
        weight_bucket.alias("grade"),
        when(weight_bucket.isNull(), col("source")).alias("source"),
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Return each group's member count (``seats``), and its ``share`` and ``slots`` per ``period``.

    The number of groups is bounded by the resolution plus the number of weight buckets.
    """
    share = greatest(F.round(F.sum(col("quota").cast("decimal(28,18)"))), lit(1))
    groups = sources.groupBy("team").agg(
        count("*").alias("seats"), share.cast("bigint").alias("share")
    )
    collected_groups = groups.agg(sort_array(collect_list(struct("*"))).alias("teams"))
    shares = col("teams.share")
    period = aggregate(
        shares, lit(0).cast("bigint"), lambda total, share: total + share
    )
    assignments = bind(
        shares,
        lambda s: bind(period, lambda p: _schedule_earliest_deadline_first(s, p)),
    )
    slots = collected_groups.filter(F.size("teams") > 0).select(
        "teams", period.alias("period"), posexplode(assignments).alias("slot", "turn")
    )
    return (
        slots.groupBy(col("teams")[col("turn")].alias("owner"), "period")
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .select("owner.*", "period", "slots")
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    lookup = create_map(
        *[lit(part) for entry in weights_by_name.items() for part in entry]
    )
    weight = try_element_at(lookup.cast("map<string, double>"), col("source"))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(weight)


def _round_robin_count(n_items: Column, bucket: Column, n_buckets: Column) -> Column:
    """Count the items assigned to ``bucket`` by round-robin distribution over ``n_buckets``."""
    return div(n_items - bucket + n_buckets - 1, n_buckets)


def _count_scheduled_slots(n_slots: int) -> Column:
    """Count how many of the schedule's first ``n_slots`` slots are assigned to a group."""
    full_periods = div(lit(n_slots), col("period"))
    remainder = lit(n_slots) % col("period")
    return full_periods * col("share") + F.size(
        F.filter("slots", lambda slot: slot < remainder)
    )


def _validate_max_epochs(
    sources: DataFrame, scheduled_blocks: Column, max_epochs: int
) -> None:
    """Raise if ``max_epochs`` would cap one source while another is still below the limit."""
    epochs = scheduled_blocks / col("blocks")
    min_required, max_required = sources.agg(F.min(epochs), ceil(F.max(epochs))).first()
    if max_required is not None and min_required < max_epochs < max_required:
        raise ValueError(
            f"these weights and slots need {max_required} epochs; max_epochs is {max_epochs}"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    block_bytes: int = 8192,
    slots: int | None = None,
    max_epochs: int | None = None,
    resolution: int = 8400,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix in which each ``source`` has its target share of the bytes.

    A source's documents are concatenated in a seeded order, each with a one-byte separator, and
    belong to the block in which they start. Sources larger than their target share are downsampled,
    and smaller ones are repeated as needed to fill their slots. A null source is treated like any
    other, and duplicate rows count as separate documents.

    Args:
        weights: relative weights; unlisted sources are excluded. Defaults to each source's size to
            the power ``1 / temperature``, which upweights small sources.
        slots: length of the mix in blocks; defaults to the total across all included sources.
        max_epochs: maximum number of passes over a source; unlimited by default. A mix that needs
            more raises ``ValueError``, unless ``slots`` is large enough to exhaust every source.
            In that case each document appears exactly ``max_epochs`` times, regardless of weight,
            and the remaining slots are empty.
        resolution: weights are quantized to multiples of about ``1 / resolution``. Any number of
            lower-weight sources can share one multiple if their weights are within 20%.

    Returns:
        One row per occurrence of a document, with its source's exact ``weight``, the zero-based
        ``epoch``, and its ``block`` with ``release``, ``deadline`` and ``slot``. Read the mix
        ordered by ``slot`` and then ``offset``, the document's position within the block. The
        output columns overwrite existing columns of the same name, null text is treated as empty,
        and empty input yields empty output.
    """
    if (
        min(
            temperature,
            block_bytes,
            resolution,
            1 if max_epochs is None else max_epochs,
        )
        <= 0
    ):
        raise ValueError(
            "temperature, block_bytes, max_epochs and resolution must be positive"
        )
    wrapped_docs = wrap_input_columns(
        docs,
        col("source").alias("source"),
        (length(bytes_or_empty()).cast("bigint") + 1).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = materialize(
        wrapped_docs.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {"blocks": div(col("size") - 1, block_bytes) + 1, "weight": weight}
        )
        .filter("weight > 0")
    )
    total_weight, total_blocks = sources.agg(F.sum("weight"), F.sum("blocks")).first()
    quota = col("weight") * (resolution / (total_weight or 1))
    sources = sources.withColumns(
        {
            "quota": quota,
            "team": _assign_source_group(quota),
            "draw": xxhash64(lit(seed), "source"),
        }
    )
    group_members = _add_start_offsets(sources, "team", lit(1)).select(
        col("source").alias("name"), "blocks", "team", col("start").alias("seat")
    )
    group_slot_count = _count_scheduled_slots(
        (total_blocks or 0) if slots is None else slots
    )
    group_members = broadcast_if_small(group_members)
    schedule = broadcast_if_small(
        _build_schedule(sources).withColumn("turns", group_slot_count)
    )

    start = col("start")
    block = col("block")
    group_block = col("turn")
    share = col("share")
    period = col("period")
    group_size = col("seats")
    schedule_columns = {
        "weight": share / (period * group_size),
        "release": _release_slot(block, share, period * group_size),
        "deadline": _deadline_slot(block, share, period * group_size),
        "slot": div(group_block, share) * period
        + col("slots")[(group_block % share).cast("int")],
        "offset": start % block_bytes,
    }
    scheduled_blocks = _round_robin_count(col("turns"), col("seat"), group_size)
    if max_epochs is not None:
        _validate_max_epochs(
            group_members.join(schedule, "team"), scheduled_blocks, max_epochs
        )
        scheduled_blocks = least(scheduled_blocks, max_epochs * col("blocks"))
    scheduled_docs = (
        _add_start_offsets(wrapped_docs, "source", col("size"))
        .join(group_members, expr("source <=> name"))
        .join(schedule, "team")
        .withColumn(
            "copies",
            _round_robin_count(
                scheduled_blocks, div(start, block_bytes), col("blocks")
            ),
        )
    )
    mixed_docs = (
        expand_copies(scheduled_docs)
        .withColumn("epoch", (col("copy") - 1).cast("int"))
        .withColumn("block", col("epoch") * col("blocks") + div(start, block_bytes))
        .withColumn("turn", block * group_size + col("seat"))
        .withColumns(schedule_columns)
    )
    return unwrap_input_columns(mixed_docs, "epoch", "block", *schedule_columns)
