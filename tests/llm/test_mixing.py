"""Mixing is earliest-deadline-first and keeps each source within one block of its target share."""

from collections import Counter
from fractions import Fraction
from functools import partial
from math import ceil, floor

import pytest

from crowdsift.llm.mixing import mix_sources
from tests.llm.support import make_doc, documents, generate_prose
from tests.support import assert_rows_equal, collect_records, values


def make_single_block_docs(spark, **counts):
    """Create documents that each fill exactly one 10-byte block, including the separator."""
    sources = [name for name, count in counts.items() for _ in range(count)]
    return documents(
        spark, [make_doc(i, "123456789", source=name) for i, name in enumerate(sources)]
    )


def brute_force_schedule(weights, slots):
    slot_counts = Counter()
    for slot in range(slots):
        eligible = [
            name for name in weights if floor(slot_counts[name] / weights[name]) <= slot
        ]
        selected = min(
            eligible,
            key=lambda name: (ceil((slot_counts[name] + 1) / weights[name]), name),
        )
        slot_counts[selected] += 1
        yield selected


@pytest.mark.parametrize("parts", [(14, 1, 1, 1, 1, 1, 1), (1, 2, 4), (37, 33, 29, 1)])
def test_schedule_is_earliest_deadline_first(spark, parts):
    weights = {f"s{i}": Fraction(part, sum(parts)) for i, part in enumerate(parts)}
    docs = make_single_block_docs(spark, **dict.fromkeys(weights, 200))
    mixed_df = mix_sources(
        docs, weights, block_bytes=10, slots=250, resolution=sum(parts)
    )
    rows = collect_records(mixed_df.orderBy("slot"))
    assert [(row["slot"], row["source"]) for row in rows] == [
        *enumerate(brute_force_schedule(weights, 250))
    ]

    slot_counts = Counter()
    for row in rows:
        slot_counts[row["source"]] += 1
        assert row["release"] <= row["slot"] < row["deadline"]
        assert all(
            abs(slot_counts[name] - w * (row["slot"] + 1)) < 1
            for name, w in weights.items()
        )


def test_oversamples_small_sources_and_excludes_unlisted_sources(spark):
    docs = make_single_block_docs(spark, big=100, small=15, tiny=2, unnamed=5)
    mixed_df = mix_sources(
        docs, {"big": 2, "small": 1, "tiny": 1}, block_bytes=10, slots=80
    )
    assert Counter(values(mixed_df, "source", "epoch")) == {
        ("big", 0): 40,
        ("small", 0): 15,
        ("small", 1): 5,
        **{("tiny", epoch): 2 for epoch in range(10)},
    }


def test_skewed_sources_fill_all_slots_and_maintain_target_weights(spark):
    docs = make_single_block_docs(spark, huge=900, large=80, small=15, tiny=5)
    rows = collect_records(mix_sources(docs, block_bytes=10).orderBy("slot"))
    assert [row["slot"] for row in rows] == list(range(1_000))

    weights = {row["source"]: row["weight"] for row in rows}
    slot_counts = Counter()
    assert weights["tiny"] == pytest.approx(0.05, abs=0.001)
    for n_slots, row in enumerate(rows, 1):
        slot_counts[row["source"]] += 1
        assert all(
            abs(slot_counts[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


def test_single_document_can_fill_many_slots(spark):
    docs = make_single_block_docs(spark, one=1, some=50)
    mixed_df = mix_sources(
        docs, {"one": 3, "some": 1}, block_bytes=10, slots=160_000, resolution=4
    )
    actual = mixed_df.select("slot", "source").toArrow().to_pydict()
    assert sorted(actual["slot"]) == list(range(160_000))
    assert Counter(actual["source"]) == {"one": 120_000, "some": 40_000}


def test_raises_when_max_epochs_is_too_low(spark):
    docs = make_single_block_docs(spark, big=100, tiny=2)
    mix = partial(
        mix_sources, docs, {"big": 3, "tiny": 1}, block_bytes=10, slots=80, resolution=4
    )
    assert sorted(values(mix(max_epochs=10), "slot")) == list(range(80))
    with pytest.raises(ValueError, match="need 10 epochs"):
        mix(max_epochs=9)


def test_default_weights_downsample_dominant_source_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + ["cold"] * 100 + [None] * 100
    rows = [
        make_doc(i, generate_prose(i, 20 + i % 50), source=name)
        for i, name in enumerate(sources)
    ]
    mixed = mix_sources(documents(spark, rows), block_bytes=1_000).toArrow()
    assert_rows_equal(
        mix_sources(documents(spark, rows[::-1]).repartition(7), block_bytes=1_000),
        mixed,
    )
    sizes = mixed.to_pandas().groupby("source", dropna=False).n_chars.sum()
    assert sorted(sizes / sizes.sum()) == pytest.approx([0.2, 0.2, 0.6], abs=0.01)


def test_maintains_target_weights_when_source_count_exceeds_resolution(spark):
    tail_weights = {
        **{f"a{i}": 0.2 for i in range(30)},
        **{f"b{i}": 0.05 for i in range(79)},
        None: 0.05,
    }
    weights = {"hot": 7, "warm": 3, **tail_weights}
    sources = [
        name for name, weight in weights.items() for _ in range(ceil(50 * weight))
    ]
    docs = documents(
        spark, [make_doc(i, "123456789", source=name) for i, name in enumerate(sources)]
    )
    mix = partial(
        mix_sources, weights=weights, block_bytes=10, slots=900, resolution=20
    )
    rows = collect_records(mix(docs).orderBy("slot"))
    assert [row["slot"] for row in rows] == list(range(900))
    assert collect_records(mix(docs.repartition(7)).orderBy("slot")) == rows

    slot_counts = Counter()
    for n_slots, row in enumerate(rows, 1):
        slot_counts[row["source"]] += 1
        assert row["weight"] == pytest.approx(weights[row["source"]] / 20)
        assert row["release"] <= row["slot"] < row["deadline"]
        assert all(
            abs(slot_counts[name] - weight / 20 * n_slots) < 1
            for name, weight in weights.items()
        )
