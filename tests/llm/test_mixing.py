from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bezelbook.llm import mixing, queries
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    assert_no_python_or_cartesian_nodes,
    make_documents,
    make_edge_case_documents,
    table,
)


def sources(spark, **counts):
    names = [name for name, count in counts.items() for _ in range(count)]
    return table(spark, enumerate(names), "doc_id bigint, source string")


def assert_proportional_mix(stream: list, weights: dict) -> None:
    scheduled_counts = Counter()
    for n_slots, source in enumerate(stream, 1):
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12).filter(any))
def test_each_source_stays_within_one_block_of_target_share(shares):
    slots_by_source = mixing.earliest_deadline_first(shares)
    schedule = sorted(
        (slot, source) for source, slots in enumerate(slots_by_source) for slot in slots
    )
    assert [slot for slot, _ in schedule] == list(range(sum(shares)))
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert_proportional_mix([source for _, source in schedule], weights)


def test_apportion_slots_preserves_exact_ratios_when_possible():
    assert mixing.apportion_slots([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.apportion_slots([2**0.5, 1]) == [11_716, 8_284]
    assert mixing.apportion_slots([1, 1e-9]) == [19_999, 1]


def test_schedule_matches_sequential_reference(spark, like_a_cluster):
    shares = {"a": 7, "b": 3, "c": 1, "d": 1}
    weights = {name: Fraction(share, 12) for name, share in shares.items()}
    counts = {"a": 400, "b": 61, "c": 90, "d": 25}
    scheduled = mixing.schedule_sources(sources(spark, **counts), shares)

    next_block, expected, in_mix = Counter(), [], True
    for slot in range(2000):
        windows = {
            name: (
                floor(next_block[name] / weight),
                ceil((next_block[name] + 1) / weight),
            )
            for name, weight in weights.items()
        }
        _, name = min(
            (deadline, name)
            for name, (release, deadline) in windows.items()
            if release <= slot
        )
        in_mix &= next_block[name] < counts[name]
        if next_block[name] < counts[name]:
            expected.append((slot, name, next_block[name], *windows[name], in_mix))
        next_block[name] += 1
    columns = ["slot", "source", "block", "release", "deadline", "in_mix"]
    assert sorted(scheduled.select(*columns).collect()) == expected


def test_blocks_can_be_measured_in_tokens(spark):
    docs = sources(spark, long=200, short=800).withColumn(
        "tokens", F.when(F.col("source") == "long", 20).otherwise(5)
    )
    mixed = mixing.mix_sources(
        docs, {"long": 1, "short": 1}, block_size=20, size="tokens"
    )
    assert mixed.columns == docs.columns
    assert [row.source for row in mixed.collect()] == (["long"] + ["short"] * 4) * 200


@pytest.mark.parametrize(
    "budget, expected",
    [(0, {}), (92, {"a": 60, "b": 30, "c": 2}), (999, {"a": 200, "b": 50, "c": 2})],
)
def test_budget_is_reallocated_when_source_is_exhausted(spark, budget, expected):
    docs = sources(spark, a=200, b=50, c=2)
    mixed = mixing.mix_sources(docs, {"a": 2, "b": 1, "c": 1}, budget=budget)
    assert Counter(row.source for row in mixed.collect()) == expected


def test_skewed_source_is_spread_across_partitions_with_deterministic_slots(
    spark, like_a_cluster
):
    docs = sources(spark, hot=4000, cold=100)
    weights = {"hot": 1, "cold": 1}
    scheduled = mixing.schedule_sources(docs, weights)
    rows = scheduled.select("doc_id", "slot", F.spark_partition_id()).collect()
    assert max(Counter(partition_id for _, _, partition_id in rows).values()) < 1200
    rescheduled = mixing.schedule_sources(docs.repartition(7), weights).select(
        "doc_id", "slot"
    )
    assert sorted(rescheduled.collect()) == sorted(row[:2] for row in rows)


def test_schedule_preserves_edge_case_documents(spark):
    scheduled = mixing.schedule_sources(
        make_edge_case_documents(spark), {None: 1, "web": 1, "absent": 5}
    )
    assert_no_python_or_cartesian_nodes(scheduled)
    rows = scheduled.collect()
    assert_edge_case_rows_preserved(rows)
    mixed = sorted((row.slot, row.source, row.weight) for row in rows if row.in_mix)
    assert mixed == [(0, None, 0.5), (1, "web", 0.5), (2, None, 0.5), (3, "web", 0.5)]
    assert {(row.slot, row.in_mix) for row in rows if row.source == "books"} == {
        (None, False)
    }


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    assert (
        mixing.mix_sources(docs, mixing.compute_temperature_weights(docs)).collect()
        == []
    )


def test_rejects_nan_weights(spark):
    with pytest.raises(ValueError):
        mixing.schedule_sources(make_documents(spark, []), {"web": float("nan")})


def test_query_mixes_sources_in_proportion_to_weights(spark, sample_root):
    rows = (
        queries.source_schedule(spark, str(sample_root / "sf0.01"))
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in rows] == list(range(1000))
    assert_proportional_mix(
        [row.source for row in rows], {row.source: row.weight for row in rows}
    )
