import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bezelbook.llm import queries
from bezelbook.llm.sharding import assign_shards, build_hash_ring
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    assert_no_python_or_cartesian_nodes,
    make_documents,
    make_edge_case_documents,
)


def get_shard_sizes(rows) -> Counter:
    """Return the row count per shard, asserting that slots are contiguous from zero."""
    shard_sizes = Counter(row.shard for row in rows)
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


@pytest.mark.parametrize(
    "slack, capacities", [(0.0, [143] * 6 + [142]), (0.05, [150] * 7)]
)
def test_assignment_matches_sequential_hash_ring_reference(
    spark, like_a_cluster, slack, capacities
):
    keys = spark.range(1000).select(
        F.col("id").alias("doc_id"),
        F.xxhash64("id").alias("point"),
        F.xxhash64("id", F.lit("arrival")).alias("arrival"),
    )
    rows = assign_shards(keys, 7, slack=slack, virtual_nodes=3).collect()

    node_hashes, node_shards = build_hash_ring(spark, 7, 3)
    home_nodes = {
        row.doc_id: bisect_left(node_hashes, row.point) % len(node_hashes)
        for row in rows
    }
    shard_sizes = [0] * 7
    for row in sorted(rows, key=lambda row: (home_nodes[row.doc_id], row.arrival)):
        node = home_nodes[row.doc_id]
        assert row.home_shard == node_shards[node]
        while shard_sizes[node_shards[node]] == capacities[node_shards[node]]:
            node = (node + 1) % len(node_hashes)
        assert (row.shard, row.slot) == (
            node_shards[node],
            shard_sizes[node_shards[node]],
        )
        shard_sizes[node_shards[node]] += 1
    assert sum(shard_sizes) == 1000 and any(row.shard != row.home_shard for row in rows)


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.15), (0.25, 0.05)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(
            assign_shards(keys, n_shards, slack=slack)
            .select("doc_id", "shard")
            .collect()
        )
        for n_shards in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)


def test_hot_key_is_spread_across_shards_and_partitions(spark, like_a_cluster):
    docs = spark.range(9000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), "id"
    )
    sharded = assign_shards(docs, 24, tie_break=["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = sharded.collect()
    assert set(get_shard_sizes(rows).values()) == {375}
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_assigns_shards_to_all_edge_case_documents(spark):
    sharded = assign_shards(
        make_edge_case_documents(spark).withColumn("shard", F.lit("stale")), 5
    )
    assert_no_python_or_cartesian_nodes(sharded)
    rows = sharded.collect()
    assert_edge_case_rows_preserved(rows)
    assert get_shard_sizes(rows) == {0: 3, 1: 3, 2: 2, 3: 2, 4: 2}


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(make_documents(spark, []), 3).collect() == []


def test_query_returns_document_metadata_and_balanced_shards(spark, sample_root):
    rows = queries.ring_shards(spark, str(sample_root / "sf0.01")).collect()
    docs = pq.read_table(sample_root / "sf0.01/documents.parquet").to_pylist()
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    shard_sizes = get_shard_sizes(rows)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
