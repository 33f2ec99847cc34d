"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and each shard's virtual nodes are hashed onto a ring. A key maps to the next node clockwise,
skipping nodes whose shard is full. Keys are assigned one arc at a time, so the allocation depends
only on the key count of each arc. Only those counts are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.llm.frames import constant_table, count_below, pack_row, unpack_row
from bezelbook.llm.ranking import with_offsets

# Limits collect and broadcast sizes: one count per node, one key range per node plus one per shard.
MAX_RING_NODES = 2**18


class KeyRange(NamedTuple):
    """The keys at offsets [`first`, `end`) on an arc, assigned to consecutive slots in a shard."""

    arc: int
    first: int
    end: int
    home_shard: int
    shard: int
    first_slot: int


_KEY_RANGE_SCHEMA = (
    "arc int, first bigint, end bigint, home_shard int, shard int, first_slot bigint"
)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    tie_break: Sequence[str] = (),
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's `shard`, `slot` (contiguous from 0 per shard) and `home_shard` on the ring.

    A total capacity of `1 + slack` times the row count is split evenly across shards. With no
    slack, shard row counts differ by at most one. More slack keeps more rows on their home shard,
    so fewer are reassigned when rows or shards are added.

    Null keys are hashed like any other. Rows with the same key hash to the same ring position but
    are assigned individually, so a hot key can overflow into multiple shards. These rows are
    ordered and distributed across tasks by a hash of the `tie_break` columns. Rows that still tie
    get adjacent slots in arbitrary order. Empty input returns an empty result.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    if num_shards * virtual_nodes > MAX_RING_NODES:
        raise ValueError(f"shards times virtual_nodes must not exceed {MAX_RING_NODES}")

    node_hashes, node_shards = build_hash_ring(
        docs.sparkSession, num_shards, virtual_nodes
    )
    packed_df = pack_row(
        docs,
        group=count_below(node_hashes, F.xxhash64(key_col)) % len(node_hashes),
        draw=F.xxhash64(key_col, *tie_break, F.lit("arrival")),
        size=F.lit(1),
    )
    counts_by_arc = dict(packed_df.groupBy("group").count().collect())
    arc_row_counts = [counts_by_arc.get(arc, 0) for arc in range(len(node_hashes))]

    capacities = _compute_shard_capacities(sum(arc_row_counts), num_shards, slack)
    key_ranges = constant_table(
        docs.sparkSession,
        _allocate_key_ranges(node_shards, arc_row_counts, capacities),
        _KEY_RANGE_SCHEMA,
    )
    offset = F.col("offset")
    in_range = (
        (F.col("group") == F.col("arc"))
        & (offset >= F.col("first"))
        & (offset < F.col("end"))
    )
    sharded_df = (
        with_offsets(packed_df, arc_row_counts)
        .join(F.broadcast(key_ranges), in_range, "left")
        .withColumn("slot", F.col("first_slot") + offset - F.col("first"))
    )
    return unpack_row(sharded_df, "shard", "slot", "home_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` as Parquet to the new directory `path`.

    Each `shard=<n>/shard_part=<k>` partition has one file of up to `rows_per_file` rows in slot
    order, so large shards are written in parallel. An existing `shard_part` column is overwritten.
    Empty input produces a directory with no partitions.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be positive")
    partition_cols = ["shard", "shard_part"]
    (
        sharded_df.withColumn(
            "shard_part", F.call_function("div", "slot", F.lit(rows_per_file))
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "slot")
        .write.partitionBy(*partition_cols)
        .parquet(path)
    )


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return sorted node hashes and their shards. Adding shards does not move existing nodes."""
    nodes = spark.range(num_shards, numPartitions=1).select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))).alias("replica")
    )
    ring = sorted(
        nodes.select(F.xxhash64(F.lit("node"), "id", "replica"), "id").collect()
    )
    return [node_hash for node_hash, _ in ring], [shard for _, shard in ring]


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    base_capacity, remainder = divmod(num_rows + ceil(num_rows * slack), num_shards)
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def _allocate_key_ranges(
    node_shards: list[int], arc_row_counts: list[int], capacities: list[int]
) -> Iterator[KeyRange]:
    """Assign each arc's keys to the next shards clockwise with remaining capacity."""
    loads = [0] * len(capacities)
    node = 0
    for arc, num_rows in enumerate(arc_row_counts):
        # Nodes skipped for an earlier arc are still full, so there is no need to revisit them.
        node = max(node, arc)
        num_assigned = 0
        while num_assigned < num_rows:
            shard = node_shards[node % len(node_shards)]
            range_size = min(num_rows - num_assigned, capacities[shard] - loads[shard])
            if range_size == 0:
                node += 1
                continue
            yield KeyRange(
                arc,
                num_assigned,
                num_assigned + range_size,
                node_shards[arc],
                shard,
                loads[shard],
            )
            loads[shard] += range_size
            num_assigned += range_size
