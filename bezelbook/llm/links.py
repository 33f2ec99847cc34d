"""Compare group members in bounded-size tiles and aggregate links without emitting every pair.

A *node* represents all `copies` of one text or vector. For each linked node, a tile reports the
number of rows it is linked to and one `root` node in the same component. This is enough to compute
link counts and connected components, and the output is linear in the number of nodes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.words import flatten_lists
from bezelbook.operators.graph import connected_components, find_component_roots
from bezelbook.operators.joins import lookup

# A group is either self-joined (BOTH), or its LEFT members are compared with its RIGHT members.
BOTH, LEFT, RIGHT = range(3)

REPORT_SCHEMA = "node bigint, root bigint, links bigint"

_COLUMNS_PER_PRODUCT = 2048


def assign_pair_side(own: Column, other: Column) -> Column:
    """Return a member's join side when its `own` partition of a group is paired with `other`."""
    return F.when(own == other, BOTH).when(own < other, LEFT).otherwise(RIGHT)


def compute_side_loads(members: DataFrame, group_col: str) -> DataFrame:
    """Sum `load` on the `left` and `right` of each group with at least one pair to compare."""
    side, load = F.col("side"), F.col("load")
    return (
        members.groupBy(group_col)
        .agg(
            F.sum(F.when(side != RIGHT, load)).alias("left"),
            F.sum(F.when(side != LEFT, load)).alias("right"),
            F.sum(load).alias("total"),
            F.count("*").alias("members"),
        )
        .filter(
            F.col("left").isNotNull()
            & F.col("right").isNotNull()
            & (F.col("members") > 1)
        )
        .drop("members")
    )


def assign_tiles(members: DataFrame, group_col: str, stripe_load: int) -> DataFrame:
    """Replicate members across tiles so that each pair in a group is compared in exactly one `tile`.

    Members need `node`, `side` and their group's `compute_side_loads` columns. Each side is
    hash-partitioned into stripes of about `stripe_load`, and a tile holds at most two stripes.
    A small group fits in a single tile.
    """
    side = F.col("side")
    own = F.col("own_stripe")
    other = F.col("other_stripe")
    n_left_stripes, n_right_stripes = (
        F.ceil(F.col(name) / stripe_load) for name in ("left", "right")
    )
    is_right = side == RIGHT
    tile_side = F.when(side == BOTH, assign_pair_side(own, other)).otherwise(side)
    stripe_pair = F.when(tile_side == RIGHT, F.array(other, own)).otherwise(
        F.array(own, other)
    )
    other_stripes = F.sequence(
        F.lit(0), F.when(is_right, n_left_stripes).otherwise(n_right_stripes) - 1
    )
    return (
        members.select(
            "*",
            F.pmod(
                F.xxhash64("node"),
                F.when(is_right, n_right_stripes).otherwise(n_left_stripes),
            ).alias("own_stripe"),
            F.explode(other_stripes).alias("other_stripe"),
        )
        .withColumns({"tile": F.xxhash64(group_col, stripe_pair), "side": tile_side})
        .drop("own_stripe", "other_stripe")
    )


def split_tile_sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides."""
    return np.flatnonzero(side != RIGHT), np.flatnonzero(side != LEFT)


def get_linked_row_pairs(
    side: np.ndarray, link_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique linked pair, given a mask over `split_tile_sides`."""
    left, right = split_tile_sides(side)
    i, j = np.nonzero(np.triu(link_mask, 1) if side[0] == BOTH else link_mask)
    return left[i], right[j]


def build_link_report(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Summarize a tile's edges between rows `src[i]` and `dst[i]` as link counts and roots."""
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = nodes[find_component_roots(src, dst, len(nodes))]
    report = pa.table(
        {"node": nodes, "root": roots, "links": link_counts.astype(np.int64)}
    )
    return report.filter(link_counts > 0)


def compute_intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes for two columns of numeric sets using matrix products."""
    values = np.concatenate([flatten_lists(left), flatten_lists(right)])
    rows = np.concatenate(
        [pc.list_parent_indices(sets).to_numpy() for sets in (left, right)]
    )
    is_right = np.arange(len(values)) >= len(left.flatten())
    rows[is_right] += len(left)

    unique_values, value_ids = np.unique(values, return_inverse=True)
    side_counts = [
        np.bincount(value_ids[mask], minlength=len(unique_values))
        for mask in (~is_right, is_right)
    ]
    is_shared = (side_counts[0] > 0) & (side_counts[1] > 0)
    entries = np.flatnonzero(is_shared[value_ids])
    entries = entries[np.argsort(value_ids[entries])]
    rows = rows[entries]
    columns = (np.cumsum(is_shared) - 1)[value_ids[entries]]

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
        block = slice(*columns.searchsorted([start, start + _COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(left) + len(right), columns[block][-1] - start + 1), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        sizes += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return sizes


def assign_link_components(nodes: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `n_links`, `group` and `component_id` to nodes with `copies` and `first_id` columns.

    `n_links` includes a row's exact duplicates. `group` is the representative node of a connected
    component, and `component_id` is its minimum ID. `reports` is read twice, so it should be
    materialized.
    """
    edges = (
        reports.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    components = connected_components(edges).select("node", "component")
    link_counts = reports.groupBy("node").agg(F.sum("links").alias("links"))
    labeled_nodes = (
        nodes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            *nodes.columns,
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("group"),
        )
    )
    component_ids = labeled_nodes.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(labeled_nodes, component_ids, ["group"])
