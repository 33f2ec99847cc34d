"""Exact set similarity join using recursive Voronoi partitioning under Jaccard distance.

Based on Jacox and Samet, "Metric space similarity joins" (2008). A few pivots are chosen in each
region, and every set is assigned to the cell of its nearest pivot. Two sets within radius `r` of
each other either share a cell or, by the triangle inequality, each lie in a window along the
boundary between their cells. Cells and window pairs become the regions of the next level, and each
candidate pair goes to exactly one of them. Regions that are small, or that partitioning fails to
shrink, are compared by brute force in tiles of bounded size.

The triangle inequality also guarantees some links: sets within `r / 2` of a pivot (its *core*) are
all linked. A large cluster of near-duplicates therefore needs only one distance per set.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.frames import broadcast_if_small
from bezelbook.llm.links import (
    BOTH,
    REPORT_SCHEMA,
    assign_tiles,
    get_linked_row_pairs,
    compute_intersection_sizes,
    build_link_report,
    assign_pair_side,
    compute_side_loads,
    split_tile_sides,
)
from bezelbook.llm.words import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    mix64,
    tally,
)
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import top_rows
from bezelbook.staging import stage

# Tolerance for floating-point error in distances: widens windows and narrows cores.
_MARGIN = 1e-9
# Fixed overhead added to each set's shingle count, which also bounds the number of sets per task.
_LOAD_PER_SET = 512
_MEMBER_COLUMNS = ("region", "side", "node", "copies", "load", "total")
_ASSIGNMENT_SCHEMA = (
    "region bigint, side int, node bigint, copies bigint, load bigint, total bigint,"
    " home int, distances array<double>"
)


@dataclass(frozen=True)
class VoronoiJoin:
    """Similarity join configuration. Only `threshold` affects which sets are connected.

    A region has up to `pivots` pivots, and a task holds about `task_load` shingles per side.
    If `count_links` is false, link counts are not valid, but each core expands to include every
    set guaranteed to be linked to the set nearest its pivot.
    """

    threshold: Fraction
    count_links: bool = True
    pivots: int = 8
    task_load: int = 2**19

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    def run(self, regions: DataFrame, sets: DataFrame) -> DataFrame:
        """Return a link report (see `links`) covering all links within each region.

        `regions` has `node` and `region`; `sets` has `node`, `copies`, `size` and `shingles`.
        """
        load = (F.col("size") + _LOAD_PER_SET).alias("load")
        initial_members = regions.join(sets.select("node", "copies", load), "node")
        members = _with_region_loads(initial_members.withColumn("side", F.lit(BOTH)))
        sets = sets.select("node", "shingles")
        reports, leaves = [], []
        while True:
            candidates = self._meet_cells(stage(self._place(members, sets)))
            reports.append(_get_resolved_links(candidates))
            children = _with_region_loads(self._windows(candidates))
            has_shrunk = F.col("total") * 4 <= F.col("parent_total") * 3
            should_split = has_shrunk & (F.col("total") > self.task_load)
            leaves.append(children.filter(~should_split))
            members = children.filter(should_split)
            if members.isEmpty():
                break
        leaf_report = self._compare(reduce(DataFrame.union, leaves), sets)
        return reduce(DataFrame.union, reports, leaf_report)

    def _place(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Add each member's `distances` to its region's pivots and its nearest pivot as `home`.

        Large regions are split into stripes, with the same pivot sample replicated to each stripe.
        """
        members = members.select(*_MEMBER_COLUMNS)
        num_stripes = F.ceil(F.col("total") / self.task_load)
        sample_key = F.xxhash64("node", "region")
        sample = top_rows(
            members.filter(num_stripes > 1), ["region"], [sample_key], self.pivots
        )
        striped = members.withColumns(
            {"stripe": F.pmod("node", num_stripes), "guest": F.lit(False)}
        )
        replicas = sample.select(
            *_MEMBER_COLUMNS,
            F.explode(F.sequence(F.lit(0), num_stripes - 1)).alias("stripe"),
            F.lit(True).alias("guest"),
        ).filter(F.col("stripe") != F.pmod("node", num_stripes))
        sample_size, radius = self.pivots, self.radius
        return (
            _join_sets(striped.union(replicas).withColumn("draw", sample_key), sets)
            .groupBy("region", "stripe")
            .applyInArrow(
                lambda stripe: _assign_stripe_to_pivots(stripe, sample_size, radius),
                _ASSIGNMENT_SCHEMA,
            )
        )

    def _meet_cells(self, assignments: DataFrame) -> DataFrame:
        """Return one row per member and candidate cell (`other`) in the same region.

        Here a `cell` is one side of either the core or the rest of a pivot's Voronoi cell.
        """
        assignments = assignments.withColumn(
            "distance", F.col("distances")[F.col("home")]
        )
        nearest_members = assignments.groupBy("region", "home").agg(
            F.min(F.struct("distance", "node")).alias("innermost")
        )
        core_offset = (
            self.radius / 2 if self.count_links else F.col("innermost.distance")
        )
        in_core = F.col("distance") + core_offset <= self.radius - _MARGIN
        cell = F.struct("home", in_core.alias("core"), "side")
        cell_members = stage(
            lookup(assignments, nearest_members, ["region", "home"]).withColumn(
                "cell", cell
            )
        )
        cell_stats = cell_members.groupBy("region", F.col("cell").alias("other")).agg(
            F.min("distance").alias("nearest"),
            F.max("distance").alias("farthest"),
            F.sum("copies").alias("other_copies"),
        )
        cell, other = F.col("cell"), F.col("other")
        return (
            lookup(cell_members, cell_stats, ["region"], "inner")
            .filter((cell.side == BOTH) | (cell.side != other.side))
            .withColumn("settled", (cell.home == other.home) & cell.core & other.core)
        )

    def _windows(self, candidates: DataFrame) -> DataFrame:
        """Build the next level's regions from members that may link to a set in the other cell."""
        cell = F.col("cell")
        other = F.col("other")
        max_distance = self.radius + _MARGIN
        other_distance = F.col("distances")[other.home]
        near_boundary = other_distance - F.col("distance") <= 2 * max_distance
        in_range = other_distance.between(
            F.col("nearest") - max_distance, F.col("farthest") + max_distance
        )
        return candidates.filter(~F.col("settled") & near_boundary & in_range).select(
            F.xxhash64("region", F.least(cell, other), F.greatest(cell, other)).alias(
                "region"
            ),
            assign_pair_side(cell, other).alias("side"),
            "node",
            "copies",
            "load",
            F.col("total").alias("parent_total"),
        )

    def _compare(self, leaves: DataFrame, sets: DataFrame) -> DataFrame:
        tiles = assign_tiles(leaves, "region", self.task_load)
        threshold = self.threshold
        return (
            _join_sets(tiles.select("tile", "side", "node", "copies"), sets)
            .groupBy("tile")
            .applyInArrow(lambda tile: _compare_tile(tile, threshold), REPORT_SCHEMA)
        )


def _with_region_loads(members: DataFrame) -> DataFrame:
    """Add region loads to each member, dropping regions with no pair to compare."""
    return stage(
        lookup(members, compute_side_loads(members, "region"), ["region"], "inner")
    )


def _join_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    return sets.join(broadcast_if_small(stage(members)), "node")


def _get_resolved_links(candidates: DataFrame) -> DataFrame:
    own_copies = F.when(F.col("side") == BOTH, F.col("copies")).otherwise(0)
    return candidates.filter("settled").select(
        "node",
        F.col("innermost.node").alias("root"),
        (F.col("other_copies") - own_copies).alias("links"),
    )


def _assign_stripe_to_pivots(
    stripe: pa.Table, sample_size: int, radius: float
) -> pa.Table:
    sets = stripe["shingles"].combine_chunks()
    sample_keys = stripe["draw"].to_numpy()
    pivots = _choose_pivots(sets.take(np.argsort(sample_keys)[:sample_size]), radius)
    distances = np.column_stack([_jaccard_distances(sets, pivot) for pivot in pivots])
    # Break ties by hash to spread sets across equidistant pivots.
    tie_breakers = mix64(
        sample_keys.view(np.uint64)[:, None] + np.arange(len(pivots), dtype=np.uint64)
    )
    nearest_pivots = np.lexsort((tie_breakers, distances))[:, 0].astype(np.int32)
    offsets = np.arange(len(sets) + 1) * len(pivots)
    columns = {name: stripe[name] for name in _MEMBER_COLUMNS}
    assignments = {
        **columns,
        "home": nearest_pivots,
        "distances": to_list_array(distances.ravel(), offsets),
    }
    return pa.table(assignments).filter(~stripe["guest"].to_numpy())


def _choose_pivots(sample: pa.ListArray, radius: float) -> list[np.ndarray]:
    """Build one pivot per cluster in the sample from the shingles in a majority of its sets.

    For near-duplicates, this approximates the original even if it is not in the sample.
    """
    pivots = []
    while len(sample):
        in_cluster = _jaccard_distances(sample, sample[0].values.to_numpy()) <= min(
            2 * radius, 0.5
        )
        shingles, counts = tally(flatten_lists(sample.filter(in_cluster)))
        pivots.append(shingles[2 * counts > in_cluster.sum()])
        sample = sample.filter(~in_cluster)
    return pivots


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    sets = tile["shingles"].combine_chunks()
    side = tile["side"].to_numpy()
    left, right = split_tile_sides(side)
    sizes = np.diff(sets.offsets).astype(np.int64)
    intersection_sizes = compute_intersection_sizes(sets.take(left), sets.take(right))
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    is_linked = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    return build_link_report(nodes, copies, *get_linked_row_pairs(side, is_linked))


def _jaccard_distances(sets: pa.ListArray, pivot: np.ndarray) -> np.ndarray:
    """Return each set's Jaccard distance to `pivot`, which must be sorted in ascending order."""
    shingles = flatten_lists(sets)
    sizes = np.diff(sets.offsets)
    positions = pivot.searchsorted(shingles)
    in_pivot = (np.append(pivot, 0)[positions] == shingles) & (positions < len(pivot))
    intersection_sizes = np.diff(
        lengths_to_offsets(in_pivot)[lengths_to_offsets(sizes)]
    )
    return 1 - intersection_sizes / (sizes + len(pivot) - intersection_sizes)
