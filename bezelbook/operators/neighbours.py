"""Approximate nearest neighbour search for low-dimensional points, at a fixed cost per point."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.operators.ordering import number_rows

_NUM_CURVES = 4
_SEARCH_WINDOW = 32
_BLOCK_ROWS = 4096
_CELL_WIDTH = 2**-13
_CURVE_SHIFT = 0.381966


def find_nearest_neighbours(
    points: DataFrame, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours of each point within its `group`.

    Returns `id`, `place` (the 1-based rank), `neighbour` and `distance`.

    Points are sorted along a Z-order curve, which mostly preserves locality, and each is compared
    with a fixed number of points on either side. Several shifted curves compensate for each
    other's discontinuities (Zhang, Li and Jestes, "Efficient parallel kNN joins for large data in
    MapReduce", 2012). Work is partitioned by rank, so neither large groups nor duplicate points
    cause skew.
    """
    curve_points = points.withColumn(
        "curve", F.explode(F.lit(list(range(_NUM_CURVES))))
    )
    cells = {
        f"{axis}_cell": F.floor(
            (F.col(axis) + F.col("curve") * _CURVE_SHIFT) / _CELL_WIDTH
        )
        for axis in coordinates
    }
    encoded = (
        curve_points.withColumns(cells)
        .withColumn("z", _z_order(list(cells)))
        .drop(*cells)
    )
    ranked = number_rows(encoded, [], ["curve", "group", "z", "id"], "rank")

    # Replicate points near a block boundary to the adjacent block so no comparison is missed.
    block_bounds = [
        F.floor((F.col("rank") + offset) / _BLOCK_ROWS)
        for offset in (-_SEARCH_WINDOW, _SEARCH_WINDOW)
    ]

    def find_candidates(block: pd.DataFrame) -> pd.DataFrame:
        return _search_block(block.sort_values("rank"), coordinates, k)

    candidates = (
        ranked.withColumn("block", F.explode(F.sequence(*block_bounds)))
        .groupBy("block")
        .applyInPandas(find_candidates, "id string, neighbour string, distance double")
    )
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, k
    )
    return (
        candidates.groupBy("id")
        .agg(top_k.alias("closest"))
        .select("id", F.posexplode("closest"))
        .select(
            "id", (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance"
        )
    )


def _z_order(cell_columns: Sequence[str]) -> Column:
    """Interleave the bits of the cell indexes, offset so that negative indexes sort first."""
    bits_per_axis = 63 // len(cell_columns)
    offset_cells = [F.col(cell) + 2 ** (bits_per_axis - 1) for cell in cell_columns]
    interleaved_bits = [
        F.shiftleft(
            F.shiftright(cell, bit).bitwiseAND(1), bit * len(cell_columns) + axis
        )
        for axis, cell in enumerate(offset_cells)
        for bit in range(bits_per_axis)
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), interleaved_bits)


def _search_block(
    block: pd.DataFrame, coordinates: Sequence[str], k: int
) -> pd.DataFrame:
    """Find up to `k` nearest neighbours within the search window of each point in the block.

    Points replicated from adjacent blocks are used only as candidates.
    """
    positions = block[list(coordinates)].to_numpy()
    groups = pd.factorize(block["group"])[0]
    ids = block["id"].to_numpy()
    query_idx = np.flatnonzero(block["rank"] // _BLOCK_ROWS == block["block"])[:, None]

    candidate_idx = query_idx + np.arange(-_SEARCH_WINDOW, _SEARCH_WINDOW + 1)
    candidate_idx = np.where(
        (candidate_idx < 0) | (candidate_idx >= len(block)), query_idx, candidate_idx
    )
    distances = np.linalg.norm(positions[candidate_idx] - positions[query_idx], axis=2)
    distances[
        (candidate_idx == query_idx) | (groups[candidate_idx] != groups[query_idx])
    ] = np.inf

    top_k_idx = np.argsort(distances, axis=1, kind="stable")[:, :k]
    neighbours = pd.DataFrame(
        {
            "id": ids[np.broadcast_to(query_idx, top_k_idx.shape)].ravel(),
            "neighbour": ids[
                np.take_along_axis(candidate_idx, top_k_idx, axis=1)
            ].ravel(),
            "distance": np.take_along_axis(distances, top_k_idx, axis=1).ravel(),
        }
    )
    return neighbours[np.isfinite(neighbours["distance"])]
