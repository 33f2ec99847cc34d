"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine.

Similar vectors collide in many buckets. Each vector ranks its buckets by descending size, and a
pair is counted only in the first bucket they share. Members known to share an earlier bucket are
not compared again, so a near-duplicate cluster is usually resolved in one bucket. In a large
bucket, members within half the threshold angle of the centroid are all linked without pairwise
comparison.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.cross_polytope import CrossPolytopeHash, padded_width, normalize_rows
from bezelbook.llm.frames import broadcast_if_small, pack_row, unpack_row
from bezelbook.llm.links import (
    BOTH,
    LEFT,
    REPORT_SCHEMA,
    RIGHT,
    assign_tiles,
    assign_link_components,
    get_linked_row_pairs,
    compute_intersection_sizes,
    build_link_report,
    compute_side_loads,
    split_tile_sides,
)
from bezelbook.llm.words import flatten_lists, to_list_array, find_run_starts
from bezelbook.operators.joins import lookup
from bezelbook.staging import stage, stage_result

_NUMBERS_PER_STEP = 2**17
_NUMBERS_PER_TASK = 2**21
_COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """LSH search parameters. `recall` is the probability of finding a pair right at the threshold.

    Each vector probes `probes` buckets per table, and each tile holds `tile_rows` vectors per side.
    """

    recall: float = 0.999
    probes: int = 4
    tile_rows: int = 512
    seed: int = 0


def assign_embedding_components(
    vectors: DataFrame, threshold: float = 0.95, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows with a `vec_id` and an `embedding`.

    A pair is linked only if its double-precision cosine similarity is at least `threshold`.
    `n_links` counts the other rows linked to a row, including exact duplicates. `component_id` is
    the lowest id in the row's connected component (its own id if unlinked), and `kept` is true
    when that equals the row's id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. Rows with null or duplicate ids are processed
    normally; a null id is kept only if its component has no non-null id. Empty input produces an
    empty result.
    """
    if not (0 < threshold <= 1 and 0 < search.recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    embedding = F.col("embedding")
    packed = pack_row(
        vectors,
        node=F.when(_is_finite_nonzero(embedding), F.xxhash64(embedding)),
        vec_id=F.col("vec_id"),
        embedding=embedding,
    )

    def compute_components() -> DataFrame:
        nodes = stage(
            packed.filter(F.col("node").isNotNull())
            .groupBy("node", "embedding")
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        )
        members = _assign_buckets(nodes, threshold, search)
        cores = stage(_find_bucket_cores(members, nodes, threshold, search.tile_rows))
        pairwise_reports = _compare(members, cores, nodes, threshold, search.tile_rows)
        reports = stage(_build_core_link_reports(cores).union(pairwise_reports))
        linked = assign_link_components(nodes.drop("embedding"), reports).filter(
            F.col("n_links") > 0
        )
        return linked.select("node", "n_links", "component_id")

    components = broadcast_if_small(
        stage_result(vectors.sparkSession, compute_components)
    )
    component_id = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(
        F.col("component_id")
    )
    output_cols = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    return unpack_row(
        packed.join(components, "node", "left").withColumns(output_cols), *output_cols
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _assign_buckets(
    nodes: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Return one row per `node` and non-singleton `bucket`, with the bucket's `size`.

    `earlier` lists the node's higher-ranked buckets, and `first` is its top-ranked bucket.
    `main` is the highest-ranked `first` among the bucket's members.
    """
    counts_by_width: Counter[int] = Counter()
    for dimension, count in nodes.groupBy(F.size("embedding")).count().collect():
        counts_by_width[padded_width(dimension)] += count
    hashes = {
        width: CrossPolytopeHash.planned(
            width, count, threshold, search.recall, search.probes, search.seed
        )
        for width, count in counts_by_width.items()
    }
    hashed = stage(
        nodes.select("node", "embedding").mapInArrow(
            partial(_hash_vectors, hashes), "node bigint, buckets array<bigint>"
        )
    )
    node_buckets = hashed.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    sort_key = F.struct((-F.col("count")).alias("smallness"), "bucket")
    members = stage(
        lookup(node_buckets, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ranked"))
        .select("node", "ranked", F.posexplode("ranked"))
        .select(
            "node",
            F.col("col.bucket").alias("bucket"),
            (-F.col("col.smallness")).alias("size"),
            F.slice("ranked.bucket", 1, F.col("pos")).alias("earlier"),
            F.col("ranked")[0].alias("first"),
        )
    )
    main_buckets = members.groupBy("bucket").agg(F.min("first")["bucket"].alias("main"))
    return stage(
        lookup(members, main_buckets, ["bucket"]).withColumn(
            "first", F.col("first.bucket")
        )
    )


def _hash_vectors(
    hashes: dict[int, CrossPolytopeHash], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = np.diff(batch["embedding"].offsets)
        for dimension in np.unique(dimensions).tolist():
            dim_batch = batch.filter(dimensions == dimension)
            width = padded_width(dimension)
            chunk_size = max(_NUMBERS_PER_STEP // width, 1)
            for start in range(0, len(dim_batch), chunk_size):
                chunk = dim_batch[start : start + chunk_size]
                buckets = hashes[width].buckets(_unit_matrix(chunk["embedding"]))
                offsets = np.arange(len(chunk) + 1) * buckets.shape[1]
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "buckets": to_list_array(buckets.ravel(), offsets),
                    }
                )


def _find_bucket_cores(
    members: DataFrame, nodes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Find the members near the centroid of each large bucket that all its members rank first."""
    candidates = members.filter(
        (F.col("size") > tile_rows) & (F.col("bucket") == F.col("main"))
    )
    unit_vectors = nodes.join(
        broadcast_if_small(candidates.select("node", "bucket")), "node"
    ).select(
        "bucket", "node", "copies", _unit_vector(F.col("embedding")).alias("direction")
    )
    # Decimal sums are independent of row order, so the centroid is deterministic across retries.
    centroids = (
        unit_vectors.select("bucket", F.posexplode("direction"))
        .groupBy("bucket", "pos")
        .agg(F.sum(F.col("col").cast("decimal(8,6)")).cast("double").alias("sum"))
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums"))
        .select("bucket", _unit_vector(F.col("sums")).alias("centre"))
    )
    cosine = _array_sum(F.zip_with("direction", "centre", lambda a, b: a * b))
    half_angle_cosine = sqrt((1 + threshold) / 2)
    return (
        lookup(unit_vectors, centroids, ["bucket"])
        .filter(cosine >= half_angle_cosine + _COSINE_TOLERANCE)
        .select("bucket", "node", "copies")
    )


def _build_core_link_reports(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("bucket").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("links")
    return lookup(cores, totals, ["bucket"]).select("node", "root", n_links)


def _compare(
    members: DataFrame,
    cores: DataFrame,
    nodes: DataFrame,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Compare members within each bucket, skipping pairs covered by its core or main bucket."""
    core_flags = cores.select("node", "bucket", F.lit(True).alias("in_core"))
    covered_by_main = (F.col("first") == F.col("main")) & (
        F.col("bucket") != F.col("main")
    )
    is_covered = covered_by_main | F.col("in_core").isNotNull()
    sides = F.when(is_covered, F.lit([RIGHT])).otherwise(F.lit([BOTH, LEFT]))
    with_sides = (
        members.join(core_flags, ["node", "bucket"], "left")
        .select(
            "node",
            "bucket",
            "earlier",
            F.explode(sides).alias("side"),
            F.lit(1).alias("load"),
        )
        .withColumn("group", F.xxhash64("bucket", F.col("side") == BOTH))
    )
    with_loads = lookup(
        with_sides, compute_side_loads(with_sides, "group"), ["group"], "inner"
    )
    tiles = stage(
        assign_tiles(with_loads, "group", tile_rows).select(
            "tile", "side", "node", "earlier"
        )
    )

    # Most tiles hold only two or three vectors, so batch many tiles into each Python UDF call.
    avg_dimension = nodes.agg(F.avg(F.size("embedding"))).first()[0] or 0
    n_batches = int(tiles.count() * avg_dimension) // _NUMBERS_PER_TASK
    n_batches += int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup(tiles, nodes.drop("first_id"), ["node"], "inner")
        .groupBy(F.pmod("tile", F.lit(n_batches)))
        .applyInArrow(lambda batch: _compare_tiles(batch, threshold), REPORT_SCHEMA)
    )


def _compare_tiles(batch: pa.Table, threshold: float) -> pa.Table:
    batch = batch.sort_by("tile")
    tiles, sides, nodes, copies = (
        batch[name].to_numpy() for name in ("tile", "side", "node", "copies")
    )
    embeddings, earlier_buckets = (
        batch[name].combine_chunks() for name in ("embedding", "earlier")
    )
    empty = np.zeros(0, np.int64)
    reports = [build_link_report(empty, empty, empty, empty)]
    for rows in (
        slice(*bounds) for bounds in pairwise([*find_run_starts(tiles), len(tiles)])
    ):
        left, right = split_tile_sides(sides[rows])
        unit_vectors = _unit_matrix(embeddings[rows])
        is_linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
        if len(get_linked_row_pairs(sides[rows], is_linked)[0]):
            is_linked &= (
                compute_intersection_sizes(
                    earlier_buckets[rows].take(left), earlier_buckets[rows].take(right)
                )
                == 0
            )
            pairs = get_linked_row_pairs(sides[rows], is_linked)
            reports.append(build_link_report(nodes[rows], copies[rows], *pairs))
    return pa.concat_tables(reports).combine_chunks()


def _unit_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return normalize_rows(flatten_lists(embeddings).reshape(len(embeddings), -1))


def _unit_vector(vector: Column) -> Column:
    def normalize(norm: Column) -> Column:
        return F.transform(vector, lambda x: F.try_divide(x, norm))

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x), normalize)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
