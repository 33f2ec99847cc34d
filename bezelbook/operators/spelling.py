"""An exact edit-distance join that only compares strings sharing a selective blocking key."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.operators.joins import lookup
from bezelbook.staging import ensure_parallelism, stage

_MAX_SHORT_TEXT_LENGTH = 24
# A segment is rare if it occurs in at most this many queries or at most this many targets.
_RARE_SEGMENT_THRESHOLD = 4


def find_fuzzy_matches(
    queries: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return all (`query`, `target`) pairs within `max_distance` edits, with their `distance`.

    Both inputs must have a `text` column.
    """
    return (
        generate_candidate_pairs(queries, targets, max_distance)
        .withColumn("distance", F.levenshtein("query", "target", max_distance))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def generate_candidate_pairs(
    queries: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Return a superset of the matching (`query`, `target`) pairs, possibly with duplicates.

    Two matching strings become equal after deleting up to `max_distance` characters from each,
    so deletion variants are highly selective join keys. Long strings have too many variants and
    are split into `max_distance + 1` segments, at least one of which must be unedited and near its
    original position. Strings that share a rare segment are paired. A frequent segment, such as a
    common prefix, is removed instead, and the search repeats on the remainders.
    """
    tolerances = {"query": max_distance, "target": 0}
    remaining = {
        side: df.select(
            F.col("text").alias(side), F.col("text").alias("rest"), _hash_key(F.lit(0))
        )
        for side, df in (("query", queries), ("target", targets))
    }
    pairs = []
    while True:
        short, long = {}, {}
        for side, tolerance in tolerances.items():
            df = ensure_parallelism(remaining[side], ["rest"])
            short[side] = df.filter(
                F.length("rest") <= _MAX_SHORT_TEXT_LENGTH + tolerance
            )
            long[side] = df.filter(
                F.length("rest") > _MAX_SHORT_TEXT_LENGTH - tolerance
            )
        pairs.append(
            _join_candidates(
                *[_deletion_keys(df, max_distance) for df in short.values()]
            )
        )
        if any(df.isEmpty() for df in long.values()):
            return reduce(DataFrame.union, pairs)

        segments = [
            stage(_segment_keys(long[side], max_distance + 1, tolerances[side]))
            for side in tolerances
        ]
        flagged = dict(zip(tolerances, _flag_rare_segments(*segments)))
        pairs.append(_join_candidates(*[df.filter("rare") for df in flagged.values()]))
        remaining = {
            side: stage(df.filter("NOT rare").drop("rare"))
            for side, df in flagged.items()
        }


def _flag_rare_segments(queries: DataFrame, targets: DataFrame) -> list[DataFrame]:
    """Filter both sides to shared keys and flag each `key` that is `rare` on either side."""
    query_counts = queries.groupBy("key").agg(F.count("*").alias("queries"))
    target_counts = targets.groupBy("key").agg(F.count("*").alias("targets"))
    is_rare = F.least("queries", "targets") <= _RARE_SEGMENT_THRESHOLD
    shared = stage(
        query_counts.join(target_counts, "key").select("key", is_rare.alias("rare"))
    )
    return [lookup(df, shared, ["key"], "inner") for df in (queries, targets)]


def _join_candidates(queries: DataFrame, targets: DataFrame) -> DataFrame:
    # Size estimates ignore the fan-out from exploding the keys, so prevent a broadcast join.
    query_keys = queries.select("query", "key").hint("merge")
    return (
        targets.select("target", "key")
        .join(query_keys, "key")
        .select("query", "target")
    )


def _hash_key(*cols: Column | str) -> Column:
    return F.xxhash64(*cols).alias("key")


def _deletion_keys(df: DataFrame, max_deletions: int) -> DataFrame:
    variants = df.withColumn("at", F.lit(1))
    for _ in range(max_deletions):
        # Deleting just past the end is a no-op, which yields the variants with fewer deletions.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("rest") + 1))
        ).withColumn("rest", F.overlay("rest", F.lit(""), "at", 1))
    return variants.withColumn("key", _hash_key("key", "rest"))


def _segment_keys(df: DataFrame, num_segments: int, tolerance: int) -> DataFrame:
    """Return one row per segment, with the segment hashed into `key` and removed from `rest`.

    Covers every change in string length and segment offset within `tolerance` edits.
    """

    def explode_range(values: range) -> Column:
        return F.explode(F.lit(list(values)))

    length = F.length("rest") + F.col("growth")
    width = F.floor(length / num_segments).cast("int")
    start = F.col("piece_no") * width + F.col("shift") + 1
    edits_before = F.abs("shift")
    edits_after = F.abs(F.col("growth") + F.col("shift"))
    key = _hash_key("key", length, "piece_no", F.col("rest").substr(start, width))
    return (
        df.withColumn("piece_no", explode_range(range(num_segments)))
        .withColumn("growth", explode_range(range(-tolerance, tolerance + 1)))
        .withColumn("shift", explode_range(range(-tolerance, tolerance + 1)))
        .filter((start >= 1) & (edits_before + edits_after <= tolerance))
        .withColumns({"key": key, "rest": F.overlay("rest", F.lit(""), start, width)})
        .select(*df.columns)
        .distinct()
    )
