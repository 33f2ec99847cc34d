"""Exact set similarity join, for sets stored as one row per member."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.functions.digest import unordered_digest
from bezelbook.operators.joins import skew_join, lookup
from bezelbook.staging import stage


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of sets `a` < `b` whose Jaccard `similarity` is at least `threshold`.

    `members` has distinct rows of `set_id` and string `item`. The output column `shared` is the
    intersection size. Identical sets are deduplicated to one representative before comparison, so
    duplicates add output rows but no extra comparisons.
    """
    members = stage(members)
    sets = stage(_with_representatives(members, min_size))
    distinct_sets = sets.filter(F.col("set_id") == F.col("representative"))
    items = lookup(members, distinct_sets.select("set_id", "size"), ["set_id"], "inner")
    item_counts = (
        items.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    items = stage(lookup(items, item_counts, ["item"], "inner"))

    similar_pairs = _compute_similarity(
        _generate_candidate_pairs(items, threshold), items
    ).filter(
        F.col("shared") * threshold.denominator >= F.col("either") * threshold.numerator
    )
    identical_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        "set_id", "set_id", "size", "size"
    )
    return _expand_representative_pairs(
        similar_pairs.union(identical_pairs), sets
    ).select(
        "a", "b", "shared", (F.col("shared") / F.col("either")).alias("similarity")
    )


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    sets = (
        members.groupBy("set_id")
        .agg(
            F.count("*").alias("size"), unordered_digest(F.col("item")).alias("digest")
        )
        .filter(F.col("size") >= min_size)
    )
    representatives = sets.groupBy("size", "digest").agg(
        F.min("set_id").alias("representative"), F.count("*").alias("copies")
    )
    return lookup(sets, representatives, ["size", "digest"]).drop("digest")


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs where set `a` is no larger than set `b`, with their summed `sizes`.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
    detection", 2008). Two sets only need to match on their rarest shared item, so an item is a
    join key only if its `reach`, the number of items in its set that are at least as frequent, is
    high enough. This filters out frequent items, which would pair nearly all sets.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    suffix_size, size = F.col("reach"), F.col("size")
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("holders"))
    prefix_frequencies = (
        items.groupBy("set_id", "size", "holders")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
        .filter(suffix_size * denominator >= size * numerator)
        .select("set_id", "holders", "reach")
    )
    prefix_items = stage(
        lookup(items, prefix_frequencies, ["set_id", "holders"], "inner")
    )
    key_counts = (
        prefix_items.groupBy("item")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    prefix_items = lookup(prefix_items, key_counts, ["item"], "inner").select(
        "item", "uses", "set_id", size, suffix_size
    )
    # A set needs more overlap with a set of equal size than with a smaller one, so the smaller
    # side of a pair can use a shorter prefix.
    short_prefix_items = prefix_items.filter(
        suffix_size * (numerator + denominator) >= size * 2 * numerator
    )

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.toDF("item", "uses", side, f"{side}_size", f"{side}_reach")

    a_size, b_size = F.col("a_size"), F.col("b_size")
    return (
        skew_join(
            alias_side(short_prefix_items, "a"),
            alias_side(prefix_items, "b"),
            ["item"],
            "uses",
            "b",
        )
        .filter((a_size < b_size) | ((a_size == b_size) & (F.col("a") < F.col("b"))))
        .filter(
            F.least("a_reach", "b_reach") * (numerator + denominator)
            >= (a_size + b_size) * numerator
        )
        .select("a", "b", (a_size + b_size).alias("sizes"))
        .distinct()
    )


def _compute_similarity(candidates: DataFrame, items: DataFrame) -> DataFrame:
    a_items, b_items = (
        items.select(F.col("set_id").alias(side), "item") for side in "ab"
    )
    return (
        lookup(a_items, candidates, ["a"], "inner")
        .join(b_items, ["b", "item"], "left_semi")
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("either"))
    )


def _expand_representative_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the sets they represent."""
    set_mapping = sets.select("representative", "set_id", "copies")
    a_sets = set_mapping.drop("copies").toDF("a", "a_set")
    b_sets = set_mapping.toDF("b", "b_set", "copies")
    b_counts = b_sets.filter(F.col("b") == F.col("b_set")).drop("b_set")
    a_expanded = lookup(a_sets, lookup(pairs, b_counts, ["b"]), ["a"], "inner")
    return (
        skew_join(a_expanded, b_sets, ["b"], "copies", "b_set")
        .filter((F.col("a") != F.col("b")) | (F.col("a_set") < F.col("b_set")))
        .withColumns(
            {"a": F.least("a_set", "b_set"), "b": F.greatest("a_set", "b_set")}
        )
    )
