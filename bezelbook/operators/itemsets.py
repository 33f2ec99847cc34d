"""Exact frequent itemset mining up to a maximum size, on baskets stored as one row per item.

MLlib's FP-growth needs each basket in a single row and cannot limit the itemset size, so it
cannot handle one very large basket, or even three identical baskets of forty items.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.operators.joins import skew_join, lookup, semi_join
from bezelbook.operators.ordering import top_rows
from bezelbook.staging import stage

LARGE_BASKET_SIZE = 64
COMMON_SUPPORT = 100_000

_ITEMSET_KEY = ["prefix", "item"]
_GROUP_KEY = ["prefix", "basket"]


def find_frequent_itemsets(
    baskets: DataFrame,
    min_support: int,
    max_size: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
    common_support: int = COMMON_SUPPORT,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` sorted `items` that occur in at least `min_support` baskets.

    `baskets` has distinct rows of `basket` and string `item`. `support` is the number of baskets
    containing the itemset, and `peak` is the support of its most frequent item.

    Each level holds the occurrences of the frequent itemsets of one size, as a `prefix` and a last
    `item`. Self-joining a level on prefix and basket generates the candidates of the next size.
    """
    baskets = stage(baskets)
    item_counts = baskets.groupBy("item").agg(F.count("*").alias("peak"))
    level = lookup(
        baskets, item_counts.filter(F.col("peak") >= min_support), ["item"], "inner"
    )
    empty_prefix = F.array().cast("array<string>")
    level = stage(level.withColumns({"prefix": empty_prefix, "support": F.col("peak")}))
    itemsets_by_level = []
    for _ in range(1, max_size):
        candidates = _find_cooccurrences(level, min_support, large_basket_size).select(
            F.array_append("prefix", F.col("a")).alias("prefix"),
            "basket",
            F.col("b").alias("item"),
            F.greatest("a_peak", "b_peak").alias("peak"),
            (F.least("a_support", "b_support") > common_support).alias("common"),
        )
        has_hot_keys = not level.filter(F.col("support") > common_support).isEmpty()
        level = stage(
            _with_support(candidates, has_hot_keys).filter(
                F.col("support") >= min_support
            )
        )
        itemsets_by_level.append(level.drop("basket").distinct())
    return reduce(DataFrame.unionByName, itemsets_by_level).select(
        F.array_append("prefix", F.col("item")).alias("items"), "support", "peak"
    )


def _with_support(occurrences: DataFrame, has_hot_keys: bool) -> DataFrame:
    """Add the itemset's `support` to each occurrence.

    An itemset's support cannot exceed that of either parent. Unless both parents are `common`, its
    occurrences fit in one task, so a window counts them in a single shuffle. The remaining
    itemsets are aggregated first and joined back, so that skewed partitions can be split.
    """
    rare_rows = occurrences.filter(~F.col("common")).drop("common")
    rare_with_support = rare_rows.withColumn(
        "support", F.count("*").over(Window.partitionBy(*_ITEMSET_KEY))
    )
    if not has_hot_keys:
        return rare_with_support
    common_rows = occurrences.filter("common").drop("common")
    support_counts = common_rows.groupBy(*_ITEMSET_KEY).agg(
        F.count("*").alias("support")
    )
    return rare_with_support.unionByName(
        lookup(common_rows, support_counts, _ITEMSET_KEY, "inner")
    )


def _find_cooccurrences(
    level: DataFrame, min_support: int, large_basket_size: int
) -> DataFrame:
    """Find the baskets containing each pair `a` < `b` with the same prefix.

    The result is complete for frequent pairs, but may be partial for infrequent ones.

    Self-joining large baskets is avoided where possible. A frequent pair occurs in at least
    `min_support` baskets, so it is still found if each item is excluded from its `min_support - 1`
    largest ones. The excluded baskets are then checked only for pairs that were found elsewhere
    and whose items both occur in some large basket.
    """
    basket_sizes = level.groupBy(*_GROUP_KEY).agg(F.count("*").alias("size"))
    large_baskets = basket_sizes.filter(F.col("size") > large_basket_size)
    is_ordered = F.col("a") < F.col("b")
    if large_baskets.isEmpty():
        # Both sides of the self-join reuse the same shuffle.
        return (
            _alias_join_side(level, "a")
            .join(_alias_join_side(level, "b").hint("merge"), _GROUP_KEY)
            .filter(is_ordered)
        )

    with_sizes = stage(lookup(level, large_baskets, _GROUP_KEY).fillna(1, ["size"]))
    large_basket_rows = with_sizes.filter(F.col("size") > large_basket_size)
    excluded = top_rows(
        large_basket_rows, _ITEMSET_KEY, [F.desc("size"), "basket"], min_support - 1
    )
    excluded = stage(excluded.select(*_GROUP_KEY, "item"))
    remaining = with_sizes.join(excluded, [*_GROUP_KEY, "item"], "left_anti")
    cooccurrences = skew_join(
        _alias_join_side(remaining, "a"),
        _alias_join_side(remaining, "b"),
        _GROUP_KEY,
        "size",
        "b",
    )
    cooccurrences = stage(cooccurrences.filter(is_ordered))

    candidate_pairs = cooccurrences.drop("basket")
    for side in "ab":
        candidate_pairs = semi_join(
            candidate_pairs, _alias_join_side(excluded, side), ["prefix", side]
        )
    candidate_pairs = candidate_pairs.distinct()
    recovered = [
        lookup(
            candidate_pairs, _alias_join_side(excluded, side), ["prefix", side], "inner"
        ).join(
            _alias_join_side(large_basket_rows, other_side),
            [*_GROUP_KEY, other_side],
            "left_semi",
        )
        for side, other_side in ("ab", "ba")
    ]
    return cooccurrences.unionByName(
        reduce(DataFrame.unionByName, recovered).distinct()
    )


def _alias_join_side(level: DataFrame, side: str) -> DataFrame:
    count_aliases = {column: f"{side}_{column}" for column in ("peak", "support")}
    return level.withColumnsRenamed({"item": side, **count_aliases})
