"""Style demand analysis: rankings, co-occurrence and inactive styles.

Demand is measured in distinct work orders wherever a re-sent book must not be double-counted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.dates import quarter_label, utc_day
from bezelbook.functions.numbers import WEIGHT_TOTAL, zero_if_null, sum_or_zero
from bezelbook.functions.text import empty_if_null
from bezelbook.operators.graph import connected_components
from bezelbook.operators.itemsets import find_frequent_itemsets
from bezelbook.operators.joins import skew_join, lookup, semi_join
from bezelbook.operators.ordering import SlicedWindow, get_first_rows, top_rows
from bezelbook.operators.validation import get_style_values
from bezelbook.staging import stage

# A style is in a class if higher-ranked styles account for less than this percentage of demand.
ABC_THRESHOLDS = {"A": 80, "B": 95}
COLLECTION_DIMENSIONS = ("base_collection_name", "manufacturer", "make_type")


def get_top_styles(units: DataFrame, master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` master styles by work order count for each quarter and category."""
    return (
        units.filter(F.col("work_order_id").isNotNull())
        .groupBy(
            F.trunc(utc_day("received_at"), "quarter").alias("quarter"), "style_code"
        )
        .agg(F.count_distinct("work_order_id").alias("work_orders"))
        .join(get_style_values(master), "style_code")
        .withColumns(
            {"quarter": quarter_label("quarter"), "category": empty_if_null("category")}
        )
        .transform(
            top_rows,
            ["quarter", "category"],
            [F.desc("work_orders"), "style_code"],
            top_n,
        )
        .select("quarter", "category", "place", "style_code", "work_orders")
    )


def assign_abc_classes(units: DataFrame, master: DataFrame) -> DataFrame:
    """Rank all master styles by demand and add their cumulative share and ABC class."""
    order_counts = units.groupBy("style_code").agg(
        F.count_distinct("work_order_id").alias("work_orders")
    )
    demand = F.col("work_orders")
    rank_window = SlicedWindow([], ["negated_demand", "style_code"])
    styles = rank_window.slice(
        get_style_values(master)
        .select("style_code")
        .join(order_counts, "style_code", "left")
        .fillna(0, ["work_orders"])
        .withColumn("negated_demand", -demand)
    )
    (total_demand,) = styles.agg(sum_or_zero(demand)).first()
    scaled_prior_demand = (F.col("reached") - demand) * 100
    class_cases = [
        F.when(scaled_prior_demand < total_demand * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return rank_window.running_totals(styles, place=F.lit(1), reached=demand).select(
        "style_code",
        "work_orders",
        "place",
        F.try_divide("reached", F.lit(total_demand)).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def find_inactive_styles(
    units: DataFrame, master: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return master styles with no order received on or after `cutoff_date` (UTC)."""
    order_stats = units.groupBy("style_code").agg(
        F.count("*").alias("units"), utc_day(F.max("received_at")).alias("last_ordered")
    )
    return (
        get_style_values(master)
        .select("style_code", "category")
        .join(order_stats, "style_code", "left")
        .filter(
            F.col("last_ordered").isNull()
            | (F.col("last_ordered") < F.lit(cutoff_date))
        )
        .fillna(0, ["units"])
    )


def build_collection_cube(units: DataFrame, database_master: DataFrame) -> DataFrame:
    """Build a cube of units, styles and gross weight by collection, manufacturer and make type.

    Each style has one value per dimension, so distinct style counts are additive after
    pre-aggregating by style.
    """
    styles = get_first_rows(
        database_master.filter(F.col("style_code") != ""),
        ["style_code"],
        ["master_pos"],
    )
    cube = (
        units.groupBy("style_code")
        .count()
        .join(styles, "style_code")
        .cube(*COLLECTION_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("count").alias("units"),
            F.count("*").alias("styles"),
            F.sum(F.col("gross_wt") * F.col("count"))
            .cast(WEIGHT_TOTAL)
            .alias("gross_wt"),
        )
    )
    return cube.fillna("ALL", list(COLLECTION_DIMENSIONS)).select(
        "totalled", *COLLECTION_DIMENSIONS, "units", "styles", "gross_wt"
    )


def find_frequent_style_bundles(
    units: DataFrame, master: DataFrame, min_support: int = 3, max_size: int = 4
) -> DataFrame:
    """Find itemsets of master styles that co-occur in at least `min_support` work orders."""
    order_styles = units.select("work_order_id", "style_code").dropna().distinct()
    baskets = semi_join(order_styles, master, ["style_code"]).select(
        F.col("work_order_id").alias("basket"), F.col("style_code").alias("item")
    )
    return find_frequent_itemsets(baskets, min_support, max_size).select(
        F.array_join("items", " | ").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("support").alias("baskets"),
        (F.col("support") / F.col("peak")).alias("all_confidence"),
    )


def find_set_families(units: DataFrame, master: DataFrame) -> DataFrame:
    """Link master styles that share a set and return each one's `family` and `partners` count."""
    # Lines with the same `ext_item_id` represent one set, regardless of how often it is ordered.
    set_styles = units.filter(F.col("merged_set") == 1).select(
        F.unhex(F.sha2("ext_item_id", 256)).alias("set_id"), "style_code"
    )
    members = stage(semi_join(set_styles.distinct(), master, ["style_code"]))
    sets = members.groupBy("set_id").agg(
        F.min("style_code").alias("anchor"), F.count("*").alias("set_size")
    )
    members = stage(
        lookup(members, sets.filter(F.col("set_size") > 1), ["set_id"], "inner")
    )
    edges = members.select("style_code", "anchor").distinct().toDF("a", "b")
    families = connected_components(edges).toDF("style_code", "family", "family_size")
    return families.join(_count_partners(members), "style_code")


def _count_partners(members: DataFrame) -> DataFrame:
    """Count the distinct other styles that share a set with each style.

    Partners in a style's largest set are counted from that set's size. Only its remaining sets
    are joined, to find partners that are not in the largest set.
    """
    largest_sets = members.groupBy("style_code").agg(
        F.max(F.struct("set_size", "set_id")).alias("largest")
    )
    other_sets = lookup(members, largest_sets, ["style_code"]).filter(
        F.col("set_id") != F.col("largest.set_id")
    )
    partners = members.select(
        "set_id", "set_size", F.col("style_code").alias("partner")
    )
    extra_counts = (
        skew_join(other_sets, partners, ["set_id"], "set_size", "partner")
        .select("style_code", "largest.set_id", "partner")
        .join(partners, ["set_id", "partner"], "left_anti")
        .groupBy("style_code")
        .agg(F.count_distinct("partner").alias("further"))
    )
    partner_count = F.col("largest.set_size") - 1 + zero_if_null("further")
    return largest_sets.join(extra_counts, "style_code", "left").select(
        "style_code", partner_count.alias("partners")
    )
