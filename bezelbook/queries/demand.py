"""Demand reports for buyers and planners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bezelbook.demand import materials, schedule, sketches, styles
from bezelbook.operators.units import build_order_units, resolve_styles
from bezelbook.queries.inputs import Inputs

DORMANT_SINCE = date(2025, 7, 1)


def weekly_stone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate required carats and stone counts by production week, stone type and grade."""
    inputs = Inputs(spark, data_dir)
    return materials.aggregate_stones_by_week(
        inputs.current_lines(), inputs["order_rows"]
    )


def monthly_metal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the required grams of each alloy and of pure metal by production month."""
    return materials.aggregate_metal_by_month(Inputs(spark, data_dir).current_lines())


def size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of ordered sizes and tones for each article and metal."""
    return materials.compute_size_mix(Inputs(spark, data_dir).current_lines())


def daily_production_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines in progress and due by day and article, with their committed carats."""
    return schedule.compute_daily_load(Inputs(spark, data_dir).current_lines())


def lead_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requested order-to-delivery lead times and count rush lines."""
    return schedule.compute_lead_times(Inputs(spark, data_dir).current_lines())


def top_styles_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered styles per category and quarter."""
    inputs = Inputs(spark, data_dir)
    return styles.get_top_styles(inputs.units(), inputs["style_master"])


def style_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all master styles by demand and assign ABC inventory classes."""
    inputs = Inputs(spark, data_dir)
    return styles.assign_abc_classes(inputs.units(), inputs["style_master"])


def dormant_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master styles with no orders since the cutoff date, as candidates for retirement."""
    inputs = Inputs(spark, data_dir)
    return styles.find_inactive_styles(
        inputs.units(), inputs["style_master"], DORMANT_SINCE
    )


def collection_demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current demand by collection, manufacturer and make type, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    units = resolve_styles(
        build_order_units(inputs.current_lines()), inputs["design_xref"]
    )
    return styles.build_collection_cube(units, inputs.database_master())


def frequent_style_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four styles in work orders, which could be made together."""
    inputs = Inputs(spark, data_dir)
    return styles.find_frequent_style_bundles(inputs.units(), inputs["style_master"])


def set_style_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find style families: connected components of styles ordered together as sets."""
    inputs = Inputs(spark, data_dir)
    return styles.find_set_families(
        build_order_units(inputs.lines()), inputs["style_master"]
    )


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item code, style and work order counts per month, per year and overall."""
    return sketches.estimate_distinct_codes(Inputs(spark, data_dir)["order_rows"])


def approx_heavy_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for heavy hitters: styles that each make up at least 0.1% of raw input."""
    return sketches.estimate_frequent_styles(Inputs(spark, data_dir)["order_rows"])


def approx_stone_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of single-stone weight for each stone type."""
    return sketches.estimate_stone_size_quantiles(Inputs(spark, data_dir)["order_rows"])
