"""Approximate statistics over raw order rows, using bounded-memory sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.dates import month_label, utc_day
from bezelbook.functions.numbers import to_number

DISTINCT_COUNT_COLUMNS = {
    "item_codes": "item_id",
    "styles": "ext_item_id",
    "work_orders": "work_order_id",
}
SIZE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_HLL_BITS = 14  # A standard error of 0.8%.
_QUANTILE_ACCURACY = 2_000  # A rank error of at most 0.05%.
_SKETCH_MERGE_PARTITIONS = 256


def estimate_distinct_codes(rows: DataFrame) -> DataFrame:
    """Estimate distinct item codes, styles and work orders per month, per year and overall.

    HyperLogLog sketches are built once per month, then unioned for the longer periods.
    """
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    monthly_sketches = rows.groupBy(
        F.trunc(utc_day("received_at"), "month").alias("month")
    ).agg(
        *[
            F.hll_sketch_agg(
                F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS
            ).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ]
    )
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ]
        )
    )


def estimate_frequent_styles(rows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate counts of the `ext_item_id` values found in at least `min_share` of non-null rows.

    The error is at most a tenth of that threshold, so styles just below it may also be returned.
    """
    max_items_tracked = round(40 / min_share)
    top_k = round(1.25 / min_share)
    style_rows = rows.filter(F.col("ext_item_id").isNotNull())
    # Merge in two stages so that no single task receives a sketch from every input split.
    partial_sketches = style_rows.groupBy(
        F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    ).agg(
        F.expr(f"approx_top_k_accumulate(ext_item_id, {max_items_tracked})").alias(
            "sketch"
        ),
        F.count("*").alias("rows"),
    )
    # Combining fails on empty input. Group by a constant key so empty partitions emit no group.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_sketch.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= F.col("rows") * (0.9 * min_share))
        .select(
            F.col("item").alias("ext_item_id"), F.col("count").alias("estimated_rows")
        )
    )


def estimate_stone_size_quantiles(rows: DataFrame) -> DataFrame:
    """Estimate quantiles of carats per stone for each stone type, after deduplicating rows."""
    carats, stones = F.col("carats"), F.col("stones")
    stone_sizes = (
        rows.filter(F.col("item_id_stone").isNotNull())
        .withColumn("carats", to_number(F.col("qty_1")))
        .withColumn("stones", to_number(F.col("pds_cw_qty")))
        .withColumn(
            "size", F.when((carats > 0) & (stones > 0), carats.cast("double") / stones)
        )
        .select("book_id", "row_no", "item_id_stone", "size")
        .distinct()
    )
    quantiles = F.percentile_approx(
        "size", list(SIZE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        stone_sizes.groupBy("item_id_stone")
        .agg(
            F.count("size").alias("stone_rows"),
            *[quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)],
        )
        .filter(F.col("stone_rows") > 0)
    )
