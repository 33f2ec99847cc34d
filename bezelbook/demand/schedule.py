"""Workshop load and lead times. Lines are pre-aggregated by day to keep window partitions small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions.dates import month_label, to_day
from bezelbook.functions.numbers import WEIGHT_TOTAL, sum_or_zero
from bezelbook.functions.text import empty_if_null

# Longer production times are assumed to come from a mistyped year.
MAX_PRODUCTION_DAYS = 366


def compute_daily_load(
    current_lines: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count open and due lines per day and article.

    A line is open from its order date through its production due date. The load is a running sum
    of +1/-1 deltas at the interval boundaries, which avoids exploding each line into daily rows.
    """
    intervals = (
        _aggregate_lines_by_dates(current_lines)
        .withColumn("due", F.date_sub("delivery", profile.production_lead_days))
        .filter(F.datediff("due", "ordered").between(0, MAX_PRODUCTION_DAYS))
    )
    events = F.array(
        F.struct(F.col("ordered").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("due").alias("day"), F.lit(0).alias("sign")),
        F.struct(F.date_add("due", 1).alias("day"), F.lit(-1).alias("sign")),
    )
    sign = F.col("sign")
    daily_deltas = (
        intervals.select("article", "lines", "dia_wt", F.inline(events))
        .groupBy("article", "day")
        .agg(
            F.sum(sign * F.col("lines")).alias("line_change"),
            F.sum(sign * F.col("dia_wt")).alias("weight_change"),
            sum_or_zero(F.when(sign == 0, F.col("lines"))).alias("due_lines"),
        )
    )
    day_window = Window.partitionBy("article").orderBy("day")
    load_intervals = daily_deltas.withColumns(
        {
            "open_lines": F.sum("line_change").over(day_window),
            "open_dia_wt": F.sum("weight_change").over(day_window).cast(WEIGHT_TOTAL),
            "last_day": F.date_sub(F.lead("day").over(day_window), 1),
        }
    )
    return load_intervals.filter(F.col("open_lines") > 0).select(
        F.explode(F.sequence("day", "last_day")).alias("work_day"),
        "article",
        "open_lines",
        "open_dia_wt",
        "due_lines",
    )


def compute_lead_times(
    current_lines: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Summarise order-to-delivery days per order month and article, with exact percentiles.

    A rush line has a lead time of at most `profile.production_lead_days`.
    """
    lead_time_counts = (
        _aggregate_lines_by_dates(current_lines)
        .groupBy(
            month_label("ordered").alias("month"),
            "article",
            F.datediff("delivery", "ordered").alias("days"),
        )
        .agg(F.sum("lines").alias("count"))
    )
    window = Window.partitionBy("month", "article")
    days, count = F.col("days"), F.col("count")

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, days))

    return (
        lead_time_counts.withColumns(
            {
                "reached": F.sum(count).over(window.orderBy(days)),
                "all": F.sum(count).over(window),
            }
        )
        .groupBy("month", "article")
        .agg(
            F.sum(count).alias("lines"),
            (F.sum(days * count) / F.sum(count)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            sum_or_zero(F.when(days <= profile.production_lead_days, count)).alias(
                "rush_lines"
            ),
        )
    )


def _aggregate_lines_by_dates(lines: DataFrame) -> DataFrame:
    """Count lines and sum carats by article, order date and delivery date, dropping null dates."""
    return (
        lines.groupBy("article_code", "trans_date", "target_date")
        .agg(F.count("*").alias("lines"), F.sum("dia_wt").alias("dia_wt"))
        .select(
            empty_if_null("article_code").alias("article"),
            to_day(F.col("trans_date")).alias("ordered"),
            to_day(F.col("target_date")).alias("delivery"),
            "lines",
            "dia_wt",
        )
        .dropna(subset=["ordered", "delivery"])
    )
