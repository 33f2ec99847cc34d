"""Stone, metal and casting requirements for current order lines. Each line counts as one piece."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions import item_code
from bezelbook.functions.dates import month_label, week_start
from bezelbook.functions.numbers import CELL_TOTAL, to_number, sum_or_zero
from bezelbook.functions.text import false_if_null
from bezelbook.operators.footers import deduplicate_body_rows
from bezelbook.operators.joins import lookup
from bezelbook.operators.lines import SERIAL_KEY, production_due_date

CAST_ARTICLES = ("BAG", "BAN", "BLT", "BNG", "BRC", "MSR", "RNG")
PLAIN_TONES = ("Y", "W", "P")


def aggregate_stones_by_week(
    current_lines: DataFrame, rows: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Sum carats and stones by production week, stone type and grade, with cumulative carats."""
    stone_rows = rows.filter(F.col("item_id_stone").isNotNull()).select(
        *SERIAL_KEY,
        "row_no",
        "item_id_stone",
        to_number(F.col("qty_1")).alias("carats"),
        to_number(F.col("pds_cw_qty")).alias("stones"),
    )
    stone_totals = (
        deduplicate_body_rows(stone_rows, rows, profile.footer_rows)
        .groupBy(*SERIAL_KEY, "item_id_stone")
        .agg(F.sum("carats").alias("carats"), F.sum("stones").alias("stones"))
    )
    due_weeks = current_lines.select(
        *SERIAL_KEY,
        week_start(production_due_date(F.col("target_date"), profile)).alias(
            "week_start"
        ),
        item_code.grade(F.col("item_id")).alias("grade"),
    )
    weekly_totals = (
        lookup(
            stone_totals,
            due_weeks.filter(F.col("week_start").isNotNull()),
            SERIAL_KEY,
            "inner",
        )
        .groupBy("week_start", "item_id_stone", "grade")
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero("carats").cast(CELL_TOTAL).alias("carats"),
            sum_or_zero("stones").cast(CELL_TOTAL).alias("stones"),
        )
    )
    week_window = Window.partitionBy("item_id_stone", "grade").orderBy("week_start")
    return weekly_totals.withColumn(
        "carats_to_date", F.sum("carats").over(week_window).cast(CELL_TOTAL)
    )


def aggregate_metal_by_month(
    current_lines: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Sum alloy and pure metal grams by production month, with the month-over-month change."""
    monthly_totals = (
        current_lines.select(
            F.trunc(production_due_date(F.col("target_date"), profile), "month").alias(
                "month"
            ),
            item_code.metal(F.col("item_id")).alias("metal"),
            to_number(F.col("net_qty")).alias("net"),
            to_number(F.col("pure_qty")).alias("pure"),
        )
        .dropna(subset=["month", "metal"])
        .groupBy("month", "metal")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("pure").isNull()).alias("unweighed_lines"),
            sum_or_zero("net").alias("net_grams"),
            sum_or_zero("pure").alias("pure_grams"),
        )
    )
    month_window = Window.partitionBy("metal").orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    prev_month_grams = F.when(
        is_consecutive, F.lag("pure_grams").over(month_window)
    ).otherwise(0)
    return monthly_totals.withColumns(
        {
            "month": month_label("month"),
            "pure_change": (F.col("pure_grams") - prev_month_grams).cast(CELL_TOTAL),
        }
    )


def compute_size_mix(current_lines: DataFrame) -> DataFrame:
    """Compute each size's `share` of lines per article and metal, with line counts by tone."""
    item_id = F.col("item_id")
    article = F.col("article_code")
    tone = F.col("tone")
    tone_conditions = {
        f"tone_{letter.lower()}": tone == letter for letter in PLAIN_TONES
    }
    tone_conditions["tone_other"] = ~false_if_null(tone.isin(*PLAIN_TONES))
    group_keys = ["article_code", "metal"]
    size_counts = (
        current_lines.filter(article.isin(*CAST_ARTICLES))
        .select(
            article,
            item_code.metal(item_id).alias("metal"),
            item_code.lookup_size(item_id, article).alias("item_size"),
            item_code.tone(item_id).alias("tone"),
        )
        .dropna(subset=["metal", "item_size"])
        .groupBy(*group_keys, "item_size")
        .agg(
            F.count("*").alias("lines"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in tone_conditions.items()
            ],
        )
    )
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy(*group_keys))
    return size_counts.select(
        *group_keys, "item_size", "lines", share.alias("share"), *tone_conditions
    )
