"""Audits of the codes, diamond values and styles on order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook import codes
from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions import checks, item_code
from bezelbook.functions.dates import month_label, utc_day
from bezelbook.functions.numbers import CELL_NUMBER, to_number
from bezelbook.functions.text import empty_if_null, remove_whitespace
from bezelbook.operators.joins import lookup, unmatched
from bezelbook.operators.ordering import SlicedWindow, get_first_rows
from bezelbook.operators.spelling import find_fuzzy_matches
from bezelbook.operators.validation import get_style_values
from bezelbook.staging import stage


def find_missing_codes(lines: DataFrame) -> DataFrame:
    """Find metal, quality and size codes used in order lines but missing from the code tables."""
    item_id = F.col("item_id")
    article = F.col("article_code")
    is_unknown_size = item_code.lookup_size(item_id, article).isNull()
    missing_codes = {
        "metal": F.when(
            item_code.metal(item_id).isNull(), item_code.metal_code(item_id)
        ),
        "quality": F.when(
            item_code.grade(item_id) == codes.UNKNOWN_GRADE,
            item_code.quality_group(item_id),
        ),
        "size": F.when(
            article.isin(*codes.SIZES_BY_ARTICLE) & is_unknown_size,
            item_code.size_key(item_id, article),
        ),
    }
    return (
        lines.withColumns(missing_codes)
        .unpivot(["book_id", "item_id"], list(missing_codes), "field", "code")
        .filter(F.col("code").isNotNull())
        .groupBy("field", "code")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("book_id").alias("books"),
            F.min("item_id").alias("example_item_id"),
        )
    )


def find_unexported_pieces(lines: DataFrame) -> DataFrame:
    """Find lines whose ordered quantity exceeds the single piece exported to the workshop."""
    missing_pieces = F.col("ordered_pieces") - 1
    return (
        lines.withColumn("ordered_pieces", to_number(F.col("qty")))
        .filter(missing_pieces > 0)
        .select(
            "book_id",
            "row_no",
            "work_order_id",
            "item_id",
            "ordered_pieces",
            missing_pieces.cast(CELL_NUMBER).alias("missing_pieces"),
        )
    )


def build_validation_scorecard(validated: DataFrame, uploads: DataFrame) -> DataFrame:
    """Roll up validation failures by month and order desk (level 0), month (1) and overall (2)."""
    conditions = {
        "units": F.lit(True),
        "unknown_styles": F.col("wrong_style_code") == 1,
        "weight_errors": F.col("weight_error"),
        "piece_errors": F.col("pieces_error"),
        "bangle_checks": F.col("bangle_check"),
        "errors": F.col("error").isNotNull(),
    }
    book_counts = validated.groupBy("book_id", utc_day("received_at").alias("day")).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    totals = (
        book_counts.join(uploads.select("book_id", "uploaded_by"), "book_id", "left")
        .withColumns(
            {"month": month_label("day"), "desk": empty_if_null("uploaded_by")}
        )
        .rollup("month", "desk")
        .agg(
            (F.grouping("month") + F.grouping("desk")).cast("int").alias("level"),
            *[F.sum(name).alias(name) for name in conditions],
        )
    )
    return (
        totals.fillna("", ["month", "desk"])
        .select("level", "month", "desk", *conditions)
        .withColumn("error_rate", F.col("errors") / F.col("units"))
        .drop("errors")
    )


def reconcile_set_totals(
    units: DataFrame, master: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Compare each split set's diamond totals with the sum of its components' master values."""
    is_incomplete = F.col("master_wt").isNull() | F.col("master_pcs").isNull()
    all_known = F.count_if(is_incomplete) == 0
    set_totals = (
        lookup(
            units.filter(F.col("merged_set") == 1),
            get_style_values(master),
            ["style_code"],
        )
        .groupBy("book_id", "row_no")
        .agg(
            F.count("*").alias("components"),
            F.count_if(is_incomplete).alias("unknown_components"),
            F.max("dia_wt").alias("dia_wt"),
            F.max("dia_pcs").alias("dia_pcs"),
            F.when(all_known, F.sum("master_wt")).alias("master_wt"),
            F.when(all_known, F.sum("master_pcs")).alias("master_pcs"),
        )
        .filter(F.col("components") > 1)
    )
    result = checks.validation_result(
        checks.weight_within_tolerance(F.col("dia_wt"), F.col("master_wt"), profile),
        checks.pieces_match(F.col("dia_pcs"), F.col("master_pcs")),
    )
    return set_totals.withColumn(
        "verdict", F.when(F.col("unknown_components") > 0, "unknown").otherwise(result)
    )


def find_weight_outliers(
    lines: DataFrame, min_lines: int = 10, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find lines whose diamond weight is outside the relative tolerance of their style's median.

    Uses the exact lower median, computed from cumulative counts of each style's distinct weights.
    """
    line_weights = stage(
        lines.filter(F.col("ext_item_id").isNotNull() & (F.col("dia_wt") > 0)).select(
            "book_id", "row_no", "ext_item_id", "dia_wt"
        )
    )
    window = SlicedWindow(["ext_item_id"], ["dia_wt"])
    histogram = window.slice(line_weights.groupBy("ext_item_id", "dia_wt").count())
    totals = histogram.groupBy("ext_item_id").agg(F.sum("count").alias("style_lines"))
    medians = (
        lookup(
            window.running_totals(histogram, reached=F.col("count")),
            totals,
            ["ext_item_id"],
        )
        .filter(
            (F.col("style_lines") >= min_lines)
            & (F.col("reached") * 2 >= F.col("style_lines"))
        )
        .groupBy("ext_item_id", "style_lines")
        .agg(F.min("dia_wt").alias("median_wt"))
    )
    weight = F.col("dia_wt")
    median = F.col("median_wt")
    ratio = weight.cast("double") / median.cast("double")
    return (
        lookup(line_weights, medians, ["ext_item_id"], "inner")
        .filter(F.abs(weight - median) > median * F.lit(tolerance))
        .select(*line_weights.columns, "median_wt", "style_lines", ratio.alias("ratio"))
    )


def style_corrections(
    units: DataFrame, master: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return ordered styles missing from the master, with the closest match within `max_distance`.

    Edit distance ignores case and whitespace. `candidates` counts the master codes tied for
    closest; `suggestion` is the lexicographically smallest of them, or null if there are none.
    """
    has_style = F.col("style_code").isNotNull()
    normalized_code = remove_whitespace(F.upper("style_code"))
    unknown_styles = stage(
        unmatched(units.filter(has_style), master, ["style_code"])
        .groupBy("style_code")
        .agg(F.count("*").alias("units"), F.count_distinct("book_id").alias("books"))
        .withColumn("query", normalized_code)
    )
    master_codes = stage(
        master.filter(has_style)
        .groupBy(normalized_code.alias("target"))
        .agg(
            F.min("style_code").alias("suggestion"),
            F.count_distinct("style_code").alias("candidates"),
        )
    )
    fuzzy_matches = find_fuzzy_matches(
        unknown_styles.select(F.col("query").alias("text")).distinct(),
        master_codes.select(F.col("target").alias("text")),
        max_distance,
    )
    by_distance = (
        lookup(fuzzy_matches, master_codes, ["target"])
        .groupBy("query", "distance")
        .agg(
            F.min("suggestion").alias("suggestion"),
            F.sum("candidates").alias("candidates"),
        )
    )
    return (
        lookup(
            unknown_styles,
            get_first_rows(by_distance, ["query"], ["distance"]),
            ["query"],
        )
        .fillna(0, ["candidates"])
        .select("style_code", "units", "books", "suggestion", "distance", "candidates")
    )
