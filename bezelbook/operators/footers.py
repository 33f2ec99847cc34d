"""Find where each book's body ends and count its body rows.

The input may contain duplicate rows and be heavily skewed towards one book. Both are handled by
aggregating row numbers into bitmasks before any shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.masks import (
    mask_contains_row,
    nth_highest_row,
    row_bitmask,
    block_start_row,
)
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import get_first_rows, top_rows

ROW_KEY = ["book_id", "row_no"]


def get_last_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return each book's `limit` highest distinct row numbers, ranked from the end in `place`."""
    return _get_last_rows_from_masks(_build_row_masks(rows, {}), limit).select(
        *ROW_KEY, "place"
    )


def find_body_ends(rows: DataFrame, footer_rows: int) -> DataFrame:
    """Return `body_end`, the last `row_no` before the footer, for each book that has body rows."""
    ends = get_last_rows(rows, footer_rows + 1).filter(F.col("place") > footer_rows)
    return ends.select("book_id", F.col("row_no").alias("body_end"))


def within_body(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """Keep the rows above each book's footer and add any extra per-book columns from `ends`."""
    return (
        lookup(rows, ends, ["book_id"], "inner")
        .filter(F.col("row_no") <= F.col("body_end"))
        .drop("body_end")
    )


def get_footer_keys(rows: DataFrame, footer_rows: int) -> DataFrame:
    """Return the `book_id` and `row_no` of each book's footer rows."""
    # Use the same limit as `find_body_ends` so a plan that uses both computes the last rows once.
    return (
        get_last_rows(rows, footer_rows + 1)
        .filter(F.col("place") <= footer_rows)
        .select(*ROW_KEY)
    )


def deduplicate_body_rows(
    selected_rows: DataFrame, rows: DataFrame, footer_rows: int
) -> DataFrame:
    """Deduplicate `selected_rows` and drop footer rows, as identified from the full `rows`."""
    return deduplicate_excluding_footers(
        selected_rows, get_footer_keys(rows, footer_rows)
    )


def deduplicate_excluding_footers(rows: DataFrame, footer_keys: DataFrame) -> DataFrame:
    """Deduplicate rows by `ROW_KEY` and drop those that match `footer_keys`.

    Both steps share one shuffle and sort on the row key, which avoids skew by book or serial.
    """
    # An anti join would be pushed below `get_first_rows`, causing all duplicates to be shuffled.
    footer_keys = footer_keys.withColumn("in_footer", F.lit(True)).hint("merge")
    flagged = get_first_rows(rows, ROW_KEY, ["row_no"]).join(
        footer_keys, ROW_KEY, "left"
    )
    return flagged.filter(F.col("in_footer").isNull()).select(*rows.columns)


def count_body_rows(
    rows: DataFrame, footer_rows: int, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count each book's distinct body rows, in total (`rows`) and for each named condition.

    Also returns `body_end` and the footer's row numbers (`footer`). Books with no body are omitted.
    """
    masks = _build_row_masks(rows, conditions)
    count_columns = ["rows", *conditions]
    in_footer = F.col("place") <= footer_rows
    block_counts = masks.select(
        "book_id", *[F.bit_count(name).alias(name) for name in count_columns]
    )
    footer_adjustments = _get_last_rows_from_masks(masks, footer_rows + 1).select(
        *ROW_KEY,
        "place",
        *[
            (-(in_footer & mask_contains_row(F.col(name))).cast("int")).alias(name)
            for name in count_columns
        ],
    )
    return (
        block_counts.unionByName(footer_adjustments, allowMissingColumns=True)
        .groupBy("book_id")
        .agg(
            _row_no_from_end(footer_rows + 1).alias("body_end"),
            F.array(*map(_row_no_from_end, range(1, footer_rows + 1)))
            .cast("array<bigint>")
            .alias("footer"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .filter(F.col("body_end").isNotNull())
    )


def _row_no_from_end(place: int) -> Column:
    return F.max(F.when(F.col("place") == place, F.col("row_no")))


def _build_row_masks(rows: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    condition_masks = [
        row_bitmask(condition).alias(name) for name, condition in conditions.items()
    ]
    return rows.groupBy("book_id", block_start_row()).agg(
        row_bitmask().alias("rows"), *condition_masks
    )


def _get_last_rows_from_masks(masks: DataFrame, limit: int) -> DataFrame:
    """Return the last `limit` rows of each book, with the bitmasks of their blocks."""
    bit_ranks = F.sequence(F.lit(1), F.least(F.bit_count("rows"), F.lit(limit)))
    candidates = (
        top_rows(masks, ["book_id"], [F.desc("base")], limit)
        .withColumn("n", F.explode(bit_ranks))
        .withColumn("row_no", nth_highest_row(F.col("rows"), F.col("n")))
    )
    return top_rows(candidates, ["book_id"], [F.desc("row_no")], limit)
