"""Cross-book audits that prevent an order from being manufactured twice."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.functions.digest import unordered_digest
from bezelbook.functions.numbers import WEIGHT_TOTAL, zero_if_null
from bezelbook.operators.joins import lookup, semi_join
from bezelbook.operators.ordering import number_rows
from bezelbook.operators.overlap import find_similar_sets
from bezelbook.operators.versions import UPLOAD_ORDER, link_previous_versions
from bezelbook.schemas import ORDER_HEADERS
from bezelbook.staging import stage

REVISION_COMPARE_COLUMNS = (
    "item_id",
    "ext_item_id",
    "qty",
    "target_date",
    "dia_wt",
    "dia_pcs",
)


def find_duplicate_books(rows: DataFrame) -> DataFrame:
    """Find books with identical cells in the same order, with each group's lowest book ID.

    Books are compared by a digest of their numbered rows to avoid collecting a book in one place.
    A single cheap scan first filters out books whose (min, max) row hash pair is unique.
    """
    row_hash = F.xxhash64(*ORDER_HEADERS)
    bound_cols = ["lowest", "highest"]
    hash_bounds = stage(
        rows.groupBy("book_id")
        .agg(F.min(row_hash), F.max(row_hash))
        .toDF("book_id", *bound_cols)
    )
    shared_bounds = hash_bounds.groupBy(*bound_cols).count().filter(F.col("count") > 1)
    candidates = semi_join(
        rows, semi_join(hash_bounds, shared_bounds, bound_cols), ["book_id"]
    )

    content_hash = F.sha2(F.to_json(F.array(*ORDER_HEADERS)), 256)
    hashed_rows = candidates.select(
        "book_id", "row_no", content_hash.alias("content")
    ).distinct()
    book_digests = (
        number_rows(hashed_rows, ["book_id"], ["row_no"], "position")
        .groupBy("book_id")
        .agg(
            unordered_digest(F.concat("content", "position")).alias("digest"),
            F.count("*").alias("row_count"),
        )
    )
    duplicate_groups = (
        book_digests.groupBy("digest", "row_count")
        .agg(
            F.min("book_id").alias("original_book_id"), F.count("*").alias("group_size")
        )
        .filter(F.col("group_size") > 1)
    )
    return lookup(
        book_digests, duplicate_groups, ["digest", "row_count"], "inner"
    ).select("book_id", "original_book_id", "group_size", "row_count")


def find_similar_books(
    lines: DataFrame, threshold: Fraction = Fraction(7, 10), min_items: int = 5
) -> DataFrame:
    """Find pairs of books whose item sets have a Jaccard similarity of at least `threshold`."""
    items = lines.select("book_id", "item_id").distinct().toDF("set_id", "item")
    pairs = find_similar_sets(items, threshold, min_items)
    return pairs.toDF("book_a", "book_b", "shared_items", "similarity")


def diff_revisions(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the lines added, removed or changed in each book revision, matched by serial."""
    revisions = stage(link_previous_versions(versions))
    book_ids = revisions.select(F.explode(F.array(*revisions.columns)).alias("book_id"))
    # Wrap the serial in a struct to make the join key null-safe.
    revision_lines = stage(
        semi_join(lines, book_ids, ["book_id"]).select(
            "book_id",
            F.struct("wo_srl").alias("serial"),
            F.struct("row_no", *REVISION_COMPARE_COLUMNS).alias("line"),
        )
    )

    def get_version_lines(id_col: str, line_col: str) -> DataFrame:
        return lookup(
            revision_lines.toDF(id_col, "serial", line_col),
            revisions,
            [id_col],
            "inner",
        )

    new, old = F.col("new"), F.col("old")
    in_both = new.isNotNull() & old.isNotNull()
    changed_cols = [
        F.when(in_both & ~new[name].eqNullSafe(old[name]), name)
        for name in REVISION_COMPARE_COLUMNS
    ]
    change_type = (
        F.when(in_both, "changed").when(old.isNull(), "added").otherwise("removed")
    )
    weight_change = zero_if_null(new["dia_wt"]) - zero_if_null(old["dia_wt"])
    return (
        get_version_lines("book_id", "new")
        .join(
            get_version_lines("previous_book_id", "old"),
            [*revisions.columns, "serial"],
            "full",
        )
        .select(
            "book_id",
            change_type.alias("change"),
            F.coalesce("new.row_no", "old.row_no").alias("row_no"),
            "serial.wo_srl",
            "previous_book_id",
            F.array_compact(F.array(*changed_cols)).alias("changed_columns"),
            weight_change.cast(WEIGHT_TOTAL).alias("dia_wt_change"),
        )
        .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    )


def find_double_bookings(current_lines: DataFrame) -> DataFrame:
    """Find lines in multiple current books and sum the diamond weight of all but the latest."""
    upload_order = F.struct(*UPLOAD_ORDER)
    surplus_weight = F.sum("dia_wt") - F.max_by("dia_wt", upload_order)
    return (
        current_lines.dropna(subset=["work_order_id", "wo_srl"])
        .groupBy("work_order_id", "wo_srl", "item_id")
        .agg(
            F.count("*").alias("books"),
            F.min(upload_order)["book_id"].alias("first_book_id"),
            F.max(upload_order)["book_id"].alias("last_book_id"),
            surplus_weight.cast(WEIGHT_TOTAL).alias("surplus_dia_wt"),
        )
        .filter(F.col("books") > 1)
    )
