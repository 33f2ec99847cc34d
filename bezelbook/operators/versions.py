"""Book versioning: uploads that share a file name are versions, and the latest one is current."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.operators.columns import require_columns
from bezelbook.operators.joins import flag_matches, semi_join, unmatched
from bezelbook.operators.lines import build_order_lines
from bezelbook.operators.ordering import SlicedWindow

VERSION_COLUMNS = ("book_id", "file_name", "uploaded_at")
UPLOAD_ORDER = ["uploaded_at", "book_id"]


def get_book_versions(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the uploads whose books have rows. An empty upload never supersedes a version."""
    require_columns(uploads=(uploads, VERSION_COLUMNS))
    return semi_join(uploads.select(*VERSION_COLUMNS), rows, ["book_id"])


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each file name."""
    latest = versions.groupBy("file_name").agg(
        F.max(F.struct(*UPLOAD_ORDER)).alias("newest")
    )
    return latest.select("newest.book_id", "file_name", "newest.uploaded_at")


def current_lines(
    uploads: DataFrame, rows: DataFrame, profile: ClientProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the order lines of current books, with their `file_name` and `uploaded_at`."""
    current_books = get_latest_versions(get_book_versions(uploads, rows))
    return build_order_lines(rows, profile, optional_cells=False, books=current_books)


def link_previous_versions(versions: DataFrame) -> DataFrame:
    """Return each re-uploaded book with its `previous_book_id`."""
    window = SlicedWindow(["file_name"], UPLOAD_ORDER)
    return (
        window.previous(window.slice(versions), previous_book_id=F.col("book_id"))
        .filter(F.col("previous_book_id").isNotNull())
        .select("book_id", "previous_book_id")
    )


def detect_version_changes(
    incoming: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the version records to upsert, each with its `is_current` flag.

    These are the `incoming` versions not yet in `existing`, plus the current books they supersede.
    Already loaded versions are ignored. A late-arriving version older than the current book is
    recorded but does not become current.
    """
    if existing is None:
        return flag_matches(
            incoming, get_latest_versions(incoming), ["book_id"], "is_current"
        )
    new = unmatched(incoming, existing, ["book_id"])
    current = semi_join(
        existing.filter("is_current").select(*VERSION_COLUMNS), new, ["file_name"]
    )
    candidates = new.withColumn("fresh", F.lit(True)).unionByName(
        current.withColumn("fresh", F.lit(False))
    )
    return (
        flag_matches(
            candidates, get_latest_versions(candidates), ["book_id"], "is_current"
        )
        .filter(F.col("fresh") | ~F.col("is_current"))
        .drop("fresh")
    )
