"""Process the change feed of style diamond values. Edits may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.functions import checks
from bezelbook.operators.joins import lookup
from bezelbook.operators.ordering import SlicedWindow, get_first_rows
from bezelbook.operators.validation import get_style_values
from bezelbook.staging import stage


def edit_state() -> Column:
    """Return a style's state after an edit: a `deleted` flag and two nullable diamond values."""
    is_deleted = F.col("edit_kind") == "delete"
    return F.struct(
        is_deleted.alias("deleted"),
        F.when(~is_deleted, F.col("diamond_wt")).alias("diamond_wt"),
        F.when(~is_deleted, F.col("diamond_pcs")).alias("diamond_pcs"),
    )


def get_latest_states(edits: DataFrame) -> DataFrame:
    """Return the latest state of each edited style. Also supports streaming DataFrames."""
    latest_edit = F.max(F.struct("edited_at", "edit_id", edit_state().alias("state")))
    return (
        edits.filter(F.col("style_code").isNotNull())
        .groupBy("style_code")
        .agg(latest_edit.alias("last"))
        .select(
            "style_code",
            F.col("last.edit_id").alias("last_edit_id"),
            F.col("last.edited_at").alias("last_edited_at"),
            "last.state.*",
        )
    )


def build_value_history(edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each style's values, with `valid_from` and `valid_to`.

    No-op edits create no new version, and a delete only closes the current one.
    """
    window = SlicedWindow(["style_code"], ["edited_at"])
    state = F.col("state")
    changes = stage(
        window.previous(window.slice(_deduplicate_edits(edits)), before=state)
        .filter(~state.eqNullSafe(F.col("before")))
        .drop("before")
    )
    periods = window.following(changes, valid_to=F.col("edited_at")).filter(
        ~state["deleted"]
    )
    return window.running_totals(periods, version=F.lit(1)).select(
        "style_code",
        F.col("version").cast("int"),
        "edit_id",
        "state.diamond_wt",
        "state.diamond_pcs",
        F.col("edited_at").alias("valid_from"),
        "valid_to",
    )


def validate_as_of(
    units: DataFrame,
    master: DataFrame,
    edits: DataFrame,
    profile: ClientProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Validate units against style values as of `received_at` (`verdict`) and now (`verdict_now`).

    A style's master values apply until its first edit.
    """
    units = stage(
        units.select(
            "book_id", "row_no", "style_code", "received_at", "dia_wt", "dia_pcs"
        )
    )
    master_states = get_style_values(master).select(
        "style_code",
        F.struct(
            F.lit(False).alias("deleted"),
            F.col("master_wt").alias("diamond_wt"),
            F.col("master_pcs").alias("diamond_pcs"),
        ).alias("listed"),
    )
    latest_states = get_latest_states(edits).select(
        "style_code", F.struct("deleted", "diamond_wt", "diamond_pcs").alias("latest")
    )
    joined = lookup(
        lookup(units, _join_edits_as_of(units, edits), ["style_code", "received_at"]),
        master_states.join(latest_states, "style_code", "full"),
        ["style_code"],
    )

    def validate_against(state: Column) -> Column:
        weight_ok = checks.weight_within_tolerance(
            F.col("dia_wt"), state["diamond_wt"], profile
        )
        pieces_ok = checks.pieces_match(F.col("dia_pcs"), state["diamond_pcs"])
        return F.when(
            ~state["deleted"], checks.validation_result(weight_ok, pieces_ok)
        ).otherwise("unknown")

    as_of_state = F.coalesce("state", "listed")
    current_state = F.coalesce("latest", "listed")
    return joined.select(
        "book_id",
        "row_no",
        "style_code",
        "edit_id",
        as_of_state["diamond_wt"].alias("master_wt"),
        as_of_state["diamond_pcs"].alias("master_pcs"),
        validate_against(as_of_state).alias("verdict"),
        validate_against(current_state).alias("verdict_now"),
    )


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Keep the edit with the highest `edit_id` for each style and timestamp."""
    valid_edits = edits.filter(F.col("style_code").isNotNull())
    return get_first_rows(
        valid_edits, ["style_code", "edited_at"], [F.desc("edit_id")]
    ).select("style_code", "edited_at", "edit_id", edit_state().alias("state"))


def _join_edits_as_of(units: DataFrame, edits: DataFrame) -> DataFrame:
    """As-of join each (`style_code`, `received_at`) to the latest edit at or before that time.

    Edits and receipts are unioned into one timeline, so the cost for a style with many orders and
    many edits is the sum of the two counts rather than their product.
    """
    edit_events = _deduplicate_edits(edits).select(
        "style_code",
        F.col("edited_at").alias("moment"),
        F.lit(False).alias("is_receipt"),
        F.struct("edit_id", "state").alias("edit"),
    )
    receipt_events = (
        units.filter(F.col("style_code").isNotNull())
        .select(
            "style_code",
            F.col("received_at").alias("moment"),
            F.lit(True).alias("is_receipt"),
        )
        .distinct()
    )
    window = SlicedWindow(["style_code"], ["moment", "is_receipt"])
    events = window.slice(
        edit_events.unionByName(receipt_events, allowMissingColumns=True)
    )
    return (
        window.previous(events, in_force=F.col("edit"))
        .filter(F.col("is_receipt") & F.col("in_force").isNotNull())
        .select("style_code", F.col("moment").alias("received_at"), "in_force.*")
    )
