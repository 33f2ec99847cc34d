"""Tests for audit, master data and demand queries, using small tables with hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bezelbook.queries import audits, conversions, demand, masters, merges
from tests.support.compare import assert_rows
from tests.support.frames import (
    FOOTER,
    PLATINUM_RING_ITEM_ID,
    RING,
    make_book_rows,
    order_rows,
)

OTHER_RING = RING.replace("1A6", "2A6")
THIRD_RING = RING.replace("1A6", "3A6")


def june_timestamp(day: int) -> datetime:
    return datetime(2024, 6, day, tzinfo=UTC)


def style(code: str, carats: str | None = "0.1", pieces: int = 6, **others) -> dict:
    return {
        "style_code": code,
        "diamond_wt": carats and D(carats),
        "diamond_pcs": pieces,
        **others,
    }


def make_style_edit(
    edit_id: int, day: int, carats: str | None, code: str | None = "S1"
) -> dict:
    """Build a style edit for the given day in June: an upsert if `carats` is set, else a delete."""
    edit_kind = "upsert" if carats else "delete"
    return style(
        code,
        carats,
        edit_id=edit_id,
        edited_at=june_timestamp(day),
        edit_kind=edit_kind,
    )


def make_upload(book_id: int, file_name: str, day: int = 1, **others) -> dict:
    defaults = {"batch_id": book_id, "file_seq": 1, "form": "rows"}
    return {
        "book_id": book_id,
        "file_name": file_name,
        "uploaded_at": june_timestamp(day),
        **defaults,
        **others,
    }


def xref(*mappings: tuple) -> list[dict]:
    return [
        {"client_design_code": client_code, "house_design_code": house_code}
        for client_code, house_code in mappings
    ]


def make_sheet_rows(book_id: int, *rows: list) -> list[dict]:
    sheet_fields = {"book_id": book_id, "sheet_seq": 1, "sheet_name": "Order"}
    return [
        {**sheet_fields, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, 1)
    ]


def make_set_row(style_codes: str, **overrides) -> dict:
    return {"article_code": "SET", "ext_item_id": style_codes, **overrides}


@pytest.fixture
def run(spark, sample_root, tmp_path):
    """Return a function that runs a query on the given books and table rows.

    Unspecified tables are empty, and unspecified columns in the table rows are null.
    """

    def run_query(query, books=None, **tables):
        for path in (sample_root / "sf0.001").glob("*.parquet"):
            rows = tables.get(path.stem, [])
            numbered_rows = [
                {"master_pos": n, "xref_pos": n, **row} for n, row in enumerate(rows, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(numbered_rows, pq.read_schema(path)),
                tmp_path / path.name,
            )
        pq.write_table(
            order_rows(spark, books or {}).toArrow(), tmp_path / "order_rows.parquet"
        )
        return query(spark, str(tmp_path))

    return run_query


def test_lost_order_lines_reports_each_item_with_reason(run):
    null_serial_rows = [
        {"wo_srl": None, "item_id": item_id}
        for item_id in (None, RING, OTHER_RING, THIRD_RING)
    ]
    reused_serial_rows = [
        {},
        {},
        {"item_id": OTHER_RING},
        {"item_id": OTHER_RING},
        {"item_id": "short"},
    ]
    short_footer_book = [
        {},
        {},
        {"item_id": PLATINUM_RING_ITEM_ID},
        {"wo_srl": "2"},
        FOOTER[0],
    ]
    books = {
        1: null_serial_rows + FOOTER,
        2: reused_serial_rows + FOOTER,
        3: short_footer_book,
        4: [{}],
    }
    assert_rows(
        run(audits.lost_order_lines, books).select(
            "book_id", "row_no", "item_id", "reason"
        ),
        [
            (1, 2, RING, "no_item_in_first_row"),
            (1, 3, OTHER_RING, "no_item_in_first_row"),
            (1, 4, THIRD_RING, "no_item_in_first_row"),
            (2, 3, OTHER_RING, "serial_taken"),
            (3, 3, PLATINUM_RING_ITEM_ID, "footer"),
            (3, 4, RING, "footer"),
            (4, 1, RING, "footer"),
        ],
    )


def test_style_master_keeps_client_styles_with_required_references(run):
    foreign_keys = {"reference_id": 7, "grp_no": 1, "customer_id": 1}
    master = run(
        masters.build_style_master,
        party_styles=[
            {
                **foreign_keys,
                "style_id": 1,
                "sku_no": "B",
                "company_id": 3,
                "item_size_id": 2,
            },
            {**foreign_keys, "style_id": 2, "sku_no": "A", "item_size_id": 1},
            {**foreign_keys, "style_id": 3, "customer_id": 2},
            {**foreign_keys, "style_id": 4, "customer_id": 3},
            {**foreign_keys, "style_id": 5, "grp_no": 2},
            {**foreign_keys, "style_id": 6, "reference_id": 8},
            {**foreign_keys, "style_id": 99},
        ],
        style_summaries=[
            {
                "style_id": 1,
                "net_wt_base": D(2),
                "net_wt_not_base": D("0.75"),
                "diamond_pcs": 6,
            },
            *[{"style_id": n, "net_wt_base": D(2)} for n in range(2, 7)],
        ],
        house_styles=[{"style_id": 7, "style_code": "S7"}],
        parties=[
            {
                "party_no": 1,
                "legal_name": "THE EXAMPLE RETAIL LTD",
                "firm_name": "Retail D",
            },
            {"party_no": 2, "legal_name": "", "firm_name": "Example Retail E"},
            {
                "party_no": 3,
                "legal_name": "Workshop",
                "firm_name": "Example Retail's Workshop",
            },
        ],
        master_lookups=[
            {
                "lookup_id": 1,
                "kind": "product_group",
                "group_name": "RING",
                "lookup_code": "x",
            },
            {"lookup_id": 2, "kind": "size", "lookup_code": "12"},
        ],
    )
    columns = [
        "master_pos",
        "style_id",
        "party_name",
        "item_size",
        "net_wt",
        "diamond_pcs",
    ]
    assert_rows(
        master.select(*columns, "manufacturer"),
        [
            (1, 3, "Example Retail E", "", 0, 0, ""),
            (2, 2, "Retail D", "", 0, 0, ""),
            (3, 1, "Retail D", "12", D("2.75"), 6, "Example Retail's Workshop"),
        ],
    )
    assert_rows(
        master.select("style_code", "main_group", "sub_group"), [("S7", "RING", "")] * 3
    )


def test_style_history_skips_no_op_edits(run):
    edits = [
        make_style_edit(2, 1, "0.2"),
        make_style_edit(1, 1, "0.9"),
        make_style_edit(3, 2, "0.2"),
        make_style_edit(4, 3, None),
    ]
    edits += [
        make_style_edit(5, 4, None),
        make_style_edit(6, 5, "0.2"),
        make_style_edit(6, 5, "0.2"),
        make_style_edit(0, 6, "0.3"),
    ]
    history = run(
        masters.style_weight_history,
        style_edits=[*edits, make_style_edit(9, 1, "1", code=None)],
    )
    assert_rows(
        history.select(
            "version", "edit_id", "diamond_wt", F.day("valid_from"), F.day("valid_to")
        ),
        [(1, 2, D("0.2"), 1, 3), (2, 6, D("0.2"), 5, 6), (3, 0, D("0.3"), 6, None)],
    )


def test_lines_are_validated_against_master_as_of_receipt(run):
    lines = [{"received_at": june_timestamp(day)} for day in (1, 5, 12, 20)]
    lines += [{"pds_cw_qty": "7"}, {"ext_item_id": None}]
    verdicts = run(
        masters.validate_as_of_receipt,
        {1: make_book_rows(*lines)},
        style_master=[style("S1", "0.103"), style("S1", "9")],
        style_edits=[
            make_style_edit(1, 5, "0.1"),
            make_style_edit(2, 5, "0.2"),
            make_style_edit(3, 10, None),
            make_style_edit(4, 15, "0.097"),
        ],
    )
    assert_rows(
        verdicts.select("row_no", "edit_id", "master_wt", "verdict", "verdict_now"),
        [
            (1, None, D("0.103"), "ok", "weight"),
            (2, 2, D("0.2"), "weight", "weight"),
            (3, 3, None, "unknown", "weight"),
            (4, 4, D("0.097"), "weight", "weight"),
            (5, None, D("0.103"), "pieces", "both"),
            (6, None, None, "unknown", "unknown"),
        ],
    )


def test_revision_diff_compares_with_previous_version(run):
    revised_rows = [
        {"wo_srl": "4"},
        {"wo_srl": "1"},
        {"wo_srl": "2", "qty": "2", "qty_1": "0.25"},
    ]
    changes = run(
        audits.book_revision_diff,
        {
            9: make_book_rows({}, {}, {}),
            2: revised_rows + FOOTER,
            3: revised_rows + FOOTER,
        },
        uploads=[
            make_upload(9, "a"),
            make_upload(1, "a", 2),
            make_upload(2, "a", 3),
            make_upload(3, "a", 3),
        ],
    )
    columns = ["change", "row_no", "wo_srl", "changed_columns", "dia_wt_change"]
    assert_rows(
        changes.select("book_id", "previous_book_id", *columns),
        [
            (2, 9, "added", 1, "4", [], D("0.1")),
            (2, 9, "changed", 3, "2", ["qty", "dia_wt"], D("0.15")),
            (2, 9, "removed", 3, "3", [], D("-0.1")),
        ],
    )


def test_reconciliation_accounts_for_every_input_row(run):
    book = [{}, {}, {"wo_srl": "2", "item_id": None}, {"wo_srl": "2"}, {}, *FOOTER[:3]]
    row_counts = run(
        audits.reconcile_book_rows, {1: [*book, {"row_no": 1}], 2: FOOTER[:2]}
    )
    assert_rows(row_counts, [(1, 9, 1, 4, 1, 2, 1, 1), (2, 2, 0, 2, 0, 0, 0, 0)])


def test_line_conflicts_reports_first_differing_value(run):
    style_rows = [{"ext_item_id": code} for code in (None, "S1", "S2", "S1")]
    conflicts = run(
        audits.line_conflicts, {1: [*style_rows, {"item_id": OTHER_RING}, *FOOTER[:3]]}
    )
    assert_rows(conflicts, [(1, "1", "ext_item_id", 2, None, 2, "S1")])


def test_column_with_one_percent_fill_rate_is_sparse(run):
    book = make_book_rows({"kt": "", "min_wt": "1"}, {"kt": " "}, *[{}] * 98)
    profile = run(audits.column_fill_profile, {1: book})
    assert_rows(
        profile.filter(F.col("column_name").isin("kt", "min_wt", "max_wt")).drop(
            "book_id"
        ),
        [
            ("kt", 100, 2, "kept"),
            ("min_wt", 100, 1, "sparse"),
            ("max_wt", 100, 0, "empty"),
        ],
    )


def test_duplicate_books_require_same_values_and_row_order(run):
    first, second = {"kt": ""}, {"wo_srl": "2"}
    renumbered_rows = [
        {**first, "row_no": 7},
        {**second, "row_no": 90, "received_at": june_timestamp(9)},
    ]
    books = {
        5: [first, second],
        3: renumbered_rows,
        4: [second, first],
        6: [{}, second],
    }
    assert_rows(run(audits.duplicate_books, books), [(3, 3, 2, 2), (5, 3, 2, 2)])


def test_double_booked_lines_ignores_superseded_books(run):
    books = {n: make_book_rows({"qty_1": f"0.{n}"}) for n in (1, 2, 3, 4)}
    uploads = [
        make_upload(1, "a", 1),
        make_upload(2, "a", 4),
        make_upload(3, "b", 2),
        make_upload(4, "c", 3),
    ]
    double_booked = run(audits.double_booked_lines, books, uploads=uploads)
    assert_rows(double_booked, [("WO1", "1", RING, 3, 3, 2, D("0.7"))])


def test_set_totals_are_validated_against_sum_of_components(run):
    set_rows = [
        make_set_row("S1+S2", qty_1="0.309", pds_cw_qty="10"),
        make_set_row("S1+S1"),
        make_set_row("S1+S3+S9"),
    ]
    styles = [style("S1"), style("S2", "0.2", 4), style("S3", None)]
    verdicts = run(
        audits.check_set_totals, {1: make_book_rows(*set_rows, {})}, style_master=styles
    )
    assert_rows(
        verdicts.select(
            "row_no", "components", "unknown_components", "master_wt", "verdict"
        ),
        [
            (1, 2, 0, D("0.3"), "ok"),
            (2, 2, 0, D("0.2"), "both"),
            (3, 3, 2, None, "unknown"),
        ],
    )


def test_unmapped_codes_are_counted_by_field(run):
    unmapped_item_id = "Q0000000001Z900RXX"
    books = {
        1: make_book_rows({"item_id": unmapped_item_id}, {}),
        2: make_book_rows({"item_id": f"Q{RING[1:]}"}),
    }
    assert_rows(
        run(audits.unmapped_codes, books).drop("example_item_id"),
        [("metal", "Q", 2, 2), ("quality", "XX", 1, 1), ("size", "RNG:Z9", 1, 1)],
    )


def test_weight_outliers_deviate_over_ten_percent_from_lower_median(run):
    weights = ["0.089", "0.09", *["0.1"] * 3, *["0.11"] * 4, "0.2"]
    lines = [{"qty_1": weight} for weight in weights]
    books = {
        1: make_book_rows(
            *lines, *[{**line, "ext_item_id": "S2"} for line in lines[1:]]
        )
    }
    outliers = run(audits.diamond_weight_outliers, books)
    assert_rows(outliers.select("row_no", F.round("ratio", 6)), [(1, 0.89), (10, 2.0)])


def test_scorecard_rolls_up_from_uploader_to_grand_total(run):
    mismatched_line = {"qty_1": "1", "pds_cw_qty": "1"}
    books = {
        1: make_book_rows({}, mismatched_line),
        2: make_book_rows(make_set_row("A+B")),
    }
    uploads = [make_upload(1, "a", uploaded_by="north")]
    assert_rows(
        run(
            audits.validation_scorecard,
            books,
            uploads=uploads,
            style_master=[style("S1")],
        ),
        [
            (0, "2024-06", "north", 2, 0, 1, 1, 0, 0.5),
            (0, "2024-06", "", 2, 2, 0, 0, 0, 1.0),
            (1, "2024-06", "", 4, 2, 1, 1, 0, 0.75),
            (2, "", "", 4, 2, 1, 1, 0, 0.75),
        ],
    )


def test_header_variants_normalize_to_one_layout(run):
    sheet_rows = make_sheet_rows(4, ["item_id", None, "Qty", "Qty"]) + make_sheet_rows(
        2, ["Item Id", "Qty", "qty1"]
    )
    layouts = run(audits.header_layouts, sheet_rows=sheet_rows)
    assert_rows(layouts.drop("missing"), [("Item Id\nQty\nQty.1", 2, 2, 3)])
    assert len(layouts.first().missing) == 7


def test_batch_report_assigns_status_to_every_file(run):
    header = ["Item Id", "Qty", "KT"]
    sheet_rows = (
        make_sheet_rows(1, header, [RING], ["8??"])
        + make_sheet_rows(2, header)
        + make_sheet_rows(4, ["SKU"], ["x"])
    )
    uploads = [make_upload(n, "a", form="cells", batch_id=n // 4) for n in (1, 2, 3, 4)]
    report = run(merges.merge_batch_report, sheet_rows=sheet_rows, uploads=uploads)
    removed = ["UNKNOWN 18KT-15-01-26-1 PCS"]
    assert_rows(
        report.drop("batch_id", "file_name"),
        [
            (1, "success", 2, 1, 3, 2, removed),
            (2, "empty", 0, 0, 3, 2, removed),
            (3, "missing", 0, 0, 3, 2, removed),
            (4, "failed", 1, 0, 1, 1, []),
        ],
    )


def test_second_client_layout_includes_job_work_number(run):
    line = {"trans_date": "1-6-2024", "target_date": "3-7-2024"}
    orders = run(conversions.export_second_client_layout, {1: make_book_rows(line)})
    columns = [
        "Customer",
        "OrderDate",
        "DelDate",
        "MfgDate",
        "Purity",
        "SampleGemsJobworkNo",
    ]
    expected = ("Sample Gems", "01-06-2024", "03-07-2024", "28-06-2024", "18KT", "WO1")
    assert_rows(orders.select(*columns), [expected])


def test_master_conflicts_treat_null_as_distinct_value(run):
    rows = [style("S1"), style("S2"), style("S1"), style("S2"), style("S1", None)]
    conflicts = run(masters.style_master_conflicts, style_master=rows)
    assert_rows(conflicts, [("S1", 3, 2, 1, 5, D("0.1"), 6, None, None, 6, None)])


def test_broken_link_drops_style_only_if_reference_is_required(run):
    broken_links = run(
        masters.master_broken_links,
        party_styles=[{"style_id": 1, "reference_id": 7, "grp_no": 2, "company_id": 5}],
        house_styles=[{"style_id": 7}],
        master_lookups=[{"lookup_id": 2, "kind": "size"}],
    )
    required_links = [
        (1, "summary", 1, True),
        (1, "grp_no", 2, True),
        (1, "customer_id", None, True),
    ]
    assert_rows(broken_links, [*required_links, (1, "company_id", 5, False)])


def test_xref_audit_resolves_item_code_by_first_entry(run):
    xref_rows = xref(
        (RING, "S1"), (RING, "S2"), ("a", None), ("a", "S1"), ("b", "S9"), ("c", "S1")
    )
    books = {1: make_book_rows({"ext_item_id": None}, {})}
    assert_rows(
        run(
            masters.design_xref_audit,
            books,
            design_xref=xref_rows,
            style_master=[style("S1")],
        ),
        [
            (RING, 2, 2, "S1", "ambiguous", 1),
            ("a", 2, 1, None, "no_target", 0),
            ("b", 1, 1, "S9", "unknown_target", 0),
            ("c", 1, 1, "S1", "ok", 0),
        ],
    )


def test_xref_entry_is_proposed_when_two_books_agree(run):
    existing_item_line = {"item_id": OTHER_RING}
    conflicting_line = {"ext_item_id": "S0"}
    books = {
        1: make_book_rows(
            {}, existing_item_line, conflicting_line, conflicting_line, conflicting_line
        ),
        2: make_book_rows({}, existing_item_line),
    }
    tables = {
        "design_xref": xref((OTHER_RING, None)),
        "style_master": [style("S0"), style("S1")],
    }
    assert_rows(
        run(masters.propose_xref_entries, books, **tables), [(RING, "S1", 2, 1)]
    )


def test_alias_groups_use_separate_namespaces_for_client_and_house_codes(run):
    xref_rows = xref(("a", "S2"), ("a", "S1"), ("b", "S2"), ("S1", "S3"), ("c", None))
    groups = run(masters.design_alias_groups, design_xref=xref_rows)
    assert_rows(groups, [("S1", "S1", 2, 2), ("S2", "S1", 2, 2), ("S3", "S3", 1, 1)])


def test_stone_demand_is_aggregated_by_production_week(run):
    book = [{"target_date": "14-6-2024"}, {"qty_1": "0,5"}, {"item_id_stone": "RUBY"}]
    book += [
        {"wo_srl": "2", "target_date": "15-6-2024", "qty_1": "0.25"},
        {"wo_srl": "3"},
    ]
    assert_rows(
        run(
            demand.weekly_stone_demand,
            {1: book + FOOTER},
            uploads=[make_upload(1, "a")],
        ).drop("grade"),
        [
            (date(2024, 6, 3), "DRD-IGI", 1, D("0.1"), 12, D("0.1")),
            (date(2024, 6, 3), "RUBY", 1, D("0.1"), 6, D("0.1")),
            (date(2024, 6, 10), "DRD-IGI", 1, D("0.25"), 6, D("0.35")),
        ],
    )


def test_metal_demand_change_is_relative_to_previous_calendar_month(run):
    grams_by_date = {"5-2-2024": "3", "6-2-2024": "1", "7-2-2024": "-", "9-4-2024": "2"}
    book = make_book_rows(
        *[
            {"target_date": target_date, "pure_qty": grams}
            for target_date, grams in grams_by_date.items()
        ]
    )
    monthly_demand = run(
        demand.monthly_metal_demand, {1: book}, uploads=[make_upload(1, "a")]
    )
    assert_rows(
        monthly_demand.select(
            "month", "lines", "unweighed_lines", "pure_grams", "pure_change"
        ),
        [("2024-01", 1, 0, 3, 3), ("2024-02", 2, 1, 1, -2), ("2024-04", 1, 0, 2, 2)],
    )


def test_production_load_and_lead_times_use_order_and_target_dates(run):
    lines = [
        {"trans_date": "1-6-2024", "target_date": f"{day}-6-2024"}
        for day in (5, 6, 7, 7)
    ]
    inputs = {"books": {1: make_book_rows(*lines)}, "uploads": [make_upload(1, "a")]}
    assert_rows(
        run(demand.daily_production_load, **inputs),
        [
            (date(2024, 6, 1), "RNG", 3, D("0.3"), 1),
            (date(2024, 6, 2), "RNG", 2, D("0.2"), 2),
        ],
    )
    assert_rows(
        run(demand.lead_time_summary, **inputs), [("2024-06", "RNG", 4, 5.25, 5, 6, 2)]
    )


def test_styles_are_ranked_by_distinct_work_order_count(run):
    work_order_counts = {"S1": 16, "S2": 3, "S3": 1, "S4": 0}
    lines = [
        {"ext_item_id": code, "work_order_id": f"WO{n}"}
        for code, count in work_order_counts.items()
        for n in range(count)
    ]
    inputs = {
        "books": {1: make_book_rows(*lines * 2)},
        "style_master": list(map(style, work_order_counts)),
    }
    top_styles = run(demand.top_styles_per_quarter, **inputs).filter(
        "quarter = '2024-Q2'"
    )
    assert_rows(
        top_styles.drop("quarter"),
        [("", 1, "S1", 16), ("", 2, "S2", 3), ("", 3, "S3", 1)],
    )
    assert_rows(
        run(demand.style_abc_classes, **inputs).drop("work_orders"),
        [
            ("S1", 1, 0.8, "A"),
            ("S2", 2, 0.95, "B"),
            ("S3", 3, 1.0, "C"),
            ("S4", 4, 1.0, "C"),
        ],
    )


def test_style_is_dormant_unless_ordered_on_or_after_cutoff(run):
    cutoff = datetime(2025, 7, 1, tzinfo=UTC)
    books = {1: make_book_rows(make_set_row("S1+S2"), {"received_at": cutoff})}
    styles = [style("S1"), style("S2"), style("S2", main_group="RING"), style("S3")]
    dormant = run(demand.dormant_styles, books, style_master=styles)
    assert_rows(dormant, [("S2", "RING", 1, date(2024, 6, 1)), ("S3", None, 0, None)])


def test_size_curves_compute_share_within_article_and_metal(run):
    item_ids = [
        RING,
        RING.replace("RBC", "WBC"),
        RING.replace("RBC", "UBC"),
        RING.replace("A6", "A1"),
    ]
    book = make_book_rows(
        *[{"item_id": item_id} for item_id in item_ids], {"article_code": "PDT"}
    )
    curves = run(demand.size_curves, {1: book}, uploads=[make_upload(1, "a")])
    expected = [("12", 3, 0.75, 0, 1, 1, 1), ("04", 1, 0.25, 0, 0, 1, 0)]
    assert_rows(curves, [("RNG", "GA18", *size_stats) for size_stats in expected])


def test_sets_group_master_styles_into_families(run):
    book = make_book_rows(
        make_set_row("S2+S1"),
        make_set_row("S2+S3+S9"),
        make_set_row("S4+S4"),
        make_set_row("S9+S4"),
    )
    styles = [style(f"S{n}") for n in (1, 2, 3, 4)]
    families = run(demand.set_style_families, {1: book}, style_master=styles)
    assert_rows(families, [("S1", "S1", 3, 1), ("S2", "S1", 3, 2), ("S3", "S1", 3, 1)])
