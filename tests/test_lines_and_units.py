"""Tests for cleaning, validation and remarks, using books small enough to verify by hand."""

import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bezelbook.clients import DEFAULT_PROFILE
from bezelbook.errors import MissingColumnsError
from bezelbook.operators.footers import find_body_ends, count_body_rows
from bezelbook.operators.lines import build_order_lines
from bezelbook.operators.units import (
    certificate_instruction,
    build_order_units,
    workshop_remark,
)
from bezelbook.operators.validation import enrich_from_masters, validate
from tests.support.compare import assert_rows
from tests.support.frames import (
    FOOTER,
    PLATINUM_RING_ITEM_ID,
    RING,
    design_xref,
    make_df,
    make_book_rows,
    order_rows,
    style_master,
)

WEIGHT_MISMATCH_MESSAGE = (
    "Dia Wt doesn't match (±3% tolerance), This is the master diamond weight"
)
PIECES_MISMATCH_MESSAGE = (
    "Diamond Pieces didn't match, This is the master diamond pieces"
)


def make_units(spark, *lines):
    return build_order_units(
        build_order_lines(order_rows(spark, {1: make_book_rows(*lines)}))
    )


def collect_ordered(units, column) -> list:
    return [
        value
        for (value,) in units.orderBy("row_no", "part_no").select(column).collect()
    ]


def test_stone_rows_are_aggregated_into_first_row_of_each_line(spark):
    book = [
        {"qty_1": "0.01", "pds_cw_qty": "2"},
        {"wo_srl": "2", "item_id_stone": "CZ"},
        {"item_id_stone": "CZ", "qty_1": "0.5"},
        {"qty_1": "0.02", "pds_cw_qty": "4 pcs", "ext_item_id": "S2"},
        {"wo_srl": "3", "item_id": None},
        {"wo_srl": "3"},
        {"wo_srl": None},
        {"wo_srl": None},
        *[{"qty_1": "9"}] * 4,
    ]
    rows = order_rows(spark, {1: book, 2: [{}] * 4})
    lines = build_order_lines(rows.union(rows)).select(
        "row_no", "ext_item_id", "dia_wt", "dia_pcs"
    )
    assert_rows(
        lines, [(1, "S1", Decimal("0.03"), 2), (2, "S1", 0, 0), (7, "S1", 0, 0)]
    )


def test_column_with_exactly_one_percent_fill_rate_is_nulled(spark):
    books = {
        size: [{"indent_name": "IND"}, *[{}] * (size - 1), *FOOTER]
        for size in (99, 100)
    }
    lines = build_order_lines(order_rows(spark, books))
    assert_rows(lines.select("book_id", "indent_name"), [(99, "IND"), (100, None)])


def test_profile_configures_footer_rows_and_diamond_code(spark):
    rows = order_rows(spark, {1: [{"item_id_stone": "LAB"}, {}]}).drop(
        "kt", "received_at"
    )
    profile = replace(DEFAULT_PROFILE, footer_rows=0, diamond_stone="LAB")
    assert_rows(build_order_lines(rows, profile).select("dia_pcs"), [(6,)])


@pytest.mark.parametrize("footer_rows", [0, 4, 70])
def test_body_ends_and_counts_match_sort_based_reference(spark, footer_rows):
    rng = random.Random(footer_rows)
    books = {
        book_id: [rng.randrange(-bound, bound) for _ in range(rng.randrange(1, 150))]
        for book_id, bound in enumerate([3, 40, 200, 2**62] * 10)
    }
    pairs = [
        (book_id, row_no) for book_id, row_nos in books.items() for row_no in row_nos
    ]
    rows = make_df(spark, "book_id bigint, row_no bigint", pairs)
    rows_desc = {book: sorted(set(books[book]), reverse=True) for book in books}
    bodies = {book: row_nos[footer_rows:] for book, row_nos in rows_desc.items()}

    body_ends = find_body_ends(rows, footer_rows)
    assert_rows(body_ends, [(book, max(body)) for book, body in bodies.items() if body])
    assert_rows(
        count_body_rows(rows, footer_rows, {"even": F.col("row_no") % 2 == 0}),
        [
            (
                book,
                body[0],
                rows_desc[book][:footer_rows],
                len(body),
                sum(n % 2 == 0 for n in body),
            )
            for book, body in bodies.items()
            if body
        ],
    )


def test_schema_validation_fails_fast_and_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="order_rows: wo_srl, qty_1"):
        build_order_lines(order_rows(spark, {}).drop("wo_srl", "qty_1"))
    with pytest.raises(MissingColumnsError) as exc_info:
        validate(
            make_units(spark).drop("dia_wt"), style_master(spark).drop("diamond_pcs")
        )
    assert exc_info.value.missing == {
        "orders": ["dia_wt"],
        "style_master": ["diamond_pcs"],
    }


def test_uses_weights_from_first_master_row_and_category_from_last(spark):
    master = style_master(
        spark,
        {"main_group": "BANGLE"},
        {"main_group": "OVAL BANGLE", "diamond_wt": Decimal(5)},
        {"style_code": "S2", "main_group": "BANGLE"},
        {"style_code": "S3", "diamond_wt": None, "diamond_pcs": None},
        {"style_code": None},
    )
    cases = [
        ({"qty_1": "0.097"}, None),
        ({"qty_1": "0.103"}, None),
        ({"qty_1": "0.1031"}, f"{WEIGHT_MISMATCH_MESSAGE} 0.1"),
        (
            {"ext_item_id": "S2", "pds_cw_qty": "5"},
            f"{PIECES_MISMATCH_MESSAGE} 6, PLEASE CHECK BANGLE SIZE",
        ),
        (
            {"ext_item_id": "S3"},
            f"{WEIGHT_MISMATCH_MESSAGE} nan, {PIECES_MISMATCH_MESSAGE} nan",
        ),
        ({"ext_item_id": "s1"}, "Design number is wrong"),
        ({"ext_item_id": None}, "Design number is wrong"),
    ]
    lines, errors = zip(*cases)
    assert collect_ordered(
        validate(make_units(spark, *lines), master), "error"
    ) == list(errors)


def test_fills_only_missing_styles_using_first_xref_entry(spark):
    xref = design_xref(
        spark,
        (RING, "S1"),
        (RING, "S2"),
        (PLATINUM_RING_ITEM_ID, None),
        (PLATINUM_RING_ITEM_ID, "S1"),
    )
    units = make_units(
        spark,
        {"ext_item_id": None},
        {"ext_item_id": None, "item_id": PLATINUM_RING_ITEM_ID},
        {"ext_item_id": RING},
        {"ext_item_id": None, "item_id": "S1"},
    )
    result_col = F.struct("style_code", "filled", "wrong_style_code")
    expected = [("S1", True, 0), (None, False, 1), (RING, False, 1), (None, False, 1)]
    assert (
        collect_ordered(validate(units, style_master(spark, {}), xref), result_col)
        == expected
    )


def test_master_without_diamond_values_still_provides_categories(spark):
    master = style_master(spark, {}).drop("diamond_pcs", "party_name")
    enriched = enrich_from_masters(make_units(spark, {"qty_1": "9"}), master, None)
    assert_rows(
        enriched.select("category", "error", "checking_set"), [("RING", None, 0)]
    )


def test_workshop_remarks(spark):
    set_component = {
        "sku_no": "S4",
        "party_name": "Example Retail D",
        "sub_group": "ENS RING",
    }
    master = style_master(
        spark,
        {"style_code": "S2", "main_group": "Necklace"},
        {"style_code": "S3", "main_group": "OVAL BANGLE"},
        set_component,
    )
    base = "MAINTAIN DIA.WT- 0.1 CTS, DIA TOL (+ - 3%)"
    bangle_pair = {"item_id": "80000000001A6B2RBC", "ext_item_id": "S3"}
    cases = [
        (bangle_pair, f"{base} [QUANTITY FOR PAIR BANGLE, MAKE PAIR]"),
        (
            {"article_code": "ERG", "item_id": "80000000001A672RBC"},
            f"72 (USE SOUTH SCREW) {base}",
        ),
        ({"article_code": "NSP"}, f" {base}"),
        (
            {"article_code": "MSR", "sub_product_code": "PDC"},
            f"{base} WITH CHAIN WITH CHAIN",
        ),
        ({"article_code": "PDC", "ext_item_id": "S2"}, f"{base} WITH CHAIN"),
        ({"article_code": None, "ext_item_id": "S2"}, f"{base} WITH CHAIN"),
        ({"ext_item_id": "S4"}, f"{base} MAKE ONLY RING"),
        ({"ext_item_id": "S4", "item_id": "8BB"}, base),
        (
            {"article_code": "SET", "ext_item_id": "A & B"},
            base.replace("DIA.WT", "SET DIA.WT"),
        ),
    ]
    lines, remarks = zip(*cases)
    enriched = enrich_from_masters(make_units(spark, *lines), master, None)
    actual = collect_ordered(
        enriched, F.array(workshop_remark(), certificate_instruction())
    )
    assert [remark for remark, _ in actual] == list(remarks)
    assert [certificate for _, certificate in actual[:2]] == [
        "IGI CERT-(VVS-GH), HALLMARK (STAMPING ON BOTH PART) NEED CERTIFICATE OF PAIR",
        "IGI CERT-(VVS-GH), HALLMARK (STAMPING ON BOTH PART)",
    ]
