"""Check join and scan counts when publishing books, and that edge-case rows are preserved."""

import json
import re

import pytest

from bezelbook.plans.conversion import Conversion
from bezelbook.plans.options import Masters
from bezelbook.plans.publishing import convert_to_workbooks
from bezelbook.plans.workbook_jobs import create_book_sink
from bezelbook.queries.inputs import OPTIONS
from bezelbook.sinks import json_sheets
from bezelbook.sinks.store import Store
from tests.support.compare import assert_rows
from tests.support.frames import (
    FOOTER,
    PLATINUM_RING_ITEM_ID,
    RING,
    make_book_rows,
    order_rows,
)


@pytest.fixture
def odd_rows(spark):
    """Return duplicated edge-case rows. Book 2 is footer-only and book 3 has an unknown metal."""
    mixed_book = make_book_rows(
        {"item_id": PLATINUM_RING_ITEM_ID},
        {"ext_item_id": None, "article_code": None},
        {"item_id": None},
        {"item_id": ""},
        {"wo_srl": None, "ext_item_id": "S5"},
    )
    books = {
        1: mixed_book,
        2: FOOTER,
        3: make_book_rows({"item_id": "?"}),
        4: make_book_rows({}),
    }
    rows = order_rows(spark, books)
    return rows.union(rows)


def test_assigns_sheet_and_tab_in_one_join(
    odd_rows, tmp_path, monkeypatch, like_a_cluster
):
    def write_spy(store, tables, run):
        plans.append(tables["files"]._jdf.queryExecution().executedPlan().toString())
        original_write(store, tables, run)

    plans, original_write = [], Store.write
    monkeypatch.setattr(Store, "write", write_spy)
    monkeypatch.setattr("bezelbook.sinks.workbooks.MAX_TAB_ROWS", 2)
    oversized_book = order_rows(odd_rows.sparkSession, {5: make_book_rows({}, {}, {})})
    store = convert_to_workbooks(
        odd_rows.union(oversized_book), str(tmp_path), Masters(), OPTIONS
    )

    written = create_book_sink(store).read_rows()
    assert_rows(
        written.select("book_id", "sheet_no", "sheet_row", "order_group", "style_code"),
        [
            (1, 1, 1, PLATINUM_RING_ITEM_ID, "S1"),
            (1, 2, 1, RING, None),
            (1, 2, 2, RING, "S5"),
            (4, 1, 1, RING, "S1"),
        ],
    )
    assert_rows(
        store.read("files").select("book_id", "tabs", "row_count"),
        [(1, 2, 3), (4, 1, 1)],
    )
    assert_rows(store.read().filter("refusal IS NOT NULL").select("book_id"), [(5,)])
    assert len(re.findall(r"Join .* Inner", plans[0])) == 1
    assert "Broadcast" not in plans[0]


def test_sheets_and_json_files_are_read_once(spark, odd_rows, tmp_path, like_a_cluster):
    result = Conversion.of(odd_rows, Masters(), OPTIONS)
    output_dir = str(tmp_path / "json")
    assigned_units = result.placed("row_count")
    pages = json_sheets.paginate_sheets(
        assigned_units, result.sheets, result.entries, page_rows=2
    )
    assert pages._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2

    json_sheets.write_pages(pages, output_dir, by_extent=True)
    documents = json_sheets.build_sheet_documents(
        json_sheets.read_pages(spark, output_dir)
    )
    styles = {
        (row.book_id, row.sheet_no): [
            record["StyleCode"] for record in json.loads(row.records)
        ]
        for row in documents.collect()
    }
    assert styles == {(1, 1): ["S1"], (1, 2): [None, "S5"], (4, 1): ["S1"]}
    scans = documents._jdf.queryExecution().sparkPlan().collectLeaves()
    files_read = sum(
        scans.apply(n).selectedPartitions().totalNumberOfFiles() for n in range(2)
    )
    assert files_read == len(list(tmp_path.glob("json/*/part-*")))

    json_sheets.write_pages(
        pages.limit(0), empty_dir := str(tmp_path / "empty"), by_extent=True
    )
    assert json_sheets.build_sheet_documents(
        json_sheets.read_pages(spark, empty_dir)
    ).isEmpty()
