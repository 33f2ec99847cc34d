"""Tests for batch job outputs and rerun behaviour."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bezelbook import staging
from bezelbook.audits import cells
from bezelbook.clients import ClientProfile
from bezelbook.errors import EmptyMasterError, NoBooksError
from bezelbook.layouts import ORDER_ENTRY
from bezelbook.plans import conversion, current_lines, merging
from bezelbook.plans.options import Masters, Options
from bezelbook.plans.refresh import refresh_books
from bezelbook.plans.requests import serve_requests
from bezelbook.plans.style_table import StyleTable
from bezelbook.queries.conversions import refresh_converted_books
from bezelbook.queries.inputs import OPTIONS, RUN_DATE, Inputs
from bezelbook.queries.statements import build_query_sql, prepend_ctes
from bezelbook.sinks import json_sheets
from tests.support.compare import assert_matches_sql, assert_rows, connect
from tests.support.frames import (
    PLATINUM_RING_ITEM_ID,
    RING,
    make_df,
    make_grid,
    make_book_rows,
    order_rows,
    style_master,
)

SET_ROW = {"article_code": "SET", "ext_item_id": "S1+S2"}


def test_units_are_exported_or_rejected_and_rerun_overwrites_book(spark, tmp_path):
    book = make_book_rows(
        {}, SET_ROW, {**SET_ROW, "item_id": PLATINUM_RING_ITEM_ID}, {"item_id": "Q1"}
    )
    rows = order_rows(spark, {1: book, 2: make_book_rows({}), 3: make_book_rows()})
    masters = Masters(style_master(spark, {}))
    options = Options(RUN_DATE, split_sets=True)
    store = conversion.convert_books(rows, str(tmp_path), masters, options)

    assert_rows(
        store.read("orders").select("book_id", "sheet_name", "StyleCode", "Error"),
        [
            (1, "VVS-GH GA18-15-01-26-1 PCS", "S1", None),
            (1, "VVS-GH GA18_merged-15-01-26-2 P", "S1", None),
            (1, "VVS-GH GA18_merged-15-01-26-2 P", "S2", "Design number is wrong"),
            (2, "VVS-GH GA18-15-01-26-1 PCS", "S1", None),
        ],
    )
    rejects = [(3, "set_without_main_metal")] * 2 + [(4, "unmapped_metal")]
    assert_rows(store.read("rejects").select("row_no", "reason"), rejects)
    counts = [(1, 2, 3, 1, 3), (2, 1, 1, 0, 0), (3, 0, 0, 0, 0)]
    assert_rows(store.read("status").select("book_id", *conversion.BOOK_COUNTS), counts)
    (set_partition,) = tmp_path.glob("orders/*/merged_set=1/alloy=GA18/grade=VVS-GH")
    assert spark.read.parquet(str(set_partition)).columns[-29:] == ORDER_ENTRY.headers

    revised = order_rows(spark, {1: make_book_rows({"item_id": PLATINUM_RING_ITEM_ID})})
    conversion.convert_books(revised, str(tmp_path), masters, OPTIONS)
    assert_rows(
        store.read("orders").select("book_id", "Metal"), [(1, "PT95"), (2, "GA18")]
    )
    assert store.read("rejects").isEmpty()


def test_source_entry_columns_pass_through_unchanged(spark, tmp_path):
    quantity_rows = [{"qty": "2 pcs"}, {"qty": ""}, {}]
    books = {
        1: make_book_rows(*quantity_rows),
        2: make_book_rows({"qty": "5"}, *[{}] * 99),
    }
    rows = order_rows(spark, books).withColumns(
        {"OrderQty": F.col("qty"), "Metal": F.lit("tin")}
    )
    options = Options(RUN_DATE, own_entry_columns=True)
    orders = conversion.convert_books(rows, str(tmp_path), Masters(), options).read(
        "orders"
    )
    assert_rows(
        orders.groupBy("book_id", "OrderQty", "OrderItemPcs", "Metal").count(),
        [
            (1, "2 pcs", "1", "GA18", 1),
            (1, None, "1", "GA18", 2),
            (2, "1", "1", "GA18", 100),
        ],
    )


def test_refresh_overwrites_only_books_with_changed_lines(spark, tmp_path):
    styles = {1: ["S1", "S2", "S3", "S5"], 2: ["S4"], 3: ["S6"]}
    books = {
        n: make_book_rows(*[{"ext_item_id": code} for code in codes])
        for n, codes in styles.items()
    }
    books[3][0]["item_id"] = "80000000001A6B2RBC"
    before = [{"style_code": style} for style in ("S1", "S4", "S5", "S6")]
    masters = Masters(
        style_master(spark, *before, {"style_code": "S3", "diamond_pcs": 7})
    )
    rows = order_rows(spark, books)
    options = Options(RUN_DATE, refreshable=True)
    store = conversion.convert_books(rows, f"{tmp_path}/books", masters, options)

    after = [{"style_code": style} for style in ("S2", "S4", "S5")]
    after += [
        {"style_code": "S3", "diamond_pcs": 8},
        {"style_code": "S6", "main_group": "Bangles"},
    ]
    updated_master = style_master(spark, *after)
    changes = refresh_books(store, updated_master, f"{tmp_path}/first", options)
    expected = [
        ("S1", "raised"),
        ("S2", "cleared"),
        ("S3", "revised"),
        ("S6", "reworded"),
    ]
    assert_rows(changes.select("style_code", "change"), expected)
    assert_rows(store.read().select("book_id", "run_no"), [(1, 2), (2, 1), (3, 2)])

    new_store = conversion.convert_books(
        rows, f"{tmp_path}/anew", Masters(updated_master), options
    )
    for table in ("orders", "sheets", "status"):
        refreshed, rebuilt = (
            s.read(table).drop("run_no", "location") for s in (store, new_store)
        )
        assert_rows(refreshed.select(*rebuilt.columns), rebuilt.collect())
        assert spark.read.parquet(f"{store.root}/{table}").count() == rebuilt.count()
    assert refresh_books(store, updated_master, f"{tmp_path}/second", options).isEmpty()
    assert store.runs()[-1].number == 2


def test_refresh_avoids_redundant_staging_of_units(spark, tmp_path, monkeypatch):
    def store_spy(df, *args):
        staged_columns.append(df.columns)
        return original_store(df, *args)

    staged_columns = []
    original_store = staging._store
    monkeypatch.setattr(staging, "_store", store_spy)
    invalid_row = {"item_id": "?"}
    books = {
        1: make_book_rows({}, invalid_row),
        2: make_book_rows({"ext_item_id": "S2"}, {}, invalid_row),
    }
    rows = order_rows(spark, books)
    options = Options(RUN_DATE, refreshable=True)
    masters = Masters(style_master(spark, {}))
    store = conversion.convert_books(rows, f"{tmp_path}/books", masters, options)
    refresh_books(
        store,
        style_master(spark, {}, {"style_code": "S2"}),
        f"{tmp_path}/list",
        options,
    )

    assert sum("dia_wt" in columns for columns in staged_columns) == 1
    units = store.read("units").groupBy("book_id", "run_no", "error").count()
    assert_rows(units, [(1, 1, None, 2), (2, 2, None, 3)])
    assert_rows(store.read("rejects").select("book_id", "run_no"), [(1, 1), (2, 2)])
    counts = store.read().select("book_id", *conversion.BOOK_COUNTS)
    assert_rows(counts, [(1, 1, 1, 0, 1), (2, 1, 2, 0, 1)])


def test_refresh_reports_error_changes_between_conversions(spark, awkward_dir):
    connection = connect(awkward_dir)
    connection.execute(
        f"CREATE TABLE earlier AS {build_query_sql('convert_books_local')}"
    )
    connection.execute(f"CREATE TABLE edited AS {build_query_sql('edited_master')}")
    connection.execute("CREATE OR REPLACE VIEW style_master AS FROM edited")
    diff_sql = """
        SELECT
            book_id, row_no, c.sheet_no, c.sheet_name, c.style_code,
            c.customer_production_instruction, e.error AS old_error, c.error,
            if(e.error IS NULL, 'raised', if(c.error IS NULL, 'cleared', 'revised')) AS change
        FROM convert_books_local c JOIN earlier e USING (book_id, row_no)
        WHERE c.error IS DISTINCT FROM e.error
    """
    changes = refresh_converted_books(spark, awkward_dir)
    assert assert_matches_sql(changes, connection, prepend_ctes(diff_sql)) > 0


def test_backlog_resumes_after_last_committed_batch(spark, tmp_path):
    cutoff = datetime(2025, 1, 1, tzinfo=UTC)
    late = {"received_at": cutoff}
    books = {
        1: make_book_rows({}, late),
        2: [{**row, **late} for row in make_book_rows({})],
    }
    rows = order_rows(spark, books)
    job_args = (rows, str(tmp_path), Masters(), OPTIONS)

    store = conversion.convert_pending_books(*job_args, cutoff)
    store.write_uncommitted({"orders": store.read("orders").drop("run_no")})
    for _ in range(2):
        conversion.convert_backlog(*job_args, [cutoff])
        assert len(store.runs()) == 2
    stored = store.read("orders").select("book_id", "row_no", "run_no")
    assert_rows(stored, [(1, 1, 1), (1, 2, 1), (2, 1, 2)])


def test_empty_master_aborts_conversion_but_requests_get_error_responses(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    rows = order_rows(spark, {1: make_book_rows({})})
    options = Options(RUN_DATE, ClientProfile("100%"))
    job_args = (
        rows,
        str(tmp_path),
        inputs.master_database(),
        inputs["design_xref"],
        options,
    )
    with pytest.raises(EmptyMasterError, match="100%"):
        conversion.convert_with_database(*job_args)
    assert not any(tmp_path.iterdir())

    request = (1, "a.xlsx", '{"client_name": "100%"}')
    uploads = make_df(
        spark, "book_id bigint, file_name string, metadata string", [request]
    )
    store = serve_requests(uploads, *job_args)
    responses = store.read().select("status", "reason", "sheets")
    assert_rows(responses, [("error", "empty_master", None)])
    assert store.read("orders").isEmpty()


def test_json_pages_round_trip_sheet_rows(spark, tmp_path):
    remarks = ['"},"records":[', "back\\slash\n\x01", "हीरा 💎 \u2028", "007", "]"]
    rows = order_rows(
        spark, {1: make_book_rows(*[{"special_remarks": text} for text in remarks])}
    )
    result = conversion.Conversion.of(rows, Masters(), OPTIONS)
    output_dir = str(tmp_path / "json")
    pages = json_sheets.paginate_sheets(
        result.placed(), result.sheets, result.entries, page_rows=2
    )
    json_sheets.write_pages(pages, output_dir)

    lines = b"".join(
        part.read_bytes() for part in Path(output_dir).glob("part-*")
    ).splitlines()
    assert sorted(len(json.loads(line)["records"]) for line in lines) == [1, 2, 2]
    (sheet,) = json_sheets.build_sheet_documents(
        json_sheets.read_pages(spark, output_dir)
    ).collect()
    records = json.loads(sheet.records)
    assert [record["ItemRefNo"] for record in records] == remarks
    assert all(list(record) == ORDER_ENTRY.headers for record in records)
    assert sheet.records == json.dumps(
        records, ensure_ascii=False, separators=(",", ":")
    )


def test_book_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    rows = Inputs(spark, awkward_dir)["order_rows"]
    store = current_lines.open_line_store(spark, str(tmp_path))
    for pattern in ("[02]", "[01]"):
        uploads = spark.read.parquet(
            f"{awkward_dir}/uploads.parquet/part-{pattern}.parquet"
        )
        current_lines.upsert_books(store, uploads, rows)
    stored = current_lines.read_current_lines(store)
    assert_matches_sql(
        stored, connect(awkward_dir), build_query_sql("upsert_current_lines")
    )


def test_style_edit_merges_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    table = StyleTable.at(spark, str(tmp_path))
    table.start_from(inputs["style_master"])
    for pattern in ("[12]", "[01]"):
        table.merge(
            spark.read.parquet(
                f"{awkward_dir}/style_edits.parquet/part-{pattern}.parquet"
            )
        )
    connection = connect(awkward_dir)
    assert_matches_sql(
        table.current(), connection, build_query_sql("apply_style_edits")
    )
    null_key_sql = "SELECT DISTINCT * FROM style_edits WHERE style_code IS NULL"
    assert (
        assert_matches_sql(
            table.quarantine.read().drop("run_no"), connection, null_key_sql
        )
        > 0
    )


def test_valid_rows_are_cast_and_invalid_rows_are_quarantined_unchanged(
    spark, tmp_path
):
    book = make_book_rows({"target_date": "9-3-2025"}, {"qty_1": "0,03", "qty": "1.5"})
    rows = order_rows(spark, {1: book})
    store = cells.validate_and_store_rows(rows.union(rows), str(tmp_path))
    accepted = cells.read_accepted_rows(store).select("row_no", "qty_1", "target_date")
    assert_rows(accepted, [(1, Decimal("0.1"), date(2025, 3, 9))])
    assert_rows(cells.read_quarantined_rows(store), rows.filter("row_no = 2").collect())
    expected_errors = [
        (1, 2, "qty_1", "0,03", "not_a_number"),
        (1, 2, "qty", "1.5", "fractional"),
    ]
    assert_rows(cells.find_invalid_cells(store), expected_errors)


def test_merge_reports_failed_batches_and_stores_rejected_rows(spark, tmp_path):
    header = ["Item Id", "Qty", "KT"]
    books = {
        1: [[["Cover"]], [["Indent"], header, [RING, "1"], ["8??", "1"]]],
        2: [[header[::-1], ["14 k", "1", RING]]],
        3: [[["SKU", "Qty", "KT"], ["SKU1", "1"]]],
    }
    upload_rows = [(1, 10, 2), (2, 10, 1), (3, 20, 1)]
    uploads = make_df(
        spark, "book_id bigint, batch_id bigint, file_seq int", upload_rows
    )
    options = Options(RUN_DATE, output_name="week 3")
    store = merging.merge_batches(
        make_grid(spark, books), uploads, str(tmp_path), options
    )

    status = store.read("status").select(
        "batch_id",
        "files_merged",
        "rows_merged",
        "removed_sheets",
        "output_file",
        "cause",
    )
    assert_rows(
        status,
        [
            (10, 2, 3, ["UNKNOWN 18KT-15-01-26-1 PCS"], "week 3.xlsx", None),
            (20, 1, 1, [], None, "no book has an item column"),
        ],
    )
    name = "VVS-GH 14KT-15-01-26-2 PCS"
    assert_rows(
        store.read("orders").select("book_id", "sheet_name"), [(2, name), (1, name)]
    )
    assert_rows(
        store.read("rejects").select("item_id", "reason"), [("8??", "unknown_sheet")]
    )
    with pytest.raises(NoBooksError):
        merging.merge_batches(make_grid(spark, {}), uploads, str(tmp_path), options)
