"""Reading and writing XLSX files, verified against an independent reader."""

import json
import re
from collections import defaultdict
from dataclasses import replace
from io import BytesIO
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bezelbook.layouts import ENTRY_FIELDS, ORDER_ENTRY
from bezelbook.operators import grids
from bezelbook.plans import workbook_jobs
from bezelbook.plans.conversion import read_entries
from bezelbook.plans.options import Masters
from bezelbook.plans.publishing import convert_to_workbooks
from bezelbook.queries import conversions, merges, streams
from bezelbook.queries.inputs import OPTIONS, Inputs
from bezelbook.queries.statements import build_query_sql, prepend_ctes
from bezelbook.schemas import ORDER_HEADERS, REQUIRED_ORDER_CELLS, STREAM_SCHEMAS
from bezelbook.sinks import workbooks
from bezelbook.sinks.xlsx import Tab, build_row_xml, write_workbook
from bezelbook.sources.workbooks import _parse_generated_workbook, read_cells
from bezelbook.sources.xlsx import Workbook
from tests.support import xlsx
from tests.support.compare import assert_matches_sql, assert_rows, connect
from tests.support.frames import (
    GRID_SCHEMA,
    RING,
    make_df,
    make_grid,
    make_book_rows,
    order_rows,
)


@pytest.fixture(scope="module")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def sample_tabs(sample_dir) -> dict[int, dict | None]:
    """Map each sample workbook's ID to its tabs, or to None if the file is corrupt."""
    tabs_by_book = {}
    for file in pq.read_table(f"{sample_dir}/workbook_files.parquet").to_pylist():
        try:
            tabs_by_book[file["book_id"]] = xlsx.read_tabs(file["content"] or b"")
        except BadZipFile:
            tabs_by_book[file["book_id"]] = None
    assert None in tabs_by_book.values()
    return tabs_by_book


@pytest.fixture(scope="module")
def as_sheet_rows(spark, sample_dir, sample_tabs):
    """Return a DuckDB connection with the sample workbooks' cells registered as `sheet_rows`."""
    rows = [
        (book_id, sheet_seq, name, row_no, cells)
        for book_id, tabs in sample_tabs.items()
        for sheet_seq, (name, tab) in enumerate((tabs or {}).items(), 1)
        for row_no, cells in enumerate(tab, 1)
    ]
    corrupt_books = pa.table(
        {"book_id": [book_id for book_id, tabs in sample_tabs.items() if tabs is None]}
    )
    sheet_rows = make_df(spark, GRID_SCHEMA, rows).toArrow()
    return connect(sample_dir, sheet_rows=sheet_rows, damaged=corrupt_books)


def assert_workbooks_match_stored_rows(sink):
    """Assert that each successful workbook has exactly its header and rows, in order, per tab."""
    store, expected = sink.store, defaultdict(dict)
    for row in store.read("orders").orderBy("sheet_no", *sink.row_order).collect():
        texts = [str(row[header]) for header in ORDER_ENTRY.headers]
        cells = [None if text in xlsx.BLANK_TEXTS else text for text in texts]
        expected[row[sink.owner]].setdefault(
            row.sheet_no, [ORDER_ENTRY.headers]
        ).append(cells)
    for (owner_id,) in (
        store.read().filter("status = 'success'").select(sink.owner).collect()
    ):
        expected.setdefault(owner_id, {0: [ORDER_ENTRY.headers]})
    actual = {}
    for file in store.read("files").collect():
        with open(f"{store.root}/{file.path}", "rb") as stream:
            tabs = xlsx.read_tabs(stream.read()).values()
        actual[file[sink.owner]] = [
            [(row + [None] * 29)[:29] for row in tab] for tab in tabs
        ]
    assert actual == {
        owner_id: list(tabs.values()) for owner_id, tabs in expected.items()
    }


def make_order_workbook(num_lines: int) -> bytes:
    header = [ORDER_HEADERS[name] for name in REQUIRED_ORDER_CELLS]
    return xlsx.build_text_workbook(
        [header, *[[str(n), RING] for n in range(num_lines)], *[["Total"]] * 4]
    )


def test_reads_all_cell_types_as_text():
    shared_strings = "<si><r><t>Item </t></r><r><t>Id</t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si>"
    cases = {
        '<c t="s"><v>0</v></c>': "Item Id",
        '<c t="s"><v>1</v></c>': None,
        '<c t="inlineStr"><is><t> a_x000D_&amp;_x005F_x0041_ </t></is></c>': " a\r&_x0041_ ",
        "<c><v>12.0</v></c>": "12",
        "<c><v>3.1000000000000001E-5</v></c>": "0.000031",
        "<c><v>1E+21</v></c>": "1" + "0" * 21,
        '<c s="1"><v>45725</v></c>': "2025-03-09 00:00:00",
        '<c s="2"><v>45725.999999</v></c>': "2025-03-10 00:00:00",
        '<c s="3"><v>4.5</v></c>': "4.5",
        '<c t="d"><v>2025-03-09T10:30:00Z</v></c>': "2025-03-09 10:30:00",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#REF!</v></c>': None,
        "<c><f>A1</f></c>": None,
        '<c t="str"><f>A1</f><v>stored</v></c>': "stored",
    }
    content = xlsx.build_workbook(
        {"A & B": f"<row>{''.join(cases)}<c/></row>"}, shared_strings
    )
    assert list(Workbook(content).rows()) == [(1, "A & B", 1, list(cases.values()))]


def test_preserves_tab_order_and_row_positions():
    rows_xml = (
        '<row r="3"><c r="AB3" s="1"><v>1</v></c></row><row r="9"><c r="A9"/></row>'
    )
    content = xlsx.build_workbook(
        {"Empty": "", "Order": rows_xml}, settings='<workbookPr date1904="1"/>'
    )
    last_row = (2, "Order", 3, [None] * 27 + ["1904-01-02 00:00:00"])
    assert list(Workbook(content).rows()) == [
        (2, "Order", 1, []),
        (2, "Order", 2, []),
        last_row,
    ]


def test_corrupt_file_yields_one_error_row_with_cause(spark):
    # The invalid files are intentionally corrupt; the last one only in its second tab.
    valid_xlsx = xlsx.build_text_workbook([["a"]])
    partially_corrupt_xlsx = xlsx.build_workbook(
        {"Good": "<row><c><v>1</v></c></row>", "Bad": "<row>"}
    )
    contents = [
        valid_xlsx,
        None,
        b"",
        b"Item Id,Qty",
        valid_xlsx[:-30],
        partially_corrupt_xlsx,
    ]
    cells_df = read_cells(
        make_df(spark, STREAM_SCHEMAS["workbook_files"], enumerate(contents))
    )
    assert_rows(
        cells_df.select(
            "book_id", "row_no", "readable", "cells", F.col("cause").isNull()
        ),
        [
            (0, 1, True, ["a"], True),
            *[(book_id, 0, False, None, False) for book_id in range(1, 6)],
        ],
    )


def test_arbitrary_text_round_trips(spark):
    row = [
        " a\r\n\tb ",
        "=SUM(A1)",
        "007",
        '<"&>',
        "\x00\x1f\uffff",
        "_x0041_",
        "हीरा 💎",
        None,
        1,
    ]
    (xml,) = (
        spark.range(1)
        .select(build_row_xml(F.lit(2), list(map(F.lit, row)), [2, 8]))
        .first()
    )
    buffer = BytesIO()
    header = [f"H{index}" for index in range(len(row))]
    write_workbook(buffer, header, [Tab('A "&" B', 1, [xml.encode()])])
    assert list(Workbook(buffer.getvalue()).rows())[1] == (
        1,
        'A "&" B',
        2,
        [*row[:-1], "1"],
    )
    assert xml.count("<v>") == 1


def test_writes_all_150_000_lines_to_one_workbook(spark, tmp_path):
    row_no = F.explode(F.sequence(F.lit(1), F.lit(150_004).cast("bigint")))
    id_columns = {
        name: F.col("row_no").cast("string") for name in ("wo_srl", "ext_item_id")
    }
    orders_df = (
        order_rows(spark, {1: [{}]})
        .withColumn("row_no", row_no)
        .withColumns(id_columns)
    )
    convert_to_workbooks(orders_df, str(tmp_path), Masters(), OPTIONS)

    (workbook_path,) = tmp_path.glob("workbooks/*/*/*")
    sheet_xml = ZipFile(workbook_path).read("xl/worksheets/sheet1.xml")
    styles = re.findall(rb'<c r="B(\d+)" [^>]*><is><t [^>]*>(\d+)<', sheet_xml)
    assert styles == [(b"%d" % (line + 1), b"%d" % line) for line in range(1, 150_001)]


def test_rerun_replaces_workbooks_for_reprocessed_books(spark, tmp_path):
    def run_conversion(books: dict) -> list[tuple]:
        options = replace(OPTIONS, output_name="../up")
        store = convert_to_workbooks(
            order_rows(spark, books), str(tmp_path), Masters(), options
        )
        tabs_df = workbook_jobs.create_book_sink(store).read_tabs("OrderGroup")
        return sorted(
            tabs_df.select("book_id", "sheet_no", "tab_name", "cells").collect()
        )

    def list_workbook_paths() -> list[str]:
        return sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob("workbooks/*/*/*")
        )

    items = [f"8{number}{group}" for group in ("XX", "YY") for number in range(3)]
    tab_name = "UNKNOWN GA18-15-01-26-3 PCS"
    ring_tab = (2, 1, "VVS-GH GA18-15-01-26-1 PCS", [RING])
    books = {
        1: make_book_rows(*[{"item_id": item} for item in items]),
        2: make_book_rows({}),
    }
    assert run_conversion(books) == [
        (1, 1, tab_name, items[:3]),
        (1, 2, f"{tab_name}~2", items[3:]),
        ring_tab,
    ]
    assert run_conversion({1: make_book_rows()}) == [ring_tab]
    assert list_workbook_paths() == ["workbooks/run_no=1/2/.._up.xlsx"]
    assert (tmp_path / "_replaced/by_run_2/workbooks/run_no=1/1/.._up.xlsx").exists()
    assert run_conversion({1: make_book_rows(), 2: make_book_rows({})}) == [ring_tab]
    assert list_workbook_paths() == ["workbooks/run_no=3/2/.._up.xlsx"]


def test_exceeding_tab_row_limit_fails_only_affected_book(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "MAX_TAB_ROWS", 2)
    files_df = make_df(
        spark,
        STREAM_SCHEMAS["workbook_files"],
        [(1, make_order_workbook(3)), (2, make_order_workbook(2))],
    )
    uploads_df = make_df(
        spark, "book_id bigint, batch_id bigint, file_seq int", [(1, 1, 1), (2, 2, 1)]
    )
    conversion_store = workbook_jobs.convert_workbooks(
        files_df, f"{tmp_path}/books", Masters(), OPTIONS
    )
    merge_store = workbook_jobs.merge_workbooks(
        files_df, uploads_df, f"{tmp_path}/batches", OPTIONS
    )

    expected = [(1, "a sheet has 3 rows, but a tab holds 2"), (2, None)]
    assert_rows(conversion_store.read().select("book_id", "reason"), expected)
    assert_rows(merge_store.read().select("batch_id", "cause"), expected)
    assert [path.parent.name for path in tmp_path.glob("*/workbooks/*/*/*")] == [
        "2",
        "2",
    ]
    assert conversion_store.read("orders").count() == 5


def test_scan_workbooks(spark, sample_dir, as_sheet_rows):
    expected_sql = """
        SELECT *, true AS readable FROM sheet_rows
        UNION ALL BY NAME
        SELECT book_id, 0 AS sheet_seq, 0 AS row_no, false AS readable FROM damaged
    """
    assert_matches_sql(
        merges.scan_workbooks(spark, sample_dir), as_sheet_rows, expected_sql
    )


def test_workbook_records_include_all_non_empty_cells(spark, sample_dir, as_sheet_rows):
    data_rows_sql = """
        SELECT book_id, sheet_seq, row_no, cells
        FROM sheet_rows JOIN detect_header_rows USING (book_id, sheet_seq)
        WHERE row_no > coalesce(header_row, 1) AND len(cells) > 0
    """
    columns_sql = """
        SELECT book_id, sheet_seq, column_name, min(col_no) FROM normalize_headers GROUP BY ALL
    """
    columns_by_sheet = defaultdict(dict)
    for *sheet_key, name, col_no in as_sheet_rows.sql(
        prepend_ctes(columns_sql)
    ).fetchall():
        columns_by_sheet[tuple(sheet_key)][name] = col_no
    expected = {
        row[:3]: row[3]
        for row in as_sheet_rows.sql(prepend_ctes(data_rows_sql)).fetchall()
    }

    rows = merges.workbook_records(spark, sample_dir).collect()
    records = {(r.book_id, r.sheet_seq, r.row_no): json.loads(r.record) for r in rows}
    assert records.keys() == expected.keys()
    for row_key, cells in expected.items():
        assert list(filter(None, records[row_key].values())) == list(
            filter(None, cells)
        )
        for name, col_no in columns_by_sheet[row_key[:2]].items():
            assert not name or records[row_key][name] == dict(enumerate(cells, 1)).get(
                col_no
            )


def test_blank_or_conflicting_headers_use_column_number(spark):
    header = ["Item Id", None, "Qty", "Qty", "Qty.1", " ", "[column 8]"]
    grid_df = make_grid(spark, {1: [[header, list("abcdefgh"), [None] * 8 + ["i"]]]})
    records_df = grids.extract_row_records(
        grid_df, grids.order_sheets(grid_df)
    ).orderBy("row_no")
    full_record, sparse_record = (row.record for row in records_df.collect())
    keys = ["Item Id", "[column 2]", "Qty", "Qty.1", "Qty.1 [column 5]", "[column 6]"]
    assert full_record == dict(
        zip([*keys, "[column 8] [column 7]", "[column 8]"], "abcdefgh")
    )
    assert {key: cell for key, cell in sparse_record.items() if cell} == {
        "[column 9]": "i"
    }


def test_stream_workbook_inbox(spark, sample_dir, as_sheet_rows):
    expected_sql = """
        SELECT book_id, sheet_seq, header_row, coalesce(data_rows, 0) AS data_rows, CASE
            WHEN book_id IN (FROM damaged) THEN 'unreadable'
            WHEN data_rows > 0 THEN 'landed'
            ELSE 'empty'
        END AS status
        FROM workbook_files LEFT JOIN select_order_sheets USING (book_id)
    """
    result_df = streams.stream_workbook_inbox(spark, sample_dir)
    assert_matches_sql(result_df, as_sheet_rows, prepend_ctes(expected_sql))


def test_write_order_workbooks(spark, awkward_dir):
    sheets_sql = """
        SELECT book_id, sheet_no, sheet_name, list(order_group ORDER BY row_no)
        FROM convert_books_local GROUP BY ALL ORDER BY ALL
    """
    expected, used_names = [], set()
    for book_id, sheet_no, name, items in (
        connect(awkward_dir).sql(prepend_ctes(sheets_sql)).fetchall()
    ):
        tab_name, suffix = name, 1
        while (book_id, tab_name) in used_names:
            suffix += 1
            tab_name = f"{name[: 30 - len(str(suffix))]}~{suffix}"
        used_names.add((book_id, tab_name))
        expected.append(
            (book_id, sheet_no, tab_name, ORDER_ENTRY.headers, len(items), items)
        )
    assert_rows(conversions.write_order_workbooks(spark, awkward_dir), expected)


def test_merge_workbooks_end_to_end(spark, sample_dir, as_sheet_rows, tmp_path):
    inputs = Inputs(spark, sample_dir)
    store = workbook_jobs.merge_workbooks(
        inputs["workbook_files"], inputs["uploads"], str(tmp_path), OPTIONS
    )
    failed_batches_sql = (
        "SELECT DISTINCT batch_id FROM uploads JOIN damaged USING (book_id)"
    )
    expected_sql = prepend_ctes(
        f"SELECT * FROM merge_order_batches WHERE batch_id NOT IN ({failed_batches_sql})"
    )
    position_columns = ["batch_id", "book_id", "row_no", "sheet_no", "sheet_name"]
    entries_df = (
        read_entries(store)
        .select(*position_columns, *ENTRY_FIELDS, "stone_quality")
        .drop("error")
    )
    assert assert_matches_sql(entries_df, as_sheet_rows, expected_sql) > 0
    unreadable_df = store.read("status").filter(
        "status = 'failed' AND cause LIKE '%unreadable%'"
    )
    assert_matches_sql(
        unreadable_df.select("batch_id"), as_sheet_rows, failed_batches_sql
    )
    assert_workbooks_match_stored_rows(workbook_jobs.create_batch_sink(store))


def test_convert_workbooks_end_to_end(spark, sample_dir, sample_tabs, tmp_path):
    rows, rejected_books = [], []
    for book_id, tabs in sample_tabs.items():
        header, *data_rows = next(iter(tabs.values())) or [[]] if tabs else [[]]
        column_indexes = {
            name: header.index(text)
            for name, text in ORDER_HEADERS.items()
            if text in header
        }
        if header.count("Qty") > 1:
            column_indexes.setdefault(
                "qty_1", header.index("Qty", column_indexes["qty"] + 1)
            )
        if not column_indexes.keys() >= set(REQUIRED_ORDER_CELLS):
            rejected_books.append((book_id,))
            continue
        for row_no, cells in enumerate(data_rows, 2):
            values = {
                name: cells[index]
                for name, index in column_indexes.items()
                if index < len(cells)
            }
            rows.append({"book_id": book_id, "row_no": row_no, **values})
    order_rows_table = make_df(spark, STREAM_SCHEMAS["order_rows"], rows).toArrow()

    inputs = Inputs(spark, sample_dir)
    store = workbook_jobs.convert_workbooks(
        inputs["workbook_files"], str(tmp_path), inputs.file_masters(), OPTIONS
    )
    position_columns = ["book_id", "row_no", "merged_set", "sheet_no", "sheet_name"]
    entries_df = read_entries(store).select(*position_columns, *ENTRY_FIELDS)
    connection = connect(sample_dir, order_rows=order_rows_table)
    assert (
        assert_matches_sql(
            entries_df, connection, build_query_sql("convert_books_local")
        )
        > 0
    )
    assert_rows(store.read("quarantine").select("book_id"), rejected_books)
    assert_rows(store.read("status").select("book_id"), list(zip(sample_tabs)))
    assert_workbooks_match_stored_rows(workbook_jobs.create_book_sink(store))


def test_serve_workbook_requests_end_to_end(spark, sample_dir, as_sheet_rows):
    headers = {**ORDER_HEADERS, "sku_number": "SKUNo"}
    column_positions_sql = ", ".join(
        f"min(col_no) FILTER (column_name = '{text}') AS {name}"
        for name, text in headers.items()
    )
    layouts_sql = f"""
        SELECT * FROM (
            SELECT book_id, sheet_seq, header_row, {column_positions_sql}
            FROM select_order_sheets JOIN normalize_headers USING (book_id, sheet_seq) GROUP BY ALL
        )
        WHERE {" + ".join(REQUIRED_ORDER_CELLS)} IS NOT NULL
    """
    as_sheet_rows.execute(
        f"CREATE OR REPLACE TABLE layouts AS {prepend_ctes(layouts_sql)}"
    )
    rows = as_sheet_rows.sql(f"""
        SELECT book_id, row_no, NULL, {", ".join(f"cells[{name}]" for name in headers)}
        FROM sheet_rows JOIN layouts USING (book_id, sheet_seq) WHERE row_no > header_row
    """).fetchall()
    book_errors = as_sheet_rows.sql("""
        SELECT book_id, CASE
            WHEN book_id NOT IN (SELECT book_id FROM workbook_files EXCEPT FROM damaged)
                THEN 'read_failed'
            WHEN book_id NOT IN (SELECT book_id FROM layouts) THEN 'missing_columns'
        END FROM uploads
    """).fetchall()
    uploads_df = Inputs(spark, sample_dir)["uploads"].filter("form = 'xlsx'")
    connection = connect(
        sample_dir,
        order_rows=make_df(spark, STREAM_SCHEMAS["order_rows"], rows).toArrow(),
        problems=make_df(
            spark, "book_id bigint, problem string", book_errors
        ).toArrow(),
        uploads=uploads_df.withColumn("form", F.lit("rows")).toArrow(),
    )
    expected_sql = f"""
        SELECT
            a.book_id, if(why IS NULL, 'success', 'error') AS status, why AS reason,
            coalesce(sheet_no, 0) AS sheet_no, {", ".join(ENTRY_FIELDS)},
            count(row_no) OVER (PARTITION BY a.book_id, sheet_no ORDER BY row_no, part_no) sheet_row
        FROM (
            SELECT book_id, coalesce(nullif(reason, 'read_failed'), problem) AS why
            FROM run_conversion_requests JOIN problems USING (book_id)
        ) a LEFT JOIN convert_books_full c ON c.book_id = a.book_id AND why IS NULL
    """
    result_df = conversions.serve_workbook_requests(spark, sample_dir).drop(
        "tab_name", "output_file"
    )
    assert (
        assert_matches_sql(result_df, connection, prepend_ctes(expected_sql))
        > uploads_df.count()
    )


def write_workbook_bytes(*rows: str) -> bytes:
    buffer = BytesIO()
    write_workbook(buffer, ["A&B", "n"], [Tab("Tab", len(rows), map(str.encode, rows))])
    return buffer.getvalue()


def test_parses_generated_workbook_without_building_xml_tree(spark, monkeypatch):
    texts = [
        "a",
        " </row> &amp; ",
        "\r\n\x01",
        "_x0041_",
        "हीरा",
        "007",
        "12",
        "x" * 40_000,
    ] * 30
    cells_df = make_df(spark, "row_no int, text string", enumerate(texts, 2))
    xml_rows = cells_df.select(
        build_row_xml(F.col("row_no"), [F.col("text")] * 2, [1])
    ).collect()
    content = write_workbook_bytes(*[row for (row,) in xml_rows])
    monkeypatch.delattr(Workbook, "_children")
    actual = [row[3] for row in _parse_generated_workbook(content)]
    assert actual == [["A&B", "n"], *[[text, text] for text in texts]]


def test_generated_workbook_with_unexpected_markup_falls_back_to_full_parser():
    rows = [
        '<row r="2"><c r="B2"><v>1</v></c></row>',
        '<row r="4"><c r="A4"><v>2.50</v></c></row>',
    ]
    actual = [
        row[2:4] for row in _parse_generated_workbook(write_workbook_bytes(*rows))
    ]
    assert actual == [(1, ["A&B", "n"]), (2, [None, "1"]), (3, []), (4, ["2.5"])]
    # The last row is synthetic and intentionally malformed.
    with pytest.raises(ParseError):
        list(
            _parse_generated_workbook(
                write_workbook_bytes(rows[0], '<row r="3"><c r="A3"></row>')
            )
        )
