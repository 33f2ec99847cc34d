"""Edge-case rows for every table. All data, including the malformed JSON, is synthetic.

Cells are sampled from short lists of boundary values, so that many combinations occur. Each
table is skewed, with one hot key that holds a large share of its rows.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bezelbook.schemas import ORDER_HEADERS

FIRST_ID = 10**10
FILES_PER_TABLE = 3
ROW_BOOK_IDS = range(FIRST_ID, FIRST_ID + 60)
GRID_BOOK_IDS = range(FIRST_ID + 100, FIRST_ID + 180)

STYLES = [f"ST{number}" for number in range(12)]
EDGE_CASE_STYLES = [
    None,
    "",
    " ",
    "st1",
    " ST1",
    "S T2",
    "ST1DT",
    "XT3",
    "ZZZZZZZZ",
    "L" * 40,
]
SETS = [
    "ST1+ST2DT",
    "ST3DT+ST4",
    "ST1 + ST2",
    "ST5++ST5",
    "+",
    "ST6+ST7+ST8",
    "ST9+ST10DT\n",
]
EDGE_CASE_SETS = [
    "ST1 & ST2",
    "ST1\u00a0&\tST2DT",
    "é&ü",
    "& ST1",
    "ST1 && ST2",
    "L" * 39 + "M",
]
NUMBERS = [
    "1",
    "2.0",
    "0.1",
    "0.097",
    "0.103",
    "0.1031",
    "0.00005",
    "0.00015",
    "6",
    "3",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    "0,03",
    "2 pcs",
    " 4 ",
    "\t4",
    "-1",
    "+.5",
    "5.",
    "3.1E-02",
    "1e12",
]
DATES = [
    "2025-03-09",
    "9-3-2025",
    "29/02/2024",
    "1.1.2025",
    "31-dEc-2024",
    "2025-01-04 23:59:59",
]
EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    " 3-3-2025 ",
    "31-02-2025",
    "03/25/2025",
    "1-1-25",
    "1/2-2025",
]
TEXTS = [
    None,
    None,
    "",
    " ",
    'say "hi" \\ <b> & go',
    "two\r\nlines\t",
    "हीरा 💎",
    "=1+1",
    "_x0041_",
]
REMARKS = [*TEXTS, "maintain dia.wt- 0.03 cts,dia tol (+ - 3%), please"]
KARATS = [
    None,
    "",
    " ",
    "18 k",
    "9",
    "14KT",
    "GA09",
    "gawhi18kt",
    "pt950",
    "S999",
    "Un known",
]
ARTICLES = [
    None,
    "",
    "SET",
    "SET",
    "set",
    "RNG",
    "BLT",
    "BNG",
    "ERG",
    "NSP",
    "MSR",
    "PDC",
    "rng",
]
WEIGHTS = [
    None,
    Decimal(0),
    Decimal("0.1"),
    Decimal("0.1"),
    Decimal("2"),
    Decimal("-0.1"),
]
GROUPS = [None, "", "BANGLE", "Oval bangle", "necklace", "RING"]
EDGE_CASE_HEADERS = [
    *[
        None,
        "",
        " ",
        "Qty",
        "qty",
        "QTY 1",
        "Qty.1",
        " ITEM  ID\u00a0",
        "item   id",
        "Item\nId",
    ],
    *[
        "ext-item-id",
        "SKU",
        "Karat",
        "Code",
        "StoneQuality",
        "SpecialRemarks",
        "target date",
    ],
]
METADATA = [
    '{"document_id": "d1", "client_name": "Example Retail", "order_book_type": "Repeat Order"}',
    ' {"client_name": "Example\\u0020Retail", "document_id": 7, "order_book_type": null}\n',
    '{"client_name": "Other", "client_name": "Example Retail", "document_id": {"a": 1, "a": 2}}',
    '{"client_name": "Example Retail", "client_name": 5, "document_id": ""}',
    '{"inner": {"client_name": "Example Retail"}, "Client_Name": "Example Retail"}',
    '{"client_name": "Example Retail"} and more',
    '{"client_name": "Example Retail"}, {}',
    '{"client_name": "Example Retail"',
    '[{"client_name": "Example Retail"}]',
    "{'client_name': 'Example Retail'}",
    *["{}", "null", "", None],
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Append edge-case rows to each sample table, shuffle it and write it as several files."""
    rng = random.Random(11)
    edge_case_rows = {
        "order_rows": _generate_order_rows(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        "uploads": _generate_uploads(rng),
        "style_master": _generate_style_master(rng),
        "design_xref": _generate_design_xref(rng),
        "style_edits": _generate_style_edits(rng),
        "workbook_files": [],
        **_generate_database_tables(rng),
        "client_designs": [],
        "stock_buffers": [],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        shuffled_indices = rng.sample(range(table.num_rows), table.num_rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            partition = table.take(
                pa.array(shuffled_indices[part::FILES_PER_TABLE], pa.int64())
            )
            pq.write_table(
                partition, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick one of a few timestamps near a year or half-year boundary, so that ties are common."""
    boundary = datetime(2025, rng.choice([1, 7]), 1, tzinfo=UTC)
    return boundary + timedelta(
        seconds=rng.choice([-1, 0, 0, 3600.5, 3601, 604_800, 604_800.5])
    )


def _random_item_id(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [None, "", "8", "8BC", "Q18KPT", "80000000001A67", "8💎000000001A672RBC"]
        )
    fields = [
        "88PQ",
        ["0000000001"],
        ["A6", "A8", "ZZ"],
        ["71", "72", "B2"],
        "RY",
        ["BC", "Q/"],
    ]
    return "".join(rng.choice(options) for options in fields)


def _generate_cells(rng: random.Random, num_serials: int) -> dict[str, str | None]:
    serial = rng.choice(
        [None, "", "1", *[str(rng.randrange(num_serials)) for _ in range(2)]]
    )
    numeric_columns = (
        "qty",
        "net_qty",
        "pure_qty",
        "qty_1",
        "pds_cw_qty",
        "min_wt",
        "max_wt",
    )
    return {
        **{
            name: rng.choice(NUMBERS * 3 + EDGE_CASE_NUMBERS)
            for name in numeric_columns
        },
        **{
            name: rng.choice(DATES * 2 + EDGE_CASE_DATES)
            for name in ("trans_date", "target_date")
        },
        **{
            name: rng.choice(TEXTS) for name in ("indent_name", "sku_number", "quality")
        },
        "work_order_id": rng.choice([None, "", "WO1", "WO1", f"WO{rng.randrange(40)}"]),
        "wo_srl": serial,
        "item_id": _random_item_id(rng),
        "ext_item_id": rng.choice(
            STYLES + EDGE_CASE_STYLES + SETS + EDGE_CASE_SETS + ["ST1", None] * 6
        ),
        "article_code": rng.choice(ARTICLES),
        "sub_product_code": rng.choice(
            [None, "", "PLAIN", "PDC", "NECKLACE SET", "Rosette"]
        ),
        "item_id_stone": rng.choice([None, "", "CZ", " drd-igi", *["DRD-IGI"] * 4]),
        "special_remarks": rng.choice(REMARKS),
        "kt": rng.choice(KARATS),
    }


def _generate_order_rows(rng: random.Random) -> list[dict]:
    lengths = [
        1,
        4,
        5,
        2000,
        104,
        204,
        *[rng.randrange(6, 40) for _ in ROW_BOOK_IDS[12:]],
    ]
    books = [
        [_generate_cells(rng, length) for _ in range(length)] for length in lengths
    ]
    # Optional columns just below and just above the fill rate required to keep them.
    for book, num_filled in ((books[4], 1), (books[5], 3)):
        for index, cells in enumerate(book):
            cells.update(
                wo_srl=str(index), indent_name="IND" if index < num_filled else None
            )
        book[-1]["indent_name"] = "in the footer"
    # Resubmitted books: identical, reordered, with null replacing an empty string, and extended.
    books[5][0]["kt"] = ""
    books += [
        books[5],
        books[5],
        books[5][::-1],
        [{**books[5][0], "kt": None}, *books[5][1:]],
    ]
    books += [books[5] + books[6], books[0]]

    rows = []
    for book_id, book in zip(ROW_BOOK_IDS, books, strict=True):
        row_no = rng.choice([-70, 0, 60, 2**40])
        for cells in book:
            row_no += rng.choice([1, 1, 1, 2, 64])
            row = {
                "book_id": book_id,
                "row_no": row_no,
                "received_at": _random_timestamp(rng),
                **cells,
            }
            rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rows + [rows[20]] * 500


def _generate_sheet(rng: random.Random, num_rows: int) -> list[list[str | None]]:
    columns = rng.sample(list(ORDER_HEADERS.items()), rng.choice([2, 5, 19, 21]))
    for _ in range(rng.randrange(4)):
        extra_column = (rng.choice(list(ORDER_HEADERS)), rng.choice(EDGE_CASE_HEADERS))
        columns.insert(rng.randrange(len(columns)), extra_column)
    header = [text for _, text in columns]
    num_title_rows = rng.choice([0, 0, 2, 24, 25])
    title_rows = [
        rng.choice([[], [None], ["Order", "qty"]]) for _ in range(num_title_rows)
    ]
    rows = [_generate_cells(rng, 9) for _ in range(num_rows)]
    body = [[cells[name] for name, _ in columns] for cells in rows]
    trailing_rows = [[], [None, None], header, [*[None] * 30, "stray"]]
    return [*title_rows, header, *body, *rng.sample(trailing_rows, rng.randrange(3))]


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    rows = []
    for book_id in GRID_BOOK_IDS:
        for sheet_seq in rng.choice([[1], [1], [2], [1, 2, 3]]):
            sheet = _generate_sheet(
                rng, 400 if book_id == GRID_BOOK_IDS[1] else rng.choice([0, 3, 12])
            )
            sheet_fields = {
                "book_id": book_id,
                "sheet_seq": sheet_seq,
                "sheet_name": "Order",
            }
            for row_no, cells in enumerate(sheet, rng.choice([1, 1, 1, 1, 2, 30])):
                rows.append({**sheet_fields, "row_no": row_no, "cells": cells})
    return rows


def _generate_uploads(rng: random.Random) -> list[dict]:
    """Generate uploads for most books, plus a few orphan uploads with no matching book."""
    book_ids_by_form = {"rows": ROW_BOOK_IDS, "cells": GRID_BOOK_IDS}
    return [
        {
            "book_id": book_id,
            "batch_id": rng.choice([FIRST_ID, book_id, book_id // 2]),
            "file_seq": rng.randrange(3),
            "form": form,
            "file_name": rng.choice(
                ["a.b.xlsx", "", f".{book_id}", f"{book_id}", f"{book_id}.."]
            ),
            "uploaded_at": _random_timestamp(rng),
            "uploaded_by": rng.choice([None, "", "desk"]),
            "metadata": METADATA[book_id // 2 % len(METADATA) if book_id % 2 else 0],
        }
        for form, book_ids in book_ids_by_form.items()
        for book_id in range(book_ids.start + 1, book_ids.stop + 3)
    ]


def _generate_style_master(rng: random.Random) -> list[dict]:
    return [
        {
            "master_pos": FIRST_ID + 2 * index,
            "style_code": rng.choice(
                [*STYLES[1:], *["ST1"] * 6, None, "", "st1", "L" * 40]
            ),
            "sku_no": rng.choice([None, "", *STYLES]),
            "party_name": rng.choice(
                [None, "Example Retail ", "Example Retail D", "Other D"]
            ),
            "main_group": rng.choice(GROUPS),
            "sub_group": rng.choice(
                [None, "PLAIN", "ens ring", "SET ENS OVEL BANGLE (BRC)"]
            ),
            "diamond_wt": rng.choice(WEIGHTS),
            "diamond_pcs": rng.choice([None, 0, 3, 6]),
            "gross_wt": rng.choice(WEIGHTS),
            "remark": rng.choice(TEXTS),
        }
        for index in range(90)
    ]


def _generate_design_xref(rng: random.Random) -> list[dict]:
    return [
        {
            "xref_pos": FIRST_ID - index,
            "client_design_code": rng.choice(
                [_random_item_id(rng), _random_item_id(rng), "ST1"]
            ),
            "house_design_code": rng.choice(STYLES + EDGE_CASE_STYLES),
        }
        for index in range(150)
    ]


def _generate_style_edits(rng: random.Random) -> list[dict]:
    edits = [
        {
            "edit_id": FIRST_ID + index,
            "style_code": rng.choice([*STYLES[:8], *["ST1"] * 5, None, ""]),
            "edited_at": _random_timestamp(rng)
            + timedelta(days=rng.choice([0, 0, -1, 1])),
            "edit_kind": rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            "diamond_wt": rng.choice([None, Decimal("0.1")]),
            "diamond_pcs": rng.choice([None, 6]),
        }
        for index in range(150)
    ]
    return edits + edits[::4]


def _generate_database_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate tables whose foreign keys are often null, unmatched or of the wrong lookup kind."""

    def random_fk(num_ids: int) -> int | None:
        return rng.choice([None, -1, *range(FIRST_ID, FIRST_ID + num_ids)])

    def assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [{id_column: row_id, **row} for row_id, row in enumerate(rows, FIRST_ID)]

    legal_names = [None, "", "The EXAMPLE RETAIL Co", "Example_Retail"]
    lookup_kinds = ["product_group"] * 6 + ["design", "item", "size", "make_type"]
    style_fks = {"reference_id": 14, "grp_no": 7, "customer_id": 4, "company_id": 4}
    style_fks |= {"item_size_id": 10, "make_type_no": 10}
    summaries = [
        {
            **{
                name: random_fk(10)
                for name in ("base_desg_no", "base_metal_id", "base_stone_id")
            },
            **{
                name: rng.choice(WEIGHTS)
                for name in ("diamond_wt", "net_wt_base", "gross_wt")
            },
            "net_wt_not_base": rng.choice(WEIGHTS),
            "diamond_pcs": rng.choice([None, 0, 6]),
        }
        for _ in range(110)
    ]
    styles = [
        {
            "sku_no": rng.choice(EDGE_CASE_STYLES),
            **{name: random_fk(n) for name, n in style_fks.items()},
        }
        for _ in range(120)
    ]
    lookups = [
        {
            "kind": kind,
            "group_name": rng.choice(GROUPS),
            "lookup_name": rng.choice(TEXTS),
        }
        for kind in lookup_kinds
    ]
    parties = [
        {"legal_name": name, "firm_name": "Example Retail D"} for name in legal_names
    ]
    return {
        "party_styles": assign_ids("style_id", styles),
        "style_summaries": assign_ids("style_id", summaries),
        "house_styles": assign_ids(
            "style_id", [{"style_code": s} for s in [None, "", *STYLES]]
        ),
        "parties": assign_ids("party_no", parties),
        "master_lookups": assign_ids("lookup_id", lookups),
    }
