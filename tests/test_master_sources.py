"""Tests for loading master data from CSV files and database tables."""

from dataclasses import replace
from decimal import Decimal

import pytest

from bezelbook.errors import MissingColumnsError
from bezelbook.plans.options import Masters
from bezelbook.sources import master_csv
from bezelbook.sources.tables import Tables
from tests.support.compare import assert_rows, connect


def test_csv_master_maps_columns_by_header_and_casts_to_declared_types(spark, tmp_path):
    path = tmp_path / "master.csv"
    path.write_text(
        "\ufeffRemark,DiamondPcs,SKUNo,Unused,StyleCode,DiamondWt\r\n"
        '"a, ""b""\\\nc",24.0,007,x, हीरा ,0.12345\r\n'
        '"",2.5,,x,S2,n/a\r\n'
        '"",2.5,,x,S2,n/a\r\n',
        "utf-8",
        newline="",
    )
    master = master_csv.read_style_master(spark, str(path))
    assert "main_group" not in master.columns
    assert_rows(
        master.select(
            "master_pos", "style_code", "sku_no", "diamond_wt", "diamond_pcs", "remark"
        ),
        [
            (1, " हीरा ", "007", Decimal("0.1235"), 24, 'a, "b"\\\nc'),
            (2, "S2", None, None, None, None),
            (3, "S2", None, None, None, None),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_in_lf_and_crlf_files(spark, tmp_path, line_end):
    lines = [
        "Remark,StyleCode",
        '"a\r\nb\nc\rd",S1',
        "",
        'x,"S\r\n2"',
        "short",
        "y,",
        "",
    ]
    (tmp_path / "master.csv").write_bytes(line_end.join(lines).encode())
    expected = [
        ("S1", "a\r\nb\nc\rd", 1),
        ("S\r\n2", "x", 2),
        (None, "short", 3),
        (None, "y", 4),
    ]
    assert_rows(master_csv.read_style_master(spark, str(tmp_path)), expected)


def test_client_style_number_takes_precedence_over_sku(spark, tmp_path):
    (tmp_path / "master.csv").write_text("SKUNo,Client Style No\nsku,own\n")
    assert_rows(master_csv.read_style_master(spark, str(tmp_path)), [("own", 1)])


def test_rows_are_numbered_across_files_in_filename_order(spark, tmp_path):
    expected = []
    for part in range(20):
        entries = [(f"item {part}-{n}", f"S{n}") for n in range(part * 7 % 11)]
        lines = [f"{style},{item}" for item, style in [("Theirs", "Ours"), *entries]]
        (tmp_path / f"{part:02}.csv").write_text("\n".join(lines))
        expected += entries
    xref = master_csv.read_design_xref(spark, str(tmp_path), ("Theirs", "Ours"))
    assert_rows(
        xref, [(*entry, position) for position, entry in enumerate(expected, 1)]
    )


def test_xref_error_lists_missing_headers(spark, tmp_path):
    (tmp_path / "xref.csv").write_text("ClientDesignCode,Style\n8BC,S1\n")
    with pytest.raises(MissingColumnsError, match="xref.csv: HouseDesignCode"):
        master_csv.read_design_xref(spark, str(tmp_path / "xref.csv"))


def test_missing_file_loads_no_master(spark, tmp_path):
    assert Masters.from_csv(spark, str(tmp_path / "absent.csv"), None) == Masters()


def test_missing_database_columns_are_reported_by_table(spark, awkward_dir):
    database = Tables(spark, awkward_dir).master_database()
    with pytest.raises(MissingColumnsError, match="parties: legal_name, party_code"):
        replace(database, parties=database.parties.drop("legal_name", "party_code"))
