"""End-to-end CLI tests that read and write files on disk."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

import bezelbook
from bezelbook.cli import main
from bezelbook.layouts import ORDER_ENTRY
from bezelbook.plans.conversion import open_conversion_store
from bezelbook.queries.catalog import get_all_queries
from bezelbook.schemas import ORDER_HEADERS, REQUIRED_ORDER_CELLS
from bezelbook.sources.tables import Tables
from bezelbook.sources.workbooks import read_workbook_folder
from tests.support import xlsx
from tests.support.compare import assert_rows
from tests.support.frames import RING, make_book_rows, order_rows

HEADER = [*[ORDER_HEADERS[name] for name in REQUIRED_ORDER_CELLS], "OrderQty", "SrNo"]
UNSTYLED_RING = ["1", RING, None, "RNG", "PLAIN", "DRD-IGI", "0.05", "3", "2", "007"]
BOOK = xlsx.build_text_workbook(
    [HEADER, UNSTYLED_RING, UNSTYLED_RING, *[["Total"]] * 4]
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that reads `in`, writes `out` and returns the parsed JSON report."""
    (tmp_path / "in").mkdir()

    def run_command(*arguments, source: str = "in", target: str = "out") -> dict:
        path_args = ["--input", tmp_path / source, "--output", tmp_path / target]
        exit_code = main([str(argument) for argument in (*arguments, *path_args)])
        report = json.loads(capsys.readouterr().out)
        assert (exit_code == 0) == (report["status"] == "success")
        return report

    return run_command


def test_convert_writes_a_workbook_for_each_valid_file(run, tmp_path):
    (tmp_path / "in" / "week 3 (50%).XLSX").write_bytes(BOOK)
    (tmp_path / "in" / "notes.xlsx").write_bytes(xlsx.build_text_workbook([["Notes"]]))
    (tmp_path / "in" / "empty.xlsx").touch()
    master_csv = tmp_path / "master.csv"
    xref_csv = tmp_path / "xref.csv"
    master_csv.write_text("StyleCode,DiamondWt,DiamondPcs\nS1,0.1,7\n")
    xref_csv.write_text(f"Theirs,Ours\n{RING},S1\n")

    master_args = [
        "--style-master",
        master_csv,
        "--xref",
        xref_csv,
        "--xref-headers",
        "Theirs",
        "Ours",
    ]
    options = ["--run-date", "2026-01-15", "--computed-remarks", "--own-entry-columns"]
    report = run("convert", *master_args, *options)
    assert report["books"] == {"success": 1, "error": 2}
    (output_path,) = tmp_path.glob("out/workbooks/*/*/*")
    assert output_path.name == "week 3 (50%)_processed.xlsx"
    header, row = xlsx.read_tabs(output_path.read_bytes())["VVS-GH GA18-15-01-26-1 PCS"]
    entry = dict(zip(header, row))
    assert (entry["SrNo"], entry["StyleCode"], entry["OrderQty"]) == ("007", "S1", "2")
    assert entry["SpecialRemarks"] == "MAINTAIN DIA.WT- 0.1 CTS, DIA TOL (+ - 3%)"
    assert entry["Error"].endswith("master diamond pieces 7")


def test_every_workbook_in_a_folder_gets_a_status(spark, run, tmp_path):
    names = ["a.xlsx", "_b.xlsx", "_urgent/c.xlsx", ".old/[1]/हीरा.xlsx"]
    for name in names:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(BOOK)
    (tmp_path / "in" / "_empty.xlsx").touch()
    run("convert")
    expected = [(Path(name).name, "success") for name in names] + [
        ("_empty.xlsx", "error")
    ]
    status_df = open_conversion_store(spark, str(tmp_path / "out")).read()
    assert_rows(status_df.select("file_name", "status"), expected)
    assert (
        read_workbook_folder(spark, str(tmp_path / "in" / "_b.xlsx")).first().content
        == BOOK
    )


def test_refresh_reports_changes_from_updated_master(spark, run, tmp_path):
    order_rows(spark, {1: make_book_rows({})}).write.mode("append").parquet(
        str(tmp_path / "in")
    )
    run("convert-rows", "--refreshable")
    (tmp_path / "master.csv").write_text("StyleCode,DiamondWt,DiamondPcs\nS1,0.1,7\n")
    master_args = ["--style-master", tmp_path / "master.csv"]
    assert run("refresh", *master_args, source="out", target="changes")["lines"] == {
        "raised": 1
    }


@pytest.mark.parametrize(
    "options, sr_no", [([], None), (["--own-entry-columns"], "007")]
)
def test_merge_combines_a_folder_into_one_workbook(run, tmp_path, options, sr_no):
    assert run("merge")["message"] == "there are no books to merge"
    for name in ("a.xlsx", "b.xlsx"):
        (tmp_path / "in" / name).write_bytes(BOOK)
    assert run("merge", "--by-line", "--output-name", "all", *options)["batches"] == {
        "success": 1
    }
    (output_path,) = tmp_path.glob("out/workbooks/*/*/all.xlsx")
    ((header, *rows),) = xlsx.read_tabs(output_path.read_bytes()).values()
    assert header == ORDER_ENTRY.headers
    assert [row[0] for row in rows] == [sr_no] * 2


def test_convert_rows_resumes_without_reprocessing(spark, run, tmp_path):
    order_rows(spark, {1: make_book_rows({})}).write.mode("append").parquet(
        str(tmp_path / "in")
    )
    for resume_args in ([], ["--resume", "2025-01-01"]):
        assert run("convert-rows", *resume_args)["books"] == {"success": 1}
    assert [path.name for path in tmp_path.glob("out/orders/*")] == ["run_no=1"]


def test_publish_exports_stored_conversion_as_xlsx_and_json(spark, run, tmp_path):
    assert "no finished run" in run("publish", "json")["message"]
    order_rows(spark, {1: make_book_rows({})}).write.mode("append").parquet(
        str(tmp_path / "in")
    )
    run("convert-rows", "--output-name", "rings")
    for output_format in ("xlsx", "json"):
        run("publish", output_format, source="out", target=output_format)

    output_path = tmp_path / "xlsx/workbooks/run_no=1/1/rings.xlsx"
    ((_, row),) = xlsx.read_tabs(output_path.read_bytes()).values()
    page = json.loads(
        "".join(part.read_text() for part in tmp_path.glob("json/part-*"))
    )
    assert row[1:4] == ["S1", "12", "1"]
    assert list(page["records"][0].values())[1:4] == ["S1", "12", 1]


def test_query_runs_by_name(spark, run, tmp_path):
    df = order_rows(spark, {1: make_book_rows({})})
    df.write.parquet(str(tmp_path / "in" / "order_rows.parquet"))
    run("query", "decode_item_sizes")
    assert spark.read.parquet(str(tmp_path / "out")).first().item_size == "12"


def test_missing_input_is_reported(run):
    assert "order_rows.parquet" in run("query", "clean_order_books")["message"]


def test_spark_submit_entry_point_lists_all_queries_with_descriptions():
    package_dir = Path(bezelbook.__file__).parent
    environment = {**os.environ, "PYTHONPATH": str(package_dir.parent)}
    command = [sys.executable, package_dir / "__main__.py", "list"]
    stdout = subprocess.check_output(command, env=environment, text=True)
    descriptions = dict(line.split(": ", 1) for line in stdout.splitlines())
    assert (
        descriptions.keys() == get_all_queries().keys()
        and "None" not in descriptions.values()
    )
