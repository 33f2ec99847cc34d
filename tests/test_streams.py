"""Streaming results match the batch SQL regardless of micro-batch boundaries or restarts."""

import os
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bezelbook.plans.conversion import open_conversion_store
from bezelbook.queries.inputs import OPTIONS, Inputs
from bezelbook.queries.statements import build_query_sql
from bezelbook.schemas import STREAM_SCHEMAS
from bezelbook.sinks.store import RUNS_PER_COMPACTION, Store
from bezelbook.sources.tables import Tables
from bezelbook.streaming import landings, lines, monitors, uploads
from tests.support import xlsx
from tests.support.awkward import FILES_PER_TABLE
from tests.support.compare import assert_matches_sql, assert_rows, connect
from tests.support.frames import make_df, make_book_rows, order_rows
from tests.support.session import configured


def uncommit_last_batch(output: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash right after the sink write."""
    for commits_dir in output.glob("**/_checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, output):
    """Run a job on a random subset of each table, simulate a crash, and resume with the rest."""

    def run_with_restart(job) -> None:
        inbox = Tables(spark, str(tmp_path / "inbox"))
        for parts in (range(1), range(1, FILES_PER_TABLE)):
            for name in STREAM_SCHEMAS:
                table_dir = tmp_path / "inbox" / f"{name}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                for part in parts:
                    shutil.copy(
                        f"{awkward_dir}/{name}.parquet/part-{part}.parquet", table_dir
                    )
            uncommit_last_batch(Path(output))
            job(lambda name: inbox.stream(name, files_per_batch=1))

    return run_with_restart


@pytest.fixture
def assert_like_batch(awkward_dir):
    connection = connect(awkward_dir)
    return lambda df, name: assert_matches_sql(
        df.drop("run_no"), connection, build_query_sql(name)
    )


def test_order_lines_match_batch(spark, feed, output, assert_like_batch):
    store = lines.live_line_store(spark, output)
    feed(lambda stream: lines.track_live_lines(stream("order_rows"), store))
    assert_like_batch(lines.read_live_lines(store), "stream_order_lines")


def test_converted_uploads_match_batch(
    spark, awkward_dir, feed, output, assert_like_batch
):
    inputs = Inputs(spark, awkward_dir)
    store = open_conversion_store(spark, output)
    static_args = (inputs["order_rows"], store, inputs.file_masters(), OPTIONS)
    feed(lambda stream: uploads.convert_uploads(stream("uploads"), *static_args))
    assert_like_batch(uploads.read_current_sheets(store), "stream_convert_uploads")
    actual_counts_df = store.read("orders").groupBy("book_id", "sheet_no").count()
    expected_counts_df = store.read("sheets").select("book_id", "sheet_no", "row_count")
    assert_rows(actual_counts_df, expected_counts_df.collect())


def test_unknown_style_alerts_match_batch(
    spark, awkward_dir, feed, output, assert_like_batch
):
    master_df = Tables(spark, awkward_dir)["style_master"]
    store = monitors.alert_store(spark, output)
    feed(
        lambda stream: monitors.raise_style_alerts(
            stream("order_rows"), master_df, store
        )
    )
    assert_like_batch(store.read(), "stream_unknown_style_alerts")


def test_hourly_intake_matches_batch(spark, feed, output, assert_like_batch):
    store = monitors.hour_store(spark, output)
    feed(lambda stream: monitors.track_hourly_intake(stream("order_rows"), store))
    assert_like_batch(store.read(), "stream_hourly_intake")


def test_landing_delays_match_batch(spark, feed, output, assert_like_batch):
    store = landings.landing_store(spark, output)
    feed(
        lambda stream: landings.track_landings(
            stream("uploads"), stream("order_rows"), store
        )
    )
    assert len(store.runs()) == FILES_PER_TABLE
    assert_like_batch(landings.build_landing_report(store), "stream_landing_delays")


def test_style_edits_match_batch(spark, feed, output, assert_like_batch):
    store = monitors.style_state_store(spark, output)
    feed(lambda stream: monitors.track_style_edits(stream("style_edits"), store))
    assert_like_batch(store.read(), "stream_style_edits")


def test_micro_batches_are_processed_incrementally(
    spark, tmp_path, output, monkeypatch
):
    """Each of the 20 input files contains a new book and a late-arriving row for the first book."""
    inbox = tmp_path / "order_rows.parquet"
    inbox.mkdir()
    for batch_no in range(1, 21):
        books = {
            0: [{"book_id": 1, "row_no": -batch_no}],
            batch_no: make_book_rows(*[{}] * 30),
        }
        pq.write_table(
            order_rows(spark, books).toArrow(), inbox / f"{batch_no}.parquet"
        )
        os.utime(inbox / f"{batch_no}.parquet", (batch_no, batch_no))

    store = lines.live_line_store(spark, output)
    runs_read = []
    original_read = Store._all_versions

    def record_reads(store: Store, table: str, runs: list):
        runs_read.append([run.number for run in runs])
        return original_read(store, table, runs)

    monkeypatch.setattr(Store, "_all_versions", record_reads)
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        query = lines.track_live_lines(
            Tables(spark, str(tmp_path)).stream("order_rows", 1), store
        )

    batch_metrics = [
        (
            progress.numInputRows,
            *[state.numRowsUpdated for state in progress.stateOperators],
        )
        for progress in query.recentProgress
    ]
    assert batch_metrics == [batch_metrics[0]] * 20
    assert (
        runs_read == [list(range(1, RUNS_PER_COMPACTION + 1))]
        and len(store.runs()) == 5
    )
    lines_df = lines.read_live_lines(store)
    assert lines_df.count() == 600
    assert_rows(
        lines_df.filter("dia_pcs != 6").select("row_no", "dia_wt"),
        [(-20, Decimal("2.1"))],
    )


def test_hourly_state_does_not_grow_with_row_count(spark, tmp_path, output):
    order_rows(spark, {1: [{}] * 4000}).write.parquet(
        str(tmp_path / "order_rows.parquet")
    )
    store = monitors.hour_store(spark, output)
    query = monitors.track_hourly_intake(
        Tables(spark, str(tmp_path)).stream("order_rows"), store
    )
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
        1,
        1,
        1,
    ]
    assert_rows(
        store.read().select("row_count", "books", "diamond_carats"), [(4000, 1, 400)]
    )


def test_query_with_trigger_interval_stays_active(
    spark, awkward_dir, output, assert_like_batch
):
    store = monitors.style_state_store(spark, output)
    edits_df = Tables(spark, awkward_dir).stream("style_edits")
    query = monitors.track_style_edits(edits_df, store, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_like_batch(store.read(), "stream_style_edits")


def test_inbox_ingests_each_file_exactly_once(spark, tmp_path, output):
    header = ["Item Id", "Qty", "KT"]
    # The second file is intentionally corrupt.
    batches = [
        [
            (1, xlsx.build_text_workbook([["Indent"], header, ["8BC"], [], ["7BC"]])),
            (2, b"not a workbook"),
        ],
        [
            (3, xlsx.build_text_workbook([header])),
            (4, xlsx.build_text_workbook([])),
            (5, xlsx.build_text_workbook([["a"], ["b"]])),
        ],
    ]
    store = uploads.inbox_store(spark, output)
    for files in batches:
        writer = make_df(spark, STREAM_SCHEMAS["workbook_files"], files).write.mode(
            "append"
        )
        writer.parquet(str(tmp_path / "workbook_files.parquet"))
        uncommit_last_batch(Path(output))
        uploads.watch_inbox(
            Tables(spark, str(tmp_path)).stream("workbook_files"), store
        )

    assert_rows(
        store.read().select("book_id", "status", "header_row"),
        [
            (1, "landed", 2),
            (2, "unreadable", None),
            (3, "empty", 1),
            (4, "empty", None),
            (5, "landed", 1),
        ],
    )
    landed_df = store.read("landed").select("book_id", "row_no", "cells")
    assert_rows(landed_df, [(1, 3, ["8BC"]), (1, 5, ["7BC"]), (5, 2, ["b"])])
    assert_rows(
        store.read("quarantine").select("book_id", "content"), [(2, b"not a workbook")]
    )
