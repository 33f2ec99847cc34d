"""Selection of the latest version of each file in the upload stream."""

from datetime import UTC, datetime

from bezelbook.plans.conversion import open_conversion_store
from bezelbook.plans.options import Masters
from bezelbook.queries.inputs import OPTIONS
from bezelbook.schemas import STREAM_SCHEMAS
from bezelbook.sources.tables import Tables
from bezelbook.streaming import uploads
from tests.support.compare import assert_rows
from tests.support.frames import make_df, make_book_rows, order_rows


def test_selects_latest_versions_without_python_workers(spark, tmp_path, capsys):
    orders_df = order_rows(
        spark, {book_id: make_book_rows({}) for book_id in range(1, 7)}
    )
    store = open_conversion_store(spark, str(tmp_path / "books"))
    # Batch 2 has a late version, a duplicate, a timestamp tie, a null file name, and an empty book.
    batches = [
        [(1, "a", 5), (2, "b", 5), (3, None, 5)],
        [(4, "a", 4), (1, "a", 5), (5, "b", 5), (5, "b", 5), (6, None, 6), (7, "a", 9)],
    ]
    for batch in batches:
        upload_events = [
            {
                "book_id": book_id,
                "file_name": name,
                "uploaded_at": datetime(2025, 1, day, tzinfo=UTC),
            }
            for book_id, name, day in batch
        ]
        writer = make_df(spark, STREAM_SCHEMAS["uploads"], upload_events).write.mode(
            "append"
        )
        writer.parquet(str(tmp_path / "uploads.parquet"))
        stream_df = Tables(spark, str(tmp_path)).stream("uploads")
        uploads.convert_uploads(
            stream_df, orders_df, store, Masters(), OPTIONS
        ).explain()
        plan = capsys.readouterr().out
        assert "FileScan" in plan and "Pandas" not in plan

    assert_rows(
        store.read().select("book_id", "is_current", "run_no"),
        [
            (1, True, 1),
            (2, False, 2),
            (3, False, 2),
            (4, False, 2),
            (5, True, 2),
            (6, True, 2),
        ],
    )
    sheets_df = uploads.read_current_sheets(store).select("file_name", "book_id")
    assert_rows(sheets_df, [("a", 1), ("b", 5), (None, 6)])
