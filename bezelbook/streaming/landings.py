"""Match upload events to their landed rows, regardless of arrival order."""

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bezelbook.functions.masks import row_bit, block_start_row
from bezelbook.sinks.store import Store
from bezelbook.streaming.runner import run_stream

LANDING_WINDOW = timedelta(days=7)
LATE_AFTER = timedelta(hours=1)

_SECOND = timedelta(seconds=1)
# An event is a bitmask of the rows in a block that landed at the same time, or an upload (mask 0).
_EVENT_SCHEMA = "book_id bigint, micros bigint, base bigint, mask bigint"
_STATS_COLUMNS = ("book_id", "landed_rows", "late_rows", "max_delay")


def landing_store(spark: SparkSession, folder: str) -> Store:
    """Return the `books` store, which holds landing stats for each book with an upload event."""
    return Store(spark, folder, "books", ["book_id"])


def track_landings(
    uploads_df: DataFrame, rows_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the store's landing stats from the upload and order row streams.

    A stream-stream join without a watermark would retain every row indefinitely and send all rows
    of a book to one task. Instead, rows are pre-aggregated into bitmasks before the shuffle, and
    each book's state holds only those bitmasks and the upload timestamp.
    """
    upload_events_df = uploads_df.where(F.col("form") == "rows").select(
        "book_id", F.unix_micros("uploaded_at"), F.lit(0), F.lit(0)
    )
    stats_df = (
        rows_df.select(
            "book_id", F.unix_micros("received_at"), block_start_row(), row_bit()
        )
        .toDF("book_id", "micros", "base", "bit")
        .mapInArrow(_aggregate_bitmasks, _EVENT_SCHEMA)
        .union(upload_events_df)
        .groupBy("book_id")
        .applyInPandasWithState(
            _update_landing_stats,
            ", ".join(f"{name} bigint" for name in _STATS_COLUMNS),
            "uploaded bigint, landings array<array<bigint>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return run_stream(stats_df, store, interval=interval)


def build_landing_report(store: Store) -> DataFrame:
    """Return the stats and status ('missing', 'late' or 'on_time') of each upload sent as rows."""
    status = (
        F.when(F.col("landed_rows") == 0, "missing")
        .when(F.col("late_rows") > 0, "late")
        .otherwise("on_time")
    )
    return store.read().select(*_STATS_COLUMNS, status.alias("status"))


def _aggregate_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_keys = ["book_id", "micros", "base"]
    for batch in batches:
        bits = (
            pa.table(batch)
            .group_by([*group_keys, "bit"], use_threads=False)
            .aggregate([])
        )
        masks = bits.group_by(group_keys, use_threads=False).aggregate([("bit", "sum")])
        yield from masks.rename_columns({"bit_sum": "mask"}).to_batches()


def _update_landing_stats(
    key: tuple, events: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    uploaded_at, landings = state.get if state.exists else (None, [])
    masks = {(micros, base): mask for micros, base, mask in landings}
    for pdf in events:
        for micros, base, mask in pdf[["micros", "base", "mask"]].to_numpy().tolist():
            if mask:
                masks[micros, base] = masks.get((micros, base), 0) | mask
            else:
                uploaded_at = micros
    state.update((uploaded_at, [[*mask_key, mask] for mask_key, mask in masks.items()]))
    if uploaded_at is None:
        return

    matches = [
        (delay // _SECOND, (mask % 2**64).bit_count())
        for (micros, _), mask in masks.items()
        if timedelta(0)
        <= (delay := timedelta(microseconds=micros - uploaded_at))
        <= LANDING_WINDOW
    ]
    landed_rows = sum(row_count for _, row_count in matches)
    late_rows = sum(
        row_count for seconds, row_count in matches if seconds > LATE_AFTER // _SECOND
    )
    max_delay = max((seconds for seconds, _ in matches), default=None)
    yield pd.DataFrame(
        [(*key, landed_rows, late_rows, max_delay)], columns=_STATS_COLUMNS
    )
