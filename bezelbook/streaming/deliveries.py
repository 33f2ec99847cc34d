"""Streaming deduplication of order rows, using one bit of state per row."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_PAGE_BITS = 12
_PAGE_ROWS = 2**_PAGE_BITS


def deduplicate_deliveries(rows_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on `book_id` and `row_no`, with no time limit.

    State is one bitmap per page of 4,096 row numbers, so a large book is distributed across tasks.
    `rows_after` counts the higher-numbered rows seen in the same page when a row arrived.

    Rows are converted to pandas, so all other columns should be strings or never null.
    """
    paged_df = rows_df.withColumn("page", F.shiftright("row_no", _PAGE_BITS))
    return (
        paged_df.groupBy("book_id", "page")
        .applyInPandasWithState(
            _filter_unseen_rows,
            f"{paged_df.schema.toDDL()}, rows_after bigint",
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .drop("page")
    )


def _filter_unseen_rows(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = np.frombuffer(state.get[0] if state.exists else bytes(1), np.uint8)
    seen = np.unpackbits(bitmap, count=_PAGE_ROWS)
    for pdf in arrivals:
        offsets, first_indexes = np.unique(
            pdf["row_no"].to_numpy() % _PAGE_ROWS, return_index=True
        )
        is_new = seen[offsets] == 0
        seen[offsets] = 1
        cum_counts = np.cumsum(seen, dtype=np.int64)
        yield pdf.take(first_indexes[is_new]).assign(
            rows_after=cum_counts[-1] - cum_counts[offsets[is_new]]
        )
    state.update((np.packbits(seen).tobytes().rstrip(b"\0"),))
