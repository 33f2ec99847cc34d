"""Write exported sheets as XLSX workbooks directly from the executors."""

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.files import SharedPath
from bezelbook.functions import naming
from bezelbook.layouts import ORDER_ENTRY, Layout
from bezelbook.operators.joins import lookup, unmatched
from bezelbook.schemas import PIECE_COUNTS
from bezelbook.sinks.store import Run, Store
from bezelbook.sinks.xlsx import Tab, build_row_xml, write_workbook
from bezelbook.sources.folders import with_content
from bezelbook.sources.workbooks import parse_files
from bezelbook.sources.xlsx import MAX_ROWS
from bezelbook.staging import stage

FOLDER = "workbooks"
EMPTY_TAB = "No orders"
MAX_TAB_ROWS = MAX_ROWS - 1
TAB_LABELS = ("output_file", "tab_name", "tab_rows")

Placement = Callable[[DataFrame], DataFrame]

_LISTING_SCHEMA = "owner bigint, path string, tabs bigint, row_count bigint"
_UNSAFE_IN_FILE_NAME = re.compile(r'[/\\:*?"<>|\x00-\x1f]')
_MAX_STEM_BYTES = 200


class _RowBlock(NamedTuple):
    """A block of consecutive rows from one tab, rendered as XML."""

    owner: int
    output_file: str
    sheet_no: int
    tab_name: str
    tab_rows: int
    xml: bytes


@dataclass(frozen=True)
class WorkbookSink:
    """Writes one complete workbook per store key (its owner) as part of a store run.

    Workbooks are moved to `workbooks/run_no=<number>/<key>/<name>` on commit, so no file is ever
    overwritten and a failed job publishes none. The store's `files` table lists the current
    workbooks, and a workbook is archived as soon as a later run replaces its key.
    """

    store: Store
    row_order: Sequence[str]
    layout: Layout = ORDER_ENTRY

    @property
    def owner(self) -> str:
        return self.store.key[0]

    def refusals(self, sheets: DataFrame) -> DataFrame:
        """Return the owners rejected for exceeding the tab row limit, with a `refusal` reason."""
        reason = F.format_string(
            f"a sheet has %d rows, but a tab holds {MAX_TAB_ROWS}", F.max("row_count")
        )
        oversized_sheets = sheets.filter(F.col("row_count") > MAX_TAB_ROWS)
        return oversized_sheets.groupBy(self.owner).agg(reason.alias("refusal"))

    def write(
        self,
        run: Run,
        rows: DataFrame | Placement,
        sheets: DataFrame,
        names: DataFrame,
        to_entries: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the run's `files` table. The workbooks are written lazily, when it is evaluated.

        Each owner with an `output_file` in `names` gets a workbook; an owner with no sheets gets a
        single header-only tab. `rows` must include `sheet_no`, and `sheets` provides each sheet's
        `sheet_name` and `row_count`. `to_entries` adds the layout's fields after the shuffle.

        Rows not yet joined to their sheets can be assigned their tabs in that same join. To do so,
        pass `rows` as a function that takes the sheets to write, including their `TAB_LABELS`, and
        returns the matching rows with `sheet_no` and those label columns.
        """
        sheet_key = [self.owner, "sheet_no"]
        file_key = [self.owner, "output_file"]
        names = names.select(*file_key).dropna()
        if isinstance(rows, DataFrame):
            tabs = self._tabs(
                sheets.select(*sheet_key, "sheet_name", "row_count"), names
            )
            labeled_rows = lookup(
                rows, tabs.select(*sheet_key, *TAB_LABELS), sheet_key, "inner"
            )
        else:
            labeled_rows = rows(self._tabs(sheets, names))
        tab_row = (
            F.row_number().over(Window.partitionBy(*sheet_key).orderBy(*self.row_order))
            + 1
        )
        numbered_rows = labeled_rows.repartition(self.owner).withColumn(
            "tab_row", tab_row
        )
        tab_cols = [*file_key, "sheet_no", "tab_name", "tab_rows"]
        source_cols = list(self.layout.sources.values())
        xml = build_row_xml(
            F.col("tab_row"),
            [F.col(f"`{header}`") for header in self.layout.headers],
            [
                index
                for index, source_col in enumerate(source_cols)
                if source_col in PIECE_COUNTS
            ],
        )
        data_rows = self.layout.apply(
            to_entries(numbered_rows), [*tab_cols, "tab_row"]
        ).select(*tab_cols, xml)
        placeholder_rows = unmatched(names, sheets, [self.owner]).select(
            *file_key, F.lit(0), F.lit(EMPTY_TAB), F.lit(0), F.lit("")
        )

        folder = SharedPath(self.store.spark, self.store.attempt_folder(run, FOLDER))
        folder.make_folder()
        write_files = partial(_write_files, folder.uri, self.layout.headers)
        listings = [
            df.toDF(*_RowBlock._fields).mapInArrow(write_files, _LISTING_SCHEMA)
            for df in (data_rows, placeholder_rows)
        ]
        path = F.concat(F.lit(f"{FOLDER}/{run.folder_name}/"), "path")
        listing = listings[0].union(listings[1]).withColumn("path", path)
        return listing.withColumnRenamed("owner", self.owner)

    def read(self) -> DataFrame:
        """Read the current workbooks as a cell grid, exactly as written, including `sheet_no`."""
        listing = self.store.read("files").select(self.owner, "path")
        files = with_content(listing, SharedPath(self.store.spark, self.store.root))
        cells = parse_files(files, (self.owner,), own=True)
        return cells.withColumnRenamed("sheet_seq", "sheet_no")

    def read_rows(self) -> DataFrame:
        """Read the data rows of the current workbooks, using the layout's column names."""
        cells = [
            F.get("cells", index).alias(source_col)
            for index, source_col in enumerate(self.layout.sources.values())
            if source_col
        ]
        position_cols = [
            (F.col("row_no") - 1).alias("sheet_row"),
            F.col("sheet_name").alias("tab_name"),
        ]
        return (
            self.read()
            .filter("row_no > 1")
            .select(self.owner, "sheet_no", *position_cols, *cells)
        )

    def read_tabs(self, column: str) -> DataFrame:
        """Return one row per tab of the current workbooks, with `column`'s values in `cells`."""
        is_header = F.col("row_no") == 1
        cell = F.get("cells", self.layout.headers.index(column)).alias("cell")
        # Spark sorts the input rows of this aggregation, so drop the unused cells first.
        projected_rows = self.read().select(
            self.owner,
            "sheet_no",
            F.col("sheet_name").alias("tab_name"),
            F.when(is_header, F.col("cells")).alias("header"),
            F.when(~is_header, F.struct("row_no", cell)).alias("row"),
        )
        return projected_rows.groupBy(self.owner, "sheet_no", "tab_name").agg(
            F.first("header", ignorenulls=True).alias("header"),
            F.count("row").alias("row_count"),
            F.sort_array(F.collect_list("row"))["cell"].alias("cells"),
        )

    def _tabs(self, sheets: DataFrame, names: DataFrame) -> DataFrame:
        """Add `TAB_LABELS` to the sheets of the owners in `names`. Assumes few sheets per owner."""
        detail_cols = sheets.drop(self.owner, "sheet_no").columns
        sorted_sheets = F.sort_array(F.collect_list(F.struct("sheet_no", *detail_cols)))
        tab_names = naming.sanitize_tab_names(F.col("sheets.sheet_name"))
        tabs = F.inline(F.arrays_zip("sheets", tab_names, "sheets.row_count"))
        return stage(
            sheets.groupBy(self.owner)
            .agg(sorted_sheets.alias("sheets"))
            .join(names, self.owner)
            .select(
                self.owner, "output_file", tabs.alias("sheet", "tab_name", "tab_rows")
            )
            .select(self.owner, "sheet.*", *TAB_LABELS)
        )


def _write_files(
    uri: str, header: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each workbook to a temp file and rename it, so failed tasks leave no partial output."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    listing = []
    for (owner, name), blocks in groupby(
        _iter_row_blocks(batches), lambda block: (block.owner, block.output_file)
    ):
        tabs = (
            Tab(*tab_key, (block.xml for block in tab_blocks))
            for tab_key, tab_blocks in groupby(
                blocks, lambda block: (block.tab_name, block.tab_rows)
            )
        )
        path = f"{owner}/{_sanitise_file_name(name)}"
        temp_path = f"{root}/{owner}/.{uuid4().hex}.draft"
        filesystem.create_dir(posixpath.dirname(temp_path))
        with filesystem.open_output_stream(temp_path, buffer_size=2**16) as stream:
            row_counts = write_workbook(stream, header, tabs)
        filesystem.move(temp_path, f"{root}/{path}")
        listing.append(
            {
                "owner": owner,
                "path": path,
                "tabs": len(row_counts),
                "row_count": sum(row_counts),
            }
        )
    if listing:
        yield pa.RecordBatch.from_pylist(listing)


def _iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_RowBlock]:
    for batch in filter(len, batches):
        owners = batch["owner"].to_numpy()
        sheet_nos = batch["sheet_no"].to_numpy()
        is_boundary = (owners[1:] != owners[:-1]) | (sheet_nos[1:] != sheet_nos[:-1])
        starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        block_metadata = batch.drop_columns("xml").take(starts).to_pylist()
        rows = batch["xml"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        for metadata, (start, end) in zip(
            block_metadata, pairwise([*starts, len(batch)])
        ):
            yield _RowBlock(**metadata, xml=b"".join(rows[start:end]))


def _sanitise_file_name(name: str) -> str:
    """Sanitize an uploaded file name to prevent path traversal and limit its length."""
    stem = _UNSAFE_IN_FILE_NAME.sub("_", name.removesuffix(".xlsx"))
    return f"{stem.encode()[-_MAX_STEM_BYTES:].decode(errors='ignore')}.xlsx"
