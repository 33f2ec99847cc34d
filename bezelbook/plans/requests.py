"""Process conversion requests: uploads whose metadata identifies the order book's client."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.errors import EmptyMasterError
from bezelbook.functions.metadata import is_json_object, get_json_string_field
from bezelbook.operators.columns import require_columns
from bezelbook.operators.grids import (
    missing_headers,
    resolve_order_layouts,
    order_sheets,
    extract_order_rows,
)
from bezelbook.operators.joins import flag_matches, semi_join
from bezelbook.operators.lines import REQUIRED_COLUMNS
from bezelbook.operators.masters import MasterDatabase
from bezelbook.plans.conversion import (
    BOOK_COUNTS,
    DEFAULT_ORDER_TYPE,
    Conversion,
    open_conversion_store,
    with_output_file_names,
)
from bezelbook.plans.options import Masters, Options
from bezelbook.plans.workbook_jobs import create_book_sink
from bezelbook.schemas import ORDER_HEADERS
from bezelbook.sinks.store import Store
from bezelbook.sources.workbooks import read_cells, get_unreadable_files
from bezelbook.staging import stage, staging_scope

REQUEST_COLUMNS = ("book_id", "file_name", "metadata")
METADATA_DEFAULTS = {
    "document_id": None,
    "client_name": None,
    "order_book_type": DEFAULT_ORDER_TYPE,
}

_CANONICAL_HEADERS = {**ORDER_HEADERS, "sku_number": "SKUNo"}


def validate_requests(
    uploads: DataFrame, content: DataFrame, client: str, masters: Masters
) -> DataFrame:
    """Return each upload with its parsed metadata fields and rejection `reason`, if any."""
    metadata = F.col("metadata")
    is_valid = F.col("valid")
    metadata_fields = {
        name: F.when(
            is_valid, F.coalesce(get_json_string_field(metadata, name), F.lit(default))
        )
        for name, default in METADATA_DEFAULTS.items()
    }
    reason = (
        F.when(~is_valid, "bad_metadata")
        .when(~F.col("client_name").eqNullSafe(client), "unknown_client")
        .when(F.lit(masters.styles is None), "empty_master")
        .when(~F.col("has_content"), "read_failed")
    )
    return (
        flag_matches(
            uploads.select(*REQUEST_COLUMNS), content, ["book_id"], "has_content"
        )
        .withColumn("valid", is_json_object(metadata))
        .withColumns(metadata_fields)
        .select("book_id", "file_name", *metadata_fields, reason.alias("reason"))
    )


def serve_requests(
    uploads: DataFrame,
    rows: DataFrame,
    output: str,
    database: MasterDatabase,
    xref: DataFrame,
    options: Options,
) -> Store:
    """Run the full conversion for valid requests and store a response for every request.

    A rejected request gets status 'error' and a reason, and never blocks the others. The rows are
    stored as tables; `publish_workbooks` writes them to each response's `output_file`.
    """
    require_columns(
        uploads=(uploads, REQUEST_COLUMNS), order_rows=(rows, REQUIRED_COLUMNS)
    )
    store = open_conversion_store(rows.sparkSession, output)
    with staging_scope(store.spark):
        masters = _load_masters_or_empty(database, xref, options)
        requests = stage(
            validate_requests(uploads, rows, options.profile.name, masters)
        )
        conversion = _convert_accepted_requests(requests, rows, masters, options)
        store.write(conversion.tables(_build_responses(requests, conversion)))
    return store


def serve_workbook_requests(
    uploads: DataFrame,
    files: DataFrame,
    output: str,
    database: MasterDatabase,
    xref: DataFrame,
    options: Options,
) -> Store:
    """Run the full file-to-file conversion for XLSX books whose order may be on any tab.

    Each successful request gets one workbook in its own folder, even if it has no rows. A failed
    request gets no workbook. Its response has a `reason` and, where available, a `detail`: the
    read error, the missing columns, or that a sheet exceeds the row limit of a tab.
    """
    require_columns(uploads=(uploads, REQUEST_COLUMNS))
    store = open_conversion_store(files.sparkSession, output)
    run, sink = store.begin(), create_book_sink(store)
    with staging_scope(store.spark):
        masters = _load_masters_or_empty(database, xref, options)
        cells = stage(read_cells(files))
        grid = cells.filter("readable")
        columns = {**_CANONICAL_HEADERS, **options.extra_headers}
        layouts = stage(resolve_order_layouts(order_sheets(grid), columns))
        requests = stage(
            validate_requests(uploads, files, options.profile.name, masters)
            .join(get_unreadable_files(cells), "book_id", "left")
            .join(layouts.select("book_id", "missing"), "book_id", "left")
            .withColumn("detail", F.lit(None).cast("string"))
            .transform(_with_rejection_reason, "read_failed", F.col("cause"))
            .transform(_with_rejection_reason, "missing_columns", missing_headers())
            .drop("cause", "missing")
        )
        rows = stage(extract_order_rows(grid, layouts, columns))
        conversion = _convert_accepted_requests(requests, rows, masters, options)
        responses = stage(
            requests.join(sink.refusals(conversion.sheets), "book_id", "left")
            .transform(_with_rejection_reason, "sheet_too_long", F.col("refusal"))
            .drop("refusal")
            .transform(_build_responses, conversion)
        )
        sheet_rows = conversion.placed()
        sheets = conversion.sheets
        manifest = sink.write(run, sheet_rows, sheets, responses, conversion.entries)
        store.write({**conversion.tables(responses), "files": manifest}, run)
    return store


def build_requests_from_sidecars(files: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Build uploads by joining files to their metadata sidecars, e.g. `a.xlsx` to `a.json`."""
    stem = F.regexp_replace("path", r"\.[^.]*\z", "").alias("stem")
    metadata = F.make_valid_utf8(F.min("content").cast("string")).alias("metadata")
    keyed_files = files.select("book_id", "file_name", stem)
    return keyed_files.join(sidecars.groupBy(stem).agg(metadata), "stem", "left").drop(
        "stem"
    )


def _load_masters_or_empty(
    database: MasterDatabase, xref: DataFrame, options: Options
) -> Masters:
    try:
        return Masters.from_database(database, xref, options.profile.name)
    except EmptyMasterError:
        return Masters()


def _convert_accepted_requests(
    requests: DataFrame, rows: DataFrame, masters: Masters, options: Options
) -> Conversion:
    accepted_rows = semi_join(
        rows, requests.filter(F.col("reason").isNull()), ["book_id"]
    )
    return Conversion.of(accepted_rows, masters, replace(options, split_sets=True))


def _with_rejection_reason(
    requests: DataFrame, reason: str, detail: Column
) -> DataFrame:
    """Set `reason` and `detail` where `detail` is non-null, preserving earlier rejections."""
    should_reject = F.col("reason").isNull() & detail.isNotNull()
    return requests.withColumns(
        {
            "reason": F.when(should_reject, reason).otherwise(F.col("reason")),
            "detail": F.when(should_reject, detail).otherwise(F.col("detail")),
        }
    )


def _build_responses(requests: DataFrame, conversion: Conversion) -> DataFrame:
    is_accepted = F.col("reason").isNull()
    results = {
        name: F.when(is_accepted, F.col(name)) for name in (*BOOK_COUNTS, "output_file")
    }
    return conversion.tally(
        with_output_file_names(requests, conversion.options)
    ).withColumns(
        {"status": F.when(is_accepted, "success").otherwise("error"), **results}
    )
