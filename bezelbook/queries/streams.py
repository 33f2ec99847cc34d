"""Streaming queries. Each processes the available input files and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from bezelbook.plans.conversion import open_conversion_store
from bezelbook.queries.inputs import OPTIONS, Inputs
from bezelbook.staging import create_output_folder
from bezelbook.streaming import landings, lines, monitors, uploads


def stream_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order rows of each incoming XLSX file once, and quarantine corrupt files."""
    store = uploads.inbox_store(spark, create_output_folder(spark, "inbox"))
    uploads.watch_inbox(Inputs(spark, data_dir).stream("workbook_files"), store)
    return store.read().select(
        "book_id", "status", "sheet_seq", "header_row", "data_rows"
    )


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order lines and their totals, handling late, out-of-order and duplicate rows."""
    store = lines.live_line_store(spark, create_output_folder(spark, "live-lines"))
    lines.track_live_lines(Inputs(spark, data_dir).stream("order_rows"), store)
    return lines.read_live_lines(store)


def stream_convert_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert books as upload events arrive, keeping the latest book's sheets per file name."""
    inputs = Inputs(spark, data_dir)
    store = open_conversion_store(spark, create_output_folder(spark, "conversion"))
    uploads.convert_uploads(
        inputs.stream("uploads"),
        inputs["order_rows"],
        store,
        inputs.file_masters(),
        OPTIONS,
    )
    return uploads.read_current_sheets(store)


def stream_unknown_style_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per book and style missing from the style master, as rows arrive."""
    inputs = Inputs(spark, data_dir)
    store = monitors.alert_store(spark, create_output_folder(spark, "alerts"))
    monitors.raise_style_alerts(
        inputs.stream("order_rows"), inputs["style_master"], store
    )
    return store.read().drop("run_no")


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rows, books and diamond carats received per hour."""
    store = monitors.hour_store(spark, create_output_folder(spark, "intake"))
    monitors.track_hourly_intake(Inputs(spark, data_dir).stream("order_rows"), store)
    return store.read().drop("run_no")


def stream_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rows of each uploaded book arrived on time, late or not at all."""
    inputs = Inputs(spark, data_dir)
    store = landings.landing_store(spark, create_output_folder(spark, "landings"))
    landings.track_landings(
        inputs.stream("uploads"), inputs.stream("order_rows"), store
    )
    return landings.build_landing_report(store)


def stream_style_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest state of every edited style, handling late and duplicate edits."""
    store = monitors.style_state_store(
        spark, create_output_folder(spark, "style-states")
    )
    monitors.track_style_edits(Inputs(spark, data_dir).stream("style_edits"), store)
    return store.read().drop("run_no")
