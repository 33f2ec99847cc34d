"""The command line. Every job prints one line of JSON with its status and its output folder."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from bezelbook.clients import DEFAULT_PROFILE, ClientProfile
from bezelbook.errors import EmptyMasterError, JobError
from bezelbook.plans import (
    conversion,
    merging,
    publishing,
    refresh,
    requests,
    snapshot,
    workbook_jobs,
)
from bezelbook.plans.options import Masters, Options
from bezelbook.queries.catalog import get_all_queries
from bezelbook.session import build_session
from bezelbook.sinks.store import Store
from bezelbook.sources.database import Database
from bezelbook.sources.master_csv import XREF_HEADERS
from bezelbook.sources.workbooks import read_workbook_folder

Job = Callable[[SparkSession, argparse.Namespace], dict]

_PUBLISHERS = {"xlsx": publishing.publish_workbooks, "json": publishing.publish_json}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    spark = SparkSession.getActiveSession() or build_session(
        f"bezelbook {args.command}"
    )
    try:
        details = args.job(spark, args)
    except (JobError, AnalysisException) as error:
        print(json.dumps({"status": "error", "message": str(error)}))
        return 1
    print(json.dumps({"status": "success", "output": args.output, **details}))
    return 0


def _convert_files(spark: SparkSession, args: argparse.Namespace) -> dict:
    files = read_workbook_folder(spark, args.input)
    options = _build_options(args, split_sets=args.split_sets)
    store = workbook_jobs.convert_workbooks(
        files, args.output, _load_masters(spark, args), options
    )
    return {"books": _count_by_status(store)}


def _convert_rows(spark: SparkSession, args: argparse.Namespace) -> dict:
    rows = spark.read.parquet(args.input)
    masters = _load_masters(spark, args)
    options = _build_options(
        args, split_sets=args.split_sets, refreshable=args.refreshable
    )
    if args.resume is None:
        store = conversion.convert_books(rows, args.output, masters, options)
    else:
        cutoffs = [datetime.combine(day, time(), UTC) for day in args.resume]
        store = conversion.convert_backlog(rows, args.output, masters, options, cutoffs)
    return {"books": _count_by_status(store)}


def _serve_requests(spark: SparkSession, args: argparse.Namespace) -> dict:
    files = read_workbook_folder(spark, args.input)
    uploads = requests.build_requests_from_sidecars(
        files, read_workbook_folder(spark, args.input, ".json")
    )
    masters = snapshot.snapshot_database(snapshot.snapshot_store(spark, args.snapshot))
    store = requests.serve_workbook_requests(
        uploads, files, args.output, *masters, _build_options(args)
    )
    return {"requests": _count_by_status(store)}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    master = _load_masters(spark, args).styles
    if master is None:
        raise EmptyMasterError("a refresh needs a style master or a snapshot")
    store = conversion.open_conversion_store(spark, args.input)
    changes = refresh.refresh_books(store, master, args.output, _build_options(args))
    return {"lines": dict(changes.groupBy("change").count().collect())}


def _merge_files(spark: SparkSession, args: argparse.Namespace) -> dict:
    files = read_workbook_folder(spark, args.input)
    uploads = workbook_jobs.infer_batches_from_folders(files)
    options = _build_options(args, by_line=args.by_line)
    merging.require_books(files, uploads)
    store = workbook_jobs.merge_workbooks(files, uploads, args.output, options)
    return {"batches": _count_by_status(store)}


def _publish(spark: SparkSession, args: argparse.Namespace) -> dict:
    _PUBLISHERS[args.form](
        conversion.open_conversion_store(spark, args.input), args.output
    )
    return {"form": args.form}


def _take_snapshot(spark: SparkSession, args: argparse.Namespace) -> dict:
    snapshot.take_snapshot(spark, Database.from_environment(), args.output)
    return {"tables": snapshot.SNAPSHOT_TABLES}


def _store_side_tables(spark: SparkSession, args: argparse.Namespace) -> dict:
    read_table = partial(Database.from_environment().read, spark)
    store = snapshot.store_side_tables(spark, read_table, args.client, args.output)
    return {"tables": store.tables()}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    get_all_queries()[args.name](spark, args.input).write.parquet(args.output)
    return {"query": args.name}


def _build_options(args: argparse.Namespace, **flags: bool) -> Options:
    return Options(
        run_date=args.run_date,
        profile=ClientProfile(args.client, args.party_prefix),
        output_name=args.output_name,
        computed_remarks=args.computed_remarks,
        own_entry_columns=args.own_entry_columns,
        **flags,
    )


def _load_masters(spark: SparkSession, args: argparse.Namespace) -> Masters:
    if args.snapshot:
        return snapshot.snapshot_masters(
            snapshot.snapshot_store(spark, args.snapshot), args.client
        )
    return Masters.from_csv(
        spark, args.style_master, args.xref, tuple(args.xref_headers)
    )


def _count_by_status(store: Store) -> dict[str, int]:
    return dict(store.read("status").groupBy("status").count().collect())


def _build_parser() -> argparse.ArgumentParser:
    source, target, export, masters = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument("--input", required=True, help="file or folder to read")
    target.add_argument("--output", required=True, help="folder to write to")

    export.add_argument(
        "--client", default=DEFAULT_PROFILE.name, help="whose books these are"
    )
    export.add_argument(
        "--party-prefix", help="what precedes the grade letter in account names"
    )
    export.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="date in sheet names",
    )
    export.add_argument(
        "--output-name", help="name for the workbooks, instead of their input's"
    )
    export.add_argument(
        "--computed-remarks", action="store_true", help="export each row's own remark"
    )
    export.add_argument(
        "--own-entry-columns",
        action="store_true",
        help="pass on a book's SrNo, OrderQty and so on",
    )

    master_source = masters.add_mutually_exclusive_group()
    master_source.add_argument(
        "--snapshot", help="database snapshot to take both masters from"
    )
    master_source.add_argument("--style-master", help="style master as CSV")
    masters.add_argument("--xref", help="design cross-reference as CSV")
    masters.add_argument(
        "--xref-headers",
        nargs=2,
        default=XREF_HEADERS,
        metavar=("ITEM_CODE", "STYLE_CODE"),
    )
    masters.add_argument(
        "--split-sets", action="store_true", help="a row for each piece of a set"
    )

    parser = argparse.ArgumentParser(prog="bezelbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Job | None, parents: list, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        return subparser

    convert_parents = [source, target, export, masters]
    add_command(
        "convert",
        _convert_files,
        convert_parents,
        "convert each XLSX book into its own workbook",
    )
    rows_parser = add_command(
        "convert-rows",
        _convert_rows,
        convert_parents,
        "convert a Parquet table of rows",
    )
    rows_parser.add_argument(
        "--resume",
        nargs="*",
        type=date.fromisoformat,
        metavar="DAY",
        help="skip finished books, and commit after the books received before each day",
    )
    rows_parser.add_argument(
        "--refreshable", action="store_true", help="store what `refresh` needs"
    )
    add_command(
        "refresh",
        _refresh,
        convert_parents,
        "recheck a stored conversion, and list the changes",
    )
    serve_parser = add_command(
        "serve",
        _serve_requests,
        [source, target, export],
        "answer each XLSX book and its metadata",
    )
    serve_parser.add_argument(
        "--snapshot", required=True, help="database snapshot with both masters"
    )
    merge_parser = add_command(
        "merge",
        _merge_files,
        [source, target, export],
        "merge each folder of XLSX books into one",
    )
    merge_parser.add_argument(
        "--by-line", action="store_true", help="a row per line, not per stone"
    )
    publish_parser = add_command(
        "publish", _publish, [source, target], "write a stored conversion as files"
    )
    publish_parser.add_argument("form", choices=_PUBLISHERS)
    add_command(
        "snapshot",
        _take_snapshot,
        [target],
        "copy the master tables out of the database",
    )
    side_parser = add_command(
        "side-tables", _store_side_tables, [target], "copy a client's side tables"
    )
    side_parser.add_argument(
        "--client", default=DEFAULT_PROFILE.name, help="whose tables to copy"
    )
    query_parser = add_command(
        "query", _run_query, [source, target], "run a query on a folder of tables"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="NAME")
    add_command("list", None, [], "list the ready-made queries")
    return parser
