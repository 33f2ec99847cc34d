"""A plain Parquet output store that supports reruns, recovery and upserts without deleting files.

    <root>/_attempts/<id>/<table>/      staging area for a run; failed runs remain here
    <root>/_commits/<number>/           commits the run; only one job can create it
    <root>/<table>/run_no=<number>/     final location of the committed run
    <root>/_replaced/<table>/...        archive of runs whose keys have all been replaced
    <root>/_replaced/by_run_<number>/   archive of individual files that contained a replaced key

Spark skips names that start with `_`, so after `Store.write` a direct read of a table's folder
returns only the current rows. Only `Store.append`, used for streaming, leaves stale rows in place:
`Store.read` filters them out, and `Store.compact` removes them.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bezelbook.errors import NoOutputError, OutputConflictError
from bezelbook.files import SharedPath
from bezelbook.operators.joins import flag_matches, lookup, semi_join, unmatched
from bezelbook.operators.ordering import get_first_rows
from bezelbook.sources.folders import move_files

RUNS_PER_COMPACTION = 16
LISTING_TABLE = "files"

_MANIFEST = "manifest.json"
_OUTDATED = "_outdated"
_REMAINDERS = "_remainders"

Move = tuple[str, str]


@dataclass(frozen=True)
class Run:
    """One attempt to write to a store. `level` counts how often its rows have been compacted."""

    number: int
    attempt: str = field(default_factory=lambda: uuid4().hex)
    level: int = 0

    @property
    def folder_name(self) -> str:
        return f"run_no={self.number}"

    @property
    def set_aside(self) -> str:
        """The archive folder for individual files superseded by this run."""
        return f"_replaced/by_run_{self.number}"


@dataclass(frozen=True)
class Store:
    """A set of tables under `root` that are committed together.

    The `index` table has one row per `key`. A run replaces all rows for the keys in its index, in
    every table, and leaves other keys unchanged. `folders` maps a table to its partition columns.
    The optional `files` table lists each key's non-table files by `path`, relative to `root`. If
    two jobs write concurrently, the second to commit fails.
    """

    spark: SparkSession
    root: str
    index: str
    key: Sequence[str]
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def runs(self) -> list[Run]:
        """Return the active committed runs, oldest first."""
        return [Run(**run) for run in self._manifest()["runs"]]

    def tables(self) -> list[str]:
        return list(self._manifest()["schemas"])

    def last_label(self) -> str | None:
        """Return the latest run's label, which lets a writer detect that it already committed."""
        return self._manifest()["label"]

    def read(self, table: str | None = None) -> DataFrame:
        """Read a table's current rows (the index by default), each with the `run_no` that wrote it.

        The result references specific files, so read again after a write that may replace them.
        """
        runs = self.runs()
        if not runs:
            raise NoOutputError(f"no finished run in {self.root}")
        return self._latest_rows(table or self.index, runs)

    def read_if_any(self, table: str | None = None) -> DataFrame | None:
        """Like `read`, but return None if no run has been committed."""
        return self.read(table) if self.runs() else None

    def begin(self) -> Run:
        """Start the next run, for a job that adds files to its `attempt_folder` before `write`."""
        return Run(self._last_number() + 1)

    def attempt_folder(self, run: Run, name: str) -> str:
        """Return the staging path that is moved to `<root>/<name>/run_no=<number>` on commit."""
        return f"{self.root}/_attempts/{run.attempt}/{name}"

    def write_ahead(self, run: Run, name: str, df: DataFrame) -> DataFrame:
        """Write a table that other tables in the run are derived from, and read it back.

        This avoids staging it separately. The result is valid until `write` is called, where the
        table must be listed in `written`.
        """
        self.write_uncommitted({name: df}, run)
        return self.spark.read.schema(df.schema).parquet(self.attempt_folder(run, name))

    def write(
        self,
        tables: Mapping[str, DataFrame],
        run: Run | None = None,
        complete: bool = False,
        written: Collection[str] = (),
    ) -> None:
        """Upsert the tables as one run and commit it. A `complete` run is a full overwrite.

        Existing files that contain a replaced key are archived. Their remaining rows are rewritten
        with their original `run_no` (copy-on-write); no other file is touched.
        """
        self._require_same(tables)
        run = self.write_uncommitted(
            {name: tables[name] for name in tables if name not in written}, run
        )
        retained_runs, swaps = [], []
        if self.runs() and not complete:
            index_reader = self.spark.read.schema(tables[self.index].schema)
            keys = index_reader.parquet(self.attempt_folder(run, self.index))
            retained_runs, affected_runs = self._outlasting(keys)
            swaps = (
                self._copy_without(keys, affected_runs, run) if affected_runs else []
            )
        self._commit(run, retained_runs, tables, swaps=swaps)

    def append(self, tables: Mapping[str, DataFrame], label: str) -> None:
        """Like `write`, but for frequent small updates: commit without reading existing rows.

        Only when the latest `RUNS_PER_COMPACTION` runs share a level are they compacted into one
        run of the next level, so the run count and write amplification grow logarithmically.
        """
        self._require_same(tables)
        self._commit(self.write_uncommitted(tables), self.runs(), tables, label)
        while (
            len(recent_runs := self.runs()[-RUNS_PER_COMPACTION:])
            == RUNS_PER_COMPACTION
        ):
            if recent_runs[0].level != recent_runs[-1].level:
                break
            self._fold(RUNS_PER_COMPACTION)

    def compact(self) -> None:
        """Rewrite the current rows as one run, so direct Parquet reads return no stale rows."""
        self._fold(len(self.runs()))

    def write_uncommitted(
        self, tables: Mapping[str, DataFrame], run: Run | None = None
    ) -> Run:
        """Write a run's tables in parallel. The files are invisible to readers until committed."""
        run = run or self.begin()

        def write_table(name: str) -> None:
            writer = tables[name].write.partitionBy(*self.folders.get(name, ()))
            writer.parquet(self.attempt_folder(run, name))

        self._side_by_side(write_table, tables)
        return run

    def _side_by_side(
        self, func: Callable[[str], object], tables: Collection[str]
    ) -> list:
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(func), name)
                for name in tables
            ]
        return [future.result() for future in futures]

    def _require_same(self, tables: Collection[str]) -> None:
        if self.runs() and set(self.tables()) != set(tables):
            raise OutputConflictError(
                f"{self.root} holds the tables of another kind of job"
            )

    def _fold(self, run_count: int) -> None:
        """Compact the last `run_count` runs into one. Non-table files are left in place."""
        run, runs = self.begin(), self.runs()
        tables = {
            name: self._latest_rows(name, runs[-run_count:])
            .drop("run_no")
            .hint("rebalance", *self.folders.get(name, self.key))
            for name in self.tables()
        }
        self.write_uncommitted(tables, run)
        compacted_run = replace(run, level=runs[-run_count].level + 1)
        self._commit(compacted_run, runs[:-run_count], tables, self.last_label())

    def _outlasting(self, keys: DataFrame) -> tuple[list[Run], list[Run]]:
        """Return the runs with a current key outside `keys`, and the subset partially replaced."""
        flagged = flag_matches(
            self.read().select(*self.key, "run_no"), keys, self.key, "replaced"
        )
        run_flags = set(flagged.select("run_no", "replaced").distinct().collect())
        retained_runs = [run for run in self.runs() if (run.number, False) in run_flags]
        return retained_runs, [
            run for run in retained_runs if (run.number, True) in run_flags
        ]

    def _copy_without(
        self, keys: DataFrame, affected_runs: list[Run], run: Run
    ) -> list[Move]:
        """Rewrite files containing `keys` without those rows, and return the moves to swap them in.

        Only the names of these data files are collected to the driver. Files listed in the `files`
        table scale with the number of keys, so their paths are written to a staging table instead.
        """
        metadata_cols = {
            "_file": F.col("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }

        def rewrite_files(table: str) -> list[Move]:
            partition_cols = ["run_no", *self.folders.get(table, ())]

            def to_relative_path(uri: str) -> str:
                return "/".join(
                    [table, *unquote(uri).split("/")[-len(partition_cols) - 1 :]]
                )

            existing_rows = self._all_versions(table, affected_runs)
            stale_rows = semi_join(
                existing_rows.withColumns(metadata_cols), keys, self.key
            )
            old_files = [
                to_relative_path(uri)
                for (uri,) in stale_rows.select("_file").distinct().collect()
            ]
            if not old_files:
                return []
            if table == LISTING_TABLE:
                stale_rows.select("path").write.parquet(self._outdated_paths(run))
            staging_dir = f"_attempts/{run.attempt}/{_REMAINDERS}"
            output_dir = f"{self.root}/{staging_dir}/{table}"
            retained_rows = (
                self._scan(table, old_files)
                .withColumns(metadata_cols)
                .transform(unmatched, keys, self.key)
                .repartition("_file")
                .sortWithinPartitions(*partition_cols, *metadata_cols)
                .select(*existing_rows.columns)
            )
            retained_rows.write.partitionBy(*partition_cols).parquet(output_dir)
            new_files = map(
                to_relative_path,
                self.spark.read.schema(retained_rows.schema)
                .parquet(output_dir)
                .inputFiles(),
            )
            return [
                *[(file, f"{run.set_aside}/{file}") for file in old_files],
                *[(f"{staging_dir}/{file}", file) for file in new_files],
            ]

        return [
            move
            for moves in self._side_by_side(rewrite_files, self.tables())
            for move in moves
        ]

    def _commit(
        self,
        run: Run,
        retained_runs: list[Run],
        tables: Mapping[str, DataFrame],
        label: str | None = None,
        swaps: Sequence[Move] = (),
    ) -> None:
        previous_runs = self.runs()
        attempt_dir = f"_attempts/{run.attempt}"
        outputs = [
            name
            for name in self._path(attempt_dir).child_names()
            if not name.startswith("_")
        ]
        moves = [
            (
                f"{name}/{previous_run.folder_name}",
                f"_replaced/{name}/{previous_run.folder_name}",
            )
            for previous_run in previous_runs
            if previous_run not in retained_runs
            for name in outputs
        ]
        moves += [
            (f"{attempt_dir}/{name}", f"{name}/{run.folder_name}") for name in outputs
        ]
        manifest = {
            "label": label,
            "runs": [asdict(active_run) for active_run in (*retained_runs, run)],
            "schemas": {name: df.schema.jsonValue() for name, df in tables.items()},
            "moves": [*swaps, *moves],
        }
        if not self._path(f"_commits/{run.number}").create_once(
            _MANIFEST, json.dumps(manifest)
        ):
            raise OutputConflictError(
                f"another job has written to {self.root} in the meantime"
            )
        self._carry_out(manifest)

    def _manifest(self) -> dict:
        """Load the latest commit's manifest, completing any moves left pending by a failed job."""
        commit_no = self._last_number()
        if commit_no == 0:
            return {"label": None, "runs": [], "schemas": {}}
        manifest = json.loads(
            self._path(f"_commits/{commit_no}/{_MANIFEST}").read_text()
        )
        last_source, _ = manifest["moves"][-1]
        if self._path(last_source).exists():
            self._carry_out(manifest)
        return manifest

    def _carry_out(self, manifest: dict) -> None:
        run = Run(**manifest["runs"][-1])
        if SharedPath(self.spark, self._outdated_paths(run)).exists():
            stale_files = self.spark.read.parquet(self._outdated_paths(run))
            move_files(stale_files, SharedPath(self.spark, self.root), run.set_aside)
        for source, target in manifest["moves"]:
            self._path(source).move_if_there(self._path(target))

    def _outdated_paths(self, run: Run) -> str:
        return self.attempt_folder(run, f"{_OUTDATED}/paths")

    def _last_number(self) -> int:
        """Find the latest commit number by exponential search.

        Commit numbers are contiguous, so this avoids listing all commits.
        """
        commits_dir = self._path("_commits")
        latest = 0
        step = 1
        while step:
            if (commits_dir / str(latest + step)).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _latest_rows(self, table: str, runs: list[Run]) -> DataFrame:
        rows = self._all_versions(table, runs)
        if len(runs) == 1:
            return rows
        if table == self.index:
            return get_first_rows(rows, self.key, [F.desc("run_no")])
        index_rows = self._all_versions(self.index, runs)
        latest_runs = index_rows.groupBy(*self.key).agg(F.max("run_no").alias("run_no"))
        return lookup(rows, latest_runs, [*self.key, "run_no"], "left_semi").select(
            *rows.columns
        )

    def _all_versions(self, table: str, runs: list[Run]) -> DataFrame:
        return self._scan(table, [f"{table}/{run.folder_name}" for run in runs])

    def _scan(self, table: str, relative_paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._manifest()["schemas"][table])
        columns = [*schema.names, "run_no"]
        return (
            self.spark.read.schema(schema.add("run_no", "integer"))
            .option("basePath", f"{self.root}/{table}")
            .parquet(*[f"{self.root}/{path}" for path in relative_paths])
            .select(*columns)
        )

    def _path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{name}")
