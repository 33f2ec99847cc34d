"""Stored outputs and staged tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bezelbook.errors import MissingSettingsError, OutputConflictError
from bezelbook.files import SharedPath
from bezelbook.sinks.store import RUNS_PER_COMPACTION, Store
from bezelbook.staging import checkpoint_root, stage, staging_scope
from tests.support.compare import assert_rows
from tests.support.frames import make_df


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(
        spark, str(tmp_path / "an output"), "books", ["book_id"], {"rows": ["text"]}
    )


def tables(spark, texts_by_book: dict[int, list[str]]) -> dict:
    rows = [
        (book_id, text) for book_id, texts in texts_by_book.items() for text in texts
    ]
    return {
        "books": make_df(spark, "book_id bigint", zip(texts_by_book)),
        "rows": make_df(spark, "book_id bigint, text string", rows),
    }


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, store):
    store.write(tables(spark, {1: ["a", "b"], 2: ["07"], 3: ["d"]}))
    store.write(tables(spark, {1: ["e"], 3: [], 4: ["f"]}))
    store.append(tables(spark, {}), label="third")
    assert_rows(store.read("rows"), [(1, "e", 2), (2, "07", 1), (4, "f", 2)])

    store.compact()
    assert (len(store.runs()), store.last_label()) == (1, "third")
    assert_rows(store.read("rows").drop("run_no"), [(1, "e"), (2, "07"), (4, "f")])


def test_write_is_atomic_across_tables(spark, store):
    assert store.read_if_any() is None
    store.write(tables(spark, {1: ["a"]}))
    failing_run = tables(spark, {1: ["b"]})
    failing_run["books"] = spark.range(1).select(
        F.raise_error("lost").cast("bigint").alias("book_id")
    )
    with pytest.raises(PySparkException):
        store.write(failing_run)
    assert_rows(store.read("rows"), [(1, "a", 1)])

    store.write(tables(spark, {1: ["c"]}))
    assert_rows(store.read("rows"), [(1, "c", 2)])


def test_direct_parquet_read_excludes_uncommitted_and_replaced_runs(spark, store):
    store.write(tables(spark, {1: ["a", "b"]}))
    store.write(tables(spark, {2: ["c"]}))
    store.write_uncommitted(tables(spark, {1: ["unfinished"]}))
    store.write(tables(spark, {1: ["d"]}))
    parquet_df = spark.read.parquet(f"{store.root}/rows").select("book_id", "text")
    assert_rows(parquet_df, [(1, "d"), (2, "c")])
    assert spark.read.parquet(f"{store.root}/_replaced/rows/run_no=1").count() == 2


def test_partial_run_replacement_removes_only_stale_rows(spark, store):
    def list_partition_files(text: str) -> set[Path]:
        return set(Path(store.root).glob(f"rows/run_no=1/text={text}/*.parquet"))

    special_text = "50% a/b+[ü]"
    store.write(
        tables(
            spark,
            {1: ["a", "b", special_text, None], 2: ["a", "c", special_text, None]},
        )
    )
    original_files = list_partition_files("c")
    store.write(tables(spark, {1: ["d"]}))
    expected = [(1, "d", 2), *[(2, text, 1) for text in ("a", "c", special_text, None)]]
    parquet_df = spark.read.parquet(f"{store.root}/rows").select(
        "book_id", "text", "run_no"
    )
    assert_rows(parquet_df, expected)
    assert_rows(store.read("rows"), expected)
    assert_rows(spark.read.parquet(f"{store.root}/books"), [(1, 2), (2, 1)])
    assert (
        list_partition_files("c") == original_files != set()
        and list_partition_files("b") == set()
    )

    store.write(tables(spark, {2: []}))
    assert_rows(
        spark.read.parquet(f"{store.root}/rows").select("book_id", "text"), [(1, "d")]
    )


def test_file_rewrite_preserves_row_order(spark, tmp_path, like_a_cluster):
    store = Store(spark, str(tmp_path), "books", ["book_id"])
    texts = list("qwertyuiop")
    first_run = tables(spark, {3: texts, 1: ["a"], 2: texts})
    store.write({name: df.coalesce(1) for name, df in first_run.items()})
    store.write(tables(spark, {1: []}))
    rewritten_rows = spark.read.parquet(f"{store.root}/rows/run_no=1").collect()
    assert rewritten_rows == [(book_id, text) for book_id in (3, 2) for text in texts]


def test_recovers_from_interrupted_file_swap(spark, store, monkeypatch):
    def move_or_fail(path: SharedPath, target: SharedPath) -> None:
        if "_remainders/rows" in str(path):
            raise OSError("lost")
        original_move(path, target)

    original_move = SharedPath.move_if_there
    first_run = tables(spark, {1: ["a"], 2: ["a"]})
    store.write({name: df.coalesce(1) for name, df in first_run.items()})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(SharedPath, "move_if_there", move_or_fail)
        store.write(tables(spark, {1: ["b"]}))
    assert_rows(store.read("rows"), [(1, "b", 2), (2, "a", 1)])
    assert spark.read.parquet(f"{store.root}/rows").count() == 2


def test_concurrent_commit_of_same_run_number_raises_conflict(spark, store):
    first, second = store.begin(), store.begin()
    store.write(tables(spark, {1: ["a"]}), first)
    with pytest.raises(OutputConflictError):
        store.write(tables(spark, {1: ["b"]}), second)
    assert_rows(store.read("rows"), [(1, "a", 1)])


def test_create_once_succeeds_for_only_one_concurrent_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SharedPath, "exists", lambda path: False)
    commit_dir = SharedPath(spark, str(tmp_path / "1"))
    assert [commit_dir.create_once("by", job) for job in ("first", "second")] == [
        True,
        False,
    ]
    assert (tmp_path / "1" / "by").read_text() == "first"


def test_crash_after_commit_causes_no_data_loss(spark, store, monkeypatch):
    store.write(tables(spark, {1: ["a"]}))
    with monkeypatch.context() as patch:
        patch.setattr(Store, "_carry_out", lambda store, moves: None)
        store.write(tables(spark, {1: ["b"]}))
    assert_rows(store.read("rows"), [(1, "b", 2)])


def test_append_compacts_small_runs(spark, store):
    for batch_id in range(RUNS_PER_COMPACTION + 2):
        store.append(
            tables(spark, {batch_id % 3: [f"t{batch_id}"] * (batch_id % 3)}),
            f"batch {batch_id}",
        )
    assert [run.level for run in store.runs()] == [1, 0, 0]
    assert_rows(store.read("rows").drop("run_no"), [(1, "t16"), (2, "t17"), (2, "t17")])


def test_write_with_different_table_set_raises_conflict(spark, store):
    store.write(tables(spark, {1: ["a"]}))
    with pytest.raises(OutputConflictError):
        store.write({"books": tables(spark, {1: []})["books"]})


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingsError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_staging_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_staging_dir(stage(spark.range(3)))
    with staging_scope(spark):
        scoped_dir = get_staging_dir(stage(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()
