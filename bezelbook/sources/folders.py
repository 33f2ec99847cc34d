"""List, load and move files in Spark tasks.

Spark's built-in file source skips empty files and names that start with `_` or `.`. That is fine
for tables, but every uploaded workbook has to be accounted for.
"""

import posixpath
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bezelbook.files import SharedPath
from bezelbook.staging import stage

_PATHS_PER_TASK = 500


def list_files(spark: SparkSession, folder: SharedPath) -> DataFrame:
    """Return the relative `path` of every file under the folder, listing each level in parallel.

    If `folder` is itself a file, its path is the empty string.
    """
    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while not folders_df.isEmpty():
        entries_df = _repartition_paths(folders_df).mapInArrow(
            partial(_list_folders, folder.uri), "path string, is_folder boolean"
        )
        level_dfs.append(stage(entries_df))
        folders_df = level_dfs[-1].filter("is_folder").select("path")
    return reduce(DataFrame.union, level_dfs).filter(~F.col("is_folder")).select("path")


def with_content(files_df: DataFrame, folder: SharedPath) -> DataFrame:
    """Add the file `content` for each `path` under the folder. A task loads one file at a time."""
    schema = f"{files_df.schema.toDDL()}, content binary"
    return _repartition_paths(files_df).mapInArrow(
        partial(_load_files, folder.uri), schema
    )


def move_files(files_df: DataFrame, folder: SharedPath, subfolder: str) -> None:
    """Move each `path` under the folder to the same relative path under `subfolder`.

    Missing source files are skipped, so a failed task or job is safe to retry.
    """
    move_fn = partial(_move_files, folder.uri, subfolder)
    moved_df = _repartition_paths(files_df.select("path")).mapInArrow(
        move_fn, "path string"
    )
    moved_df.write.format("noop").mode("append").save()


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition by row count, since a path's size does not reflect the I/O it triggers."""
    cores = paths_df.sparkSession.sparkContext.defaultParallelism
    count = paths_df.count()
    return paths_df.repartition(
        max(count // _PATHS_PER_TASK, min(count, cores), 1), "path"
    )


def _load_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for index, rel_path in enumerate(batch["path"].to_pylist()):
            with filesystem.open_input_file(_join_path(root, rel_path)) as file:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([file.read()])
                )


def _move_files(
    uri: str, subfolder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for rel_path in batch["path"].to_pylist():
            target = f"{root}/{subfolder}/{rel_path}"
            filesystem.create_dir(posixpath.dirname(target))
            with suppress(FileNotFoundError):
                filesystem.move(f"{root}/{rel_path}", target)
        yield batch


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for rel_path in batch["path"].to_pylist():
            if not rel_path and filesystem.get_file_info(root).is_file:
                yield pa.record_batch({"path": [""], "is_folder": [False]})
            elif entries := filesystem.get_file_info(
                fs.FileSelector(_join_path(root, rel_path))
            ):
                yield pa.record_batch(
                    {
                        "path": [
                            posixpath.join(rel_path, entry.base_name)
                            for entry in entries
                        ],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entries
                        ],
                    }
                )


def _join_path(root: str, rel_path: str) -> str:
    return f"{root}/{rel_path}" if rel_path else root
