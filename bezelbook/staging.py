"""Stage intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is materialized once as Parquet. Unlike a cache, the
staged copy survives executor loss, and each reader scans only the columns it needs.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bezelbook.errors import MissingSettingsError
from bezelbook.files import ManagedDirectory

_scope: ContextVar[ManagedDirectory | None] = ContextVar("staging_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise MissingSettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bezelbook-"))
    return sc.getCheckpointDir()


def create_output_folder(spark: SparkSession, label: str) -> str:
    """Return a new shared folder for a job that has no configured output path."""
    return str(ManagedDirectory(spark, checkpoint_root(spark), f"bezelbook-{label}"))


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize `df` and read it back, using the `spark` session if given.

    The staged copy is kept until the enclosing `staging_scope`, or else the application, exits.
    """
    spark = spark or df.sparkSession
    return _store(df, spark, _get_current_folder(spark))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    folder = _get_current_folder(spark)
    with staging_scope(spark):
        return _store(compute(), spark, folder)


def ensure_parallelism(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a table with too few splits, ahead of work that far outweighs the shuffle."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    # Spark reads a small table as one split per core, even if most splits contain no row group.
    return (
        stored
        if stored.rdd.getNumPartitions() > 2 * cores
        else stored.repartition(cores, *keys)
    )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged within the block on exit."""
    folder = ManagedDirectory(spark, checkpoint_root(spark), "bezelbook-staging")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.delete()


def _store(df: DataFrame, spark: SparkSession, folder: ManagedDirectory) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> ManagedDirectory:
    return _scope.get() or _get_application_folder(spark, checkpoint_root(spark))


@cache
def _get_application_folder(spark: SparkSession, root: str) -> ManagedDirectory:
    folder = ManagedDirectory(spark, root, "bezelbook-staging")
    folder.delete_on_exit()
    return folder
