"""Read a folder of Parquet tables, each stored as a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bezelbook.files import SharedPath
from bezelbook.operators.masters import MasterDatabase
from bezelbook.schemas import DATABASE_COLUMNS, STREAM_SCHEMAS

_BYTES_PER_CORE_AND_BATCH = 256 * 1024**2


class Tables:
    """Access tables by name, as batch DataFrames (`tables["order_rows"]`) or as file streams."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(
                f"{self._folder}/{name}.parquet"
            )
        return self._opened[name]

    def master_database(self) -> MasterDatabase:
        return MasterDatabase(**{name: self[name] for name in DATABASE_COLUMNS})

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream with its declared schema."""
        path = f"{self._folder}/{name}.parquet"
        if SharedPath(self._spark, path).is_file():
            # The streaming file source accepts a directory or a glob, but not a single file path.
            path = f"{self._folder}/{name}[.]parquet"
        return read_parquet_stream(
            self._spark, path, STREAM_SCHEMAS[name], files_per_batch
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under a path.

    Unless `files_per_batch` is set, each micro-batch is capped at what the cluster can scan in a
    few tasks per core, so a backlog is processed in resumable increments.
    """
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        cores = spark.sparkContext.defaultParallelism
        rate_limit = {"maxBytesPerTrigger": cores * _BYTES_PER_CORE_AND_BATCH}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)
