"""Store a corpus as token ids in ORC files, sorted by document id.

Ids and lengths are integer columns, which ORC run-length encodes. Each stripe can be read by a
separate task. Each row group is indexed with min/max statistics and a Bloom filter on the document
id, so point lookups skip most of the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bezelbook.llm.encoding import make_encoder
from bezelbook.llm.frames import broadcast_if_small, count_text_bytes, sanitize_text
from bezelbook.llm.words import (
    CHUNK_BYTES,
    iter_chunks,
    flatten_lists,
    to_list_array,
    limit_arrow_batch_size,
)

_TOKEN_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
)
_PART_SCHEMA = (
    "part int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint,"
    " part_start bigint"
)


@dataclass(frozen=True)
class OrcLayoutConfig:
    """File size, stripe size and index settings for the ORC writer."""

    text_bytes_per_file: int = 256 * 1024**2
    stripe_bytes: int = 16 * 1024**2
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.rows_per_index_entry, 5000)),
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayoutConfig = OrcLayoutConfig(),
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to the new directory `path`.

    `tokens/` contains the data files. `parts/` is a manifest of each file's document id range and
    starting token offset. It is written last, so its presence marks the store as complete.
    `tokenizer_file` is a `tokenizers` JSON file and only needs to exist on the driver.

    Null and empty texts encode to just `end_id`. Null document ids sort first. Rows with duplicate
    ids are all kept, ordered by text hash. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    total_bytes = count_text_bytes(texts)
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(total_bytes / CHUNK_BYTES)
    )
    num_files = max(ceil(total_bytes / layout.text_bytes_per_file), parallelism, 1)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    tokenize = partial(
        _tokenize_partition, Path(tokenizer_file).read_text("utf-8"), end_id
    )
    tokens_df = (
        texts.repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text())
        .mapInArrow(tokenize, _TOKEN_SCHEMA)
    )
    with limit_arrow_batch_size(spark):
        tokens_df.write.options(**layout.options()).orc(f"{path}/tokens")
    part_start = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    (
        _read_token_rows(spark, path)
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
        .withColumn("part_start", part_start)
        .write.orc(f"{path}/parts")
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids`, optionally filtered to `doc_ids`.

    `start` is the document's global token offset. Filters on `doc_id` are pushed down to the ORC
    statistics and Bloom filters, and column pruning avoids decoding `ids` when it is unused.
    """
    tokens_df = _read_token_rows(spark, path)
    if doc_ids is not None:
        tokens_df = tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    parts_df = (
        spark.read.schema(_PART_SCHEMA)
        .orc(f"{path}/parts")
        .select("part", "part_start")
    )
    return tokens_df.join(broadcast_if_small(parts_df), "part").select(
        "doc_id",
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _tokenize_partition(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = make_encoder(definition)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for chunk in iter_chunks(batches):
        encoded = encode(chunk["text"])
        doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(flatten_lists(encoded), doc_offsets[1:], end_id)
        doc_offsets += np.arange(len(doc_offsets))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(chunk), partition_id, np.int32),
                "offset": token_offset + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_list_array(token_ids, doc_offsets),
            }
        )
        token_offset += len(token_ids)
