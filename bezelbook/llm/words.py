"""Tokenization, batching and array helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from bezelbook.llm.frames import sanitize_text
from bezelbook.session import default_settings

CHUNK_BYTES = 4 * 1024**2

# Odd multiplier used to combine word hashes into a sequence hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to `CHUNK_BYTES` instead of 64 MB."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` bytes each. An oversized text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their `text` column to bound a task's working memory."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], chunk_bytes):
            yield batch[rows]
    _release_arrow_memory()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in chunks of about `chunk_bytes` bytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in iter_text_slices(texts, chunk_bytes)]
        )
        _release_arrow_memory()
        return results

    return F.arrow_udf(apply_in_chunks, result_type)(sanitize_text())


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which Spark's idle Python workers would otherwise hold."""
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    Text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`. Per-word computations run once per
    distinct word rather than once per occurrence.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each entry in `codes`."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each unsigned 64-bit hash to one of `num_buckets` equal-width ranges."""
    shift = np.uint64(32)
    return (((keys >> shift) * np.uint64(num_buckets)) >> shift).astype(np.int32)


def pack_by_bucket(
    keys: np.ndarray, num_buckets: int, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty `bucket`, with each column's values collected into a list.

    Shuffling these lists takes a fraction of the time and space of shuffling one row per key.
    """
    bucket_ids = assign_buckets(keys, num_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    offsets = np.append(starts, len(keys))
    lists = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[starts]], **lists})
