"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens and
n-grams are keyed by 64-bit hashes. Every n-gram in the training texts is counted, with no pruning.

The unigram probability is `(c + 0.1) / (N + 0.1 * (V + 1))`, where N is the number of training
tokens and V is the vocabulary size. Each longer history `h` updates the lower-order probability `p`
to `(c(h, token) + a * p) / (c(h) + a)`. This is Witten-Bell smoothing with the number of successors
estimated by Heaps' law as `a = 4 * c(h) ** 0.75`, so only n-gram counts are required.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.count_filter import CountFilterConfig
from bezelbook.llm.frames import (
    pack_row,
    count_text_bytes,
    text_hash,
    unpack_row,
    sanitize_text,
)
from bezelbook.llm.words import (
    HASH_MULTIPLIER,
    CHUNK_BYTES,
    Words,
    iter_chunks,
    flatten_lists,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    pack_by_bucket,
    find_run_starts,
    mix64,
    limit_arrow_batch_size,
    tally,
)
from bezelbook.operators.joins import lookup
from bezelbook.staging import stage

PSEUDO_COUNT = 0.1

# Keep scoring batches small: a task holds about a dozen numbers per token, plus the filter.
SCORING_BYTES = 1024**2

_END_TOKEN = np.uint64(1)
_NOVELTY, _NOVELTY_POWER = 4.0, 0.75
_PARTIAL_SCHEMA = "bucket int, keys array<bigint>, counts array<int>, is_token boolean"
_BLOCK_SCHEMA = (
    "bucket int, bits binary, words bigint, tokens array<bigint>, counts array<bigint>,"
    " n_tokens bigint, n_distinct bigint"
)
_SCORE_SCHEMA = "n_tokens bigint, score double"

CountReader = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Model parameters that a task needs to compute probabilities from n-gram counts."""

    order: int
    n_tokens: int
    n_distinct: int

    @property
    def token_mass(self) -> float:
        """The denominator of the smoothed unigram probability."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def score(self, texts: pa.Array, read_counts: CountReader) -> pa.StructArray:
        """Return the token count and log10 probability of each text."""
        tokens, offsets = hash_tokens(texts)
        ngrams = _iter_ngram_keys(tokens, offsets, self.order)
        counts = _read_counts_deduplicated(read_counts, next(ngrams))
        n_training_texts = counts[-1]
        probs = (counts + PSEUDO_COUNT) / self.token_mass
        for keys in ngrams:
            history_counts = _lag(counts, offsets, n_training_texts)
            # Capping at the prefix and suffix counts corrects many Bloom filter false positives.
            counts = np.minimum(
                _read_counts_deduplicated(read_counts, keys),
                np.minimum(counts, history_counts),
            )
            n_successors = _NOVELTY * np.maximum(history_counts, 1) ** _NOVELTY_POWER
            probs = (counts + n_successors * probs) / (history_counts + n_successors)
        scores = np.add.reduceat(np.log10(np.minimum(probs, 1)), offsets[:-1])
        return pa.StructArray.from_arrays(
            [np.diff(offsets), scores], ["n_tokens", "score"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `blocks` is materialized, with one filter and vocabulary block per row."""

    blocks: DataFrame
    buckets: int
    filter_bytes: int
    code: CountFilterConfig
    smoothing: Smoothing

    def vocabulary(self) -> DataFrame:
        """Return the hash of each training `token` and its exact `count`."""
        entries = F.inline(F.arrays_zip("tokens", "counts"))
        return self.blocks.select(entries).toDF("token", "count")


def fit_language_model(
    docs: DataFrame, order: int = 2, code: CountFilterConfig = CountFilterConfig()
) -> LanguageModel:
    """Count the n-grams of up to `order` tokens in the `text` column and build the Bloom filter.

    Counts are pre-aggregated per chunk, so a frequent n-gram is shuffled only once per chunk. There
    are as many blocks as chunks, so each block's task receives about one chunk's output. Null texts
    are treated as empty, and duplicate rows are counted each time. Empty input produces a model
    with an empty vocabulary that scores every text 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    buckets = count_text_bytes(docs) // CHUNK_BYTES + 1
    unstaged_blocks = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(partial(_count_ngrams, order, buckets), _PARTIAL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda partial_counts: _build_block(code, partial_counts), _BLOCK_SCHEMA
        )
    )
    with limit_arrow_batch_size(docs.sparkSession):
        blocks = stage(unstaged_blocks)
    totals = [
        F.coalesce(F.sum(name), F.lit(0))
        for name in ("words", "n_tokens", "n_distinct")
    ]
    n_filter_words, n_tokens, n_distinct = blocks.agg(*totals).first()
    return LanguageModel(
        blocks,
        buckets,
        8 * n_filter_words,
        code,
        Smoothing(order, n_tokens, n_distinct),
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 256 * 1024**2
) -> DataFrame:
    """Add each text's `n_tokens` (including the end token) and `score` (its log10 probability).

    A filter of up to `max_broadcast_bytes` is broadcast, so texts are scored without a shuffle.
    For a larger filter, the n-gram lookups are shuffled to its blocks. The results are identical.

    A null or empty text is scored as just the end token. Scores depend only on the text, so IDs and
    duplicate rows have no effect. Empty input returns an empty result.
    """
    if model.filter_bytes <= max_broadcast_bytes:
        scored = _score_with_broadcast(docs, model)
    else:
        scores = _score_with_shuffle(docs, model)
        scored = lookup(pack_row(docs, text_hash=text_hash()), scores, ["text_hash"])
    return unpack_row(scored, "n_tokens", "score")


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it."""
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.insert(words.hashes()[words.codes], words.offsets[1:], _END_TOKEN)
    return tokens, lengths_to_offsets(words.lengths + 1)


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram keys ending at each token, for n = 1..`order`. End tokens left-pad texts."""
    keys = tokens
    yield keys
    for length in range(2, order + 1):
        keys = mix64(_lag(keys, offsets, np.uint64(length)) * HASH_MULTIPLIER + tokens)
        yield keys


def _lag(values: np.ndarray, offsets: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _read_counts_deduplicated(read_counts: CountReader, keys: np.ndarray) -> np.ndarray:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return read_counts(unique_keys)[inverse]


def _count_ngrams(
    order: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for length, ngrams in enumerate(
            _iter_ngram_keys(*hash_tokens(chunk["text"]), order), 1
        ):
            keys, counts = tally(ngrams)
            rows = pack_by_bucket(
                keys, buckets, keys=keys.view(np.int64), counts=counts.astype(np.int32)
            )
            yield rows.append_column("is_token", np.full(len(rows), length == 1))


def _build_block(code: CountFilterConfig, partial_counts: pa.Table) -> pa.Table:
    filter_words = code.build_block(*_merge_partial_counts(partial_counts))
    tokens, counts = _merge_partial_counts(
        partial_counts.filter(partial_counts["is_token"])
    )
    offsets = np.array([0, len(tokens)])
    return pa.table(
        {
            "bucket": partial_counts["bucket"][:1],
            "bits": [filter_words.tobytes()],
            "words": [len(filter_words)],
            "tokens": to_list_array(tokens.view(np.int64), offsets),
            "counts": to_list_array(counts, offsets),
            "n_tokens": [counts.sum()],
            "n_distinct": [len(tokens)],
        }
    )


def _merge_partial_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = flatten_lists(partial_counts["keys"]).view(np.uint64)
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    prefix_sums = lengths_to_offsets(
        flatten_lists(partial_counts["counts"])[sort_indices]
    )
    return keys[sort_indices[starts]], np.diff(
        prefix_sums[starts], append=prefix_sums[-1]
    )


def _score_with_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    # A bucket with no n-grams has no row, so it defaults to a single zeroed 64-bit word.
    block_sizes = np.ones(model.buckets, np.int64)
    for bucket, size in model.blocks.select("bucket", "words").collect():
        block_sizes[bucket] = size
    offsets = lengths_to_offsets(block_sizes)
    filter_words = np.zeros(offsets[-1], np.uint64)
    for bucket, bits in model.blocks.select("bucket", "bits").toLocalIterator():
        filter_words[offsets[bucket] : offsets[bucket + 1]] = np.frombuffer(
            bits, np.uint64
        )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(filter_words)
    filter_config = model.code
    smoothing = model.smoothing

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return smoothing.score(
            texts, partial(filter_config.read_counts, broadcast_filter.value, offsets)
        )

    scored = map_texts(score_batch, _SCORE_SCHEMA, SCORING_BYTES)
    return pack_row(docs, scored=scored).select("row", "scored.*")


def _score_with_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score distinct texts in hash-partitioned pages, batching lookups per page and block."""
    filter_config = model.code
    smoothing = model.smoothing
    buckets = model.buckets

    def build_probes(page: pa.Table) -> pa.Table:
        ngrams = _iter_ngram_keys(
            *hash_tokens(page["text"].combine_chunks()), smoothing.order
        )
        keys, _ = tally(np.concatenate(list(ngrams)))
        rows = pa.table(pack_by_bucket(keys, buckets, keys=keys.view(np.int64)))
        return rows.append_column("page", pa.repeat(page["page"][0], len(rows)))

    def probe_block(probes: pa.Table, block: pa.Table) -> pa.Table:
        filter_words = np.frombuffer(
            b"".join(block["bits"].to_pylist()) or bytes(8), np.uint64
        )
        keys = flatten_lists(probes["keys"]).view(np.uint64)
        counts = filter_config.read_counts(
            filter_words, np.array([0, len(filter_words)]), keys
        )
        offsets = lengths_to_offsets(pc.list_value_length(probes["keys"]).to_numpy())
        page_keys = probes.select(["page", "keys"])
        return page_keys.append_column("counts", to_list_array(counts, offsets))

    def score_page(page: pa.Table, ngram_counts: pa.Table) -> pa.Table:
        keys, counts = flatten_lists(ngram_counts["keys"]).view(
            np.uint64
        ), flatten_lists(ngram_counts["counts"])
        sort_indices = np.argsort(keys)
        keys, counts = keys[sort_indices], counts[sort_indices]
        texts = page["text"].combine_chunks()
        scores = smoothing.score(
            texts, lambda lookup_keys: counts[keys.searchsorted(lookup_keys)]
        )
        return pa.Table.from_struct_array(scores).append_column(
            "text_hash", page["text_hash"]
        )

    page_count = count_text_bytes(docs) // CHUNK_BYTES + 1
    pages = stage(
        docs.select(text_hash().alias("text_hash"), sanitize_text().alias("text"))
        .distinct()
        .withColumn("page", F.pmod("text_hash", F.lit(page_count)))
    )
    # Salt with `shift` to spread a block's probes over tasks if the input exceeds the training set.
    n_salts = ceil(page_count / buckets)
    probes = (
        pages.groupBy("page")
        .applyInArrow(build_probes, "bucket int, keys array<bigint>, page bigint")
        .withColumn("shift", (F.col("page") % n_salts).cast("int"))
    )
    salt = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("shift")
    blocks = model.blocks.select("bucket", "bits", salt)
    ngram_counts = (
        probes.groupBy("bucket", "shift")
        .cogroup(blocks.groupBy("bucket", "shift"))
        .applyInArrow(
            probe_block, "page bigint, keys array<bigint>, counts array<double>"
        )
    )
    return (
        pages.groupBy("page")
        .cogroup(ngram_counts.groupBy("page"))
        .applyInArrow(score_page, f"{_SCORE_SCHEMA}, text_hash bigint")
    )
