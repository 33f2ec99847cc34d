"""Word shingling and candidate blocking for Jaccard similarity joins.

Unrelated texts share almost no shingles, so nearly all Jaccard distances in a corpus are 1 and
pivot-based partitioning cannot separate them. Texts are therefore first split into candidate
regions using two filters that produce no false negatives:

1. Count filter: a text can only have a match if enough of its shingles occur in other texts.
2. Prefix filter: two similar texts must share a shingle that is among the rarest of both.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.llm.words import (
    HASH_MULTIPLIER,
    CHUNK_BYTES,
    Words,
    iter_chunks,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    pack_by_bucket,
    find_run_starts,
    mix64,
    tally,
)
from bezelbook.operators.graph import connected_components
from bezelbook.operators.joins import lookup
from bezelbook.staging import stage

_TEXT_BYTES_PER_BUCKET = 4 * CHUNK_BYTES
_MULTIPLE_OWNERS = 0

# Each shingle stats entry has parallel arrays of nodes and numbers, tagged with one of these kinds.
_FINGERPRINT, _SIZE, _PRIVATE = range(3)
_ENTRY_SCHEMA = "bucket int, nodes array<bigint>, numbers array<int>, kind tinyint"


def shingle_sets(words_per_shingle: int, texts: pa.Array) -> pa.ListArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. Pad short texts to one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    padding = np.where(
        words.lengths > 0, np.maximum(words_per_shingle - words.lengths, 0), 0
    )
    pad_positions = np.repeat(words.offsets[1:], padding)
    word_hashes = np.insert(words.hashes()[words.codes], pad_positions, 0)
    shingle_hashes = word_hashes
    for offset in range(1, words_per_shingle):
        shingle_hashes = shingle_hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
    shingle_hashes = mix64(shingle_hashes).view(np.int64)

    text_offsets = lengths_to_offsets(words.lengths + padding)
    sets = []
    for start, end in pairwise(text_offsets.tolist()):
        sorted_hashes = np.sort(
            shingle_hashes[start : max(end - words_per_shingle + 1, start)]
        )
        sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return to_list_array(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))


def ratio_meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Return whether `numerator / denominator >= threshold`, using integer arithmetic."""
    return (
        numerator.cast("bigint") * threshold.denominator
        >= denominator.cast("bigint") * threshold.numerator
    )


def compute_shingle_stats(
    texts: DataFrame, total_bytes: int, words_per_shingle: int
) -> DataFrame:
    """Return each `node` with its shingle set `size` and a lower bound on its `private` shingles.

    A private shingle occurs in only one distinct text. Since a lower bound is sufficient, only
    half of the hash space is sampled and shingles are compared by short fingerprints. Unsampled
    shingles and fingerprint collisions are conservatively counted as shared.
    """
    buckets = total_bytes // _TEXT_BYTES_PER_BUCKET + 1
    # Sort so that a retried task produces the same chunks and therefore the same claims.
    return (
        texts.sortWithinPartitions("node")
        .mapInArrow(
            partial(_emit_shingle_claims, words_per_shingle, buckets), _ENTRY_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda entries: _resolve_claim_conflicts(entries, buckets), _ENTRY_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_claims, "node bigint, size bigint, private bigint")
    )


def _emit_shingle_claims(
    words_per_shingle: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit set sizes and ownership claims for sampled shingles unique to one text in a chunk.

    Each shingle is emitted once per chunk regardless of its frequency, which avoids hot keys.
    """
    for chunk in iter_chunks(batches):
        nodes, first_indices = np.unique(chunk["node"].to_numpy(), return_index=True)
        sets = shingle_sets(words_per_shingle, chunk["text"].take(first_indices))
        shingles = flatten_lists(sets)
        sample_indices = np.flatnonzero(shingles & 1)
        shingles = shingles[sample_indices]
        row_indices = sets.value_parent_indices().to_numpy()[sample_indices]

        order = np.argsort(shingles)
        run_starts = find_run_starts(shingles[order])
        doc_freqs = np.zeros(len(shingles), np.int64)
        doc_freqs[order[run_starts]] = np.diff(run_starts, append=len(shingles))
        owners = np.where(doc_freqs == 1, nodes[row_indices], _MULTIPLE_OWNERS)[
            doc_freqs > 0
        ]
        private_counts = np.bincount(row_indices[doc_freqs == 1], minlength=len(nodes))
        shingles = shingles[doc_freqs > 0]

        yield _build_entries(_FINGERPRINT, owners, shingles >> 1, shingles, buckets)
        yield _build_entries(_SIZE, nodes, np.diff(sets.offsets), nodes, buckets)
        yield _build_entries(_PRIVATE, nodes, private_counts, nodes, buckets)


def _resolve_claim_conflicts(entries: pa.Table, buckets: int) -> pa.Table:
    """Replace a bucket's fingerprints with private count decrements for conflicting claims."""
    owners, fingerprints = _filter_entries_by_kind(entries, _FINGERPRINT)
    order = np.argsort(fingerprints)
    owners = owners[order]
    run_starts = find_run_starts(fingerprints[order])
    has_conflict = np.minimum.reduceat(owners, run_starts) != np.maximum.reduceat(
        owners, run_starts
    )
    conflict_mask = np.repeat(has_conflict, np.diff(run_starts, append=len(owners))) & (
        owners != _MULTIPLE_OWNERS
    )
    nodes, conflict_counts = tally(owners[conflict_mask])
    decrements = pa.table(
        _build_entries(_PRIVATE, nodes, -conflict_counts, nodes, buckets)
    ).cast(entries.schema)
    return pa.concat_tables(
        [entries.filter(entries["kind"].to_numpy() != _FINGERPRINT), decrements]
    )


def _aggregate_claims(entries: pa.Table) -> pa.Table:
    """Return each node's size and private count, correcting for texts repeated across chunks."""
    size_nodes, sizes = _filter_entries_by_kind(entries, _SIZE)
    nodes, first_indices, chunk_counts = np.unique(
        size_nodes, return_index=True, return_counts=True
    )
    claim_nodes, claim_counts = _filter_entries_by_kind(entries, _PRIVATE)
    private_totals = np.bincount(
        nodes.searchsorted(claim_nodes), claim_counts, len(nodes)
    ).astype(np.int64)
    return pa.table(
        {
            "node": nodes,
            "size": sizes[first_indices].astype(np.int64),
            "private": private_totals // chunk_counts,
        }
    )


def _build_entries(
    kind: int, nodes: np.ndarray, values: np.ndarray, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    batch = pack_by_bucket(
        keys.view(np.uint64), buckets, nodes=nodes, numbers=values.astype("i4")
    )
    return batch.append_column("kind", np.full(len(batch), kind, np.int8))


def _filter_entries_by_kind(
    entries: pa.Table, kind: int
) -> tuple[np.ndarray, np.ndarray]:
    filtered = entries.filter(entries["kind"].to_numpy() == kind)
    return flatten_lists(filtered["nodes"]), flatten_lists(filtered["numbers"])


def assign_candidate_regions(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a `region` to each `node` that may have a match. Similar sets share a region.

    `sets_df` has columns `node`, `size` and `shingles`. Shingles are ordered by document frequency,
    then by the smallest node containing them; shingles that tie on both form a class. The overlap
    of two sets lies in or after their first common class, so edges are only needed for a set's
    prefix: the classes at which enough shingles remain to meet the threshold.
    """
    postings = sets_df.select("node", "size", F.explode("shingles").alias("shingle"))
    classes = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("first_holder"))
        .filter(F.col("holders") > 1)
    )
    class_cols = ["holders", "first_holder"]
    frequency_window = Window.partitionBy("node").orderBy(*map(F.desc, class_cols))
    prefixes = stage(
        lookup(postings, classes, ["shingle"], "inner")
        .groupBy("node", "size", *class_cols)
        .count()
        .withColumn("remaining", F.sum("count").over(frequency_window))
        .filter(ratio_meets_threshold(F.col("remaining"), F.col("size"), threshold))
    )
    components = connected_components(
        _build_star_edges(prefixes, class_cols, threshold)
    )
    return components.select("node", F.col("component").alias("region"))


def _build_star_edges(
    members: DataFrame, class_cols: list[str], threshold: Fraction
) -> DataFrame:
    """Build edges between one hub per class and the members that pass the set size filter.

    `room` is the maximum size of a matching set, assuming all `remaining` shingles overlap.
    The smaller set of a similar pair therefore satisfies `room >= size`. Pages that only share
    template boilerplate fail this check and are not connected to each other.
    """
    remaining = F.col("remaining")
    size = F.col("size")
    max_union_size = F.call_function(
        "div", remaining * threshold.denominator, F.lit(threshold.numerator)
    )
    members = members.withColumn("room", max_union_size - size + remaining)
    hubs = (
        members.filter(F.col("room") >= size)
        .groupBy(*class_cols)
        .agg(
            F.min("node").alias("hub"),
            F.min(size).alias("least"),
            F.max("room").alias("most"),
        )
    )
    size_filter = (size <= F.col("most")) & (F.col("room") >= F.col("least"))
    edges = (
        lookup(members, hubs, class_cols, "inner")
        .filter(size_filter)
        .filter("node != hub")
    )
    return edges.select("node", "hub").distinct().toDF("a", "b")
