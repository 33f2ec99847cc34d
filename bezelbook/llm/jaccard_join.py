"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Texts are ASCII-lowercased and split on ASCII whitespace. Each text is represented by its set of
distinct shingles; a text shorter than the shingle length has one shingle containing all its words.
`shingles` partitions the corpus into independent candidate regions, and `voronoi` finds the similar
pairs in each. Texts and shingles are keyed by 64-bit hashes, so results are exact up to collisions.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.frames import (
    broadcast_if_small,
    pack_row,
    text_hash,
    unpack_row,
    sanitize_text,
)
from bezelbook.llm.links import assign_link_components
from bezelbook.llm.shingles import (
    assign_candidate_regions,
    ratio_meets_threshold,
    compute_shingle_stats,
    shingle_sets,
)
from bezelbook.llm.voronoi import VoronoiJoin
from bezelbook.llm.words import map_texts, limit_arrow_batch_size
from bezelbook.operators.joins import semi_join
from bezelbook.operators.ordering import get_first_rows
from bezelbook.staging import stage, stage_result


def assign_jaccard_components(
    docs: DataFrame, threshold: float = 0.75, words_per_shingle: int = 5, **join_options
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `n_links` to each document.

    Two documents are linked if the Jaccard similarity of their shingles is at least `threshold`.
    `n_links` counts the other rows linked to a row, including exact duplicates. `component_id` is
    the minimum `doc_id` in its connected component. `join_options` are passed to `VoronoiJoin`.

    Null or blank texts have no shingles and are never linked, even to each other. Rows with null or
    duplicate IDs are processed normally; a component whose IDs are all null has a null
    `component_id`. Empty input returns an empty result.
    """
    texts = _link_distinct_texts(
        docs, VoronoiJoin(_to_fraction(threshold), **join_options), words_per_shingle
    )
    has_words = F.col("size") > 0
    joined = (
        pack_row(docs, node=text_hash(), doc_id=F.col("doc_id"))
        .join(broadcast_if_small(texts.drop("group", "copies")), "node", "left")
        .withColumns(
            {
                "n_shingles": F.col("size"),
                "component_id": F.when(has_words, F.col("component_id")).otherwise(
                    F.col("doc_id")
                ),
                "n_links": F.when(has_words, F.col("n_links")).otherwise(0),
            }
        )
    )
    return unpack_row(joined, "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, words_per_shingle: int = 5, **join_options
) -> DataFrame:
    """Keep the document with the lowest ID in each `assign_jaccard_components` component.

    Null IDs sort last, and exactly one row is kept on ties. Texts without words have no links, so
    they are all kept. Only documents with at least one link are shuffled.
    """
    join = VoronoiJoin(_to_fraction(threshold), count_links=False, **join_options)
    texts = _link_distinct_texts(docs, join, words_per_shingle).filter(
        F.col("size") > 0
    )
    duplicate_groups = (
        texts.groupBy("group")
        .agg(F.sum("copies").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    node_groups = stage(
        semi_join(texts, duplicate_groups, ["group"]).select("node", "group")
    )
    rows = pack_row(docs, node=text_hash(), doc_id=F.col("doc_id")).join(
        broadcast_if_small(node_groups), "node", "left"
    )
    is_singleton = F.col("group").isNull()
    deduplicated = get_first_rows(
        rows.filter(~is_singleton), ["group"], [F.asc_nulls_last("doc_id"), "node"]
    )
    return unpack_row(rows.filter(is_singleton).union(deduplicated))


def _link_distinct_texts(
    docs: DataFrame, join: VoronoiJoin, words_per_shingle: int
) -> DataFrame:
    """Return `node`, `copies`, `size` and `assign_link_components` columns per distinct text."""

    def build_components() -> DataFrame:
        nodes = stage(
            docs.groupBy(text_hash().alias("node")).agg(
                F.count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
                F.sum(F.octet_length("text")).alias("bytes"),
            )
        )
        total_bytes = nodes.agg(F.sum("bytes")).first()[0] or 0
        texts = docs.select(text_hash().alias("node"), sanitize_text().alias("text"))
        nodes = stage(
            nodes.join(
                compute_shingle_stats(texts, total_bytes, words_per_shingle), "node"
            )
        )

        size = F.col("size")
        candidates = nodes.filter(
            (size > 0)
            & ratio_meets_threshold(size - F.col("private"), size, join.threshold)
        )
        shingles = map_texts(partial(shingle_sets, words_per_shingle), "array<bigint>")
        candidate_sets = stage(
            texts.join(
                broadcast_if_small(candidates.select("node", "copies", "size")), "node"
            )
            .distinct()
            .select("node", "copies", "size", shingles.alias("shingles"))
        )
        reports = stage(
            join.run(
                assign_candidate_regions(candidate_sets, join.threshold), candidate_sets
            )
        )
        return assign_link_components(nodes.drop("bytes", "private"), reports).drop(
            "first_id"
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return stage_result(docs.sparkSession, build_components)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)
