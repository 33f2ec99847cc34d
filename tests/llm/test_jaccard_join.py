import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bezelbook.llm import queries, voronoi
from bezelbook.llm.jaccard_join import drop_near_duplicates, assign_jaccard_components
from bezelbook.llm.shingles import assign_candidate_regions, shingle_sets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_edge_case_rows_preserved,
    connected_components,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
    random_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(
    ids: list, texts: list, threshold=Fraction(3, 4), shingle_size: int = 5
) -> list[tuple]:
    shingles, inverted_index = [], defaultdict(list)
    for idx, text in enumerate(texts):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingles[-1]:
            inverted_index[shingle].append(idx)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(idx for edge in edges for idx in edge)
    component_ids = connected_components(ids, edges)
    return [
        (ids[idx], len(shingles[idx]), component_ids[idx], degrees[idx])
        for idx in range(len(ids))
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"w{rng.random()}"
    return edited


def make_near_duplicate_texts() -> list[str]:
    """Generate clusters of varying similarity, a long chain, shared passages and edge cases."""
    rng = random.Random(9)
    chain_words = random_words(rng, 900)
    passages = [random_words(rng, 25) for _ in range(6)]
    texts = [chain_words[start : start + 100] for start in range(0, 800, 7)]
    texts += [
        sum(rng.sample(passages, 3), []) + random_words(rng, 2) for _ in range(80)
    ]
    for cluster_size in (2, 3, 30, 120):
        original = random_words(rng, 150)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 5))
            for _ in range(cluster_size)
        ]
    texts += [random_words(rng, 60) + passages[0] for _ in range(40)]
    template = random_words(rng, 64)
    texts += [
        template + random_words(rng, suffix_length) for suffix_length in range(6, 24)
    ]
    # Boundary cases: Jaccard similarity of exactly 3 / 4, and 74 / 99 just below it.
    short = random_words(rng, 8)
    long = random_words(rng, 103)
    texts += [short, short[:7], long, long[:78]]
    return [*map(" ".join, texts), "Ba  de", "ba\nDE", "ba de fi", "Éa", "éa", "", ""]


@pytest.mark.parametrize(
    "threshold, size, tuning",
    [(0.75, 5, {"pivots": 3, "task_load": 25_000}), (0.4, 3, {})],
)
def test_links_match_brute_force(spark, threshold, size, tuning):
    texts = make_near_duplicate_texts()
    result_df = assign_jaccard_components(
        make_documents(spark, texts), threshold, size, **tuning
    )
    expected = brute_force(
        list(range(len(texts))), texts, Fraction(str(threshold)), size
    )
    assert sorted(result_df.select(*RESULT_COLUMNS).collect()) == expected


def test_keeps_one_document_per_component(spark):
    rows = make_edge_case_rows() + [
        (100 + idx, text, "web") for idx, text in enumerate(make_near_duplicate_texts())
    ]
    rows += [(None, rows[-10][1], "web"), (None, "no ids", None), (None, "no ids", "x")]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs, task_load=50_000)
    assert deduplicated_df.columns == docs.columns

    sort_keys = [
        (doc_id is None, doc_id or 0, idx) for idx, (doc_id, _, _) in enumerate(rows)
    ]
    expected_indices = {
        result[2][2] for result in brute_force(sort_keys, [text for _, text, _ in rows])
    }
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text").collect())
    ) == Counter(rows[idx][:2] for idx in expected_indices)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_on_compare(tile, threshold):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(voronoi, "_compare_tile", fail_on_compare)
    rng = random.Random(10)
    original = random_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, original, 1)) for _ in range(3000)]
    result_df = assign_jaccard_components(
        make_documents(spark, texts), task_load=200_000
    )
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 2999, 3000)
    ]


def test_pages_sharing_only_a_template_are_not_candidates(spark):
    rng = random.Random(15)
    template = random_words(rng, 104)
    pages = [template + random_words(rng, 25) for _ in range(300)]
    pages += [pages[0][:-1]]
    shingles = shingle_sets(5, pa.array(map(" ".join, pages))).to_pylist()
    rows = [
        (node, len(page_shingles), page_shingles)
        for node, page_shingles in enumerate(shingles)
    ]
    shingles_df = table(spark, rows, "node bigint, size bigint, shingles array<bigint>")
    assert sorted(assign_candidate_regions(shingles_df, Fraction(3, 4)).collect()) == [
        (0, 0),
        (300, 0),
    ]


def test_handles_edge_case_documents(spark):
    rows = assign_jaccard_components(make_edge_case_documents(spark)).collect()
    assert_edge_case_rows_preserved(rows)
    ids, texts, _ = zip(*make_edge_case_rows())
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in rows
    ) == Counter(brute_force(ids, texts))


def test_empty_table_has_no_components(spark):
    assert assign_jaccard_components(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_root):
    docs = pq.read_table(sample_root / "sf0.01/documents.parquet").to_pydict()
    result_df = queries.jaccard_groups(spark, str(sample_root / "sf0.01"))
    assert sorted(result_df.collect()) == sorted(
        brute_force(docs["doc_id"], docs["text"])
    )
