from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from bezelbook.llm import embedding_dedup, queries
from bezelbook.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_rows,
)
from bezelbook.llm.embedding_dedup import SearchConfig, assign_embedding_components
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    connected_components,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.array([[1.0]])
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    columns = np.random.default_rng(11).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(columns), matrix @ columns / 4)


@pytest.mark.parametrize("vectors", [10**3, 10**9])
def test_planned_lsh_tables_reach_target_recall_at_threshold(vectors):
    rng = np.random.default_rng(12)
    base_vectors = normalize_rows(rng.normal(size=(1000, 48)))
    lsh = CrossPolytopeHash.planned(64, vectors, 0.95, recall=0.99, probes=4, seed=0)
    left = lsh.buckets(base_vectors)
    right = lsh.buckets(rotate_vectors(rng, base_vectors, 0.95))
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)]) > 0.97
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right[1:])]) < 0.01
    assert lsh.tables < CrossPolytopeHash.planned(64, vectors, 0.95, 0.99, 1, 0).tables


def test_links_match_brute_force(spark, like_a_cluster):
    rng = np.random.default_rng(13)
    base_vectors = normalize_rows(rng.normal(size=(600, 48)))
    dense_cluster = rotate_vectors(
        rng, np.tile(base_vectors[0], (200, 1)), rng.uniform(0.96, 1, 200)
    )
    neighbors = (
        rotate_vectors(rng, base_vectors[1:101], rng.uniform(0.94, 0.97, 100)) * 7
    )
    vectors = np.vstack(
        [base_vectors, dense_cluster, neighbors, dense_cluster[:5], base_vectors[:5]]
    ).astype(np.float32)

    adjacency = np.triu(normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95, 1)
    ids = list(range(len(vectors)))
    degrees = (adjacency | adjacency.T).sum(axis=1)
    component_ids = connected_components(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in ids
    ]

    search_config = SearchConfig(recall=0.99999, tile_rows=40)
    result_df = assign_embedding_components(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), search=search_config
    )
    assert sorted(result_df.select(*RESULT_COLUMNS).collect()) == expected


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_on_compare(tiles, threshold):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(embedding_dedup, "_compare_tiles", fail_on_compare)
    rng = np.random.default_rng(14)
    near_duplicates = rotate_vectors(
        rng, np.tile(normalize_rows(rng.normal(size=(1, 64))), (3000, 1)), 0.999
    )
    result_df = assign_embedding_components(
        table(spark, enumerate(near_duplicates.tolist()), VECTOR_SCHEMA)
    )
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 2999, 3000)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = list(enumerate(invalid_vectors + invalid_vectors, 20))
    rows += [
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (None, [1e-30, 2e-30]),
        (3, [1e38, 2e38]),
    ]
    rows += [(6, [1.0, 2.0, 0.0]), (7, [-1.0, -2.0]), (None, [1.0] * 3000)]
    actual = assign_embedding_components(
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    ).collect()

    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(20, 32), 6, 7, None]]
    expected += [(vec_id, 3, 3, vec_id == 3) for vec_id in (5, 5, None, 3)]
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == Counter(expected)
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_empty_table_has_no_components(spark):
    assert assign_embedding_components(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_query_keeps_unrelated_vectors(spark, sample_root):
    result_df = queries.embedding_groups(spark, str(sample_root / "sf0.001"))
    assert result_df.groupBy("n_links", "kept").count().collect() == [(0, True, 500)]
