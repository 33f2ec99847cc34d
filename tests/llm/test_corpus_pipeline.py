from collections import Counter
from math import ceil

import pytest

import corpus_pipeline
from bezelbook import staging
from bezelbook.llm import queries
from bezelbook.staging import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    table,
)
from tests.llm.test_jaccard_join import brute_force


def run_pipeline_stages(spark, docs, data_dir) -> list[list]:
    """Run the pipeline and collect the input rows followed by each stage's output."""
    results, columns = [docs.collect()], docs.columns
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(stage_fn(spark, docs, str(data_dir)))
        results.append(docs.collect())
    return results


def get_doc_ids(rows) -> set:
    return {row.doc_id for row in rows}


def allocate_source_counts(sizes: dict, budget: int) -> dict:
    """Allocate `budget` by the square root of each source's size, redistributing unused quota."""
    weights = {source: size**0.5 for source, size in sizes.items()}
    counts = {}
    for source in sorted(sizes, key=sizes.get):
        counts[source] = min(
            sizes[source], budget * weights[source] / sum(weights.values())
        )
        budget -= counts[source]
        del weights[source]
    return counts


def test_each_stage_processes_previous_stage_output(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    docs = spark.read.parquet(str(data_dir / "documents.parquet"))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = run_pipeline_stages(
        spark, docs, data_dir
    )

    toxic_ids = get_doc_ids(
        queries.toxicity_scores(spark, str(data_dir)).filter("predicted = 1").collect()
    )
    assert toxic_ids and get_doc_ids(non_toxic) == get_doc_ids(raw) - toxic_ids
    components = brute_force(
        [row.doc_id for row in non_toxic], [row.text for row in non_toxic]
    )
    assert (
        get_doc_ids(deduplicated)
        == {component_id for _, _, component_id, _ in components}
        < get_doc_ids(non_toxic)
    )
    contaminated_ids = get_doc_ids(
        queries.benchmark_leaks(spark, str(data_dir)).filter("contaminated").collect()
    )
    assert (
        get_doc_ids(decontaminated)
        == get_doc_ids(deduplicated) - contaminated_ids
        < get_doc_ids(deduplicated)
    )

    sizes = Counter(row.source for row in decontaminated)
    mixed_counts = Counter(row.source for row in mixed)
    rows_per_weight = len(decontaminated) / sum(size**0.5 for size in sizes.values())
    assert len(mixed) == sum(
        min(size, ceil(size**0.5 * rows_per_weight)) for size in sizes.values()
    )
    for source, expected_count in allocate_source_counts(sizes, len(mixed)).items():
        assert abs(mixed_counts[source] - expected_count) < 1.05
    assert get_doc_ids(sharded) == get_doc_ids(mixed) < get_doc_ids(decontaminated)
    shard_sizes = Counter(row.shard for row in sharded)
    assert (
        len(shard_sizes) == 24
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_single_null_source_document_has_minimal_effect_on_mix(spark):
    def get_mixed_ids(rows: list) -> set:
        docs = table(spark, rows, DOCUMENT_SCHEMA)
        return get_doc_ids(corpus_pipeline.mix_to_weights(spark, docs, "").collect())

    rows = [(doc_id, str(doc_id), f"site {doc_id % 20}") for doc_id in range(10_000)]
    baseline_ids = get_mixed_ids(rows)
    ids_with_null_source = get_mixed_ids([*rows, (-1, "stray", None)])
    assert len(baseline_ids) == 10_000
    assert -1 in ids_with_null_source and len(baseline_ids - ids_with_null_source) <= 20


def test_handles_edge_case_documents(spark, sample_root):
    results = run_pipeline_stages(
        spark, make_edge_case_documents(spark), sample_root / "sf0.001"
    )
    assert list(map(len, results[:4])) == [12, 12, 11, 11]
    assert {row.source for row in results[-1]} == {"web", "books", None}
    assert all(row[name] == name for row in results[-1] for name in CONFLICTING_COLUMNS)


def test_empty_corpus_produces_no_shards(spark, sample_root, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).write_bytes((sample_root / "sf0.001" / name).read_bytes())
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_intermediate_result_is_deleted_after_next_stage(spark, tmp_path, monkeypatch):
    def count_staged_tables() -> int:
        return len(list(tmp_path.glob("shared/**/_SUCCESS")))

    def drop_first(spark, docs, sf_dir):
        staged_counts.append(count_staged_tables())
        return docs.filter(f"doc_id >= {len(staged_counts)}")

    staged_counts = []
    make_documents(spark, "abcdef").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    monkeypatch.setattr(
        staging, "checkpoint_root", lambda spark: str(tmp_path / "shared")
    )
    assert get_doc_ids(corpus_pipeline.run(spark, str(tmp_path)).collect()) == {4, 5}
    assert [*staged_counts, count_staged_tables()] == [0, 1, 1, 1, 1]


def test_cli_writes_shards_and_rejects_existing_output(spark, tmp_path, monkeypatch):
    make_documents(spark, map(str, range(48))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    arguments = ["--input", str(tmp_path), "--output", str(tmp_path / "shards")]
    corpus_pipeline.main(arguments)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.shard for row in output_rows) == dict.fromkeys(range(24), 2)
