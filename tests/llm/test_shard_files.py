import pyarrow.parquet as pq

from bezelbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
)


def test_each_file_contains_sorted_contiguous_slots(spark, tmp_path):
    output_dir = tmp_path / "shards"
    docs = make_edge_case_documents(spark).selectExpr("*", "'old' AS shard_part")
    write_shards(
        assign_shards(docs, 2, tie_break=["text"]), str(output_dir), rows_per_file=4
    )
    assert_edge_case_rows_preserved(spark.read.parquet(str(output_dir)).collect())
    paths = sorted(output_dir.glob("shard=*/shard_part=*/*.parquet"))
    slots = [pq.ParquetFile(path).read(["slot"])["slot"].to_pylist() for path in paths]
    assert slots == [[0, 1, 2, 3], [4, 5]] * 2


def test_empty_input_writes_no_shard_files(spark, tmp_path):
    write_shards(assign_shards(make_documents(spark, []), 2), str(tmp_path / "shards"))
    assert (tmp_path / "shards").is_dir() and not any(tmp_path.glob("shards/shard=*"))
