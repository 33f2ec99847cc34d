import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bezelbook.llm import encoding, queries
from bezelbook.llm.token_store import OrcLayoutConfig, read_tokens, write_tokens
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    random_text,
)
from tests.support.session import configured

EOS_TOKEN_ID = 2
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "’",
    "'s",
    "'",
]
FRAGMENTS += ["a", "the", "É", "東", "12", "!", "\U0001f600", "<|endoftext|>", "\0"]


def load_reference_encoder(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    encode = encoding.make_encoder((tokenizer_dir / name).read_text("utf-8"))
    reference_encode = load_reference_encoder(tokenizer_dir / name)

    @settings(deadline=None, max_examples=400, database=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_matches_reference(texts):
        assert encode(pa.array(["cut", *texts])[1:]).to_pylist() == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_edge_case_documents_round_trip_in_doc_id_order(spark, byte_bpe, tmp_path):
    layout = OrcLayoutConfig(text_bytes_per_file=50_000)
    write_tokens(
        make_edge_case_documents(spark),
        str(tmp_path),
        str(byte_bpe),
        EOS_TOKEN_ID,
        layout,
    )
    rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    reference_encode = load_reference_encoder(byte_bpe)
    expected = [
        (doc_id, [*reference_encode(text), EOS_TOKEN_ID])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert sorted(((row.doc_id, row.ids) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        7,
    ]
    assert [row.n_tokens for row in rows] == [len(row.ids) for row in rows]
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [row.n_tokens for row in rows]
    ).tolist()
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1


def test_empty_input_writes_empty_store(spark, byte_bpe, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path), str(byte_bpe), EOS_TOKEN_ID)
    assert read_tokens(spark, str(tmp_path)).count() == 0


@pytest.fixture(scope="module")
def striped_store(spark, byte_bpe, tmp_path_factory):
    """Write 6,000 documents with even IDs to a single ORC file with small stripes."""
    store_dir = tmp_path_factory.mktemp("striped")
    rng = random.Random(2)
    docs = make_documents(spark, [random_text(rng, 40) for _ in range(6000)])
    layout = OrcLayoutConfig(stripe_bytes=100_000, rows_per_index_entry=1000)
    even_id_docs = docs.withColumn("doc_id", docs.doc_id * 2)
    write_tokens(even_id_docs, str(store_dir), str(byte_bpe), EOS_TOKEN_ID, layout)
    return store_dir


def test_stripes_are_read_by_multiple_tasks(spark, striped_store):
    (orc_path,) = striped_store.glob("tokens/*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        tokens_df = read_tokens(spark, str(striped_store))
        partition_counts = tokens_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_counts) > 2
        and sum(count for _, count in partition_counts) == 6000
    )


def test_ids_are_run_length_encoded(spark, striped_store):
    (orc_path,) = striped_store.glob("tokens/*.orc")
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    reader = orc_file_class.createReader(
        spark._jvm.org.apache.hadoop.fs.Path(str(orc_path)),
        orc_file_class.readerOptions(spark._jsc.hadoopConfiguration()),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    column_id = reader.getSchema().findSubtype("ids").getChildren()[0].getId()
    assert footer.getColumns(column_id).getKind().toString() == "DIRECT_V2"


@pytest.mark.parametrize("doc_id, found, decoded", [(5000, 1, 1000), (5001, 0, 0)])
def test_lookup_prunes_row_groups_using_indexes(
    spark, striped_store, doc_id, found, decoded
):
    """ID 5,001 is within a row group's min/max range, so only the Bloom filter can exclude it."""
    tokens_df = read_tokens(spark, str(striped_store), [doc_id])
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(tokens_df.collect()) == found
    scan = tokens_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert found <= scan.metrics().apply("numOutputRows").value() <= decoded


def test_query_checksums_match_the_tokenizer(spark, sample_root, byte_bpe):
    reference_encode = load_reference_encoder(byte_bpe)
    offset = 0
    expected = []
    data_dir = sample_root / "sf0.001"
    for doc in (
        pq.read_table(data_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array([*reference_encode(doc["text"]), EOS_TOKEN_ID], "<u4")
        expected.append(
            (doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert sorted(queries.orc_token_store(spark, str(data_dir)).collect()) == expected
