import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from bezelbook.llm import queries
from bezelbook.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    load_sentencepiece_vocabulary,
)
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
)


def count_greedy_subwords(word: str, vocabulary: set[str]) -> int | None:
    start = n_subwords = 0
    while start < len(word):
        prefix, candidate_ends = "##" if start else "", range(start + 1, len(word) + 1)
        match_ends = [
            end for end in candidate_ends if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return None
        start, n_subwords = max(match_ends), n_subwords + 1
    return n_subwords


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return load_sentencepiece_vocabulary(str(tokenizer_dir / "piece_bpe_32k.model"))


def test_failure_transition_emits_multiple_subwords():
    counter = WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    words = ["abcdz", "abcdx", "abcdy", "abc", "abcd", "b"]
    assert list(map(counter.count_word, words)) == [4, 1, 3, 3, None, None]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,5}", fullmatch=True), min_size=4),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_automaton_matches_greedy_reference(subwords, words):
    counter = WordPieceCounter(subwords)
    assert list(map(counter.count_word, words)) == [
        count_greedy_subwords(word, subwords) for word in words
    ]


def test_query_matches_wordpiece_tokenizer(spark, sample_root, vocabulary):
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = []
    for doc in pq.read_table(sample_root / "sf0.001/documents.parquet").to_pylist():
        encoded = tokenizer.encode(doc["text"])
        counts = len(encoded), len(set(encoded.word_ids)), encoded.ids.count(0)
        expected.append((doc["doc_id"], *counts))
    counts_df = queries.word_piece_counts(spark, str(sample_root / "sf0.001"))
    assert sorted(counts_df.collect()) == sorted(expected)


def test_counts_tokens_in_edge_case_documents(spark):
    docs = make_edge_case_documents(spark).withColumn("N_Tokens", F.lit("stale"))
    counts_df = count_tokens(docs, ["x", "##xx", "##x", "'", "it", "end"])
    assert [name.lower() for name in counts_df.columns].count("n_tokens") == 1
    rows = counts_df.collect()
    assert_edge_case_rows_preserved(rows)
    counts = {row.doc_id: (row.n_tokens, row.n_words, row.n_unknown) for row in rows}
    assert counts[1] == counts[2] == counts[3] == (0, 0, 0)
    assert counts[4] == (30_000, 30_000, 30_000)
    assert counts[5] == (10_001, 1, 0)
    assert counts[6] == (13, 13, 10)


def test_invalid_utf8_counts_as_unknown_word(spark):
    docs = spark.range(1).select(F.lit(b"a \xff a").cast("string").alias("text"))
    assert count_tokens(docs, ["a"]).drop("text").collect() == [(3, 3, 1)]


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(make_documents(spark, []), ["a"]).collect() == []
