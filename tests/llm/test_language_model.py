import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest

from bezelbook.llm import language_model, queries
from bezelbook.llm.count_filter import CountFilterConfig
from bezelbook.llm.language_model import fit_language_model, score_texts
from bezelbook.llm.unigram_baseline import score_unigram_baseline
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    random_text,
)

EOS_TOKEN = None


def tokenize(text: str | None) -> list:
    return [
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        EOS_TOKEN,
    ]


class ReferenceModel:
    """Reference n-gram model that applies the same smoothing to exact in-memory counts."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.grams = Counter()
        self.histories = Counter()
        for text in texts:
            for ngrams in self.grams_of(text):
                self.grams.update(ngrams)
                self.histories.update(ngram[:-1] for ngram in ngrams)
        vocab_size = sum(len(ngram) == 1 for ngram in self.grams)
        self.mass = self.histories[()] + 0.1 * (vocab_size + 1)

    def grams_of(self, text: str | None):
        tokens = [EOS_TOKEN] * (self.order - 1) + tokenize(text)
        for end in range(self.order, len(tokens) + 1):
            yield [
                tuple(tokens[end - length : end]) for length in range(1, self.order + 1)
            ]

    def score(self, text: str | None) -> float:
        log_prob = 0.0
        for unigram, *higher_order_ngrams in self.grams_of(text):
            prob = (self.grams[unigram] + 0.1) / self.mass
            for ngram in higher_order_ngrams:
                history_count = self.histories[ngram[:-1]]
                backoff_weight = 4 * max(history_count, 1) ** 0.75
                prob = (self.grams[ngram] + backoff_weight * prob) / (
                    history_count + backoff_weight
                )
            log_prob += log10(prob)
        return log_prob

    def known(self, text: str | None) -> int:
        return sum((token,) in self.grams for token in tokenize(text))


def test_count_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(6)
    config = CountFilterConfig()
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = np.minimum(rng.zipf(1.7, len(keys)), 2**40)
    block = config.build_block(keys, counts)
    bounds = np.array([0, len(block)])
    ratios = config.read_counts(block, bounds, keys) / counts
    assert ratios.min() > 1 / config.base and (ratios < config.base).mean() > 0.98
    assert (config.read_counts(block, bounds, absent_keys) > 0).mean() < 0.015


@pytest.mark.parametrize("order", [1, 3])
def test_high_precision_filter_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 2000)
    rng = random.Random(7)
    train_texts = [random_text(rng, 40) for _ in range(40)] + [None, "BA de", "ba de"]
    texts = train_texts + [random_text(rng, 40) for _ in range(60)]
    model = fit_language_model(
        make_documents(spark, train_texts), order, CountFilterConfig(1.001, 4096)
    )
    assert model.buckets > 1

    expected = [ReferenceModel(train_texts, order).score(text) for text in texts]
    for max_broadcast_bytes in (2**30, 0):
        scored = score_texts(make_documents(spark, texts), model, max_broadcast_bytes)
        assert [
            row.score for row in scored.orderBy("doc_id").collect()
        ] == pytest.approx(expected)


def test_broadcast_and_shuffle_scores_match_on_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_model(docs)
    broadcast_rows, shuffle_rows = (
        score_texts(docs, model, limit).collect() for limit in (2**30, 0)
    )
    assert_edge_case_rows_preserved(broadcast_rows)
    assert sorted(broadcast_rows, key=repr) == sorted(shuffle_rows, key=repr)
    assert all(
        row.n_tokens == len(tokenize(row.text)) and row.score < 0
        for row in broadcast_rows
    )


@pytest.mark.parametrize("max_broadcast_tokens", [2**23, 500, 1])
def test_baseline_is_exact_regardless_of_broadcast_limit(spark, max_broadcast_tokens):
    train_texts = [random_text(random.Random(8), 2000), None]
    model = fit_language_model(make_documents(spark, train_texts))
    reference = ReferenceModel(train_texts, 1)
    docs = make_edge_case_documents(spark)
    rows = score_unigram_baseline(docs, model, max_broadcast_tokens).collect()
    expected = sorted(
        (reference.score(text), reference.known(text))
        for _, text, _ in make_edge_case_rows()
    )
    assert np.allclose(sorted((row.base_score, row.n_known) for row in rows), expected)
    assert "text" not in rows[0] and all(row.row == "row" for row in rows)


def test_fit_and_score_handle_empty_input(spark):
    model = fit_language_model(make_documents(spark, []))
    for limit in (2**30, 0):
        assert score_texts(make_documents(spark, []), model, limit).collect() == []
    scored = score_unigram_baseline(
        score_texts(make_documents(spark, ["ba de"]), model), model
    )
    assert scored.select("n_tokens", "score", "n_known", "base_score").collect() == [
        (3, 0, 0, 0)
    ]


def test_query_counts_are_exact_and_model_beats_baseline_on_held_out_text(
    spark, sample_root
):
    docs = pq.read_table(sample_root / "sf0.01/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 1
    )

    rows = queries.language_model_scores(spark, str(sample_root / "sf0.01")).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        text = texts[row.doc_id]
        assert row[2:5] == (
            len(tokenize(text)),
            reference.known(text),
            reference.histories[()],
        )
        assert row.base_score == pytest.approx(reference.score(text))
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.9 * sum(
        row.base_score for row in held_out_rows
    )
