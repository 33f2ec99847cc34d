"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic."""

import random
from dataclasses import replace
from itertools import product
from math import exp

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bezelbook.llm import deobfuscation, queries
from bezelbook.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless"]
NORMALIZATION_CASES = {
    "you 1d10t": "you idiot",
    "S T U P I D": "stupid",
    "stuuuupid": "stupid",
    "stuupid größe iiddiioott": "stupid größe idiot",
    "worthless looser": "worthless loser",
    "$tup1d l0$3r!": "stupid loser!",
    "i.d.i.o.t": "idiot",
    "ba w 0 r t h l 3 s s go": "ba worthless go",
    "worthlessssss": "worthless",
    "loser!!": "loser!",
    "kale 2024 go": "kale 2024 go",
    "Größe\n\n東京": "größe 東京",
    "": "",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = random.Random(4), [], []
    for doc_id in range(600):
        insults = rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []
        texts.append(" ".join([random_text(rng, 30), *insults]) + rng.choice(["", "!"]))
        labels.append((doc_id, int(bool(insults))))
    edge_case_labels = [(None, 1), (1, None), (5, 0), (9999, 1), *labels[:10]]
    return fit_toxicity(
        make_documents(spark, [*texts, None]),
        table(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_normalizes_obfuscated_text(model):
    restored = model.deobfuscator.restore(
        pa.array(list(NORMALIZATION_CASES))
    ).to_pylist()
    assert dict(zip(NORMALIZATION_CASES, restored)) == NORMALIZATION_CASES


@pytest.mark.parametrize(
    "typed",
    [
        "id-iot",
        "i.diot",
        "i..d..i..o..t",
        "id_*iot",
        "id iot",
        "(id i ot)",
        "ba id iot go",
    ],
)
def test_restores_word_regardless_of_separator_position(model, typed):
    plain_score, split_score = model.score_texts(pa.array(["idiot", typed])).to_pylist()
    assert split_score == pytest.approx(plain_score) and plain_score > 0.8


def test_unrelated_adjacent_tokens_are_not_merged(model):
    texts = ["ba de fi go", "ka id", "iot ka", "id, iot", "", "id"]
    assert model.deobfuscator.restore(pa.array(texts)).to_pylist() == texts


def test_common_words_are_not_merged_into_an_insult(spark):
    texts = ["worthless idiot"] * 30 + ["less is worth more"] * 70
    labels = table(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(100)], LABEL_SCHEMA
    )
    restore = fit_toxicity(make_documents(spark, texts), labels).deobfuscator.restore
    restored = restore(pa.array(["worth less", "wor thless"]))
    assert restored.to_pylist() == ["worth less", "worthless"]


def test_spaced_letters_are_not_merged_across_texts(model):
    texts = ["i d", "i", "o t"]
    assert model.deobfuscator.restore(pa.array(texts)).to_pylist() == texts


@pytest.mark.parametrize(
    "typed",
    [
        "1d10t",
        "l.0.s",
        "baaa!!",
        "k4 l 3",
        "d3f1g0",
        "|1|1",
        "worthl3ss!",
        "stupiid",
        "größe!",
    ],
)
def test_viterbi_finds_minimum_cost_path(model, typed):
    def compute_path_cost(path) -> float:
        total = sum(edit_cost for _, edit_cost in path)
        for word in "".join(character for character, _ in path).split(" "):
            symbols = [
                deobfuscation._char_to_symbol(character) for character in f"   {word} "
            ]
            total += sum(
                ngram_costs[tuple(symbols[i : i + 4])] for i in range(len(symbols) - 3)
            )
        return total

    ngram_costs = model.deobfuscator.costs.reshape([30] * 4).astype(float)
    best_path = min(product(*model.deobfuscator.lattice(typed)), key=compute_path_cost)
    assert model.deobfuscator.decode(typed) == "".join(
        character for character, _ in best_path
    )


def test_obfuscated_and_plain_insults_have_similar_scores(spark, model):
    rng = random.Random(5)
    suffixes = ["idiot", "1d10t", "i d i o t", "idiooooot", "idioot", "kale"]
    docs = make_documents(
        spark, [f"{random_text(rng, 20_000)} {suffix}" for suffix in suffixes]
    )
    *toxic_scores, clean_score = [
        row.score for row in score_toxicity(docs, model).orderBy("doc_id").collect()
    ]
    assert (
        toxic_scores == [pytest.approx(toxic_scores[0], abs=0.01)] * 5
        and toxic_scores[0] > 0.8
        and clean_score < 0.1
    )


def test_scoring_sums_term_hazards_over_distinct_restored_words(model):
    def compute_expected_score(text: str) -> float:
        words = {word.strip("!.") for word in text.split()}
        terms = [
            word[:length]
            for word in words
            for length in range(3, min(len(word), 10) + 1)
        ]
        terms += [f"{word} " for word in words]
        return 1 - exp(
            -model.background
            - sum(low_hazard_model.hazards.get(term, 0) for term in terms)
        )

    low_hazard_model = replace(
        model, hazards={"idiot ": 0.3, "idi": 0.1, "los": 0.2, "q ": 0.05, "x ": 0.07}
    )
    rng = random.Random(6)
    fragments = [*NORMALIZATION_CASES, "Idiot!", "idiom", "q x q x z"]
    texts = pa.array([" ".join(rng.choices(fragments, k=i % 7)) for i in range(200)])
    expected = [
        compute_expected_score(text)
        for text in low_hazard_model.deobfuscator.restore(texts).to_pylist()
    ]
    assert low_hazard_model.score_texts(texts).to_pylist() == pytest.approx(expected)


def test_edge_case_documents_are_scored_as_non_toxic(spark, model):
    docs = make_edge_case_documents(spark).withColumn("score", F.lit("stale"))
    rows = score_toxicity(docs, model).collect()
    assert_edge_case_rows_preserved(rows)
    assert all(0 <= row.score < 0.1 for row in rows)
    assert {row.score for row in drop_toxic(docs, model, 0.3).collect()} == {"stale"}


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["ba de", None], [(0, 0), (1, 0)])]
)
def test_scores_are_zero_without_toxic_training_examples(spark, texts, labels):
    docs = make_documents(spark, texts)
    model = fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.0] * len(
        texts
    )


def test_query_detects_held_out_toxic_documents(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    labels = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored = (
        queries.toxicity_scores(spark, str(data_dir))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in scored.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0)
    )
    assert confusion_matrix.get((0, 1), 0) < 0.02 * confusion_matrix[0, 0]
