"""Tests for benchmark decontamination. The questions defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from bezelbook.llm import decontamination, queries
from bezelbook.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    find_template_matches,
)
from tests.llm.corpus import (
    assert_edge_case_rows_preserved,
    assert_no_python_or_cartesian_nodes,
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    random_text,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"
WALK_TEMPLATE = (
    "{0} walks {3} {6} to the market with {1} and then rides {4} {7} back home. "
    "If {2} rests for {5} minutes on the way, how far has the pair gone in all?"
)
QUESTION = WALK_TEMPLATE.format("Alice", "Bob", "Alice", 3, 12, 20, "miles", "miles")
FARMERS = ["Ann", "Ben", "Cy", "Di"]
REPETITIVE_TEXT = " and ".join(
    f"{name} owns {n} red hens" for n, name in enumerate(FARMERS)
)
SUMS = "12 + 13 = 25, 14 + 15 = 29, 16 + 17 = 33, 18 + 19 = 37"
PRICE_TEMPLATE = "A hat costs {0} and is sold for {1} less. What does the hat cost now?"
BENCHMARK = [
    (1, QUESTION),
    (2, REPETITIVE_TEXT),
    (3, SUMS),
    (4, "Name the capital."),
    (9, QUESTION),
]
BENCHMARK += [(5, PRICE_TEMPLATE.format("$20", "10%"))]

# (text, expected benchmark item ID, expected number of changed slots)
CASES = [
    (QUESTION, 1, 0),
    (QUESTION.upper(), 1, 0),
    (QUESTION.lower().replace(" ", "\n  "), 1, 0),
    (
        WALK_TEMPLATE.format(
            "Priya", "Chen", "Priya", "4.5", "1,200", "ten", "km", "km"
        ),
        1,
        8,
    ),
    (WALK_TEMPLATE.format("Alice", "Bob", "Alicia", 3, 12, 20, "miles", "miles"), 1, 1),
    (QUESTION.replace("then rides", "then quickly and gladly rides"), 1, 0),
    (QUESTION.replace("back", "straight"), 1, 0),
    (QUESTION.replace(" ", "$$$ %% "), 1, 0),
    (
        WALK_TEMPLATE.format("Chen", "Chen", "Chen", 4, 7, 9, "km", "km")
        + QUESTION.lower(),
        1,
        0,
    ),
    (PRICE_TEMPLATE.format("€9.50", "15 %"), 5, 3),
    (WALK_TEMPLATE.format("Priya", "Chen", "Omar", 4, 7, 9, "km", "km"), None, 0),
    (WALK_TEMPLATE.format("Chen", "Chen", "Chen", 4, 7, 9, "km", "km"), None, 0),
    (WALK_TEMPLATE.format("Priya", "Chen", "Priya", 4, 7, 9, "km", "grams"), None, 0),
    ("Mia walks 2 miles to the market with a basket", None, 0),
    (REPETITIVE_TEXT, 2, 0),
    (SUMS, 3, 0),
    ("1 + 2 = 3, 4 + 5 = 9, 6 + 7 = 13, 8 + 9 = 17", None, 0),
]


@pytest.mark.parametrize("broadcast_bytes", [2**27, 0])
def test_detects_copies_and_value_substitutions(
    spark, like_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    texts = [
        f"{random_text(rng, 50)} {text} {random_text(rng, 50)}" for text, _, _ in CASES
    ]
    flagged_df = flag_contamination(
        make_documents(spark, texts), table(spark, BENCHMARK, ITEM_SCHEMA)
    )
    rows = flagged_df.orderBy("doc_id").collect()
    assert [(row.item_id, row.changed_slots) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert all(
        row.contaminated == row.n_items == (row.item_id is not None) for row in rows
    )


def test_detects_value_substitutions_in_slot_heavy_items(spark):
    race_template = (
        "{} ran {} km in {} minutes. {} ran {} km in {} minutes. Who was faster?"
    )
    series_template = "{}, {}, {}, {}, {}, {}: sort these into {}, {}, {}, {}, {}, {}"
    items = [
        (1, race_template.format("Alice", 3, 20, "Bob", 5, 30)),
        (2, series_template.format(*range(12))),
    ]
    cases = {
        race_template.format("Priya", 7, 45, "Chen", 9, 50): (1, 1.0, 6),
        race_template.format("Chen", 7, 45, "Chen", 9, 50): (None, 0, 0),
        race_template.format("Priya", 7, 45, "Chen", 9, 50).replace("ran", "swam"): (
            None,
            0,
            0,
        ),
        f"1 2 3 {series_template.format(*range(50, 62))} 4 5 6": (2, 1.0, 12),
        " ".join(map(str, range(100, 20_000))): (None, 0, 0),
    }
    rng = random.Random(7)
    texts = [f"{random_text(rng, 20)} {text} {random_text(rng, 20)}" for text in cases]
    flagged_df = flag_contamination(
        make_documents(spark, [*texts, "", None]), table(spark, items, ITEM_SCHEMA)
    )
    rows = (
        flagged_df.orderBy("doc_id")
        .select("item_id", "coverage", "changed_slots")
        .collect()
    )
    assert rows == [*cases.values(), (None, 0, 0), (None, 0, 0)]


def test_each_occurrence_is_evaluated_independently(spark):
    consistent_text = WALK_TEMPLATE.format(
        "Priya", "Chen", "Priya", 4, 7, 9, "km", "km"
    )
    inconsistent_text = WALK_TEMPLATE.format(
        "Omar", "Lena", "Ivan", 5, 8, 6, "feet", "feet"
    )
    docs = make_documents(spark, [f"so it goes: {consistent_text} {inconsistent_text}"])
    matches_df = find_template_matches(docs, table(spark, BENCHMARK, ITEM_SCHEMA))
    assert_no_python_or_cartesian_nodes(matches_df)
    actual = sorted(matches_df.select("position", "coverage", "consistent").collect())
    assert actual == [(3, 1.0, True), (36, 1.0, False)]


def test_detects_13_gram_overlap_regardless_of_item_length(spark):
    item_words = random_text(random.Random(8), 59).split()
    cases = {
        " ".join(item_words[5:34]): (7, 29 / 59),
        " ".join(item_words[-13:]).upper(): (7, 13 / 59),
        " ".join(item_words[5:17]): (None, 0),
        " ".join([*item_words[5:13], "other", *item_words[14:22]]): (None, 0),
        WALK_TEMPLATE.format("Chen", "Chen", "Chen", 4, 7, 20, "km", "km"): (1, 1.0),
    }
    docs = make_documents(spark, [f"it says {text} somewhere" for text in cases])
    flagged_df = flag_contamination(
        docs, table(spark, [(1, QUESTION), (7, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert flagged_df.orderBy("doc_id").select("item_id", "coverage").collect() == [
        *cases.values()
    ]


def test_handles_edge_case_documents_and_items(spark):
    long_text = make_edge_case_rows()[5][1]
    duplicate_text = make_edge_case_rows()[8][1]
    items = [
        (None, long_text[-200:]),
        (1, duplicate_text),
        (1, duplicate_text),
        (2, None),
        (3, ""),
    ]
    items += [
        (4, make_edge_case_rows()[10][1]),
        (5, " ".join(make_edge_case_rows()[3][1].split()[:3])),
    ]
    docs = make_edge_case_documents(spark)
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    rows = flag_contamination(docs, benchmark_df).collect()
    assert_edge_case_rows_preserved(rows)
    contaminated_pairs = sorted(
        (row.doc_id, row.item_id or 0) for row in rows if row.contaminated
    )
    assert contaminated_pairs == [(4, 0), (7, 1), (7, 1), (7, 4)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == len(rows) - 4


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(
            make_documents(spark, []), table(spark, BENCHMARK, ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, [QUESTION]), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )


def test_query_is_consistent_with_ngram_overlap(spark, sample_root):
    def get_ngrams(text: str, n: int) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*[words[offset:] for offset in range(n)]))

    def get_overlapping_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(*[get_ngrams(item["text"], n) for item in items])
        return {
            doc["doc_id"]
            for doc in docs
            if get_ngrams(doc["text"], n) & benchmark_ngrams
        }

    data_dir = sample_root / "sf0.01"
    items = pq.read_table(data_dir / "benchmark.parquet").to_pylist()
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    rows = queries.benchmark_leaks(spark, str(data_dir)).collect()
    assert len(rows) == len(docs)
    assert (
        set()
        < get_overlapping_ids(13)
        <= {row.doc_id for row in rows if row.contaminated}
        <= get_overlapping_ids(8)
    )
