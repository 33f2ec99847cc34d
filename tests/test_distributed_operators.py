"""Test the generic operators against brute-force implementations on skewed inputs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from bezelbook.operators.graph import connected_components
from bezelbook.operators.itemsets import find_frequent_itemsets
from bezelbook.operators.joins import (
    skew_join,
    flag_matches,
    lookup,
    semi_join,
    unmatched,
)
from bezelbook.operators.ordering import SlicedWindow, number_rows
from bezelbook.operators.overlap import find_similar_sets
from bezelbook.operators.spelling import generate_candidate_pairs, find_fuzzy_matches
from bezelbook.staging import stage
from tests.support.compare import assert_rows
from tests.support.frames import make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(5)


def test_lookups_match_across_integer_types_and_never_on_null(spark):
    df = make_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    lookup_df = make_df(spark, "id bigint, name string", [(1, "one"), (None, "none")])
    assert_rows(
        lookup(df, lookup_df, ["id"]), [(1, "one"), (1, "one"), (2, None), (None, None)]
    )
    assert_rows(semi_join(df, lookup_df.union(lookup_df), ["id"]), [(1,), (1,)])
    assert_rows(unmatched(df, lookup_df, ["id"]), [(2,), (None,)])
    flagged = flag_matches(df, lookup_df.union(lookup_df), ["id"], "found")
    assert_rows(flagged, [(1, True), (1, True), (2, False), (None, False)])


def test_skew_join_spreads_many_to_many_hot_key_across_partitions(spark):
    left = make_df(
        spark, "key int, matches int, a int", [(1, 1000, a) for a in range(5)]
    )
    right = make_df(
        spark, "key int, matches int, b int", [(1, 1000, b) for b in range(1000)]
    )
    joined = skew_join(left, right, ["key"], "matches", "b")
    assert_rows(joined, [(1, a, b) for a in range(5) for b in range(1000)])
    assert joined.select(F.spark_partition_id()).distinct().count() > 3


def test_sliced_window_matches_unsliced_window(spark, draw):
    rows = [
        (draw.choice("aaaabc"), pos, draw.choice([pos, *[None] * 60]))
        for pos in range(900)
    ]
    expected = []
    for _, group in groupby(sorted(rows), lambda row: row[0]):
        _, positions, values = zip(*group)
        non_null_values = [value for value in values if value is not None]
        for pos, running_total in zip(positions, accumulate(positions)):
            previous_value = max(
                (value for value in non_null_values if value < pos), default=None
            )
            next_value = min(
                (value for value in non_null_values if value > pos), default=None
            )
            expected.append((pos, running_total, previous_value, next_value))

    window = SlicedWindow(["key"], ["at"])
    sliced = window.slice(make_df(spark, "key string, at int, value int", rows))
    assert sliced.filter("key = 'a'").select(F.input_file_name()).distinct().count() > 3
    result = (
        sliced.transform(window.running_totals, reached=F.col("at"))
        .transform(window.previous, before=F.col("value"))
        .transform(window.following, after=F.col("value"))
    )
    assert_rows(result.select("at", "reached", "before", "after"), expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rows_are_numbered_without_gaps(spark, draw, keys):
    rows = [(draw.choice("aaaabc"), pos) for pos in draw.sample(range(10_000), 700)]
    row_counts, expected = Counter(), []
    for key, pos in sorted(rows, key=lambda row: row[1]):
        row_counts[key if keys else None] += 1
        expected.append((key, pos, row_counts[key if keys else None]))
    assert_rows(
        number_rows(make_df(spark, "key string, at int", rows), keys, ["at"], "n"),
        expected,
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark, draw):
    chain = [f"c{number:04}" for number in draw.sample(range(2000), 2000)]
    star = [f"s{number:04}" for number in range(1000)]
    edges = [
        *zip(chain, chain[1:]),
        *[("the hub", leaf) for leaf in star],
        ("alone", "alone"),
    ]
    draw.shuffle(edges)
    components = [chain, [*star, "the hub"], ["alone"]]
    assert_rows(
        connected_components(make_df(spark, "a string, b string", edges)),
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize("large_basket", [3, 64])
def test_frequent_itemsets_match_brute_force(spark, draw, large_basket):
    items = [f"i{number:02}" for number in range(30)]
    baskets = [
        sorted(set(draw.choices(items[:12], k=draw.randrange(1, 7)))) for _ in range(40)
    ]
    baskets += [items, items[8:20], items[10:22], items[10:22]]
    support = Counter(
        subset
        for basket in baskets
        for n in range(1, 5)
        for subset in combinations(basket, n)
    )
    expected = [
        (subset, count, max(support[(item,)] for item in subset))
        for subset, count in support.items()
        if len(subset) > 1 and count >= 3
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_frequent_itemsets(
        make_df(spark, "basket int, item string", rows), 3, 4, large_basket
    )
    assert_rows(result, expected)


def test_frequent_itemsets_run_one_prefix_join_per_size(spark, monkeypatch, capsys):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr("bezelbook.operators.itemsets.stage", explain_and_stage)
    baskets = make_df(
        spark,
        "basket int, item string",
        [(n, item) for n in range(3) for item in "abc"],
    )
    assert find_frequent_itemsets(baskets, 3, 3).count() == 4
    plans = capsys.readouterr().out
    assert plans.count("Join [prefix") == 2 and "LeftSemi" not in plans


def test_itemsets_with_high_support_items_match_brute_force(spark, draw):
    weights = range(8, 0, -1)
    baskets = [sorted(set(draw.choices("abcdefgh", weights, k=5))) for _ in range(30)]
    support = Counter(
        subset
        for basket in baskets
        for n in range(1, 4)
        for subset in combinations(basket, n)
    )
    expected = [
        (subset, n) for subset, n in support.items() if len(subset) > 1 and n >= 3
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_frequent_itemsets(
        make_df(spark, "basket int, item string", rows), 3, 3, common_support=8
    )
    assert_rows(result.select("items", "support"), expected)


def test_similar_sets_match_brute_force_jaccard(spark, draw):
    base_sets = [draw.sample(range(1, 60), draw.randrange(4, 20)) for _ in range(12)]
    sets = [
        {0, *draw.sample(items, len(items) - draw.randrange(4))}
        for items in base_sets * 5
    ]
    sets += [set(range(7)), set(range(10))] * 40
    # A pair exactly at the Jaccard threshold, whose rarest items are outside the intersection.
    sets += [set(range(100, 117)), set(range(103, 120))]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 5
        and 10 * len(left & right) >= 7 * len(left | right)
    ]
    rows = [(set_id, str(item)) for set_id, items in enumerate(sets) for item in items]
    members = make_df(spark, "set_id int, item string", rows)
    assert_rows(find_similar_sets(members, Fraction(7, 10), 5), expected)


def edit_distance(source: str, target: str) -> int:
    costs = defaultdict(int)
    for i in range(len(source) + 1):
        for j in range(len(target) + 1):
            if i and j:
                substitution_cost = costs[i - 1, j - 1] + (
                    source[i - 1] != target[j - 1]
                )
                costs[i, j] = min(
                    substitution_cost, costs[i - 1, j] + 1, costs[i, j - 1] + 1
                )
            else:
                costs[i, j] = i + j
    return costs[len(source), len(target)]


def test_fuzzy_matches_agree_with_brute_force_edit_distance(spark, draw):
    def add_typo(text: str) -> str:
        pos = draw.randrange(len(text) + 1)
        return (
            text[:pos] + draw.choice(["", "A", "💎"]) + text[pos + draw.randrange(2) :]
        )

    lengths = [0, 1, 2, 3, 4, 5, 9, 10, 11, *range(21, 38), 70]
    targets = sorted(
        {"".join(draw.choices("ABé💎", k=length)) for length in lengths * 2}
    )
    targets += [f"{'AB💎' * 14}{number:03}" for number in draw.sample(range(1000), 15)]
    queries = set(targets[::3])
    for text in targets * 2:
        for _ in range(draw.randrange(1, 4)):
            text = add_typo(text)
        queries.add(text)
    pairs = [(q, t) for q in queries for t in targets if abs(len(q) - len(t)) <= 2]
    expected = [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]
    input_dfs = [
        make_df(spark, "text string", zip(texts)) for texts in (queries, targets)
    ]
    assert_rows(find_fuzzy_matches(*input_dfs, 2), expected)


def test_candidate_pairs_scale_linearly_with_a_common_prefix(spark, draw):
    def count_candidates(num_codes: int) -> int:
        codes = [
            f"CLIENT-2025-BRIDAL-COLLECTION-{draw.getrandbits(40):010X}"
            for _ in range(num_codes)
        ]
        mistyped_codes = [f"{code[:-3]}?{code[-2:]}" for code in codes[::10]]
        input_dfs = [
            make_df(spark, "text string", zip(texts))
            for texts in (mistyped_codes, codes)
        ]
        return generate_candidate_pairs(*input_dfs, 2).count()

    assert count_candidates(3000) < 11 * count_candidates(300)
