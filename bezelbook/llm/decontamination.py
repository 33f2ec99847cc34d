"""Detect benchmark contamination in a corpus, even when numbers, names and units were changed.

Documents and benchmark items are converted to templates, and their token windows are hash-joined.
Matching windows are aligned into occurrences. An occurrence counts as contamination if it covers
enough of the item and fills the item's slots consistently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bezelbook.llm.frames import broadcast_if_small, pack_row, text_hash, unpack_row
from bezelbook.llm.templates import NAME, UNIT, explode_template_windows
from bezelbook.staging import stage

_BROADCAST_BYTES = 128 * 1024**2
_BYTES_PER_WINDOW_TOKEN = 48
_PAIR_KEYS = ("text_hash", "item", "lower_case")


@dataclass(frozen=True)
class MatchRule:
    """Overlap thresholds for matching a document to a benchmark item.

    Matching runs of `window` tokens must cover the fraction `share` of the item. The required
    token count is at least `min_tokens` (or the whole item, if shorter) and is capped at
    `enough_tokens`. A single verbatim run of `quoted_tokens` tokens also counts as a match.
    """

    window: int = 6
    share: float = 0.5
    min_tokens: int = 12
    enough_tokens: int = 50
    quoted_tokens: int = 13

    def tokens_needed(self, item_tokens: Column) -> Column:
        required = F.greatest(F.ceil(item_tokens * self.share), F.lit(self.min_tokens))
        return F.least(required, item_tokens, F.lit(self.enough_tokens))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Check each document against `benchmark` (`item_id`, `text`) and add these columns.

    - `contaminated`, and `n_items`: the number of distinct items matched.
    - `item_id`, `coverage` and `changed_slots` for the match with the highest coverage, with ties
      broken by lowest id. These are null, 0 and 0 for a clean document.

    The result depends only on the text, so null and duplicate ids are safe and duplicate texts get
    the same flags. Null or empty text is clean, and a null or empty item matches nothing. An item
    shorter than a window only matches a document with no other tokens. Items are deduplicated by
    text, keeping the lowest id. With an empty benchmark, every document is clean.
    """
    match_rank = F.struct(-F.col("coverage"), "item_id", "changed_slots")
    contamination = stage(
        find_template_matches(docs, benchmark, rule)
        .filter(F.col("consistent") | F.col("quoted"))
        .groupBy("text_hash")
        .agg(
            F.count_distinct("item").alias("n_items"),
            F.min_by(
                F.struct("item_id", "coverage", "changed_slots"), match_rank
            ).alias("closest"),
        )
        .select("text_hash", "n_items", "closest.*")
    )
    flagged = (
        pack_row(docs, text_hash=text_hash())
        .join(broadcast_if_small(contamination), "text_hash", "left")
        .withColumn("contaminated", F.col("n_items").isNotNull())
        .fillna(0, ["n_items", "coverage", "changed_slots"])
    )
    return unpack_row(
        flagged, "contaminated", "n_items", "item_id", "coverage", "changed_slots"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the documents flagged by `flag_contamination`, preserving the input columns."""
    flagged = flag_contamination(pack_row(docs, text=F.col("text")), benchmark, rule)
    return unpack_row(flagged.filter(~F.col("contaminated")))


def find_template_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per occurrence of an item's template that satisfies `rule` in a distinct text.

    The columns are `text_hash`, `item` (the item's hash), `item_id`, the token `position` in the
    text, `coverage` of the item, `changed_slots`, `consistent` and `quoted`. `quoted` marks a
    verbatim run long enough to count as contamination regardless of the other slot values.

    Slots are consistent if names map one-to-one between the item and the text, and each unit in
    the item always maps to the same unit. Numbers may change freely, since two equal numbers in a
    question are usually unrelated. A single changed slot is treated as a copying error and also
    counts as consistent.
    """
    expected = F.col("expected")
    found = F.col("found")
    symbol = F.col("symbol")

    def count_distinct(slot_type: int, *cols: Column) -> Column:
        return F.size(F.collect_set(F.when(symbol == slot_type, F.struct(*cols))))

    n_name_pairs = count_distinct(NAME, expected, found)
    changed_slots = F.count_if(expected != found)
    is_consistent = (changed_slots <= 1) | (
        (n_name_pairs == count_distinct(NAME, expected))
        & (n_name_pairs == count_distinct(NAME, found))
        & (count_distinct(UNIT, expected, found) == count_distinct(UNIT, expected))
    )
    return (
        _align_occurrences(_find_shared_tokens(docs, benchmark, rule.window))
        .groupBy(*_PAIR_KEYS, "item_id", "item_tokens", "occurrence")
        .agg(
            F.count("*").alias("covered"),
            F.min(F.col("place") + F.col("shift")).alias("position"),
            changed_slots.alias("changed_slots"),
            is_consistent.alias("consistent"),
            (F.max("verbatim") >= rule.quoted_tokens).alias("quoted"),
        )
        .filter(
            F.col("quoted")
            | (F.col("covered") >= rule.tokens_needed(F.col("item_tokens")))
        )
        .withColumn("coverage", F.col("covered") / F.col("item_tokens"))
        .transform(_select_best_variant)
        .select(
            "text_hash",
            "item",
            "item_id",
            "position",
            "coverage",
            "changed_slots",
            "consistent",
            "quoted",
        )
    )


def _build_item_windows(benchmark: DataFrame, size: int) -> tuple[DataFrame, list[int]]:
    """Return the items' template windows and the distinct window lengths greater than `size`.

    The windows get a broadcast hint if their estimated size is small, else a shuffle hash hint.

    Names are detected by capitalization, so each item also gets a lowercase variant, which matches
    copies that were converted entirely to lowercase or uppercase.
    """
    is_lowercase = F.col("lower_case")
    variants = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "*",
            text_hash().alias("item"),
            F.explode(F.lit([False, True])).alias("lower_case"),
        )
        .withColumn(
            "text", F.when(is_lowercase, F.lower("text")).otherwise(F.col("text"))
        )
    )
    windows = stage(
        explode_template_windows(variants, size).withColumnsRenamed(
            {
                "tokens": "item_tokens",
                "position": "item_position",
                "words": "item_words",
            }
        )
    )
    length = F.size("item_words")
    row_bytes = (
        F.octet_length(F.array_join("item_words", ""))
        + length * _BYTES_PER_WINDOW_TOKEN
    )
    total_bytes, extra_sizes = windows.agg(
        F.coalesce(F.sum(row_bytes), F.lit(0)),
        F.collect_set(F.when(length > size, length)),
    ).first()
    return (
        windows.hint(
            "broadcast" if total_bytes <= _BROADCAST_BYTES else "shuffle_hash"
        ),
        extra_sizes,
    )


def _find_shared_tokens(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """Join document and item windows and return one row per matched token.

    `place` is the token's position in the item, and `place + shift` is its position in the text.
    """
    texts = docs.select(text_hash().alias("text_hash"), F.col("text").alias("text"))
    item_windows, extra_sizes = _build_item_windows(benchmark, size)
    doc_windows = explode_template_windows(texts, size, extra_sizes).select(
        "text_hash", "key", "position", "words"
    )
    tokens = F.posexplode(F.arrays_zip("template", "item_words", "words")).alias(
        "step", "token"
    )
    return (
        doc_windows.join(item_windows, "key")
        .select("*", tokens)
        .select(
            *_PAIR_KEYS,
            "item_id",
            "item_tokens",
            (F.col("position") - F.col("item_position")).alias("shift"),
            (F.col("item_position") + F.col("step")).alias("place"),
            F.col("token.template").alias("symbol"),
            F.col("token.item_words").alias("expected"),
            F.col("token.words").alias("found"),
        )
        .distinct()
    )


def _align_occurrences(shared_tokens: DataFrame) -> DataFrame:
    """Number the occurrences of each text-item pair, keeping one token per item position in each.

    Insertions and deletions change the shift slightly; a gap of more than half the item's length
    starts a new occurrence. An item with a repeated phrase also aligns at other shifts, so when a
    position has several candidate tokens, the shift with the most matched tokens is chosen.

    `verbatim` is the length of the longest unchanged run through the position, across all shifts.
    """
    by_pair = Window.partitionBy(*_PAIR_KEYS)
    by_shift = by_pair.orderBy("shift")
    starts_occurrence = 2 * (F.col("shift") - F.lag("shift").over(by_shift)) > F.col(
        "item_tokens"
    )
    by_support = Window.partitionBy(*_PAIR_KEYS, "occurrence", "place").orderBy(
        F.desc("support"), "shift"
    )
    support = F.count("*").over(by_shift.rangeBetween(0, 0))
    is_exact = F.col("expected") == F.col("found")
    running_count = F.count_if(is_exact).over(
        Window.partitionBy(*_PAIR_KEYS, "shift").orderBy("place")
    )
    run_length = F.count("run").over(Window.partitionBy(*_PAIR_KEYS, "shift", "run"))
    all_candidates = by_support.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(by_support)
    max_run_length = F.max("run_length").over(all_candidates)
    return (
        shared_tokens.withColumns({"jump": starts_occurrence, "support": support})
        .withColumn("occurrence", F.count_if("jump").over(by_shift))
        .withColumn("run", F.when(is_exact, F.col("place") - running_count))
        .withColumn("run_length", run_length)
        .withColumns({"choice": rank, "verbatim": max_run_length})
        .filter(F.col("choice") == 1)
    )


def _select_best_variant(matches: DataFrame) -> DataFrame:
    """Keep the case variant (original or lowercase) with the highest coverage per text and item.

    The other variant only matches the spans between names, so it would miss inconsistent names.
    If only one variant has a verbatim match, that variant takes precedence.
    """
    score = F.struct("quoted", "coverage", "consistent", ~F.col("lower_case"))
    best_variant = F.max_by("lower_case", score).over(
        Window.partitionBy("text_hash", "item")
    )
    return matches.withColumn("best", best_variant).filter(
        F.col("lower_case") == F.col("best")
    )
