"""Unigram scores from exact token counts, used as a baseline for evaluating a language model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.frames import unpack_row
from bezelbook.llm.language_model import (
    PSEUDO_COUNT,
    SCORING_BYTES,
    LanguageModel,
    hash_tokens,
)
from bezelbook.llm.words import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    limit_arrow_batch_size,
)
from bezelbook.operators.joins import lookup
from bezelbook.staging import stage

_PARTIAL_SCHEMA = "known bigint, gain double, tokens bigint, rare array<bigint>"


def score_unigram_baseline(
    docs: DataFrame, model: LanguageModel, max_broadcast_tokens: int = 2**23
) -> DataFrame:
    """Replace `text` with `n_known` (its number of in-vocabulary tokens) and `base_score`.

    `base_score` is the text's unigram log10 probability, computed from exact counts. Tokens with a
    training frequency above 1 / `max_broadcast_tokens` are broadcast; there can be at most
    `max_broadcast_tokens` of them. Only the remaining tokens are joined, which avoids hot keys.
    Null or empty text consists of just the end token. Each row is scored independently.
    """
    vocabulary = model.vocabulary()
    is_common = F.col("count") > model.smoothing.n_tokens // max_broadcast_tokens
    common_vocab = vocabulary.filter(is_common).toArrow().sort_by("token")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (common_vocab["token"].to_numpy(), common_vocab["count"].to_numpy())
    )
    partial_score = map_texts(
        lambda texts: _score_common_tokens(texts, *broadcast_vocab.value),
        _PARTIAL_SCHEMA,
        SCORING_BYTES,
    )
    without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    row_id = F.monotonically_increasing_id().alias("row_id")
    scored = docs.select(without_text, row_id, partial_score.alias("partial"))
    with limit_arrow_batch_size(docs.sparkSession):
        rows = stage(scored.select("row", "row_id", "partial.*"))
    rare_tokens = rows.select("row_id", F.explode("rare").alias("token"))
    rare_scores = (
        lookup(rare_tokens, vocabulary.filter(~is_common), ["token"], "inner")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / PSEUDO_COUNT)).alias("rare_gain"),
        )
    )
    all_unknown_score = F.col("tokens") * F.log10(
        F.lit(PSEUDO_COUNT / model.smoothing.token_mass)
    )
    totals = {
        "n_known": F.col("known") + F.zeroifnull("rare_known"),
        "base_score": all_unknown_score + F.col("gain") + F.zeroifnull("rare_gain"),
    }
    return unpack_row(
        rows.join(rare_scores, "row_id", "left").withColumns(totals), *totals
    ).drop("text")


def _score_common_tokens(
    texts: pa.Array, common_tokens: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Score each text's common tokens relative to unknown tokens, and list its remaining tokens."""
    tokens, offsets = hash_tokens(texts)
    tokens = tokens.view(np.int64)
    distinct, inverse = np.unique(tokens, return_inverse=True)
    positions = common_tokens.searchsorted(distinct)
    matched_counts = np.where(
        np.append(common_tokens, 0)[positions] == distinct,
        np.append(counts, 0)[positions],
        0,
    )
    is_rare = (matched_counts == 0)[inverse]
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    columns = {
        "known": np.diff(offsets - rare_offsets),
        "gain": np.add.reduceat(
            np.log10(1 + matched_counts / PSEUDO_COUNT)[inverse], offsets[:-1]
        ),
        "tokens": np.diff(offsets),
        "rare": to_list_array(tokens[is_rare], rare_offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
