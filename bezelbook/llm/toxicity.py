"""Toxicity scoring that is robust to obfuscated spellings.

Texts are deobfuscated (see `deobfuscation`) and then scored by a noisy-OR model, in which each term
occurrence has an independent probability of making a text toxic. Terms are whole words and word
prefixes learned from labelled documents, so no language-specific word list is needed. A term is
counted once per distinct matching word in a text, so repeating a line does not change the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.deobfuscation import EditCosts, Deobfuscator, fit_character_model
from bezelbook.llm.frames import broadcast_if_small
from bezelbook.llm.words import (
    CHUNK_BYTES,
    Words,
    iter_chunks,
    flatten_lists,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    limit_arrow_batch_size,
    tally,
)
from bezelbook.staging import stage, staging_scope

_PREFIX_LENGTHS = range(3, 11)
# Log-likelihood ratio needed to select a term. One in 10,000 benign terms exceeds it by chance.
_MIN_EVIDENCE = 7.5
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model that scores a text as `1 - exp(-hazard)`.

    The total hazard is `background` plus the hazard of each term occurrence. A term with a trailing
    space matches a whole word; any other term matches a word prefix.
    """

    deobfuscator: Deobfuscator
    hazards: dict[str, float]
    background: float

    def score_texts(self, texts: pa.Array) -> pa.Array:
        text_ids, term_ids, counts = _count_selected_terms(
            self.deobfuscator.restore_words(texts), list(self.hazards)
        )
        text_hazards = np.bincount(
            text_ids,
            counts * np.array(list(self.hazards.values()))[term_ids],
            len(texts),
        )
        return pa.array(-np.expm1(-self.background - text_hazards))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability (0 to 1) that the full deobfuscated `text` is toxic.

    Null or empty text gets the same low score as any text with no known terms. The score depends
    only on the text, so duplicates score identically. Empty input returns an empty result.
    """
    return docs.withColumn("score", map_texts(model.score_texts, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    return docs.filter(map_texts(model.score_texts, "double") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    edit_costs: EditCosts = EditCosts(),
) -> ToxicityModel:
    """Fit the character model on all of `docs` and the classifier on the labelled documents.

    `labels` has `doc_id` and `toxic` (0 or 1). The classifier is fitted on a hash-based sample of
    at most `max_examples` labelled ids and keeps up to `max_terms` of the most predictive terms.

    Labels with a null id, a null value or no matching document are ignored. An id with conflicting
    labels is treated as toxic. Texts that share an id share its label. If there are no toxic
    examples, no terms are learned and every text scores near zero.
    """
    with limit_arrow_batch_size(docs.sparkSession), staging_scope(docs.sparkSession):
        deobfuscator = Deobfuscator(fit_character_model(docs), edit_costs)
        sampled_labels = stage(
            labels.select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
            .groupBy("doc_id")
            .agg(F.bool_or("toxic").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = stage(
            docs.select("doc_id", "text")
            .join(broadcast_if_small(sampled_labels), "doc_id")
            .select(
                F.xxhash64("doc_id").alias("example"),
                "toxic",
                deobfuscator.restored_text().alias("text"),
            )
        )
        terms = _select_toxic_terms(examples, max_terms)
        toxic_words = frozenset(term[:-1] for term in terms if term.endswith(" "))
        benign_affixes = _collect_benign_affixes(examples, toxic_words)
        term_counts = (
            examples.mapInArrow(
                partial(_count_example_terms, terms), _TERM_COUNT_SCHEMA
            )
            .groupBy("example", "toxic", "term")
            .agg(F.max("uses").alias("uses"))
            .toArrow()
            .sort_by([("example", "ascending"), ("term", "ascending")])
        )
    *hazards, background = _fit_hazards(term_counts, len(terms)).tolist()
    deobfuscator = replace(deobfuscator, watched=toxic_words, ordinary=benign_affixes)
    return ToxicityModel(
        deobfuscator, dict(zip(terms, hazards, strict=True)), background
    )


def _index_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the indices of each distinct (text, word) pair.

    Leading and trailing non-letters are stripped from each word.
    """
    words = Words.of(texts)
    stripped = pc.replace_substring_regex(
        words.distinct, r"^\PL+|\PL+$", ""
    ).dictionary_encode()
    text_ids, word_ids, _ = _count_pairs(
        words.owners, stripped.indices.to_numpy()[words.codes]
    )
    return stripped.dictionary, text_ids, word_ids


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    pairs, counts = tally(first << 32 | second)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Return each word's terms: the whole word with a trailing space, and its prefixes."""
    lengths = pc.utf8_length(words).to_numpy()
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    ids_by_length = [
        np.flatnonzero(lengths >= length) for length in (1, *_PREFIX_LENGTHS)
    ]
    terms = [
        pc.binary_join_element_wise(words.take(ids_by_length[0]), space, separator)
    ] + [
        pc.utf8_slice_codeunits(words.take(eligible_ids), 0, length)
        for length, eligible_ids in zip(_PREFIX_LENGTHS, ids_by_length[1:], strict=True)
    ]
    word_ids = np.concatenate(ids_by_length)
    terms_by_word = pa.concat_arrays(terms).take(np.argsort(word_ids, kind="stable"))
    return to_list_array(
        terms_by_word, lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
    )


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the indices and count of each (text, term) pair."""
    words, text_ids, word_ids = _index_words(texts)
    terms_by_word = _extract_terms(words)
    terms = terms_by_word.values.dictionary_encode()
    term_lists = to_list_array(terms.indices, terms_by_word.offsets.to_numpy()).take(
        word_ids
    )
    return terms.dictionary, *_count_pairs(
        text_ids[term_lists.value_parent_indices()], flatten_lists(term_lists)
    )


def _count_selected_terms(texts: Words, chosen: list[str]) -> tuple[np.ndarray, ...]:
    """Return the indices and count of each (text, term) pair for the terms in `chosen`.

    Each distinct word is checked once, and only matching words are mapped back to their texts.
    """
    words, token_ids, word_ids = _index_words(texts.distinct)
    terms = _extract_terms(words)
    term_ids = pc.index_in(terms.values, pa.array(chosen, words.type))
    parent_word_ids = (
        terms.value_parent_indices().filter(term_ids.is_valid()).to_numpy()
    )
    terms_per_word = np.bincount(parent_word_ids, minlength=len(words))

    has_term = terms_per_word[word_ids] > 0
    words_per_token = np.bincount(token_ids[has_term], minlength=len(texts.distinct))
    positions = np.flatnonzero((words_per_token > 0)[texts.codes])
    matches = to_list_array(
        word_ids[has_term], lengths_to_offsets(words_per_token)
    ).take(texts.codes[positions])
    match_text_ids = texts.offsets.searchsorted(positions, side="right") - 1
    text_ids, word_ids, _ = _count_pairs(
        match_text_ids[matches.value_parent_indices()], flatten_lists(matches)
    )

    term_lists = to_list_array(
        term_ids.drop_null(), lengths_to_offsets(terms_per_word)
    ).take(word_ids)
    return _count_pairs(
        text_ids[term_lists.value_parent_indices()], flatten_lists(term_lists)
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms that occur mostly in toxic texts, at a statistically significant rate."""
    partial_counts = stage(
        examples.mapInArrow(
            _count_document_frequencies, "term string, toxic bigint, texts bigint"
        )
    )
    toxic_total, total = partial_counts.agg(F.sum("toxic"), F.sum("texts")).first()
    if not toxic_total or toxic_total == total:
        return []
    base_rate = toxic_total / total
    toxic_count = F.col("toxic")
    benign_count = F.col("texts") - F.col("toxic")
    toxic_rate = toxic_count / F.col("texts")
    log_likelihood_ratio = toxic_count * F.ln(toxic_rate / base_rate) + F.coalesce(
        benign_count * F.ln((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    top_terms = (
        partial_counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
        .filter(
            (toxic_rate > (1 + base_rate) / 2) & (log_likelihood_ratio > _MIN_EVIDENCE)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _collect_benign_affixes(
    examples: DataFrame, words: frozenset[str]
) -> frozenset[str]:
    """Return prefixes and suffixes of `words` that occur as standalone words in benign texts."""
    splits = [(word[:i], word[i:]) for word in words for i in range(1, len(word))]
    affixes = {affix for split in splits for affix in split}

    def find_affixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES // 2):
            vocab, _, _ = _index_words(chunk["text"])
            yield pa.record_batch(
                {"part": vocab.filter(pc.is_in(vocab, pa.array(affixes, vocab.type)))}
            )

    matches = examples.filter(~F.col("toxic")).mapInArrow(find_affixes, "part string")
    return frozenset(row.part for row in matches.distinct().collect())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES // 2):
        terms, text_ids, term_ids, _ = _count_terms(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        toxic_counts = np.bincount(term_ids[is_toxic], minlength=len(terms))
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "texts": np.bincount(term_ids)}
        )


_TERM_COUNT_SCHEMA = "example bigint, toxic boolean, term bigint, uses bigint"


def _count_example_terms(
    chosen: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-example counts of the `chosen` terms, plus a final background term with count 1."""
    for chunk in iter_chunks(batches, CHUNK_BYTES // 2):
        text_ids, term_ids, counts = _count_selected_terms(
            Words.of(chunk["text"]), chosen
        )
        all_text_ids = np.arange(len(chunk))
        yield (
            chunk.select(["example", "toxic"])
            .take(np.append(text_ids, all_text_ids))
            .append_column(
                "term", np.append(term_ids, np.full_like(all_text_ids, len(chosen)))
            )
            .append_column("uses", np.append(counts, np.ones_like(all_text_ids)))
        )


def _fit_hazards(term_counts: pa.Table, num_terms: int) -> np.ndarray:
    """Fit hazards by expectation maximisation, attributing each toxic label to the text's terms.

    The hazard of a term that only co-occurs with stronger predictors decays with each iteration.
    This suppresses the benign words of a heavily duplicated toxic text.
    """
    _, example_ids = np.unique(term_counts["example"].to_numpy(), return_inverse=True)
    is_toxic, term_ids, counts = (
        term_counts[name].to_numpy() for name in ("toxic", "term", "uses")
    )
    exposure = np.bincount(term_ids, counts, num_terms + 1) + 1
    example_ids = example_ids[is_toxic]
    term_ids = term_ids[is_toxic]
    counts = counts[is_toxic]
    hazards = np.full(num_terms + 1, 0.1)
    for _ in range(_EM_ITERATIONS):
        toxic_probs = -np.expm1(-np.bincount(example_ids, counts * hazards[term_ids]))
        hazards = (
            hazards
            * np.bincount(term_ids, counts / toxic_probs[example_ids], num_terms + 1)
            / exposure
        )
    return hazards
