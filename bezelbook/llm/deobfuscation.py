"""Deobfuscate leetspeak, letter spacing and repeated characters with a noisy-channel model.

The observed text is modeled as the intended text with look-alike substitutions, inserted separators
and repeated letters. The candidate corrections form a lattice over the observed characters. Viterbi
decoding finds the most likely path given the edit costs and a character language model.
"""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bezelbook.llm.frames import sanitize_text
from bezelbook.llm.words import (
    Words,
    iter_chunks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)

# Digits and special characters, mapped to the letters they commonly replace.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = " .-_*"

# Model alphabet: a-z, then one class each for non-ASCII, digits, punctuation and whitespace.
_FOREIGN, _DIGIT, _SIGN, _SPACE, _SYMBOLS = range(26, 31)
_NGRAM_ORDER = 4
_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)
_WORD_START = _STATES - 1
_BEAM_THRESHOLD = 12.0

# Match words whose lattice has multiple paths: a look-alike next to a letter, separators between
# letters or between single look-alikes, or the same letter three times in a row.
_LOOK_ALIKE = f"[{''.join(LOOK_ALIKES)}]"
_LETTER = rf"(\pL|{_LOOK_ALIKE})"
_GAP = f"[{SEPARATORS.replace('-', '')}-]+"
_OBFUSCATION_PATTERN = "|".join(
    [
        rf"\pL{_LOOK_ALIKE}|{_LOOK_ALIKE}\pL",
        rf"\pL{_GAP}{_LETTER}|{_LOOK_ALIKE}{_GAP}\pL",
        rf"(^|\PL)({_LETTER}{_GAP}){{2}}{_LETTER}",
        *(letter * 3 for letter in ascii_lowercase),
    ]
)
# Double letters are common, so only flag those that cost more than this many nats.
_RARE_DOUBLE_LETTER_COST = 6.0
_DOUBLE_LETTER_PATTERN = "|".join(letter * 2 for letter in ascii_lowercase)
_SINGLE_LETTER_PATTERN = rf"^\pP*{_LETTER}\pP*$"
_MIN_SPACED_LETTERS = 3
# Characters where the lattice can branch: look-alikes, separators and repeats.
_BRANCH_POINT_PATTERN = re.compile(
    rf"{_LOOK_ALIKE}|[{re.escape(SEPARATORS)}]|(?<=(.))\1", re.DOTALL
)


def _char_to_symbol(char: str) -> int:
    if not char.isascii():
        return _FOREIGN
    if char in ascii_lowercase:
        return ascii_lowercase.index(char)
    return _DIGIT if char in digits else _SPACE if char in whitespace else _SIGN


_BYTE_SYMBOLS = bytes(_char_to_symbol(chr(byte)) for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type, in nats."""

    look_alike: float = 1.5
    separator: float = 0.7
    repeat: float = 1.0


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model on all texts and return negative log probabilities.

    Counts are smoothed by Witten-Bell interpolation. The table has a fixed size of 30 ** 4.
    """
    ngram_counts = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(_count_ngrams, "gram int, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()

    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + n_types * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probs).astype(np.float32).ravel()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for chunk in iter_chunks(batches):
        words = Words.of(pc.utf8_lower(chunk["text"]))
        ngrams, ngrams_per_word = _encode_ngrams(words.distinct)
        word_counts = np.bincount(words.codes, minlength=len(ngrams_per_word))
        counts += np.bincount(
            ngrams, np.repeat(word_counts, ngrams_per_word), len(counts)
        ).astype(np.int64)
    # Ignore n-grams ending in two spaces, which are only padding before the next word.
    counts.reshape(-1, _SYMBOLS, _SYMBOLS)[:, _SPACE, _SPACE] = 0
    observed = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed.astype(np.int32), "count": counts[observed]}
    )


def _encode_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated n-gram ids of all words and the number of n-grams per word."""
    padding = b" " * (_NGRAM_ORDER - 1)
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    padded = padding.join([b"", *word_bytes, b""])
    symbols = np.frombuffer(
        padded.translate(_BYTE_SYMBOLS, _CONTINUATION_BYTES), np.uint8
    )
    ngrams = np.zeros(len(symbols) - len(padding), np.int32)
    for offset in range(_NGRAM_ORDER):
        ngrams = ngrams * _SYMBOLS + symbols[offset : offset + len(ngrams)]
    return ngrams, pc.utf8_length(words).to_numpy() + len(padding)


@dataclass(frozen=True)
class Deobfuscator:
    """Deobfuscates text using the costs from `fit_character_model` and the channel's edit costs.

    A character model cannot distinguish a split word from two separate words. Adjacent tokens other
    than single letters are therefore merged only if they form a word in `watched` and the first and
    last tokens are not both in `ordinary`.
    """

    costs: np.ndarray
    channel: EditCosts = EditCosts()
    watched: frozenset[str] = frozenset()
    ordinary: frozenset[str] = frozenset()

    def restored_text(self) -> Column:
        """Return the `text` column deobfuscated, lowercased and with whitespace normalized."""
        return map_texts(self.restore, "string")

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the texts deobfuscated, lowercased and with whitespace normalized."""
        words = self.restore_words(texts)
        space = pa.scalar(" ", texts.type)
        return pc.binary_join(
            to_list_array(words.distinct.take(words.codes), words.offsets), space
        )

    def restore_words(self, texts: pa.Array) -> Words:
        """Tokenize the texts and decode each distinct word that may be obfuscated.

        A run of spaced letters remains one token, even if decoding keeps some of its spaces.
        """
        words = _join_spaced_letters(Words.of(pc.utf8_lower(texts)))
        is_suspect = pa.array(self._suspects(words.distinct))
        decoded = [
            self.decode(token)
            for token in words.distinct.filter(is_suspect).to_pylist()
        ]
        vocab = pc.replace_with_mask(
            words.distinct, is_suspect, pa.array(decoded, texts.type)
        )
        return self._join_split_words(Words(vocab, words.codes, words.offsets))

    def decode(self, token: str) -> str:
        """Return the lowest-cost decoding of a lowercase word or run of spaced letters.

        All paths share a prefix up to the first branch point, so the search starts at that point's
        n-gram context.
        """
        branch = _BRANCH_POINT_PATTERN.search(token)
        prefix_len = (
            max(branch.start() - (_NGRAM_ORDER - 1), 0) if branch else len(token)
        )
        return token[:prefix_len] + self._viterbi(token[prefix_len:])

    def _viterbi(self, token: str) -> str:
        """Run Viterbi decoding with beam pruning, using the last three symbols as the state.

        Each state stores its best path as a linked list, so runtime is linear in the token length.
        """
        costs = self.costs.data
        paths: dict[int, tuple[float, tuple | None]] = {_WORD_START: (0.0, None)}
        for arcs in self.lattice(token):
            beam_cutoff = min([cost for cost, _ in paths.values()]) + _BEAM_THRESHOLD
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, backpointer) in paths.items():
                if cost > beam_cutoff:
                    continue
                for char, edit_cost in arcs:
                    total_cost, next_state = cost + edit_cost, state
                    if char:
                        symbol = _BYTE_SYMBOLS[min(ord(char), 255)]
                        ngram = state * _SYMBOLS + symbol
                        total_cost += costs[ngram]
                        next_state = (
                            _WORD_START if symbol == _SPACE else ngram % _STATES
                        )
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = (total_cost, (char, backpointer))
            paths = next_paths

        best_state = min(
            paths, key=lambda state: paths[state][0] + costs[state * _SYMBOLS + _SPACE]
        )
        chars, backpointer = [], paths[best_state][1]
        while backpointer:
            char, backpointer = backpointer
            chars.append(char)
        return "".join(reversed(chars))

    def lattice(self, token: str) -> Iterator[list[tuple[str, float]]]:
        """Yield each character's (output, cost) arcs. An empty output is a deletion."""
        for i, char in enumerate(token):
            arcs = [(char, 0.0)]
            if char in LOOK_ALIKES:
                arcs += [
                    (letter, self.channel.look_alike) for letter in LOOK_ALIKES[char]
                ]
            if char in SEPARATORS and 0 < i < len(token) - 1:
                arcs.append(("", self.channel.separator))
            elif i > 0 and char == token[i - 1]:
                arcs.append(("", self.channel.repeat))
            yield arcs

    def _join_split_words(self, words: Words) -> Words:
        """Merge token spans that decode to a watched word, using leftmost-longest matching."""
        decode = cache(self.decode)
        merged = []
        last_end = 0
        codes = words.codes.copy()
        keep_mask = np.ones(len(words.codes), bool)
        spans = sorted(
            _find_split_word_spans(words, self.watched),
            key=lambda span: (span[0], -span[1]),
        )
        for start, end in spans:
            tokens = words.distinct.take(words.codes[start:end]).to_pylist()
            if (
                start < last_end
                or {tokens[i].strip(punctuation) for i in (0, -1)} <= self.ordinary
            ):
                continue
            decoded = decode(" ".join(tokens))
            if decoded.strip(punctuation) in self.watched:
                codes[start], keep_mask[start + 1 : end] = (
                    len(words.distinct) + len(merged),
                    False,
                )
                merged.append(decoded)
                last_end = end
        if not merged:
            return words
        vocab = pa.concat_arrays(
            [words.distinct, pa.array(merged, words.distinct.type)]
        )
        return Words(
            vocab, codes[keep_mask], lengths_to_offsets(keep_mask)[words.offsets]
        )

    def _suspects(self, words: pa.Array) -> np.ndarray:
        is_suspect = _regex_mask(words, _OBFUSCATION_PATTERN)
        doubled_indices = np.flatnonzero(_regex_mask(words, _DOUBLE_LETTER_PATTERN))
        ngrams, ngrams_per_word = _encode_ngrams(words.take(doubled_indices))
        prev, last = np.divmod(ngrams % _SYMBOLS**2, _SYMBOLS)
        is_rare_double = (
            (last == prev)
            & (last < _FOREIGN)
            & (self.costs[ngrams] > _RARE_DOUBLE_LETTER_COST)
        )
        is_suspect[np.repeat(doubled_indices, ngrams_per_word)[is_rare_double]] = True
        return is_suspect


def _regex_mask(words: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)


def _find_split_word_spans(
    words: Words, targets: frozenset[str]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each multi-token span in a text that concatenates to a target word."""

    def is_in(values: pa.Array, value_set: Collection[str]) -> np.ndarray:
        return pc.is_in(values, pa.array(value_set, values.type)).to_numpy(
            zero_copy_only=False
        )

    prefixes = {word[:size] for word in targets for size in range(1, len(word))}
    stripped = pc.utf8_trim(words.distinct, punctuation)
    empty_sep = pa.scalar("", words.distinct.type)
    starts = np.flatnonzero(is_in(stripped, prefixes)[words.codes])
    candidates, length = stripped.take(words.codes[starts]), 1
    while len(starts):
        text_ends = words.offsets[words.offsets.searchsorted(starts, side="right")]
        can_extend = is_in(candidates, prefixes) & (starts + length < text_ends)
        starts = starts[can_extend]
        next_tokens = stripped.take(words.codes[starts + length])
        candidates = pc.binary_join_element_wise(
            candidates.filter(can_extend), next_tokens, empty_sep
        )
        length += 1
        yield from (
            (start, start + length)
            for start in starts[is_in(candidates, targets)].tolist()
        )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of three or more single letters in a text into one token, keeping spaces."""
    positions = np.flatnonzero(
        _regex_mask(words.distinct, _SINGLE_LETTER_PATTERN)[words.codes]
    )
    is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, words.offsets
    )
    lengths = np.diff(np.flatnonzero(is_run_start), append=len(positions))
    in_spaced_run = np.repeat(lengths >= _MIN_SPACED_LETTERS, lengths)
    letters = words.distinct.take(words.codes[positions[in_spaced_run]])
    runs = to_list_array(
        letters, lengths_to_offsets(lengths[lengths >= _MIN_SPACED_LETTERS])
    )
    merged = pc.binary_join(runs, pa.scalar(" ", letters.type))

    codes = words.codes.copy()
    keep_mask = np.ones(len(words.codes), bool)
    codes[positions[in_spaced_run & is_run_start]] = len(words.distinct) + np.arange(
        len(merged)
    )
    keep_mask[positions[in_spaced_run & ~is_run_start]] = False
    vocab = pa.concat_arrays([words.distinct, merged])
    return Words(vocab, codes[keep_mask], lengths_to_offsets(keep_mask)[words.offsets])
