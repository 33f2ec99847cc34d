"""WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Greedy longest-match tokenisation backtracks whenever a match fails. To avoid this, each node in
the vocabulary trie stores the number of pieces to emit on failure and a failure link to the node
for the remaining suffix. Each character is read once, and the pieces themselves are never
materialised.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from bezelbook.llm.frames import pack_row, unpack_row
from bezelbook.llm.words import Words, map_texts, lengths_to_offsets

CONTINUATION_PREFIX = "##"

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
# A word is one punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^{_PUNCTUATION}\p{{White_Space}}]+")
_COUNT_COLUMNS = ("n_tokens", "n_words", "n_unknown")


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_tokens`, `n_words` and `n_unknown` for each text using a WordPiece vocabulary.

    Continuation pieces start with `##`. Words are split on whitespace, and each punctuation mark
    is a separate word. Matching is case-sensitive, with no word length limit. A word that cannot be
    matched greedily counts as one unknown token. Null and empty texts have zero counts. Rows are
    processed independently, regardless of ids or duplicates. Empty input returns an empty result.
    """
    counter = WordPieceCounter(vocabulary)
    counts = map_texts(
        counter.count_texts, ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    )
    return unpack_row(
        pack_row(docs, counts=counts).select("row", "counts.*"), *_COUNT_COLUMNS
    )


def load_sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format, excluding special and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    )
    return [
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
        if piece.strip("▁")
    ]


class WordPieceCounter:
    """Count WordPiece tokens using a vocabulary trie with failure links and failure pop counts."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)

    def count_word(self, word: str) -> int | None:
        """Return the number of pieces in a word, or None if greedy matching fails."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, num_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                num_pieces = num_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return None
            node = children[node][character]
        while node > _WORD_REST:
            num_pieces = num_pieces + pop_counts[node]
            node = failure_links[node]
        return None if node == _NOWHERE else num_pieces

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return the token, word and unknown word counts for each text."""
        words = Words.of(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._count_spelling, distinct_words),
            (np.int64, 3),
            len(distinct_words),
        )
        totals = [
            np.diff(lengths_to_offsets(column[words.codes])[words.offsets])
            for column in counts.T
        ]
        return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

    def _count_spelling(self, raw_word: str) -> tuple[int, int, int]:
        words = [raw_word] if raw_word.isalnum() else _WORD.findall(raw_word)
        num_tokens = num_unknown = 0
        for word in words:
            num_pieces = self.count_word(word)
            num_tokens += num_pieces or 1
            num_unknown += num_pieces is None
        return num_tokens, len(words), num_unknown

    def _insert(self, piece: str) -> int:
        node = _WORD_REST if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since each depends on the links of shallower nodes."""
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_REST, 1
                    continue
                fallback = self._failure[parent]
                pop_count = self._popped[parent]
                while (
                    fallback != _NOWHERE and character not in self._children[fallback]
                ):
                    pop_count = pop_count + self._popped[fallback]
                    fallback = self._failure[fallback]
                if fallback != _NOWHERE:
                    self._failure[node] = self._children[fallback][character]
                    self._popped[node] = pop_count
