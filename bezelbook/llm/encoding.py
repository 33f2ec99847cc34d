"""Tokenize texts with the tokenizers library, caching token IDs per word."""

import json
import os
from collections.abc import Callable
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bezelbook.llm.words import to_list_array, lengths_to_offsets

_REMEMBERED_WORDS = 2_000_000

# Lookup table by byte value: True if no UTF-8 whitespace character starts with that byte.
_STARTS_VISIBLE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])
_IS_PUNCTUATION_OR_NEWLINE = np.array(
    [chr(byte) in f"{punctuation}\n" for byte in range(256)]
)

Encoder = Callable[[pa.Array], pa.ListArray]


def make_encoder(tokenizer_json: str) -> Encoder:
    """Build a function that maps texts to token IDs from a tokenizer's JSON definition.

    No special tokens are added, and special-token strings in the input are encoded as plain text,
    so a document cannot inject an end-of-text token. Truncation and padding are disabled.
    """
    # Spark already runs one task per core, so a thread pool per task would only use more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level_bpe(json.loads(tokenizer_json)):
        return _WordCache(tokenizer).encode
    return lambda texts: to_list_array(*_encode(tokenizer, texts))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    offsets = lengths_to_offsets(
        np.fromiter(map(len, encodings), np.int64, len(encodings))
    )
    token_ids = chain.from_iterable(encoding.ids for encoding in encodings)
    return np.fromiter(token_ids, np.int32, offsets[-1]), offsets


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never span words."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


class _WordCache:
    """Encoder that splits texts at guaranteed token boundaries and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.append(
            _word_start_mask(data) | _trailing_punctuation_mask(data), True
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = _strings(data, offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[offsets.searchsorted(text_offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of the given distinct words, encoding and caching any misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first are the most frequent.
            retained = slice(_REMEMBERED_WORDS // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        # Arrow's default memory pool would retain the old buffers each time the cache grows.
        pool = pa.system_memory_pool()
        self._words = pa.concat_arrays([self._words, new_words], pool)
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)], pool)
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated runs for speed, then split the token IDs by byte offset."""
        data, offsets = _get_bytes_and_offsets(words)
        continues_run = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_run[:1] = False
        ids, _ = _encode(
            self._tokenizer, _strings(data, offsets[np.append(~continues_run, True)])
        )
        return to_list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by a character known not to be whitespace."""
    mask = np.zeros(len(data), bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = _STARTS_VISIBLE[data[space_indices + 1]]
    return mask


def _trailing_punctuation_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the punctuation and newline bytes that follow an ASCII letter."""
    mask = np.zeros(len(data), bool)
    preceding_indices = np.flatnonzero(_IS_PUNCTUATION_OR_NEWLINE[data[1:]])
    mask[preceding_indices + 1] = _IS_LETTER[data[preceding_indices]]
    return mask


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their zero-based offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
