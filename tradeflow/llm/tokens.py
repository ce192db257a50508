"""Encode texts with a Hugging Face tokenizer file, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tradeflow.llm.batches import concat_ranges
from tradeflow.llm.texts import concat_text_bytes

MAX_KNOWN_WORDS = 1 << 20

_STOPS = "!#$%&*,.:;?"
_IS_SPACE, _IS_STOP = (
    np.isin(np.arange(256), [*chars.encode()]) for chars in (" \t\r\n", _STOPS)
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
# Sample text used to detect whether whitespace, case or context affects a word's tokens.
_PROBE = (
    " The cat,  the Cat's HAT.\n\nIt costs 12.50, or so...\tÉté,\r\nüber.Alles \u0301x "
    f"{_LATIN_LETTERS} {'a'.join(_STOPS)} a{_STOPS} "
)


class Encoder:
    """Encodes whole texts without adding special tokens.

    Uncased tokenizers that work word by word give a word the same ids regardless of context. For
    those, words are looked up in a bounded cache, and uncached words of plain Latin letters go
    directly to the tokenizer's model. Other tokenizers fall back to encoding the full text. Both
    paths produce the same ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs a task on every core; tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        if hasattr(self._model, "_resize_cache"):
            # The model's internal word cache outlives it, so each task would leak worker memory.
            self._model._resize_cache(0)
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS
        }
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE + " ".join(added_tokens)
        per_word_ids, _ = self._encode_words(pa.array([probe]))
        self.works_by_word = per_word_ids.tolist() == self._ids_of_text(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.works_by_word:
            return self._encode_words(texts)
        return _flatten_encodings(map(self._ids_of_text, texts.to_pylist()))

    def _spelling(self, letter: str) -> str:
        """Return the letter after applying the tokenizer's normalizer and pre-tokenizer."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)[0][0]
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ids_of_word(self, word: str) -> list[int]:
        if word.strip(_LATIN_LETTERS):
            return self._ids_of_text(word)
        return [
            token.id for token in self._model.tokenize(word.translate(self._spellings))
        ]

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _words(texts)
        words = words.dictionary_encode()
        cache_indices = self._places(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._bounds[cache_indices]
        counts = self._bounds[cache_indices + 1] - starts
        offsets = np.append(0, np.cumsum(counts))
        ids = self._ids[concat_ranges(starts, counts)]
        id_lists = pa.LargeListArray.from_arrays(offsets, ids).take(word_indices)
        return id_lists.flatten().to_numpy(), np.diff(
            id_lists.offsets.to_numpy()[first_word_indices]
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._words) > MAX_KNOWN_WORDS:
            self._forget()
        words = pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
        words = words.dictionary_encode()
        matches = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, counts = _flatten_encodings(
            map(self._ids_of_word, new_words.to_numpy(zero_copy_only=False))
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(counts))
        self._ids = np.append(self._ids, ids)
        return cache_indices[words.indices.to_numpy()]


def _flatten_encodings(encodings: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    id_lists = list(encodings)
    return np.fromiter(chain(*id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before any `_STOPS` punctuation that follows an ASCII letter.

    Returns the words, and the index of each text's first word followed by the total word count.
    """
    data, text_offsets = concat_text_bytes(texts)
    # All delimiters have byte values below "A", so only those bytes need to be checked.
    candidates = np.flatnonzero(data < ord("A"))
    is_word = np.ones(len(data), bool)
    is_word[candidates[_IS_SPACE[data[candidates]]]] = False
    is_start = is_word & ~np.roll(is_word, 1)
    punct_positions = candidates[_IS_STOP[data[candidates]]]
    is_start[punct_positions[_IS_ASCII_LETTER[data[punct_positions - 1]]]] = True
    word_bytes = data[is_word]
    word_offsets = np.append(np.flatnonzero(is_start[is_word]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words, np.searchsorted(np.flatnonzero(is_start), text_offsets)
