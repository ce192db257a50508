"""Vectorised text helpers that split and hash a whole batch of texts as a single array."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.batches import rebatch_by_text_size
from tradeflow.session import ensure_parallelism

# An odd multiplier with well-mixed bits (2^64 over the golden ratio), and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def sanitise_text(column: str) -> Column:
    """Cast to a string that Python can decode: null becomes empty and invalid UTF-8 U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitised ``text``, partitioned to use all cores."""
    return ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), sanitise_text("text").alias("text"))
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str
) -> Column:
    """Apply ``func`` to the sanitised column as an Arrow UDF, in chunks of bounded size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(chunk["text"]) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitise_text(column))


def is_letter(character: str) -> bool:
    """Return whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the bytes and n + 1 offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    _, offsets_buffer, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(padded) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that any subset of their bits can be used as a hash."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(_BASE)
    return hashes ^ (hashes >> 29)


class CodePoints:
    """The concatenated code points of a batch of texts, with a space after each text."""

    def __init__(self, texts: pa.Array) -> None:
        data, _ = concat_text_bytes(texts)
        self.points = np.frombuffer(
            str(data, "utf-8").encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        self.bounds = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1))
        self._present = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        table = np.zeros(self._present[-1] + 1, dtype)
        table[self._present] = [
            func(chr(code_point)) for code_point in self._present.tolist()
        ]
        return table[self.points]

    def text_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)

    def span_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a case-insensitive rolling hash function that takes span start and end offsets."""
        lower = self.mapped(lambda character: ord(character.lower()[0]), np.uint64)
        powers = np.cumprod(np.full(len(lower), _BASE, np.uint64))
        inverse_powers = np.cumprod(np.full(len(lower), _INVERSE_BASE, np.uint64))
        prefix_sums = np.append(np.uint64(0), np.cumsum(lower * powers))
        return lambda starts, ends: mix_hashes(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
