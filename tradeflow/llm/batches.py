"""Helpers for processing a task's Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_BYTES_PER_CHUNK = 1 << 19


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``sizes``, each exceeding ``limit`` by at most one item."""
    if len(sizes):
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = _TEXT_BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first item and wherever any of ``keys`` changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start
