"""Prefilter token windows that occur on too few of a host's pages, using a few bits per window.

Most windows occur on only one page, and their hashes would be larger than the pages themselves.
Each hash is therefore mapped to one of the host's cells, and each shard sends only its sorted,
delta-encoded cells. Identical windows share a cell, so a cell's page count is an upper bound for
every window in it and there are no false negatives. Collisions can let rare windows through; the
exact count removes these false positives.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeflow.llm.batches import is_group_start
from tradeflow.llm.window_counts import rows_to_table

CELLS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "cells": pa.binary(),
    }
)

_CELLS_PER_BUCKET = 1 << 25
# The number of deltas and the Rice parameter (the bit width of each remainder).
_HEADER_FORMAT = "<IB"


def find_occupied_cells(
    host: str,
    shard: int,
    num_cells: int,
    hashes: np.ndarray,
    page_ids: np.ndarray,
    min_pages: int,
) -> pa.Table:
    """Map window hashes to cells and return the occupied ones as a `CELLS_SCHEMA` row per bucket.

    A cell is listed once per distinct page, capped at the ``min_pages`` needed to be frequent.
    """
    num_pages = page_ids.max(initial=0) + 1
    cell_page_keys = np.sort(_hashes_to_cells(hashes, num_cells) * num_pages + page_ids)
    cells = cell_page_keys[is_group_start(cell_page_keys)] // num_pages
    cells = np.delete(cells, _find_run_starts(cells, min_pages + 1))
    buckets, cell_offsets = np.divmod(cells, _CELLS_PER_BUCKET)
    starts = np.flatnonzero(is_group_start(buckets))
    partitions = zip(buckets[starts].tolist(), np.split(cell_offsets, starts[1:]))
    return rows_to_table(
        [
            (host, bucket, shard, _rice_encode(offsets))
            for bucket, offsets in partitions
        ],
        CELLS_SCHEMA,
    )


def filter_frequent_cells(requests: pa.Table, min_pages: int) -> pa.Table:
    """Filter a bucket's `CELLS_SCHEMA` rows to cells that reach ``min_pages`` across all shards."""
    cells_by_shard = [_rice_decode(packed) for packed in requests["cells"].to_pylist()]
    all_cells = np.concatenate(cells_by_shard)
    all_cells.sort()
    is_frequent = np.zeros(all_cells[-1] + 1, bool)
    is_frequent[all_cells[_find_run_starts(all_cells, min_pages)]] = True
    frequent_by_shard = [
        cells[is_frequent[cells] & is_group_start(cells)] for cells in cells_by_shard
    ]
    responses = requests.drop_columns("cells").filter(
        [len(cells) > 0 for cells in frequent_by_shard]
    )
    encoded_cells = pa.array(
        [_rice_encode(cells) for cells in frequent_by_shard if len(cells)], pa.binary()
    )
    return responses.append_column("cells", encoded_cells)


def is_in_frequent_cell(
    responses: pa.Table, num_cells: int, hashes: np.ndarray
) -> np.ndarray:
    """Flag a shard's potentially frequent windows, given its rows from `filter_frequent_cells`."""
    cells = [
        _rice_decode(packed).astype(np.int64) + bucket * _CELLS_PER_BUCKET
        for bucket, packed in zip(
            responses["bucket"].to_pylist(), responses["cells"].to_pylist()
        )
    ]
    is_candidate = pc.is_in(
        _hashes_to_cells(hashes, num_cells), pa.chunked_array(cells, pa.int64())
    )
    return is_candidate.to_numpy(zero_copy_only=False)


def _hashes_to_cells(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return (hashes % np.uint64(num_cells)).astype(np.int64)


def _find_run_starts(sorted_values: np.ndarray, length: int) -> np.ndarray:
    """Return every index at which ``length`` consecutive equal values start."""
    end_values = sorted_values[length - 1 :]
    return np.flatnonzero(sorted_values[: len(end_values)] == end_values)


def _rice_encode(sorted_values: np.ndarray) -> bytes:
    """Rice-encode the deltas: all remainders in binary, followed by all quotients in unary."""
    deltas = np.diff(sorted_values, prepend=0).astype(np.int32)
    width = int(deltas.mean() / 2).bit_length()
    bit_planes = [(deltas & (1 << bit)) > 0 for bit in range(width)]
    ends = np.cumsum((deltas >> width) + 1)
    unary_bits = np.zeros(ends[-1], bool)
    unary_bits[ends - 1] = True
    bits = np.packbits(np.concatenate([*bit_planes, unary_bits]))
    return struct.pack(_HEADER_FORMAT, len(deltas), width) + bits.tobytes()


def _rice_decode(packed: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    ends = np.flatnonzero(bits[count * width :].view(bool))
    deltas = (np.diff(ends, prepend=-1) - 1).astype(np.int32) << width
    for bit, bit_plane in enumerate(bits[: count * width].reshape(width, count)):
        deltas |= bit_plane.astype(np.int32) << bit
    return np.cumsum(deltas, dtype=np.int32)
