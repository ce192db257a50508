"""Count how many of a host's pages contain each token window, aggregated across its shards.

Each shard partitions the 64-bit hashes of its distinct, potentially frequent windows into buckets.
Each bucket sums the page counts and returns the totals to the shards. Windows are shuffled as
packed binary, since there can be as many windows as words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tradeflow.llm.batches import is_group_start
from tradeflow.llm.texts import mix_hashes

# Per window: its starting slot, its overall page count, and its page count in that slot.
OCCURRENCE_DTYPE = np.dtype([("slot", "<u4"), ("pages", "<i4"), ("slot_pages", "<i4")])
REQUEST_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "hashes": pa.binary(),
        "sightings": pa.binary(),
    }
)
RESPONSE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "keys": pa.binary(),
        "totals": pa.binary(),
    }
)

_TOTAL_DTYPE = np.dtype([("pages", "<i8"), ("slot_pages", "<i8")])
# Hashing is vectorised, 8 bytes at a time, for words up to this size; longer ones use a loop.
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_words(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Hash each slice of ``text`` between consecutive ``offsets``."""
    uint64_view = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
    lengths = np.diff(offsets)
    hashes, pending = mix_hashes(lengths.astype(np.uint64)), np.arange(len(lengths))
    for bytes_read in range(0, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - bytes_read
        chunk = (
            uint64_view[offsets[pending] + bytes_read]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix_hashes(mix_hashes(hashes[pending] ^ chunk))
        pending = pending[remaining > 8]
    long_words = (text[offsets[i] : offsets[i + 1]] for i in pending.tolist())
    hashes[pending] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return hashes


def hash_windows(token_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` tokens starting at each position, truncating windows at the end."""
    hashes, current_size = token_hashes.copy(), 1
    while step := min(current_size, max(window_size - current_size, 0)):
        hashes[:-step] = (
            mix_hashes(hashes[:-step] + np.uint64(current_size)) + hashes[step:]
        )
        current_size += step
    return hashes


def build_bucket_requests(
    host: str, shard: int, num_buckets: int, hashes: np.ndarray, occurrences: np.ndarray
) -> pa.Table:
    """Hash-partition a shard's windows into one `REQUEST_SCHEMA` row per bucket."""
    rows = [
        (
            host,
            bucket,
            shard,
            hashes[indices].tobytes(),
            zlib.compress(occurrences.take(indices), 1),
        )
        for bucket, indices in _group_indices_by_value(hashes % np.uint64(num_buckets))
    ]
    return rows_to_table(rows, REQUEST_SCHEMA)


def aggregate_bucket_counts(requests: pa.Table, min_pages: int) -> pa.Table:
    """Return a `RESPONSE_SCHEMA` row per shard, with totals for windows reaching ``min_pages``."""
    shard_hashes = [
        np.frombuffer(packed, np.uint64) for packed in requests["hashes"].to_pylist()
    ]
    hashes = np.concatenate(shard_hashes)
    shards = np.repeat(requests["shard"].to_numpy(), [*map(len, shard_hashes)])
    occurrences = np.frombuffer(
        b"".join(map(zlib.decompress, requests["sightings"].to_pylist())),
        OCCURRENCE_DTYPE,
    )
    page_counts = _sum_by_key(hashes, occurrences["pages"])
    frequent = np.flatnonzero(page_counts >= min_pages)
    keys = hashes[frequent] + occurrences["slot"][frequent]
    totals = np.empty(len(frequent), _TOTAL_DTYPE)
    totals["pages"] = page_counts[frequent]
    totals["slot_pages"] = _sum_by_key(keys, occurrences["slot_pages"][frequent])
    host = requests["host"][0].as_py()
    rows = [
        (host, shard, keys[indices].tobytes(), zlib.compress(totals.take(indices)))
        for shard, indices in _group_indices_by_value(shards[frequent])
    ]
    return rows_to_table(rows, RESPONSE_SCHEMA)


def lookup_page_counts(
    responses: pa.Table, hashes: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's host-wide page counts, overall and in its slot, defaulting to 1."""
    keys = np.frombuffer(b"".join(responses["keys"].to_pylist()), np.uint64)
    totals = np.frombuffer(
        b"".join(map(zlib.decompress, responses["totals"].to_pylist())), _TOTAL_DTYPE
    )
    indices = pc.index_in(hashes + slots, pa.array(keys)).fill_null(-1).to_numpy()
    return (
        np.append(totals["pages"], 1)[indices],
        np.append(totals["slot_pages"], 1)[indices],
    )


def rows_to_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_group_start(values[order]))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, groups = np.unique(keys, return_inverse=True)
    return np.bincount(groups, counts).astype(np.int64)[groups]
