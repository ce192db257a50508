"""Group near-duplicate documents by SimHash, pruning candidates with the pigeonring principle.

Arrange a fingerprint's ``m`` segments in a ring. If two fingerprints differ in at most ``t`` bits,
there is a starting segment from which *every* chain of ``n`` consecutive segments contains at most
``n * t / m`` differing bits (Qin and Xiao, "Pigeonring", 2018). With ``m = t + 2``, such a chain
starts with a matching segment and has a second one within half the ring. Those two segments form
the join key. Distance thresholds on the longer chains then prune the candidates, and the remaining
pairs are verified by Hamming distance. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradeflow.llm.batches import slice_by_size, concat_ranges
from tradeflow.llm.joins import salted_join
from tradeflow.llm.links import UnionFind
from tradeflow.llm.texts import select_id_and_text, concat_text_bytes, apply_text_udf
from tradeflow.llm.tiles import Tiles, map_tiles
from tradeflow.operators.components import connected_components
from tradeflow.session import stage_as_parquet

HASH_SEED = 42

_BITS = 64
_MAX_PAIRS_PER_CHUNK = 1 << 19
_SPACE = ord(" ")
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Group documents transitively connected by fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``
    (the minimum id in its group). Null, empty and blank texts have fingerprint zero and are matched
    normally. Duplicate rows get the same result. A row with a null id adds no edges; it gets the
    group of its fingerprint, or null if no row with an id shares it. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _BITS - 2:
        raise ValueError(
            "shingles need a word, and the distance must be from 0 to 62 bits"
        )
    fingerprint = apply_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long", "text"
    )
    simhashes = stage_as_parquet(
        select_id_and_text(docs).select("doc_id", fingerprint.alias("bits"))
    )
    distinct_simhashes = stage_as_parquet(
        simhashes.dropna().groupBy("bits").agg(F.min("doc_id").alias("id"))
    )
    edges = find_near_duplicate_edges(distinct_simhashes, max_distance, block_rows)
    components = connected_components(edges, "id", "other").withColumnRenamed(
        "node", "id"
    )
    groups = distinct_simhashes.join(components, "id", "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return salted_join(simhashes, groups, "bits", "doc_id").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per `group_by_simhash` group, choosing the lowest id and preserving all columns.

    Rows with a null id are dropped.
    """
    groups = group_by_simhash(docs, **options)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


def find_near_duplicate_edges(
    simhashes: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return ``(id, other)`` edges that connect all near-duplicate ``(id, bits)`` input rows."""
    ring = _SegmentRing(max_distance)
    return map_tiles(
        ring.cells(simhashes),
        ring.links,
        "id long, other long",
        block_rows=block_rows,
        residents_meet=True,
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    data, text_offsets = concat_text_bytes(pc.ascii_lower(texts))
    is_space = (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))
    is_word_end = is_space & ~np.append(True, is_space[:-1])
    text_first_words = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
    normalised = np.where(is_space, _SPACE, data)[~is_space | is_word_end]
    word_starts = np.append(0, np.flatnonzero(normalised == _SPACE) + 1)

    word_counts = np.diff(text_first_words)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    shingle_first_words = concat_ranges(text_first_words[:-1], shingle_counts)
    starts = word_starts[shingle_first_words]
    ends = (
        word_starts[shingle_first_words + np.repeat(shingle_widths, shingle_counts)] - 1
    )
    content = normalised.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans], "<u8"
    )

    # Build a per-text histogram for each of the eight hash bytes, then derive the per-bit counts.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


class _SegmentRing:
    """Pigeonring join key masks, chain masks and thresholds for a maximum Hamming distance."""

    def __init__(self, max_distance: int) -> None:
        self._max_distance = max_distance
        num_segments = max_distance + 2
        boundaries = [
            _BITS * segment // num_segments for segment in range(num_segments + 1)
        ]
        segment_masks = np.array(
            [2**end - 2**start for start, end in pairwise(boundaries)], np.uint64
        )
        rotated_masks = np.array(
            [np.roll(segment_masks, -offset) for offset in range(num_segments)]
        )
        # Entry (n - 1, s) is the bit mask for the chain of n segments starting at segment s.
        self._chains = np.cumsum(rotated_masks, axis=0)
        self._budgets = np.arange(1, num_segments + 1) * max_distance // num_segments
        self._keys = (segment_masks | rotated_masks[1 : num_segments // 2 + 1]).view(
            np.int64
        )

    def cells(self, simhashes: DataFrame) -> DataFrame:
        """Explode each fingerprint into one row per join key (chain start and second segment)."""
        masks = F.array(
            *(F.lit(mask).cast("long") for mask in self._keys.ravel().tolist())
        )
        return simhashes.select(
            "id", "bits", F.posexplode(masks).alias("key", "mask")
        ).select(
            F.xxhash64("key", F.col("bits").bitwiseAND(F.col("mask"))).alias("cell"),
            (F.col("key") % len(self._budgets)).alias("chain_start"),
            F.lit(False).alias("is_guest"),
            "id",
            "bits",
        )

    def links(self, tiles: Tiles) -> pa.RecordBatch:
        """Return edges, at most one per row, that connect all near-duplicate pairs in the tiles."""
        ids = tiles.rows["id"].to_numpy()
        chain_starts = tiles.rows["chain_start"].to_numpy()
        bits = tiles.rows["bits"].to_numpy().view(np.uint64)
        union_find = UnionFind(len(ids))
        for left, right in _iter_candidate_pairs(tiles):
            for chain_masks, threshold in zip(self._chains[1:-1], self._budgets[1:-1]):
                differing_bits = (bits[left] ^ bits[right]) & chain_masks[
                    chain_starts[left]
                ]
                is_candidate = np.bitwise_count(differing_bits) <= threshold
                left = left[is_candidate]
                right = right[is_candidate]
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= self._max_distance
            union_find.link(left[is_match], right[is_match])
        component_ids = union_find.lowest(ids)
        return pa.record_batch({"id": ids, "other": component_ids}).filter(
            ids != component_ids
        )


def _iter_candidate_pairs(tiles: Tiles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the tiles' candidate pairs in chunks of bounded size."""
    left_sizes = tiles.guests - tiles.starts
    left_rows = concat_ranges(tiles.starts, left_sizes)
    tile_indices = np.repeat(np.arange(len(left_sizes)), left_sizes)
    right_starts = np.where(
        tiles.is_mutual[tile_indices], left_rows + 1, tiles.guests[tile_indices]
    )
    pair_counts = tiles.ends[tile_indices] - right_starts
    for chunk in slice_by_size(pair_counts, _MAX_PAIRS_PER_CHUNK):
        yield np.repeat(left_rows[chunk], pair_counts[chunk]), concat_ranges(
            right_starts[chunk], pair_counts[chunk]
        )
