"""Find near-duplicate embeddings with an exact range join over pivot cells.

For unit vectors, a cosine similarity of at least ``c`` means a distance of at most
``r = sqrt(2 - 2c)``. Each vector's home cell is that of its nearest pivot. By the triangle
inequality, the distances of two matching vectors from the boundary between their cells sum to at
most ``r`` (Das Sarma et al., "ClusterJoin", 2014). Each pair of cells therefore splits that radius:
one cell, the *leader*, replicates its vectors within a fraction of ``r`` of the boundary to the
other, which does the same with the remaining fraction. These replicas are called *guests*. Each
cell is then joined independently. A pair found in both cells is counted only in the cell where the
leader's vector is the guest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.batches import slice_by_size
from tradeflow.llm.joins import salted_join
from tradeflow.llm.links import UnionFind
from tradeflow.llm.tiles import Tiles, map_tiles
from tradeflow.llm.vectors import as_matrix, is_valid_vector, normalise_rows
from tradeflow.operators.components import connected_components
from tradeflow.session import stage_as_parquet

_MIN_PIVOTS = 64
# Candidate values for the leader's share of the radius, and the sample size used to evaluate them.
_LEADER_SHARES = (1.0, 0.75, 0.5)
_TRIAL_ROWS = 512
_PRODUCTS_AT_ONCE = 1 << 20
# Boundary tolerance, so that rounding errors can add a replica but never drop one.
_SLACK = 1e-7


def group_similar_embeddings(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.93,
    within: str | None = "label",
    cell_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Match vectors with cosine similarity >= ``min_cosine`` and find the connected components.

    Args:
        embeddings: ``vec_id``, ``embedding`` and the ``within`` column. Other columns are ignored.
        within: Only compare vectors with the same non-null value in this column. None compares all.
        cell_rows: The target number of vectors per pivot, and per block of an oversized cell.
        max_pivots: The maximum number of pivots sent to every task. Neither this nor ``cell_rows``
            affects the result.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the minimum id in its component) and ``kept`` (whether that is its own id).
    Vectors that are null, empty, zero or contain non-finite values match nothing. Rows with a null
    id match nothing and are never kept. Duplicate rows match each other. Short vectors are
    zero-padded.
    """
    group_key = F.lit(0) if within is None else F.col(within)
    is_eligible = (
        is_valid_vector("embedding")
        & group_key.isNotNull()
        & F.col("vec_id").isNotNull()
    )
    # Deduplicate identical vectors before the join, keyed by a 128-bit digest.
    digest = F.array(
        *(F.xxhash64(F.lit(seed), group_key, "embedding") for seed in range(2))
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        F.xxhash64(group_key).alias("group"),
        F.when(is_eligible, digest).alias("digest"),
    )
    distinct_vectors = stage_as_parquet(
        vectors.dropna()
        .groupBy("digest", "group", "vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    radius = math.sqrt(max(2 - 2 * min_cosine, 0))
    pivots = _Pivots.drawn_from(distinct_vectors, radius, cell_rows, max_pivots)
    matches = stage_as_parquet(
        map_tiles(
            _assign_cells(distinct_vectors, pivots),
            partial(_join_tiles, width=pivots.width, min_cosine=min_cosine),
            "id long, partners long, other long",
            block_rows=cell_rows,
            residents_meet=True,
        )
    )
    components = connected_components(matches, "id", "other").withColumnRenamed(
        "node", "id"
    )
    results = (
        distinct_vectors.join(
            matches.groupBy("id").agg(F.sum("partners").alias("partners")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            "digest",
            (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        vectors.select("vec_id", "digest"), results, "digest", "vec_id"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


class _Pivots:
    """A bounded random sample of vectors used as pivots. Each partitions only its own group.

    The radius split is chosen to minimise replication of ``tuning_sample``. Every split finds all
    matches, but an even split only helps when cells are numerous or well separated.
    """

    def __init__(
        self, sample: pa.Table, tuning_sample: pa.Table, width: int, radius: float
    ) -> None:
        self.width, self._radius = width, radius
        self._groups = sample["group"].to_numpy()
        self._points = normalise_rows(
            as_matrix(sample["vector"].combine_chunks(), width)
        )

        def count_copies(share: float) -> int:
            batches = tuning_sample.to_batches()
            return sum(
                mask.sum() for batch in batches for *_, mask in self.cells(batch, share)
            )

        self.leader_share = min(_LEADER_SHARES, key=count_copies)

    @classmethod
    def drawn_from(
        cls, vectors: DataFrame, radius: float, cell_rows: int, max_pivots: int
    ) -> _Pivots:
        num_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        num_pivots = min(max(num_vectors // cell_rows, _MIN_PIVOTS), max_pivots)
        sampled_vectors = vectors.orderBy(F.xxhash64("id"), "id").limit(
            num_pivots + _TRIAL_ROWS
        )
        sample = sampled_vectors.select("group", "vector").toArrow()
        return cls(sample[:num_pivots], sample[num_pivots:], width or 1, radius)

    def cells(
        self, batch: pa.RecordBatch, leader_share: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices and their `route_to_cells` output. A group with no pivot is one cell."""
        points = normalise_rows(as_matrix(batch["vector"], self.width))
        groups = batch["group"].to_numpy()
        no_pivot_rows = np.flatnonzero(~np.isin(groups, self._groups))
        yield no_pivot_rows, np.zeros(len(no_pivot_rows), int), np.ones(
            (len(no_pivot_rows), 1), bool
        )
        for group in np.intersect1d(groups, self._groups):
            pivots = self._points[self._groups == group]
            group_rows = np.flatnonzero(groups == group)
            for chunk in slice_by_size(
                np.full(len(group_rows), len(pivots)), _PRODUCTS_AT_ONCE
            ):
                rows = group_rows[chunk]
                yield rows, *route_to_cells(
                    points[rows], pivots, self._radius, leader_share
                )


def route_to_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float, leader_share: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's home cell and a mask of all the cells it must be sent to."""
    dot_products = points @ pivots.T
    home_cells = dot_products.argmax(axis=1)
    # The distance to a boundary is the dot product margin divided by the distance between pivots.
    margins = dot_products.max(axis=1, keepdims=True) - dot_products
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_cells] @ pivots.T, 0))
    is_leader = _is_leader(home_cells[:, None], np.arange(len(pivots)))
    replication_radius = radius * np.where(is_leader, leader_share, 1 - leader_share)
    return home_cells, margins <= replication_radius * pivot_distances + _SLACK


def _is_leader(cell: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Check if ``cell`` leads ``other``, using parity to balance replicas. A cell leads itself."""
    return (cell < other) == ((cell + other) % 2 == 1)


def _assign_cells(distinct_vectors: DataFrame, pivots: _Pivots) -> DataFrame:
    """Explode each vector into one row per cell in ``visits``. Only the home row keeps that list."""
    vectors = distinct_vectors.select("id", "copies", "vector", "group")

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, home_cells, cell_mask in pivots.cells(batch, pivots.leader_share):
                offsets = np.append(0, np.cumsum(cell_mask.sum(axis=1)))
                target_cells = pa.ListArray.from_arrays(
                    offsets, np.nonzero(cell_mask)[1].astype(np.int32)
                )
                routed = batch.take(rows).append_column("home", pa.array(home_cells))
                yield routed.append_column("visits", target_cells)

    is_replica = F.col("pivot") != F.col("home")
    return (
        vectors.mapInArrow(
            route_batches, f"{vectors.schema.toDDL()}, home long, visits array<int>"
        )
        .withColumn("pivot", F.explode("visits"))
        .withColumns({"cell": F.xxhash64("group", "pivot"), "is_guest": is_replica})
        .withColumn("visits", F.when(~is_replica, F.col("visits")))
        .drop("group", "pivot")
    )


def _join_tiles(tiles: Tiles, width: int, min_cosine: float) -> pa.RecordBatch:
    """Return each matched row's match count and minimum connected id within these tiles."""
    points = normalise_rows(as_matrix(tiles.rows["vector"], width))
    ids = tiles.rows["id"].to_numpy()
    copy_counts = tiles.rows["copies"].to_numpy()
    home_cells = tiles.rows["home"].to_numpy()
    target_cells = tiles.rows["visits"]
    route_keys = (
        target_cells.value_parent_indices().to_numpy() << 32
        | target_cells.flatten().to_numpy()
    )
    match_counts = np.zeros(len(ids), np.int64)
    union_find = UnionFind(len(ids))
    for start, guest_start, end, is_self_join in zip(*tiles[1:]):
        chunk_rows = max(_PRODUCTS_AT_ONCE // (end - start), 1)
        for left_start in range(start, guest_start, chunk_rows):
            right_start = left_start if is_self_join else guest_start
            cosines = (
                points[left_start : min(left_start + chunk_rows, guest_start)]
                @ points[right_start:end].T
            )
            left, right = np.nonzero(cosines >= min_cosine)
            left = left + left_start
            right = right + right_start
            is_new = left < right
            possible_duplicates = np.flatnonzero(
                ~_is_leader(home_cells[right], home_cells[left])
            )
            lookup_keys = (
                left[possible_duplicates] << 32 | home_cells[right[possible_duplicates]]
            )
            is_new[possible_duplicates] = (
                route_keys.take(np.searchsorted(route_keys, lookup_keys), mode="clip")
                != lookup_keys
            )
            left, right = left[is_new], right[is_new]
            np.add.at(match_counts, left, copy_counts[right])
            np.add.at(match_counts, right, copy_counts[left])
            union_find.link(left, right)
    matches = pa.record_batch(
        {"id": ids, "partners": match_counts, "other": union_find.lowest(ids)}
    )
    return matches.filter(match_counts > 0)
