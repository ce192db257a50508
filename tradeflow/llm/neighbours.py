"""Approximate nearest neighbour search using cross-polytope LSH with exact reranking.

Each vector is assigned to one bucket per table, and each query to the buckets that it probes. Both
sides are shuffled, so either may be of any size. The bucket count grows with the row count, and
the probe count is the lowest that reaches a target recall, measured against brute force. More
tables mean more vector replication but fewer probes, so the table count is chosen by cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.batches import is_group_start, slice_by_size
from tradeflow.llm.cross_polytope import CrossPolytopeLSH
from tradeflow.llm.tiles import Tiles, map_tiles
from tradeflow.llm.vectors import as_matrix, is_valid_vector
from tradeflow.session import stage_as_parquet

_MIN_BITS = 4
_TABLE_COUNTS = (2, 4, 8, 16, 32, 64)
# Approximate cost of shuffling one vector, measured in distance computations.
_DISTANCES_PER_COPY = 256
_PROBE_GROWTH_FACTOR = 16
_MAX_VALUES_PER_CHUNK = 1 << 20
_MATCH_FIELDS = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchPlan:
    """LSH tables, the number of probes per table, and the measured ``recall`` at ``k``."""

    hashes: CrossPolytopeLSH
    k: int
    probes: int
    recall: float

    def cost(self, num_vectors: int, num_queries: int) -> float:
        """Estimate the search cost in units of shuffled vectors."""
        cost_per_probe = 1 + num_vectors / self.hashes.buckets / _DISTANCES_PER_COPY
        return self.hashes.tables * (
            num_vectors + num_queries * self.probes * cost_per_probe
        )


class _GroundTruth(NamedTuple):
    """Sampled queries, their exact nearest neighbours, and the query index of each neighbour."""

    queries: np.ndarray
    answers: np.ndarray
    owners: np.ndarray


def plan_search(
    embeddings: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    tables: int | None = None,
    bucket_rows: int = 256,
    target_recall: float = 0.97,
    sample_size: int = 256,
) -> SearchPlan:
    """Size the LSH tables and calibrate the number of probes.

    The hashes are centred on at most ``sample_size`` vectors. To measure recall, at most as many
    queries are searched by brute force in one pass over all vectors. Unless ``tables`` is given,
    the table count is doubled for as long as that lowers `SearchPlan.cost`.
    """
    vectors = _select_valid_vectors(embeddings)
    query_vectors = _select_valid_vectors(queries)
    combined = vectors.withColumn("is_query", F.lit(False)).union(
        query_vectors.select("*", F.lit(True))
    )
    stats = combined.agg(
        F.count_if(~combined.is_query), F.count_if("is_query"), F.max(F.size("vector"))
    )
    num_vectors, num_queries, width = (value or 1 for value in stats.first())
    _, sample = _sample_vectors(vectors, sample_size, width)
    sample = sample if len(sample) else np.zeros((1, width))
    bits = max(round(math.log2(num_vectors / bucket_rows)), _MIN_BITS)
    ground_truth = _compute_ground_truth(
        vectors, *_sample_vectors(query_vectors, sample_size, width), k
    )

    plans = (
        _calibrate_probes(
            CrossPolytopeLSH(sample, num_tables, bits), ground_truth, k, target_recall
        )
        for num_tables in (_TABLE_COUNTS if tables is None else [tables])
    )
    best = next(plans)
    for plan in plans:
        if plan.cost(num_vectors, num_queries) >= best.cost(num_vectors, num_queries):
            break
        best = plan
    return best


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    plan: SearchPlan,
    *,
    block_rows: int = 1024,
) -> DataFrame:
    """Find each query's ``plan.k`` nearest neighbours within the buckets that it probes.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based, ties broken by lower id), ``vec_id`` and ``score``, the Euclidean distance of
    the original vectors in double precision. A query never matches its own id. Rows are dropped if
    the id is null or the vector is null, empty, zero or has non-finite values. Duplicate rows count
    once, short vectors are zero-padded, and an empty input returns no rows.

    Queries with fewer than ``plan.k`` matches are retried with more probes until they have enough
    or all buckets have been probed.
    """
    index = _assign_buckets(
        _select_valid_vectors(embeddings), plan.hashes, 1, is_guest=False
    )
    pending_queries = _select_valid_vectors(queries)
    num_probes = plan.probes
    results = []
    while True:
        query_buckets = _assign_buckets(
            pending_queries, plan.hashes, num_probes, is_guest=True
        )
        candidates = (
            index.join(query_buckets.select("cell"), "cell", "left_semi")
            if results
            else index
        )
        matches = map_tiles(
            candidates.unionByName(query_buckets),
            partial(_search_tiles, width=plan.hashes.width, k=plan.k),
            _MATCH_FIELDS,
            block_rows=block_rows,
            residents_meet=False,
        )
        top_k = stage_as_parquet(_rank_top_k(matches, plan.k))
        completed_ids = top_k.filter(F.col("rank") == plan.k).select(
            F.col("query_id").alias("id")
        )
        pending_queries = pending_queries.join(completed_ids, "id", "left_anti")
        if num_probes == plan.hashes.buckets or pending_queries.isEmpty():
            return reduce(DataFrame.union, results, top_k)
        results.append(
            top_k.join(completed_ids.toDF("query_id"), "query_id", "left_semi")
        )
        num_probes = min(num_probes * _PROBE_GROWTH_FACTOR, plan.hashes.buckets)


class _TopKAccumulator:
    """Track the ``k`` nearest neighbours seen so far for each query."""

    def __init__(self, k: int) -> None:
        self._k = k
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def compare(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        for chunk in slice_by_size(
            np.full(len(queries), len(vectors)), _MAX_VALUES_PER_CHUNK
        ):
            rows, columns = self._shortlist(
                query_ids[chunk], queries[chunk], ids, vectors
            )
            for pair_chunk in slice_by_size(
                np.full(len(rows), vectors.shape[1]), _MAX_VALUES_PER_CHUNK
            ):
                query_indices = rows[pair_chunk] + chunk.start
                vector_indices = columns[pair_chunk]
                scores = np.sqrt(
                    ((queries[query_indices] - vectors[vector_indices]) ** 2).sum(
                        axis=1
                    )
                )
                self._parts.append(
                    (query_ids[query_indices], ids[vector_indices], scores)
                )
            self._unsorted += len(rows)
            if self._unsorted > _MAX_VALUES_PER_CHUNK:
                self._keep_best()

    def matches(self) -> pa.RecordBatch:
        self._keep_best()
        return pa.record_batch(list(self._parts[0]), ["query_id", "vec_id", "score"])

    def _shortlist(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select top-k candidate pairs using a matrix product, allowing for rounding error."""
        unique_indices = np.unique(ids, return_index=True)[1]
        ids = ids[unique_indices]
        vectors = vectors[unique_indices]
        is_candidate = query_ids[:, None] != ids
        if len(ids) > self._k:
            sq_norm_sums = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
            sq_distances = np.where(
                is_candidate, sq_norm_sums - 2 * queries @ vectors.T, np.inf
            )
            error_bounds = 1e-12 * sq_norm_sums
            cutoffs = np.partition(sq_distances + error_bounds, self._k - 1, axis=1)[
                :, [self._k - 1]
            ]
            is_candidate &= ~(sq_distances - error_bounds > cutoffs)
        rows, columns = np.nonzero(is_candidate)
        return rows, unique_indices[columns]

    def _keep_best(self) -> None:
        query_ids, ids, scores = map(np.concatenate, zip(*self._parts))
        order = np.lexsort((ids, scores, query_ids))
        order = order[is_group_start(query_ids[order], ids[order])]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_ids[order], query_ids[order]
        )
        top_k = order[ranks < self._k]
        self._parts, self._unsorted = [(query_ids[top_k], ids[top_k], scores[top_k])], 0


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(
        is_valid_vector("embedding") & F.col("vec_id").isNotNull()
    ).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )


def _sample_vectors(
    vectors: DataFrame, size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(size).toArrow().sort_by("id")
    return sample["id"].to_numpy(), as_matrix(sample["vector"].combine_chunks(), width)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _compute_ground_truth(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> _GroundTruth:
    width = queries.shape[1]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(k)
        for batch in batches:
            batch_vectors = as_matrix(batch["vector"], width)
            accumulator.compare(
                query_ids, queries, batch["id"].to_numpy(), batch_vectors
            )
        yield accumulator.matches()

    exact_top_k = _rank_top_k(vectors.mapInArrow(search_partition, _MATCH_FIELDS), k)
    pairs = (
        vectors.join(F.broadcast(exact_top_k), F.col("id") == F.col("vec_id"))
        .select("query_id", "vec_id", "vector")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    query_indices = np.searchsorted(query_ids, pairs["query_id"].to_numpy())
    return _GroundTruth(
        queries, as_matrix(pairs["vector"].combine_chunks(), width), query_indices
    )


def _iter_probe_chunks(
    lsh: CrossPolytopeLSH, vectors: np.ndarray, num_probes: int
) -> Iterator[tuple[slice, np.ndarray]]:
    for chunk in slice_by_size(
        np.full(len(vectors), num_probes * lsh.width), _MAX_VALUES_PER_CHUNK // 16
    ):
        yield chunk, lsh.probes(vectors[chunk], num_probes)


def _calibrate_probes(
    lsh: CrossPolytopeLSH, ground_truth: _GroundTruth, k: int, target_recall: float
) -> SearchPlan:
    """Return the plan with the fewest probes that reaches ``target_recall`` on the ground truth."""
    if not len(ground_truth.answers):
        return SearchPlan(lsh, k, 1, 1.0)
    neighbour_buckets = lsh.probes(ground_truth.answers, 1)
    max_probes = 1
    while True:
        max_probes = min(max_probes * 4, lsh.buckets)
        hit_counts = np.zeros(max_probes)
        for chunk, buckets in _iter_probe_chunks(lsh, ground_truth.queries, max_probes):
            in_chunk = (ground_truth.owners >= chunk.start) & (
                ground_truth.owners < chunk.stop
            )
            hits = (
                buckets[ground_truth.owners[in_chunk] - chunk.start]
                == neighbour_buckets[in_chunk]
            ).any(axis=1)
            hit_counts += np.logical_or.accumulate(hits, axis=1).sum(axis=0)
        recalls = hit_counts / len(neighbour_buckets)
        if (
            num_below_target := int((recalls < min(target_recall, 1)).sum())
        ) < max_probes:
            return SearchPlan(
                lsh, k, num_below_target + 1, float(recalls[num_below_target])
            )


def _assign_buckets(
    vectors: DataFrame, lsh: CrossPolytopeLSH, num_probes: int, is_guest: bool
) -> DataFrame:
    """Return one row per vector and probed bucket (``cell``). Each vector is staged only once."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, buckets in _iter_probe_chunks(
                lsh, as_matrix(batch["vector"], lsh.width), num_probes
            ):
                offsets = np.arange(len(buckets) + 1) * buckets[0].size
                bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
                yield batch[chunk].append_column("buckets", bucket_lists)

    hashed = vectors.mapInArrow(
        add_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
    )
    cells = F.explode("buckets").alias("cell")
    return stage_as_parquet(hashed).select(
        "id", "vector", cells, F.lit(is_guest).alias("is_guest")
    )


def _search_tiles(tiles: Tiles, width: int, k: int) -> pa.RecordBatch:
    ids = tiles.rows["id"].to_numpy()
    vectors = as_matrix(tiles.rows["vector"], width)
    accumulator = _TopKAccumulator(k)
    for start, query_start, end in zip(tiles.starts, tiles.guests, tiles.ends):
        queries = slice(query_start, end)
        candidates = slice(start, query_start)
        accumulator.compare(
            ids[queries], vectors[queries], ids[candidates], vectors[candidates]
        )
    return accumulator.matches()
