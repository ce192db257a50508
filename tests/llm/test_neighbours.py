from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries
from tradeflow.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from tradeflow.llm.neighbours import find_nearest_neighbours, plan_search


def compute_recall(neighbours_df, vectors: dict[int, list], query_ids) -> float:
    """Return recall@10 against brute-force search, asserting that ranks and scores are correct."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    for query_id, rows in rows_by_query.items():
        distances = dict(zip(ids, np.linalg.norm(points - vectors[query_id], axis=1)))
        del distances[query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[x.vec_id] for x in rows]
        )
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        nearest_ids = sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[
            :10
        ]
        hits += len({row.vec_id for row in rows} & set(nearest_ids))
    return hits / (10 * len(rows_by_query))


def test_hadamard_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)


def test_probing_starts_at_home_bucket_and_visits_every_bucket_once():
    vectors = np.random.default_rng(0).normal(size=(20, 5))
    lsh = CrossPolytopeLSH(vectors, tables=3, bits=6)
    probes = lsh.probes(vectors, lsh.buckets)
    assert (probes[:, :, :1] == lsh.probes(vectors, 1)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(3 * 64)).all()


def test_clustered_vectors_of_any_norm_need_few_probes(spark):
    rng = np.random.default_rng(1)
    centres = 40 + rng.normal(size=(60, 24)) * rng.uniform(1, 6, (60, 1))
    points = centres[rng.integers(0, 60, 3000)] + rng.normal(size=(3000, 24))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in vectors.items()],
    )
    query_df = df.filter("vec_id % 20 = 0")
    plan = plan_search(df, query_df, bucket_rows=8, sample_size=60)
    neighbours_df = find_nearest_neighbours(df, query_df, plan, block_rows=32)
    assert plan.probes < plan.hashes.buckets / 20
    assert compute_recall(neighbours_df, vectors, range(0, 3000, 20)) >= 0.9


def test_larger_query_sets_use_more_hash_tables(spark):
    points = np.random.default_rng(3).normal(size=(2000, 32)).tolist()
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(points)],
    )
    small_plan, large_plan = (
        plan_search(df, query_df, bucket_rows=16)
        for query_df in (df.filter("vec_id < 10"), df)
    )
    assert (
        small_plan.hashes.tables < large_plan.hashes.tables
        and small_plan.probes > large_plan.probes
    )
    assert min(small_plan.recall, large_plan.recall) >= 0.97


def test_query_with_too_few_candidates_probes_more_buckets(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(200, 8)).tolist()))
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in vectors.items()],
    )
    plan = plan_search(df, df, tables=1, bucket_rows=8, target_recall=0)
    assert plan.probes == 1
    assert (
        compute_recall(find_nearest_neighbours(df, df, plan), vectors, vectors)
        > plan.recall
    )


def test_recall_on_sample_embeddings(spark, large_tables):
    rows = queries.read_corpus_table(spark, large_tables, "embeddings").collect()
    vectors = {row.vec_id: row.embedding for row in rows}
    neighbours_df = queries.embedding_neighbours(spark, large_tables)
    assert (
        compute_recall(
            neighbours_df, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [(10 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)]
    rows += (
        [(0, [1.0, 0.0], None)] * 2
        + [(3, [1.0, 1.0], 0)] * 12
        + [(None, [1.0, 0.0], 0)]
    )
    rows += [(2, [1.0, -1.0], 0), (4, [4.0], 0)]
    embeddings = with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    query_df = embeddings.filter("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    neighbours_df = find_nearest_neighbours(
        embeddings, query_df, plan_search(embeddings, query_df)
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 3.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, EMBEDDING_SCHEMA, [])
    assert find_nearest_neighbours(
        empty_df, empty_df, plan_search(empty_df, empty_df)
    ).isEmpty()
