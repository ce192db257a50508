import duckdb
import numpy as np
import pytest

from tests.llm.corpora import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    compute_component_ids,
    table,
    with_conflicting_columns,
)
from tradeflow.llm import queries, range_join
from tradeflow.llm.range_join import route_to_cells, group_similar_embeddings
from tradeflow.llm.vectors import normalise_rows


def brute_force_groups(rows, min_cosine: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    adjacency &= (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    groups = compute_component_ids(ids, ids[np.argwhere(np.triu(adjacency))].tolist())
    return sorted(
        (n, degree, groups[n], groups[n] == n)
        for n, degree in zip(ids, adjacency.sum(1))
    )


@pytest.mark.parametrize(
    "width, min_cosine, options",
    [
        (3, 0.995, {}),
        (5, 0.93, {"max_pivots": 2, "cell_rows": 40}),
        (4, 0.98, {"within": None}),
    ],
)
def test_edges_across_cell_boundaries_match_brute_force(
    spark, width, min_cosine, options
):
    rng = np.random.default_rng(width)
    scattered = rng.normal(size=(600, width)) * rng.uniform(0.1, 50, (600, 1))
    dense_cluster = scattered[0] * (1 + rng.normal(size=(200, width)) / 100)
    vectors = np.vstack([scattered, dense_cluster, scattered[[1] * 100]]).tolist()
    labels = rng.integers(0, 3, 900).tolist()
    rows = list(zip(rng.permutation(900).tolist(), vectors, labels))
    result_df = group_similar_embeddings(
        table(spark, EMBEDDING_SCHEMA, rows), min_cosine=min_cosine, **options
    )
    if "within" in options:
        rows = [(vec_id, vector, 0) for vec_id, vector, _ in rows]
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(
        rows, min_cosine
    )


@pytest.mark.parametrize("leader_share", [1.0, 0.75, 0.5])
def test_every_radius_split_counts_each_edge_once(spark, monkeypatch, leader_share):
    monkeypatch.setattr(range_join, "_LEADER_SHARES", (leader_share,))
    # Integer coordinates put many vectors exactly on a boundary, and make some pivots parallel.
    rng = np.random.default_rng(7)
    points = np.vstack([rng.normal(size=(500, 3)), rng.integers(1, 5, (200, 3))])
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(points.tolist())]
    result_df = group_similar_embeddings(
        table(spark, EMBEDDING_SCHEMA, rows), min_cosine=0.97, cell_rows=16
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_groups(rows, 0.97)


def test_even_radius_split_more_than_halves_replication_of_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 64))
    points = normalise_rows(
        centres[rng.integers(0, 40, 3000)] + 0.8 * rng.normal(size=(3000, 64))
    )
    one_sided_count, even_count = (
        route_to_cells(points, points[:200], 0.37, x)[1].sum() for x in (1.0, 0.5)
    )
    assert even_count < one_sided_count / 2


def test_only_points_near_a_boundary_are_replicated():
    points = normalise_rows(np.random.default_rng(0).normal(size=(5000, 3)))
    home_cells, is_routed = route_to_cells(points, points[:50], radius=0.02)
    assert is_routed[np.arange(5000), home_cells].all()
    assert 5000 < is_routed.sum() < 5600


def test_handles_edge_case_rows(spark):
    rows = [(10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(3, [1.0, 0.0], None), (4, [1.0, 0.0], None), (5, [1.0, 0.0], 2)]
    actual = group_similar_embeddings(
        with_conflicting_columns(table(spark, EMBEDDING_SCHEMA, rows))
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, *range(10, 22))]
    expected += [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 0, None, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(table(spark, EMBEDDING_SCHEMA, [])).isEmpty()


def test_matches_reference_sql_on_sample_embeddings(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.NEAR_DUPLICATE_EMBEDDINGS_SQL).fetchall()
    actual = queries.near_duplicate_embeddings(spark, tables).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
