import math

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from wickline.llm import flat_graph
from wickline.llm.embedding_dedup import GraphIndex, find_near_duplicate_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(cluster_sizes, noise, seed=0, dimensions=32):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), dimensions)), cluster_sizes, axis=0
    )
    return rng.permutation(centroids + noise * rng.normal(size=centroids.shape))


def run_search_and_brute_force(spark, vectors, **options):
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    result = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTOR_SCHEMA), **options
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    component_ids = np.arange(len(vectors))
    while not np.array_equal(
        propagated_ids := np.where(adjacency, component_ids, len(component_ids)).min(
            axis=1
        ),
        component_ids,
    ):
        component_ids = propagated_ids
    return (
        result.rows.orderBy("vec_id").toPandas(),
        result.recall,
        adjacency.sum(axis=1) - 1,
        component_ids,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    vectors = make_clustered_vectors(
        [1] * 600 + [2] * 300 + [8] * 50 + [200], noise=0.26
    )
    actual, recall, expected_degrees, expected_components = run_search_and_brute_force(
        spark, vectors, index=GraphIndex(shard_size=256), audited=len(vectors)
    )
    assert (actual.n_links <= expected_degrees).all()
    assert actual.n_links.sum() / expected_degrees.sum() >= recall >= 0.95
    assert (expected_components[actual.component_id] == expected_components).all()
    assert (actual.component_id == expected_components).mean() > 0.98


def test_preserves_links_in_cluster_larger_than_shard(spark):
    clustered_vectors = make_clustered_vectors([500] + [1] * 200, noise=0.05)
    vectors = np.vstack(
        [
            clustered_vectors,
            clustered_vectors[:50],
            np.arange(1, 150)[:, None] * np.ones(32),
        ]
    )
    index = GraphIndex(shard_size=128)
    actual, _, expected_degrees, expected_components = run_search_and_brute_force(
        spark, vectors, index=index
    )
    assert (actual.n_links <= expected_degrees).all()
    assert actual.n_links.sum() > 0.999 * expected_degrees.sum()
    assert (actual.component_id == expected_components).all()
    assert (actual.kept == (actual.vec_id == expected_components)).all()


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    valid_rows = [
        (1, [1.0, 0.0], 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (2, make_unit_vector(0.93 + 1e-12), 1),
        (3, [1e300, 0.0], 2),
        (4, make_unit_vector(0.93 - 1e-12), 2),
        (None, [1e-300, 0.0], 2),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    unmatched_rows = [
        (10 + i, vector, 1)
        for i, vector in enumerate([*invalid_vectors, [1.0, 0.0, 0.0]])
    ]
    unmatched_rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            spark.createDataFrame(valid_rows + unmatched_rows, VECTOR_SCHEMA)
        )
    ).rows
    assert_conflicting_columns_preserved(result_df)
    assert result_df.count() == len(valid_rows + unmatched_rows)
    assert {
        row.vec_id: (row.n_links, row.component_id, row.kept)
        for row in result_df.collect()
    } == {
        1: (1, 1, True),
        2: (1, 1, False),
        3: (1, 3, True),
        4: (0, 4, True),
        None: (1, 3, False),
        **{vec_id: (0, vec_id, True) for vec_id, _, _ in unmatched_rows},
    }


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicate_vectors(spark.createDataFrame([], VECTOR_SCHEMA))
    assert (result.rows.collect(), result.recall) == ([], 1.0)


def test_prunes_edge_occluded_by_nearer_neighbour():
    angles = np.radians([0, 10, 20, -15])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    sources, targets = flat_graph.build_pruned_edges(vectors, degree=8, alpha=1.2)
    assert targets[sources == 0].tolist() == [1, 3]


@pytest.mark.parametrize("dimensions", [8, 64])
def test_search_from_medoids_finds_neighbours_without_scanning_the_shard(dimensions):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, dimensions))).astype(np.float32)
    queries = l2_normalize(
        vectors[:300] + 0.3 * l2_normalize(rng.normal(size=(300, dimensions)))
    )
    index = GraphIndex()
    adjacency = flat_graph.build_adjacency(
        2000, *flat_graph.build_pruned_edges(vectors, index.degree, index.alpha)
    )
    search = flat_graph.RangeSearch(
        vectors, adjacency, queries.astype(np.float32), 0.93
    )
    matches = search.run(
        np.tile(flat_graph.find_medoids(vectors), (300, 1)),
        index.beam,
        2 * index.degree,
    )
    assert matches[queries @ vectors.T >= 0.931].mean() > 0.97
    assert search.seen.mean() < 0.25
