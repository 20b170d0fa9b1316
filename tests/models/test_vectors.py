"""Test clustering and nearest-neighbour search on edge-case vectors."""

import numpy as np
import pyarrow as pa
import pytest

from spokewise.models import neighbours
from spokewise.models.clustering import k_means
from spokewise.models.neighbours import nearest_neighbours
from spokewise.models.vectors import dot_products, build_share_vectors
from tests.support.compare import assert_rows, rows
from tests.support.frames import make_df
from tests.support.settings import as_if_large


def make_vectors(spark, amounts):
    entries = [
        (int(i), f"f{j}", int(amounts[i, j])) for i, j in zip(*np.nonzero(amounts))
    ]
    df = make_df(spark, entries, "owner long, feature string, amount long")
    return build_share_vectors(df, "owner", "feature", "amount")


@pytest.fixture(scope="module")
def amounts():
    """Return 270 random vectors, 130 that are equal once normalized, and 20 orthogonal ones."""
    matrix = np.zeros((420, 26), dtype=int)
    matrix[:270, :6] = np.random.default_rng(0).geometric(0.3, (270, 6)) - [
        0,
        1,
        1,
        1,
        1,
        1,
    ]
    matrix[270:400, :2] = np.arange(1, 131)[:, None] * [1, 2]
    matrix[400:, 6:] = np.eye(20)
    return matrix


@pytest.mark.parametrize("tolerance", [0, 0.01])
def test_search_without_probe_limit_is_exact_within_tolerance(
    spark, amounts, tolerance
):
    vectors = make_vectors(spark, amounts)
    neighbours_df = nearest_neighbours(
        vectors, 3, tolerance=tolerance, cell_size=12, probes=None
    )
    ids, ranks, neighbour_ids, similarity = map(
        np.array, zip(*sorted(rows(neighbours_df)))
    )
    unit_vectors = amounts / np.linalg.norm(amounts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    assert (
        list(ranks) == [1, 2, 3] * 420 and len(set(zip(ids, neighbour_ids))) == 3 * 420
    )
    assert np.allclose(similarity, cosines[ids, neighbour_ids])
    assert (similarity >= -np.sort(-cosines)[:, :3].ravel() - tolerance - 1e-9).all()


def test_search_expands_when_nearest_cells_are_insufficient(spark):
    amounts = np.random.default_rng(0).geometric(0.2, (400, 60))
    actual = sorted(
        rows(
            nearest_neighbours(make_vectors(spark, amounts), 5, cell_size=64, probes=6)
        )
    )
    unit_vectors = amounts / np.linalg.norm(amounts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    similarity = np.array([row[3] for row in actual])
    assert (similarity >= -np.sort(-cosines)[:, :5].ravel() - 0.01).mean() >= 0.95


def test_comparisons_scale_roughly_linearly_with_vector_count(spark, monkeypatch):
    comparison_counter = spark.sparkContext.accumulator(0)
    totals = []

    def spy_dot_products(left, right):
        comparison_counter.add(left.num_rows * right.num_rows)
        return dot_products(left, right)

    monkeypatch.setattr(neighbours, "dot_products", spy_dot_products)
    for size in (2000, 8000):
        vectors = make_vectors(
            spark, np.random.default_rng(0).geometric(0.2, (size, 12))
        )
        assert len(rows(nearest_neighbours(vectors, 5, cell_size=64))) == 5 * size
        totals.append(comparison_counter.value - sum(totals))
    assert totals[1] <= 5 * totals[0]


def test_fewer_vectors_than_neighbours(spark):
    assert_rows(
        nearest_neighbours(make_vectors(spark, np.eye(2)), 5),
        [(0, 1, 1, 0.0), (1, 1, 0, 0.0)],
    )
    assert nearest_neighbours(make_vectors(spark, np.eye(1)), 5).isEmpty()


def test_k_means_with_small_summary_converges_and_is_deterministic(spark, amounts):
    members = rows(k_means(make_vectors(spark, amounts), 3, summary_size=100).members)
    _, _, clusters, actual_distances = map(np.array, zip(*sorted(members)))
    share_vectors = amounts / amounts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [share_vectors[clusters == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3)]
    )
    centroid_distances = np.linalg.norm(share_vectors[:, None] - centroids, axis=2)
    assert np.allclose(
        actual_distances, centroid_distances[np.arange(420), clusters - 1], atol=1e-7
    )
    assert (centroid_distances.argmin(axis=1) == clusters - 1).mean() >= 0.995
    assert len(set(clusters[270:400])) == 1
    with as_if_large(spark):
        assert_rows(
            k_means(make_vectors(spark, amounts), 3, summary_size=100).members, members
        )


def test_k_means_assigns_small_outlier_group_to_separate_cluster(spark):
    groups = np.repeat(np.arange(5), [5000, 5000, 5000, 5000, 4])
    amounts = 10_000 * np.eye(5, dtype=int)[groups]
    amounts += np.random.default_rng(0).integers(1, 100, amounts.shape)
    members = sorted(rows(k_means(make_vectors(spark, amounts), 5).members))
    assert len({(group, member[2]) for group, member in zip(groups, members)}) == 5
    share_vectors = amounts / amounts.sum(axis=1, keepdims=True)
    optimal_inertia = sum(
        share_vectors[groups == g].var(axis=0).sum() * (groups == g).sum()
        for g in range(5)
    )
    assert sum(member[3] ** 2 for member in members) <= 1.15 * optimal_inertia


def test_fewer_distinct_vectors_than_clusters(spark):
    members = sorted(
        rows(
            k_means(make_vectors(spark, np.array([[1, 2], [2, 4], [3, 0]])), 5).members
        )
    )
    assert members[0][2] == members[1][2] == 3 - members[2][2]
    assert [member[3] for member in members] == [0, 0, 0]


def test_dot_products_over_many_features():
    dense = np.random.default_rng(1).random((3, 2500))
    block = pa.table(
        {"features": [[f"f{j}" for j in range(2500)]] * 3, "weights": list(dense)}
    )
    assert np.allclose(dot_products(block, block.slice(1)), dense @ dense[1:].T)
