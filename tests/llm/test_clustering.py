"""Tests for k-means clustering against a brute-force implementation of Lloyd's algorithm."""

from __future__ import annotations

import numpy as np
import pytest

from deskferry.llm.clustering import (
    Centroids,
    PcaRotation,
    assign_vectors,
    cluster_vectors,
    fit_pca_rotation,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_tuples,
)
from tests.llm.frames import with_conflicting_columns
from tests.llm.plain import run_lloyd_kmeans


def vectors(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<bigint>", rows)
    ).repartition(3)


def make_blobs(count: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return cluster centres in a random four-dimensional subspace, and points sampled around them."""
    rng = np.random.default_rng(0)
    centres = (rng.normal(0, 40, (32, 4)) @ rng.normal(size=(4, dimensions))).astype(
        np.int64
    ) + 1000
    return centres, centres[rng.integers(32, size=count)] + rng.integers(
        -9, 10, (count, dimensions)
    )


def assert_equals_brute_force(
    spark, rows: list[tuple], k: int, dimensions: int, **kwargs
) -> None:
    clustering = cluster_vectors(
        vectors(spark, rows), k, dimensions, rounds=3, **kwargs
    )
    centroids, members = run_lloyd_kmeans(rows, k, dimensions, rounds=3)
    assert clustering.centroids.vectors.tolist() == centroids
    assert_rows_equal(
        clustering.members,
        [(n, cluster, min(distance, 2**63 - 1)) for n, cluster, distance in members],
    )
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(len(centroids))
    ]
    expected = [
        (n, min(inertia, 2**63 - 1), min(sum(inertias), 2**63 - 1))
        for n, inertia in enumerate(inertias)
    ]
    assert_rows_equal(
        clustering.clusters().select("cluster", "cluster_inertia", "inertia"), expected
    )


def test_clustered_vectors_match_brute_force(spark):
    assert_equals_brute_force(
        spark, list(enumerate(make_blobs(600, 24)[1].tolist())), 12, 24
    )


@pytest.mark.parametrize("leading", [0, 3])
def test_handles_ties_duplicate_centroids_and_invalid_rows(spark, leading):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-1, 2, (200, 3)).tolist(), -50)
    )
    invalid_rows = [
        (None, [0, 0, 0]),
        (300, None),
        (301, []),
        (302, [1, None, 1]),
        (303, [1, 1]),
        (304, [1, 1, 1, 1]),
    ]
    assert_equals_brute_force(
        spark,
        [*rows, *rows[:9], (0, [1, -1, 1]), *invalid_rows],
        16,
        3,
        leading=leading,
    )


def test_handles_overflow_in_squared_components(spark):
    rows = [
        (1, [2**63 - 1, 0]),
        (2, [2**63 - 2, 5]),
        (3, [-(2**63), 1]),
        (4, [0, 0]),
        (5, [3, -4]),
        (6, [2**40, 7]),
    ]
    assert_equals_brute_force(spark, rows, 3, 2)


@pytest.mark.parametrize("rows", [[], [(1, [4, -2])]])
def test_handles_fewer_vectors_than_centroids(spark, rows):
    assert_equals_brute_force(spark, rows, 4, 2)


def test_lower_bounds_hold_and_prune_most_centroids(spark):
    centres, points = make_blobs(3000, 48)
    rotation = fit_pca_rotation(
        create_df(spark, "vector array<bigint>", [(row,) for row in points.tolist()]),
        48,
        leading=4,
    )
    centroids = Centroids(centres, rotation)
    projections = rotation.outlines(points)
    distances = ((centres[:, None] - points) ** 2).sum(axis=2)
    assert (centroids.lower_bounds(projections) <= distances).all()
    assignment = centroids.assign(points, projections)
    assert (assignment.clusters == distances.argmin(axis=0)).all()
    assert assignment.verified < 0.05 * distances.size


def test_assignments_are_independent_of_partitioning(spark):
    input_df = vectors(spark, list(enumerate(make_blobs(300, 8)[1].tolist())))
    assert_rows_equal(
        cluster_vectors(input_df.coalesce(1), 5, 8, 2).members,
        collect_tuples(cluster_vectors(input_df, 5, 8, 2).members),
    )


def test_resumed_run_matches_uninterrupted_run(spark):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-50, 50, (300, 6)).tolist())
    )
    resumed = cluster_vectors(vectors(spark, rows), 7, 6, rounds=1).resume(
        vectors(spark, rows), rounds=2
    )
    assert_rows_equal(resumed.members, run_lloyd_kmeans(rows, 7, 6, rounds=3)[1])


def test_assign_vectors_avoids_shuffle_and_supports_streaming(spark, tmp_path):
    points = np.random.default_rng(3).integers(-2, 3, (300, 5))
    centres = points[[0, 1, 2, 1, 3, 4]]
    distances = ((centres[:, None] - points) ** 2).sum(axis=2)
    expected = list(
        zip(
            range(300),
            distances.argmin(axis=0).tolist(),
            distances.min(axis=0).tolist(),
        )
    )
    invalid_rows = [(None, [0] * 5), (300, None), (301, [1]), (302, [1, None, 1, 1, 1])]
    vectors(spark, [*enumerate(points.tolist()), *invalid_rows]).write.parquet(
        str(tmp_path / "vectors")
    )
    input_df = spark.read.parquet(str(tmp_path / "vectors"))
    assigned_df = assign_vectors(input_df, centres.tolist())
    assert_rows_equal(assigned_df, expected)
    assert (
        "Exchange" not in get_executed_plan(assigned_df)
        and assign_vectors(input_df.limit(0), centres).isEmpty()
    )
    stream_df = assign_vectors(
        spark.readStream.schema(input_df.schema).parquet(str(tmp_path / "vectors")),
        centres,
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "assigned")).awaitTermination()
    assert_rows_equal(spark.read.parquet(str(tmp_path / "assigned")), expected)
    with pytest.raises(ValueError, match="at least one centroid"):
        assign_vectors(input_df, [])


def test_pca_fitted_on_centroids_prunes_nearly_all_candidates_on_random_data():
    points = np.random.default_rng(4).integers(-64, 64, (5000, 64))
    centres = points[:16] // 4
    rotation = PcaRotation.of(centres, leading=16)
    assignment = Centroids(centres, rotation).assign(points, rotation.outlines(points))
    assert (
        assignment.clusters
        == ((centres[:, None] - points) ** 2).sum(axis=2).argmin(axis=0)
    ).all()
    assert assignment.verified < 1.01 * len(points)
