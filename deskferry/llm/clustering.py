"""Exact k-means on integer vectors, using a cheap lower bound to prune most centroids.

Vectors are rotated onto their principal axes. A vector's *sketch* (the ``outline`` column) holds its
leading rotated coordinates and the norm of the rest, and is computed once and stored with it. Rotation
preserves distances, and the distance between two residuals is at least the difference of their norms.
The squared distance between two sketches (the projected distance plus the squared difference of the
residual norms) therefore never exceeds the true squared distance. Centroids whose bound exceeds the
best distance so far are pruned, and the remaining candidates are verified in integer arithmetic.
Rounding error in the rotation can affect performance, but not results.

Each iteration is one pass that shuffles only each task's partial sums per centroid. The driver holds
the centroids and the covariance matrix, whose sizes depend on ``k`` and ``dimensions``.

When the centroids are fixed, as in ``assign_vectors``, the axes can be fitted to the centroids instead.
Their residuals are then small or zero, so the bounds stay tight even for vectors without structure.

Edge cases: a row is dropped if its ID or vector is null, or if the vector contains a null or has the
wrong dimension. Duplicate rows are each counted and assigned. Ties go to the centroid with the lower
index, and an empty cluster keeps its centroid. With fewer than ``k`` vectors there is one centroid per
vector, and empty input produces empty output. Distances and their sums saturate at the int64 maximum.
Extra columns are ignored, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deskferry.concurrency import run_in_parallel
from deskferry.llm.arrays import Batches, run_start_mask
from deskferry.scratch import materialize

# Approximate number of vector-centroid pairs that a task computes bounds for at a time.
MAX_PAIRS_PER_BATCH = 1 << 20
# Bounds are reduced by this fraction of the underlying squared norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INT64_MAX = 2**63 - 1
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _widen_if_overflow(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Convert the vectors to Python integers if their squared distances to ``others`` could overflow int64."""
    max_abs = max(
        max(-int(matrix.min(initial=0)), int(matrix.max(initial=0)))
        for matrix in (vectors, *others)
    )
    return (
        vectors.astype(object)
        if 4 * vectors.shape[1] * max_abs**2 > _INT64_MAX
        else vectors
    )


@dataclass(frozen=True)
class PcaRotation:
    """The ``mean`` and principal ``axes`` of a set of vectors. Axes are columns, in order of decreasing variance."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def of(cls, vectors: np.ndarray, leading: int) -> PcaRotation:
        """Fit the rotation to a small, non-empty set of in-memory vectors."""
        mean = vectors.mean(axis=0)
        axes = np.linalg.eigh((vectors - mean).T @ (vectors - mean)).eigenvectors
        return cls(mean, axes[:, ::-1].copy(), min(leading, vectors.shape[1]))

    def outlines(self, vectors: np.ndarray) -> np.ndarray:
        rotated = (vectors - self.mean) @ self.axes
        return np.column_stack(
            [
                rotated[:, : self.leading],
                np.sqrt(_squared_norms(rotated[:, self.leading :])),
            ]
        )

    def outlined(self, batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "outline",
                _to_list_array(
                    self.outlines(_to_matrix(batch["vector"], len(self.mean)))
                ),
            )


def fit_pca_rotation(
    vectors_df: DataFrame, dimensions: int, leading: int
) -> PcaRotation:
    """Fit principal axes to the ``vector`` column by summing per-partition Gram matrices."""
    gram_size = dimensions + 1

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((gram_size, gram_size))
        for batch in batches:
            # Append a column of ones so that the Gram matrix also holds the sums and the row count.
            augmented = np.column_stack(
                [_to_matrix(batch["vector"], dimensions), np.ones(batch.num_rows)]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(gram_size * gram_size), "product": gram.ravel()}
        )

    partials_df = vectors_df.select("vector").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    indices, sums = partials_df.groupBy("cell").sum("product").toArrow().columns
    moments = np.zeros((gram_size, gram_size))
    moments.ravel()[indices.to_numpy()] = sums.to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    axes = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean)).eigenvectors
    return PcaRotation(mean, axes[:, ::-1].copy(), min(leading, dimensions))


class Assignment(NamedTuple):
    """Each vector's nearest centroid and squared distance, and the total number of exact distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    verified: int


class Centroids:
    """Integer centroids, one per row, with their sketches."""

    def __init__(self, vectors: np.ndarray, rotation: PcaRotation) -> None:
        self.vectors = vectors
        self.rotation = rotation
        self.outlines = rotation.outlines(vectors)

    def lower_bounds(self, sketches: np.ndarray) -> np.ndarray:
        """Return lower bounds on the squared distances, with one row per centroid and one column per sketch."""
        norms = _squared_norms(self.outlines)[:, None] + _squared_norms(sketches)
        return (
            norms
            - 2 * self.outlines @ sketches.T
            - _ROUNDING_TOLERANCE * (norms + self.rotation.mean @ self.rotation.mean)
        )

    def assign(self, vectors: np.ndarray, sketches: np.ndarray) -> Assignment:
        """Find each vector's nearest centroid, starting at the lowest bound and pruning bounds above the best distance."""
        vectors = _widen_if_overflow(vectors, self.vectors)
        bounds = self.lower_bounds(sketches)
        clusters = bounds.argmin(axis=0)
        distances = _squared_norms(vectors - self.vectors[clusters])
        num_verified = len(vectors)
        bounds[clusters, np.arange(len(vectors))] = np.inf
        for cluster_id in np.flatnonzero((bounds <= distances).any(axis=1)):
            rows = np.flatnonzero(bounds[cluster_id] <= distances)
            new_distances = _squared_norms(vectors[rows] - self.vectors[cluster_id])
            num_verified = num_verified + len(rows)
            is_better = (new_distances < distances[rows]) | (
                (new_distances == distances[rows]) & (cluster_id < clusters[rows])
            )
            clusters[rows[is_better]], distances[rows[is_better]] = (
                cluster_id,
                new_distances[is_better],
            )
        return Assignment(clusters, distances, num_verified)

    def _assigned(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Assignment]]:
        batch_size = max(MAX_PAIRS_PER_BATCH // max(len(self.vectors), 1), 256)
        for batch in (
            full_batch[i : i + batch_size]
            for full_batch in batches
            for i in range(0, full_batch.num_rows, batch_size)
        ):
            vectors = _to_matrix(batch["vector"], self.vectors.shape[1])
            yield batch, vectors, self.assign(
                vectors, _to_matrix(batch["outline"], self.outlines.shape[1])
            )

    def members(self, batches: Batches) -> Batches:
        for batch, _, (clusters, distances, _) in self._assigned(batches):
            distances = np.minimum(distances, _INT64_MAX).astype(np.int64)
            yield pa.record_batch(
                {
                    "vec_id": batch["id"],
                    "cluster": clusters.astype(np.int32),
                    "distance": distances,
                }
            )

    def totals(self, batches: Batches) -> Batches:
        """Yield a partition's component sums and count per centroid, summing high and low bits separately to avoid overflow."""
        partial_sums = np.zeros(
            (2, len(self.vectors), self.vectors.shape[1] + 1), np.int64
        )
        for _, vectors, (clusters, _, _) in self._assigned(batches):
            order = np.argsort(clusters)
            starts = np.flatnonzero(run_start_mask(clusters[order]))
            augmented = np.column_stack([vectors[order], np.ones(len(order), np.int64)])
            for acc, values in zip(
                partial_sums, (augmented >> 32, augmented & (2**32 - 1))
            ):
                acc[clusters[order[starts]]] += np.add.reduceat(values, starts)
        high, low = partial_sums.reshape(2, -1)
        cells = np.flatnonzero(high | low)
        yield pa.record_batch({"cell": cells, "high": high[cells], "low": low[cells]})

    def moved(self, sketched_df: DataFrame) -> Centroids:
        """Run one Lloyd iteration, updating each non-empty cluster's centroid to the floor of its mean."""
        partials_df = sketched_df.select("vector", "outline").mapInArrow(
            self.totals, "cell long, high long, low long"
        )
        total_expr = expr(f"sum(CAST(high AS decimal(20, 0)) * {2**32} + low)")
        totals = np.zeros((len(self.vectors), self.vectors.shape[1] + 1), object)
        for cell, value in partials_df.groupBy("cell").agg(total_expr).collect():
            totals.flat[cell] = int(value)
        sums, counts = totals[:, :-1], totals[:, -1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.vectors)
        return Centroids(means.astype(np.int64), self.rotation)


@dataclass(frozen=True)
class Clustering:
    """The final centroids and the materialized ``members``: ``vec_id``, ``cluster`` and squared ``distance``."""

    centroids: Centroids
    members: DataFrame

    def resume(self, vectors_df: DataFrame, rounds: int) -> Clustering:
        """Warm-start k-means from these centroids, on the same or different vectors."""
        k, dimensions = self.centroids.vectors.shape
        return cluster_vectors(
            vectors_df, k, dimensions, rounds, start=self.centroids.vectors
        )

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` and the total ``inertia``."""
        stats_df = self.members.groupBy("cluster").agg(
            expr("count(1)"), expr("sum(CAST(distance AS decimal(28, 0)))")
        )
        stats_by_cluster = {
            cluster: (size, int(inertia))
            for cluster, size, inertia in stats_df.collect()
        }
        stats = [
            stats_by_cluster.get(cluster_id, (0, 0))
            for cluster_id in range(len(self.centroids.vectors))
        ]
        total_inertia = sum(inertia for _, inertia in stats)
        columns = {
            "cluster": np.arange(len(stats), dtype=np.int32),
            "centroid": _to_list_array(self.centroids.vectors),
            "size": pa.array([size for size, _ in stats], pa.int64()),
            "cluster_inertia": pa.array(
                [min(inertia, _INT64_MAX) for _, inertia in stats], pa.int64()
            ),
            "inertia": pa.array(
                [min(total_inertia, _INT64_MAX)] * len(stats), pa.int64()
            ),
        }
        return self.members.sparkSession.createDataFrame(pa.table(columns))


def _init_centroids(
    vectors_df: DataFrame, k: int, dimensions: int, seed: int
) -> np.ndarray:
    sample_df = (
        vectors_df.selectExpr(f"sha2('{seed:d}:' || id, 256) AS draw", "vector")
        .orderBy("draw", "vector")
        .limit(k)
    )
    return np.array([row.vector for row in sample_df.collect()], np.int64).reshape(
        -1, dimensions
    )


def _filter_valid_vectors(vectors_df: DataFrame, k: int, dimensions: int) -> DataFrame:
    if k < 1 or dimensions < 1:
        raise ValueError("Clustering needs at least one centroid and one dimension.")
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS id",
        "explode(array(CAST(embedding AS array<bigint>))) AS vector",
    )
    # The explode blocks predicate pushdown, so Spark doesn't recompute a derived embedding for each predicate.
    is_valid_vector = (
        f"size(vector) = {dimensions:d} AND get(sort_array(vector), 0) IS NOT NULL"
    )
    return typed_df.where(f"id IS NOT NULL AND {is_valid_vector}")


def _resolve_leading_dimensions(dimensions: int, leading: int | None) -> int:
    return -(-dimensions // 4) if leading is None else leading


def cluster_vectors(
    vectors_df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int,
    seed: int = 1,
    leading: int | None = None,
    start: ArrayLike | None = None,
) -> Clustering:
    """Cluster rows of ``vec_id`` and integer ``embedding`` with Lloyd's algorithm, then run a final assignment pass.

    The initial centroids are ``start`` if given, otherwise the ``k`` vectors with the lowest SHA-256 of 'SEED:ID'.
    Iteration stops early on convergence. ``leading`` (default: a quarter of the dimensions) only affects performance.
    """
    start_vectors = (
        None if start is None else np.array(start, np.int64).reshape(k, dimensions)
    )
    valid_df = materialize(_filter_valid_vectors(vectors_df, k, dimensions))
    rotation, initial_vectors = run_in_parallel(
        vectors_df.sparkSession,
        lambda: fit_pca_rotation(
            valid_df, dimensions, _resolve_leading_dimensions(dimensions, leading)
        ),
        lambda: (
            _init_centroids(valid_df, k, dimensions, seed)
            if start_vectors is None
            else start_vectors
        ),
    )
    sketched_df = materialize(
        valid_df.mapInArrow(
            rotation.outlined, "id long, vector array<bigint>, outline array<double>"
        )
    )
    centroids = Centroids(initial_vectors, rotation)
    for _ in range(rounds):
        previous = centroids
        centroids = centroids.moved(sketched_df)
        if np.array_equal(previous.vectors, centroids.vectors):
            break
    return Clustering(
        centroids,
        materialize(sketched_df.mapInArrow(centroids.members, _ASSIGNMENT_SCHEMA)),
    )


def assign_vectors(
    vectors_df: DataFrame, centroids: ArrayLike, leading: int | None = None
) -> DataFrame:
    """Return the nearest ``cluster`` and squared ``distance`` for each row of ``vec_id`` and ``embedding``.

    ``centroids`` has one row of integers per fixed centroid. This is one pass with no shuffle, so it supports streaming.
    """
    matrix = np.array(centroids, np.int64, ndmin=2)
    valid_df = _filter_valid_vectors(vectors_df, *matrix.shape)
    model = Centroids(
        matrix,
        PcaRotation.of(matrix, _resolve_leading_dimensions(matrix.shape[1], leading)),
    )
    return valid_df.mapInArrow(
        lambda batches: model.members(model.rotation.outlined(batches)),
        _ASSIGNMENT_SCHEMA,
    )
