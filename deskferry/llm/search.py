"""Exact nearest neighbour search, pruned with multi-resolution segment statistics.

Split two vectors into the same segments. On a segment of length ``n`` their squared distance is at
least ``n * ((mean - mean')**2 + (deviation - deviation')**2)`` (Hwang, Han and Ahn, "A fast nearest
neighbor search algorithm by nonlinear embedding", 2012). These statistics preserve a vector's norm,
so the lower bound on the distance also gives an upper bound on the inner product. Shorter segments
give tighter but more expensive bounds. A candidate is pruned at the first resolution where it can't
reach the k-th best score so far, and only the remaining candidates are scored exactly.

Candidates are sorted by direction and norm into blocks of bounded size, each with a bounding box
over its coarsest statistics. Each query first searches its most promising block to get a pruning
threshold (the ``bar`` column), and is then routed only to blocks whose bounding box can reach that
threshold. A task holds one block in memory and streams its queries, so candidates are never
replicated. Nothing is broadcast or collected.

Edge cases: a row is skipped if its id or vector is null, or if a component is null or not finite.
Shorter vectors are zero-padded. Ties are broken by the lower id. Duplicate candidates are ranked
separately; queries are deduplicated by id, keeping the lowest vector. A query with fewer than ``k``
candidates returns all of them, and the result is empty if either input is. Integer vectors get exact
scores, clamped to the range of a long. Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from deskferry.concurrency import run_in_parallel
from deskferry.llm.arrays import Batches, concat_ranges, run_start_mask
from deskferry.operators.aggregates import deduplicate_by_key
from deskferry.operators.joins import get_task_count
from deskferry.operators.ordering import number_rows
from deskferry.operators.rows import union_all
from deskferry.scratch import materialize, materialize_with_metrics

Metric = Literal["inner_product", "squared_distance"]

# At each resolution, the top NUM_PROBES * k candidates by bound are scored exactly to raise the threshold early.
NUM_PROBES = 4
# Approximate number of query-candidate pairs for which a task computes bounds at once.
MAX_PAIRS_PER_BATCH = 1 << 20
# Tolerance on bounds, as a fraction of the largest possible gain. Far larger than any rounding error.
_ROUNDING_TOLERANCE = 1e-12


def _is_finite(vector: Column | str) -> Column:
    return forall(
        vector, lambda component: F.abs(component.cast("double")) < float("inf")
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    return when(
        _is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled so that row distances lower-bound vector distances."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix.ravel()[
        concat_ranges(
            np.arange(len(vectors)) * width, vectors.value_lengths().to_numpy()
        )
    ] = values
    return matrix


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _group_by_block_and_side(
    batches: Batches,
) -> Iterator[tuple[bool, Iterator[pa.RecordBatch]]]:
    """Group consecutive sorted rows by ``block`` and ``is_query``."""

    def iter_runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("block", "is_query")
            ]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(*keys)), batch.num_rows]
            ):
                yield keys[0][start], keys[1][start], batch[start:end]

    return (
        (is_query, map(itemgetter(2), group))
        for (_, is_query), group in groupby(iter_runs(), itemgetter(0, 1))
    )


@dataclass(frozen=True)
class BlockSearch:
    """Search kernel for blocks of ``width``-dimensional vectors.

    A *gain* is an inner product or a negated squared distance, so higher is always better.
    """

    k: int
    metric: Metric
    segment_lengths: Sequence[int]
    exclude_self: bool
    width: int

    def _all_gains(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        products = queries @ vectors.T
        if self.metric == "inner_product":
            return products
        return (
            2 * products
            - _rowwise_dot(queries, queries)[:, None]
            - _rowwise_dot(vectors, vectors)
        )

    def _largest_gain(self, *matrices: np.ndarray) -> float:
        return (
            4
            * self.width
            * max(max(float(matrix.max()), -float(matrix.min())) for matrix in matrices)
            ** 2
        )

    def _gains(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Compute exact gains for the given pairs, using doubles where lossless and Python integers beyond 64 bits."""
        max_gain = self._largest_gain(queries, vectors)
        is_integer = queries.dtype.kind == "i"
        if (
            is_integer
            and max_gain < 2**53
            and 32 * len(rows) > len(queries) * len(vectors)
        ):
            return self._all_gains(queries.astype(float), vectors.astype(float))[
                rows, columns
            ].astype(np.int64)
        gains = np.zeros(len(rows), queries.dtype)
        may_overflow = is_integer and max_gain >= 2.0**63
        for start in range(
            0, len(rows), step := max(MAX_PAIRS_PER_BATCH // self.width, 1)
        ):
            left = queries[rows[start : start + step]]
            right = vectors[columns[start : start + step]]
            left = left.astype(object) if may_overflow else left
            chunk_gains = (
                _rowwise_dot(left, right)
                if self.metric == "inner_product"
                else -_rowwise_dot(left - right, left - right)
            )
            gains[start : start + step] = (
                chunk_gains.clip(1 - 2**63, 2**63 - 1) if may_overflow else chunk_gains
            )
        return gains

    def survivors(
        self,
        query_levels: list[np.ndarray],
        block_levels: list[np.ndarray],
        mask: np.ndarray,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``mask`` of unpruned pairs and the per-query thresholds after each resolution.

        Both level lists hold the segment statistics for each resolution, followed by the full vectors.
        """
        tolerance = _ROUNDING_TOLERANCE * self._largest_gain(
            query_levels[-1], block_levels[-1]
        )
        for query_stats, block_stats in zip(query_levels[:-1], block_levels[:-1]):
            columns = np.flatnonzero(mask.any(axis=0))
            if len(columns) > NUM_PROBES * self.k:
                submask = mask[:, columns]
                mask = np.zeros_like(mask)
                bounds = np.where(
                    submask,
                    np.maximum(
                        self._all_gains(query_stats, block_stats[columns]), -(2.0**63)
                    ),
                    -np.inf,
                )
                probes = np.argpartition(bounds, -NUM_PROBES * self.k)[
                    :, -NUM_PROBES * self.k :
                ].ravel()
                rows = np.repeat(np.arange(len(query_stats)), NUM_PROBES * self.k)
                gains = self._gains(
                    query_levels[-1], block_levels[-1], rows, columns[probes]
                )
                gains = np.where(submask[rows, probes], gains, -np.inf).reshape(
                    len(query_stats), -1
                )
                thresholds = np.maximum(thresholds, np.sort(gains)[:, -self.k])
                mask[:, columns] = submask & (bounds >= thresholds[:, None] - tolerance)
            yield mask, thresholds

    def _levels(self, rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        vectors = _to_matrix(
            pa.chunked_array(rows["vector"]).combine_chunks(), self.width
        )
        return [
            *(segment_statistics(vectors, length) for length in self.segment_lengths),
            vectors,
        ]

    def _best(
        self,
        query_batch: pa.RecordBatch,
        ids: np.ndarray,
        block_levels: list[np.ndarray],
    ) -> pa.RecordBatch:
        query_levels = self._levels(query_batch)
        query_ids = query_batch["id"].to_numpy()
        mask = (query_ids[:, None] != ids) | (not self.exclude_self)
        *_, (mask, thresholds) = self.survivors(
            query_levels, block_levels, mask, query_batch["bar"].to_numpy()
        )
        rows, columns = np.nonzero(mask)
        gains = self._gains(query_levels[-1], block_levels[-1], rows, columns)
        order = np.flatnonzero(gains >= thresholds[rows])
        order = order[np.lexsort((ids[columns[order]], -gains[order], rows[order]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < self.k
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[rows[top_k]],
                "vec_id": ids[columns[top_k]],
                "gain": gains[top_k],
            }
        )

    def search(self, batches: Batches) -> Batches:
        """Yield each query's top k per block. Input must be sorted by block, with candidates before queries."""
        for is_query, group in _group_by_block_and_side(batches):
            if not is_query:
                candidates = pa.Table.from_batches(group)
                continue
            ids = candidates["id"].to_numpy()
            block_levels = self._levels(candidates)
            step = max(MAX_PAIRS_PER_BATCH // len(ids), 1)
            for query_batch in (
                batch[start : start + step]
                for batch in group
                for start in range(0, batch.num_rows, step)
            ):
                yield self._best(query_batch, ids, block_levels)

    def with_places(self, batches: Batches) -> Batches:
        """Add sort keys that cluster similar vectors: the signs of the first coarse means, and the squared norm."""
        for batch in batches:
            coarse_stats = segment_statistics(
                _to_matrix(batch["vector"], self.width), self.segment_lengths[0]
            )
            signs = np.packbits(
                coarse_stats[:, : coarse_stats.shape[1] // 2] > 0, axis=1
            )[:, 0].astype(np.int32)
            yield pa.record_batch(
                [*batch.columns, signs, _rowwise_dot(coarse_stats, coarse_stats)],
                ["id", "vector", "signs", "norm"],
            )

    def box(self, rows: pa.Table) -> pa.Table:
        """Return a block's bounding box.

        ``id`` is the block number. ``vector`` holds the minima, then the maxima, of its coarse statistics and norms.
        """
        coarse_stats = segment_statistics(
            _to_matrix(rows["vector"].combine_chunks(), self.width),
            self.segment_lengths[0],
        )
        points = np.column_stack(
            [coarse_stats, np.sqrt(_rowwise_dot(coarse_stats, coarse_stats))]
        )
        return pa.table(
            {
                "id": rows["block"][:1],
                "vector": [np.append(points.min(axis=0), points.max(axis=0))],
            }
        )

    def routes(
        self, queries: pa.Table, boxes: pa.Table, nearest_only: bool
    ) -> pa.Table:
        """Route each query to the ``blocks`` whose bounding box can reach its threshold.

        With ``nearest_only``, route it only to the block whose centre has the highest gain (``promise``).
        """
        blocks = [[]] * len(queries)
        best_centre_gains = np.full(len(queries), -np.inf)
        if len(queries) and len(boxes):
            extents = (
                boxes["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(boxes), 2, -1)
            )
            (low, high), (min_norms, max_norms) = (
                extents[:, :, :-1].swapaxes(0, 1),
                extents[:, :, -1].T,
            )
            block_ids = boxes["id"].to_numpy()
            for row, (stats, threshold) in enumerate(
                zip(self._levels(queries)[0], queries["bar"].to_numpy())
            ):
                norm = np.sqrt(stats @ stats)
                centre_gains = self._all_gains(stats[None], (low + high) / 2)[0]
                if self.metric == "inner_product":
                    bounds = np.minimum(
                        np.maximum(stats * low, stats * high).sum(axis=1),
                        norm * max_norms,
                    )
                else:
                    deltas = stats - stats.clip(low, high)
                    bounds = -np.maximum(
                        _rowwise_dot(deltas, deltas),
                        (norm - np.clip(norm, min_norms, max_norms)) ** 2,
                    )
                meets_threshold = (
                    np.maximum(bounds, -(2.0**63))
                    >= threshold - _ROUNDING_TOLERANCE * (norm + max_norms) ** 2
                )
                blocks[row], best_centre_gains[row] = (
                    block_ids[
                        [centre_gains.argmax()] if nearest_only else meets_threshold
                    ],
                    centre_gains.max(),
                )
        routed = queries.select(["id", "vector", "bar"]).append_column(
            "promise", pa.array(best_centre_gains)
        )
        return routed.append_column("blocks", pa.array(blocks, pa.list_(pa.int64())))


def _replicate_across_buckets(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    other_bucket_col: str,
    num_other_buckets: int,
) -> DataFrame:
    """Hash each row into one bucket on its own side and replicate it for every bucket on the other side."""
    bucket_expr = f"int(pmod(xxhash64(id), {num_buckets})) AS {bucket_col}"
    replicated_df = df.selectExpr(
        "*",
        bucket_expr,
        f"explode(sequence(0, {num_other_buckets - 1})) AS {other_bucket_col}",
    )
    # These rows are small but expensive to process, so AQE must not coalesce their partitions.
    return replicated_df.repartition(get_task_count(df.sparkSession), "across", "down")


@dataclass(frozen=True)
class BlockIndex:
    """Materialized ``candidates`` (``id``, ``vector``, ``block``) in ``count`` blocks, with bounding ``boxes``."""

    kernel: BlockSearch
    candidates: DataFrame
    boxes: DataFrame
    count: int

    @classmethod
    def of(
        cls, candidates: DataFrame, kernel: BlockSearch, block_size: int
    ) -> BlockIndex:
        keyed_df = candidates.mapInArrow(
            kernel.with_places, f"{candidates.schema.toDDL()}, signs int, norm double"
        )
        numbered_df, row_count = number_rows(
            materialize(keyed_df), ["signs", "norm", "id"], "number", after=-1
        )
        block_size = max(
            min(
                block_size,
                ceil(
                    row_count / candidates.sparkSession.sparkContext.defaultParallelism
                ),
            ),
            1,
        )
        blocks_df = numbered_df.selectExpr(
            "id", "vector", f"number DIV {block_size} AS block"
        )
        boxes_df = blocks_df.groupBy("block").applyInArrow(
            lambda rows: kernel.box(rows), "id long, vector array<double>"
        )
        return cls(
            kernel, blocks_df, materialize(boxes_df), ceil(row_count / block_size)
        )

    def visits(
        self,
        queries: DataFrame,
        query_count: int,
        bucket_size: int,
        nearest_only: bool = False,
    ) -> DataFrame:
        """Pair each query (``id``, ``vector``, ``bar``) with every ``block`` it must search.

        Queries and bounding boxes are bucketed, then cogrouped for each pair of buckets.
        """
        num_query_buckets, num_box_buckets = (
            max(ceil(count / bucket_size), 1) for count in (query_count, self.count)
        )
        grouped_queries = _replicate_across_buckets(
            queries, "across", num_query_buckets, "down", num_box_buckets
        ).groupBy("across", "down")
        grouped_boxes = _replicate_across_buckets(
            self.boxes, "down", num_box_buckets, "across", num_query_buckets
        ).groupBy("across", "down")
        kernel = self.kernel
        routed_df = grouped_queries.cogroup(grouped_boxes).applyInArrow(
            lambda left, right: kernel.routes(left, right, nearest_only),
            f"{queries.schema.toNullable().toDDL()}, promise double, blocks array<bigint>",
        )
        query_blocks_df = routed_df.selectExpr(
            *queries.columns, "promise", "explode(blocks) AS block"
        )
        return (
            deduplicate_by_key(query_blocks_df, ["id"], ["promise", "block"])
            if nearest_only
            else query_blocks_df
        ).drop("promise")

    def best(self, query_blocks_df: DataFrame) -> DataFrame:
        """Return each query's top k across its assigned blocks: ``query_id``, ``rank``, ``vec_id`` and ``gain``."""
        df = union_all([self.candidates, query_blocks_df]).selectExpr(
            "*", "bar IS NOT NULL AS is_query"
        )
        df = df.repartition(
            get_task_count(df.sparkSession), "block"
        ).sortWithinPartitions("block", "is_query")
        element_type = df.schema["vector"].dataType.elementType.simpleString()
        matches_df = df.mapInArrow(
            self.kernel.search, f"query_id long, vec_id long, gain {element_type}"
        )
        rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY gain DESC, vec_id) AS rank"
        return matches_df.selectExpr("query_id", rank_expr, "vec_id", "gain").where(
            f"rank <= {self.kernel.k}"
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: Metric = "inner_product",
    exclude_self: bool = True,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 2048,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The best score is the highest inner product
    or the lowest squared distance. With ``exclude_self``, a query never matches its own id. Block sizes
    are row counts that limit a task's memory use; larger blocks shuffle less data.
    """
    if (
        metric not in ("inner_product", "squared_distance")
        or k < 1
        or not segment_lengths
    ):
        raise ValueError(
            f"Cannot search for {k} neighbours by {metric} with segments of {segment_lengths}."
        )
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "bigint"
        if all(isinstance(data_type, IntegralType) for data_type in input_types)
        else "double"
    )
    queries, candidates = (
        df.selectExpr(
            "bigint(vec_id) AS id",
            f"CAST(embedding AS array<{element_type}>) AS vector",
        ).where(isnotnull("id") & _is_finite("vector"))
        for df in (queries, candidates)
    )
    unique_queries_df = queries.groupBy("id").agg(expr("min(vector) AS vector"))
    max_width_expr = "max(size(vector))"
    (queries, query_metrics), (candidates, candidate_metrics) = run_in_parallel(
        queries.sparkSession,
        lambda: materialize_with_metrics(
            materialize, unique_queries_df, rows="count(1)", width=max_width_expr
        ),
        lambda: materialize_with_metrics(materialize, candidates, width=max_width_expr),
    )
    kernel = BlockSearch(
        k,
        metric,
        segment_lengths,
        exclude_self,
        max(query_metrics["width"] or 1, candidate_metrics["width"] or 1),
    )
    index = BlockIndex.of(candidates, kernel, candidate_block)
    no_threshold = lit(float("-inf"))
    initial_matches_df = index.best(
        index.visits(
            queries.withColumn("bar", no_threshold),
            query_metrics["rows"],
            query_block,
            nearest_only=True,
        )
    )
    thresholds_df = initial_matches_df.where(f"rank = {k}").selectExpr(
        "query_id AS id", "double(gain) AS bar"
    )
    with_thresholds_df = materialize(
        queries.join(thresholds_df, "id", "left").withColumn(
            "bar", coalesce("bar", no_threshold)
        )
    )
    score_expr = "gain" if metric == "inner_product" else "abs(gain)"
    matches_df = index.best(
        index.visits(with_thresholds_df, query_metrics["rows"], query_block)
    )
    return matches_df.selectExpr("query_id", "rank", "vec_id", f"{score_expr} AS score")
