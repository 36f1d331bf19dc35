"""Partition refinement for ``row_groups``: split a task's row clusters by additional columns.

A batch has one row per cluster: the index of its clustering column (``home``) and its ``rows``, each with a ``row``
number and the codes ``c0``, ``c1``, ... A code is 0 for a unique value and negative for a frequent one.
Each entry of ``claims`` is a column set encoded as a bitmask.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_groups(
    members: np.ndarray, group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each group by its members' values and drop the resulting singletons."""
    order = np.lexsort((values, group_ids))
    members = members[order]
    group_ids = group_ids[order]
    values = values[order]
    is_boundary = np.ones(len(members) + 1, bool)
    is_boundary[1:-1] = (group_ids[1:] != group_ids[:-1]) | (values[1:] != values[:-1])
    non_singleton = ~(is_boundary[:-1] & is_boundary[1:])
    return members[non_singleton], np.cumsum(is_boundary[:-1])[non_singleton]


def _refine_groups(
    codes: np.ndarray,
    eligible: np.ndarray,
    members: np.ndarray,
    group_ids: np.ndarray,
    pending: list,
) -> Iterator:
    """Yield each column set's members and group ids after splitting by its remaining columns.

    Column sets with a common prefix share the splits for that prefix.
    """
    by_next_column = defaultdict(list)
    for column_mask, columns in pending if len(members) else ():
        if columns:
            by_next_column[columns[0]].append((column_mask, columns[1:]))
        else:
            yield column_mask, members, group_ids
    for column, remaining in by_next_column.items():
        is_eligible = eligible[column, members]
        yield from _refine_groups(
            codes,
            eligible,
            *_split_groups(
                members[is_eligible],
                group_ids[is_eligible],
                codes[column, members[is_eligible]],
            ),
            remaining,
        )


def _iter_groups(
    batch: pa.RecordBatch, claims: Sequence[int], order: Sequence[int]
) -> Iterator:
    """Yield, per column set, the row numbers in group order and each group's offset, size and agree-set bitmask."""
    records = batch["rows"].flatten()
    cluster_sizes = batch["rows"].value_lengths().to_numpy()
    row_numbers, *columns = (column.to_numpy() for column in records.flatten())
    codes = np.stack(columns)
    cluster_ids = np.repeat(np.arange(len(batch)), cluster_sizes)
    cluster_columns = batch["home"].to_numpy()[cluster_ids]
    for position, cluster_column in enumerate(order):
        indices = np.flatnonzero(cluster_columns == cluster_column)
        if not len(indices):
            continue
        # Skip groups with a rare value in an earlier column: they are found in that column's cluster.
        eligible = codes != 0
        earlier_columns = list(order[:position])
        eligible[earlier_columns] = codes[earlier_columns] < 0
        pending = [
            (
                column_mask,
                [i for i in order if i != cluster_column and column_mask >> i & 1],
            )
            for column_mask in claims
            if column_mask >> cluster_column & 1
        ]
        for column_mask, members, group_ids in _refine_groups(
            codes, eligible, indices, cluster_ids[indices], pending
        ):
            offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
            sizes, values = np.diff(offsets, append=len(members)), codes[:, members]
            min_codes, max_codes = (
                ufunc.reduceat(values, offsets, axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            agree_masks = (1 << np.arange(len(codes))) @ (
                (min_codes == max_codes) & (min_codes != 0)
            )
            yield column_mask, row_numbers[members], offsets, sizes, agree_masks


def _batches(chunks: list[tuple], column_names: list[str]) -> Iterator[pa.RecordBatch]:
    if chunks:
        yield pa.record_batch(
            [np.concatenate(column).astype(np.int64) for column in zip(*chunks)],
            column_names,
        )


def count_groups(
    claims: Sequence[int], order: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Yield the number of ``groups`` and their total ``size`` per column set and agree set (``agreed``)."""
    for batch in batches:
        chunks = []
        for column_mask, _, _, sizes, agree_masks in _iter_groups(batch, claims, order):
            unique_masks, inverse, group_counts = np.unique(
                agree_masks, return_inverse=True, return_counts=True
            )
            chunks.append(
                (
                    np.full(len(unique_masks), column_mask),
                    unique_masks,
                    np.bincount(inverse, sizes),
                    group_counts,
                )
            )
        yield from _batches(chunks, ["claim", "agreed", "size", "groups"])


def list_members(
    claims: Sequence[int], order: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Yield, per column set, each grouped ``row`` with its group's ``first_row``, ``size`` and ``agreed`` columns."""
    for batch in batches:
        for column_mask, row_numbers, offsets, sizes, agree_masks in _iter_groups(
            batch, claims, order
        ):
            group_stats = (
                np.repeat(stat, sizes)
                for stat in (
                    np.minimum.reduceat(row_numbers, offsets),
                    sizes,
                    agree_masks,
                )
            )
            chunks = [
                (np.full(len(row_numbers), column_mask), row_numbers, *group_stats)
            ]
            yield from _batches(chunks, ["claim", "row", "first_row", "size", "agreed"])
