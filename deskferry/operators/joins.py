"""Skew-resistant joins that stay parallel when a single key accounts for much of the data.

The rows of a hot key are salted across several *tiles* (salt buckets), and the matching rows from the
other side are replicated to each tile.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from deskferry.scratch import (
    materialize,
    materialize_with_metrics,
    get_materialized_size,
)

# Fraction of rows sampled to detect hot keys. A key sampled fewer than MIN_HOT_KEY_SAMPLES times is never hot.
SAMPLE_FRACTION = 1 / 16
MIN_HOT_KEY_SAMPLES = 8
# Target number of rows per tile when splitting a key with a high fan-out.
ROWS_PER_TILE = 256
# Assumed row size when only the row count is known.
ESTIMATED_ROW_BYTES = 200
# Maximum number of 64-bit words in a broadcast id bitmap.
BITMAP_WORDS = 2**20
_WORD = f"pmod(shiftright(`{{}}`, 6), {BITMAP_WORDS})"
_BIT = "int(`{}` & 63)"


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks per stage that the session is configured for."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer partitions than cores. Use before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the files of a scratch table are within ``spark.sql.autoBroadcastJoinThreshold``.

    The table may have been narrowed or filtered since it was stored. Rows of any other origin
    never fit, since well-compressed files say nothing about their size in memory.
    """
    size_bytes = get_materialized_size(table)
    return size_bytes is not None and size_bytes <= get_broadcast_threshold(
        table.sparkSession
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a scratch table that is within the threshold; otherwise a join shuffles it."""
    return broadcast(table) if fits_broadcast(table) else table


def _detect_hot_keys(rows: DataFrame, key_cols: list[str]) -> dict[str, DataFrame]:
    """Return a table of tile counts (``_hash``, ``_tiles``) for each column that has hot keys.

    Each hot key gets enough tiles to bring it down to a quarter of the average rows per task. A single
    pass over a sample covers all columns. At most four keys per task can exceed that size, so the
    tables are bounded and safe to broadcast.
    """
    hashes = posexplode(array(*map(xxhash64, key_cols))).alias("place", "_hash")
    counts = (
        rows.select(*key_cols)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("place", "_hash")
        .count()
    )
    max_exprs = {
        f"highest_{index}": f"max(IF(place = {index}, count, 0))"
        for index in range(len(key_cols))
    }
    counts, metrics = materialize_with_metrics(
        lambda df: materialize(df.where(f"count > {MIN_HOT_KEY_SAMPLES}")),
        counts,
        total="sum(count)",
        **max_exprs,
    )
    tile_size = max(
        (metrics["total"] or 0)
        // (len(key_cols) * 4 * get_task_count(rows.sparkSession)),
        MIN_HOT_KEY_SAMPLES,
    )
    hot_keys = counts.where(f"count > {tile_size}").selectExpr(
        "place", "_hash", f"int(ceil(count / {tile_size})) AS _tiles"
    )
    return {
        key: broadcast(hot_keys.where(f"place = {index}").drop("place"))
        for index, key in enumerate(key_cols)
        if (metrics[f"highest_{index}"] or 0) > tile_size
    }


def _salt_join_sides(
    skewed_df: DataFrame,
    id_col: str,
    other_df: DataFrame,
    key: str,
    tile_counts: DataFrame,
) -> list[DataFrame]:
    """Add a ``_tile`` column to both sides, salting ``skewed_df`` and replicating ``other_df`` to every tile.

    ``tile_counts`` holds the ``_hash`` and ``_tiles`` of the keys that need more than one tile.
    """
    num_tiles = "coalesce(_tiles, 1)"
    sides = [
        (skewed_df, f"int(pmod(xxhash64(`{id_col}`), {num_tiles}))"),
        (other_df, f"explode(sequence(0, {num_tiles} - 1))"),
    ]
    return [
        df.withColumn("_hash", xxhash64(key))
        .join(tile_counts, "_hash", "left")
        .withColumn("_tile", expr(tile_expr))
        .drop("_hash", "_tiles")
        for df, tile_expr in sides
    ]


def repartition_with_salt(
    rows: DataFrame, id_cols: Sequence[str], key: str, num_partitions: int
) -> DataFrame:
    """Repartition materialized rows by ``key`` and a new ``tile`` column.

    ``tile`` is a salt derived from ``id_cols`` for hot keys, and null for all other keys.
    """
    tile_counts = _detect_hot_keys(rows, [key]).get(key)
    if tile_counts is None:
        return rows.repartition(num_partitions, key).withColumn(
            "tile", lit(None).cast("long")
        )
    with_tile_counts = rows.withColumn("_hash", xxhash64(key)).join(
        tile_counts, "_hash", "left"
    )
    salted_df = with_tile_counts.select(
        *rows.columns, pmod(xxhash64(*id_cols), "_tiles").alias("tile")
    )
    return salted_df.repartition(num_partitions, key, "tile")


def _join_on_salted_key(
    rows: DataFrame,
    id_col: str,
    other_df: DataFrame,
    key: str,
    tile_counts: DataFrame | None,
    how: str,
) -> DataFrame:
    if tile_counts is None:
        return rows.join(other_df, key, how)
    rows, other_df = _salt_join_sides(rows, id_col, other_df, key, tile_counts)
    return rows.join(other_df, [key, "_tile"], how).drop("_tile")


def salted_join(
    rows: DataFrame,
    id_col: str,
    other_df: DataFrame,
    key: str,
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Inner or left join materialized rows, which may be skewed on ``key``, to any other DataFrame.

    Hot keys are detected from a sample and their rows are salted by ``id_col``. This is skipped if
    ``rows`` is small, based on ``row_count`` if given and on its file size otherwise.
    """
    size_bytes = (
        get_materialized_size(rows)
        if row_count is None
        else row_count * ESTIMATED_ROW_BYTES
    )
    is_small = size_bytes is not None and size_bytes <= get_broadcast_threshold(
        rows.sparkSession
    )
    hot_keys = {} if is_small else _detect_hot_keys(rows, [key])
    return _join_on_salted_key(rows, id_col, other_df, key, hot_keys.get(key), how)


def lookup_join(
    rows: DataFrame, id_col: str, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join rows to each table in ``lookups``, which maps a join key to its lookup table.

    Scratch tables within the broadcast threshold are broadcast. All others are joined as in
    ``salted_join``, with null salted like any other key.
    """
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_keys = _detect_hot_keys(rows, shuffle_keys) if shuffle_keys else {}
    for key, lookup in lookups.items():
        if key in shuffle_keys:
            rows = _join_on_salted_key(
                rows, id_col, lookup, key, hot_keys.get(key), how
            )
        else:
            rows = rows.join(broadcast(lookup), key, how)
    return rows


class IdFilter:
    """Membership filter for a set of ids, backed by a materialized bitmap. Created by ``id_filter``."""

    def __init__(self, ids: DataFrame, bitmap: DataFrame) -> None:
        self._ids = ids
        self._marks, metrics = materialize_with_metrics(
            materialize, bitmap, folded="count_if(_folded)"
        )
        self._folded = bool(metrics["folded"])

    def __call__(self, rows: DataFrame, key: str, keep: bool = True) -> DataFrame:
        how = "left_semi" if keep else "left_anti"
        bit_is_set = (
            f"_word = {_WORD.format(key)} AND bit_get(_bits, {_BIT.format(key)}) = 1"
        )
        if not self._folded:
            return rows.join(
                broadcast(self._marks),
                expr(f"{bit_is_set} AND _block = shiftright(`{key}`, 6)"),
                how,
            )
        candidates = (
            rows.join(broadcast(self._marks), expr(bit_is_set), how) if keep else rows
        )
        return candidates.join(self._ids, expr(f"`{key}` = _id"), how)

    def union(self, other: IdFilter) -> IdFilter:
        """Return a filter for the ids of both filters by merging their bitmaps, without rescanning the ids."""
        bitmap = (
            self._marks.union(other._marks)
            .groupBy("_word")
            .agg(
                expr("bit_or(_bits) AS _bits"),
                expr("bool_or(_folded) OR min(_block) != max(_block) AS _folded"),
                expr("min(_block) AS _block"),
            )
        )
        return IdFilter(self._ids.union(other._ids), bitmap)


def id_filter(ids: DataFrame) -> IdFilter:
    """Return a callable that semi joins rows to a column of integer ids, or anti joins them with ``keep=False``.

    The ids are stored in a bitmap of bounded size, so rows are filtered without a shuffle. If the id range exceeds
    the bitmap's capacity, ids can collide, and the rows that the bitmap cannot rule out go through a regular join.
    """
    ids = ids.toDF("_id").dropna()
    bitmap = ids.groupBy(expr(f"{_WORD.format('_id')} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {_BIT.format('_id')})) AS _bits"),
        expr("shiftright(min(_id), 6) != shiftright(max(_id), 6) AS _folded"),
        expr("shiftright(min(_id), 6) AS _block"),
    )
    return IdFilter(ids, bitmap)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, right_id_col: str
) -> DataFrame:
    """Inner join on a many-to-many key. ``right_id_col`` uniquely identifies the right rows.

    Such a join can produce a huge output from small inputs, which adaptive query execution does not detect.
    The right rows of each hot key are therefore salted into tiles, and its left rows are replicated to every tile.
    """
    num_tasks = get_task_count(left.sparkSession)
    counts = right.where(isnotnull(key)).groupBy(xxhash64(key).alias("_hash")).count()
    tiles_expr = f"int(least(ceil(count / {ROWS_PER_TILE}), {8 * num_tasks})) AS _tiles"
    tile_counts, metrics = materialize_with_metrics(
        materialize,
        counts.where(f"count > {ROWS_PER_TILE}").selectExpr("_hash", tiles_expr),
        n="count(1)",
    )
    if not metrics["n"]:
        return right.join(left, key)
    # A fixed partition count and a sort-merge join keep Spark from coalescing tiles that look small.
    salted_sides = _salt_join_sides(
        right, right_id_col, left, key, broadcast_if_small(tile_counts)
    )
    right, left = (df.repartition(num_tasks, key, "_tile") for df in salted_sides)
    return right.join(left.hint("merge"), [key, "_tile"]).drop("_tile")


def grid_join(
    left: DataFrame, left_id_col: str, right: DataFrame, right_id_col: str, key: str
) -> DataFrame:
    """Inner join materialized rows on a key that may be skewed on either or both sides.

    The cross product for each hot key is split into a grid of roughly square tiles, a few per task.
    Each record is hashed by its id to one row or column of the grid and replicated to every tile in it.
    """
    num_tasks = get_task_count(left.sparkSession)
    key_hashes = left.selectExpr(
        f"xxhash64(`{key}`) AS _hash", "true AS is_left"
    ).union(right.selectExpr(f"xxhash64(`{key}`)", "false"))
    counts = key_hashes.groupBy("_hash").agg(
        expr("count_if(is_left) AS height"), expr("count_if(NOT is_left) AS width")
    )
    hot_keys = counts.where(
        f"least(height, width) > 0 AND greatest(height, width) > {ROWS_PER_TILE}"
    )
    tile_size = f"greatest({ROWS_PER_TILE}, sqrt(height / {4 * num_tasks} * width), greatest(height, width) / {4 * num_tasks})"
    grids = hot_keys.selectExpr(
        "_hash",
        f"int(ceil(height / {tile_size})) AS _down",
        f"int(ceil(width / {tile_size})) AS _across",
    )
    grids, metrics = materialize_with_metrics(materialize, grids, keys="count(1)")
    if not metrics["keys"]:
        return left.join(right, key)

    def assign_tiles(
        rows: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_grid = rows.withColumn("_hash", xxhash64(key)).join(
            broadcast_if_small(grids), "_hash", "left"
        )
        salted_df = with_grid.withColumn(
            salt_col, expr(f"int(pmod(xxhash64(`{id_col}`), coalesce({salt_col}, 1)))")
        )
        replicated_df = salted_df.withColumn(
            replica_col, expr(f"explode(sequence(0, coalesce({replica_col}, 1) - 1))")
        )
        return replicated_df.drop("_hash").repartition(
            num_tasks, key, "_down", "_across"
        )

    left = assign_tiles(left, left_id_col, "_down", "_across")
    right = assign_tiles(right, right_id_col, "_across", "_down")
    return left.join(right.hint("merge"), [key, "_down", "_across"]).drop(
        "_down", "_across"
    )


def join_via_bridge(
    left: DataFrame, bridge: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Join through a many-to-many bridge table, returning one row per linked pair with its count of ``links``.

    Duplicate links are aggregated before joining, so they never multiply rows.
    """
    link_counts = bridge.groupBy(left_on, right_on).agg(expr("count(1) AS links"))
    return link_counts.join(right, right_on).join(left, left_on)
