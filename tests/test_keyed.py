"""Tests that KeyedTable behaves like a dictionary and that each batch reads only the partitions it touches."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from deskferry.sources.keyed import RANGE_BITS, KeyedTable, id_range_expr
from deskferry.sources.schemas import LONG, table
from deskferry.sources.store import TableStore
from tests.helpers import assert_rows_equal, create_df

SCHEMA = "key long, n long"


@pytest.fixture
def counts(spark, tmp_path):
    return KeyedTable(
        TableStore(spark, str(tmp_path)),
        "counts",
        table(key=LONG, n=LONG),
        ["key"],
        id_range_expr("key"),
    )


def test_compaction_and_batch_replay_preserve_contents(spark, counts):
    expected = Counter()
    for batch_id in (0, 1, 1, 2, 3, 4, 4, 5):
        increments = {-1: 1, batch_id % 2: 10, batch_id << RANGE_BITS | 5: 100}
        expected.update(increments if counts.next_batch() == batch_id else {})
        counts.add(batch_id, create_df(spark, SCHEMA, list(increments.items())))
    assert_rows_equal(counts.read(), list(expected.items()))


def test_lookup_prunes_partitions_and_reads_bounded_number_of_files(spark, counts):
    counts.upsert(
        0,
        create_df(
            spark, SCHEMA, [(range_id << RANGE_BITS, 0) for range_id in range(6)]
        ),
    )
    files_read = []
    for batch_id in range(1, 51):
        batch_df = spark.sql(
            f"SELECT {(3 << RANGE_BITS) + batch_id % 7}L AS key, {batch_id}L AS n"
        )
        if batch_id <= 5 or batch_id > 45:
            files_read.append(counts.look_up(batch_id, batch_df).inputFiles())
        counts.upsert(batch_id, batch_df)
    assert set(re.findall(r"_range=(\d+)", str(files_read))) == {"3"}
    assert max(map(len, files_read[5:])) <= max(map(len, files_read[:5]))
    assert_rows_equal(
        counts.read().where("n > 0").select("n"), [(n,) for n in range(44, 51)]
    )


def test_only_rows_with_new_keys_are_inserted_and_returned(spark, counts):
    for batch_id in (0, 1, 2, 3, 4, 4):
        batch_df = create_df(
            spark, SCHEMA, [(key, batch_id) for key in range(batch_id + 1)] * 2
        )
        assert_rows_equal(counts.insert_new(batch_id, batch_df), [(batch_id, batch_id)])
    assert_rows_equal(counts.insert_new(5, create_df(spark, SCHEMA, [])), [])
    assert_rows_equal(counts.read(), [(n, n) for n in range(5)])


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def test_small_upserts_across_all_partitions_do_not_rewrite_table(
    spark, counts, tmp_path
):
    key_expr = f"shiftleft(id % 4, {RANGE_BITS}) + id DIV 4 AS key"
    counts.upsert(0, spark.range(4000).selectExpr(key_expr, "0L AS n"))
    rows_written = 0
    for batch_id in range(1, 51):
        counts.upsert(
            batch_id,
            spark.range(4 * batch_id, 4 * batch_id + 4, 1, 1).selectExpr(
                key_expr, "1L AS n"
            ),
        )
        rows_written += count_parquet_rows(tmp_path / f"counts/batch={batch_id}")
        assert count_parquet_rows(tmp_path) <= 4000 + 2 * 4 * batch_id
    assert rows_written <= 4 * 200
    assert_rows_equal(counts.read().groupBy("n").count(), [(0, 3800), (1, 200)])


def test_restart_preserves_data_and_keeps_files_from_previous_process(
    spark, counts, tmp_path
):
    for batch_id in range(4):
        counts.add(batch_id, create_df(spark, SCHEMA, [(1, 1)]))
    restarted_table = replace(counts)
    for batch_id in (3, 4, 5, 5):
        restarted_table.add(batch_id, create_df(spark, SCHEMA, [(1, 1)]))
    assert_rows_equal(restarted_table.read(), [(1, 6)])
    assert restarted_table.replaced_parts() == [
        f"{tmp_path}/counts/batch={n}/_range=0" for n in range(4)
    ]
