"""Operators with high row fan-out. Each task expands its rows by exploding an array of bounded size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from deskferry.operators.joins import get_task_count
from deskferry.operators.ordering import number_rows

# Maximum length of an array used to expand rows.
MAX_SHORT_LIST_ROWS = 10_000
# Above this fan-out factor, rows are repartitioned across all tasks before they are expanded.
MAX_LOCAL_EXPANSION = 16


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column. Large counts are split across tasks."""
    offsets_sql = (
        f"explode(sequence(0L, `{count_column}` - 1, {MAX_SHORT_LIST_ROWS})) AS _start"
    )
    chunks = df.where(f"`{count_column}` > 0").selectExpr("*", offsets_sql)
    chunks = chunks.repartition(get_task_count(df.sparkSession), *chunks.columns)
    repeated = chunks.selectExpr(
        "*",
        f"explode(sequence(1, least(`{count_column}` - _start, {MAX_SHORT_LIST_ROWS}))) AS _copy",
    )
    return repeated.drop(count_column, "_start", "_copy")


def cross_join_options(
    entities: DataFrame, options: DataFrame, option_count: int | None = None
) -> DataFrame:
    """Cross join ``entities`` with ``options``, returning the columns of both.

    The options are counted first unless ``option_count`` is given. A short list is collected into one
    array that is exploded for each entity row. A longer list is split into chunks, and every entity
    is joined to each chunk by its index. In both cases the output rows are never shuffled.
    """
    option_count = options.count() if option_count is None else option_count
    if option_count > MAX_SHORT_LIST_ROWS:
        return _cross_join_in_chunks(
            entities, options, ceil(option_count / MAX_SHORT_LIST_ROWS)
        )
    if option_count > MAX_LOCAL_EXPANSION:
        entities = entities.repartition(get_task_count(entities.sparkSession))
    return entities.select(
        "*", inline(options.selectExpr("collect_list(struct(*))").scalar())
    )


def _cross_join_in_chunks(
    entities: DataFrame, options: DataFrame, chunk_count: int
) -> DataFrame:
    task_count = get_task_count(entities.sparkSession)
    numbered = number_rows(
        options.selectExpr("struct(*) AS _option"), ["_option"], "_place"
    ).rows
    bucketed = numbered.selectExpr(f"int(_place % {chunk_count}) AS _list", "_option")
    chunks = bucketed.groupBy("_list").agg(expr("collect_list(_option) AS _options"))
    # Replicate each chunk across several salts so that all tasks stay busy even with few chunks.
    salt_count = ceil(8 * task_count / chunk_count)
    chunks = chunks.selectExpr("*", f"explode(sequence(0, {salt_count - 1})) AS _copy")
    salted_entities = entities.selectExpr(
        "*",
        f"int(pmod(xxhash64(*), {salt_count})) AS _copy",
        f"explode(sequence(0, {chunk_count - 1})) AS _list",
    )
    salted_entities, chunks = (
        side.repartition(task_count, "_list", "_copy")
        for side in (salted_entities, chunks)
    )
    return salted_entities.join(chunks.hint("merge"), ["_list", "_copy"]).select(
        *entities.columns, inline("_options")
    )


def attach_lookup(
    df: DataFrame, lookup: DataFrame, condition: Column, alias: str, key: str = "id"
) -> DataFrame:
    """Add the key of the lookup row matching ``condition``. No match yields no rows; multiple matches duplicate them."""
    return cross_join_options(
        df, lookup.where(condition).selectExpr(f"`{key}` AS `{alias}`")
    )


def build_transition_pairs(
    states: DataFrame, from_column: str, to_column: str, scopes: DataFrame | None = None
) -> DataFrame:
    """Return every ordered pair of distinct state ids as ``from_column`` and ``to_column``, once per scope if given."""
    state_count = states.count()
    from_states = states.selectExpr(f"id AS `{from_column}`")
    if scopes is not None:
        from_states = cross_join_options(scopes, from_states, state_count)
    return cross_join_options(
        from_states, states.selectExpr(f"id AS `{to_column}`"), state_count
    ).where(f"`{from_column}` != `{to_column}`")
