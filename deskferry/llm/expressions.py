"""Column expression helpers for processing arrays within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it for each use in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an array. Doubling the stride on each pass avoids quadratic copying."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(exponents, array, add_shifted)

    return let(values.cast("array<bigint>"), scan)
