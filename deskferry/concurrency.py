"""Submitting independent Spark work side by side, so that short stages don't leave a cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Call every task in a thread of its own, under the caller's job group, and return the results."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in running]


class ThreadSafeCache:
    """Values computed once each, however many threads ask for them at the same moment."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._values: dict[Hashable, Any] = {}

    def get(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = compute()
            return self._values[key]


def shared(method: Callable[[Any], Any]) -> property:
    """Like ``functools.cached_property``, but a second thread waits for the first one's result."""

    @wraps(method)
    def cached(self):
        return (
            vars(self)
            .setdefault("_memo", ThreadSafeCache())
            .get(method.__name__, lambda: method(self))
        )

    return property(cached)
