"""Concurrent submission of independent Spark jobs, so that small tables do not leave the cluster idle."""

import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a small number of items, one thread each, inheriting the caller's job group and context.

    Waits for all calls to finish before raising the first error, if any.
    """
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, with the same semantics as ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)


def thread_safe_cache(func: Callable[[Item], Result]) -> Callable[[Item], Result]:
    """Memoize ``func``. Unlike ``functools.cache``, threads requesting the same key wait for a single call."""
    futures: dict[Hashable, Future] = {}
    lock = threading.Lock()

    def wrapper(key: Item) -> Result:
        with lock:
            is_cache_miss = key not in futures
            future = futures.setdefault(key, Future())
        if is_cache_miss:
            try:
                future.set_result(func(key))
            except BaseException as error:
                future.set_exception(error)
        return future.result()

    return wrapper
