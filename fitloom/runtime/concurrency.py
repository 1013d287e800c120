"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    parallelism: int = 8,
) -> list[R]:
    """Call `func` on each item in a thread pool, within the caller's job group, and return results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
