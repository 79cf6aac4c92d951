"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `action` on each item in a thread pool and return the results in input order.

    This keeps the cluster busy while one job's straggler tasks finish. Jobs inherit the caller's
    job group and tags. If a job fails, its exception is raised after all the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def count_rows(spark: SparkSession, dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(zip(dfs, run_concurrently(spark, lambda df: df.count(), dfs.values())))
