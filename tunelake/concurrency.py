"""Submit independent Spark jobs concurrently so straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run jobs in the caller's job group. Wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def parallel_for_each(
    spark: SparkSession, action: Callable[[Item], None], items: Sequence[Item]
) -> None:
    """Apply a small I/O-bound action, such as a rename, to each item using a thread pool."""

    def process_batch(batch: Sequence[Item]) -> None:
        for item in batch:
            action(item)

    num_threads = min(len(items), _MAX_CONCURRENT_JOBS)
    run_concurrently(
        spark,
        *[
            partial(process_batch, items[offset::num_threads])
            for offset in range(num_threads)
        ]
    )
