"""Run independent Spark actions concurrently, so one job can start while another's last tasks finish."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool and return the results keyed by item.

    Waits for all calls to finish before raising the first error in input order. The threads inherit the caller's
    job group, tags and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
