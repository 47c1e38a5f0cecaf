"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def side_by_side[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run `actions` concurrently and return their results in order. All finish before the first failure is raised.

    Concurrent actions keep the cluster busy when one action's straggler tasks would leave it mostly idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
