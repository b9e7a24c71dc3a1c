"""SparkSession setup and helpers for running independent actions concurrently."""

import sys
from collections.abc import Callable, Generator, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_MAX_CONCURRENCY = 8
# Fitting a model or sending it to executors uses driver JVM memory, so the heap size limits concurrency.
_HEAP_PER_ACTION = 400 * 2**20

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages can be hundreds of kilobytes each, too large for the default batch size of 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streams accept arbitrarily late data, so their state is unbounded and is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def start_session(app_name: str = "formguide") -> SparkSession:
    """Get or create a SparkSession, applying ``DEFAULT_SPARK_CONF`` for any keys that are not already set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_max_heap_bytes(spark: SparkSession) -> int:
    """Return the driver JVM's maximum heap size in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_max_concurrent_actions(spark: SparkSession, heap_factor: float = 1.0) -> int:
    """Return how many concurrent actions fit in the heap if each uses ``heap_factor`` times ``_HEAP_PER_ACTION``."""
    return max(get_max_heap_bytes(spark) // int(heap_factor * _HEAP_PER_ACTION), 1)


def iter_concurrent_results(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int,
    heap_factor: float = 1.0,
) -> Generator[Any, None, None]:
    """Run independent Spark actions concurrently and yield their results in submission order.

    Concurrency is capped by ``max_workers`` and by the driver heap, assuming each action uses ``heap_factor``
    times ``_HEAP_PER_ACTION``. If an action fails or the generator is closed, actions not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(
        min(max_workers, get_max_concurrent_actions(spark, heap_factor))
    )
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = DEFAULT_MAX_CONCURRENCY,
    heap_factor: float = 1.0
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    return list(iter_concurrent_results(spark, actions, max_workers, heap_factor))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
