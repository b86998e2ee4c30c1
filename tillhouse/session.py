"""Helpers for creating and configuring Spark sessions and running concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site for each column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single workflow has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# In local mode, tables are small and per-task overhead dominates the runtime.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, else on the ``spark-submit`` master."""
    spark_conf = dict(SETTINGS)
    if local_cores:
        spark_conf |= LOCAL_SETTINGS
        spark_conf["spark.master"] = f"local[{local_cores}]"
        spark_conf["spark.sql.shuffle.partitions"] = str(local_cores)
    spark_conf |= settings or {}
    return (
        SparkSession.builder.appName("tillhouse").config(map=spark_conf).getOrCreate()
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration but no temporary views or functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark SQL config, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def force_full_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit AQE coalescing so small shuffles use all cores, for writes dominated by per-file cost."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, so small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
