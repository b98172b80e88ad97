"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A build compiles a few hundred stages that share most of their generated code; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM does not JIT-compile methods above this size, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task writes at most a few month partitions, so concurrent writers let it skip sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # AQE re-renders the whole plan after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
}


def start_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("firmatlas").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run the actions in a thread pool so that small jobs can use the cores that large jobs leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
