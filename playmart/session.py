"""Spark session setup and helpers for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each AQE step renders the plan for the event log, and each sort zeroes a memory page.
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def iter_concurrent_results(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator:
    """Submit independent actions concurrently, so small ones use cores a large one leaves idle.

    Yields results in submission order as they become available. An exception propagates only
    after every action has finished.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        for future in futures:
            yield future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in submission order."""
    return list(iter_concurrent_results(spark, *actions))
