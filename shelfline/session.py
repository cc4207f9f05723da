"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting partitions skewed by a hot store or product is worth a possible extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording call sites and isolating class loaders per session both slow down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_ACTIONS = 12
BROADCAST_THRESHOLD_CONFIG_KEY = "spark.sql.autoBroadcastJoinThreshold"
SMALL_BROADCAST_BYTES = 1 << 20

K = TypeVar("K")
V = TypeVar("V")


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partition counts are left to the cluster."""
    builder = SparkSession.builder.appName("shelfline")
    return builder.config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_broadcasts_only(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join threshold at `SMALL_BROADCAST_BYTES`.

    Spark estimates table size from compressed files, but a hash table of IDs is about 50 times
    larger. Concurrent or iterative joins would otherwise hold several of these in memory.
    """
    original_setting = spark.conf.get(BROADCAST_THRESHOLD_CONFIG_KEY, None)
    threshold_bytes = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    if threshold_bytes <= SMALL_BROADCAST_BYTES:
        yield
        return
    spark.conf.set(BROADCAST_THRESHOLD_CONFIG_KEY, SMALL_BROADCAST_BYTES)
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(BROADCAST_THRESHOLD_CONFIG_KEY)
        else:
            spark.conf.set(BROADCAST_THRESHOLD_CONFIG_KEY, original_setting)


def map_concurrently(
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run one Spark action per item concurrently, so small jobs don't leave the cluster idle.

    Waits for every action to succeed or fail before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return list(map_concurrently(spark, lambda step: step(), steps).values())
