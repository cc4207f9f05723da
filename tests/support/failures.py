"""Fault injection helpers for testing job recovery."""

from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from shelfline import Warehouse

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stop_at_publication(number: int = 1, after: bool = False):
    """Inject a failure at the n-th `Warehouse.publish` call and expect the block to raise it.

    The failure occurs just before publishing, or just afterwards if `after` is true.
    """
    original_publish = Warehouse.publish
    call_counter = count(1)

    def failing_publish(warehouse, *args):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_publish(warehouse, *args)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, "publish", failing_publish)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
