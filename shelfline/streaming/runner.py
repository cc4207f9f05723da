"""Commit streaming micro-batches to a warehouse with exactly-once semantics.

These streams use no watermark, because tills can be offline indefinitely and late rows must not be
dropped. Deduplication state is kept in RocksDB on the executors' disks and backed by the stream's
checkpoint in the warehouse.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfline.scratch import get_scratch_dir
from shelfline.session import small_broadcasts_only
from shelfline.sources.inbox import Inbox
from shelfline.sources.warehouse import GENERATION, Changes, Warehouse

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"


def run_stream(
    warehouse: Warehouse,
    name: str,
    inbox: Inbox,
    stream_df: DataFrame,
    process_batch: Callable[..., Changes],
    output_mode: str = "append",
    measures: Mapping[str, Column] | None = None,
) -> None:
    """Run the stream, committing each micro-batch's changes together with its batch ID.

    Spark may replay the last batch after a restart. An already committed batch is still consumed
    to update the state store, but makes no changes to the warehouse.

    `process_batch` receives the batch, plus each aggregate in `measures` as a keyword argument.
    """
    spark = warehouse.spark
    last_batch_key = f"last batch of {name}"
    checkpoint_path = (
        warehouse.folder / f"_streams/{name}{warehouse.notes.get(GENERATION, '')}"
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = warehouse.notes.get(last_batch_key, -1)
        if batch_id not in (last_committed_id, last_committed_id + 1):
            raise RuntimeError(
                f"the checkpoint of {name} is out of step with its warehouse"
            )
        # Staging the batch as Parquet runs the stateful operators only once and lets downstream
        # queries use adaptive query execution, which is disabled inside a stateful stream.
        with get_scratch_dir(spark).temporary(name) as staging_path:
            metrics = _write_with_metrics(batch_df, staging_path, measures)
            if batch_id > last_committed_id:
                staged_df = spark.read.schema(batch_df.schema).parquet(staging_path)
                with small_broadcasts_only(spark):
                    warehouse.commit(
                        process_batch(staged_df, **metrics), {last_batch_key: batch_id}
                    )

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    partition_config = {
        SHUFFLE_PARTITIONS_CONFIG_KEY: str(spark.sparkContext.defaultParallelism)
    }
    with _apply_config_defaults(spark, STATE_STORE_CONFIG | partition_config):
        query = (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_with_metrics(
    batch_df: DataFrame, path: str, measures: Mapping[str, Column] | None
) -> dict:
    """Write the batch and return the metrics observed during the write, avoiding an extra scan."""
    observation = Observation()
    if measures:
        batch_df = batch_df.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
    batch_df.write.mode("append").parquet(path)
    return observation.get if measures else {}


@contextmanager
def _apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A stream keeps its startup config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
