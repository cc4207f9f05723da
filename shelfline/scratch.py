"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from shelfline.sources.files import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_scratch_dir(spark: SparkSession) -> Folder:
    return Folder(spark, f"{get_shared_dir(spark)}/shelfline")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return get_scratch_dir(spark) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet files kept until the application exits, and read it back.

    Unlike a checkpoint, the result has accurate size statistics, so Spark broadcasts it in later
    joins if it is small enough and shuffles it otherwise.
    """
    spark = df.sparkSession
    output_dir = get_scratch_dir(spark).until_exit("rows")
    df.write.mode("append").parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def materialize_partitioned(df: DataFrame, by: str) -> Callable[..., DataFrame]:
    """Materialize a DataFrame partitioned by a low-cardinality column of path-safe strings.

    Returns a function that reads only the requested partitions, with accurate size statistics.
    Spark sorts the input by the partition column before writing unless it is already sorted.
    """
    spark = df.sparkSession
    schema = df.drop(by).schema
    output_dir = Folder(spark, get_scratch_dir(spark).until_exit("parts"))
    df.write.mode("append").partitionBy(by).parquet(output_dir.uri)

    def read_partitions(*values: str) -> DataFrame:
        paths = [
            output_dir / f"{by}={value}"
            for value in values
            if output_dir.has(f"{by}={value}")
        ]
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet(*paths)

    return read_partitions


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with a dict of the named global aggregates."""
    materialized_df = materialize(df)
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()
