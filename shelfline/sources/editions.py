"""Publish the latest version of each result as a plain Parquet folder for external consumers."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfline.scratch import new_scratch_path
from shelfline.session import map_concurrently
from shelfline.sources.files import Folder

STAGING_DIR = "_drafts"
SUPERSEDED_DIR = "_superseded"


def publish_results(
    spark: SparkSession, target: str | None, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite `<target>/<name>` with each result and return DataFrames read from those paths.

    All results are staged before any folder is replaced. Previous versions are archived under
    `<target>/_superseded`; their retention is left to the operator.
    """
    folder = Folder(spark, target or new_scratch_path(spark, "editions"))
    version = uuid.uuid4().hex
    map_concurrently(
        spark,
        lambda name: results[name].write.parquet(
            folder / f"{STAGING_DIR}/{name}-{version}"
        ),
        results,
    )
    for name in results:
        if folder.has(name):
            folder.move(name, f"{SUPERSEDED_DIR}/{name}-{version}")
        folder.move(f"{STAGING_DIR}/{name}-{version}", name)
    return {
        name: spark.read.schema(df.schema).parquet(folder / name)
        for name, df in results.items()
    }
