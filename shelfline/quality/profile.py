"""Basic dataset profiling: table existence, row counts and null counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.sources.dataset import Source, open_validated
from shelfline.sources.schema import TABLES


def load_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all tables, register each as a temp view for ad-hoc SQL and count nulls per column.

    The data is not cleaned: the views and counts include duplicate rows redelivered by a feed.
    """
    dataset = open_validated(spark, source, TABLES.values())
    for name in TABLES:
        dataset.raw(name).createOrReplaceTempView(name)
    return union_all(
        null_counts(dataset.raw(name)).select(F.lit(name).alias("table_name"), "*")
        for name in TABLES
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count and null count, computed in a single scan."""
    null_count_exprs = [
        F.count_if(F.col(column).isNull()).alias(column) for column in df.columns
    ]
    return (
        df.agg(F.count("*").alias("row_count"), *null_count_exprs)
        .unpivot("row_count", df.columns, "column_name", "null_count")
        .select("column_name", "row_count", "null_count")
    )
