"""Top-N row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in a `ranking` column.

    Filtering directly on the row number lets Spark apply the group limit before the shuffle, so
    each task shuffles at most `limit` rows of a hot group.
    """
    ranking = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("ranking", ranking).filter(F.col("ranking") <= limit)
    return top_rows.withColumn("ranking", F.col("ranking").cast("bigint"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, keys, order, 1).drop("ranking")
