"""Exact order statistics without collecting a group's values on a single node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.ordering import SortedGroups


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative row counts and `group_size` for each group and distinct value.

    `below` counts the rows with a smaller value; `up_to` also includes those with an equal value.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    groups = SortedGroups.of(histogram, keys, [value_col])
    group_sizes = groups.rows.groupBy(*keys).agg(
        F.sum("occurrences").alias("group_size")
    )
    return (
        groups.with_running_sum("up_to", F.col("occurrences"))
        .rows.withColumn("below", F.col("up_to") - F.col("occurrences"))
        .join(group_sizes, list(keys))
    )


def middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's size and its lower and upper medians, which are equal for odd sizes."""
    doubled_count = 2 * F.col("up_to")
    group_size = F.col("group_size")
    return (
        cumulative_histogram(df, keys, value_col)
        .groupBy(*keys, "group_size")
        .agg(
            F.min(F.when(doubled_count >= group_size, F.col(value_col))).alias(
                "lower_middle"
            ),
            F.min(F.when(doubled_count > group_size, F.col(value_col))).alias(
                "upper_middle"
            ),
        )
    )
