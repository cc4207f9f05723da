"""Tests that a salted join matches a plain join and spreads a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from shelfline.llm.bounded import salted_join

NUM_ROWS = 30_000
HOT_KEY = -1


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, and the row count per key."""
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).otherwise(F.col("id") % 1000)
    df = spark.range(NUM_ROWS).withColumn("key", key)
    return df, df.groupBy("key").agg(F.count("*").alias("uses"))


def test_hot_key_is_distributed_across_partitions(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    joined_df = salted_join(*skewed, "key", spread_by=F.col("id"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 10


def test_hot_key_excluded_by_filter_is_still_salted(skewed, monkeypatch):
    df, key_counts_df = skewed
    original_join, left_dfs = type(df).join, []

    def recording_join(left_df, *args):
        left_dfs.append(left_df)
        return original_join(left_df, *args)

    monkeypatch.setattr(type(df), "join", recording_join)
    key_filter = F.col("key").between(0, 9)
    joined_df = salted_join(
        df, key_counts_df, "key", spread_by=F.col("id"), where=key_filter
    )
    assert (
        sorted(joined_df.select(df.columns).collect())
        == df.filter(key_filter).collect()
    )
    salt_counts_df = left_dfs[-1].groupBy("key", "salt").count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 20
