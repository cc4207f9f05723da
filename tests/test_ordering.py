"""Test that sliced operators match Python references and distribute hot keys across tasks."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from shelfline.operators.ordering import SLICE, SortedGroups, number_rows
from shelfline.operators.quantiles import middle_values

pytestmark = pytest.mark.usefixtures("many_slices")

HOT = 5


@pytest.fixture(scope="module")
def values_by_key():
    """Return groups of varying size, including a hot null key and a key with half of all rows."""
    rng = random.Random(0)
    sizes = {None: 160, 1: 1, 2: 2, 3: 45, HOT: 400, 8: 90, 9: 102}
    choices = [None, None, None, *range(-3, 4)]
    return {key: rng.choices(choices, k=size) for key, size in sizes.items()}


def make_shuffled_df(spark, values_by_key):
    rows = [
        (key, *item)
        for key, values in values_by_key.items()
        for item in enumerate(values)
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "key bigint, turn bigint, value bigint")


def step(balance, delta):
    return balance + delta if delta and (delta > 0 or balance >= -delta) else balance


def collect_by_key(df, column):
    result = {}
    for row in sorted(df.collect(), key=lambda row: row.turn):
        result.setdefault(row.key, []).append(row[column])
    return result


def test_hot_key_is_split_into_balanced_slices(spark, values_by_key):
    groups = SortedGroups.of(make_shuffled_df(spark, values_by_key), ["key"], ["turn"])
    max_rows_per_slice = sum(map(len, values_by_key.values())) / 8
    slice_sizes = dict(groups.hot.groupBy(SLICE).count().collect())
    small_group_sizes = dict(groups.small.groupBy("key").count().collect())
    assert len(slice_sizes) == 8 and HOT not in small_group_sizes
    assert max(*slice_sizes.values(), *small_group_sizes.values()) <= max_rows_per_slice


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    for num_partitions in (1, 7):
        df = spark.range(500).repartition(num_partitions)
        numbered_df = number_rows(df, [F.desc("id")], "number", after=2**40)
        assert dict(numbered_df.collect()) == {
            499 - i: 2**40 + 1 + i for i in range(500)
        }


def test_running_sum(spark, values_by_key):
    groups = SortedGroups.of(make_shuffled_df(spark, values_by_key), ["key"], ["turn"])
    assert collect_by_key(
        groups.with_running_sum("total", F.col("value")).rows, "total"
    ) == {
        key: list(accumulate(value or 0 for value in values))
        for key, values in values_by_key.items()
    }


def test_last_before_forward_fills_across_all_null_slices(spark, values_by_key):
    values_by_key = values_by_key | {HOT: [None, 7] + [None] * 398}
    groups = SortedGroups.of(make_shuffled_df(spark, values_by_key), ["key"], ["turn"])
    assert collect_by_key(
        groups.with_last_before(last=F.col("value")).rows, "last"
    ) == {
        key: list(
            accumulate([None, *values[:-1]], lambda acc, x: acc if x is None else x)
        )
        for key, values in values_by_key.items()
    }


def test_middle_values_match_low_and_high_medians(spark, values_by_key):
    filled = {
        key: [v or 0 for v in values] for key, values in values_by_key.items() if key
    }
    assert sorted(
        middle_values(make_shuffled_df(spark, filled), ["key"], "value").collect()
    ) == [
        (
            key,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in filled.items()
    ]
