"""Join, union and filter helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner and left outer/semi/anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_batch_keys(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `table` to the keys present in `batch`. A small batch avoids shuffling the table."""
    return join_null_safe(table, batch.select(*keys).distinct(), keys, "left_semi")


def flag_matches(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking rows that have a match in `keys_df`, which must be distinct."""
    joined = df.join(keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left")
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def flag_known_ids(
    df: DataFrame, ids_df: DataFrame, flag_col: str, spread_by: Sequence[str]
) -> DataFrame:
    """Apply `flag_matches` to a single id column that is often null, such as a guest's customer id.

    To avoid skew, null ids join on a hash of `spread_by` instead and are always flagged false.
    """
    (id_col,) = ids_df.columns
    salted = df.withColumn("_id", F.coalesce(id_col, F.xxhash64(*spread_by)))
    flagged = flag_matches(salted, ids_df.toDF("_id"), flag_col).drop("_id")
    return flagged.withColumn(flag_col, F.col(flag_col) & F.col(id_col).isNotNull())


def filter_by_optional_value(
    df: DataFrame, column: str, value: int | None
) -> DataFrame:
    """Return the rows where `column` equals `value`, or all rows if `value` is None."""
    return df if value is None else df.filter(F.col(column) == value)
