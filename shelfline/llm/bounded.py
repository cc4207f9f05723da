"""Joins and selections that keep task and broadcast sizes bounded regardless of data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.session import get_shuffle_partitions

# Keep salt buckets smaller than an average partition, since several may hash to the same one.
SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: Column,
    where: Column | None = None,
) -> DataFrame:
    """Inner-join `df` to a lookup that has one row per key, with the key's frequency in `uses`.

    Rows with a hot key are salted by the hash of `spread_by`, and the lookup row is replicated for
    each salt. Only hot keys are broadcast, and there are at most `SALTS_PER_PARTITION` of them per
    shuffle partition.

    `where` filters the lookup rows that can match. Hot keys are detected before filtering, because
    unmatched rows are shuffled too.
    """
    lookup, metrics = materialize_with_metrics(lookup, uses=F.sum("uses"))
    num_buckets = SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_salts = F.ceil(F.col("uses") / ((metrics["uses"] or 0) // num_buckets + 1))
    hot_keys = F.broadcast(
        lookup.filter(num_salts > 1).select(join_key, num_salts.alias("slices"))
    )
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("slices", F.lit(1)))
    salted = df.join(hot_keys, join_key, "left").withColumn("salt", salt)
    filtered_lookup = lookup if where is None else materialize(lookup.filter(where))
    replicated = filtered_lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("uses"), [join_key, "salt"]).drop(
        "slices", "salt"
    )


def keep_most_frequent(
    counts: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return up to `limit` rows per group with the highest `n`. Ties are kept or dropped together.

    The threshold comes from a histogram of the counts, so no task sorts a group's rows.
    """
    counts = materialize(counts)
    cumulative_count = F.sum("count").over(Window.partitionBy(*by).orderBy(F.desc("n")))
    histogram = (
        counts.groupBy(*by, "n").count().withColumn("rows_so_far", cumulative_count)
    )
    top_bins = histogram.filter(F.col("rows_so_far") <= limit)
    return counts.join(F.broadcast(top_bins), [*by, "n"], "left_semi")


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the `text` and labels for up to `limit` labelled ids, sampled by `doc_id` hash.

    The sampled labels are broadcast, so the corpus is scanned but not shuffled.
    """
    sampled_labels = (
        labels.distinct().orderBy(F.xxhash64("doc_id"), *labels.columns).limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
