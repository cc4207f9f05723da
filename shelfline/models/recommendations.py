"""Recommend products to members by matrix factorization of their purchase history."""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.operators.joins import flag_matches, union_all
from shelfline.operators.ordering import number_rows
from shelfline.operators.ranking import top_per_group
from shelfline.scratch import checkpoint, materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.warehouse import Replace, Warehouse

RECOMMENDATIONS = "member_recommendation"
RECOMMENDATION_HITS = "member_recommendation_hits"

DEFAULT_CUTOFF = defaults.SNAPSHOT_DATE - timedelta(weeks=4)
RANK = 16
# ALS requires 32-bit IDs, so members are indexed across the full signed range.
FIRST_USER, MAX_USERS = -(2**31), 2**32
# Maximum number of products per broadcast; larger catalogs are scored in blocks.
PRODUCTS_PER_BLOCK = 100_000
SCORES_IN_MEMORY = 4_000_000


def member_recommendations(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    limit: int = 5,
) -> DataFrame:
    """Recommend products each member had not bought before `cutoff`, and flag those bought later.

    Trains implicit-feedback ALS on purchases before the cutoff. The recommendations are stored
    along with hit counts for the model and for a popularity baseline.
    """
    data = open_dataset(spark, source)
    catalog = materialize(
        number_rows(data.keys("product"), ["product_id"], "item", after=-1)
    )
    is_before_cutoff = facts.sold_before(cutoff)
    purchases = materialize(
        facts.get_member_purchases(data)
        .transform(facts.by_member, data)
        .groupBy("customer_id", "product_id")
        .agg(
            F.count_if(is_before_cutoff).alias("times"),
            F.bool_or(~is_before_cutoff).alias("later"),
        )
        .join(catalog, "product_id")
        .transform(data.known, "loyalty_member")
    )
    train_df = data.spread(
        purchases.filter(F.col("times") > 0), "sale_item", "customer_id"
    )
    join_keys = ["customer_id", "item"]
    holdout_df = data.spread(
        purchases.filter("later").select(join_keys), "sale_item", *join_keys
    )
    # The size of each collected list is bounded by the catalog size.
    items_by_member = train_df.groupBy("customer_id").agg(
        F.collect_list("item").alias("owned")
    )
    members = number_rows(
        items_by_member, ["customer_id"], "user", after=FIRST_USER - 1
    )
    top_items = best_unowned(*_factorize(train_df, members, catalog), limit)
    recommendations = checkpoint(
        flag_matches(top_items, holdout_df, "bought_later")
        .join(catalog, "item")
        .select("customer_id", "ranking", "product_id", "score", "bought_later")
    )
    hit_counts = union_all(
        hits.agg(F.lit(method).alias("method"), F.count("*").alias("hit_count"))
        for method, hits in (
            ("model", recommendations.filter("bought_later")),
            ("popularity", _popular_hits(data, purchases, catalog, limit)),
        )
    )
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        {
            RECOMMENDATIONS: Replace(recommendations),
            RECOMMENDATION_HITS: Replace(hit_counts),
        }
    )
    return warehouse.read(RECOMMENDATIONS)


def best_unowned(
    members: DataFrame,
    products: DataFrame,
    limit: int,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return each member's top items not in `owned`, ranked by the dot product of `features`.

    Item IDs must be contiguous and start at 0. Ties are broken by the lowest item ID.
    """
    top_items_per_block = [
        _best_in_block(
            members,
            products.filter(
                F.col("item").between(first_item, first_item + block_size - 1)
            ),
            limit,
        )
        for first_item in range(0, max(products.count(), 1), block_size)
    ]
    if len(top_items_per_block) == 1:
        return top_items_per_block[0]
    order_by = [F.desc("score"), "item"]
    return top_per_group(
        union_all(top_items_per_block), ["customer_id"], order_by, limit
    )


def _factorize(
    train_df: DataFrame, members: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, ...]:
    """Fit ALS and return member and product factors as `features`; unpurchased products get zeros."""
    zero_vector = F.array_repeat(F.lit(0).cast("float"), RANK)
    if not (member_count := members.count()):
        return members.withColumn("features", zero_vector), catalog.withColumn(
            "features", zero_vector
        )
    if member_count > MAX_USERS:
        raise ValueError(f"ALS can tell {MAX_USERS} members apart, not {member_count}")
    user_id = F.col("user").cast("int")
    num_blocks = train_df.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=RANK, maxIter=6, implicitPrefs=True, alpha=15.0, regParam=1.0, seed=1
    )
    rating = F.log1p("times").alias("rating")
    ratings = train_df.join(members, "customer_id").select(user_id, "item", rating)
    model = als.setNumBlocks(num_blocks).fit(ratings)
    products = catalog.join(model.itemFactors, F.col("item") == F.col("id"), "left")
    return (
        members.join(model.userFactors, user_id == F.col("id")),
        products.select("item", F.coalesce("features", zero_vector).alias("features")),
    )


def _popular_hits(
    data: Dataset, purchases: DataFrame, catalog: DataFrame, limit: int
) -> DataFrame:
    """Return one row per holdout purchase that the popularity baseline would have recommended.

    The baseline recommends the `limit` most popular products the member has not already bought,
    so only the top `limit + size(owned)` ranks need to be considered.
    """
    is_owned = F.col("times") > 0
    popularity_rank = F.col("place")
    buyer_counts = catalog.join(
        purchases.filter(is_owned).groupBy("item").count(), "item", "left"
    )
    ranked = number_rows(buyer_counts, [F.desc("count"), "item"], "place")
    item_ranks = materialize(ranked.select("item", popularity_rank))
    candidate_ranks = F.sequence(F.lit(1).cast("long"), F.size("owned") + limit)
    recommended_ranks = F.slice(F.array_except(candidate_ranks, "owned"), 1, limit)
    return (
        data.spread(purchases.join(item_ranks, "item"), "sale_item", "customer_id")
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.when(is_owned, popularity_rank)).alias("owned"),
            F.collect_list(F.when(F.col("later"), popularity_rank)).alias(
                "bought_later"
            ),
        )
        .filter(F.size("owned") > 0)
        .select(F.explode(F.array_intersect(recommended_ranks, "bought_later")))
    )


def _best_in_block(members: DataFrame, block: DataFrame, limit: int) -> DataFrame:
    """Score a block of consecutive items within each task, emitting only each member's top items."""
    products = sorted(block.select("item", "features").collect())
    first_item = products[0].item if products else 0
    broadcast_factors = block.sparkSession.sparkContext.broadcast(
        np.array([row.features for row in products])
    )
    chunk_size = max(1, SCORES_IN_MEMORY // max(len(products), 1))

    def select_top_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_factors = broadcast_factors.value
        chunks = (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            scores = (
                chunk["features"].flatten().to_numpy().reshape(len(chunk), -1)
                @ item_factors.T
            )
            rows = np.arange(len(chunk))
            owned_rows = np.repeat(rows, chunk["owned"].value_lengths().to_numpy())
            owned_columns = chunk["owned"].flatten().to_numpy() - first_item
            in_block = (owned_columns >= 0) & (owned_columns < len(item_factors))
            scores[owned_rows[in_block], owned_columns[in_block]] = -np.inf
            for ranking in range(1, limit + 1):
                top_indices = scores.argmax(axis=1)
                recommendations = {
                    "customer_id": chunk["customer_id"],
                    "ranking": np.full(len(chunk), ranking),
                    "item": top_indices + first_item,
                    "score": scores[rows, top_indices],
                }
                yield pa.record_batch(recommendations).filter(
                    np.isfinite(recommendations["score"])
                )
                scores[rows, top_indices] = -np.inf

    schema = "customer_id bigint, ranking bigint, item bigint, score double"
    return members.select("customer_id", "owned", "features").mapInArrow(
        select_top_items, schema
    )
