"""Product substitute recommendations based on basket co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.amounts import sum_or_zero
from shelfline.operators.itemsets import cooccurrence_matrix
from shelfline.operators.joins import union_all
from shelfline.operators.ranking import first_per_group
from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY

# A companion is significant for a product if they share at least this many baskets, and that count
# is at least this many standard deviations above the count expected by chance.
MIN_SHARED_BASKETS = 2
MIN_DEVIATIONS = 2


def product_substitutes(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend an in-stock substitute for every out-of-stock product in each store.

    Two products in the same family are substitutes if they are bought with the same companions but
    not with each other; `similarity` scores this from 0 to 1, and `basis` is "baskets". If no such
    product is in stock, fall back to the store's most popular in-stock product in the same
    category, with `basis` set to "category". If there is no fallback, the substitute is null.
    """
    dataset = open_dataset(spark, source)
    lines = dataset.known(facts.get_basket_lines(dataset), "product")
    matrix = materialize(cooccurrence_matrix(lines).drop("together_quantity"))
    popularity, metrics = materialize_with_metrics(
        matrix.groupBy("product_id").agg(F.sum("sale_count").alias("meetings")),
        meetings=sum_or_zero("meetings"),
    )
    expected = F.col("meetings") / metrics["meetings"] * F.col("companion_meetings")
    counts = (
        matrix.join(popularity, "product_id")
        .join(popularity.toDF("companion_id", "companion_meetings"), "companion_id")
        .select("product_id", "companion_id", "sale_count", expected.alias("by_chance"))
    )

    qty = F.col("stock_quantity")
    stockouts = dataset.known(
        dataset.table("inventory", where=qty <= 0), "product"
    ).select(INVENTORY_KEY)
    in_stock = dataset.table("inventory", where=qty > 0).select(
        "store_id",
        F.col("product_id").alias("substitute_id"),
        qty.alias("substitute_stock"),
    )
    similar = (
        stockouts.join(
            materialize(_compute_product_similarity(dataset, counts)), "product_id"
        )
        .join(in_stock, ["store_id", "substitute_id"])
        .withColumn("basis", F.lit("baskets"))
    )
    candidates = union_all(
        [similar, _get_category_fallbacks(dataset, stockouts, in_stock, popularity)]
    )
    best = first_per_group(
        candidates, INVENTORY_KEY, [F.desc("similarity"), "substitute_id"]
    )
    return stockouts.join(best, INVENTORY_KEY, "left").select(
        *INVENTORY_KEY, "substitute_id", "substitute_stock", "basis", "similarity"
    )


def _compute_product_similarity(dataset: Dataset, counts: DataFrame) -> DataFrame:
    """Compute cosine similarity over significant companions, divided by the pair's lift if above 1.

    A product's families are its categories and their parents. Products are compared only if they
    share a family and a significant companion, so the cost depends on the catalog alone.
    """
    observed = F.col("sale_count")
    expected = F.col("by_chance")
    is_significant = (observed >= MIN_SHARED_BASKETS) & (
        observed - expected >= MIN_DEVIATIONS * F.sqrt(expected)
    )
    norm = F.sqrt(
        F.sum(F.log(observed / expected) ** 2).over(Window.partitionBy("product_id"))
    )
    family_ids = F.array_union(
        "categories.category_id", "categories.parent_category_id"
    )
    families = dataset.table("product").select(
        "product_id", F.array_compact(family_ids).alias("families")
    )
    profiles = materialize(
        counts.filter(is_significant)
        .withColumn("weight", F.log(observed / expected) / norm)
        .join(families, "product_id")
        .select(
            "companion_id",
            F.explode("families").alias("family"),
            "product_id",
            "weight",
        )
    )
    substitute_profiles = profiles.toDF(
        "companion_id", "family", "substitute_id", "other_weight"
    )
    pair_key = ["product_id", "substitute_id"]
    cosines = (
        profiles.join(substitute_profiles, ["companion_id", "family"])
        .filter(F.col("product_id") != F.col("substitute_id"))
        .groupBy(*pair_key, "family")
        .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("cosine"))
        .groupBy(pair_key)
        .agg(F.max("cosine").alias("cosine"))
    )
    lifts = counts.filter(is_significant).select(
        "product_id", "companion_id", observed / expected
    )
    similarity = F.round(F.col("cosine") / F.greatest("lift", F.lit(1)), 9)
    return cosines.join(lifts.toDF(*pair_key, "lift"), pair_key, "left").select(
        *pair_key, similarity.alias("similarity")
    )


def _get_category_fallbacks(
    dataset: Dataset, stockouts: DataFrame, in_stock: DataFrame, popularity: DataFrame
) -> DataFrame:
    categories = facts.get_primary_categories(dataset)
    products = categories.join(popularity, "product_id", "left")
    most_popular = first_per_group(
        in_stock.join(
            products.withColumnRenamed("product_id", "substitute_id"), "substitute_id"
        ),
        ["store_id", "category_id"],
        [F.desc_nulls_last("meetings"), "substitute_id"],
    )
    return (
        stockouts.join(categories, "product_id")
        .join(most_popular, ["store_id", "category_id"])
        .withColumn("basis", F.lit("category"))
        .drop("category_id", "meetings")
    )
