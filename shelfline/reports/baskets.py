"""Market basket analysis: which products are bought together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.text import contains_keyword
from shelfline.operators.graphs import pagerank
from shelfline.operators.itemsets import cooccurrence_matrix, find_frequent_itemsets
from shelfline.operators.joins import flag_matches
from shelfline.operators.ranking import top_per_group
from shelfline.scratch import materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset


def bought_together(
    spark: SparkSession, source: Source, keyword: str = defaults.KEYWORD, limit: int = 3
) -> DataFrame:
    """Return the top products by quantity co-purchased with those whose name contains `keyword`.

    Each line is weighted by the number of other matching lines in its sale, which gives the sum
    over all line pairs without a self-join. The size of a sale is bounded by the catalog size.
    """
    dataset = open_dataset(spark, source)
    products = facts.get_product_names(dataset)
    is_anchor = F.coalesce(contains_keyword("product_name", keyword), F.lit(False))
    anchor_ids = products.filter(is_anchor).select("product_id")
    lines = facts.deduplicate_sale_lines(
        dataset, flag_matches(dataset.raw("sale_item"), anchor_ids, "is_anchor")
    )
    self_match_count = is_anchor.cast("int")
    copurchase_quantity = F.col("weighted_units") - self_match_count * F.col("units")
    return (
        lines.withColumn(
            "anchors", F.count_if("is_anchor").over(Window.partitionBy("sale_id"))
        )
        .filter(F.col("anchors") > 0)
        .groupBy("product_id")
        .agg(
            F.sum(F.col("anchors") * F.col("quantity")).alias("weighted_units"),
            F.sum("quantity").alias("units"),
            F.max("anchors").alias("most_anchors"),
        )
        .join(products, "product_id")
        .filter(F.col("most_anchors") > self_match_count)
        .select(
            "product_id", "product_name", copurchase_quantity.alias("together_quantity")
        )
        .orderBy(F.desc("together_quantity"), "product_id")
        .limit(limit)
    )


def bought_together_all(
    spark: SparkSession, source: Source, limit: int = 3
) -> DataFrame:
    """Return the top co-purchased products by quantity for every product."""
    dataset = open_dataset(spark, source)
    matrix = cooccurrence_matrix(dataset.known(dataset.raw("sale_item"), "product"))
    order_by = [F.desc("together_quantity"), "companion_id"]
    return top_per_group(matrix, ["product_id"], order_by, limit).select(
        "product_id", "ranking", "companion_id", "together_quantity", "sale_count"
    )


def basket_association_rules(
    spark: SparkSession, source: Source, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Compute support, confidence and lift for frequent product pairs.

    A pair must appear in at least `min_baskets` baskets and have support of at least `1 / one_in`.
    """
    lines = facts.get_basket_lines(open_dataset(spark, source))
    total_baskets, min_count, frequent_items = _find_frequent_products(
        lines, min_baskets, one_in
    )
    pair_count = F.col("basket_count")
    expected_count = (
        F.col("antecedent_baskets").cast("double")
        * F.col("consequent_baskets")
        / total_baskets
    )
    return (
        cooccurrence_matrix(lines.join(frequent_items, "product_id", "left_semi"))
        .select("product_id", "companion_id", "sale_count")
        .toDF("antecedent_id", "consequent_id", "basket_count")
        .filter(pair_count >= min_count)
        .join(
            frequent_items.toDF("antecedent_id", "antecedent_baskets"), "antecedent_id"
        )
        .join(
            frequent_items.toDF("consequent_id", "consequent_baskets"), "consequent_id"
        )
        .select(
            "antecedent_id",
            "consequent_id",
            pair_count,
            (pair_count / total_baskets).alias("support"),
            (pair_count / F.col("antecedent_baskets")).alias("confidence"),
            (pair_count / expected_count).alias("lift"),
        )
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of two or more products, as candidates for bundles.

    A set must appear in at least `min_baskets` baskets and have support of at least `1 / one_in`.
    """
    lines = facts.get_basket_lines(open_dataset(spark, source))
    _, min_count, frequent_items = _find_frequent_products(lines, min_baskets, one_in)
    itemsets = find_frequent_itemsets(
        lines.join(frequent_items, "product_id", "left_semi"), min_count
    )
    set_size = F.size("product_ids").cast("bigint").alias("set_size")
    return itemsets.select("product_ids", set_size, "basket_count")


def product_basket_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Run PageRank on the co-purchase graph to find products that drive other sales."""
    dataset = open_dataset(spark, source)
    matrix = cooccurrence_matrix(
        dataset.known(facts.get_basket_lines(dataset), "product")
    )
    edges = matrix.select("product_id", "companion_id", "sale_count")
    ranks = pagerank(materialize(edges.toDF("source", "target", "weight")))
    return ranks.withColumnsRenamed(
        {"node": "product_id", "degree": "neighbour_count", "strength": "total_weight"}
    )


def _find_frequent_products(
    lines: DataFrame, min_baskets: int, one_in: int
) -> tuple[int, int, DataFrame]:
    """Return the total basket count, the minimum support count and the products that meet it.

    An itemset can only be frequent if all its products are. The number of frequent products is
    bounded by `one_in` times the mean basket size, regardless of data volume.
    """
    total_baskets = lines.select("sale_id").distinct().count()
    min_count = max(min_baskets, -(-total_baskets // one_in))
    basket_count = F.count_distinct("sale_id").alias("baskets")
    frequent_items = (
        lines.groupBy("product_id")
        .agg(basket_count)
        .filter(F.col("baskets") >= min_count)
    )
    return total_baskets, min_count, materialize(frequent_items)
