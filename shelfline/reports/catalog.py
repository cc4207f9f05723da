"""Product catalog reports: details, subtypes, categories and keyword search."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import line_revenue, money_sum, sum_or_zero
from shelfline.functions.text import contains_keyword
from shelfline.operators.graphs import transitive_closure
from shelfline.operators.joins import filter_by_optional_value
from shelfline.operators.keywords import match_keywords
from shelfline.scratch import materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset


def product_subclasses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branded product's subtype label and the attributes of all its subtypes."""
    products = facts.get_branded_products(open_dataset(spark, source))
    return products.select(
        "product_id", "product_name", "brand_name", *_subtype_columns()
    )


def product_detail(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Return details for one or all branded products: brand, direct categories and subtype."""
    products = facts.get_branded_products(open_dataset(spark, source))
    valid_categories = F.filter(
        "categories",
        lambda entry: entry.category_id.isNotNull() & entry.category_name.isNotNull(),
    )
    categories = F.transform(
        valid_categories, lambda entry: entry.dropFields("parent_category_id")
    )
    category_names = F.sort_array(F.array_distinct(categories))["category_name"]
    return filter_by_optional_value(products, "product_id", product_id).select(
        "product_id",
        "product_name",
        "barcode",
        "brand_name",
        "specification",
        "package_type",
        F.when(F.size(valid_categories) > 0, F.array_join(category_names, ", ")).alias(
            "categories"
        ),
        *_subtype_columns(),
    )


def product_availability(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Return the price and stock of one or all products in every store that lists them."""
    dataset = open_dataset(spark, source)
    return (
        filter_by_optional_value(dataset.table("inventory"), "product_id", product_id)
        .join(facts.get_store_names(dataset), "store_id")
        .select(
            "product_id", "store_id", "store_name", "selling_price", "stock_quantity"
        )
    )


def search_products(
    spark: SparkSession, source: Source, keyword: str = defaults.KEYWORD
) -> DataFrame:
    """Return products whose name or brand contains `keyword`, with price and stock per store.

    In the keyword, `%` matches any sequence of characters and `_` matches a single character.
    """
    dataset = open_dataset(spark, source)
    product_cols = [
        "product_id",
        "product_name",
        "brand_name",
        "specification",
        "package_type",
    ]
    is_match = contains_keyword("product_name", keyword) | contains_keyword(
        "brand_name", keyword
    )
    return (
        dataset.table("inventory")
        .join(facts.get_branded_products(dataset).filter(is_match), "product_id")
        .join(facts.get_store_names(dataset), "store_id")
        .select(
            *product_cols, "store_id", "store_name", "selling_price", "stock_quantity"
        )
    )


def search_request_results(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate all logged searches in one batch to show keywords with no results or no stock.

    Each distinct keyword is matched once, and inventory is aggregated per product before the join.
    """
    dataset = open_dataset(spark, source)
    is_search = (F.col("request_type") == "search") & F.col("search_text").isNotNull()
    keywords = materialize(
        dataset.table("request_log", where=is_search)
        .groupBy(F.col("search_text").alias("keyword"))
        .agg(F.count("*").alias("request_count"))
    )
    searchable_texts = (
        facts.get_branded_products(dataset)
        .unpivot("product_id", ["product_name", "brand_name"], "field", "text")
        .select(F.struct("product_id", "field").alias("text_id"), "text")
    )
    inventory_summary = (
        dataset.known(dataset.table("inventory"), "chain_store")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("stock_quantity") > 0).alias("in_stock"),
            F.min("selling_price").alias("lowest_price"),
        )
    )
    matches = (
        match_keywords(keywords.select("keyword"), searchable_texts)
        .select("keyword", "text_id.product_id")
        .distinct()
        .join(inventory_summary, "product_id")
    )
    return (
        keywords.join(matches, "keyword", "left")
        .groupBy(F.col("keyword").alias("search_text"), "request_count")
        .agg(
            sum_or_zero("listings").alias("listing_count"),
            F.count("product_id").alias("product_count"),
            sum_or_zero("in_stock").alias("in_stock_count"),
            F.min("lowest_price").alias("lowest_price"),
        )
    )


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up units and revenue per category, including all descendant categories.

    Sales are aggregated per product before the join to the hierarchy. A product counts once per
    category, even if it is reachable through multiple paths.
    """
    dataset = open_dataset(spark, source)
    product_categories = facts.explode_categories(dataset).filter(
        F.col("category_id").isNotNull()
    )
    categories = product_categories.groupBy("category_id").agg(
        F.min("category_name").alias("category_name")
    )
    self_and_parent = F.array_compact(F.array("category_id", "parent_category_id"))
    edges = product_categories.select("category_id", F.explode(self_and_parent)).toDF(
        "source", "target"
    )
    product_sales = (
        dataset.table("sale_item")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    category_totals = (
        product_categories.join(
            transitive_closure(edges), F.col("category_id") == F.col("source")
        )
        .select("product_id", F.col("target").alias("category_id"))
        .distinct()
        .join(product_sales, "product_id", "left")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("product_count"),
            sum_or_zero("units").alias("total_quantity"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return categories.join(category_totals, "category_id")


def _subtype_columns() -> list[Column]:
    """Return the label of a product's first matching subtype and the attributes of all subtypes."""
    label = (
        F.when(F.col("food_beverage").isNotNull(), "FoodBeverageProduct")
        .when(F.col("daily_goods").isNotNull(), "DailyGoodsProduct")
        .when(F.col("health").isNotNull(), "HealthProduct")
        .otherwise("GeneralProduct")
    )
    return [
        label.alias("product_subclass"),
        F.col("food_beverage.expiration_date"),
        F.col("daily_goods.material"),
        F.col("health.health_product_type"),
    ]
