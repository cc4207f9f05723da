"""Sales reports: units, revenue and prices by product, store and region.

Sale lines are aggregated by ID before names are joined. Names are not unique, and aggregating first
reduces a hot store or product to one row per key combination, which limits join skew.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import (
    MONEY_TOTAL,
    line_revenue,
    money_sum,
    sum_or_zero,
)
from shelfline.functions.times import month_start
from shelfline.operators.ordering import SortedGroups
from shelfline.operators.ranking import top_per_group
from shelfline.scratch import checkpoint
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY


def top_products_by_store(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return each store's top products by units sold, breaking ties by lowest product ID."""
    data = open_dataset(spark, source)
    # Each task has too few products per store for a partial top-N to prune, so all rows are ranked.
    units_df = data.spread(get_units_by_store_product(data), "sale_item", "store_id")
    return (
        rank_best_sellers(units_df, ["store_id"], limit)
        .join(facts.get_store_names(data), "store_id")
        .join(facts.get_product_names(data), "product_id")
        .select(
            "store_id",
            "store_name",
            "ranking",
            "product_id",
            "product_name",
            "total_quantity",
        )
    )


def top_products_by_region(
    spark: SparkSession, source: Source, limit: int = 20
) -> DataFrame:
    """Return each province's top products by units sold. Null provinces form one group."""
    data = open_dataset(spark, source)
    return (
        _rank_province_best_sellers(data, limit)
        .join(facts.get_product_names(data), "product_id")
        .select("province", "ranking", "product_id", "product_name", "total_quantity")
    )


def top_stores_by_sales(
    spark: SparkSession, source: Source, limit: int = 5
) -> DataFrame:
    """Return the top stores by revenue, using each sale's `total_amount` rather than its lines."""
    data = open_dataset(spark, source)
    return (
        data.table("sale", where=F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            money_sum("total_amount").alias("total_sales"),
            F.count("*").alias("sale_count"),
        )
        .join(data.table("chain_store"), "store_id")
        .select(
            "store_id", "store_name", "province", "city", "total_sales", "sale_count"
        )
        .orderBy(F.desc("total_sales"), "store_id")
        .limit(limit)
    )


def brand_head_to_head(
    spark: SparkSession,
    source: Source,
    challenger: str = defaults.CHALLENGER_BRAND,
    incumbent: str = defaults.INCUMBENT_BRAND,
) -> DataFrame:
    """Count stores where the brand named `challenger` sold strictly more units than `incumbent`."""
    data = open_dataset(spark, source)
    brand = F.col("brand.brand_name")
    brand_sign = (brand == challenger).cast("int") - (brand == incumbent).cast("int")
    products_df = data.table("product", where=brand.isin(challenger, incumbent))
    lines_df = data.table("sale_item").join(products_df, "product_id", "left_semi")
    unit_diffs_df = (
        lines_df.join(
            products_df.select("product_id", brand_sign.alias("side")), "product_id"
        )
        .join(data.table("sale", sized_for="sale_item"), "sale_id")
        .groupBy("store_id")
        .agg(F.sum(F.col("side") * F.col("quantity")).alias("lead"))
    )
    challenger_wins_df = data.known(
        unit_diffs_df.filter(F.col("lead") > 0), "chain_store"
    )
    return challenger_wins_df.agg(F.count("*").alias("store_count"))


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly revenue per store, with city, province and chain-wide subtotals."""
    data = open_dataset(spark, source)
    hierarchy = ["sale_month", "province", "city", "store_id"]
    level_index = F.grouping("province") + F.grouping("city") + F.grouping("store_id")
    rollup_level = F.lit(["store", "city", "province", "chain"])[level_index]
    return (
        data.table("sale", where=F.col("store_id").isNotNull())
        .groupBy(month_start("sale_datetime").alias("sale_month"), "store_id")
        .agg(F.count("*").alias("sales"), F.sum("total_amount").alias("revenue"))
        .join(data.table("chain_store"), "store_id")
        .groupingSets([hierarchy[:depth] for depth in (1, 2, 3, 4)], *hierarchy)
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("sales").alias("sale_count"),
            money_sum("revenue").alias("total_sales"),
            F.count("*").alias("store_count"),
        )
        .select(
            "sale_month",
            "rollup_level",
            *hierarchy[1:],
            "sale_count",
            "total_sales",
            "store_count",
        )
    )


def product_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly units, discounts, revenue and margin per product at its lowest supply price."""
    data = open_dataset(spark, source)
    return (
        facts.get_sale_lines(data)
        .groupBy("product_id", month_start("sale_datetime").alias("sale_month"))
        .agg(
            F.sum("quantity").alias("total_quantity"),
            money_sum("discount_amount").alias("discounts"),
            money_sum(line_revenue()).alias("revenue"),
        )
        .join(facts.get_unit_costs(data), "product_id", "left")
        .withColumn(
            "cost", (F.col("total_quantity") * F.col("unit_cost")).cast(MONEY_TOTAL)
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY_TOTAL))
        .drop("unit_cost")
    )


def revenue_bridge(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    days: int = 28,
) -> DataFrame:
    """Decompose each store's change in line revenue between the last two periods of `days` days.

    The change is the sum of four effects: volume changes at prior net prices, net price changes,
    products sold only in the current period, and products sold only in the prior period.
    """
    data = open_dataset(spark, source)
    in_range = facts.sold_between(as_of - timedelta(2 * days), as_of)
    is_prior_period = facts.sold_before(as_of - timedelta(days))
    period_totals = [
        F.sum(F.when(in_period, value)).alias(f"{period}_{measure}")
        for period, in_period in (("old", is_prior_period), ("new", ~is_prior_period))
        for measure, value in (
            ("units", F.col("quantity")),
            ("revenue", line_revenue()),
        )
    ]
    prior_revenue = F.col("old_revenue")
    current_revenue = F.col("new_revenue")
    revenue_at_prior_prices = prior_revenue * (F.col("new_units") / F.col("old_units"))
    store_effects_df = (
        facts.get_sale_lines(data, sales=in_range, lines=F.col("quantity") > 0)
        .transform(facts.by_shelf, data)
        .groupBy(INVENTORY_KEY)
        .agg(*period_totals)
        .groupBy("store_id")
        .agg(
            money_sum(prior_revenue).alias("earlier_revenue"),
            sum_or_zero(revenue_at_prior_prices - prior_revenue).alias("volume_effect"),
            sum_or_zero(current_revenue - revenue_at_prior_prices).alias(
                "price_effect"
            ),
            money_sum(F.when(prior_revenue.isNull(), current_revenue)).alias(
                "gained_products"
            ),
            money_sum(F.when(current_revenue.isNull(), -prior_revenue)).alias(
                "lost_products"
            ),
            money_sum(current_revenue).alias("later_revenue"),
        )
    )
    return data.known(store_effects_df, "chain_store")


def abc_classes_by_store(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per store by the cumulative revenue share of higher-ranked products.

    Only products with positive revenue are classified. The window runs over product totals, so
    each store's partition is bounded by the catalog size.
    """
    data = open_dataset(spark, source)
    store_window = Window.partitionBy("store_id").orderBy(
        F.desc("revenue"), "product_id"
    )
    running_revenue = F.sum("revenue").over(
        store_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_revenue = F.sum("revenue").over(
        store_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    scaled_preceding_revenue = (F.col("running") - F.col("revenue")) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < F.col("total") * a_percent, "A")
        .when(scaled_preceding_revenue < F.col("total") * b_percent, "B")
        .otherwise("C")
    )
    return (
        facts.get_sale_lines(data, sales=F.col("store_id").isNotNull())
        .transform(facts.by_shelf, data)
        .groupBy(INVENTORY_KEY)
        .agg(money_sum(line_revenue()).alias("revenue"))
        .filter(F.col("revenue") > 0)
        .transform(data.spread, "sale_item", "store_id")
        .withColumns({"running": running_revenue, "total": total_revenue})
        .select(
            *INVENTORY_KEY,
            "revenue",
            (F.col("running").cast("double") / F.col("total")).alias(
                "cumulative_share"
            ),
            abc_class.alias("abc_class"),
        )
    )


def price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Derive price validity periods per store and product from sale lines.

    A period is a run of consecutive lines at the same price and ends when the next one starts.
    """
    data = open_dataset(spark, source)
    price = F.col("unit_price")
    lines_df = facts.get_sale_lines(
        data, sales=F.col("store_id").isNotNull(), lines=price > 0
    )
    sort_columns = ["sale_datetime", "sale_id"]
    is_period_start = ~price.eqNullSafe(F.col("previous_price"))
    periods_df = checkpoint(
        SortedGroups.of(
            lines_df.select(*INVENTORY_KEY, *sort_columns, price),
            INVENTORY_KEY,
            sort_columns,
        )
        .with_last_before(previous_price=price)
        .with_running_sum("period_number", is_period_start.cast("bigint"))
        .rows.groupBy(*INVENTORY_KEY, "period_number", price)
        .agg(
            F.min("sale_datetime").alias("valid_from"), F.count("*").alias("line_count")
        )
    )
    period_key = [*INVENTORY_KEY, "period_number"]
    period_ends_df = periods_df.filter(F.col("period_number") > 1).select(
        *INVENTORY_KEY,
        (F.col("period_number") - 1).alias("period_number"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods_df.join(period_ends_df, period_key, "left").select(
        *period_key, price, "valid_from", "valid_to", "line_count"
    )


def assortment_gaps(spark: SparkSession, source: Source, limit: int = 50) -> DataFrame:
    """For each store, return its province's best sellers that are unlisted or out of stock."""
    data = open_dataset(spark, source)
    stock = F.col("stock_quantity")
    gap_type = F.when(stock.isNull(), "not_listed").when(stock <= 0, "out_of_stock")
    return (
        facts.get_store_provinces(data)
        .join(_rank_province_best_sellers(data, limit), "province")
        .join(data.table("inventory"), INVENTORY_KEY, "left")
        .withColumns({"gap": gap_type, "province_quantity": F.col("total_quantity")})
        .filter(F.col("gap").isNotNull())
        .select(
            "store_id", "province", "product_id", "ranking", "province_quantity", "gap"
        )
    )


def rank_best_sellers(
    totals_df: DataFrame, group_columns: list[str], limit: int
) -> DataFrame:
    """Return each group's top products by `total_quantity`, breaking ties by lowest product ID."""
    return top_per_group(
        totals_df, group_columns, [F.desc("total_quantity"), "product_id"], limit
    )


def get_units_by_store_product(data: Dataset) -> DataFrame:
    """Return the `total_quantity` sold per store and product, excluding unknown products."""
    lines_df = facts.by_shelf(
        facts.get_sale_lines(data, sales=F.col("store_id").isNotNull()), data
    )
    units_df = lines_df.groupBy(INVENTORY_KEY).agg(
        F.sum("quantity").alias("total_quantity")
    )
    return data.known(units_df, "product")


def _rank_province_best_sellers(data: Dataset, limit: int) -> DataFrame:
    units_df = (
        get_units_by_store_product(data)
        .join(facts.get_store_provinces(data), "store_id")
        .groupBy("province", "product_id")
        .agg(F.sum("total_quantity").alias("total_quantity"))
    )
    return rank_best_sellers(units_df, ["province"], limit)
