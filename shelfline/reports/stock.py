"""Inventory reports: stock levels, valuation and movements."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import (
    MONEY_TOTAL,
    clip_at_zero,
    money_sum,
    sum_or_zero,
)
from shelfline.functions.times import day_of
from shelfline.operators.joins import filter_by_optional_value, union_all
from shelfline.operators.similarity import find_similar_sets
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY

STORE_PRODUCT_COLUMNS = ["store_id", "store_name", "product_id", "product_name"]
REORDER_POLICY_COLUMNS = ["reorder_level", "reorder_quantity"]


def store_inventory(
    spark: SparkSession, source: Source, store_id: int | None = None
) -> DataFrame:
    """Return stock levels, prices and reorder policies, optionally for one store."""
    data = open_dataset(spark, source)
    inventory_columns = [
        "stock_quantity",
        "selling_price",
        *REORDER_POLICY_COLUMNS,
        "last_updated",
    ]
    return (
        filter_by_optional_value(data.table("inventory"), "store_id", store_id)
        .join(facts.get_store_names(data), "store_id")
        .join(facts.get_branded_products(data), "product_id")
        .select(*STORE_PRODUCT_COLUMNS, "brand_name", *inventory_columns)
    )


def low_stock(
    spark: SparkSession, source: Source, store_id: int | None = None
) -> DataFrame:
    """Return inventory at or below its reorder level, optionally for one store."""
    data = open_dataset(spark, source)
    return (
        filter_by_optional_value(
            data.table("inventory", where=facts.is_low_stock()), "store_id", store_id
        )
        .join(facts.get_store_names(data), "store_id")
        .join(facts.get_product_names(data), "product_id")
        .select(*STORE_PRODUCT_COLUMNS, "stock_quantity", *REORDER_POLICY_COLUMNS)
    )


def stock_cover(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    days: int = 28,
) -> DataFrame:
    """Compute days of cover per store and product at the recent sales rate, and flag dead stock."""
    data = open_dataset(spark, source)
    is_recent = ~facts.sold_before(as_of - timedelta(days))
    sales_stats_df = (
        facts.get_sale_lines(data, sales=facts.sold_before(as_of))
        .transform(facts.by_shelf, data)
        .groupBy(INVENTORY_KEY)
        .agg(
            F.sum(F.when(is_recent, F.col("quantity"))).alias("recent_units"),
            F.max("sale_datetime").alias("last_sold"),
        )
    )
    stock = F.col("stock_quantity")
    recent_units = F.col("recent_units")
    days_of_cover = F.when(
        recent_units > 0, clip_at_zero(stock) * float(days) / recent_units
    )
    return (
        data.table("inventory")
        .join(sales_stats_df, INVENTORY_KEY, "left")
        .select(
            *INVENTORY_KEY,
            stock,
            F.zeroifnull(recent_units).alias("recent_units"),
            "last_sold",
            days_of_cover.alias("days_of_cover"),
            ((stock > 0) & recent_units.isNull()).alias("is_dead"),
        )
    )


def inventory_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each store's inventory value at selling prices and at the lowest supply prices."""
    data = open_dataset(spark, source)
    units = clip_at_zero("stock_quantity")
    return (
        data.table("inventory")
        .join(facts.get_unit_costs(data), "product_id", "left")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.sum(units).alias("stock_units"),
            money_sum(units * F.col("selling_price")).alias("retail_value"),
            money_sum(units * F.col("unit_cost")).alias("cost_value"),
            sum_or_zero(F.when(F.col("unit_cost").isNull(), units)).alias(
                "uncosted_units"
            ),
        )
    )


def expiring_stock(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    days: int = 7,
) -> DataFrame:
    """Return in-stock food that has expired or expires within `days` days, with its retail value."""
    data = open_dataset(spark, source)
    expiration_date = F.col("food_beverage.expiration_date")
    stock = F.col("stock_quantity")
    return (
        data.table("inventory", where=stock > 0)
        .join(
            data.table("product", where=expiration_date <= as_of + timedelta(days)),
            "product_id",
        )
        .select(
            *INVENTORY_KEY,
            "product_name",
            expiration_date,
            F.datediff(expiration_date, F.lit(as_of)).cast("bigint").alias("days_left"),
            stock,
            (stock * F.col("selling_price")).cast(MONEY_TOTAL).alias("retail_value"),
        )
    )


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Compute closing stock per store and product for each day with a stock movement.

    Balances are calculated backwards from the inventory snapshot. The window runs over daily
    totals, so each window partition has at most one row per day.
    """
    data = open_dataset(spark, source)
    sales_df = facts.get_sale_lines(data).select(
        *INVENTORY_KEY, day_of("sale_datetime").alias("movement_date"), "quantity"
    )
    receipts_df = (
        data.table("stock_receipt_item")
        .join(data.table("purchase_order"), "po_id")
        .select(
            *INVENTORY_KEY,
            day_of("received_datetime").alias("movement_date"),
            "received_quantity",
        )
    )
    later_days_window = (
        Window.partitionBy(INVENTORY_KEY)
        .orderBy(F.desc("movement_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_net_change = F.sum(F.col("units_received") - F.col("units_sold")).over(
        later_days_window
    )
    closing_stock = (F.col("stock_quantity") - F.zeroifnull(later_net_change)).alias(
        "closing_stock"
    )
    return (
        union_all([sales_df, receipts_df])
        .transform(facts.by_shelf, data)
        .groupBy(*INVENTORY_KEY, "movement_date")
        .agg(
            sum_or_zero("received_quantity").alias("units_received"),
            sum_or_zero("quantity").alias("units_sold"),
        )
        .join(data.table("inventory"), INVENTORY_KEY)
        .select(
            *INVENTORY_KEY,
            "movement_date",
            "units_received",
            "units_sold",
            closing_stock,
        )
    )


def stock_aging(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    stale_days: int = 60,
) -> DataFrame:
    """Compute the age of on-hand stock per store and product, assuming FIFO.

    Stock is allocated to daily receipts, newest first. Any remainder is reported as
    `untraced_units`: stock that predates the receipt history or was recorded without a receipt.
    """
    data = open_dataset(spark, source)
    age_days = F.datediff(F.lit(as_of), day_of("received_datetime"))
    daily_receipts_df = (
        data.table(
            "stock_receipt_item",
            where=(F.col("received_quantity") > 0) & (age_days > 0),
        )
        .join(data.table("purchase_order"), "po_id")
        .groupBy(*INVENTORY_KEY, age_days.cast("bigint").alias("age"))
        .agg(F.sum("received_quantity").alias("arrived"))
    )
    later_days_window = (
        Window.partitionBy(INVENTORY_KEY)
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stock = F.col("stock_quantity")
    remaining_units = F.col("left")
    unallocated_stock = clip_at_zero(
        stock - F.zeroifnull(F.sum("arrived").over(later_days_window))
    )
    return (
        data.table("inventory", where=stock > 0)
        .join(daily_receipts_df, INVENTORY_KEY, "left")
        .withColumn("left", F.least(F.zeroifnull("arrived"), unallocated_stock))
        .groupBy(*INVENTORY_KEY, stock)
        .agg(
            (stock - F.sum(remaining_units)).alias("untraced_units"),
            sum_or_zero(F.when(F.col("age") > stale_days, remaining_units)).alias(
                "stale_units"
            ),
            F.max(F.when(remaining_units > 0, F.col("age"))).alias("oldest_days"),
            F.try_divide(
                F.sum(remaining_units * F.col("age")), F.sum(remaining_units)
            ).alias("mean_days"),
        )
    )


def phantom_stock(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    max_chance: float = 0.01,
) -> DataFrame:
    """Find items that need a physical count: recorded as in stock but unsold for improbably long.

    `chance` is the probability that every sale after an item's first would precede the current run
    of days without sales, assuming sales are uniformly distributed over the days since the first.
    """
    data = open_dataset(spark, source)
    age_days = F.datediff(F.lit(as_of), day_of("sale_datetime")).cast("bigint")
    p_value = (1 - F.col("silent_days") / F.col("days")) ** (F.col("sale_count") - 1)
    return (
        facts.get_sale_lines(
            data, sales=facts.sold_before(as_of), lines=F.col("quantity") > 0
        )
        .transform(facts.by_shelf, data)
        .groupBy(INVENTORY_KEY)
        .agg(
            F.count("*").alias("sale_count"),
            (F.min(age_days) - 1).alias("silent_days"),
            F.max(age_days).alias("days"),
        )
        .withColumn("chance", p_value)
        .filter(F.col("chance") < max_chance)
        .join(data.table("inventory", where=F.col("stock_quantity") > 0), INVENTORY_KEY)
        .select(*INVENTORY_KEY, "stock_quantity", "sale_count", "silent_days", "chance")
    )


def similar_store_ranges(
    spark: SparkSession, source: Source, threshold: float = 0.6
) -> DataFrame:
    """Find pairs of stores with similar assortments, for benchmarking and shelf planning.

    Every returned pair is verified exactly, but about 1% of pairs at the threshold may be missed.
    """
    data = open_dataset(spark, source)
    listings_df = data.known(data.keys("inventory"), "chain_store").toDF(
        "set_id", "item"
    )
    return find_similar_sets(listings_df, threshold).withColumnsRenamed(
        {"set_a": "store_a", "set_b": "store_b", "shared": "shared_products"}
    )
