"""Procurement reports: purchase orders, supplier prices and supplier performance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import clip_at_zero, line_revenue, money_sum
from shelfline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from shelfline.operators.joins import filter_by_optional_value
from shelfline.operators.quantiles import middle_values
from shelfline.operators.ranking import top_per_group
from shelfline.scratch import materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import ORDER_LINE_KEY, INVENTORY_KEY

LINE_PROGRESS_COLUMNS = [
    "product_id",
    "product_name",
    "order_quantity",
    "received_quantity",
]


def open_purchase_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase orders that are open according to their stored status."""
    data = open_dataset(spark, source)
    return (
        data.table("purchase_order", where=facts.is_open_order())
        .join(facts.get_store_names(data), "store_id")
        .join(facts.get_supplier_names(data), "supplier_id")
        .select("supplier_name", "po_id", "store_name", "order_datetime", "status")
    )


def order_fulfillment(spark: SparkSession, source: Source) -> DataFrame:
    """Return ordered, received and remaining units (negative if over-delivered) per order line."""
    data = open_dataset(spark, source)
    remaining = (F.col("order_quantity") - F.col("received_quantity")).alias(
        "remaining_quantity"
    )
    return (
        facts.get_order_lines(data)
        .join(facts.get_store_names(data), "store_id")
        .join(facts.get_supplier_names(data), "supplier_id")
        .join(facts.get_product_names(data), "product_id")
        .select(
            "po_id",
            "status",
            "store_name",
            "supplier_name",
            *LINE_PROGRESS_COLUMNS,
            remaining,
        )
    )


def supplier_orders(
    spark: SparkSession, source: Source, supplier_id: int | None = None
) -> DataFrame:
    """Return order lines in any status with their received units, optionally for one supplier."""
    data = open_dataset(spark, source)
    if supplier_id is None:
        lines_df = facts.get_order_lines(data)
    else:
        supplier_filter = F.col("supplier_id") == supplier_id
        orders_df = data.table("purchase_order", where=supplier_filter)
        lines_df = facts.get_lines_for_orders(data, orders_df).filter(supplier_filter)
    return (
        lines_df.join(facts.get_store_names(data), "store_id")
        .join(facts.get_product_names(data), "product_id")
        .select(
            "supplier_id",
            "po_id",
            "order_datetime",
            "status",
            "store_name",
            *LINE_PROGRESS_COLUMNS,
        )
    )


def supplier_prices(
    spark: SparkSession, source: Source, product_id: int | None = None
) -> DataFrame:
    """Return suppliers and their prices, optionally for one product."""
    data = open_dataset(spark, source)
    return (
        filter_by_optional_value(
            data.table("supplier_product"), "product_id", product_id
        )
        .join(facts.get_supplier_names(data), "supplier_id")
        .join(facts.get_product_names(data), "product_id")
        .select(
            "product_id", "product_name", "supplier_id", "supplier_name", "supply_price"
        )
    )


def supplier_brands(
    spark: SparkSession, source: Source, supplier_id: int | None = None
) -> DataFrame:
    """Return the brands declared by one or all suppliers, regardless of their price lists."""
    data = open_dataset(spark, source)
    return (
        filter_by_optional_value(data.table("wholesaler"), "supplier_id", supplier_id)
        .withColumn("brand_id", F.explode(F.array_distinct("brand_ids")))
        .join(facts.get_brands(data), "brand_id")
        .select("supplier_id", "supplier_name", "brand_id", "brand_name")
    )


def supplier_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's fill rate and median lead time, excluding cancelled orders."""
    data = open_dataset(spark, source)
    not_cancelled = ~facts.is_cancelled()
    order_counts_df = (
        data.table("purchase_order", where=not_cancelled)
        .groupBy("supplier_id")
        .agg(F.count("*").alias("order_count"))
    )
    filled = F.least(clip_at_zero("received_quantity"), "order_quantity")
    unit_totals_df = (
        facts.get_order_lines(data, orders=not_cancelled)
        .filter(F.col("order_quantity") > 0)
        .groupBy("supplier_id")
        .agg(
            F.sum("order_quantity").alias("ordered_units"),
            F.sum(filled).alias("filled_units"),
        )
    )
    count_columns = ["order_count", "ordered_units", "filled_units"]
    return (
        facts.get_supplier_names(data)
        .join(order_counts_df, "supplier_id", "left")
        .join(unit_totals_df, "supplier_id", "left")
        .join(_get_median_lead_times(_get_lead_times(data)), "supplier_id", "left")
        .fillna(0, count_columns)
        .select(
            "supplier_id",
            "supplier_name",
            *count_columns,
            F.try_divide("filled_units", "ordered_units").alias("fill_rate"),
            (F.col("median_seconds") / SECONDS_PER_HOUR).alias("median_lead_hours"),
        )
    )


def overdue_order_lines(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    factor: int = 2,
) -> DataFrame:
    """Return open order lines outstanding after `factor` times the supplier's median lead time.

    The store's stock is included to indicate urgency. Suppliers with no deliveries fall back to the
    chain-wide median. If there are no deliveries at all, every open line is returned.
    """
    data = open_dataset(spark, source)
    lead_times_df = materialize(_get_lead_times(data))
    _, chain_median = _get_median_lead_times(
        lead_times_df.withColumn("supplier_id", F.lit(0))
    ).first() or (0, 0.0)
    outstanding = F.col("order_quantity") - F.col("received_quantity")
    elapsed_seconds = seconds_between("order_datetime", "now")
    median_seconds = F.col("median_seconds")
    return (
        facts.get_order_lines(data, orders=facts.is_open_order())
        .join(materialize(_get_median_lead_times(lead_times_df)), "supplier_id", "left")
        .fillna(chain_median, "median_seconds")
        .withColumn("now", timestamp_ntz_literal(as_of))
        .filter((outstanding > 0) & (elapsed_seconds > factor * median_seconds))
        .join(data.table("inventory"), INVENTORY_KEY, "left")
        .select(
            *ORDER_LINE_KEY,
            "store_id",
            "supplier_id",
            outstanding.alias("outstanding_units"),
            (elapsed_seconds / SECONDS_PER_DAY).alias("waited_days"),
            (median_seconds / SECONDS_PER_DAY).alias("usual_days"),
            "stock_quantity",
        )
    )


def procurement_overspend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each store's monthly spend and its overspend relative to the cheapest suppliers.

    Order lines have no price column, so the current price list is used.
    """
    data = open_dataset(spark, source)
    units = F.col("order_quantity")
    price = F.col("supply_price")
    return (
        data.table("purchase_order_item", where=units > 0)
        .join(data.table("purchase_order", where=~facts.is_cancelled()), "po_id")
        .join(facts.get_priced_offers(data), ["supplier_id", "product_id"], "left")
        .join(facts.get_unit_costs(data), "product_id", "left")
        .groupBy("store_id", month_start("order_datetime").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(price.isNull()).alias("unpriced_lines"),
            money_sum(units * price).alias("spend"),
            money_sum(units * (price - F.col("unit_cost"))).alias("overspend"),
        )
    )


def supplier_dependency(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    days: int = 28,
) -> DataFrame:
    """Estimate the cost of losing each supplier, for the products where it is the cheapest.

    Based on sales in the last `days` days. Single-sourced products count as revenue at risk; the
    others incur a switching cost equal to the price gap to the second-cheapest offer.
    """
    data = open_dataset(spark, source)
    offers_df = data.known(facts.get_priced_offers(data), "wholesaler")
    price_gap = F.when(F.count("*") == 2, F.max("supply_price") - F.min("supply_price"))
    cheapest_suppliers_df = (
        top_per_group(
            offers_df, ["product_id"], ["supply_price", "supplier_id"], limit=2
        )
        .groupBy("product_id")
        .agg(
            F.min_by("supplier_id", "ranking").alias("supplier_id"),
            price_gap.alias("step_up"),
        )
    )
    product_sales_df = (
        facts.get_sale_lines(
            data, sales=facts.sold_between(as_of - timedelta(days), as_of)
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    is_single_sourced = F.col("step_up").isNull()
    return (
        cheapest_suppliers_df.join(product_sales_df, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("cheapest_products"),
            F.count_if(is_single_sourced).alias("sole_products"),
            money_sum(F.when(is_single_sourced, F.col("revenue"))).alias(
                "revenue_at_risk"
            ),
            money_sum(F.col("units") * F.col("step_up")).alias("switching_cost"),
        )
    )


def _get_lead_times(data: Dataset) -> DataFrame:
    """Return the supplier and the `seconds` until first receipt for each non-cancelled order."""
    seconds = seconds_between("order_datetime", "first_received").alias("seconds")
    return facts.get_first_receipts(data, orders=~facts.is_cancelled()).select(
        "supplier_id", seconds
    )


def _get_median_lead_times(lead_times_df: DataFrame) -> DataFrame:
    median = ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias(
        "median_seconds"
    )
    return middle_values(lead_times_df, ["supplier_id"], "seconds").select(
        "supplier_id", median
    )
