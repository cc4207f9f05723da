"""Replenishment reports: reorders and stock transfers to prevent stockouts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import clip_at_zero
from shelfline.functions.times import day_of, days_between
from shelfline.operators.ordering import SortedGroups
from shelfline.operators.ranking import first_per_group
from shelfline.reports.stock import low_stock
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY

# Stock is only transferred between stores in the same province.
POOL_KEY = ["province", "product_id"]


def reorder_candidates(
    spark: SparkSession, source: Source, store_id: int | None = None
) -> DataFrame:
    """Join each low-stock item to all of its cheapest suppliers, optionally for one store."""
    data = open_dataset(spark, source)
    low_stock_df = low_stock(spark, data, store_id)
    return (
        low_stock_df.join(facts.get_cheapest_offers(data), "product_id")
        .join(facts.get_supplier_names(data), "supplier_id")
        .select(*low_stock_df.columns, "supplier_id", "supplier_name", "supply_price")
    )


def net_reorder_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan reorders, accounting for units already on order and picking one cheapest supplier."""
    data = open_dataset(spark, source)
    outstanding = clip_at_zero(F.col("order_quantity") - F.col("received_quantity"))
    on_order_df = (
        facts.get_order_lines(data, orders=facts.is_open_order())
        .groupBy(INVENTORY_KEY)
        .agg(F.sum(outstanding).alias("on_order"))
    )
    offers_df = data.known(facts.get_priced_offers(data), "wholesaler")
    cheapest_offers_df = first_per_group(
        offers_df, ["product_id"], ["supply_price", "supplier_id"]
    )
    return (
        data.table(
            "inventory", where=facts.is_low_stock() & (F.col("reorder_quantity") > 0)
        )
        .join(on_order_df, INVENTORY_KEY, "left")
        .withColumn("on_order", F.zeroifnull("on_order"))
        .filter(F.col("stock_quantity") + F.col("on_order") <= F.col("reorder_level"))
        .join(cheapest_offers_df, "product_id", "left")
        .select(
            *INVENTORY_KEY,
            "stock_quantity",
            "on_order",
            F.col("reorder_quantity").alias("order_quantity"),
            "supplier_id",
            "supply_price",
        )
    )


def stock_transfer_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate surplus stock to low-stock stores in the same province, both in store ID order.

    For each province and product, running sums convert shortages and surpluses into two sequences
    of contiguous intervals. Each overlap between a shortage and a surplus is a transfer. Sorted by
    start, an interval can only begin inside the latest one of the other type, so no join is needed.
    """
    is_shortage = F.col("needy")
    units = F.col("units")
    imbalances_df = _get_stock_imbalances(open_dataset(spark, source))
    intervals_df = (
        SortedGroups.of(imbalances_df, [*POOL_KEY, "needy"], ["store_id"])
        .with_running_sum("end", units)
        .rows.withColumn("start", F.col("end") - units)
    )
    interval = F.struct("store_id", "end")
    paired_intervals = SortedGroups.of(
        intervals_df, POOL_KEY, ["start", "needy"]
    ).with_last_before(
        need=F.when(is_shortage, interval), surplus=F.when(~is_shortage, interval)
    )
    shortage = F.when(is_shortage, interval).otherwise(F.col("need"))
    surplus = F.when(~is_shortage, interval).otherwise(F.col("surplus"))
    return (
        paired_intervals.rows.filter(shortage.isNotNull() & surplus.isNotNull())
        .select(
            *POOL_KEY,
            surplus["store_id"].alias("from_store_id"),
            shortage["store_id"].alias("to_store_id"),
            (F.least(shortage["end"], surplus["end"]) - F.col("start")).alias(
                "quantity"
            ),
        )
        .filter(F.col("quantity") > 0)
    )


def reorder_level_proposal(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    days: int = 56,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Propose a reorder level per store and product: expected lead-time demand plus safety stock.

    The default safety factor gives a service level of about 95% for normally distributed demand.
    """
    data = open_dataset(spark, source)
    lead_times_df = (
        data.table("stock_receipt_item")
        .join(data.table("purchase_order"), "po_id")
        .filter(F.col("received_datetime") >= F.col("order_datetime"))
        .groupBy("product_id")
        .agg(
            F.avg(days_between("order_datetime", "received_datetime")).alias(
                "lead_days"
            )
        )
    )
    mean = F.col("daily_mean")
    stddev = F.col("daily_deviation")
    lead_days = F.col("lead_days")
    proposed_level = mean * lead_days + safety_factor * stddev * F.sqrt(lead_days)
    return (
        data.table("inventory")
        .join(_get_daily_demand_stats(data, as_of, days), INVENTORY_KEY, "left")
        .fillna(0.0, ["daily_mean", "daily_deviation"])
        .join(lead_times_df, "product_id", "left")
        .select(
            *INVENTORY_KEY,
            "reorder_level",
            mean,
            stddev,
            lead_days,
            proposed_level.alias("proposed_level"),
        )
    )


def _get_stock_imbalances(data: Dataset) -> DataFrame:
    """Return inventory items with a shortage (`needy`) or a surplus, and its size in `units`."""
    stock, reorder_level, reorder_qty = map(
        F.col, ("stock_quantity", "reorder_level", "reorder_quantity")
    )
    units = F.when(facts.is_low_stock(), reorder_qty).otherwise(
        stock - reorder_level - reorder_qty
    )
    return (
        data.table(
            "inventory", where=(stock >= 0) & (reorder_level >= 0) & (reorder_qty > 0)
        )
        .join(facts.get_store_provinces(data).dropna(), "store_id")
        .select(
            *POOL_KEY,
            "store_id",
            facts.is_low_stock().alias("needy"),
            units.alias("units"),
        )
        .filter(F.col("units") > 0)
    )


def _get_daily_demand_stats(data: Dataset, as_of: date, days: int) -> DataFrame:
    """Compute the mean and standard deviation of daily units sold per store and product.

    The formulas count days without sales as zero demand, without generating rows for them.
    """
    active_day_ratio = F.count("*") / days
    variance = active_day_ratio * (
        F.var_pop("units") + (1 - active_day_ratio) * F.avg("units") ** 2
    )
    return (
        facts.get_sale_lines(
            data, sales=facts.sold_between(as_of - timedelta(days), as_of)
        )
        .transform(facts.by_shelf, data)
        .groupBy(*INVENTORY_KEY, day_of("sale_datetime"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy(INVENTORY_KEY)
        .agg(
            (F.sum("units") / days).alias("daily_mean"),
            F.sqrt(variance).alias("daily_deviation"),
        )
    )
