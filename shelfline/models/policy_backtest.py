"""Backtest each shelf's reorder policy against historical demand."""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.times import day_of
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY

POLICY_COLUMNS = ["stock_quantity", "reorder_level", "reorder_quantity"]
RESULT_COLUMNS = [
    "units_served",
    "units_lost",
    "short_days",
    "order_count",
    "peak_stock",
    "closing_stock",
]


def reorder_policy_backtest(
    spark: SparkSession,
    source: Source,
    first_day: date = defaults.HISTORY_START,
    last_day: date = defaults.SNAPSHOT_DATE - timedelta(1),
    lead_days: int = 3,
) -> DataFrame:
    """Simulate nightly automatic reordering and return lost sales, orders and peak stock per shelf.

    Each shelf starts with its current stock and no open orders. Each day, orders placed `lead_days`
    earlier arrive and that day's actual sales are fulfilled from available stock. If stock is then
    at or below the reorder level, the reorder quantity is ordered, regardless of orders in transit.
    """
    num_days = (last_day - first_day).days + 1
    if num_days < 1 or lead_days < 1:
        raise ValueError(
            "the period and the delivery time must each be at least one day"
        )
    data = open_dataset(spark, source)
    in_period = facts.sold_between(first_day, last_day + timedelta(1))
    # The size of each collected list is bounded by the number of days in the period.
    demand = (
        facts.get_sale_lines(data, sales=in_period, lines=F.col("quantity") > 0)
        .transform(facts.by_shelf, data)
        .groupBy(
            *INVENTORY_KEY,
            F.datediff(day_of("sale_datetime"), F.lit(first_day)).alias("day"),
        )
        .agg(F.sum("quantity").alias("units"))
        .groupBy(INVENTORY_KEY)
        .agg(F.collect_list(F.struct("day", "units")).alias("demand"))
    )

    def simulate_policy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run the daily simulation, vectorized across all shelves in each batch."""
        for batch in batches:
            day_indices, units = (
                values.to_numpy() for values in batch["demand"].flatten().flatten()
            )
            policy = np.stack([batch[name].to_numpy() for name in POLICY_COLUMNS])
            # Use Python integers for large values so int64 overflow raises instead of wrapping.
            dtype = (
                np.int64
                if max(policy.max(), units.max(initial=0)) < 2**62 // num_days
                else object
            )
            daily_demand = np.zeros((num_days, len(batch)), dtype)
            daily_demand[
                day_indices, pc.list_parent_indices(batch["demand"]).to_numpy()
            ] = units
            stock, reorder_level, reorder_quantity = policy.astype(dtype)
            stock, served, closing_stock = (
                stock.clip(min=0),
                daily_demand.copy(),
                daily_demand.copy(),
            )
            order_placed = np.zeros(daily_demand.shape, bool)
            for day in range(num_days):
                if day >= lead_days:
                    stock = stock + reorder_quantity * order_placed[day - lead_days]
                served[day] = np.minimum(stock, daily_demand[day])
                stock = closing_stock[day] = stock - served[day]
                order_placed[day] = (stock <= reorder_level) & (reorder_quantity > 0)
            daily_metrics = [
                served,
                daily_demand - served,
                served < daily_demand,
                order_placed,
            ]
            totals = [values.sum(axis=0) for values in daily_metrics]
            results = [
                values.astype(np.int64)
                for values in (*totals, closing_stock.max(axis=0), stock)
            ]
            yield pa.record_batch(
                [*batch.select(INVENTORY_KEY).columns, *results],
                INVENTORY_KEY + RESULT_COLUMNS,
            )

    shelves = (
        data.table("inventory")
        .select(*INVENTORY_KEY, *POLICY_COLUMNS)
        .join(demand, INVENTORY_KEY, "left")
    )
    return shelves.mapInArrow(
        simulate_policy,
        ", ".join(f"{name} bigint" for name in INVENTORY_KEY + RESULT_COLUMNS),
    )
