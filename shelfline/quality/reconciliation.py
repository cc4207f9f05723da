"""Reconciliation checks for rows that pass schema validation but conflict with other rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import (
    MONEY_TOTAL,
    clip_at_zero,
    line_revenue,
    money_sum,
)
from shelfline.functions.times import day_of, minute_of_day
from shelfline.operators.ordering import SortedGroups
from shelfline.operators.quantiles import middle_values
from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.schema import (
    FULFILLED,
    ORDER_LINE_KEY,
    ORDERED,
    PARTIAL,
    INVENTORY_KEY,
)


def sale_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales whose header and line totals differ, or that lack a header, lines or a total."""
    dataset = open_dataset(spark, source)
    headers = dataset.table("sale").select(
        "sale_id",
        F.col("total_amount").alias("header_total"),
        F.lit(True).alias("has_header"),
    )
    line_totals = (
        facts.deduplicate_sale_lines(dataset, dataset.raw("sale_item"))
        .groupBy("sale_id")
        .agg(money_sum(line_revenue()).alias("line_total"))
    )
    header_total = F.col("header_total")
    line_total = F.col("line_total")
    finding = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(line_total.isNull(), "no_lines")
        .when(header_total.isNull(), "no_total")
        .when(header_total != line_total, "mismatch")
    )
    return (
        headers.join(line_totals, "sale_id", "full")
        .select("sale_id", finding.alias("finding"), header_total, line_total)
        .filter(F.col("finding").isNotNull())
        .withColumn("difference", (header_total - line_total).cast(MONEY_TOTAL))
    )


def order_status_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose stored status differs from the status derived from all their receipts.

    Mismatches occur because each delivery sets the order status based only on its own line.
    """
    dataset = open_dataset(spark, source)
    received = F.col("received_quantity")
    shortfall = clip_at_zero(F.col("order_quantity") - received)
    derived_status = (
        F.when(F.max(shortfall) == 0, FULFILLED)
        .when(F.max(received) > 0, PARTIAL)
        .otherwise(ORDERED)
    )
    order_progress = (
        facts.get_order_line_progress(dataset)
        .groupBy("po_id")
        .agg(
            derived_status.alias("derived_status"),
            F.count_if(shortfall > 0).alias("open_lines"),
            F.sum(shortfall).alias("outstanding_units"),
        )
    )
    return (
        dataset.table("purchase_order", where=~facts.is_cancelled())
        .select("po_id", F.col("status").alias("stored_status"))
        .join(order_progress, "po_id")
        .filter(~F.col("stored_status").eqNullSafe(F.col("derived_status")))
    )


def receipt_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find receipt lines inconsistent with their purchase order, with the first failed check."""
    dataset = open_dataset(spark, source)
    receipts = SortedGroups.of(
        dataset.table("stock_receipt_item"),
        ORDER_LINE_KEY,
        ["received_datetime", "receipt_id"],
    ).with_running_sum("received_so_far", F.col("received_quantity"))
    finding = (
        F.when(F.col("order_datetime").isNull(), "unknown_order")
        .when(F.col("order_quantity").isNull(), "not_ordered")
        .when(F.col("received_datetime") < F.col("order_datetime"), "before_order")
        .when(F.col("received_so_far") > F.col("order_quantity"), "over_delivery")
        .when(facts.is_cancelled(), "cancelled_order")
    )
    return (
        receipts.rows.join(dataset.table("purchase_order_item"), ORDER_LINE_KEY, "left")
        .join(dataset.table("purchase_order"), "po_id", "left")
        .select(
            "receipt_id",
            "product_id",
            "po_id",
            finding.alias("finding"),
            "received_so_far",
        )
        .filter(F.col("finding").isNotNull())
    )


def price_outliers(
    spark: SparkSession, source: Source, factor: int = 2, min_stores: int = 3
) -> DataFrame:
    """Find prices more than `factor` times above or below the product's median, such as typos."""
    inventory = open_dataset(spark, source).table("inventory")
    medians = (
        middle_values(inventory, ["product_id"], "selling_price")
        .withColumnsRenamed(
            {"lower_middle": "typical_price", "group_size": "store_count"}
        )
        .filter(F.col("store_count") >= min_stores)
    )
    price = F.col("selling_price")
    median_price = F.col("typical_price")
    return (
        inventory.join(materialize(medians), "product_id")
        .filter((price > median_price * factor) | (price * factor < median_price))
        .select(*INVENTORY_KEY, price, median_price, "store_count")
    )


def after_hours_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales recorded outside the store's opening hours.

    The closing minute is inclusive and may fall after midnight. Stores with unparseable hours or
    identical opening and closing times are skipped.
    """
    dataset = open_dataset(spark, source)
    open_minute = F.col("opens")
    close_minute = F.col("closes")
    store_hours = (
        dataset.table("chain_store")
        .withColumn("opens", minute_of_day("opening_time"))
        .withColumn("closes", minute_of_day("closing_time"))
        .filter(open_minute != close_minute)
    )
    sale_minute = F.hour("sale_datetime") * 60 + F.minute("sale_datetime")
    too_early = sale_minute < open_minute
    too_late = sale_minute > close_minute
    is_closed = F.when(open_minute < close_minute, too_early | too_late).otherwise(
        too_early & too_late
    )
    return (
        dataset.table("sale")
        .join(store_hours, "store_id")
        .filter(is_closed)
        .select(
            "sale_id",
            "store_id",
            "sale_datetime",
            "total_amount",
            "opening_time",
            "closing_time",
        )
    )


def unusual_store_days(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.SNAPSHOT_DATE,
    first_day: date = defaults.HISTORY_START,
    deviations: float = 3.0,
) -> DataFrame:
    """Find store-days with anomalous sale counts, such as those caused by a missing POS upload.

    Every store is evaluated on every day from `first_day` (by default the start of the history),
    regardless of sales volume. The expected count is the store's mean over days with sales, scaled
    by a daily factor computed from the stores with sales that day. Store-level or chain-wide gaps
    therefore don't lower the baseline. Stores with no sales use the mean of the other stores.
    `deviation` is the Poisson deviance residual, which is comparable across store sizes.
    """
    dataset = open_dataset(spark, source)
    observed = F.col("sale_count")
    expected = F.col("expected_count")
    daily_counts = materialize(
        dataset.table("sale", where=facts.sold_before(as_of))
        .groupBy("store_id", day_of("sale_datetime").alias("sale_date"))
        .agg(F.count("*").alias("sale_count"))
        .transform(dataset.known, "chain_store")
    )
    daily_counts = daily_counts.filter(F.col("sale_date") >= first_day)
    store_baselines, metrics = materialize_with_metrics(
        daily_counts.groupBy("store_id").agg(F.avg(observed).alias("level")),
        level=F.avg("level"),
    )
    daily_factors = (
        daily_counts.join(store_baselines, "store_id")
        .groupBy("sale_date")
        .agg((F.sum(observed) / F.sum("level")).alias("factor"))
    )
    baseline = F.coalesce("level", F.lit(metrics["level"]))
    deviance = 2 * (
        F.zeroifnull(observed * F.log(observed / expected)) - observed + expected
    )
    return (
        dataset.keys("chain_store")
        .join(store_baselines, "store_id", "left")
        .withColumn("sale_date", F.explode(F.sequence(F.lit(first_day), F.lit(as_of))))
        .filter(F.col("sale_date") < as_of)
        .join(materialize(daily_factors), "sale_date", "left")
        .join(daily_counts, ["store_id", "sale_date"], "left")
        .select(
            "store_id",
            "sale_date",
            F.zeroifnull(observed).alias("sale_count"),
            (baseline * F.coalesce("factor", F.lit(1))).alias("expected_count"),
        )
        .withColumn(
            "deviation", F.signum(observed - expected) * F.sqrt(F.abs(deviance))
        )
        .filter(F.round(F.abs("deviation"), 9) > deviations)
    )
