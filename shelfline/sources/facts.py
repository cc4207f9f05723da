"""Table views shared across jobs, so that each business term has a single definition."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.amounts import money_sum, sum_or_zero
from shelfline.functions.times import day_of, timestamp_ntz_literal
from shelfline.operators.joins import union_all
from shelfline.scratch import materialize
from shelfline.sources.dataset import Dataset
from shelfline.sources.schema import (
    CANCELLED,
    ORDER_LINE_KEY,
    ORDERED,
    PARTIAL,
    INVENTORY_KEY,
)


def is_low_stock() -> Column:
    """Match inventory that is at or below its reorder level."""
    return F.col("stock_quantity") <= F.col("reorder_level")


def is_open_order() -> Column:
    """Match orders that the supplier has yet to fulfill, according to the stored status."""
    return F.col("status").isin(ORDERED, PARTIAL)


def is_cancelled() -> Column:
    return F.col("status").eqNullSafe(CANCELLED)


def sold_before(cutoff_date: date) -> Column:
    return F.col("sale_datetime") < timestamp_ntz_literal(cutoff_date)


def sold_between(start_date: date, end_date: date) -> Column:
    """Match sales from `start_date` (inclusive) to `end_date` (exclusive)."""
    return ~sold_before(start_date) & sold_before(end_date)


def get_store_names(data: Dataset) -> DataFrame:
    return data.table("chain_store").select("store_id", "store_name")


def get_store_provinces(data: Dataset) -> DataFrame:
    return data.table("chain_store").select("store_id", "province")


def get_product_names(data: Dataset) -> DataFrame:
    return data.table("product").select("product_id", "product_name")


def get_supplier_names(data: Dataset) -> DataFrame:
    return data.table("wholesaler").select("supplier_id", "supplier_name")


def get_branded_products(data: Dataset) -> DataFrame:
    """Return the products that have a brand, with `brand_name` as a top-level column."""
    products = data.table("product", where=F.col("brand").isNotNull())
    return products.withColumn("brand_name", F.col("brand.brand_name"))


def get_brands(data: Dataset) -> DataFrame:
    """Return the distinct product brands, resolving conflicting names by taking the minimum."""
    brands = (
        data.table("product").select("brand.*").filter(F.col("brand_id").isNotNull())
    )
    return brands.groupBy("brand_id").agg(F.min("brand_name").alias("brand_name"))


def explode_categories(data: Dataset) -> DataFrame:
    """Return one row per element of each product's `categories` array."""
    return data.table("product").select("product_id", F.inline("categories"))


def get_primary_categories(data: Dataset) -> DataFrame:
    """Return each product's lowest category ID, or null if it has no categories."""
    primary_category = F.array_min(F.col("categories.category_id")).alias("category_id")
    return data.table("product").select("product_id", primary_category)


def deduplicate_sale_lines(data: Dataset, lines: DataFrame) -> DataFrame:
    """Deduplicate raw sale lines. Later joins and windows can reuse any shuffle by `sale_id`."""
    if not data.may_repeat("sale_item"):
        return lines
    return data.gather(lines, "sale_item", by="sale_id").dropDuplicates(
        ["sale_id", "product_id"]
    )


def get_sale_lines(
    data: Dataset, sales: Column | None = None, lines: Column | None = None
) -> DataFrame:
    """Join sale lines to their sale headers, optionally filtering either side first."""
    raw_lines = (
        data.raw("sale_item") if lines is None else data.raw("sale_item").filter(lines)
    )
    headers = data.table("sale", where=sales, sized_for="sale_item")
    return deduplicate_sale_lines(data, raw_lines).join(headers, "sale_id")


def by_shelf(lines: DataFrame, data: Dataset) -> DataFrame:
    """Repartition sale lines by inventory key so aggregations, windows and joins share a shuffle.

    A key has no more lines than its store has sales, which bounds task size. If sales are skewed
    by store, the lines are returned unchanged so partial aggregation can reduce them first.
    """
    if data.partitions("sale_item") and data.is_flooded("sale", "store_id"):
        return lines
    return data.spread(lines, "sale_item", *INVENTORY_KEY)


def get_basket_lines(data: Dataset) -> DataFrame:
    """Return sale lines with a positive quantity. Duplicates are kept, since baskets are sets."""
    return data.raw("sale_item").filter(F.col("quantity") > 0)


def get_member_purchases(data: Dataset) -> DataFrame:
    """Return loyalty members' sale lines that have a positive quantity."""
    return get_sale_lines(
        data, sales=F.col("customer_id").isNotNull(), lines=F.col("quantity") > 0
    )


def by_member(lines: DataFrame, data: Dataset) -> DataFrame:
    """Repartition members' sale lines by `customer_id` into partitions of bounded size.

    If sales are skewed by member, the lines are returned unchanged so partial aggregation can
    reduce them before shuffling.
    """
    is_member_sale = F.col("customer_id").isNotNull()
    if data.partitions("sale_item") and data.is_flooded(
        "sale", "customer_id", is_member_sale
    ):
        return lines
    return data.spread(lines, "sale_item", "customer_id")


def get_member_rfm(data: Dataset, as_of: date) -> DataFrame:
    """Compute each member's recency, frequency and monetary value from sales before `as_of`."""
    sales = data.table(
        "sale", where=sold_before(as_of) & F.col("customer_id").isNotNull()
    )
    recency = F.datediff(F.lit(as_of), F.max(day_of("sale_datetime")))
    rfm = sales.groupBy("customer_id").agg(
        recency.cast("bigint").alias("recency_days"),
        F.count("*").alias("sale_count"),
        money_sum("total_amount").alias("total_spend"),
    )
    return data.known(rfm, "loyalty_member")


def get_order_line_progress(data: Dataset, among: DataFrame | None = None) -> DataFrame:
    """Return order lines with their total `received_quantity`, for all orders or those in `among`.

    Lines and receipts share one shuffle by order, avoiding join fan-out from multiple receipts.
    """
    combined = union_all(
        [data.raw("purchase_order_item"), data.raw("stock_receipt_item")]
    )
    if among is not None:
        combined = combined.join(among, "po_id", "left_semi")
    return (
        data.gather(combined, "stock_receipt_item", by="po_id")
        .dropDuplicates([*ORDER_LINE_KEY, "receipt_id"])
        .groupBy(ORDER_LINE_KEY)
        .agg(
            F.max("order_quantity").alias("order_quantity"),
            sum_or_zero("received_quantity").alias("received_quantity"),
        )
        .filter(F.col("order_quantity").isNotNull())
    )


def get_order_lines(data: Dataset, orders: Column | None = None) -> DataFrame:
    """Join order line progress to the order headers, optionally filtered by `orders`."""
    return get_order_line_progress(data).join(
        data.table("purchase_order", where=orders), "po_id"
    )


def get_lines_for_orders(data: Dataset, order_refs: DataFrame) -> DataFrame:
    """Like `get_order_lines`, but restricted to the `po_id` values in `order_refs`.

    Materializing the IDs tells Spark how few there are, so it filters history before any shuffle.
    """
    po_ids = materialize(order_refs.select("po_id").distinct())
    orders = data.table("purchase_order").join(po_ids, "po_id", "left_semi")
    return get_order_line_progress(data, among=po_ids).join(orders, "po_id")


def get_first_receipts(data: Dataset, orders: Column | None = None) -> DataFrame:
    """Return each delivered order's earliest receipt time, ignoring receipts that predate it."""
    receipts = (
        data.raw("stock_receipt_item").select("po_id", "received_datetime").distinct()
    )
    # Grouping by a struct doesn't rely on the join's partitioning, so Spark can split a skewed key.
    order = F.struct("po_id", "supplier_id", "order_datetime").alias("order")
    return (
        receipts.join(data.table("purchase_order", where=orders), "po_id")
        .filter(F.col("received_datetime") >= F.col("order_datetime"))
        .groupBy(order)
        .agg(F.min("received_datetime").alias("first_received"))
        .select("order.*", "first_received")
    )


def get_cheapest_offers(data: Dataset) -> DataFrame:
    """Return known suppliers' offers that match each product's minimum price, including ties.

    The minimum is computed over all offers, so a product is omitted if only unknown suppliers
    offer it at that price.
    """
    offers = data.table("supplier_product")
    min_prices = offers.groupBy("product_id").agg(
        F.min("supply_price").alias("supply_price")
    )
    return data.known(
        offers.join(min_prices, min_prices.columns, "left_semi"), "wholesaler"
    )


def get_priced_offers(data: Dataset) -> DataFrame:
    return data.table("supplier_product", where=F.col("supply_price") > 0)


def get_unit_costs(data: Dataset) -> DataFrame:
    """Return each product's `unit_cost`: its minimum positive price across all suppliers."""
    return (
        get_priced_offers(data)
        .groupBy("product_id")
        .agg(F.min("supply_price").alias("unit_cost"))
    )
