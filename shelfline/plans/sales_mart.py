"""Build a denormalized sale line mart in which product revenue reconciles with store revenue."""

from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.amounts import (
    MONEY_TOTAL,
    clip_at_zero,
    line_revenue,
    money_sum,
)
from shelfline.functions.times import day_of
from shelfline.session import map_concurrently
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import MONEY
from shelfline.sources.warehouse import Replace, Warehouse

SALES_MART = "sales_mart"
ORPHAN_LINES = "sales_mart_quarantine"
LAYOUT = ["sale_date", "store_id", "sale_id"]

_WIDE_INTEGER_TYPE = "decimal(38,0)"
_CENT = Decimal("0.01")
_CENT_BITS = 60


class UnbalancedMartError(RuntimeError):
    """Raised when the allocated line amounts do not sum to the charged totals."""


def build_sales_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish every sale line with its store, its product and its share of the sale's total.

    Totals are allocated pro rata by line amount and reconcile to the cent; a sale without lines
    gets one row for its total. The table is sorted by date and replaces the previous version only
    if every day's allocations match its totals. Orphan lines go to `sales_mart_quarantine`.
    """
    data = open_dataset(spark, source)
    sales = data.table("sale", sized_for="sale_item")
    sales = sales.withColumn("sale_date", day_of("sale_datetime"))
    lines = facts.deduplicate_sale_lines(data, data.raw("sale_item"))
    warehouse = Warehouse(spark, target)
    with (
        _persist_deduplicated(data, "sale", sales.drop("sale_datetime")) as sales,
        _persist_deduplicated(data, "sale_item", lines) as lines,
    ):
        _publish_if_balanced(data, sales, lines, warehouse)
    return warehouse.read(SALES_MART)


@contextmanager
def _persist_deduplicated(
    data: Dataset, feed: str, rows: DataFrame
) -> Iterator[DataFrame]:
    """Persist a feed's deduplicated rows to disk for the mart, quarantine and reconciliation.

    The rows stay partitioned and sorted by sale, so joins need no further shuffle or sort. A feed
    stored without duplicates is a plain scan and is not worth persisting.
    """
    if not data.may_repeat(feed):
        yield rows
        return
    persisted = rows.sortWithinPartitions("sale_id").persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache now, or concurrent writes would each compute the missing partitions.
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()


def _publish_if_balanced(
    data: Dataset, sales: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> None:
    spark = warehouse.spark
    enriched = _join_dimensions(data, sales.join(lines, "sale_id", "left"))
    # Sampling for range partitioning runs the upstream plan twice, so allocate shares afterwards.
    num_partitions = data.partitions("sale_item")
    partitioned = enriched.repartitionByRange(
        *([num_partitions] if num_partitions else []), *LAYOUT
    )
    changes = {
        SALES_MART: Replace(_with_allocated_shares(partitioned), order=LAYOUT),
        ORPHAN_LINES: Replace(lines.join(sales, "sale_id", "left_anti")),
    }
    written = map_concurrently(
        spark, lambda name: warehouse.write(name, changes[name]), changes
    )
    allocated_totals = (
        written[SALES_MART]
        .read(spark)
        .groupBy("sale_date")
        .agg(money_sum("charged_amount"))
    )
    if (
        mismatch := sales.groupBy("sale_date")
        .agg(money_sum("total_amount"))
        .subtract(allocated_totals)
        .first()
    ):
        raise UnbalancedMartError(
            f"the shares of {mismatch.sale_date} differ from its totals"
        )
    warehouse.publish(written)


def _with_allocated_shares(lines: DataFrame) -> DataFrame:
    """Allocate each sale's total across its lines as `charged_amount`.

    Rounding the cumulative share rather than each line's share preserves the total to the cent.
    The window matches the table layout and covers one sale, so the catalog size bounds it.
    """
    sale_window = Window.partitionBy(LAYOUT).orderBy("product_id")
    running_window = sale_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sale_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.col("weight")
    total = F.col("total_amount")
    has_positive_weight = F.sum(weight).over(full_window) > 0
    weight_sums = {
        name: F.when(has_positive_weight, F.sum(weight).over(frame)).otherwise(
            F.count("*").over(frame)
        )
        for name, frame in (("part", running_window), ("whole", full_window))
    }
    line_cents = F.col("cents_so_far") - F.lag("cents_so_far", 1, 0).over(sale_window)
    share = (
        F.when(total < 0, -line_cents).otherwise(line_cents).cast("decimal(19)") * _CENT
    )
    return (
        lines.withColumn("weight", _to_cents(clip_at_zero("line_amount")))
        .withColumns(weight_sums)
        .withColumn(
            "cents_so_far",
            _share(_to_cents(F.abs(total)), F.col("part"), F.col("whole")),
        )
        .select(
            *lines.drop("total_amount").columns,
            share.cast(MONEY).alias("charged_amount"),
        )
    )


def _to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents.

    Converting the integer and fractional parts separately is slow, so it is only a fallback for
    amounts too large to multiply directly.
    """
    fallback = F.floor(amount).cast(_WIDE_INTEGER_TYPE) * 100 + (amount % 1 * 100).cast(
        _WIDE_INTEGER_TYPE
    )
    return F.coalesce(
        (amount.try_cast("decimal(34,2)") * 100).cast(_WIDE_INTEGER_TYPE), fallback
    )


def _share(cents: Column, part: Column, whole: Column) -> Column:
    """Compute `cents * part / whole` with exact arithmetic, rounding half up.

    Decimal division is slow, so 64-bit integers are used whenever the values fit.
    """
    product = F.try_multiply(
        cents.cast("long"), part.try_cast("decimal(18)").cast("long")
    )
    divisor = whole.try_cast("decimal(18)").cast("long")
    rounded = F.call_function(
        "div", F.try_add(product, F.shiftright(divisor, 1)), divisor
    )
    return F.coalesce(rounded, _large_share(cents, part, whole))


def _large_share(cents: Column, part: Column, whole: Column) -> Column:
    """Compute `_share` for values that may overflow 64-bit arithmetic.

    If the product also overflows a decimal, it is accumulated bit by bit as a quotient and a
    remainder, both bounded by the operands.
    """

    def divide_with_carry(value: Column, carry: Column) -> Column:
        quotient = carry + F.call_function("div", value, whole)
        return F.struct(
            quotient.alias("quotient"),
            (value % whole).cast(_WIDE_INTEGER_TYPE).alias("rest"),
        )

    def add_bit(acc: Column, bit_position: Column) -> Column:
        value = acc["rest"] * 2 + F.getbit(cents.cast("long"), bit_position) * part
        return divide_with_carry(value, carry=acc["quotient"] * 2)

    product = F.try_multiply(cents, part)
    zero = F.lit(0).cast("long")
    bit_positions = F.sequence(F.lit(_CENT_BITS - 1), F.lit(0))
    result = F.when(
        product.isNotNull() | cents.isNull(), divide_with_carry(product, zero)
    ).otherwise(
        F.aggregate(
            bit_positions,
            divide_with_carry(zero.cast(_WIDE_INTEGER_TYPE), zero),
            add_bit,
        )
    )
    return result["quotient"] + (result["rest"] * 2 >= whole).cast("long")


def _join_dimensions(data: Dataset, lines: DataFrame) -> DataFrame:
    stores = data.table("chain_store").select("store_id", "store_name", "province")
    products = data.table("product").select(
        "product_id", "product_name", "brand.brand_name"
    )
    return (
        lines.fillna(0, "quantity")
        .join(stores, "store_id", "left")
        .join(products, "product_id", "left")
        .select(
            "sale_id",
            "product_id",
            "sale_date",
            *stores.columns,
            "customer_id",
            "product_name",
            "brand_name",
            "quantity",
            line_revenue().cast(MONEY_TOTAL).alias("line_amount"),
            "total_amount",
        )
    )
