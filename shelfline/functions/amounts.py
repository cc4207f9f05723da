"""Exact sums of money and units. Decimals keep totals independent of how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TOTAL = DecimalType(38, 2)


def sum_or_zero(value: Column | str) -> Column:
    return F.zeroifnull(F.sum(value))


def money_sum(amount: Column | str) -> Column:
    return sum_or_zero(amount).cast(MONEY_TOTAL)


def line_revenue() -> Column:
    """Return sale line revenue net of the line-level discount. A null price or discount is 0."""
    return F.col("quantity") * F.zeroifnull("unit_price") - F.zeroifnull(
        "discount_amount"
    )


def clip_at_zero(value: Column | str) -> Column:
    return F.greatest(value, F.lit(0))
