"""Price elasticity and promotion uplift. Window partitions hold at most one row per week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.amounts import clip_at_zero, sum_or_zero
from shelfline.functions.times import week_start
from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY

# A product's max/min price ratio must exceed this for the regression slope to be meaningful.
MIN_PRICE_SPREAD = 1.001
ZERO_TOLERANCE = 1e-9
# A shelf's regular price is estimated from this many weeks with sales on either side. The quantile
# is above the median to tolerate promotions in up to half of those weeks.
REGULAR_PRICE_WEEKS = 4
REGULAR_PRICE_QUANTILE = 2 / 3


def price_elasticity(
    spark: SparkSession, source: Source, min_weeks: int = 8
) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log weekly price for each product.

    The slope is the elasticity: the percentage by which units change when the price rises by 1%.
    """
    log_units = F.log("units")
    log_price = F.log("price")
    return (
        _aggregate_weekly_sales(
            _get_priced_lines(open_dataset(spark, source)), "product_id"
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("week_count"),
            (F.max("price") > MIN_PRICE_SPREAD * F.min("price")).alias("price_varies"),
            _snap_to_zero(F.regr_slope(log_units, log_price)).alias("elasticity"),
            _snap_to_zero(F.regr_intercept(log_units, log_price)).alias("intercept"),
        )
        .filter((F.col("week_count") >= min_weeks) & F.col("price_varies"))
        .drop("price_varies")
    )


def promotion_uplift(
    spark: SparkSession, source: Source, min_cut: float = 0.08
) -> DataFrame:
    """Estimate the incremental units from each price promotion, net of cannibalization.

    A promotion is a run of consecutive weeks in which a product sells at least `min_cut` below its
    store-level regular prices. Gross uplift is measured against the product's units per transaction
    in non-promoted weeks. The cannibalization rate is estimated per category by regressing the
    weekly shortfall of non-promoted products on the week's total uplift.

    All sold products are considered, including slow movers. Use `line_count` and `standard_error`
    (of the gross uplift) to assess the reliability of each estimate.
    """
    weekly_uplift = materialize(
        _compute_weekly_uplift(open_dataset(spark, source), min_cut)
    )
    product_window = Window.partitionBy("product_id").orderBy("week")
    return (
        weekly_uplift.filter("promoted")
        .withColumn("run", F.date_sub("week", 7 * F.row_number().over(product_window)))
        .groupBy("product_id", "category_id", "run")
        .agg(
            F.min("week").alias("start_week"),
            F.count("*").alias("week_count"),
            F.avg("price_cut").alias("price_cut"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("excess").alias("gross_uplift"),
            F.sqrt(F.sum("squares") + F.sum("baseline_error") ** 2).alias(
                "standard_error"
            ),
        )
        .join(_estimate_diversion_rates(weekly_uplift), "category_id", "left")
        .withColumn(
            "cannibalized_units",
            clip_at_zero("gross_uplift") * F.zeroifnull("diverted"),
        )
        .withColumn("net_uplift", F.col("gross_uplift") - F.col("cannibalized_units"))
        .drop("category_id", "run", "diverted")
    )


def _get_priced_lines(data: Dataset) -> DataFrame:
    return facts.get_sale_lines(
        data, lines=(F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )


def _aggregate_weekly_sales(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate units and quantity-weighted mean price by key and week, ignoring discounts.

    Assuming Poisson arrivals of sale lines, `squares` estimates the variance of total units.
    """
    units = F.col("quantity")
    price = F.col("unit_price")
    return lines.groupBy(*keys, week_start("sale_datetime").alias("week")).agg(
        F.count("*").alias("lines"),
        F.sum(units).alias("units"),
        F.sum(units**2).alias("squares"),
        (F.sum(units * price).cast("double") / F.sum(units)).alias("price"),
    )


def _compute_weekly_price_cuts(data: Dataset) -> DataFrame:
    """Compute each product's weekly sales and `price_cut` relative to shelf-level regular prices.

    The regular price is the lower of the estimates before and after the week, so a permanent price
    change is not treated as a promotion. A shelf with only one week of sales has no regular price
    and does not contribute to `price_cut`.
    """
    shelf_window = Window.partitionBy(INVENTORY_KEY).orderBy("week")
    frames = [
        shelf_window.rowsBetween(-REGULAR_PRICE_WEEKS, -1),
        shelf_window.rowsBetween(1, REGULAR_PRICE_WEEKS),
    ]
    price_quantile = F.percentile("price", REGULAR_PRICE_QUANTILE)
    units = F.col("units")
    regular_price = F.col("regular")
    price_cut = F.sum(units * (regular_price - F.col("price"))) / F.sum(
        units * regular_price
    )
    totals = [F.sum(name).alias(name) for name in ("lines", "units", "squares")]
    return (
        _aggregate_weekly_sales(
            facts.by_shelf(_get_priced_lines(data), data), *INVENTORY_KEY
        )
        .withColumn(
            "regular", F.least(*[price_quantile.over(frame) for frame in frames])
        )
        .groupBy("product_id", "week")
        .agg(*totals, F.zeroifnull(price_cut).alias("price_cut"))
    )


def _compute_weekly_uplift(data: Dataset, min_cut: float) -> DataFrame:
    """Compute `promoted` and `excess` units over baseline for each product and week with sales."""
    weekly_traffic, metrics = materialize_with_metrics(
        data.table("sale")
        .groupBy(week_start("sale_datetime").alias("week"))
        .agg(F.count("*").alias("traffic")),
        traffic=sum_or_zero("traffic"),
    )

    def sum_per_product(column: str, condition: Column) -> Column:
        values = F.when(condition, F.col(column)).otherwise(0)
        return F.sum(values).over(Window.partitionBy("product_id"))

    is_promoted = F.col("promoted")
    traffic_ratio = F.try_divide(
        "traffic", metrics["traffic"] - sum_per_product("traffic", is_promoted)
    )
    return (
        _compute_weekly_price_cuts(data)
        .join(weekly_traffic, "week")
        .withColumn("promoted", F.col("price_cut") >= min_cut)
        .withColumn(
            "excess",
            F.col("units") - traffic_ratio * sum_per_product("units", ~is_promoted),
        )
        .withColumn(
            "baseline_error",
            traffic_ratio * F.sqrt(sum_per_product("squares", ~is_promoted)),
        )
        .join(facts.get_primary_categories(data), "product_id", "left")
    )


def _estimate_diversion_rates(weekly_uplift: DataFrame) -> DataFrame:
    """Estimate each category's cannibalized units per unit of uplift, clipped to [0, 1]."""
    uplift = F.col("excess")
    is_promoted = F.col("promoted")
    slope = F.regr_slope("lost", "gained")
    return (
        weekly_uplift.groupBy("category_id", "week")
        .agg(
            sum_or_zero(F.when(is_promoted, uplift)).alias("gained"),
            sum_or_zero(F.when(~is_promoted, -uplift)).alias("lost"),
        )
        .groupBy("category_id")
        .agg(F.least(clip_at_zero(slope), F.lit(1)).alias("diverted"))
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
