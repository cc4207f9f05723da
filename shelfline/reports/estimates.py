"""Approximate aggregates from mergeable sketches, whose size doesn't grow with the data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.times import month_start
from shelfline.operators.joins import union_all
from shelfline.operators.quantiles import cumulative_histogram
from shelfline.scratch import materialize
from shelfline.sources import facts
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.schema import LONG, MONEY
from shelfline.sources.warehouse import Replace, Warehouse

REACH_SKETCHES = "product_reach_sketch"
# 2**13 registers give a standard error of about 1.1%.
SKETCH_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Below this limit, a double can distinguish any two amounts with two decimal places.
MAX_EXACT_AMOUNT = 1e13


def approx_product_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate how many distinct members bought each product, per month and overall (null month).

    The monthly sketches are stored in `target` so that `product_reach_between` can merge them for
    any range of months.
    """
    sketches = (
        facts.get_member_purchases(open_dataset(spark, source))
        .groupBy("product_id", month_start("sale_datetime").alias("sale_month"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("members"))
    )
    warehouse = Warehouse(spark, target)
    warehouse.commit({REACH_SKETCHES: Replace(sketches)})
    monthly_reach = warehouse.read(REACH_SKETCHES).select(
        "product_id",
        "sale_month",
        F.hll_sketch_estimate("members").alias("member_estimate"),
    )
    return union_all(
        [monthly_reach, product_reach_between(spark, warehouse.folder.uri)]
    )


def product_reach_between(
    spark: SparkSession,
    target: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Estimate each product's reach over a range of months, using only the stored sketches."""
    sketches = Warehouse(spark, target).read(REACH_SKETCHES)
    if first_month:
        sketches = sketches.filter(F.col("sale_month") >= first_month.replace(day=1))
    if last_month:
        sketches = sketches.filter(F.col("sale_month") <= last_month)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("members"))
    return sketches.groupBy("product_id").agg(estimate.alias("member_estimate"))


def approx_basket_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper quantiles of sale totals, per store and chain-wide (null store).

    Each quantile is an actual amount from its group. The sketch stores doubles, so the rare group
    with a quantile large enough to lose precision falls back to an exact computation.
    """
    is_complete = F.col("store_id").isNotNull() & F.col("total_amount").isNotNull()
    sales = open_dataset(spark, source).table("sale", where=is_complete)
    sale_total = F.col("total_amount").cast("double")
    percentiles = F.percentile_approx(
        sale_total, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = materialize(
        sales.rollup("store_id").agg(
            F.count("*").alias("sale_count"), percentiles.alias("amounts")
        )
    )
    is_imprecise = F.exists("amounts", lambda amount: F.abs(amount) >= MAX_EXACT_AMOUNT)
    quantiles = [
        F.col("amounts")[i].cast(MONEY).alias(name) for i, name in enumerate(QUANTILES)
    ]
    precise = estimates.filter(~is_imprecise).select(
        "store_id", "sale_count", *quantiles
    )
    imprecise = estimates.filter(is_imprecise)
    return (
        precise
        if imprecise.isEmpty()
        else precise.union(_exact_quantiles(sales, imprecise))
    )


def approx_brand_overlap(
    spark: SparkSession, source: Source, brands: int = 20
) -> DataFrame:
    """Estimate how many members buy either and both brands, for each pair of the top `brands`.

    Every brand's audience is sketched in a single pass; only the top brands are then compared.
    """
    dataset = open_dataset(spark, source)
    branded_products = facts.get_branded_products(dataset).filter(
        F.col("brand_name").isNotNull()
    )
    top_brands = (
        facts.get_member_purchases(dataset)
        .join(branded_products, "product_id")
        .groupBy("brand_name")
        .agg(
            F.sum("quantity").alias("units"),
            F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("audience"),
        )
        .orderBy(F.desc("units"), "brand_name")
        .limit(brands)
        .agg(
            F.sort_array(F.collect_list(F.struct("brand_name", "audience"))).alias(
                "leaders"
            )
        )
    )
    union_sketch = F.theta_union("a.audience", "b.audience", SKETCH_BITS)
    intersection_sketch = F.theta_intersection("a.audience", "b.audience")
    return (
        top_brands.select("leaders", F.posexplode("leaders").alias("index", "a"))
        .select(
            "a", F.explode(F.slice("leaders", F.col("index") + 2, brands)).alias("b")
        )
        .select(
            F.col("a.brand_name").alias("brand_a"),
            F.col("b.brand_name").alias("brand_b"),
            F.theta_sketch_estimate(union_sketch).alias("either_estimate"),
            F.theta_sketch_estimate(intersection_sketch).alias("both_estimate"),
        )
    )


def _exact_quantiles(sales: DataFrame, groups: DataFrame) -> DataFrame:
    store_key = F.struct("store_id")
    chain_key = F.struct(F.lit(None).cast(LONG).alias("store_id"))
    amounts = sales.select(
        F.explode(F.array(store_key, chain_key)).alias("group"), "total_amount"
    )
    selected_amounts = amounts.join(
        groups.select(store_key.alias("group")), "group", "left_semi"
    )
    quantiles = [
        F.min(
            F.when(
                F.col("up_to") >= probability * F.col("group_size"),
                F.col("total_amount"),
            )
        )
        for probability in QUANTILES.values()
    ]
    histogram = cumulative_histogram(selected_amounts, ["group"], "total_amount")
    return histogram.groupBy("group.store_id", "group_size").agg(*quantiles)
