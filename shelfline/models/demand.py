"""Forecast demand for each shelf (store-product pair)."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import clip_at_zero, sum_or_zero
from shelfline.functions.times import day_of
from shelfline.models.fitting import fit_or_constant
from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.session import map_concurrently
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import INVENTORY_KEY
from shelfline.sources.warehouse import Replace, Warehouse

FORECASTS = "demand_forecast"
FORECAST_ERRORS = "demand_forecast_error"

HORIZON_DAYS = 14
DEFAULT_CUTOFF = defaults.SNAPSHOT_DATE - timedelta(HORIZON_DAYS)
# Recent periods get full weight. The combined weight of older history is capped at their total.
RECENT_PERIODS = 8
OLDEST_PERIOD = RECENT_PERIODS + 2
FEATURES = ["recent_gap", "own_gap", "typical_gap", "lumpiness", "steadiness"]


def demand_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each shelf's units for the two weeks from `cutoff`, using only earlier sales.

    Sales are sparse for most shelves, so each shelf's history is blended with the product's
    expected sales for a store of that size. A regression fitted on the residuals for the two weeks
    before the cutoff corrects this estimate. Forecasts are stored with actual sales, along with the
    squared log error of the model and of a naive baseline that repeats the previous two weeks.
    """
    shelves = materialize(
        _aggregate_units_by_period(open_dataset(spark, source), cutoff)
    )
    train_df, scoring_df = map_concurrently(
        spark, partial(_with_features, shelves), [1, 0]
    ).values()
    residual = (_log_units(_units(1)) - F.col("log_blend")).alias("label")
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-3),
    ]
    model = fit_or_constant(
        stages, train_df.select(*FEATURES, residual), "prediction", 0
    )
    forecast_units = clip_at_zero(F.expm1(F.col("log_blend") + F.col("prediction")))
    forecasts = materialize(
        model.transform(scoring_df).select(
            *INVENTORY_KEY,
            forecast_units.alias("forecast_units"),
            _units(0).alias("actual_units"),
            _units(1).alias("baseline_units"),
        )
    )
    errors = forecasts.agg(
        F.count("*").alias("row_count"),
        _squared_log_error("forecast_units").alias("forecast_error"),
        _squared_log_error("baseline_units").alias("baseline_error"),
    )
    warehouse = Warehouse(spark, target)
    warehouse.commit({FORECASTS: Replace(forecasts), FORECAST_ERRORS: Replace(errors)})
    return warehouse.read(FORECASTS)


def _aggregate_units_by_period(data: Dataset, cutoff: date) -> DataFrame:
    """Pivot each shelf's sales into `units_0` (forecast period) and `units_n` (n periods earlier).

    The oldest period's column also includes all earlier sales.
    """
    horizon_end = cutoff + timedelta(HORIZON_DAYS)
    period = F.floor(
        (F.datediff(F.lit(horizon_end), day_of("sale_datetime")) - 1) / HORIZON_DAYS
    )
    period_totals = [
        F.sum(F.when(F.col("period") == lag, F.col("quantity"))).alias(f"units_{lag}")
        for lag in range(OLDEST_PERIOD + 1)
    ]
    lines = facts.by_shelf(
        facts.get_sale_lines(data, sales=facts.sold_before(horizon_end)), data
    )
    grouped_sales = lines.withColumn(
        "period", F.least(period, F.lit(OLDEST_PERIOD))
    ).groupBy(INVENTORY_KEY)
    return (
        data.keys("inventory")
        .join(grouped_sales.agg(*period_totals), INVENTORY_KEY, "left")
        .fillna(0)
    )


def _with_features(shelves: DataFrame, periods_back: int) -> DataFrame:
    """Add point-in-time features for each shelf as of `periods_back` periods before the cutoff."""
    history = [_units(lag) for lag in range(periods_back + 1, OLDEST_PERIOD + 1)]
    recent_units, older_units = (
        clip_at_zero(sum(columns))
        for columns in (history[:RECENT_PERIODS], history[RECENT_PERIODS:])
    )
    store_totals, metrics = materialize_with_metrics(
        shelves.groupBy("store_id").agg(
            F.sum(recent_units).alias("recent"), F.sum(older_units).alias("older")
        ),
        older_per_recent=sum_or_zero("older") / F.greatest(F.sum("recent"), F.lit(1)),
    )
    older_weight = 1 / max(metrics["older_per_recent"], 1)
    effective_periods = RECENT_PERIODS * (1 + min(metrics["older_per_recent"], 1))
    shelves = shelves.join(store_totals, "store_id").withColumns(
        {
            "own": recent_units + older_weight * older_units,
            "store_units": F.col("recent") + older_weight * F.col("older"),
        }
    )
    share = F.zeroifnull(F.try_divide(F.sum("own"), F.sum("store_units")))
    product_shares = shelves.groupBy("product_id").agg(share.alias("product_share"))
    observed_units = F.col("own")
    expected_units = F.col("store_units") * F.col("product_share")
    blend = (
        expected_units * (observed_units + 1) / (expected_units + 1) / effective_periods
    )
    log_blend = F.log1p(blend)
    return shelves.join(materialize(product_shares), "product_id").withColumns(
        {
            "log_blend": log_blend,
            "recent_gap": _log_units(history[0]) - log_blend,
            "own_gap": F.log1p(observed_units / effective_periods) - log_blend,
            "typical_gap": F.log1p(expected_units / effective_periods) - log_blend,
            # Both features are bounded to limit extrapolation from slow movers to best sellers.
            "lumpiness": blend / (1 + blend) ** 2,
            "steadiness": blend / (1 + blend),
        }
    )


def _units(periods_back: int) -> Column:
    return F.col(f"units_{periods_back}")


def _log_units(units: Column | str) -> Column:
    return F.log1p(clip_at_zero(units))


def _squared_log_error(column: str) -> Column:
    return sum_or_zero((_log_units(column) - _log_units("actual_units")) ** 2)
