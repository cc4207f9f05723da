"""Predict which loyalty members will lapse (churn)."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import sum_or_zero
from shelfline.functions.times import day_of
from shelfline.models.fitting import fit_or_constant, load_model, save_model
from shelfline.scratch import checkpoint, materialize
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.warehouse import Warehouse

MODEL = "member_lapse_model"
LAPSE_DAYS = 28
DEFAULT_CUTOFF = defaults.SNAPSHOT_DATE - timedelta(LAPSE_DAYS)
FEATURES = [
    "log_recency",
    "log_recent_sales",
    "log_earlier_sales",
    "log_pace",
    "log_missed_sales",
]


def member_lapse_scores(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each member's lapse probability and actual outcome for the four weeks from `cutoff`.

    A member lapses by making no purchase in that period. A logistic regression is trained on the
    preceding four weeks' outcomes to avoid leakage, and saved in `target` for `score_member_lapse`.
    """
    daily_sales = materialize(_aggregate_daily_sales(open_dataset(spark, source)))
    train_df = checkpoint(
        _build_member_features(daily_sales, cutoff - timedelta(LAPSE_DAYS)).withColumn(
            "label", F.col("lapsed").cast("double")
        )
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            regParam=1e-3,
            tol=1e-4,
            predictionCol="lapse_probability",
        ),
    ]
    model = fit_or_constant(stages, train_df, "lapse_probability", 0.5)
    save_model(Warehouse(spark, target), MODEL, model)
    return model.transform(_build_member_features(daily_sales, cutoff)).select(
        "customer_id", "prior_sales", "lapse_probability", "lapsed"
    )


def score_member_lapse(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: date = defaults.SNAPSHOT_DATE,
) -> DataFrame:
    """Predict each member's lapse probability at `as_of` with the model saved in `target`."""
    members = _build_member_features(
        _aggregate_daily_sales(open_dataset(spark, source)), as_of
    )
    scored = load_model(spark, target, MODEL).transform(members)
    return scored.select("customer_id", "prior_sales", "lapse_probability")


def _aggregate_daily_sales(data: Dataset) -> DataFrame:
    daily_sales = (
        data.table("sale", where=F.col("customer_id").isNotNull())
        .groupBy("customer_id", day_of("sale_datetime").alias("day"))
        .agg(F.count("*").alias("sales"))
    )
    return data.known(daily_sales, "loyalty_member")


def _build_member_features(daily_sales: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features and the `lapsed` label for members who bought before `as_of`."""
    days_ago = F.datediff(F.lit(as_of), "day")
    sales = F.col("sales")
    days_since_sale = F.when(days_ago > 0, days_ago)
    periods_back = F.ceil(days_ago / LAPSE_DAYS)
    members = daily_sales.groupBy("customer_id").agg(
        sum_or_zero(F.when(days_ago > 0, sales)).alias("prior_sales"),
        sum_or_zero(F.when(periods_back == 1, sales)).alias("recent_sales"),
        sum_or_zero(F.when(periods_back == 2, sales)).alias("earlier_sales"),
        F.min(days_since_sale).alias("recency"),
        F.max(days_since_sale).alias("tenure"),
        (~F.bool_or(periods_back == 0)).alias("lapsed"),
    )
    # Purchases per day while the member was active; adding LAPSE_DAYS smooths short histories.
    purchase_rate = F.col("prior_sales") / (
        F.col("tenure") - F.col("recency") + LAPSE_DAYS
    )
    return members.filter(F.col("prior_sales") > 0).withColumns(
        {
            "log_recency": F.log("recency"),
            "log_recent_sales": F.log1p("recent_sales"),
            "log_earlier_sales": F.log1p("earlier_sales"),
            "log_pace": F.log(purchase_rate),
            "log_missed_sales": F.log1p(purchase_rate * F.col("recency")),
        }
    )
