"""Predict purchase order lead time, from order placement to first delivery."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.functions.amounts import clip_at_zero
from shelfline.functions.times import day_of, days_between, timestamp_ntz_literal
from shelfline.models.fitting import fit_or_constant, load_model, save_model
from shelfline.operators.joins import flag_matches
from shelfline.scratch import checkpoint
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.warehouse import Warehouse

MODEL = "delivery_time_model"
DEFAULT_CUTOFF = defaults.SNAPSHOT_DATE - timedelta(weeks=4)
CATEGORIES = ["supplier", "province", "weekday"]


def delivery_time_forecast(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return predicted and actual lead times for orders placed on or after `cutoff`.

    Fits a ridge regression of log lead time on supplier, province, weekday and line count, using
    orders delivered before the cutoff. The model is saved in `target` for `score_delivery_times`.
    """
    data = open_dataset(spark, source)
    lead_times = facts.get_first_receipts(data).select(
        "po_id",
        "first_received",
        days_between("order_datetime", "first_received").alias("actual_days"),
    )
    orders = checkpoint(_build_order_features(data).join(lead_times, "po_id", "left"))
    delivered_orders = orders.filter(
        F.col("first_received") < timestamp_ntz_literal(cutoff)
    )
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in CATEGORIES] for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=CATEGORIES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(inputCols=[*vector_cols, "log_lines"], outputCol="features"),
        LinearRegression(regParam=1e-2),
    ]
    train_df = delivered_orders.withColumn("label", F.log1p("actual_days"))
    model = fit_or_constant(stages, train_df, "prediction", 0)
    save_model(Warehouse(spark, target), MODEL, model)
    holdout_df = orders.filter(F.col("order_datetime") >= timestamp_ntz_literal(cutoff))
    return _predict(model, holdout_df).select(
        "po_id", "supplier_id", "predicted_days", "actual_days"
    )


def score_delivery_times(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Predict the lead time of every open order with the model saved in `target`."""
    orders = _build_order_features(open_dataset(spark, source)).filter(
        facts.is_open_order()
    )
    model = load_model(spark, target, MODEL)
    return _predict(model, orders).select("po_id", "supplier_id", "predicted_days")


def _build_order_features(data: Dataset) -> DataFrame:
    line_counts = (
        data.table("purchase_order_item")
        .groupBy("po_id")
        .agg(F.count("*").alias("lines"))
    )
    features = {
        "supplier": F.when(
            F.col("is_known"), F.col("supplier_id").cast("string")
        ).otherwise("?"),
        "province": F.concat_ws(" ", F.lit("in"), "province"),
        "weekday": F.weekday(day_of("order_datetime")),
        "log_lines": F.log1p(F.zeroifnull("lines")),
    }
    return (
        flag_matches(data.table("purchase_order"), data.keys("wholesaler"), "is_known")
        .join(facts.get_store_provinces(data), "store_id", "left")
        .join(line_counts, "po_id", "left")
        .withColumns(features)
    )


def _predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    predicted_days = clip_at_zero(F.expm1("prediction"))
    return model.transform(orders).withColumn("predicted_days", predicted_days)
