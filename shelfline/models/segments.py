"""K-means segmentation of members and stores."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import defaults
from shelfline.models.fitting import (
    fit_best_kmeans,
    build_sql_transformer,
    load_model,
    save_model,
)
from shelfline.scratch import checkpoint
from shelfline.sources import facts
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import LONG
from shelfline.sources.warehouse import Replace, Warehouse

SEGMENT_MODEL = "member_segment_model"
STORE_TYPE_PROFILES = "store_type_profile"
HOURS = range(24)


def member_segments(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = defaults.SNAPSHOT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster members on log-transformed, standardized recency, frequency and spend (RFM).

    The fitted scaler and cluster centers are saved in `target` for `assign_member_segments`.
    """
    members = checkpoint(facts.get_member_rfm(open_dataset(spark, source), as_of))
    if members.isEmpty():
        return members.withColumn("segment", F.lit(None).cast(LONG))
    log_transformer = build_sql_transformer(
        "ln(recency_days) AS log_recency",
        "ln(sale_count) AS log_count",
        "ln(greatest(total_spend, 1)) AS log_spend",
    )
    stages = [
        log_transformer,
        VectorAssembler(
            inputCols=["log_recency", "log_count", "log_spend"], outputCol="point"
        ),
        StandardScaler(withMean=True, inputCol="point", outputCol="features"),
    ]
    preprocessor = Pipeline(stages=stages).fit(members)
    features = checkpoint(preprocessor.transform(members).select("features"))
    model = PipelineModel(
        [*preprocessor.stages, fit_best_kmeans(features, segments, "segment")]
    )
    save_model(Warehouse(spark, target), SEGMENT_MODEL, model)
    return _with_segments(model, members)


def assign_member_segments(
    spark: SparkSession,
    source: Source,
    target: str,
    as_of: date = defaults.SNAPSHOT_DATE,
) -> DataFrame:
    """Assign members, including new ones, to segments using the model saved in `target`."""
    members = facts.get_member_rfm(open_dataset(spark, source), as_of)
    return _with_segments(load_model(spark, target, SEGMENT_MODEL), members)


def store_traffic_clusters(
    spark: SparkSession, source: Source, target: str | None = None, types: int = 4
) -> DataFrame:
    """Cluster stores by the share of their sales in each hour of the day.

    Each cluster's mean profile is written to `target` as `store_type_profile`.
    """
    stores = checkpoint(_build_hourly_profiles(open_dataset(spark, source)))
    if stores.isEmpty():
        clustered = stores.withColumn("store_type", F.lit(None))
    else:
        clustered = fit_best_kmeans(stores, types, "store_type").transform(stores)
    clustered = clustered.withColumn("store_type", F.col("store_type").cast(LONG))
    profiles = (
        clustered.select("store_type", F.posexplode("profile").alias("hour", "share"))
        .groupBy("store_type", "hour")
        .agg(F.avg("share").alias("mean_share"), F.count("*").alias("store_count"))
    )
    Warehouse(spark, target).commit({STORE_TYPE_PROFILES: Replace(profiles)})
    return clustered.select("store_id", "sale_count", "peak_hour", "store_type")


def _with_segments(model: PipelineModel, members: DataFrame) -> DataFrame:
    return model.transform(members).select(
        *members.columns, F.col("segment").cast(LONG)
    )


def _build_hourly_profiles(dataset: Dataset) -> DataFrame:
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in HOURS])
    stores = (
        dataset.table("sale", where=F.col("store_id").isNotNull())
        .withColumn("hour", F.hour("sale_datetime"))
        .groupBy("store_id")
        .agg(F.count("*").alias("sale_count"), hourly_counts.alias("sales"))
    )
    return (
        dataset.known(stores, "chain_store")
        .withColumn("peak_hour", F.array_position("sales", F.array_max("sales")) - 1)
        .withColumn(
            "profile", F.transform("sales", lambda sales: sales / F.col("sale_count"))
        )
        .withColumn("features", array_to_vector("profile"))
    )
