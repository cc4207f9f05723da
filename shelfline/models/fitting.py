"""Helpers for fitting, saving and loading models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from shelfline.session import map_concurrently
from shelfline.sources.warehouse import Warehouse

KMEANS_RESTARTS = 4


def fit_or_constant(
    stages: Sequence[Estimator | Transformer],
    train_df: DataFrame,
    prediction_col: str,
    constant: float,
) -> PipelineModel:
    """Fit a pipeline, or return a model that always predicts `constant` if `train_df` is empty."""
    if train_df.isEmpty():
        return PipelineModel(
            [build_sql_transformer(f"double({constant}) AS {prediction_col}")]
        )
    return Pipeline(stages=list(stages)).fit(train_df)


def build_sql_transformer(*expressions: str) -> SQLTransformer:
    """Build a stage that adds columns from SQL expressions, so they are saved with the model."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def fit_best_kmeans(
    points: DataFrame, num_clusters: int, prediction_col: str
) -> KMeansModel:
    """Return the lowest-cost of several k-means fits on `features`, to avoid poor local optima."""

    def fit_with_seed(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(k=num_clusters, solver="row", seed=seed, maxIter=100, tol=5e-3)
        return kmeans.setPredictionCol(prediction_col).fit(points)

    models = map_concurrently(
        points.sparkSession, fit_with_seed, range(KMEANS_RESTARTS)
    )
    return min(models.values(), key=lambda model: model.summary.trainingCost)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save the model and publish it as the current version of `name` for `load_model`."""
    model_path = warehouse.new_subfolder(name)
    model.save(model_path)
    warehouse.publish({}, {name: model_path})


def load_model(spark: SparkSession, target: str, name: str) -> PipelineModel:
    metadata = Warehouse(spark, target).notes
    if name not in metadata:
        raise FileNotFoundError(f"no {name} has been saved in {target}")
    return PipelineModel.load(metadata[name])
