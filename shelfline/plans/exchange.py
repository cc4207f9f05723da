"""Normalized business tables for export to other tools and for SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.relations import normalize_tables
from shelfline.sources.warehouse import Replace, Warehouse

RELATION_PREFIX = "relation_"


def export_relations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the 20 normalized tables as `relation_<name>` for tools that can't read nested data.

    Returns the row count of each table.
    """
    relations = normalize_tables(open_dataset(spark, source))
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        {RELATION_PREFIX + name: Replace(df) for name, df in relations.items()}
    )
    return union_all(
        warehouse.read(RELATION_PREFIX + name).agg(
            F.lit(name).alias("relation_name"), F.count("*").alias("row_count")
        )
        for name in relations
    )


def query_relations(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the 20 normalized tables.

    Each is registered as a temp view with and without underscores, e.g. `sale_item` and `SaleItem`.
    """
    for name, df in normalize_tables(open_dataset(spark, source)).items():
        for view_name in {name, name.replace("_", "")}:
            df.createOrReplaceTempView(view_name)
    return spark.sql(statement)
