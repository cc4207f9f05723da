"""Append each store's daily sales upload atomically."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.amounts import sum_or_zero
from shelfline.functions.times import day_of
from shelfline.operators.joins import join_null_safe, union_all
from shelfline.quality.rules import (
    BROKEN_RULES,
    add_violation,
    has_no_violations,
    with_rule_violations,
)
from shelfline.scratch import materialize
from shelfline.sources.dataset import Dataset, Source, open_dataset
from shelfline.sources.schema import TABLES
from shelfline.sources.warehouse import Append, Warehouse

BATCH_LOG = "sale_batch"
BATCH_KEY = ["store_id", "sale_date"]


def append_batch(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append each store's daily batch of sales and sale lines if all its rows are valid.

    All batches are validated together, and the accepted ones are published in one commit. Rows
    already stored are skipped, so a day can be resubmitted; its late-arriving sales and lines are
    validated as a separate batch. The `sale_batch` log records the result and violations of each
    batch in each run. Returns the outcome and stored row counts per store and day; a day is
    accepted once any of its batches is.
    """
    data = open_dataset(spark, source)
    warehouse = Warehouse(spark, target)
    for name in ("sale", "sale_item"):
        warehouse.declare(name, TABLES[name].schema)

    def filter_new_rows(df: DataFrame, name: str) -> DataFrame:
        return df.join(warehouse.read(name), TABLES[name].key, "left_anti")

    def with_sale_date(sales: DataFrame) -> DataFrame:
        return sales.withColumn("sale_date", day_of("sale_datetime"))

    headers = materialize(
        with_sale_date(filter_new_rows(_validate_rows(data, "sale"), "sale"))
    )
    all_headers = union_all([headers, with_sale_date(warehouse.read("sale"))])
    lines = materialize(
        filter_new_rows(_validate_rows(data, "sale_item"), "sale_item").join(
            all_headers.select("sale_id", *BATCH_KEY), "sale_id"
        )
    )
    batch_results = materialize(
        union_all([headers, lines])
        .select(*BATCH_KEY, F.explode_outer(BROKEN_RULES).alias("rule"))
        .groupBy(BATCH_KEY)
        .agg(F.sort_array(F.collect_set("rule")).alias(BROKEN_RULES))
    )

    def build_append(df: DataFrame) -> Append:
        accepted_rows = join_null_safe(
            df, batch_results.filter(has_no_violations()), BATCH_KEY, "left_semi"
        )
        return Append(accepted_rows, distinct=True)

    log_entries = batch_results.withColumn("version", F.lit(warehouse.version + 1))
    warehouse.commit(
        {
            "sale": build_append(headers),
            "sale_item": build_append(lines),
            BATCH_LOG: Append(log_entries),
        }
    )
    return _summarize_batches(warehouse)


def _validate_rows(data: Dataset, name: str) -> DataFrame:
    """Return distinct rows with their violations; even exact duplicates violate the primary key.

    Lines are assigned to a batch by joining to their sale, so that foreign key needs no check.
    """
    table = TABLES[name]
    row_counts = data.raw(name).groupBy(table.columns).agg(F.count("*").alias("copies"))
    validated = with_rule_violations(
        row_counts,
        table,
        lambda parent: None if parent == "sale" else data.keys(parent),
    )
    return add_violation(validated, f"primary_key:{name}", F.col("copies") > 1).drop(
        "copies"
    )


def _summarize_batches(warehouse: Warehouse) -> DataFrame:
    line_counts = (
        warehouse.read("sale_item").groupBy("sale_id").agg(F.count("*").alias("lines"))
    )
    stored_counts = (
        warehouse.read("sale")
        .join(line_counts, "sale_id", "left")
        .groupBy("store_id", day_of("sale_datetime").alias("sale_date"))
        .agg(
            F.count("*").alias("sales_stored"),
            sum_or_zero("lines").alias("lines_stored"),
        )
    )
    outcome = F.when(F.bool_or(has_no_violations()), "accepted").otherwise("refused")
    batches = warehouse.read(BATCH_LOG).groupBy(BATCH_KEY).agg(outcome.alias("outcome"))
    summary = join_null_safe(batches, stored_counts, BATCH_KEY, "left")
    return summary.fillna(0, ["sales_stored", "lines_stored"])
