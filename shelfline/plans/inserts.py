"""Insert rows atomically into any of the stored tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.quality.admission import (
    select_claims,
    find_constraint_violations,
    extract_constraint_entries,
    get_stored_claims,
)
from shelfline.quality.conform import conform_to_schema
from shelfline.quality.rules import BROKEN_RULES, row_key
from shelfline.scratch import materialize
from shelfline.session import map_concurrently
from shelfline.sources.dataset import Dataset, open_dataset, open_working_copy
from shelfline.sources.schema import BUSINESS_TABLES, TABLES
from shelfline.sources.warehouse import Append, Changes, Warehouse

UPLOAD_LOG = "row_upload_log"
INVALID_ROWS = "row_upload_fault"

_TABLE_NAMES = [table.name for table in BUSINESS_TABLES]
_ROW_KEY = ["upload_date", "upload_row_id"]


def insert_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append each nightly upload in `row_upload` to the stored tables if all its rows are valid.

    A row is invalid if it targets an unknown table or violates a constraint once its whole upload
    is added, so rows may reference each other and previously accepted uploads. Invalid rows and
    their violations go to `row_upload_fault`. Returns the outcome, the submitted and invalid row
    counts and the resulting table size per upload and table. Uploads with a logged outcome are
    never reprocessed.
    """
    warehouse = _ensure_all_tables(open_working_copy(spark, source, target))
    counts_ddl = "rows_offered bigint, rows_faulty bigint, rows_stored bigint"
    warehouse.declare(
        UPLOAD_LOG, f"upload_date date, table_name string, outcome string, {counts_ddl}"
    )
    uploads = open_dataset(spark, source).table("row_upload")
    pending_dates = uploads.select("upload_date").subtract(
        warehouse.read(UPLOAD_LOG).select("upload_date")
    )
    if upload_dates := sorted(
        upload_date for (upload_date,) in pending_dates.collect()
    ):
        pending_uploads = uploads.filter(F.col("upload_date").isin(upload_dates))
        warehouse.commit(
            _build_upload_changes(Dataset.of(warehouse), pending_uploads, upload_dates)
        )
    return warehouse.read(UPLOAD_LOG)


def insert_batch(
    spark: SparkSession, batch: Mapping[str, DataFrame], target: str
) -> DataFrame:
    """Append raw rows, keyed by table name, with the same validation as one `insert_rows` upload.

    Rows are first conformed to their table schemas. Returns the violations by table, rule and row
    key; the batch is committed only if there are none.
    """
    warehouse = _ensure_all_tables(Warehouse(spark, target))
    conformed = {
        name: materialize(
            conform_to_schema(df, name).select("*", row_key(TABLES[name]))
        )
        for name, df in batch.items()
    }
    entries = extract_constraint_entries(conformed, "row_key")
    constraint_violations = find_constraint_violations(
        entries, get_stored_claims(Dataset.of(warehouse), entries)
    )
    type_rules = F.transform(
        "failed_columns", lambda name: F.concat(F.lit("type:"), name)
    )
    type_violations = [
        df.select(
            F.lit(name).alias("table_name"),
            F.explode(type_rules).alias("rule"),
            "row_key",
        )
        for name, df in conformed.items()
    ]
    violations = materialize(
        union_all([constraint_violations, *type_violations])
        .select("table_name", "rule", "row_key")
        .distinct()
    )
    if violations.isEmpty():
        warehouse.commit(
            {name: Append(df, distinct=True) for name, df in conformed.items()}
        )
    return violations


def _ensure_all_tables(warehouse: Warehouse) -> Warehouse:
    for table in BUSINESS_TABLES:
        warehouse.declare(table.name, table.schema)
    return warehouse


def _build_upload_changes(
    stored: Dataset, uploads: DataFrame, upload_dates: list[date]
) -> Changes:
    """Build the changes by validating uploads in order against stored and accepted claims."""
    by_table = {
        name: uploads.filter(F.col("table_name") == name) for name in _TABLE_NAMES
    }
    unknown_table_rows = uploads.filter(~F.col("table_name").isin(_TABLE_NAMES))
    unknown_table_rows = unknown_table_rows.select(
        *_ROW_KEY, "table_name", F.lit("unknown_table").alias("rule")
    )
    entries = materialize(extract_constraint_entries(by_table, *_ROW_KEY))
    stored_claims = get_stored_claims(stored, entries)
    accepted_dates = []
    invalid_dfs = []
    for upload_date in upload_dates:
        is_current_upload = F.col("upload_date") == upload_date
        existing_claims = stored_claims.unionByName(
            select_claims(entries.filter(F.col("upload_date").isin(accepted_dates)))
        )
        constraint_violations = find_constraint_violations(
            entries.filter(is_current_upload), existing_claims
        )
        violations = union_all(
            [constraint_violations, unknown_table_rows.filter(is_current_upload)]
        )
        rules = F.sort_array(F.collect_set("rule")).alias(BROKEN_RULES)
        invalid_dfs.append(
            materialize(violations.groupBy(*_ROW_KEY, "table_name").agg(rules))
        )
        if invalid_dfs[-1].isEmpty():
            accepted_dates.append(upload_date)

    invalid_rows = union_all(invalid_dfs)
    is_accepted = F.col("upload_date").isin(accepted_dates)
    return {
        **{
            name: Append(df.filter(is_accepted), distinct=True)
            for name, df in by_table.items()
        },
        INVALID_ROWS: Append(invalid_rows),
        UPLOAD_LOG: Append(
            _summarize_uploads(
                stored, uploads.withColumn("accepted", is_accepted), invalid_rows
            )
        ),
    }


def _summarize_uploads(
    stored: Dataset, uploads: DataFrame, invalid_rows: DataFrame
) -> DataFrame:
    spark = uploads.sparkSession
    group_keys = ["upload_date", "table_name"]
    row_counts = map_concurrently(
        spark, lambda name: stored.table(name).count(), _TABLE_NAMES
    )
    initial_counts = F.map_from_arrays(
        F.lit(list(row_counts)), F.lit(list(row_counts.values()))
    )
    inserted = F.sum(F.when(F.col("accepted"), F.col("rows_offered")).otherwise(0))
    cumulative_inserted = inserted.over(
        Window.partitionBy("table_name").orderBy("upload_date")
    )
    return (
        uploads.groupBy(*group_keys, "accepted")
        .agg(F.count("*").alias("rows_offered"))
        .join(invalid_rows.groupBy(group_keys).count(), group_keys, "left")
        .select(
            *group_keys,
            F.when(F.col("accepted"), "accepted").otherwise("refused").alias("outcome"),
            "rows_offered",
            F.zeroifnull("count").alias("rows_faulty"),
            F.zeroifnull(
                initial_counts[F.col("table_name")] + cumulative_inserted
            ).alias("rows_stored"),
        )
    )
