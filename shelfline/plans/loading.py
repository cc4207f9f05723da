"""Load raw tables into the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.quality.rules import (
    add_violation,
    has_no_violations,
    with_rule_violations,
)
from shelfline.session import map_concurrently
from shelfline.sources.dataset import Dataset, Source, open_validated
from shelfline.sources.schema import BUSINESS_TABLES, TABLES, Table
from shelfline.sources.warehouse import Replace, TableFiles, Warehouse

QUARANTINE_SUFFIX = "_quarantine"


class LoadRefusedError(ValueError):
    """Raised when a strict load finds rows that violate schema constraints."""


def load_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    strict: bool = False,
    keep_outcomes: bool = False,
) -> DataFrame:
    """Fully reload the business tables, quarantining rows that violate schema constraints.

    Rejected rows go to `<table>_quarantine` with their violations. Parent tables load first, so
    rejecting a store cascades to its sales and their lines. With `strict`, any violation fails the
    whole load. Readers see the previous dataset until every table is written. Returns row counts.

    The new dataset has no record of processed requests or streaming progress. If `source` already
    reflects their effects, set `keep_outcomes` to retain that state so nothing is applied twice.
    """
    data = open_validated(spark, source, BUSINESS_TABLES)
    warehouse = Warehouse(spark, target)
    written: dict[str, TableFiles] = {}
    loaded = Dataset(lambda name: written[name].read(spark))

    def load_table(name: str) -> tuple[TableFiles, TableFiles]:
        validated = _validate_rows(data, TABLES[name], loaded)
        valid_files, rejected_files = warehouse.write_split(
            name, validated, has_no_violations()
        )
        return (
            replace(
                TableFiles.of(TABLES[name].schema, valid_files.folders), distinct=True
            ),
            rejected_files,
        )

    while ready_tables := [
        table.name for table in BUSINESS_TABLES if _is_ready_to_load(table, written)
    ]:
        for name, (valid_files, rejected_files) in map_concurrently(
            spark, load_table, ready_tables
        ).items():
            if strict and rejected_files.folders:
                raise LoadRefusedError(
                    f"{name} has rows that break rules: {rejected_files.folders[0]}"
                )
            written |= {name: valid_files, name + QUARANTINE_SUFFIX: rejected_files}
    if not keep_outcomes:
        warehouse.start_over()
    warehouse.publish(written)
    return _summarize_load(data, warehouse)


def write_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the business tables unchanged, each sorted by the column that lookups filter on.

    Parquet min/max statistics then let a lookup skip nearly all files. With a warehouse as both
    source and target, this compacts its appended and patched tables. Returns a per-table summary.
    """
    data = open_validated(spark, source, BUSINESS_TABLES)
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        {table.name: _range_partition_table(data, table) for table in BUSINESS_TABLES}
    )
    return union_all(
        warehouse.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.layout_column).alias("layout_column"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.layout_column).alias("value_count"),
            F.min(table.layout_column).alias("min_value"),
            F.max(table.layout_column).alias("max_value"),
        )
        for table in BUSINESS_TABLES
    )


def _is_ready_to_load(table: Table, written: dict[str, TableFiles]) -> bool:
    return table.name not in written and all(
        key.parent in written for key in table.foreign_keys
    )


def _validate_rows(data: Dataset, table: Table, loaded: Dataset) -> DataFrame:
    """Return deduplicated rows with their rule violations.

    When otherwise valid rows share a value in a unique column, only the row with the lowest
    primary key passes.
    """
    df = with_rule_violations(
        data.table(table.name),
        table,
        lambda parent: loaded.raw(parent).select(TABLES[parent].key),
    )
    primary_key = F.struct(*table.key)
    for column in (field.name for field in table.fields if field.unique):
        min_keys = (
            df.filter(has_no_violations())
            .groupBy(column)
            .agg(F.min(primary_key).alias("holder"))
        )
        is_duplicate = has_no_violations() & (primary_key != F.col("holder"))
        flagged = add_violation(
            df.join(min_keys, column, "left"), f"unique:{column}", is_duplicate
        )
        df = flagged.select(df.columns)
    return df


def _summarize_load(data: Dataset, warehouse: Warehouse) -> DataFrame:
    def count_rows(name: str) -> tuple:
        rows_read = data.raw(name).count()
        rows_loaded = warehouse.read(name).count()
        rows_quarantined = warehouse.read(name + QUARANTINE_SUFFIX).count()
        return (
            name,
            rows_read,
            rows_read - rows_quarantined - rows_loaded,
            rows_quarantined,
            rows_loaded,
        )

    counts = map_concurrently(
        warehouse.spark, count_rows, [table.name for table in BUSINESS_TABLES]
    )
    columns = [
        "table_name",
        "rows_read",
        "rows_repeated",
        "rows_quarantined",
        "rows_loaded",
    ]
    return warehouse.spark.createDataFrame(counts.values(), columns)


def _range_partition_table(data: Dataset, table: Table) -> Replace:
    """Range-partition and sort a table by its layout column.

    Partitioning also uses the primary key and, if duplicates are possible, the input position, so
    a skewed value cannot produce one oversized file.
    """
    sort_columns = list(dict.fromkeys([table.layout_column, *table.key]))
    may_have_duplicates = data.may_repeat(table.name)
    partition_columns = (
        [*sort_columns, F.monotonically_increasing_id()]
        if may_have_duplicates
        else sort_columns
    )
    df = (
        data.raw(table.name)
        .select(table.columns)
        .repartitionByRange(*partition_columns)
    )
    return Replace(
        df.sortWithinPartitions(*sort_columns), distinct=not may_have_duplicates
    )
