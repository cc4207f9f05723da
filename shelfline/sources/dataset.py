"""Storage-independent access to the declared tables."""

import math
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from shelfline.operators.joins import filter_by_batch_keys
from shelfline.operators.ordering import find_hot_keys
from shelfline.scratch import checkpoint
from shelfline.session import map_concurrently
from shelfline.sources.files import Folder
from shelfline.sources.schema import BUSINESS_TABLES, INPUT_TABLES, TABLES, Table
from shelfline.sources.warehouse import MANIFESTS_DIR, TableFiles, Warehouse

# Hot key threshold. A single task can process this many rows for one key within seconds.
MIN_FLOOD_ROWS = 5_000_000
# At this row count, each hash table or sort in a task uses a few tens of megabytes.
ROWS_PER_TASK = 500_000


class SchemaError(ValueError):
    """Raised when tables or columns are missing or do not match their declared types."""


class Dataset:
    """The declared tables, loaded by name through a `read` callable such as `spark.table`.

    `distinct` lists the feeds that are known to contain no duplicates.
    """

    def __init__(self, read: Callable[[str], DataFrame], distinct: Iterable[str] = ()):
        self._read = cache(read)
        self._distinct = frozenset(distinct)
        self._row_count = cache(lambda name: self.raw(name).count())
        self._floods = cache(self.is_flooded)

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Dataset":
        distinct = (name for name, files in warehouse.tables.items() if files.distinct)
        return cls(warehouse.read, distinct)

    def may_repeat(self, name: str) -> bool:
        return INPUT_TABLES[name].feed and name not in self._distinct

    def raw(self, name: str) -> DataFrame:
        """Return the table as ingested, including any duplicates redelivered by a feed."""
        return self._read(name)

    def table(
        self, name: str, where: Column | None = None, sized_for: str | None = None
    ) -> DataFrame:
        """Return the deduplicated table. `where` is pushed down to the scan, before deduplication.

        Set `sized_for` to a feed's line item table to avoid a second shuffle when joining the two.
        """
        df = self.raw(name) if where is None else self.raw(name).filter(where)
        if not self.may_repeat(name):
            return df
        key = INPUT_TABLES[name].key
        sized_for = sized_for or name
        if self.partitions(sized_for) and not self._floods(name, key[0]):
            df = self.spread(df, sized_for, key[0])
        return df.dropDuplicates(key)

    def recorded(self, name: str) -> DataFrame | None:
        """Return an auxiliary table maintained by jobs, or None if it has not been written yet."""
        try:
            return self._read(name)
        except FileNotFoundError:
            return None

    def partitions(self, name: str) -> int | None:
        """Return a table's partition count, a multiple of the core count, or None if one is enough.

        By default, Spark coalesces partitions by compressed size, which puts millions of narrow
        rows into one task, and it never exceeds the session's configured shuffle partition count.
        """
        if (row_count := self._row_count(name)) <= ROWS_PER_TASK:
            return None
        cores = self.raw(name).sparkSession.sparkContext.defaultParallelism
        return cores * math.ceil(row_count / (cores * ROWS_PER_TASK))

    def spread(self, rows: DataFrame, sized_for: str, *by: str) -> DataFrame:
        """Repartition `rows` to the partition count of `sized_for`, unless that table is small."""
        num_partitions = self.partitions(sized_for)
        return rows.repartition(num_partitions, *by) if num_partitions else rows

    def is_flooded(self, feed: str, by: str, where: Column | None = None) -> bool:
        """Return whether the feed's `by` column has a hot key with too many rows for one task."""
        df = self.raw(feed) if where is None else self.raw(feed).filter(where)
        is_large = self._row_count(feed) > MIN_FLOOD_ROWS
        return is_large and find_hot_keys(df, [by], MIN_FLOOD_ROWS) is not None

    def gather(self, rows: DataFrame, feed: str, by: str) -> DataFrame:
        """Repartition feed rows by one column so deduplication, windows and joins share a shuffle.

        This shuffle has no map-side aggregation. If the feed has a hot key (e.g. a POS terminal
        keeps resending a row), the rows are returned unchanged so that downstream partial
        aggregation can reduce them before shuffling.
        """
        if self._floods(feed, by):
            return rows
        return (
            self.spread(rows, feed, by)
            if self.partitions(feed)
            else rows.repartition(by)
        )

    def keys(self, name: str) -> DataFrame:
        return self.table(name).select(TABLES[name].key)

    def known(self, rows: DataFrame, *parents: str) -> DataFrame:
        """Filter to the rows whose foreign keys exist in all of the given parent tables."""
        for parent in parents:
            rows = rows.join(self.keys(parent), TABLES[parent].key, "left_semi")
        return rows

    def around(self, batch: DataFrame) -> "Dataset":
        """Return a dataset filtered to the batch's keys, so lookups shuffle only matching rows."""
        return Dataset(
            lambda name: checkpoint(
                filter_by_batch_keys(batch, self.raw(name), TABLES[name].key)
            )
        )


Source = str | Dataset


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    """Open a warehouse, or a folder of extracts named `<table>.parquet`."""
    if isinstance(source, Dataset):
        return source
    folder = Folder(spark, source)
    if folder.has(MANIFESTS_DIR):
        return Dataset.of(Warehouse(spark, source))
    return Dataset(
        lambda name: _read_extract(
            spark, folder / extract_file_name(name), INPUT_TABLES[name]
        )
    )


def open_validated(
    spark: SparkSession, source: Source, tables: Iterable[Table]
) -> Dataset:
    """Open a dataset and validate the tables' stored schemas against their declarations.

    All schema errors are reported together, whereas a plain read fails on the first one.
    """
    data = open_dataset(spark, source)
    folder = None if isinstance(source, Dataset) else Folder(spark, source)
    is_extract_folder = folder is not None and not folder.has(MANIFESTS_DIR)

    def validate_table(name: str) -> list[str]:
        if not is_extract_folder:
            return _find_schema_errors(TABLES[name], data.raw(name))
        if not folder.has(extract_file_name(name)):
            return [f"table {name} is missing from {folder.uri}"]
        return _find_schema_errors(
            TABLES[name], spark.read.parquet(folder / extract_file_name(name))
        )

    errors_by_table = map_concurrently(
        spark, validate_table, [table.name for table in tables]
    )
    if errors := [
        error for table_errors in errors_by_table.values() for error in table_errors
    ]:
        raise SchemaError("; ".join(errors))
    return data


def open_working_copy(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    """Open the warehouse in which a job modifies the business tables, leaving `source` untouched.

    Tables not yet in the warehouse start as shallow copies that reference the source's files
    without rewriting them.
    """
    warehouse = Warehouse(spark, target)
    folder = Folder(spark, source)
    source_tables = Warehouse(spark, source).tables
    for table in BUSINESS_TABLES:
        if table.name in source_tables:
            warehouse.tables.setdefault(table.name, source_tables[table.name])
        elif folder.has(extract_file_name(table.name)):
            extract = TableFiles.of(
                table.schema, [folder / extract_file_name(table.name)]
            )
            warehouse.tables.setdefault(table.name, extract)
    return warehouse


def extract_file_name(table_name: str) -> str:
    return f"{table_name}.parquet"


def _read_extract(spark: SparkSession, uri: str, table: Table) -> DataFrame:
    """Read a Parquet extract, raising `SchemaError` if any declared column is missing.

    Spark rejects a column of the wrong type, but would silently read a missing one as all nulls.
    """
    df = spark.read.schema(table.schema).parquet(uri)
    file_columns = Folder(spark, uri).parquet_columns()
    if file_columns is not None and not set(table.columns) <= set(file_columns):
        # Fall back to Spark's slower schema inference, which also discovers partition columns.
        inferred_columns = {name.lower() for name in spark.read.parquet(uri).columns}
        if missing := [name for name in table.columns if name not in inferred_columns]:
            raise SchemaError(
                f"table {table.name} lacks the columns {', '.join(missing)}"
            )
    return df


def _find_schema_errors(table: Table, rows: DataFrame) -> list[str]:
    actual_types = dict(rows.dtypes)
    errors = []
    for field in table.fields:
        column = f"{table.name}.{field.name}"
        expected_type = field.type.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {column} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors
