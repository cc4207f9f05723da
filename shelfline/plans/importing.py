"""Import a relational database's CSV export into the nested business tables."""

from collections.abc import Callable, Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfline.functions.amounts import money_sum, sum_or_zero
from shelfline.functions.times import timestamp_ntz_literal
from shelfline.operators.joins import flag_matches, union_all
from shelfline.plans.loading import LoadRefusedError
from shelfline.scratch import materialize, materialize_partitioned
from shelfline.sources import csv_export
from shelfline.sources.csv_export import RECORD_COLUMNS
from shelfline.sources.dataset import extract_file_name, open_dataset
from shelfline.sources.files import Folder
from shelfline.sources.relations import (
    SUBTYPES,
    denormalize_relations,
    get_relation_schemas,
)
from shelfline.sources.schema import (
    BUSINESS_TABLES,
    DATE,
    DUMP_TABLES,
    TEXT,
    TIMESTAMP_NTZ,
    Table,
)
from shelfline.sources.warehouse import Replace, Warehouse

IMPORT_QUARANTINE = "import_quarantine"
UNREADABLE = "unreadable"

# Maps each relation without its own table to the relation it is merged into and the join key.
DENORMALIZATION_TARGETS = {
    "retailer": ("store", "retailer_id"),
    "brand": ("product", "brand_id"),
    **{f"{subtype}_product": ("product", "product_id") for subtype in SUBTYPES},
    "product_category": ("product", "product_id"),
    "category": ("product_category", "category_id"),
    "supplier_brand": ("supplier", "supplier_id"),
    "stock_receipt": ("stock_receipt_item", "receipt_id"),
    "stock_receipt_item": ("stock_receipt", "receipt_id"),
}


def import_relations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    header: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Import an export of twenty flat relations as a new dataset and return control totals.

    `source` contains either the two dump tables or one `<relation>.csv` per relation, with an
    optional `header`. Malformed, duplicate-key and orphan records go to `import_quarantine`; with
    `strict`, any such record fails the load. Other constraints are validated by `load_dataset`.
    The control totals give the entry, non-null and distinct counts and a checksum for each stored
    leaf column.
    """
    schemas = get_relation_schemas(spark)
    if Folder(spark, source).has(extract_file_name(DUMP_TABLES[0].name)):
        records = csv_export.read_dump_records(open_dataset(spark, source))
    else:
        records = csv_export.read_csv_records(spark, source, schemas, header)
    keyed_records = materialize(csv_export.with_keys(records, schemas))
    read_partitions = materialize_partitioned(
        _classify_records(keyed_records), by="part"
    )
    relations = {
        name: read_partitions(name)
        .filter(F.col("counts"))
        .select(*csv_export.cast_fields(schema), *RECORD_COLUMNS)
        for name, schema in schemas.items()
    }
    rejected_by_reason = {
        UNREADABLE: read_partitions(UNREADABLE),
        "repeated_key": read_partitions(*schemas).filter(~F.col("counts")),
        "folds_into_no_row": union_all(_find_orphan_records(relations)),
    }
    quarantine = union_all(
        df.select(*RECORD_COLUMNS, F.lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )
    if strict and (record := quarantine.first()):
        raise LoadRefusedError(
            f"a record of {record.relation_name} is refused: {record.reason}"
        )

    denormalized = denormalize_relations(
        {name: df.drop(*RECORD_COLUMNS) for name, df in relations.items()}
    )
    tables = {
        table.name: Replace(denormalized.raw(table.name), distinct=True)
        for table in BUSINESS_TABLES
    }
    warehouse = Warehouse(spark, target)
    warehouse.start_over()
    warehouse.commit(tables | {IMPORT_QUARANTINE: Replace(quarantine)})
    return _compute_control_totals(warehouse)


def _classify_records(keyed_records: DataFrame) -> DataFrame:
    """Add `part` (the relation name or `UNREADABLE`) and `counts` (true for a key's first record).

    Joining on the record id avoids skew from heavily duplicated keys. It also leaves the records
    sorted by `part`, so the partitioned write needs no extra sort.
    """
    is_readable = F.col("key").isNotNull()
    first_records = (
        keyed_records.filter(is_readable)
        .groupBy(F.col("relation_name").alias("part"), "key")
        .agg(F.min("record_id").alias("record_id"))
    )
    partition = F.when(is_readable, F.col("relation_name")).otherwise(UNREADABLE)
    records = keyed_records.select(partition.alias("part"), *RECORD_COLUMNS, "fields")
    return flag_matches(records, first_records.select("part", "record_id"), "counts")


def _find_orphan_records(relations: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    """Yield the records that do not join to any stored row, directly or transitively."""
    matched = dict(relations)
    for name, (target_relation, join_key) in DENORMALIZATION_TARGETS.items():
        ids = matched[target_relation].select(join_key).distinct()
        matched[name] = relations[name].join(ids, join_key, "left_semi")
        yield relations[name].join(ids, join_key, "left_anti").select(RECORD_COLUMNS)


def _compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per leaf column, unpivoting so two aggregations cover all tables."""
    leaf_metadata, unpivoted_dfs = [], []
    for table in BUSINESS_TABLES:
        encoded_columns = []
        for name, data_type, values in _iter_leaf_columns(table):
            encoded_columns.append(
                F.transform(
                    values, _make_numeric_encoder(len(leaf_metadata), data_type)
                )
            )
            leaf_metadata.append((len(leaf_metadata), table.name, name))
        unpivoted_dfs.append(
            warehouse.read(table.name).select(F.inline(F.concat(*encoded_columns)))
        )
    frequency = F.col("count")
    is_not_null = F.col("number").isNotNull()
    totals = (
        union_all(unpivoted_dfs)
        .groupBy("leaf", "number", "text")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum(frequency).alias("entry_count"),
            sum_or_zero(F.when(is_not_null, frequency)).alias("value_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            money_sum(F.col("number") * frequency).alias("value_sum"),
        )
    )
    leaf_columns = warehouse.spark.createDataFrame(
        leaf_metadata, ["leaf", "table_name", "column_name"]
    )
    return leaf_columns.join(totals, "leaf", "left").fillna(0).drop("leaf")


def _iter_leaf_columns(table: Table) -> Iterator[tuple[str, DataType, Column]]:
    """Yield each leaf column's name, data type and per-row array of values, one per entry."""
    for field in table.fields:
        entry_type = field.type
        entries = F.array(field.name)
        if isinstance(field.type, ArrayType):
            entry_type = field.type.elementType
            entries = F.col(field.name)
        elif isinstance(field.type, StructType):
            entries = F.array_compact(entries)
        if isinstance(entry_type, StructType):
            for subfield in entry_type:
                yield f"{field.name}.{subfield.name}", subfield.dataType, entries[
                    subfield.name
                ]
        else:
            yield field.name, entry_type, entries


def _make_numeric_encoder(
    leaf_index: int, data_type: DataType
) -> Callable[[Column], Column]:
    """Return a function that encodes a value as a struct with a numeric form for the checksum.

    Strings map to their length, dates to epoch days and timestamps to epoch seconds.
    """

    def encode(value: Column) -> Column:
        number = value
        if data_type == TEXT:
            number = F.length(value)
        elif data_type == DATE:
            number = F.unix_date(value)
        elif data_type == TIMESTAMP_NTZ:
            number = (value - timestamp_ntz_literal(date(1970, 1, 1))).cast("long")
        text = value if data_type == TEXT else F.lit(None).cast(TEXT)
        fields = {
            "leaf": F.lit(leaf_index),
            "number": number.cast("decimal(21,2)"),
            "text": text,
        }
        return F.struct([field.alias(name) for name, field in fields.items()])

    return encode
