"""Strict, record-level parsing of a relational database's CSV export.

All twenty relations are read into one DataFrame with their `fields` as strings, so they can be
validated in a single pass and a malformed record does not affect the others.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.operators.joins import union_all
from shelfline.sources.dataset import Dataset
from shelfline.sources.relations import RELATIONS
from shelfline.sources.schema import (
    DATE,
    DUMP_TABLES,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    struct,
)

RECORD_COLUMNS = ["relation_name", "record_id", "csv_record"]

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required format for each non-string data type.
TYPE_PATTERNS = {
    LONG: "[+-]?[0-9]++",
    MONEY: r"[+-]?[0-9]++(?:\.[0-9]{1,2})?",
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}
# Database shells export null as an unquoted empty field and an empty string as a quoted one.
# Spark only distinguishes the two if `nullValue` is set to some other string.
CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "\0",
    "columnNameOfCorruptRecord": "malformed",
}


def read_dump_records(data: Dataset) -> DataFrame:
    """Parse both dump tables. `fields` is null if a record is malformed or in the wrong dump."""
    csv_record = F.col("csv_record")

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    tokens = F.regexp_extract_all(
        F.concat(csv_record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = csv_record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    dfs = []
    for dump in DUMP_TABLES:
        dump_relations = [
            name for name, relation in RELATIONS.items() if relation.dump == dump.name
        ]
        belongs_to_dump = F.col("relation_name").isin(dump_relations)
        fields = F.when(belongs_to_dump & is_well_formed, F.transform(tokens, unquote))
        dfs.append(
            data.table(dump.name).select(*RECORD_COLUMNS, fields.alias("fields"))
        )
    return union_all(dfs)


def read_csv_records(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType], header: bool
) -> DataFrame:
    """Read `<relation>.csv` files into the same schema as `read_dump_records`.

    Record IDs follow file order but are not consecutive. Only string columns can contain line
    breaks, so the large, purely numeric relations are read without `multiLine` and stay splittable.
    """
    dfs = []
    for name, schema in schemas.items():
        has_strings = any(field.dataType == TEXT for field in schema)
        raw_schema = struct(**dict.fromkeys([*schema.names, "malformed"], TEXT))
        raw_df = spark.read.csv(
            f"{folder}/{name}.csv",
            raw_schema,
            header=header,
            multiLine=has_strings,
            **CSV_OPTIONS,
        )
        dfs.append(
            raw_df.select(
                F.lit(name).alias("relation_name"),
                F.monotonically_increasing_id().alias("record_id"),
                F.coalesce("malformed", F.to_csv(F.struct(schema.names))).alias(
                    "csv_record"
                ),
                F.when(F.isnull("malformed"), F.array(schema.names)).alias("fields"),
            )
        )
    return union_all(dfs)


def with_keys(records: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Add a `key` column with each record's primary key, or null if the record is invalid.

    A valid record matches its relation's field count and formats, and has no null required fields.
    """
    key = F.coalesce(
        *[
            F.when(F.col("relation_name") == name, _key_if_valid(name, schema))
            for name, schema in schemas.items()
        ]
    )
    return records.withColumn("key", key)


def cast_fields(schema: StructType) -> list[Column]:
    """Cast the `fields` array to a relation's typed columns, with null where a cast fails."""
    return [
        F.get("fields", index).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _key_if_valid(name: str, schema: StructType) -> Column:
    relation = RELATIONS[name]
    values = dict(zip(schema.names, cast_fields(schema)))
    is_valid = F.size("fields") == len(schema)
    for index, field in enumerate(schema):
        if field.dataType != TEXT:
            raw = F.get("fields", index)
            is_parsable = (
                raw.rlike(rf"\A{TYPE_PATTERNS[field.dataType]}\z")
                & values[field.name].isNotNull()
            )
            is_required = field.name in (*relation.key, *relation.needs)
            is_valid &= is_parsable if is_required else raw.isNull() | is_parsable
    return F.when(
        is_valid, F.array([values[key_column] for key_column in relation.key])
    )
