"""Cast raw columns to a table's declared types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from shelfline.functions.text import (
    parse_money_amount,
    extract_full_match,
    parse_integer,
)
from shelfline.functions.times import truncate_to_second
from shelfline.quality.rules import matching_condition_names
from shelfline.sources.dataset import Source, open_dataset
from shelfline.sources.schema import (
    DATE,
    LONG,
    MONEY,
    TABLES,
    TEXT,
    TIMESTAMP_NTZ,
    Field,
)

_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Accepted string formats for IDs, dates and timestamps.
TEXT_FORMATS = {
    LONG: "[+-]?[0-9]{1,19}",
    DATE: _ISO_DATE,
    TIMESTAMP_NTZ: _ISO_DATE + r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?",
}


def conform_to_schema(
    raw_df: DataFrame, table_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform raw data to a table's declared schema without dropping rows.

    Missing columns get their default value, but explicit nulls are preserved. Values that fail to
    cast become null and their columns are listed in `failed_columns`. Timestamps are truncated to
    seconds, and structs and arrays are parsed from JSON. The `keep` columns pass through unchanged.
    """
    fields = TABLES[table_name].fields
    column_exprs, cast_failures = {}, {}
    for field in fields:
        if field.name in raw_df.columns:
            column_exprs[field.name] = _try_cast_field(
                field, raw_df.schema[field.name].dataType
            )
            cast_failures[field.name] = (
                F.col(field.name).isNotNull() & column_exprs[field.name].isNull()
            )
        else:
            column_exprs[field.name] = F.lit(field.default).cast(field.type)
    if not cast_failures:
        raise ValueError(
            f"none of the columns {raw_df.columns} belongs to table {table_name}"
        )
    typed_df = raw_df.select(
        *keep,
        *[expr.alias(name) for name, expr in column_exprs.items()],
        matching_condition_names(dict(sorted(cast_failures.items()))).alias(
            "failed_columns"
        ),
    )
    timestamp_cols = [field.name for field in fields if field.type == TIMESTAMP_NTZ]
    return typed_df.withColumns(
        {name: truncate_to_second(name) for name in timestamp_cols}
    )


def conform_table(spark: SparkSession, source: Source) -> DataFrame:
    """Conform managers' manual corrections to the inventory schema, flagging cast failures."""
    corrections = (
        open_dataset(spark, source)
        .table("request_log", where=F.col("request_type") == "inventory_update")
        .withColumnsRenamed(
            {
                "quantity_text": "stock_quantity",
                "price_text": "selling_price",
                "ts": "last_updated",
            }
        )
    )
    return conform_to_schema(corrections, "inventory", keep=["request_id"])


def _try_cast_field(field: Field, source_type: DataType) -> Column:
    """Cast the field's column from `source_type` to its declared type, or to null on failure."""
    value = F.col(field.name)
    if source_type != TEXT or field.type == TEXT:
        converted = value.try_cast(field.type)
        may_lose_fraction = field.type == LONG and isinstance(
            source_type, FractionalType
        )
        return F.when(converted == value, converted) if may_lose_fraction else converted
    if field.type == LONG and not field.name.endswith("_id"):
        return parse_integer(value)
    if field.type == MONEY:
        return parse_money_amount(value)
    if field.type in TEXT_FORMATS:
        return extract_full_match(value, TEXT_FORMATS[field.type]).try_cast(field.type)
    return F.try_variant_get(F.try_parse_json(value), "$", field.type.simpleString())
