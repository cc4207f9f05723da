"""Helpers for writing small test datasets and collecting results as plain Python values."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.sources.schema import (
    INPUT_TABLES,
    LONG,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    Field,
)

NOON = datetime(2025, 3, 3, 12)

_DEFAULTS_BY_NAME = {
    "status": "ORDERED",
    "discount_amount": 0,
    "retailer": {"retailer_id": 1, "retailer_name": "Chain"},
    "brand": {"brand_id": 1, "brand_name": "Brand"},
}
_DEFAULTS_BY_TYPE = {LONG: 1, MONEY: 100, TEXT: "Name", TIMESTAMP_NTZ: NOON}


def write_dataset(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables, empty unless given. Omitted required columns get valid defaults."""
    for table_name in INPUT_TABLES:
        write_rows(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    table = INPUT_TABLES[table_name]
    assert all(set(row) <= set(table.columns) for row in rows)
    records = [
        {field.name: _get_field_value(field, row) for field in table.fields}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def read_rows(directory: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def make_id_rows(column: str, *ids: int) -> list[dict]:
    return [{column: value} for value in ids]


def make_basket_lines(*baskets) -> list[dict]:
    """Build sale lines from baskets of product IDs, assigning sale IDs starting at 1."""
    return [
        {"sale_id": sale_id, "product_id": product_id}
        for sale_id, product_ids in enumerate(baskets, start=1)
        for product_id in product_ids
    ]


def _get_field_value(field: Field, row: dict):
    value = row.get(field.name)
    if field.required and field.name not in row:
        value = _DEFAULTS_BY_NAME.get(field.name, _DEFAULTS_BY_TYPE.get(field.type))
    return Decimal(value) if field.type == MONEY and value is not None else value
