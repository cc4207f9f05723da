"""Column expressions shared by the corpus operators."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Null input returns 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD))).cast("long")


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large or nested literal, sent to the JVM as one JSON string and constant-folded."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def pack_rows(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with `temp_cols`."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return docs.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the `row` struct and add `result_cols`, replacing columns of the same name."""
    columns = {}
    for name in packed.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in result_cols else name] = F.col("row")[
            name
        ]
    return packed.select(
        [column.alias(name) for name, column in (columns | result_cols).items()]
    )


def text_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
