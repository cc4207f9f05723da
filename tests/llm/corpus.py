"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two joined  WORDS ",
    "12 34 !? \x00\x1c\x85",
    "ÉCOLE İstanbul Kelvin ß 우유 牛乳 🥛👩‍🍳",
    "it's  we'll\n\n I'M 'tis   \n",
    "same line\nsame line\n\n\nsame line\r\n",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size salt uses slices score shard slot lane point guess verdict parts removed "
    "measures stretches words matches position fingerprint copies rate target original"
).split()


def prose(seed: int, words: int = 60, letters: str = "aeiourstnlmd") -> str:
    """Generate random text from a synthetic vocabulary that depends only on `letters`."""
    rng = random.Random(letters)
    vocabulary = ["".join(rng.sample(letters, rng.randint(2, 6))) for _ in range(300)]
    return " ".join(random.Random(seed).choices(vocabulary, k=words))


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_document_rows(
    texts: list[str | None], first: int = 0, **common_fields
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **common_fields}
        for doc_id, text in enumerate(texts, first)
    ]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS["documents"])
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    }
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
