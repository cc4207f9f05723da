"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output. Every stage except
the last preserves its input columns. Usage:

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import build_session
from shelfline.llm.boilerplate import remove_boilerplate
from shelfline.llm.bpe import decode, encode
from shelfline.llm.columns import pack_rows, unpack_rows
from shelfline.llm.language import drop_unidentified, train_language_model
from shelfline.llm.mixing import mix_sources
from shelfline.llm.queries import MIX_CONFIG, load_production_vocabulary, read_table
from shelfline.llm.simhash import drop_near_duplicates
from shelfline.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it can't identify.

    Null texts and texts with no letters are dropped. If no document is labelled, all are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute `n_chars`. No rows are dropped.

    A page duplicated in full across many sources is left intact for the next stage to deduplicate.
    A page that contains only boilerplate and appears in no other source is emptied.
    """
    input_cols = {name: F.col(name) for name in ("doc_id", "text", "source")}
    cleaned = remove_boilerplate(pack_rows(docs, **input_cols), spare_whole_copies=True)
    result = unpack_rows(cleaned, text=F.col("text"), n_chars=F.length("text"))
    return result.to(docs.schema.toNullable())


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Copies keep their `doc_id`."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens.

    `round_trips` indicates whether decoding the ids reproduces the original text byte for byte.
    """
    vocabulary = load_production_vocabulary()
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    result_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": decode("token_ids", vocabulary) == original_bytes,
    }
    return encode(docs, vocabulary).withColumns(result_cols).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
