"""Queries that run each corpus operator on a full source table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.boilerplate import remove_boilerplate
from shelfline.llm.bounded import sample_labelled_docs
from shelfline.llm.bpe import decode, encode, read_vocabulary
from shelfline.llm.columns import text_or_empty
from shelfline.llm.language import identify_languages, train_language_model
from shelfline.llm.license_templates import KEY_PHRASES
from shelfline.llm.licenses import scan_licenses
from shelfline.llm.mixing import plan_mix
from shelfline.llm.neighbours import build_index, search
from shelfline.llm.quality import fit_log_ratios, evaluate_quality
from shelfline.llm.sharding import assign_shards
from shelfline.llm.simhash import group_near_duplicates
from shelfline.llm.toxicity import score_toxicity, train_toxicity_model

MIX_CONFIG = {"weights": (3, 1, 2), "scale": 1.5, "max_rate": 2}
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def load_production_vocabulary(directory: str | None = None) -> list[bytes]:
    """Load the 50k vocabulary from `directory`, which defaults to $TOKENIZER_DIR."""
    return read_vocabulary(
        Path(directory or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def is_held_out() -> Column:
    """Flag documents excluded from training: a deterministic 20% split, plus any with a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def nearest_embeddings(
    spark: SparkSession, source: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of `query_every`."""
    vectors = read_table(spark, source, "embeddings")
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0)
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels outside the holdout set."""
    docs = read_table(spark, source, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    vocabulary = load_production_vocabulary(tokenizers)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2(decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def quality_verdicts(
    spark: SparkSession, source: str, max_trusted: int = 50_000
) -> DataFrame:
    """Return each document's quality metrics and filter decision.

    The trusted corpus is a sample of up to `max_trusted` documents labelled as high quality.
    """
    docs = read_table(spark, source, "documents")
    trusted_ids = (
        read_table(spark, source, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    log_ratios = fit_log_ratios(
        trusted=sample_labelled_docs(docs, trusted_ids, max_trusted), raw=docs
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, log_ratios).select(
        "doc_id", *metric_columns, "base_failed", "kept", "log_ratio"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words each document adds to the training mix, with its source's target."""
    plan = plan_mix(read_table(spark, source, "documents"), **MIX_CONFIG)
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def document_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing the shards by byte size.

    The dimensions are length, line count and bytes per character. All are derived from the text,
    so identical texts can stay in the same shard.
    """
    char_count = F.length("text")
    dimensions = [
        F.log1p(char_count),
        F.log1p(F.regexp_count("text", F.lit("\n"))),
        F.try_divide(F.octet_length("text"), char_count),
    ]
    checksum = F.crc32(text_or_empty("text").cast("binary"))
    docs = read_table(spark, source, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, dimensions, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned = remove_boilerplate(read_table(spark, source, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's licence labels, top score and key phrase ("base") match positions."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(KEY_PHRASES))
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on documents outside the holdout set."""
    docs = read_table(spark, source, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
