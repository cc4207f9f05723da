"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from every longer one. Escape probabilities follow method C, with
exclusion of the bytes that a longer context has ruled out. The statistics are frozen after
training, so a text has one exact code length per language, and the shortest gives the prediction.

A *gram* is a byte with its context, packed into one integer after a leading 1 bit. Sorting the
grams lays out the tree in breadth-first order, with grams that share a context stored contiguously.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    map_texts,
    release_memory,
    run_offsets,
    iter_text_slices,
)
from shelfline.llm.bounded import keep_most_frequent
from shelfline.llm.columns import pack_rows, text_or_empty, unpack_rows
from shelfline.scratch import materialize

UNDETERMINED = "und"
RAW_BITS = 8
MAX_ORDER = 6
# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_START_BYTE = 0xFF


class ContextTree(NamedTuple):
    """Sorted grams, with the cost in bits of encoding each byte and of escaping its context."""

    grams: np.ndarray
    bits: np.ndarray
    escape_bits: np.ndarray


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    examples: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageModel:
    """Train a model with contexts of up to `order` bytes on examples with a `lang` and a `text`.

    By default, each tree holds every gram of its language, at 24 bytes per node. Set `max_nodes` to
    bound the model size at the expense of exact code lengths. The limit is split equally among the
    languages. A language over its limit keeps its most frequent grams, and the counts of the pruned
    grams are reassigned to the escapes.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    counts = materialize(
        _count_grams(examples, order)
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order + 1))))
        .groupBy("lang", "length", _gram_suffix(F.col("length")).alias("gram"))
        .agg(F.sum("n").alias("n"))
        .withColumn("mass", _context_sum(F.col("n") + 1))
    )
    if max_nodes is not None:
        language_count = counts.select("lang").distinct().count()
        counts = keep_most_frequent(
            counts, max_nodes // max(language_count, 1), by=["lang"]
        )
    trees = _build_context_trees(_with_code_lengths(counts).toArrow())
    release_memory()
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and its `bits_per_byte`.

    If the text is null or has no letters, or the model was trained on no examples, the result is
    'und' with score 0 and null `bits_per_byte`. Ties go to the first language by name.
    """
    predictions = pack_rows(
        docs, guess=_predict_language(docs.sparkSession, "text", model)
    )
    return unpack_rows(
        predictions,
        lang_pred=F.coalesce("guess.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("guess.score", F.lit(0.0)),
        bits_per_byte=F.col("guess.bits_per_byte"),
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents in one of the model's languages, leaving the rows unchanged.

    A document is dropped if it is 'und', if its predicted language scores below `min_score`, or if
    that language cannot compress it below its raw size, as happens with an unknown script.
    """
    prediction = _predict_language(docs.sparkSession, "text", model)
    return docs.filter(
        (prediction["score"] >= min_score) & (prediction["bits_per_byte"] < RAW_BITS)
    )


def _count_grams(examples: DataFrame, order: int) -> DataFrame:
    def count_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in iter_text_slices(texts):
                    for _, grams in _gram_windows(texts[text_slice], order):
                        grams, counts = np.unique(grams, return_counts=True)
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(lang, len(counts)),
                                "gram": grams,
                                "n": counts,
                            }
                        )

    labelled = examples.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), text_or_empty("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_partition_grams, "lang string, gram long, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _gram_suffix(length: Column) -> Column:
    """Truncate the gram to its last `length` bytes."""
    marker = F.pow(256, length).cast("long")
    return F.col("gram") % marker + marker


def _context_sum(value: Column) -> Column:
    """Sum `value` over the grams with the same language and context (at most 256 rows)."""
    return F.sum(value).over(Window.partitionBy("lang", F.shiftright("gram", 8)))


def _with_code_lengths(counts: DataFrame) -> DataFrame:
    """Convert gram counts into the columns of `ContextTree`.

    A context's `mass` includes pruned grams, and the escape gets all mass not assigned to retained
    grams. After an escape, the bytes of the longer context are excluded. Their probability in the
    shorter context is redistributed to the other bytes by adjusting the escape cost.
    """
    mass = F.col("mass")
    nodes = counts.select(
        "lang",
        "gram",
        _gram_suffix(F.col("length") - 1).alias("shorter"),
        (F.col("n") / mass).alias("chance"),
        ((mass - _context_sum(F.col("n"))) / mass).alias("escape"),
    )
    backoff_probs = counts.select("lang", "gram", F.col("n") / mass)
    backoff_probs = backoff_probs.toDF("lang", "shorter", "shorter_chance")
    excluded_prob = _context_sum(F.coalesce("shorter_chance", F.lit(2.0**-RAW_BITS)))
    return nodes.join(backoff_probs, ["lang", "shorter"], "left").select(
        "lang",
        "gram",
        (-F.log2("chance")).alias("bits"),
        F.log2((1 - excluded_prob) / F.col("escape")).alias("escape_bits"),
    )


def _build_context_trees(nodes: pa.Table) -> dict[str, ContextTree]:
    """Build a tree per language. Arrays are copied because Arrow's pool would outlive the model."""
    trees = {}
    columns = nodes.drop_columns("lang").columns
    for lang in nodes["lang"].unique().sort():
        lang_mask = pc.equal(nodes["lang"], lang)
        sort_order = np.argsort(nodes["gram"].filter(lang_mask).to_numpy())
        arrays = [column.filter(lang_mask).to_numpy()[sort_order] for column in columns]
        trees[lang.as_py()] = ContextTree(*arrays)
    return trees


def _predict_language(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """Return the predicted language, score and bits per byte, or null for text without letters."""
    result_type = "struct<lang: string, score: double, bits_per_byte: double>"
    if not model.trees:
        return F.lit(None).cast(result_type)
    # Broadcast the model so each worker loads it once. A closure is deserialized for every task.
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = compute_code_lengths(texts, broadcast_model.value)
        min_bits = bits.min(axis=0)
        fields = {
            "lang": pa.array(list(broadcast_model.value.trees)).take(
                bits.argmin(axis=0)
            ),
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits / pc.binary_length(texts).to_numpy().clip(min=1),
        }
        return pa.record_batch(fields).to_struct_array()

    return F.when(
        F.col(text).rlike(r"\p{L}"), map_texts(text, predict_batch, result_type)
    )


def compute_code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return code lengths in bits, with one row per language and one column per text."""
    bits = np.zeros((len(model.trees), len(texts)))
    for text_indices, grams in _gram_windows(texts, model.order):
        encoded = pa.array(grams).dictionary_encode()
        unique = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        starts = run_offsets(text_indices)[:-1]
        for totals, tree in zip(bits, model.trees.values()):
            byte_costs = _gram_bits(unique, tree, model.order)[inverse]
            totals[text_indices[starts]] += np.add.reduceat(byte_costs, starts)
    return bits


def _gram_bits(grams: np.ndarray, tree: ContextTree, order: int) -> np.ndarray:
    """Return the code length of each gram's byte, backing off to shorter contexts as needed."""
    bits = np.zeros(len(grams))
    pending = np.argsort(grams)
    for length in range(order + 1, 0, -1):
        marker = 1 << 8 * length
        keys = grams[pending] & (marker - 1) | marker
        idx = np.searchsorted(tree.grams[:-1], keys)
        context_idx = np.searchsorted(tree.grams[:-1], keys & ~0xFF)
        byte_seen = tree.grams[idx] == keys
        context_seen = tree.grams[context_idx] >> 8 == keys >> 8
        escape_bits = np.where(context_seen, tree.escape_bits[context_idx], 0)
        bits[pending] += np.where(byte_seen, tree.bits[idx], escape_bits)
        pending = pending[~byte_seen]
    bits[pending] += RAW_BITS
    return bits


def _gram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and longest gram of every byte, in windows of bounded size."""
    padding = bytes([_START_BYTE] * order)
    data = np.frombuffer(padding + padding.join(as_bytes(texts)), np.uint8)
    prev_padding_count = 0
    for start in range(order, len(data), SLICE_BYTES):
        window = data[start : start + SLICE_BYTES]
        grams = np.ones(len(window), np.int64)
        for lag in range(order, -1, -1):
            grams <<= 8
            grams |= data[start - lag : start - lag + len(window)]
        is_text = window != _START_BYTE
        padding_counts = prev_padding_count + np.cumsum(~is_text, dtype=np.int32)
        prev_padding_count = padding_counts[-1]
        if is_text.any():
            yield padding_counts[is_text] // order, grams[is_text]
