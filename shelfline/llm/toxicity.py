"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by `deobfuscation`. The resulting words and their prefixes are used as
*stems*, so the model generalizes to word forms unseen in training. Training selects the stems
associated with toxic examples and fits a logistic regression on their densities in each text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import map_texts, iter_text_slices
from shelfline.llm.bounded import sample_labelled_docs
from shelfline.llm.columns import pack_rows, unpack_rows
from shelfline.llm.deobfuscation import (
    CharacterModel,
    restore_texts,
    train_character_model,
)
from shelfline.scratch import materialize, materialize_with_metrics

PREFIX_LENGTHS = range(3, 9)
# Minimum log-likelihood ratio for a stem's association with toxicity; about p = 0.005.
MIN_EVIDENCE = 4
# Density is occurrences per DENSITY_WORDS words. Padding avoids extreme values for short texts.
DENSITY_WORDS, PADDING_WORDS = 300, 100
EXAMPLES_PER_TASK = 4000


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    stems: pa.Array
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_stems: int = 1000,
) -> ToxicityModel:
    """Train a character model on all texts and a toxicity classifier on the labelled ones.

    `labels` has columns `doc_id` and `toxic` (0 or 1); null and other values are ignored. The
    classifier is fitted on at most `max_examples` documents. If no stem separates the classes
    (e.g. one class or no examples), every text scores the smoothed fraction of toxic examples.
    """
    character_model = train_character_model(docs)
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    restored_text = map_texts(
        "text", partial(restore_texts, model=character_model), "string"
    )
    examples, metrics = materialize_with_metrics(
        sample_labelled_docs(docs, labels, max_examples).select(
            "toxic", restored_text.alias("text")
        ),
        total=F.count("*"),
        toxic=F.count_if(F.col("toxic") == 1),
    )
    toxic_count = metrics["toxic"]
    clean_count = metrics["total"] - metrics["toxic"]
    toxic_prior = (toxic_count + 0.1) / (toxic_count + clean_count + 1)
    selected_stems = _select_toxic_stems(examples, toxic_prior, max_stems).toArrow()
    stems = selected_stems["stem"].combine_chunks()
    scale = selected_stems["log_odds_ratio"].to_numpy()
    if not (toxic_count and clean_count and len(stems)):
        return ToxicityModel(
            character_model, stems, scale * 0, np.log(toxic_prior / (1 - toxic_prior))
        )

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(stems)), np.float32)
        rows, columns, densities = _stem_densities(texts, stems)
        matrix[rows, columns] = densities * scale[columns]
        return pa.array(list(matrix), pa.list_(pa.float32()))

    features = map_texts("text", extract_features, "array<float>")
    train_df = materialize(examples.select("toxic", features.alias("x")))
    # Stems were selected as toxicity indicators, so constrain coefficients to be non-negative.
    regression = LogisticRegression(
        labelCol="toxic",
        regParam=1 / metrics["total"],
        standardization=False,
        maxIter=50,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(stems), np.zeros(len(stems))),
    )
    train_df = train_df.coalesce(metrics["total"] // EXAMPLES_PER_TASK + 1)
    classifier = regression.fit(
        train_df.select("toxic", array_to_vector("x").alias("features"))
    )
    return ToxicityModel(
        character_model,
        stems,
        classifier.coefficients.toArray() * scale,
        classifier.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored_text` and `score`, the probability that the text is toxic.

    A null text is treated as an empty string, which gets the lowest possible score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        restored = restore_texts(texts, model.characters)
        rows, columns, densities = _stem_densities(restored, model.stems)
        weighted_sums = np.bincount(
            rows, densities * model.weights[columns], minlength=len(texts)
        )
        score = 1 / (1 + np.exp(-weighted_sums - model.intercept))
        return pa.record_batch({"text": restored, "score": score}).to_struct_array()

    scored = pack_rows(
        docs,
        verdict=map_texts("text", score_batch, "struct<text: string, score: double>"),
    )
    return unpack_rows(
        scored, restored_text=F.col("verdict.text"), score=F.col("verdict.score")
    )


def _select_toxic_stems(
    examples: DataFrame, toxic_prior: float, limit: int
) -> DataFrame:
    """Select the top stems overrepresented in toxic examples, ranked by log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, iter_text_slices(batch["text"])):
                text_indices, word_ids, vocabulary = _tokenize_and_index(chunk["text"])
                for stems in _generate_stems(vocabulary):
                    stems = stems.dictionary_encode()
                    rows, stem_ids, _ = _count_pairs(
                        text_indices, stems.indices.take(word_ids)
                    )
                    toxic_counts = np.bincount(
                        stem_ids, chunk["toxic"].to_numpy()[rows]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "stem": stems.dictionary,
                            "toxic": toxic_counts,
                            "total": np.bincount(stem_ids),
                        }
                    )

    counts = (
        examples.mapInArrow(
            count_doc_frequencies, "stem string, toxic long, total long"
        )
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    )
    toxic, total = F.col("toxic"), F.col("total")
    clean = total - toxic
    clean_prior = 1 - toxic_prior
    log_likelihood_ratio = toxic * F.log(toxic / total / toxic_prior) + F.zeroifnull(
        clean * F.log(clean / total / clean_prior)
    )
    log_odds_ratio = F.log((toxic / toxic_prior + 1) / (clean / clean_prior + 1))
    return (
        counts.filter(
            (toxic > total * toxic_prior) & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(limit)
        .select("stem", log_odds_ratio.alias("log_odds_ratio"))
    )


def _tokenize_and_index(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts and return each word's text index, its vocabulary ID, and the vocabulary."""
    # Most separators are already plain spaces, so the regex only replaces other non-letters.
    word_lists = pc.split_pattern(
        pc.replace_substring_regex(texts, r"[^\pL ]+", " "), " "
    )
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
    return text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def _generate_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield whole words, marked by a trailing space, then prefixes (null if a word is too short)."""
    yield pc.binary_join_element_wise(
        words, pa.scalar("", words.type), pa.scalar(" ", words.type)
    )
    lengths = pc.utf8_length(words)
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)


def _count_pairs(
    rows: np.ndarray, columns: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs and their counts, skipping null columns."""
    columns = columns.fill_null(-1).to_numpy()
    valid_indices = np.flatnonzero(columns >= 0)
    pairs, counts = np.unique(
        rows[valid_indices] << 32 | columns[valid_indices], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _stem_densities(
    texts: pa.Array, known_stems: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse text-by-stem matrix of log densities in COO format (rows, columns, values)."""
    text_indices, word_ids, vocabulary = _tokenize_and_index(texts)
    matches = [
        _count_pairs(text_indices, pc.index_in(stems, known_stems).take(word_ids))
        for stems in _generate_stems(vocabulary)
    ]
    rows, columns, counts = map(np.concatenate, zip(*matches))
    padded_lengths = np.bincount(text_indices, minlength=len(texts)) + PADDING_WORDS
    return rows, columns, np.log1p(counts * DENSITY_WORDS / padded_lengths[rows])
