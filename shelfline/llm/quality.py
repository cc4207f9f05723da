"""Quality filtering with heuristic rules and a likelihood ratio of trusted text to the raw corpus.

Word unigrams and bigrams are hashed into buckets, and each corpus is modelled as a multinomial over
those buckets (Xie et al., 2023). A document's score is the mean log ratio of its n-grams: about 0
or higher if it resembles the trusted corpus, and strongly negative for text unique to the raw one.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import as_bytes, map_texts, iter_text_slices
from shelfline.llm.columns import WHITE_SPACE, pack_rows, text_or_empty, unpack_rows

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL = "[#*$%&|<>]"
# Additive smoothing for the trusted and expected counts, so that rare buckets carry little weight.
PRIOR_COUNT = 8
_PAIR_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = 1 << 18
) -> np.ndarray:
    """Estimate log(P(trusted) / P(raw)) per bucket from every `text` in both DataFrames.

    If either DataFrame has no words, all log ratios are 0.
    """
    trusted_counts = _count_buckets(trusted, num_buckets)
    raw_counts = _count_buckets(raw, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    expected_counts = raw_counts * trusted_counts.sum() / raw_counts.sum()
    return np.log((trusted_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = -0.15
) -> DataFrame:
    """Add quality metrics, the mean `log_ratio`, and the `base_failed` and `kept` flags.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier one) and `n_repeat_words` (words covered by repeated 5-grams). A text fails
    the base rules if it has under 10 words or over 20% of them are repeated. It is kept if it passes
    those rules and its log ratio is at least `threshold`. Null text is treated as empty: all metrics
    are zero and it is not kept.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            words = text.split()
            ratios = log_ratios[_hash_ngrams_to_buckets(words, len(log_ratios))]
            mean = ratios.sum() / max(len(ratios), 1)
            rows.append(
                (
                    len(words),
                    len(b"".join(words).decode()),
                    _count_repeated_words(words),
                    mean,
                )
            )
        count_fields = dict.fromkeys(
            ["n_words", "word_chars", "n_repeat_words"], pa.int64()
        )
        return pa.array(rows, pa.struct({**count_fields, "log_ratio": pa.float64()}))

    fields = "n_words: long, word_chars: long, n_repeat_words: long, log_ratio: double"
    with_metrics = pack_rows(
        docs, measures=map_texts("text", compute_metrics, f"struct<{fields}>")
    )
    text = text_or_empty("row.text")
    metrics = F.col("measures")
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return unpack_rows(
        with_metrics,
        n_words=n_words,
        word_chars=metrics["word_chars"],
        n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text),
        n_repeat_words=n_repeat_words,
        log_ratio=metrics["log_ratio"],
        base_failed=base_failed,
        kept=~base_failed & (metrics["log_ratio"] >= threshold),
    )


def _count_buckets(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating so that each task shuffles only one histogram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                bucket_ids = [
                    _hash_ngrams_to_buckets(text.split(), num_buckets)
                    for text in as_bytes(batch["text"][chunk])
                ]
                totals += np.bincount(np.concatenate(bucket_ids), minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    texts = docs.select(text_or_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
    buckets, counts = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), counts.to_numpy(), minlength=num_buckets)


def _hash_ngrams_to_buckets(words: list[bytes], num_buckets: int) -> np.ndarray:
    """Hash each unigram and bigram to a bucket. Hashing is case- and punctuation-sensitive."""
    unigrams = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    bigrams = (unigrams[:-1] << 32 | unigrams[1:]) * _PAIR_MULTIPLIER >> 32
    return (np.concatenate([unigrams, bigrams]) % num_buckets).view(np.int64)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.diff(starts).clip(max=REPEAT_WINDOW).sum())


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
