"""Detect exact and approximate licence notices by diagonal voting.

Every word n-gram in the corpus is hashed and joined to the template n-grams. Each hit votes for a
*diagonal*: its position in the document minus its position in the template. An exact notice puts
all its votes on one diagonal, while insertions and deletions shift later votes to a nearby one.
Nearby diagonals are therefore merged into bands, and each band's span is verified word by word.

Only the templates are broadcast, and only hits are shuffled.
"""

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.text import lower_ascii
from shelfline.llm.columns import large_literal, text_key, text_or_empty
from shelfline.llm.license_templates import KEY_PHRASES, NOTICES, Template

# Matches runs of ASCII letters, digits and non-ASCII characters. A-Z must be lowercased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GRAM_SCHEMA = """struct<gram: array<string>, place: int, template: struct<
    number: int, label: string, words: int, key_start: int, key_words: int, max_shift: int>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*KEY_PHRASES, *NOTICES),
    gram_words: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` for each row. A null text has no words or matches.

    Matches are sorted by position. Each has its `first_word` and `last_word` (zero-based), its
    `template` index and `label`, and a `score`: the number of words matched in order, in runs of
    `gram_words`, divided by the template length or the span length, whichever is greater. Matches
    of different templates may overlap.
    """
    words = F.regexp_extract_all(lower_ascii(text_or_empty("text")), F.lit(WORD), 0)
    tokenized = docs.select(text_key().alias("key"), words.alias("words"))
    grams = [
        gram
        for template_index, template in enumerate(templates)
        for gram in _template_grams(template_index, template, gram_words, min_score)
    ]
    spans = _align_and_score_bands(
        _group_hits_into_bands(_find_gram_hits(tokenized, grams)), min_score
    )
    matches = spans.groupBy("key").agg(
        F.array_sort(F.collect_list("match")).alias("matches")
    )
    word_counts = tokenized.select("key", F.size("words").cast("long").alias("n_words"))
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _template_grams(
    template_index: int, template: Template, gram_words: int, min_score: float
) -> Iterator[dict]:
    """Yield the template's n-grams as records matching `_GRAM_SCHEMA`.

    A template with fewer than `gram_words` words yields a single shorter n-gram.
    """

    def tokenize(text: str) -> list[str]:
        return re.findall(WORD, text.encode().lower().decode())

    words = tokenize(template.wording)
    key = tokenize(template.must_keep or template.wording)
    key_starts = [
        start for start in range(len(words)) if words[start : start + len(key)] == key
    ]
    if not key_starts:
        raise ValueError(f"the wording of {template} lacks the words that it must keep")
    size = min(gram_words, len(words))
    metadata = {
        "number": template_index,
        "label": template.label,
        "words": len(words),
        "key_start": key_starts[0],
        "key_words": len(key),
        "max_shift": 0 if key == words else math.ceil(len(words) * (1 / min_score - 1)),
    }
    for offset in range(len(words) - size + 1):
        yield {
            "gram": words[offset : offset + size],
            "place": offset,
            "template": metadata,
        }


def _find_gram_hits(tokenized: DataFrame, grams: list[dict]) -> DataFrame:
    """Return the positions where a document n-gram matches a template n-gram."""
    sizes = sorted({len(entry["gram"]) for entry in grams})
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(sizes[-1])
    ]
    lookahead = [F.col("ahead")[f"word_{shift}"] for shift in range(sizes[-1])]
    doc_grams = tokenized.select(
        "key", F.posexplode(F.arrays_zip(*shifted)).alias("position", "ahead")
    ).withColumn(
        "hash", F.explode(F.array([F.xxhash64(*lookahead[:size]) for size in sizes]))
    )
    # xxhash64 skips nulls, so null padding does not change the hash of a short n-gram.
    padded = [F.get("gram", shift) for shift in range(sizes[-1])]
    lookup = tokenized.sparkSession.tvf.inline(
        large_literal(grams, f"array<{_GRAM_SCHEMA}>")
    )
    return doc_grams.join(
        F.broadcast(lookup.withColumn("hash", F.xxhash64(*padded))), "hash"
    ).filter(F.slice(F.array(*lookahead), 1, F.size("gram")) == F.col("gram"))


def _group_hits_into_bands(hits: DataFrame) -> DataFrame:
    """Deduplicate hits and group them into bands of nearby diagonals, sorted by text position."""
    hit = F.struct("position", "place", F.size("gram").alias("words"))
    votes = hits.groupBy(
        "key", "template", (F.col("position") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set(hit).alias("hits"))
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    diagonal_gap = F.col("diagonal") - F.lag("diagonal").over(window)
    return (
        votes.withColumn("opens_band", diagonal_gap > F.col("template.max_shift"))
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy("key", "template", "band")
        .agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _align_and_score_bands(bands: DataFrame, min_score: float) -> DataFrame:
    """Align each band to its template, matching words in order and at most once, and score it."""
    template = F.col("template")
    key_start = template["key_start"]
    key_end = template["key_start"] + template["key_words"]

    def make_state(
        doc_end: Column, tmpl_end: Column, matched: Column, key_words: Column
    ) -> Column:
        """Build the alignment state: document and template end offsets, and matched word counts."""
        fields = {
            "position": doc_end,
            "place": tmpl_end,
            "agreed": matched,
            "key_words": key_words,
        }
        return F.struct([value.alias(name) for name, value in fields.items()])

    def extend_alignment(acc: Column, hit: Column) -> Column:
        doc_end = hit["position"] + hit["words"]
        tmpl_end = hit["place"] + hit["words"]
        added = F.least(
            hit["words"], doc_end - acc["position"], tmpl_end - acc["place"]
        )
        key_added = F.greatest(
            F.least(tmpl_end, key_end) - F.greatest(tmpl_end - added, key_start),
            F.lit(0),
        )
        # The required phrase must be contiguous, so reset its word count if the diagonal changes.
        has_gap = (key_added > 0) & (
            doc_end - tmpl_end != acc["position"] - acc["place"]
        )
        key_words = F.when(has_gap, key_added).otherwise(acc["key_words"] + key_added)
        extended = make_state(doc_end, tmpl_end, acc["agreed"] + added, key_words)
        return F.when(added > 0, extended).otherwise(acc)

    aligned = F.col("aligned")
    first_word = F.col("hits")[0]["position"]
    score = aligned["agreed"] / F.greatest(
        template["words"], aligned["position"] - first_word
    )
    match = F.struct(
        first_word.cast("long").alias("first_word"),
        (aligned["position"] - 1).cast("long").alias("last_word"),
        template["number"].alias("template"),
        template["label"].alias("label"),
        score.alias("score"),
    )
    return (
        bands.withColumn(
            "aligned",
            F.aggregate("hits", make_state(*[F.lit(0)] * 4), extend_alignment),
        )
        .filter((score >= min_score) & (aligned["key_words"] == template["key_words"]))
        .select("key", match.alias("match"))
    )
