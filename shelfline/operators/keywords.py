"""Bulk keyword matching against texts using an inverted n-gram index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import lower_ascii, keyword_pattern
from shelfline.scratch import materialize

GRAM_LENGTH = 3
_TEXT_GRAM_PATTERN = f"(?s)(?=(.{{1,{GRAM_LENGTH}}}))"
_KEYWORD_GRAM_PATTERN = f"([^%_]{{1,{GRAM_LENGTH}}})"


def match_keywords(keywords: DataFrame, texts: DataFrame) -> DataFrame:
    """Return every (`keyword`, `text_id`) pair where `text` contains the keyword.

    Keywords must be distinct and follow `contains_keyword` semantics; `text_id` must be unique. A
    text can match only if it contains every literal n-gram of the keyword, so each keyword is
    tested only against texts containing its rarest n-gram. Wildcard-only keywords use the empty
    n-gram, which is indexed for every text.
    """
    lowercased = texts.filter(F.col("text").isNotNull()).withColumn(
        "text", lower_ascii("text")
    )
    prefix_hashes = [
        F.hash(F.left("gram", F.lit(length))) for length in range(GRAM_LENGTH + 1)
    ]
    index = materialize(
        lowercased.select("text_id", _explode_grams(F.col("text"), _TEXT_GRAM_PATTERN))
        .select("text_id", F.explode(F.array(*prefix_hashes)).alias("gram"))
        .distinct()
    )
    # Break frequency ties with the 32-bit hash so that a retried task picks the same n-gram.
    sort_key = F.shiftleft(F.zeroifnull("count"), 32) + F.col("gram")
    rarest_grams = (
        keywords.select(
            "keyword", _explode_grams(lower_ascii("keyword"), _KEYWORD_GRAM_PATTERN)
        )
        .withColumn("gram", F.hash("gram"))
        .join(index.groupBy("gram").count(), "gram", "left")
        .groupBy("keyword")
        .agg(F.min_by("gram", sort_key).alias("gram"))
        .withColumn("pattern", keyword_pattern("keyword"))
        .withColumn("least_length", F.length(F.translate("keyword", "%", "")))
    )
    return (
        rarest_grams.join(index, "gram")
        .join(lowercased, "text_id")
        .filter(
            F.when(
                F.length("text") >= F.col("least_length"),
                F.regexp_like("text", "pattern"),
            )
        )
        .select("keyword", "text_id")
    )


def _explode_grams(text: Column, pattern: str) -> Column:
    """Explode `text` into the distinct n-grams captured by `pattern`, plus the empty n-gram."""
    grams = F.regexp_extract_all(text, F.lit(pattern))
    return F.explode(F.array_union(grams, F.array(F.lit("")))).alias("gram")
