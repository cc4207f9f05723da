"""Parsing of user-entered numbers and search keywords."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.sources.schema import LONG, MONEY

_SPACE = r"\p{IsWhite_Space}"
_DIGITS = "[+-]?[0-9]{1,15}"


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the whitespace-trimmed text if it fully matches the pattern, otherwise null."""
    matched = F.regexp_extract(text, rf"\A{_SPACE}*+({pattern}){_SPACE}*+\z", 1)
    return F.nullif(matched, F.lit(""))


def parse_integer(text: Column | str) -> Column:
    """Parse an optional sign and 1 to 15 ASCII digits as a long. Invalid input returns null."""
    return extract_full_match(text, _DIGITS).cast(LONG)


def parse_money_amount(text: Column | str) -> Column:
    """Parse an amount in the `parse_integer` format, allowing up to two decimal places."""
    return extract_full_match(text, _DIGITS + r"(?:\.[0-9]{1,2})?").cast(MONEY)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and line breaks."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def keyword_pattern(keyword: Column | str) -> Column:
    """Build a regex that finds the keyword in text normalized with `lower_ascii`.

    The `%` wildcard matches any sequence of characters and `_` matches one. Each `%`-delimited
    segment becomes an atomic group that matches its first occurrence, which prevents backtracking.
    """
    escaped = F.regexp_replace(lower_ascii(keyword), r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    segments = F.regexp_replace(F.translate(escaped, "_", "."), "%+", ")(?>.*?")
    return F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether the text contains the keyword, supporting wildcards and ignoring ASCII case."""
    return F.regexp_like(lower_ascii(text), keyword_pattern(F.lit(keyword)))
