"""Line-level deduplication that treats lines found on many distinct sites as boilerplate.

Counting distinct sites rather than occurrences preserves lines repeated within one site, while
catching lines such as cookie notices that appear once per site. Lines are trimmed and compared by
64-bit hash.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.bounded import salted_join
from shelfline.llm.columns import WHITE_SPACE, pack_rows, text_key, unpack_rows
from shelfline.scratch import materialize

# An estimate within this many standard errors of the threshold is replaced by an exact count.
SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    sketch_bits: int = 10,
    spare_whole_copies: bool = False,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from `text` and add `n_removed_lines`.

    All occurrences are removed and the remaining lines keep their order. Blank lines and null texts
    are preserved, and null counts as one site. A text containing only boilerplate is emptied.
    With `spare_whole_copies`, it is left for document-level deduplication instead, but only if
    another site has the same page (the same non-blank lines in the same order).
    """
    lines = _explode_and_hash_lines(docs, site_col)
    frequencies = _compute_line_frequencies(lines, min_sites, sketch_bits)
    removals = (
        _find_line_occurrences(lines, frequencies, F.col("sites") >= min_sites)
        .groupBy("key")
        .agg(F.collect_set("position").alias("removed"))
    )
    if spare_whole_copies:
        is_full_copy = (F.col("key") == F.col("copy")) & (
            F.size("removed") == F.col("n_lines")
        )
        removals = removals.join(
            _find_cross_site_duplicates(docs, site_col), is_full_copy, "left_anti"
        )
    text_lines = F.col("parts")
    positions = F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), "removed")
    cleaned_text = F.array_join(
        F.transform(positions, lambda position: text_lines[position]), "\n"
    )
    joined = pack_rows(docs, key=text_key()).join(removals, "key", "left")
    # Split in a separate projection so the split isn't re-evaluated for every line.
    joined = joined.withColumn(
        "parts", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    )
    return unpack_rows(
        joined,
        text=F.when(text_lines.isNull(), F.col("row.text")).otherwise(cleaned_text),
        n_removed_lines=F.zeroifnull(F.array_size("removed")).cast("long"),
    )


def _trim_line(line: Column | str) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _explode_and_hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, replacing the text with its hash to keep rows narrow."""
    lines = docs.select(
        text_key().alias("key"), F.xxhash64(site_col).alias("site"), "text"
    ).select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    line = _trim_line("line")
    return materialize(
        lines.filter(line != "").withColumn("line_hash", F.xxhash64(line)).drop("line")
    )


def _find_cross_site_duplicates(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the text key (as `copy`) and `n_lines` of each page found on multiple sites."""
    non_blank_lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    pages = docs.select(
        text_key().alias("copy"),
        F.xxhash64(site_col).alias("site"),
        non_blank_lines.alias("lines"),
    )
    page_cols = {"page_hash": F.xxhash64("lines"), "n_lines": F.array_size("lines")}
    pages = materialize(pages.withColumns(page_cols).drop("lines"))
    repeated = (
        pages.groupBy("page_hash")
        .agg(
            F.count("*").alias("uses"),
            (F.min("site") != F.max("site")).alias("is_copied"),
        )
        .filter(F.col("uses") > 1)
    )
    duplicates = salted_join(
        pages, repeated, "page_hash", F.col("copy"), F.col("is_copied")
    )
    return duplicates.select("copy", "n_lines")


def _find_line_occurrences(
    lines: DataFrame, frequencies: DataFrame, condition: Column
) -> DataFrame:
    """Return lines whose frequencies meet `condition`. Hot lines are salted even if on one site."""
    return salted_join(
        lines, frequencies, "line_hash", F.struct("key", "position"), condition
    )


def _compute_line_frequencies(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return `line_hash`, `uses` and `sites` for lines that occur at least `min_sites` times.

    HyperLogLog sketches merge on the map side, so a line on every page costs one sketch per task.
    Only borderline lines get an exact distinct count, and each has roughly `min_sites` sites.
    """
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = lines.groupBy("line_hash").agg(
        F.count("*").alias("uses"), sites.alias("sites")
    )
    candidates = materialize(estimates.filter(F.col("uses") >= min_sites))
    is_borderline = F.abs(F.col("sites") - min_sites) <= margin
    exact_counts = (
        _find_line_occurrences(lines, candidates, is_borderline)
        .groupBy("line_hash")
        .agg(F.count("*").alias("uses"), F.count_distinct("site").alias("sites"))
    )
    return candidates.filter(~is_borderline).unionByName(exact_counts)
