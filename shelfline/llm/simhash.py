"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`,
and each connected component forms a group. Fingerprints are deduplicated first, so exact duplicates
add no search cost.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import as_bytes, map_texts
from shelfline.llm.bounded import salted_join
from shelfline.llm.columns import pack_rows, unpack_rows
from shelfline.llm.hamming_index import link_fingerprints
from shelfline.operators.graphs import connected_components
from shelfline.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a long: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    forms a single shingle. Text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data, shingle_words) for data in as_bytes(texts)],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Texts without words are grouped like any other. `component_id` is null only if every id in the
    group is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    grouped = materialize(_group_fingerprints(fingerprints, "doc_id", max_distance))
    component_ids = grouped.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("uses")
    )
    labelled = salted_join(
        grouped, component_ids, "component", spread_by=F.col("fingerprint")
    )
    labelled = labelled.select(
        "fingerprint", "component_id", F.col("copies").alias("uses")
    )
    return salted_join(
        fingerprints, labelled, "fingerprint", spread_by=F.col("doc_id")
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest `doc_id`.

    Null ids sort last. Ties on id are broken by a row hash, so the result is deterministic.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64(F.struct("*").cast("string")).alias("row_hash"),
    )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(key.alias("key"), fingerprint))
    canonical_keys = (
        _group_fingerprints(fingerprints, "key", max_distance)
        .groupBy("component")
        .agg(F.min("first").alias("key"))
    )
    # Materialized keys have nullable fields. If the join had to cast the key to match them, it
    # couldn't reuse the dropDuplicates shuffle, and the texts would be shuffled twice.
    keyed = pack_rows(docs, key=key.cast(canonical_keys.schema["key"].dataType))
    return unpack_rows(keyed.dropDuplicates(["key"]).join(canonical_keys, "key"))


def _group_fingerprints(
    fingerprints: DataFrame, id_column: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its min id (`first`), `copies` and `component`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_column).alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    return distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
