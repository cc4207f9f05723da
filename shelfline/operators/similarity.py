"""Set similarity search using MinHash LSH banding to avoid an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.session import get_shuffle_partitions

MIN_BAND_WIDTH = 4
RINGS = 32
TILE_SIZE = 256
ITEMS_PER_CHUNK = 4096


def find_similar_sets(
    members: DataFrame, threshold: float, recall: float = 0.99
) -> DataFrame:
    """Find pairs of sets whose Jaccard similarity is at least `threshold`.

    `members` has one row per `set_id` and `item`. Returns pairs with `set_a` < `set_b`, their exact
    `shared` item count and their `similarity`. A pair exactly at the threshold is found with
    probability `recall`, and more similar pairs almost always. Identical sets are deduplicated
    before the search and expanded afterwards. Each set's item hashes must fit in a task's memory,
    as those of a product catalog do.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    content_hash = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (-1, -2)]
    )
    sets = materialize(
        members.groupBy("set_id").agg(
            F.count("*").alias("size"), content_hash.alias("content")
        )
    )
    distinct, metrics = materialize_with_metrics(
        sets.groupBy("content", "size").agg(
            F.min("set_id").alias("set_id"), F.count("*").alias("copies")
        ),
        sets=F.count("*"),
        largest=F.max("size"),
    )
    items = members.join(distinct.select("set_id"), "set_id", "left_semi")

    # Widen the bands as the set count grows to keep random collisions per set roughly constant.
    width = max(MIN_BAND_WIDTH, math.ceil(math.log(max(metrics["sets"], 1), 4)))
    num_bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**width))
    candidates = _find_candidate_pairs(_band_buckets(items, num_bands, width))

    num_chunks = math.ceil((metrics["largest"] or 1) / ITEMS_PER_CHUNK)
    sizes = distinct.select("set_id", "size")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    similar = (
        _intersect_candidates(candidates, items, num_chunks)
        .join(sizes.toDF("set_a", "size_a"), "set_a")
        .join(sizes.toDF("set_b", "size_b"), "set_b")
        .select(
            "set_a",
            "set_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
    identical = distinct.filter(F.col("copies") > 1).select(
        "set_id", "set_id", "size", F.lit(1.0)
    )
    return _expand_duplicate_sets(similar.union(identical), sets, distinct)


def _band_buckets(items: DataFrame, num_bands: int, width: int) -> DataFrame:
    """Compute one LSH `bucket` per set and band by hashing `width` MinHash values.

    Each set is collected once and its items are mapped onto a fixed number of hash rings. A MinHash
    value is the first item after a fixed point on a ring, so the cost per item does not grow with
    the number of bands.
    """
    rng = np.random.default_rng(0)
    multipliers, points, weights = (
        rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
        for shape in [
            (RINGS, 1),
            (RINGS, math.ceil(num_bands * width / RINGS)),
            (num_bands, width),
        ]
    )

    def hash_bands(hashes: np.ndarray) -> np.ndarray:
        rings = np.sort(hashes.view(np.uint64) * multipliers)
        successors = [
            ring.take(ring.searchsorted(p), mode="wrap")
            for ring, p in zip(rings, points)
        ]
        signature = (
            np.transpose(successors).ravel()[: weights.size].reshape(weights.shape)
        )
        return (signature * weights).sum(axis=1).view(np.int64)

    @F.arrow_udf("array<long>")
    def buckets_udf(sets: pa.Array) -> pa.Array:
        return pa.array(
            [hash_bands(row.values.to_numpy()) for row in sets], pa.list_(pa.int64())
        )

    hashed = items.groupBy("set_id").agg(
        F.collect_list(F.xxhash64("item")).alias("hashes")
    )
    return materialize(
        hashed.select("set_id", F.explode(buckets_udf("hashes")).alias("bucket"))
    )


def _find_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return distinct pairs of sets that share a bucket, tiling large buckets to avoid skew."""
    shared_buckets = (
        buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket", F.ceil(F.col("count") / TILE_SIZE).alias("tiles"))
    )
    tiled = buckets.join(materialize(shared_buckets), "bucket").select(
        "bucket", _assign_tile("set_id"), _explode_tiles(), "set_id"
    )
    tile_key = ["bucket", "tile_a", "tile_b"]
    num_partitions = get_shuffle_partitions(buckets.sparkSession)
    left = tiled.toDF("bucket", "tile_a", "tile_b", "set_a").repartition(
        num_partitions, *tile_key
    )
    right = tiled.toDF("bucket", "tile_b", "tile_a", "set_b").repartition(
        num_partitions, *tile_key
    )
    pairs = left.join(right, tile_key).filter(F.col("set_a") < F.col("set_b"))
    return pairs.select("set_a", "set_b").distinct()


def _intersect_candidates(
    candidates: DataFrame, items: DataFrame, num_chunks: int
) -> DataFrame:
    """Count each candidate pair's shared items in chunks, so no row holds an entire large set."""
    chunked = materialize(
        items.groupBy(
            "set_id", F.pmod(F.xxhash64("item"), F.lit(num_chunks)).alias("chunk")
        ).agg(F.collect_list("item").alias("items"))
    )
    return (
        candidates.join(chunked.toDF("set_a", "chunk", "items_a"), "set_a")
        .join(chunked.toDF("set_b", "chunk", "items_b"), ["set_b", "chunk"])
        .groupBy("set_a", "set_b")
        .agg(F.sum(F.size(F.array_intersect("items_a", "items_b"))).alias("shared"))
    )


def _expand_duplicate_sets(
    pairs: DataFrame, sets: DataFrame, distinct: DataFrame
) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of all their duplicates, joining by tile."""
    canonical = distinct.select(
        "content",
        "size",
        F.col("set_id").alias("original"),
        F.ceil(F.col("copies") / TILE_SIZE).alias("tiles"),
    )
    duplicates = sets.join(canonical, ["content", "size"]).select(
        "original", _assign_tile("set_id").alias("tile"), "set_id"
    )
    num_partitions = get_shuffle_partitions(pairs.sparkSession)
    for side in ("a", "b"):
        set_col = f"set_{side}"
        pairs = (
            pairs.join(
                canonical.select(F.col("original").alias(set_col), "tiles"), set_col
            )
            .withColumn("tile", _explode_tiles())
            .repartition(num_partitions, *pairs.columns, "tile")
            .join(duplicates.toDF(set_col, "tile", f"copy_{side}"), [set_col, "tile"])
            .drop("tile", "tiles")
        )
    is_unique_pair = (F.col("set_a") != F.col("set_b")) | (
        F.col("copy_a") < F.col("copy_b")
    )
    return pairs.filter(is_unique_pair).select(
        F.least("copy_a", "copy_b").alias("set_a"),
        F.greatest("copy_a", "copy_b").alias("set_b"),
        "shared",
        "similarity",
    )


def _assign_tile(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.col("tiles"))


def _explode_tiles() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
