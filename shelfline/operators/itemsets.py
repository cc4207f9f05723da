"""Product co-occurrence and frequent itemsets. Inputs are sale lines; duplicates count once."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.joins import union_all
from shelfline.scratch import materialize
from shelfline.session import get_shuffle_partitions

# At roughly this basket size, matrix multiplication becomes cheaper than enumerating pairs.
LONG_BASKET_THRESHOLD = 128
# Use a prime so that evenly spaced product ids are still distributed across all stripes.
STRIPES = 11
CELLS_IN_MEMORY = 4_000_000
CELL_SUMS = ["sale_count", "low_quantity", "high_quantity"]


def cooccurrence_matrix(lines: DataFrame) -> DataFrame:
    """Return the non-zero entries of the product co-occurrence matrix.

    There is one row per `product_id` and `companion_id`, in both directions. `sale_count` is the
    number of sales containing both, and `together_quantity` is the companion's quantity in those
    sales. Large baskets are never truncated.

    `lines` must be restricted to a bounded set of products, such as the catalog. This bounds both
    basket size and matrix size regardless of the number of sales. Each task pre-aggregates its
    baskets into a partial matrix, so only the partial sums are shuffled.
    """
    baskets = lines.groupBy("sale_id").agg(
        F.sort_array(F.collect_set(F.struct("product_id", "quantity"))).alias("basket")
    )
    is_long = F.size("basket") >= LONG_BASKET_THRESHOLD
    upper_triangle = (
        _count_short_basket_pairs(baskets.filter(~is_long))
        .unionByName(_count_long_basket_pairs(baskets.filter(is_long)))
        .groupBy("low_id", "high_id")
        .agg(*[F.sum(name).alias(name) for name in CELL_SUMS])
    )
    directed_pairs = [
        F.struct(
            F.col(f"{product}_id").alias("product_id"),
            F.col(f"{companion}_id").alias("companion_id"),
            F.col(f"{companion}_quantity").alias("together_quantity"),
        )
        for product, companion in (("low", "high"), ("high", "low"))
    ]
    return upper_triangle.select(F.inline(F.array(*directed_pairs)), "sale_count")


def find_frequent_itemsets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least `min_baskets` baskets.

    Returns `product_ids`, sorted ascending, and `basket_count`. `lines` must be restricted to
    products that are individually frequent. Itemsets grow by one product per iteration: each
    frequent prefix keeps the suffixes (`rest`) of the baskets that contain it. Identical suffixes
    are merged into one weighted row and pruned to the products that are frequent with the prefix.
    """
    projected = (
        lines.groupBy("sale_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("rest"))
        .select(
            F.array().cast("array<bigint>").alias("prefix"),
            "rest",
            F.lit(1).alias("weight"),
        )
    )
    levels = []
    while True:
        projected = materialize(_extend_prefixes(projected))
        itemsets = materialize(
            projected.select("prefix", F.explode("rest").alias("product_id"), "weight")
            .groupBy("prefix", "product_id")
            .agg(F.sum("weight").alias("basket_count"))
            .filter(F.col("basket_count") >= min_baskets)
        )
        levels.append(itemsets)
        itemset_size = len(levels) + 1
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if itemsets.count() <= itemset_size:
            product_ids = F.array_append("prefix", F.col("product_id"))
            return union_all(levels).select(
                product_ids.alias("product_ids"), "basket_count"
            )
        extensions = itemsets.groupBy("prefix").agg(
            F.collect_list("product_id").alias("frequent")
        )
        projected = projected.join(extensions, "prefix").select(
            "prefix", F.array_intersect("rest", "frequent").alias("rest"), "weight"
        )


def _count_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Pair each line with every later line. Fan-out per line is below `LONG_BASKET_THRESHOLD`."""
    later_lines = F.slice("basket", F.col("index") + 2, F.size("basket"))
    return (
        baskets.select("basket", F.posexplode("basket").alias("index", "low"))
        .select("low", F.explode(later_lines).alias("high"))
        .select(
            F.col("low.product_id").alias("low_id"),
            F.col("high.product_id").alias("high_id"),
            F.lit(1).alias("sale_count"),
            F.col("low.quantity").alias("low_quantity"),
            F.col("high.quantity").alias("high_quantity"),
        )
    )


def _count_long_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Count pairs in long baskets by multiplying the basket-product matrix by its transpose.

    Per-basket pairs are never enumerated. Each task computes one stripe of the result's rows, so
    even a single basket containing the whole catalog is processed in parallel.
    """
    columns = ["low_id", "high_id", *CELL_SUMS]

    def count_chunk_pairs(chunk: pa.ListArray, stripe: int) -> Iterator[pa.RecordBatch]:
        ids, quantities = (field.to_numpy() for field in chunk.flatten().flatten())
        products, col_idx = np.unique(ids, return_inverse=True)
        row_idx = np.repeat(np.arange(len(chunk)), chunk.value_lengths().to_numpy())
        # Float multiplication is much faster, and exact while every sum stays below 2**53. Beyond
        # that, use Python integers so that an int64 overflow raises instead of wrapping.
        dtype = float if np.abs(quantities.astype(float)).sum() < 2**52 else object
        present, units = np.zeros((2, len(chunk), len(products)), dtype)
        present[row_idx, col_idx], units[row_idx, col_idx] = 1, quantities
        indices = np.flatnonzero(products % STRIPES == stripe)
        for low in np.array_split(
            indices, 1 + len(indices) * len(products) // CELLS_IN_MEMORY
        ):
            sums = [
                present[:, low].T @ present,
                units[:, low].T @ present,
                present[:, low].T @ units,
            ]
            cells = np.nonzero((sums[0] > 0) & (products[low, None] < products))
            values = [matrix[cells].astype(np.int64) for matrix in sums]
            yield pa.record_batch(
                [products[low][cells[0]], products[cells[1]], *values], columns
            )

    def count_pairs(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch["basket"].flatten().field("product_id").unique()
            step = max(1, CELLS_IN_MEMORY // len(products))
            for start in range(0, len(batch), step):
                yield from count_chunk_pairs(
                    batch["basket"].slice(start, step), key[0].as_py()
                )

    num_salts = math.ceil(get_shuffle_partitions(baskets.sparkSession) / STRIPES)
    return (
        baskets.withColumn(
            "stripe", F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1)))
        )
        .withColumn("part", F.pmod(F.xxhash64("sale_id"), F.lit(num_salts)))
        .repartition(STRIPES * num_salts, "stripe", "part")
        .groupBy("stripe", "part")
        .applyInArrow(count_pairs, ", ".join(f"{name} bigint" for name in columns))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    suffix_size = F.size("rest")
    return (
        projected.filter(suffix_size > 1)
        .select(
            "*",
            F.posexplode(F.slice("rest", 1, suffix_size - 1)).alias(
                "index", "product_id"
            ),
        )
        .groupBy(
            F.array_append("prefix", F.col("product_id")).alias("prefix"),
            F.slice("rest", F.col("index") + 2, suffix_size).alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
