"""Group similar documents into shards of roughly equal byte size, using k-d tree partitioning.

A node that must yield k shards is split along its widest metadata dimension, at the weighted median
if k is even and at the matching quantile if it is odd. All nodes of a level are split together. The
quantiles come from histograms over all rows, refined until the split point is within tolerance.
Building the tree needs no sorting, sampling or shuffling of rows, and it has one entry per shard.

Along a dimension, rows are ordered by the *split key* (coordinate, text hash, row hash). This lets
a split divide the rows of a hot value and, if necessary, a large group of identical texts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.columns import large_literal, pack_rows, unpack_rows
from shelfline.scratch import materialize, materialize_with_metrics
from shelfline.session import get_shuffle_partitions

ROW_OVERHEAD_BYTES = 16
BINS = 1024
# Allowed split error as a fraction of a shard. GROUP_TOLERANCE applies to keep equal texts together.
TOLERANCE, GROUP_TOLERANCE = 0.001, 0.02
_HASH_BITS = 52
_MAX_COORDINATE = 1e150

# The splits of one tree level. A node is identified by its first shard, and rows to the right of
# its split advance by `step` shards.
_LEVEL_SCHEMA = "array<struct<dimension: int, step: int, last: array<double>>>"
_BOXES_SCHEMA = """array<struct<
    dimension: int, part: int, low: array<double>, high: array<double>, before: long, wanted: double
>>"""


@dataclass
class _SplitSearch:
    """The key range that contains a node's split point, with the bytes before and inside it."""

    dimension: int
    step: int
    wanted: float
    low: list[float]
    high: list[float]
    inside: int
    before: int = 0

    def is_done(self, tolerance: float, group_tolerance: float) -> bool:
        error = min(self.wanted - self.before, self.before + self.inside - self.wanted)
        is_single_text = self.low[:2] == self.high[:2]
        return self.low == self.high or error <= (
            group_tolerance if is_single_text else tolerance
        )

    def cut(self) -> dict:
        """Return the split, assigning the key range to the side that minimizes the error.

        `last` is the inclusive upper bound on the left child's keys.
        """
        goes_left = self.before + self.inside / 2 <= self.wanted
        last_key = self.high if goes_left else [*self.low[:2], self.low[2] - 1]
        return {"dimension": self.dimension, "step": self.step, "last": last_key}


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot` (its 0-based position within the shard).

    `shards` is the shard count, derived from `target_bytes` by default. Size is the text's UTF-8
    byte length (0 for null) plus 16. `dimensions` are numeric; null and NaN are treated as 0, and
    widths are relative to the whole table's. Identical texts with equal coordinates share a shard,
    unless the split error would exceed both 2% of a shard and half the largest row. Duplicate rows
    always share a shard. With too few rows, some shards stay empty. Slot order is pseudorandom but
    deterministic.
    """
    rows = pack_rows(
        docs,
        size=F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES,
        point=F.array([_clipped_coordinate(dimension) for dimension in dimensions]),
        text_hash=_hash("text"),
        row_hash=_hash("doc_id", "text"),
    )
    points, metrics = materialize_with_metrics(
        rows.drop("row"),
        total=F.zeroifnull(F.sum("size")),
        largest=F.zeroifnull(F.max("size")),
    )
    shards = shards or max(math.ceil(metrics["total"] / target_bytes), 1)
    shard_bytes = metrics["total"] / shards
    group_tolerance = max(GROUP_TOLERANCE * shard_bytes, metrics["largest"] / 2)
    tolerances = TOLERANCE * shard_bytes, group_tolerance
    tree, points = _build_partition_tree(points, len(dimensions), shards, tolerances)
    shard = F.aggregate(
        large_literal(tree, f"array<{_LEVEL_SCHEMA}>"), F.lit(0), _route_to_child
    )
    assigned = _with_slots(rows.withColumn("shard", shard), points, shards)
    return unpack_rows(
        assigned, size=F.col("size"), shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard and sorted by slot."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _clipped_coordinate(dimension: Column) -> Column:
    value = F.zeroifnull(F.nanvl(dimension.cast("double"), F.lit(0.0)))
    return F.least(F.greatest(value, F.lit(-_MAX_COORDINATE)), F.lit(_MAX_COORDINATE))


def _hash(*columns: str) -> Column:
    """Hash the columns to a value that is exactly representable as a double."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS).cast("double")


def _split_key(dimension: Column) -> list[Column]:
    return [F.get("point", dimension), F.col("text_hash"), F.col("row_hash")]


def _route_to_child(node: Column, level: Column) -> Column:
    """Return the child node that a row belongs to, or `node` itself if it is a leaf."""
    split = F.get(level, node)
    return node + F.when(
        F.array(_split_key(split["dimension"])) > split["last"], split["step"]
    ).otherwise(0)


def _build_partition_tree(
    points: DataFrame, num_dims: int, shards: int, tolerances: tuple[float, float]
) -> tuple[list[list], DataFrame]:
    """Return the splits of each tree level, and the points with their assigned `shard`."""
    coordinates = [F.col("point")[dim] for dim in range(num_dims)]
    bounds = [F.array([agg(value) for value in coordinates]) for agg in (F.min, F.max)]
    max_hash = 2.0**_HASH_BITS
    tree, spans, root_widths = [], {0: shards}, None
    points = points.withColumn("shard", F.lit(0))
    while any(span > 1 for span in spans.values()):
        node_stats = points.groupBy("shard").agg(F.sum("size"), *bounds).collect()
        searches, child_spans = {}, {}
        for node, size, lows, highs in node_stats:
            if (span := spans.get(node, 1)) == 1:
                continue
            widths = [high - low for low, high in zip(lows, highs)]
            root_widths = root_widths or widths
            widest = max(
                range(num_dims), key=lambda dim: widths[dim] / (root_widths[dim] or 1)
            )
            step = span // 2
            low, high = [lows[widest], 0.0, 0.0], [highs[widest], max_hash, max_hash]
            searches[node] = _SplitSearch(
                widest, step, size * step / span, low, high, inside=size
            )
            child_spans |= {node: step, node + step: span - step}
        while pending := {
            node: search
            for node, search in searches.items()
            if not search.is_done(*tolerances)
        }:
            _narrow_search_bounds(points, pending, shards)
        splits = {node: search.cut() for node, search in searches.items()}
        tree.append([splits.get(node) for node in range(shards)])
        child = _route_to_child(F.col("shard"), large_literal(tree[-1], _LEVEL_SCHEMA))
        points, spans = materialize(points.withColumn("shard", child)), child_spans
    return tree, points


def _narrow_search_bounds(
    points: DataFrame, searches: dict[int, _SplitSearch], shards: int
) -> None:
    """Narrow each key range to the bin containing its quantile, along the first varying key part."""
    key_ranges = {
        node: vars(search)
        | {"part": [*map(float.__lt__, search.low, search.high)].index(True)}
        for node, search in searches.items()
    }
    key_range = F.get(
        large_literal([key_ranges.get(node) for node in range(shards)], _BOXES_SCHEMA),
        "shard",
    )
    parts = _split_key(key_range["dimension"])
    key, low, high = (
        values[key_range["part"]]
        for values in (F.array(parts), key_range["low"], key_range["high"])
    )
    bins = (
        points.filter(F.array(parts).between(key_range["low"], key_range["high"]))
        .groupBy("shard", F.floor((key - low) / (high - low) * BINS).alias("bin"))
        .agg(
            F.sum("size").alias("inside"),
            F.array([F.min(part) for part in parts]).alias("low"),
            F.array([F.max(part) for part in parts]).alias("high"),
        )
    )
    cumulative_bytes = key_range["before"] + F.sum("inside").over(
        Window.partitionBy("shard").orderBy("bin")
    )
    bytes_before = F.col("through") - F.col("inside")
    quantile_bins = bins.withColumn("through", cumulative_bytes).filter(
        (bytes_before < key_range["wanted"]) & (key_range["wanted"] <= F.col("through"))
    )
    for row in quantile_bins.collect():
        search = searches[row.shard]
        search.low, search.high = row.low, row.high
        search.before, search.inside = row.through - row.inside, row.inside


def _with_slots(rows: DataFrame, points: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows in hash order, processing hash ranges (`lane`) in parallel."""
    num_ranges = math.ceil(4 * get_shuffle_partitions(rows.sparkSession) / shards)
    hash_range = F.floor(F.col("row_hash") / 2.0**_HASH_BITS * num_ranges).alias("lane")
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    counts = points.groupBy("shard", hash_range).count()
    offsets = counts.select(
        "shard", "lane", (cumulative_count - F.col("count")).alias("start")
    )
    range_window = Window.partitionBy("shard", "lane").orderBy("row_hash", "row.doc_id")
    row_number = F.row_number().over(range_window)
    return (
        rows.select("*", hash_range)
        .join(offsets, ["shard", "lane"], "left")
        .withColumn("slot", F.col("start") + row_number - 1)
    )
