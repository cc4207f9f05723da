"""Link 64-bit fingerprints within a Hamming distance using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each index node
covers a contiguous range of them and stores their common bit pattern: the bits that are 1 in all
(`ones`) and 0 in all (`zeros`). A child only adds bits to its parent's pattern, so the conflicting
bits of two nodes are a lower bound on the distance between their descendants. A node pair is pruned
once that bound exceeds the maximum distance (Tang et al., 2015).

Fingerprints within the distance must match exactly on some blocks of bits, so there is one tree per
combination of blocks and block values, and different trees are never compared. Each tree is split
into pages of bounded size. Spark joins traverse the levels above the pages, and individual tasks
traverse the levels within them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.batches import run_offsets
from shelfline.scratch import materialize, materialize_with_metrics

FANOUT = 8
PAGE_SIZE = 1 << 16
# Target average tree size. The number of matching blocks grows, up to the maximum, until it is met.
TREE_SIZE = 1 << 10
MAX_AGREEING_BLOCKS = 3
NODE_PAIRS_PER_STEP = 1 << 13


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`source`, `target`) that connect near-duplicate fingerprints.

    The input must be materialized, with distinct, non-null `fingerprint` values. The edges have the
    same connected components as the graph of all pairs within `max_distance` bits. Each task
    reduces its matching pairs to a forest, so dense clusters produce few edges.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    pages = _build_pages(fingerprints, _tree_masks(fingerprints.count(), max_distance))
    self_pairs = pages.filter(F.size("members") > 1).select(
        F.col("members").alias("left"), F.array().cast("array<long>").alias("right")
    )
    cross_pairs = _find_candidate_page_pairs(pages, max_distance)
    for side in ("left", "right"):
        members = pages.select("tree", "page", "members").toDF(
            "tree", f"{side}_page", side
        )
        cross_pairs = cross_pairs.join(members, ["tree", f"{side}_page"])
    return self_pairs.unionByName(cross_pairs.select("left", "right")).mapInArrow(
        partial(_link_pages, max_distance=max_distance), "source long, target long"
    )


def _tree_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any pair within the distance matches under at least one."""
    for matching_blocks in range(1, MAX_AGREEING_BLOCKS + 1):
        block_count = max_distance + matching_blocks
        if fingerprint_count <= TREE_SIZE << 64 * matching_blocks // block_count:
            break
    bounds = [1 << 64 * block // block_count for block in range(block_count + 1)]
    block_masks = [high - low for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(block_masks, matching_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_pages(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Sort each tree by Gray rank and materialize it as pages. Large trees span partitions."""
    ranked = fingerprints.select("fingerprint", F.col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    tree_ids = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = ranked.withColumn("tree", F.explode(F.array(*tree_ids)))
    return materialize(
        entries.repartitionByRange("tree", "rank")
        .sortWithinPartitions("tree", "rank")
        .mapInArrow(
            partial(_split_into_pages, page_size=PAGE_SIZE),
            "tree long, page long, ones long, zeros long, members array<long>",
        )
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted entries into pages at tree boundaries and every `page_size` rows.

    A page's ID is the rank of its first entry.
    """

    def to_pages(entries: pa.RecordBatch) -> pa.RecordBatch:
        members = entries["fingerprint"].to_numpy()
        offsets = run_offsets(entries["tree"].to_numpy())
        starts = offsets[:-1]
        return pa.record_batch(
            {
                "tree": entries["tree"].take(starts),
                "page": entries["rank"].take(starts),
                "ones": np.bitwise_and.reduceat(members, starts),
                "zeros": np.bitwise_and.reduceat(~members, starts),
                "members": pa.ListArray.from_arrays(offsets, members),
            }
        )

    buffer = None
    for batch in batches:
        buffer = pa.concat_batches([buffer, batch]) if buffer else batch
        while len(buffer) >= page_size:
            yield to_pages(buffer[:page_size])
            buffer = buffer[page_size:]
    if buffer:
        yield to_pages(buffer)


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the pairs of distinct pages in each tree that remain after bit-pattern pruning."""
    page_index = F.row_number().over(Window.partitionBy("tree").orderBy("page")) - 1
    leaves, metrics = materialize_with_metrics(
        pages.select("tree", "page", "ones", "zeros", page_index.alias("place")),
        last=F.max("place"),
    )
    # Pages per node at each level, from the root's children down to single pages.
    spans = [1]
    while spans[0] * FANOUT <= (metrics["last"] or 0):
        spans.insert(0, spans[0] * FANOUT)
    min_distance = F.expr(
        "bit_count(left_ones & right_zeros | left_zeros & right_ones)"
    )

    pairs = leaves.filter("place = 1").selectExpr(
        "tree", "0 AS left_node", "0 AS right_node"
    )
    for span in spans:
        nodes = (
            leaves.groupBy("tree", F.floor(F.col("place") / span).alias("node"))
            .agg(
                F.min("page").alias("page"),
                F.bit_and("ones").alias("ones"),
                F.bit_and("zeros").alias("zeros"),
            )
            .withColumn("parent", F.floor(F.col("node") / FANOUT))
        )
        pairs = pairs.selectExpr(
            "tree", "left_node AS left_parent", "right_node AS right_parent"
        )
        for side in ("left", "right"):
            children = nodes.toDF(
                "tree", *[f"{side}_{name}" for name in nodes.columns[1:]]
            )
            pairs = pairs.join(children, ["tree", f"{side}_parent"])
        pairs = pairs.filter("left_node <= right_node").filter(
            min_distance <= max_distance
        )
    return pairs.filter("left_node < right_node").select(
        "tree", "left_page", "right_page"
    )


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield union-find forest edges per page pair. An empty `right` means a self-join of `left`."""
    for batch in batches:
        sources, targets = [], []
        for left, right in zip(batch["left"], batch["right"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            members = np.concatenate([left, right])
            roots = np.arange(len(members))
            candidates, offset = (right, len(left)) if len(right) else (left, 0)
            for left_idx, right_idx in _find_pairs_within_distance(
                left, candidates, max_distance
            ):
                _union_groups(roots, left_idx, right_idx + offset)
            is_non_root = members[roots] != members
            sources.append(members[is_non_root])
            targets.append(members[roots[is_non_root]])
        yield pa.record_batch(
            {"source": np.concatenate(sources), "target": np.concatenate(targets)}
        )


def _find_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of pairs within the distance, traversing both page trees in bounded chunks."""
    levels = [(left, ~left, right, ~right)]
    while max(map(len, levels[-1])) > FANOUT:
        levels.append(
            [
                np.bitwise_and.reduceat(bits, np.arange(0, len(bits), FANOUT))
                for bits in levels[-1]
            ]
        )
    child_offsets = np.arange(FANOUT)
    root = np.zeros(1, np.intp)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        level, left_parents, right_parents = stack.pop()
        left_ones, left_zeros, right_ones, right_zeros = levels[level]
        left_idx = (left_parents * FANOUT)[:, None, None] + child_offsets[:, None]
        right_idx = (right_parents * FANOUT)[:, None, None] + child_offsets
        conflicts = left_ones.take(left_idx, mode="clip") & right_zeros.take(
            right_idx, mode="clip"
        )
        conflicts |= left_zeros.take(left_idx, mode="clip") & right_ones.take(
            right_idx, mode="clip"
        )
        is_candidate = np.bitwise_count(conflicts.view(np.uint64)) <= max_distance
        is_candidate &= (left_idx < len(left_ones)) & (right_idx < len(right_ones))
        if right is left:
            is_candidate &= left_idx <= right_idx
        pair, row, column = np.nonzero(is_candidate)
        left_idx = left_idx[pair, row, 0]
        right_idx = right_idx[pair, 0, column]
        if level == 0:
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), NODE_PAIRS_PER_STEP):
            chunk = slice(start, start + NODE_PAIRS_PER_STEP)
            stack.append((level - 1, left_idx[chunk], right_idx[chunk]))


def _union_groups(roots: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> None:
    """Union the sets of each (`nodes[i]`, `other[i]`) pair in place, with full path compression."""
    while (is_disjoint := roots[nodes] != roots[other]).any():
        nodes = roots[nodes[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(nodes, other), np.minimum(nodes, other))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
