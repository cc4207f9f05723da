"""Approximate nearest neighbour search by Euclidean distance, using multi-probe p-stable LSH.

Buckets are hash-partitioned into *cells*, the unit of work. A query is sent once to each cell that
contains a bucket it probes, and is compared only with the vectors in those buckets. The top
candidates from every cell and table are merged and ranked by exact distance. A cell with too many
vectors or queries is split into a grid of blocks, which bounds task size without truncating buckets.

Input DataFrames have `vec_id` and `embedding` columns. A row is ignored if its id is null, or its
vector is null, zero, of a different dimension than the index, or has a null or non-finite component.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.batches import run_offsets
from shelfline.llm.stable_hashing import HashTables, tune_tables
from shelfline.scratch import materialize

CELL_ROWS = 8192
# One probe costs about as much as comparing this many vectors, which limits probes in small tables.
ROWS_PER_PROBE = 16
QUERIES_PER_STEP = 256
# Cells are assigned from the middle bits of the bucket id, which depend on every slot.
_CELL_SHIFT = 24
# Upper bound on the relative rounding error of a squared distance computed by matrix product.
_ROUNDING_TOLERANCE = 1e-12


class VectorIndex(NamedTuple):
    """LSH index for top-`k` search. `rows` holds each vector and its `buckets`, one per table."""

    rows: DataFrame
    tables: HashTables
    cells_per_table: int
    k: int


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    tables: int = 4,
    max_probes: int = 256,
    num_sample_queries: int = 256,
) -> VectorIndex:
    """Build an index over all valid vectors of the most common dimension.

    The hash tables are tuned to reach `recall` on `num_sample_queries` sampled rows, whose exact
    neighbours are found with one full scan. Duplicate vectors keep only their k + 1 smallest ids:
    ties are broken by the smaller id, so no other id can appear in a result.
    """
    duplicate_window = Window.partitionBy("embedding").orderBy("vec_id")
    rows = materialize(
        _filter_valid_vectors(vectors)
        .withColumn("copy", F.dense_rank().over(duplicate_window))
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )
    length_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    dimension, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    rows = rows.filter(F.size("embedding") == dimension)

    sample = rows.orderBy(F.xxhash64("vec_id")).limit(num_sample_queries).toArrow()
    ground_truth = _scan(rows, sample, dimension, k).toArrow()
    probes = min(max_probes, count // (tables * ROWS_PER_PROBE) + 1)
    queries = _to_matrix(sample["embedding"], dimension)[
        ground_truth["query_id"].to_numpy()
    ]
    lsh = tune_tables(
        queries,
        _to_matrix(ground_truth["embedding"], dimension),
        tables,
        probes,
        recall,
    )

    @F.arrow_udf("array<long>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        buckets, _ = lsh.locate(_to_matrix(embeddings, dimension))
        return pa.array(list(buckets), pa.list_(pa.int64()))

    indexed = materialize(rows.withColumn("buckets", assign_buckets("embedding")))
    return VectorIndex(indexed, lsh, max(math.ceil(count / CELL_ROWS), 1), k)


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return the approximate k nearest neighbours of each query.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the distance). Ties
    are broken by the smaller id, and the query's own id is excluded. A query with fewer than k
    candidates in its buckets falls back to a full scan. Duplicate rows count once, and an id with
    several vectors is scored by its minimum distance.
    """
    dimension = index.tables.directions.shape[2]
    queries = _filter_valid_vectors(queries).filter(F.size("embedding") == dimension)
    probes = queries.mapInArrow(
        partial(
            _plan_probes, tables=index.tables, cells_per_table=index.cells_per_table
        ),
        f"{queries.schema.toDDL()}, cell long, buckets array<long>",
    )
    results = materialize(_search_cells(index, probes))
    complete_ids = results.filter(F.col("rank") == index.k).select(
        F.col("query_id").alias("vec_id")
    )
    incomplete_queries = materialize(queries.join(complete_ids, "vec_id", "left_anti"))
    if incomplete_queries.isEmpty():
        return results
    first_table_cells = F.sequence(
        F.lit(0), F.lit(index.cells_per_table - 1).cast("long")
    )
    full_scan_probes = incomplete_queries.select(
        "*",
        F.explode(first_table_cells).alias("cell"),
        F.lit(None).cast("array<long>").alias("buckets"),
    )
    return _merge_top_k(
        results.unionByName(_search_cells(index, full_scan_probes)), index.k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    merged = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return _rank_top_k(merged, k).select("query_id", "rank", "vec_id", "score")


def _scan(rows: DataFrame, queries: pa.Table, dimension: int, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries by brute force.

    The result includes the neighbours' vectors. `query_id` is the row index in `queries`.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(len(queries)), np.arange(len(batch)))]
            query_idx, member_idx, scores = _find_k_nearest(
                queries, batch, all_pairs, dimension, k
            )
            yield batch.take(member_idx).append_column(
                "query_id", query_idx
            ).append_column("score", scores)

    schema = f"{rows.schema.toDDL()}, query_id long, score double"
    return _rank_top_k(rows.mapInArrow(search_batches, schema), k)


def _search_cells(index: VectorIndex, probes: DataFrame) -> DataFrame:
    """Return each query's top k from its probed cells. Null `buckets` scans the whole cell."""
    num_cells = index.cells_per_table
    k = index.k
    dimension = index.tables.directions.shape[2]
    cell = F.col("table") * num_cells + F.pmod(
        F.shiftright("bucket", _CELL_SHIFT), num_cells
    )
    members = index.rows.select(
        "vec_id", "embedding", F.posexplode("buckets").alias("table", "bucket")
    ).select("vec_id", "embedding", "bucket", cell.alias("cell"))
    probes = materialize(probes)

    def count_blocks(rows: DataFrame, axis: str) -> DataFrame:
        block_counts = rows.groupBy("cell").agg(
            F.ceil(F.count("*") / (2 * CELL_ROWS)).alias(axis)
        )
        return block_counts.filter(F.col(axis) > 1)

    grids = materialize(
        count_blocks(members, "across").join(
            count_blocks(probes, "down"), "cell", "full"
        )
    )

    def assign_blocks(rows: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        """Hash each row to one block on `salt_axis` and replicate it along `replica_axis`."""
        rows = rows.join(grids, "cell", "left").fillna(1, [salt_axis, replica_axis])
        all_blocks: Column = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        return rows.withColumn(
            salt_axis, F.pmod(F.xxhash64("vec_id"), F.col(salt_axis))
        ).withColumn(replica_axis, all_blocks)

    def search_block(members: pa.Table, probes: pa.Table) -> pa.Table:
        query_idx, member_idx, scores = _find_k_nearest(
            probes, members, _match_probes_to_buckets(members, probes), dimension, k
        )
        ids = {
            "query_id": probes["vec_id"].take(query_idx),
            "vec_id": members["vec_id"].take(member_idx),
        }
        return pa.table({**ids, "score": scores})

    block_keys = ["cell", "across", "down"]
    blocks = assign_blocks(members, "across", "down").groupBy(block_keys)
    blocks = blocks.cogroup(assign_blocks(probes, "down", "across").groupBy(block_keys))
    return _merge_top_k(
        blocks.applyInArrow(search_block, "query_id long, vec_id long, score double"), k
    )


def _plan_probes(
    batches: Iterator[pa.RecordBatch], tables: HashTables, cells_per_table: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, listing the buckets to probe in priority order."""
    table_count, _, dimension = tables.directions.shape
    cell_offsets = np.arange(table_count)[:, None] * cells_per_table
    for batch in batches:
        for start in range(0, len(batch), QUERIES_PER_STEP):
            queries = batch[start : start + QUERIES_PER_STEP]
            probes = tables.probe_sequences(_to_matrix(queries["embedding"], dimension))
            cells = (cell_offsets + (probes >> _CELL_SHIFT) % cells_per_table).ravel()
            query_idx = np.arange(len(queries)).repeat(probes[0].size)
            order = np.lexsort((cells, query_idx))
            offsets = run_offsets(query_idx[order], cells[order])
            first_idx = order[offsets[:-1]]
            buckets = pa.ListArray.from_arrays(offsets, probes.ravel()[order])
            query_cells = queries.take(query_idx[first_idx]).append_column(
                "cell", cells[first_idx]
            )
            yield query_cells.append_column("buckets", buckets)


def _match_probes_to_buckets(
    members: pa.Table, probes: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the matching row indices of `probes` and `members` for each probed bucket."""
    member_buckets = members["bucket"].to_numpy()
    yield np.flatnonzero(probes["buckets"].is_null()), np.arange(len(member_buckets))
    bucket_lists = probes["buckets"].combine_chunks()
    probed_buckets = bucket_lists.flatten().to_numpy()
    query_idx = pc.list_parent_indices(bucket_lists).to_numpy()
    shared_buckets = np.intersect1d(member_buckets, probed_buckets)

    def group_by_bucket(buckets: np.ndarray) -> list[np.ndarray]:
        indices = np.flatnonzero(np.isin(buckets, shared_buckets))
        indices = indices[np.argsort(buckets[indices])]
        return np.split(indices, run_offsets(buckets[indices])[1:-1])

    for probe_idx, member_idx in zip(
        group_by_bucket(probed_buckets), group_by_bucket(member_buckets)
    ):
        yield query_idx[probe_idx], member_idx


def _find_k_nearest(
    queries: pa.Table,
    members: pa.Table,
    meetings: Iterable[tuple[np.ndarray, np.ndarray]],
    dimension: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, member indices and distances for each query's k nearest candidates.

    `meetings` yields the groups of (query indices, member indices) to compare. Matrix products
    shortlist the pairs that could be in the top k, allowing for rounding error. The shortlist is
    then re-ranked by distances computed directly from the vector differences.
    """
    query_vecs, member_vecs = (
        _to_matrix(table["embedding"], dimension) for table in (queries, members)
    )
    query_ids = queries["vec_id"].to_numpy()
    member_ids = members["vec_id"].to_numpy()
    query_sq_norms = (query_vecs**2).sum(axis=1)
    member_sq_norms = (member_vecs**2).sum(axis=1)
    top_k_bounds = np.full((len(query_vecs), k), np.inf)
    shortlist = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
    for query_group, member_group in meetings:
        for start in range(0, len(query_group), QUERIES_PER_STEP):
            chunk = query_group[start : start + QUERIES_PER_STEP]
            sq_norms = query_sq_norms[chunk, None] + member_sq_norms[member_group]
            sq_dists = sq_norms - 2 * query_vecs[chunk] @ member_vecs[member_group].T
            not_self = query_ids[chunk, None] != member_ids[member_group]
            upper_bounds = np.where(
                not_self, sq_dists + sq_norms * _ROUNDING_TOLERANCE, np.inf
            )
            top_k_bounds[chunk] = np.partition(
                np.hstack([top_k_bounds[chunk], upper_bounds]), k - 1
            )[:, :k]
            row, column = np.nonzero(
                not_self
                & ~(
                    sq_dists - sq_norms * _ROUNDING_TOLERANCE > top_k_bounds[chunk, -1:]
                )
            )
            query_idx = chunk[row]
            member_idx = member_group[column]
            shortlist.append(
                (
                    query_idx,
                    member_idx,
                    np.linalg.norm(
                        query_vecs[query_idx] - member_vecs[member_idx], axis=1
                    ),
                )
            )
    query_idx, member_idx, scores = map(np.concatenate, zip(*shortlist))
    order = np.lexsort((member_ids[member_idx], scores, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return query_idx[top_k], member_idx[top_k], scores[top_k]


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimension)
