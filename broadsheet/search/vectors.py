"""Exact top-k search by dot product or cosine similarity for tables of query vectors.

Candidates that fit in one shard are scored directly. Larger sets are partitioned into cells of
similar vectors and searched in two passes. The first probes each query's most promising cell to get
a lower bound on its k-th best score. The second probes only cells whose bounding box can meet that
threshold. For low-dimensional latent factors, that is a few cells regardless of the total. Within a
task, candidates are scored in descending norm order, and a query terminates early once the norms
are too small to meet its threshold (Teflioudi et al., 2015). At around a hundred dimensions neither
bound prunes much, so high-dimensional queries use a full scan instead of being replicated to nearly
every cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from broadsheet.frames import (
    collect_bounded,
    extend_schema,
    split_batches,
    materialize,
    to_list_array,
    to_matrix,
)
from broadsheet.functions.hashing import seeded_uniform
from broadsheet.functions.numeric import is_nonzero, unit_vector
from broadsheet.operators.relational import lookup, top_k
from broadsheet.schemas import DEFAULT_SEED
from broadsheet.search.cell_tree import (
    CellBounds,
    CellTree,
    CellProbes,
    compute_norms,
    to_direction_and_norm,
)
from broadsheet.search.tiles import (
    DEFAULT_TILING,
    SCORES_PER_CHUNK,
    Hits,
    PartitionedInput,
    TilingConfig,
    find_top_k_matches,
    partition_queries,
    leading_scores,
    meets_threshold,
    positions_within_groups,
    rank_matches,
    scan_matches,
    exclude_self_matches,
)

_SAMPLE_PER_CELL = 32
# In higher dimensions a query probes most cells, so small cells would only increase replication.
_MAX_AXES_FOR_SMALL_CELLS = 12
_MIN_AXES_FOR_SCAN = 50
# Caps cells * dimensions, which bounds the size of the sample, the tree and its bounding boxes.
_MAX_TREE_VALUES = 2**19
_ROUTING_VALUES_PER_CHUNK = 2**23
# A norm bucket holds all vectors with at least this fraction of its maximum norm, subject to a
# minimum row count.
_BAND_LENGTH_SHARE, _FIRST_BAND_ROWS = 0.8, 256

# Selects the cells to probe for a batch of queries, given their points and their rows.
Router = Callable[[np.ndarray, pa.RecordBatch], CellProbes]


class ApproximationConfig(NamedTuple):
    """Accuracy settings for approximate search.

    A query first searches its ``probes`` most promising cells. It searches others only as needed to
    make its top ``k - n_unproven`` results exact; the last ``n_unproven`` may miss better matches.
    """

    probes: int
    n_unproven: int


_EXACT = ApproximationConfig(probes=1, n_unproven=0)


class VectorIndex:
    """Candidates (match_id, vector), materialized and partitioned for reuse across searches."""

    def __init__(
        self, candidates: DataFrame, tiling: TilingConfig = DEFAULT_TILING
    ) -> None:
        self._offered = PartitionedInput.of(candidates.select("match_id", "vector"))
        self._tiling = tiling
        self._cells: tuple[PartitionedInput, CellBounds] | None = None
        self._n_copies_dealt = 0

    def nearest(
        self, queries: DataFrame, allowance: ApproximationConfig | None = None
    ) -> DataFrame:
        """Find each query's top ``k`` candidates by dot product.

        Queries have query_id, k and vector. Returns query_id, k, match_id, score and rank.
        Approximate search uses the cell index even for small candidate sets.
        """
        initial_threshold = lit(-math.inf).alias("floor")
        query_input = PartitionedInput.of(
            queries.select("query_id", "k", "vector", initial_threshold).filter(
                col("k") > 0
            )
        )
        max_unindexed_rows = 0 if allowance else self._tiling.shard_rows
        if self._offered.n_rows <= max_unindexed_rows or not query_input.n_rows:
            return find_top_k_matches(
                query_input, self._offered, ["query_id"], _score_by_dot, self._tiling
            )
        if not allowance and len(query_input.rows.first().vector) >= _MIN_AXES_FOR_SCAN:
            partitioned = partition_queries(
                query_input.rows, ["query_id"], query_input.n_rows, self._tiling
            )
            return scan_matches(
                partitioned, self._offered, ["query_id"], _score_by_dot, self._tiling
            )

        def search(distinct_queries: DataFrame) -> DataFrame:
            matches = _search_cells(
                distinct_queries, *cells, allowance or _EXACT, self._tiling
            )
            return rank_matches(matches, ["query_id"], query_input.deepest)

        cells = self._cells_for(query_input.deepest)
        return _search_distinct_vectors(query_input.rows, search)

    def _cells_for(self, max_k: int) -> tuple[PartitionedInput, CellBounds]:
        """Return the cached cell index, rebuilding it if it was built for a smaller ``max_k``.

        No split can separate duplicate vectors, but only their ``max_k`` lowest ids can rank, so
        the rest are dropped.
        """
        if max_k > self._n_copies_dealt:
            candidates = top_k(
                self._offered.rows, ["vector"], ["match_id"], max_k
            ).drop("rank")
            self._cells = _partition_into_cells(
                PartitionedInput.of(candidates), self._tiling
            )
            self._n_copies_dealt = max_k
        return self._cells


def nearest_by_cosine(
    vectors: DataFrame,
    key: str,
    asking: DataFrame | int,
    *,
    include_self: bool = False,
    allowance: ApproximationConfig | None = None,
    tiling: TilingConfig = DEFAULT_TILING,
) -> DataFrame:
    """Find nearest neighbours by cosine similarity within a table of ``key`` and ``factors``.

    ``asking`` is either a single ``k`` for all rows, or a table of ``key`` and ``k``. Zero vectors
    are excluded from both queries and candidates. Returns the key, rank, match_id and similarity.
    """
    normalized = vectors.filter(is_nonzero("factors")).select(
        key, unit_vector("factors").alias("vector")
    )
    if isinstance(asking, int):
        queries = normalized.withColumn("k", lit(asking))
    else:
        queries = normalized.join(asking, key)
    search_k = col("k").cast("bigint") + (0 if include_self else 1)
    matches = VectorIndex(
        normalized.withColumnRenamed(key, "match_id"), tiling
    ).nearest(
        queries.select(col(key).alias("query_id"), search_k.alias("k"), "vector"),
        allowance,
    )
    return (matches if include_self else exclude_self_matches(matches)).select(
        col("query_id").alias(key), "rank", "match_id", col("score").alias("similarity")
    )


def _extract_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["vector"], len(batch["vector"][0]))


def _iter_norm_buckets(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate buckets in descending norm order, with each query's score upper bound.

    The minimum bucket size doubles each time. High-dimensional vectors use a single bucket because
    the product of their norms is too loose a bound for pruning.
    """
    if candidates.shape[1] >= _MAX_AXES_FOR_SMALL_CELLS:
        yield np.arange(len(candidates)), np.full(len(queries), np.inf)
        return
    query_norms = compute_norms(queries)
    candidate_norms = compute_norms(candidates)
    remaining = np.argsort(-candidate_norms)
    min_rows = _FIRST_BAND_ROWS
    while len(remaining):
        max_norm = candidate_norms[remaining[0]]
        n_in_range = np.count_nonzero(
            candidate_norms[remaining] >= _BAND_LENGTH_SHARE * max_norm
        )
        bucket, remaining = np.split(remaining, [max(n_in_range, min_rows)])
        yield np.sort(bucket), query_norms * max_norm
        min_rows *= 2


def _update_score_thresholds(
    thresholds: np.ndarray, k_per_query: np.ndarray, hits: Hits
) -> None:
    """Raise thresholds in place to the k-th best score for each query with at least k hits."""
    query_idx, _, scores = hits
    order = np.lexsort((-scores, query_idx))
    kth_idx = order[
        positions_within_groups(query_idx[order]) + 1 == k_per_query[query_idx[order]]
    ]
    np.maximum.at(thresholds, query_idx[kth_idx], scores[kth_idx])


def _score_by_dot(asking: pa.Table, offered: pa.Table) -> Iterator[Hits]:
    """Yield each query's top candidates by dot product that meet its ``floor`` threshold.

    A dot product never exceeds the product of the two norms, so queries can skip low-norm buckets.
    """
    queries = _extract_vectors(asking)
    candidates = _extract_vectors(offered)
    k_per_query = asking["k"].to_numpy()
    thresholds = asking["floor"].to_numpy().copy()
    for bucket, upper_bounds in _iter_norm_buckets(queries, candidates):
        active_idx = np.flatnonzero(meets_threshold(upper_bounds, thresholds))
        bucket_matrix = np.ascontiguousarray(candidates[bucket].T)
        chunk_size = max(1, SCORES_PER_CHUNK // len(bucket))
        for start in range(0, len(active_idx), chunk_size):
            chunk = active_idx[start : start + chunk_size]
            rows, columns, scores = leading_scores(
                queries[chunk] @ bucket_matrix, k_per_query[chunk].max()
            )
            eligible = meets_threshold(scores, thresholds[chunk[rows]])
            hits = chunk[rows[eligible]], bucket[columns[eligible]], scores[eligible]
            if len(bucket) < len(candidates):
                _update_score_thresholds(thresholds, k_per_query, hits)
            yield hits


def _search_distinct_vectors(
    queries: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Search deduplicated queries to avoid cell skew, then join results back to the duplicates."""
    distinct_queries = materialize(
        queries.groupBy("vector", "k", "floor").agg(
            F.min("query_id").alias("query_id"), count("*").alias("n_copies")
        )
    )
    matches = search(distinct_queries.drop("n_copies"))
    if distinct_queries.agg(F.max("n_copies")).first()[0] == 1:
        return matches
    matches = materialize(matches)
    canonical_queries = distinct_queries.filter(col("n_copies") > 1).select(
        "vector", "k", col("query_id").alias("stand_in")
    )
    duplicates = lookup(queries, canonical_queries, ["vector", "k"]).select(
        "query_id", "stand_in"
    )
    duplicate_matches = lookup(
        duplicates.filter(col("query_id") != col("stand_in")),
        matches.withColumnRenamed("query_id", "stand_in"),
        ["stand_in"],
    )
    return matches.unionByName(duplicate_matches.drop("stand_in"))


def _search_cells(
    queries: DataFrame,
    offered: PartitionedInput,
    bounds: CellBounds,
    allowance: ApproximationConfig,
    tiling: TilingConfig,
) -> DataFrame:
    """Run both search passes and return the union of their matches, without re-ranking."""

    def select_initial_cells(points: np.ndarray, _: pa.RecordBatch) -> CellProbes:
        return bounds.most_promising(points, allowance.probes)

    def select_remaining_cells(points: np.ndarray, batch: pa.RecordBatch) -> CellProbes:
        query_idx, cells = bounds.reaching(points, batch["floor"].to_numpy())
        probed_query_idx, probed_cells = select_initial_cells(points, batch)
        is_new = ~np.isin(
            cells * len(points) + query_idx,
            probed_cells * len(points) + probed_query_idx,
        )
        return query_idx[is_new], cells[is_new]

    def search(df: DataFrame, router: Router) -> DataFrame:
        routed_queries = PartitionedInput.of(_route(df, router, bounds))
        return find_top_k_matches(
            routed_queries, offered, ["query_id"], _score_by_dot, tiling
        )

    first_pass = materialize(search(queries, select_initial_cells))
    cutoff_matches = first_pass.filter(col("rank") == col("k") - allowance.n_unproven)
    with_scores = queries.join(
        cutoff_matches.select("query_id", "score"), "query_id", "left"
    )
    with_thresholds = with_scores.withColumn("floor", coalesce("score", "floor")).drop(
        "score"
    )
    return first_pass.unionByName(search(with_thresholds, select_remaining_cells))


def _partition_into_cells(
    candidates: PartitionedInput, tiling: TilingConfig
) -> tuple[PartitionedInput, CellBounds]:
    df = candidates.rows.drop("cell")
    n_axes = len(df.first().vector) + 1
    cell_rows = (
        tiling.cell_rows if n_axes <= _MAX_AXES_FOR_SMALL_CELLS else tiling.shard_rows
    )
    n_cells = min(candidates.n_rows / cell_rows, _MAX_TREE_VALUES / n_axes / 2)
    depth = max(1, math.ceil(math.log2(n_cells)))
    n_sample = _SAMPLE_PER_CELL * 2**depth
    in_sample = (
        seeded_uniform(DEFAULT_SEED, "cells", "match_id") < n_sample / candidates.n_rows
    )
    sample = collect_bounded(
        df.filter(in_sample).select("vector"), 4 * n_sample, "sampled vectors"
    )
    tree = CellTree.fit(
        to_direction_and_norm(to_matrix(sample["vector"], n_axes - 1)), depth
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_direction_and_norm(_extract_vectors(batch))
            cells = pa.array(tree.cells_of(points), pa.int32())
            yield batch.append_column("cell", cells).append_column(
                "point", to_list_array(points)
            )

    partitioned = PartitionedInput.of(
        df.mapInArrow(assign_cells, extend_schema(df, "cell int, point array<double>"))
    )
    axes = [col("point")[axis] for axis in range(n_axes)]
    boxes = (
        partitioned.rows.groupBy("cell")
        .agg(
            array(*map(F.min, axes)).alias("low"),
            array(*map(F.max, axes)).alias("high"),
        )
        .toArrow()
    )
    corners = to_matrix(boxes["low"], n_axes), to_matrix(boxes["high"], n_axes)
    bounds = CellBounds.around(depth, boxes["cell"].to_numpy(), *corners)
    return PartitionedInput(partitioned.rows.drop("point"), partitioned.sizes), bounds


def _route(queries: DataFrame, router: Router, bounds: CellBounds) -> DataFrame:
    """Expand each query into one row per cell to probe."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, _ROUTING_VALUES_PER_CHUNK // bounds.low.size
        ):
            query_idx, cells = router(
                to_direction_and_norm(_extract_vectors(batch)), batch
            )
            yield batch.take(query_idx).append_column(
                "cell", pa.array(cells, pa.int32())
            )

    return queries.mapInArrow(route_batches, extend_schema(queries, "cell int"))
