"""Distributed execution shared by all top-k searches.

Candidates are partitioned into cells, and each query is routed to the cells that may contain its
matches. Each cell is split into tiles, which pair a bounded query slice with a bounded candidate
shard. A task scores one tile in numpy and emits at most k matches per query, so the cross product
is never materialized as Spark rows, nothing is broadcast, and a skewed cell just gets more tiles.

When every query must be scored against every candidate, replicating both into tiles would shuffle
their product. A scan instead keeps each slice in its task and reads the materialized shards
sequentially.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from broadsheet.frames import (
    arrow_rdd_to_df,
    to_arrow_chunks,
    materialize,
    materialize_rdd,
    task_count,
)
from broadsheet.functions.numeric import TIE_EPSILON, TIE_SCALE, long_array, tie_key

# Scores within this margin of each other may still tie.
TIE_MARGIN = 2 / TIE_SCALE
# Number of scores a task holds at a time, sized to fit in the CPU cache.
SCORES_PER_CHUNK = 2**19

_TASKS_PER_CORE = 8
_MIN_COLUMN_GROUPS = 256
_MAX_RANK = 2**31 - 1
# Kept small because the seed rows a slice fetches are many times larger than their ids.
_SEED_PACKET_BYTES = 2**22

# Parallel arrays of query indices, candidate indices and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
# Yields hits that include each query's top k among candidates sorted by id. It may omit hits that
# do not exceed the query's ``to_beat``, a score already reached by k candidates with lower ids.
Scorer = Callable[[pa.Table, pa.Table], Iterator[Hits]]
# Takes queries and the candidates referenced by their ``seeds``, and yields slices ready to score.
Seeder = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


@dataclass(frozen=True)
class TilingConfig:
    """Row limits that bound per-task memory. They do not affect exact search results."""

    shard_rows: int = 50_000
    slice_rows: int = 20_000
    cell_rows: int = 4_096


DEFAULT_TILING = TilingConfig()


class PartitionedInput(NamedTuple):
    """Materialized queries or candidates, with row counts per cell and the maximum ``k``."""

    rows: DataFrame
    sizes: dict[int, int]
    deepest: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> PartitionedInput:
        """Materialize ``df`` and count rows per cell. A missing ``cell`` column defaults to 0."""
        if "cell" not in df.columns:
            df = df.withColumn("cell", lit(0))
        materialized = materialize(df)
        k = F.max("k") if "k" in df.columns else lit(0)
        cell_stats = (
            materialized.groupBy("cell")
            .agg(F.count("*").alias("size"), k.alias("k"))
            .collect()
        )
        max_k = max((row.k for row in cell_stats), default=0)
        return cls(materialized, {row.cell: row.size for row in cell_stats}, max_k)

    @property
    def n_rows(self) -> int:
        """The total row count across all cells."""
        return sum(self.sizes.values())


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to the precision used for ranking."""
    return np.rint(scores * TIE_SCALE + TIE_EPSILON)


def meets_threshold(scores: np.ndarray, thresholds: np.ndarray | float) -> np.ndarray:
    """Check whether scores, or their upper bounds, could exceed or tie with their thresholds."""
    return scores + TIE_MARGIN * (1 + np.abs(scores)) >= thresholds


def positions_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group of equal values in a sorted array."""
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)


def _kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, -k, axis=1)[:, [-k]]


def leading_scores(scores: np.ndarray, k: int) -> Hits:
    """Select a small superset of each row's top ``k`` scores, breaking ties by lowest column.

    Entries of -inf are excluded. The k-th highest column-group maximum is a cheap lower bound on a
    row's top k; full selection runs only on rows where too many entries meet that bound.
    """
    n_rows, n_columns = scores.shape
    k = min(int(k), n_columns)
    n_groups = min(n_columns, max(_MIN_COLUMN_GROUPS, 4 * k))
    grouped = scores[:, : n_columns - n_columns % n_groups].reshape(
        n_rows, -1, n_groups
    )
    selected = scores >= _kth_highest(grouped.max(axis=1), k) - TIE_MARGIN
    if np.count_nonzero(selected) > 4 * k * n_rows:
        over_limit = np.count_nonzero(selected, axis=1) > 4 * k
        quantized = quantize_scores(scores[over_limit])
        kth_score = _kth_highest(quantized, k)
        tied = quantized == kth_score
        selected[over_limit] = (quantized > kth_score) | (
            tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= k)
        )
    rows, columns = np.divmod(np.flatnonzero(selected), n_columns)
    selected_scores = scores[rows, columns]
    is_valid = selected_scores > -np.inf
    return rows[is_valid], columns[is_valid], selected_scores[is_valid]


def rank_matches(
    matches: DataFrame, keys: Sequence[str], max_k: int = _MAX_RANK
) -> DataFrame:
    """Merge partial results into each query's top ``k``, breaking ties by lowest ``match_id``.

    Passing the largest ``k`` as ``max_k`` lets Spark apply the limit before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(tie_key("score").desc(), "match_id")
    ranked = matches.withColumn("rank", row_number().over(window))
    return ranked.filter((col("rank") <= max_k) & (col("rank") <= col("k")))


def exclude_self_matches(matches: DataFrame) -> DataFrame:
    """Drop self-matches and re-rank. The search must have requested one extra match per query."""
    non_self_matches = matches.filter(col("match_id") != col("query_id"))
    return rank_matches(non_self_matches.withColumn("k", col("k") - 1), ["query_id"])


def find_top_k_matches(
    queries: PartitionedInput,
    candidates: PartitionedInput,
    keys: Sequence[str],
    scorer: Scorer,
    tiling: TilingConfig,
) -> DataFrame:
    """Find each query's top ``k`` candidates within the cells it was routed to.

    Queries have ``keys`` and a positive ``k``; candidates have a ``match_id``. All other columns
    are passed to the ``scorer``. Returns the keys, k, match_id, score and rank.
    """

    def search_tile(query_slice: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("match_id")
        accumulator = _TopKAccumulator(query_slice, shard["match_id"].type)
        accumulator.meet(shard, scorer)
        return accumulator.table(keys)

    grid = _TileGrid(queries, candidates, tiling)
    tiles = grid.tile_queries(keys).cogroup(grid.tile_candidates())
    matches = tiles.applyInArrow(
        search_tile, _match_schema(queries.rows, candidates, keys)
    )
    return (
        matches
        if sum(grid.shards) <= 1
        else rank_matches(matches, keys, queries.deepest)
    )


def partition_queries(
    df: DataFrame, keys: Sequence[str], n_queries: int, tiling: TilingConfig
) -> DataFrame:
    """Repartition query rows by ``keys`` for a scan, sized for about ``n_queries`` queries."""
    return df.repartition(
        task_count(df.sparkSession, n_queries, tiling.slice_rows), *keys
    )


def scan_matches(
    queries: DataFrame,
    candidates: PartitionedInput,
    keys: Sequence[str],
    scorer: Scorer,
    tiling: TilingConfig,
    seeder: Seeder | None = None,
) -> DataFrame:
    """Find matches like ``find_top_k_matches``, but with a full scan of the candidates.

    Queries should already be partitioned by ``partition_queries``. They are not shuffled again, and
    candidates are shuffled only once. A task holds a query slice, one shard at a time and the
    running top k, and emits only final results. With a ``seeder``, it first scans the shards to
    fetch the candidates whose ids are in its queries' ``seeds``.
    """
    n_tasks = max(1, math.ceil(candidates.n_rows / tiling.shard_rows))
    range_partitioned = candidates.rows.drop("cell").repartitionByRange(
        n_tasks, "match_id"
    )
    shards = materialize_rdd(
        to_arrow_chunks(
            range_partitioned.sortWithinPartitions("match_id"), tiling.shard_rows
        )
    )
    n_shards = shards.count()

    def scan_partition(tiles: Iterator[tuple]) -> Iterator[pa.Table]:
        # Small slices arrive in batches, so several can be in progress at once.
        accumulators: dict[int, _TopKAccumulator] = {}
        for (pickled_slice, slice_no), (pickled_shard, _) in tiles:
            shard = pickle.loads(pickled_shard)
            if slice_no not in accumulators:
                accumulators[slice_no] = _TopKAccumulator(
                    pickle.loads(pickled_slice), shard["match_id"].type
                )
            accumulators[slice_no].meet(shard, scorer)
            if accumulators[slice_no].n_shards == n_shards:
                yield accumulators.pop(slice_no).table(keys)

    def fetch_seeds(tiles: Iterator[tuple]) -> Iterator[tuple[bytes, int]]:
        seeds_by_slice = defaultdict(list)
        slice_counter = count()
        for (pickled_slice, slice_no), (pickled_shard, _) in tiles:
            query_slice, shard = pickle.loads(pickled_slice), pickle.loads(
                pickled_shard
            )
            seed_ids = query_slice["seeds"].combine_chunks().flatten()
            seeds_by_slice[slice_no].append(
                shard.filter(pc.is_in(shard["match_id"], seed_ids))
            )
            if len(seeds_by_slice[slice_no]) == n_shards:
                seeds = pa.concat_tables(seeds_by_slice.pop(slice_no)).combine_chunks()
                yield from (
                    (pickle.dumps(seeded), next(slice_counter))
                    for seeded in seeder(query_slice, seeds)
                )

    coalesced_shards = shards.coalesce(1)
    if seeder:
        unseeded = to_arrow_chunks(queries, tiling.slice_rows, _SEED_PACKET_BYTES).rdd
        slices = unseeded.cartesian(coalesced_shards).mapPartitions(fetch_seeds)
    else:
        slices = to_arrow_chunks(queries, tiling.slice_rows).rdd
    tiles = slices.cartesian(coalesced_shards)
    schema = _match_schema(queries, candidates, keys)
    return arrow_rdd_to_df(
        queries.sparkSession, tiles.mapPartitions(scan_partition), schema
    )


def _match_schema(
    queries: DataFrame, candidates: PartitionedInput, keys: Sequence[str]
) -> StructType:
    fields = [*queries.select(*keys, "k").schema, candidates.rows.schema["match_id"]]
    return StructType(fields).add("score", "double").add("rank", "integer")


class _TopKAccumulator:
    """Running top-k matches for a query slice. Candidates must arrive in id order."""

    def __init__(self, query_slice: pa.Table, id_type: pa.DataType) -> None:
        self._asking = query_slice
        self._wanted = query_slice["k"].to_numpy()
        self._floors = np.full(query_slice.num_rows, -np.inf)
        self._queries = np.empty(0, np.int64)
        self._scores = np.empty(0)
        self._ids = pa.array([], id_type)
        self.n_shards = 0

    def meet(self, shard: pa.Table, scorer: Scorer) -> None:
        """Score a candidate shard and merge its hits into the running top k."""
        n_existing = len(self._ids)
        hits = [(self._queries, np.arange(n_existing), self._scores)]
        if self._asking.num_rows and shard.num_rows:
            query_slice = self._asking.append_column("to_beat", pa.array(self._floors))
            for query_idx, match_idx, scores in scorer(query_slice, shard):
                eligible = ~(scores < self._floors[query_idx])
                hits.append(
                    (
                        query_idx[eligible],
                        n_existing + match_idx[eligible],
                        scores[eligible],
                    )
                )
        query_idx, match_idx, scores = map(np.concatenate, zip(*hits, strict=True))
        order = np.lexsort((match_idx, -quantize_scores(scores), query_idx))
        remaining_slots = (
            self._wanted[query_idx[order]]
            - positions_within_groups(query_idx[order])
            - 1
        )
        top_idx = order[remaining_slots >= 0]
        kth_idx = order[remaining_slots == 0]
        self._floors[query_idx[kth_idx]] = scores[kth_idx]
        self._queries, self._scores = query_idx[top_idx], scores[top_idx]
        self._ids = pa.concat_arrays([self._ids, *shard["match_id"].chunks]).take(
            match_idx[top_idx]
        )
        self.n_shards += 1

    def table(self, keys: Sequence[str]) -> pa.Table:
        """Return the matches as a table of the keys, k, match_id, score and rank."""
        return (
            self._asking.select([*keys, "k"])
            .take(self._queries)
            .append_column("match_id", self._ids)
            .append_column("score", pa.array(self._scores))
            .append_column(
                "rank", pa.array(positions_within_groups(self._queries) + 1, pa.int32())
            )
        )


class _TileGrid:
    """Slice and shard counts per cell, and the tile id of each (slice, shard) pair."""

    def __init__(
        self,
        queries: PartitionedInput,
        candidates: PartitionedInput,
        tiling: TilingConfig,
    ) -> None:
        self._queries = queries.rows
        self._candidates = candidates.rows
        spark = queries.rows.sparkSession
        cores = spark.sparkContext.defaultParallelism
        cells = range(max([0, *queries.sizes, *candidates.sizes]) + 1)
        slice_rows = min(tiling.slice_rows, max(1, math.ceil(queries.n_rows / cores)))
        self.slices = [
            math.ceil(queries.sizes.get(cell, 0) / slice_rows) for cell in cells
        ]
        self.shards = [
            math.ceil(candidates.sizes.get(cell, 0) / tiling.shard_rows)
            for cell in cells
        ]
        tiles_per_cell = (self.slices[cell] * self.shards[cell] for cell in cells)
        *tile_offsets, n_tiles = accumulate(tiles_per_cell, initial=0)
        max_tasks = max(
            _TASKS_PER_CORE * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._n_tasks = max(1, min(n_tiles, max_tasks))
        self._first_tile, self._n_slices, self._n_shards = (
            long_array(values)[col("cell")]
            for values in (tile_offsets, self.slices, self.shards)
        )

    def tile_queries(self, keys: Sequence[str]) -> GroupedData:
        """Hash each query to one slice of its cell and replicate it for every shard."""
        return self._tile(
            self._queries,
            slice_no=pmod(xxhash64(*keys), self._n_slices),
            shard_no=explode(sequence(lit(0), self._n_shards - 1)),
        )

    def tile_candidates(self) -> GroupedData:
        """Hash each candidate to one shard of its cell and replicate it for every slice."""
        return self._tile(
            self._candidates,
            slice_no=explode(sequence(lit(0), self._n_slices - 1)),
            shard_no=pmod(xxhash64("match_id"), self._n_shards),
        )

    def _tile(self, df: DataFrame, slice_no: Column, shard_no: Column) -> GroupedData:
        tile_id = self._first_tile + col("_slice") * self._n_shards + col("_shard")
        # Re-alias the columns: Spark cannot disambiguate ones shared by both sides of a cogroup.
        columns = [col(name).alias(name) for name in df.columns if name != "cell"]
        return (
            df.filter(self._n_slices * self._n_shards > 0)
            .select("*", slice_no.alias("_slice"), shard_no.alias("_shard"))
            .select(*columns, tile_id.cast("int").alias("_tile"))
            .repartitionById(self._n_tasks, "_tile")
            .groupBy("_tile")
        )
