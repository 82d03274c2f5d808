"""Corpus-wide aggregation over word windows, without creating a Spark row per window.

Texts are hash-partitioned into small shards. Each shard pre-aggregates its windows, so even a
heavily skewed key is emitted only once per shard. The partial aggregates are packed by hash range,
or bucket. Each bucket merges them and returns the totals in the order received, so no per-window
position has to be shuffled. Finally, each shard is cogrouped with its totals. When the corpus is so
large that each packed row holds a single window, this degrades to a plain group-by and join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.llm.rows import BLOCK_BYTES
from broadsheet.llm.words import group_offsets

# Bytes of input text per bucket, or roughly a million distinct windows.
BUCKET_BYTES = 8 * 2**20

_PARTS_PER_CORE = 8
_MAX_UNFOLDED = 2**21


class Reduction(NamedTuple):
    """A reduce function and the dtypes used to shuffle tags and partial aggregates."""

    combine: np.ufunc
    tag_type: type
    subtotal_type: type


# 32-bit tags occasionally collide, which can only overestimate a count.
COUNT_AT_MOST = Reduction(np.add, np.uint32, np.uint32)
SMALLEST = Reduction(np.minimum, np.uint64, np.int64)


class AggregationRequest(NamedTuple):
    """A shard's keyed values and a callback that builds its output from the corpus-wide totals.

    A key's high bits select its bucket; the low bits of its tag identify it within that bucket.
    """

    keys: np.ndarray
    tags: np.ndarray
    values: np.ndarray
    conclude: Callable[[np.ndarray], Mapping[str, Any]]


def aggregate_across_shards(
    df: DataFrame,
    n_bytes: int,
    build_request: Callable[[pa.Table], AggregationRequest],
    reduction: Reduction,
    schema: str,
) -> DataFrame:
    """Aggregate values by key across all shards of ``df`` and return each shard's callback output.

    Duplicate rows count once. ``n_bytes`` is the total text size of the distinct rows.
    """
    min_partitions = _PARTS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(min_partitions, math.ceil(n_bytes / BUCKET_BYTES))
    shards = _deduplicate_into_shards(
        df, max(min_partitions, math.ceil(n_bytes / BLOCK_BYTES))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def preaggregate_shard(shard: pa.Table) -> pa.Table:
        request = build_request(shard)
        key_indices, subtotals = _reduce_by_key(request.keys, request.values, reduction)
        buckets = ((request.keys[key_indices] >> 32) * np.uint64(n_buckets)) >> 32
        buckets, counts = np.unique(buckets.astype(np.int64), return_counts=True)
        columns = {
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            "bucket": buckets,
            "tags": _pack(request.tags[key_indices].astype(reduction.tag_type), counts),
            "values": _pack(subtotals.astype(reduction.subtotal_type), counts),
        }
        return pa.table(columns)

    def finalise_shard(shard: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        request = build_request(shard)
        totals = _unpack(bucket_totals.sort_by("bucket")["totals"], np.int64)
        inverse_indices = np.unique(request.keys, return_inverse=True)[1]
        return pa.Table.from_pydict(
            request.conclude(totals[inverse_indices]), arrow_schema
        )

    bucket_totals = (
        shards.groupBy("shard")
        .applyInArrow(
            preaggregate_shard,
            "shard bigint, bucket bigint, tags binary, values binary",
        )
        .repartition("bucket")
        .withColumn("turn", explode(array(2 * col("bucket"), 2 * col("bucket") + 1)))
        .withColumn("values", when(col("turn") % 2 == 0, col("values")))
        .sortWithinPartitions("turn")
        .mapInArrow(
            lambda batches: _aggregate_bucket(batches, reduction),
            "shard bigint, bucket bigint, totals binary",
        )
    )
    return (
        shards.groupBy("shard")
        .cogroup(bucket_totals.groupBy("shard"))
        .applyInArrow(finalise_shard, schema)
    )


def _deduplicate_into_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Hash rows into shards, deduplicating map-side. Later grouping by shard reuses the shuffle."""
    shard = pmod(xxhash64(*df.columns), lit(n_shards)).alias("shard")
    row_sets = df.groupBy(shard).agg(collect_set(struct(*df.columns)).alias("rows"))
    return row_sets.select("shard", inline("rows"))


def _aggregate_bucket(
    batches: Iterable[pa.RecordBatch], reduction: Reduction
) -> Iterator[pa.RecordBatch]:
    """Stream each bucket twice, to compute and then look up totals. Only totals stay in memory."""
    for pass_id, pass_batches in groupby(_split_by_pass(batches), itemgetter(0)):
        pass_batches = map(itemgetter(1), pass_batches)
        if pass_id % 2 == 0:
            tags, totals = _total(pass_batches, reduction)
            continue
        for batch in pass_batches:
            tag_indices = np.searchsorted(
                tags, _unpack(batch["tags"], reduction.tag_type)
            )
            counts = pc.binary_length(batch["tags"]).to_numpy() // tags.itemsize
            packed_totals = _pack(totals[tag_indices], counts)
            yield batch.select(["shard", "bucket"]).append_column(
                "totals", packed_totals
            )


def _split_by_pass(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pass_ids, counts = np.unique(batch["turn"].to_numpy(), return_counts=True)
        for pass_id, offset, count in zip(
            pass_ids, group_offsets(counts), counts, strict=False
        ):
            yield pass_id, batch.slice(offset, count)


def _total(
    batches: Iterable[pa.RecordBatch], reduction: Reduction
) -> tuple[np.ndarray, np.ndarray]:
    def merge_partials(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        tags, values = map(np.concatenate, zip(*partials, strict=True))
        tag_indices, totals = _reduce_by_key(tags, values, reduction)
        return tags[tag_indices], totals

    partials, n_unmerged = [], 0
    for batch in batches:
        tags = _unpack(batch["tags"], reduction.tag_type)
        partials.append((tags, _unpack(batch["values"], reduction.subtotal_type)))
        n_unmerged += len(tags)
        if n_unmerged > _MAX_UNFOLDED:
            partials, n_unmerged = [merge_partials(partials)], 0
    return merge_partials(partials)


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, reduction: Reduction
) -> tuple[np.ndarray, np.ndarray]:
    """Return one input index and the reduced value per distinct key, in ascending key order."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), dtype=bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    group_starts = np.flatnonzero(is_first)
    return order[group_starts], reduction.combine.reduceat(
        values[order], group_starts, dtype=np.int64
    )


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (group_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def _unpack(packed: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)
