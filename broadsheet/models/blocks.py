"""Training data packed into NumPy blocks and cached on the executors between iterations.

Iterative solvers read the same rows up to hundreds of times with a small, changing model. A pass
over cached blocks is a single stage with no shuffle, query planning or row conversion, which is why
this module, like MLlib's own solvers, uses an RDD. If an executor is lost, its blocks are
recomputed from lineage.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from broadsheet.frames import task_count

Block = tuple
Result = TypeVar("Result")

_ROWS_PER_TASK = 16_000_000
# Approximate maximum number of partial results received by any task or by the driver.
_FAN_IN = 8


def add_arrays(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    """Add two lists of partial sums element-wise."""
    return [a + b for a, b in zip(left, right, strict=True)]


def pack_blocks(
    df: DataFrame, block_id: Column, n_tasks: int, pack: Callable[[pa.Table], Block]
) -> RDD:
    """Pack rows into one block per ``block_id``, distributed round-robin across partitions."""

    def pack_group(group: pa.Table) -> pa.Table:
        return pa.table({"packed": [pickle.dumps(pack(group))]})

    packed = (
        df.withColumn("_block", block_id.cast("int"))
        .repartitionById(n_tasks, "_block")
        .groupBy("_block")
        .applyInArrow(pack_group, "packed binary")
    )
    return packed.rdd.map(lambda row: pickle.loads(row.packed))


class Blocks:
    """Rows hash-partitioned by ``key`` into cached blocks of about ``rows_per_block`` rows.

    Each task returns a partial result. When those are large, ``min_rows_per_task`` limits
    parallelism so that transferring the results does not cost more than computing them.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Column | str,
        n_rows: int,
        rows_per_block: int,
        pack: Callable[[pa.Table], Block],
        min_rows_per_task: int = 1,
    ) -> None:
        self._spark = spark = df.sparkSession
        n_tasks = min(
            task_count(spark, n_rows, _ROWS_PER_TASK),
            math.ceil(n_rows / min_rows_per_task),
        )
        n_blocks = n_tasks * math.ceil(n_rows / n_tasks / rows_per_block)
        self._blocks = pack_blocks(
            df, pmod(xxhash64(key), lit(n_blocks)), n_tasks, pack
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._depth = max(1, math.ceil(math.log(n_tasks, _FAN_IN)))

    def reduce(
        self,
        map_func: Callable[[Block], Result],
        reduce_func: Callable[[Result, Result], Result] = add_arrays,
    ) -> Result:
        """Map each block and tree-reduce the results. Requires at least one block."""
        return self._blocks.map(map_func).treeReduce(reduce_func, self._depth)

    def to_frame(
        self, unpack: Callable[[Block], Iterable[tuple]], schema: StructType
    ) -> DataFrame:
        """Build a DataFrame by applying ``unpack`` to each block."""
        return self._spark.createDataFrame(
            self._blocks.flatMap(unpack), schema, verifySchema=False
        )

    def release(self) -> None:
        """Unpersist the blocks to free executor memory."""
        self._blocks.unpersist()
