"""Confidence-weighted ALS (Hu, Koren and Volinsky, 2008) on raw dwell time.

Each user and article is an independent least-squares problem, with ratings partitioned into blocks.
To handle skew, the ratings of a hot user or article are split across blocks, whose partial sums are
combined before solving. Block assignment depends only on the data and sums are computed in a fixed
order, so a given seed produces the same model on any cluster.

Joining each block to the vectors it needs shuffles about one vector per rating per iteration. To
avoid this, each task caches a few blocks, scans the other side's cached vectors and gathers the
ones it needs. A join is used instead if the data is small or a task would skip nearly all vectors.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    posexplode,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from broadsheet.frames import (
    arrow_rdd_to_df,
    split_batches,
    to_arrow_chunks,
    materialize,
    task_count,
    to_list_array,
    to_matrix,
)
from broadsheet.functions.hashing import seeded_vector
from broadsheet.models.als import Setting
from broadsheet.models.blocks import pack_blocks
from broadsheet.models.factors import Factors
from broadsheet.models.parts import kept
from broadsheet.operators.numbering import dense_ids
from broadsheet.operators.relational import lookup
from broadsheet.schemas import DEFAULT_SEED, USER_ARTICLE_KEY
from broadsheet.sources.output import Output

IMPLICIT_SETTING = Setting(n_factors=100, penalty=0.01)
IMPLICIT_ITERATIONS = 15

# A user or article with more ratings than this is divided into splits of about this size.
RATINGS_PER_SPLIT = 25_000

_RATINGS_PER_BLOCK = 100_000
_MIN_BLOCKS = 8
# Rows with a null id hold a partial Gram matrix of the other rows' vectors.
_VECTOR_SCHEMA = "id string, values array<double>"
_SOLUTION_SCHEMA = f"{_VECTOR_SCHEMA}, piece bigint"
_BLOCK_ORDER = [("block", "ascending"), ("id", "ascending"), ("other_id", "ascending")]
# Values gathered per task in the worst case, where every rating needs a different vector.
_GATHERED_VALUES_PER_TASK = 2**26
_VALUES_PER_CHUNK = 2**23
# Joining and shuffling one vector costs about as much as scanning this many cached vectors.
_MAX_READS_PER_RATING = 16
# Up to this many values (32 MB), a join costs less than the startup overhead of gathering.
_MAX_JOINED_VALUES = 2**22

# Block number, ids, split flag per id, start offset of each id's ratings, and all ratings.
_Problems = tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray]


def publish_indexes(ratings: DataFrame, output: Output) -> tuple[DataFrame, DataFrame]:
    """Index the rated users and articles from 0 in id order, and publish both mapping tables."""
    users = dense_ids(ratings, "user_id", "user_index", start=0)
    articles = dense_ids(ratings, "document_id", "article_index", start=0)
    return output.publish("user_index", users), output.publish(
        "article_index", articles
    )


def fit_implicit_als(
    ratings: DataFrame,
    output: Output,
    params: Setting = IMPLICIT_SETTING,
    n_iterations: int = IMPLICIT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> Factors:
    """Fit and publish factors, keyed by original id, for users and articles with a positive rating.

    A positively rated pair has preference 1 and confidence ``1 + rating``; every other pair has
    preference 0 and confidence 1.
    """
    if n_iterations < 1 or min(params.penalties) <= 0:
        raise ValueError("A fit needs at least one iteration and positive penalties.")
    ids = [col(key).cast("string") for key in USER_ARTICLE_KEY]
    positives = ratings.filter(col("rating") > 0).select(
        *ids, col("rating").cast("double")
    )
    user_blocks = _RatingBlocks(positives, *USER_ARTICLE_KEY)
    article_blocks = _RatingBlocks(positives, *USER_ARTICLE_KEY[::-1])
    articles = article_blocks.start(params.n_factors, seed)
    with closing(user_blocks), closing(article_blocks):
        for _ in range(n_iterations):
            users = user_blocks.solve(articles, params.n_factors, params.penalties[0])
            articles = article_blocks.solve(
                users, params.n_factors, params.penalties[1]
            )

    def to_factor_table(vectors: DataFrame, key: str) -> DataFrame:
        original_id = col("id").cast(ratings.schema[key].dataType).alias(key)
        return vectors.dropna(subset="id").select(
            original_id, col("values").alias("factors")
        )

    return Factors(
        output.publish("reader_factors", to_factor_table(users, "user_id")),
        output.publish("article_factors", to_factor_table(articles, "document_id")),
    )


class _RatingBlocks:
    """Ratings partitioned into blocks by user or by article."""

    def __init__(self, ratings: DataFrame, key: str, other_key: str) -> None:
        keyed_df = ratings.select(key, other_key, "rating").toDF(
            "id", "other_id", "rating"
        )
        self._sizes = materialize(keyed_df.groupBy("id").count())
        n_ratings, max_count = self._sizes.agg(F.sum("count"), F.max("count")).first()
        self._n_ratings = n_ratings or 0
        self._n_blocks = max(
            _MIN_BLOCKS, math.ceil(self._n_ratings / _RATINGS_PER_BLOCK)
        )
        self._has_pieces = (max_count or 0) > RATINGS_PER_SPLIT

        n_splits = ceil(col("count") / RATINGS_PER_SPLIT)
        salted_hash = F.hash("id") + pmod(xxhash64("other_id"), n_splits)
        self.ratings = materialize(
            lookup(keyed_df, self._sizes, ["id"]).select(
                *keyed_df.columns,
                pmod(salted_hash, lit(self._n_blocks)).alias("block"),
                (n_splits > 1).alias("is_piece"),
            )
        )
        other_ids = self.ratings.select("other_id").distinct()
        counts = other_ids.agg(count("*"), count_distinct(xxhash64("other_id")))
        self._n_others, self._n_hashes = counts.first()
        self._parts: RDD | None = None

    def close(self) -> None:
        """Unpersist the blocks cached on the executors."""
        if self._parts is not None:
            self._parts.unpersist()

    def start(self, rank: int, seed: int) -> DataFrame:
        """Initialize the factors with small random values."""

        def append_gram(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            return _with_gram(
                table["id"].combine_chunks(), to_matrix(table["values"], rank)
            )

        random_vector = seeded_vector(seed, "implicit", rank, "id")
        values = transform(random_vector, lambda x: (x - 0.5) / math.sqrt(rank))
        block_id = pmod(F.hash("id"), lit(self._n_blocks))
        vectors = self._sizes.select(
            "id", values.alias("values"), block_id.alias("block")
        )
        return materialize(
            vectors.groupBy("block").applyInArrow(append_gram, _VECTOR_SCHEMA)
        )

    def solve(self, fixed_factors: DataFrame, rank: int, reg_param: float) -> DataFrame:
        """Solve for this side's factors, holding the other side's fixed."""
        # Whitening reduces the regularized Gram matrix shared by all problems to the identity.
        eigvals, eigvecs = np.linalg.eigh(_gram(fixed_factors, rank))
        whitening = (eigvecs / np.sqrt(np.maximum(eigvals, 0) + reg_param)) @ eigvecs.T

        n_values = self._n_ratings * rank
        n_tasks = task_count(
            fixed_factors.sparkSession, n_values, _GATHERED_VALUES_PER_TASK
        )
        n_tasks = min(n_tasks, self._n_blocks)
        is_scan_cheap = (
            n_tasks * self._n_others <= _MAX_READS_PER_RATING * self._n_ratings
        )
        # Vectors are gathered by id hash, so there must be no hash collisions.
        if (
            n_values > _MAX_JOINED_VALUES
            and is_scan_cheap
            and self._n_hashes == self._n_others
        ):
            results = self._solve_by_picking(fixed_factors, whitening, n_tasks)
        else:
            results = self._solve_by_join(fixed_factors, whitening)
        unsplit_factors = results.filter(isnull("piece")).drop("piece")
        if not self._has_pieces:
            return unsplit_factors
        partial_sums = (
            results.dropna(subset="piece")
            .repartition("id")
            .sortWithinPartitions("id", "piece")
        )
        split_factors = partial_sums.mapInArrow(
            lambda batches: _solve_splits(batches, whitening), _VECTOR_SCHEMA
        )
        return unsplit_factors.unionByName(materialize(split_factors))

    def _solve_by_picking(
        self, fixed_factors: DataFrame, whitening: np.ndarray, n_tasks: int
    ) -> DataFrame:
        if self._parts is None:
            hashed = self.ratings.withColumn("hash", xxhash64("other_id"))
            self._parts = kept(
                pack_blocks(hashed, col("block") % n_tasks, n_tasks, _pack_partition)
            )
        vectors = fixed_factors.dropna(subset="id").select(
            xxhash64("id").alias("hash"), "values"
        )
        chunks = to_arrow_chunks(
            vectors, _VALUES_PER_CHUNK // len(whitening), 8 * _VALUES_PER_CHUNK
        )
        cached_chunks = kept(chunks.rdd.map(lambda row: pickle.loads(row.packed)))
        try:
            cached_chunks.count()
            pairs = self._parts.cartesian(cached_chunks.coalesce(1))
            tables = pairs.mapPartitions(
                lambda partition: _solve_partition(partition, whitening)
            )
            schema = StructType.fromDDL(_SOLUTION_SCHEMA)
            return materialize(
                arrow_rdd_to_df(fixed_factors.sparkSession, tables, schema)
            )
        finally:
            cached_chunks.unpersist()

    @cached_property
    def _needs(self) -> DataFrame:
        return materialize(self.ratings.select("block", "other_id").distinct())

    def _solve_by_join(
        self, fixed_factors: DataFrame, whitening: np.ndarray
    ) -> DataFrame:
        block_factors = lookup(
            self._needs, fixed_factors.toDF("other_id", "values"), ["other_id"]
        )
        blocks = self.ratings.groupBy("block").cogroup(block_factors.groupBy("block"))
        return materialize(
            blocks.applyInArrow(
                lambda block, vectors: _solve_block(block, vectors, whitening),
                _SOLUTION_SCHEMA,
            )
        )


def _gram(vectors: DataFrame, rank: int) -> np.ndarray:
    """Sum the partial Gram matrices, using exact decimals so the result is order-independent."""
    entries = vectors.filter(isnull("id")).select(posexplode("values"))
    total = F.sum(col("col").cast("decimal(38, 16)")).cast("double").alias("total")
    sums = entries.groupBy("pos").agg(total).toArrow()
    gram = np.zeros(rank * (rank + 1) // 2)
    gram[sums["pos"].to_numpy()] = sums["total"].to_numpy()
    lower = np.zeros((rank, rank))
    lower[np.tril_indices(rank)] = gram
    return lower + np.tril(lower, -1).T


def _with_gram(ids: pa.Array, vectors: np.ndarray) -> pa.Table:
    gram = (vectors.T @ vectors)[np.tril_indices(vectors.shape[1])]
    values = pa.concat_arrays([to_list_array(vectors), to_list_array(gram[None])])
    return pa.table(
        {"id": pa.concat_arrays([ids, pa.nulls(1, ids.type)]), "values": values}
    )


def _normal_equation_terms(vectors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Return the ratings' normal matrix contribution, with the right-hand side as the last row."""
    return np.vstack([(vectors.T * ratings) @ vectors, (1 + ratings) @ vectors])


def _solve_normal_equations(terms: np.ndarray) -> np.ndarray:
    return np.linalg.solve(terms[:-1] + np.eye(terms.shape[1]), terms[-1])


def _solve(vectors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    """Solve for one vector, using the smaller dual form if there are fewer ratings than factors."""
    if len(ratings) >= vectors.shape[1]:
        return _solve_normal_equations(_normal_equation_terms(vectors, ratings))
    dual = ratings[:, None] * (vectors @ vectors.T) + np.eye(len(ratings))
    return np.linalg.solve(dual, 1 + ratings) @ vectors


def _build_problems(block: pa.Table) -> _Problems:
    encoded = block["id"].combine_chunks().dictionary_encode()
    offsets = np.flatnonzero(np.diff(encoded.indices.to_numpy(), prepend=-1))
    is_split = block["is_piece"].to_numpy()[offsets]
    return (
        block["block"][0].as_py(),
        encoded.dictionary,
        is_split,
        offsets,
        block["rating"].to_numpy(),
    )


def _pack_partition(
    part: pa.Table,
) -> tuple[np.ndarray, list[tuple[_Problems, np.ndarray]]]:
    """Return the id hashes of the required vectors, and each block with its indices into them."""
    part = part.sort_by(_BLOCK_ORDER)
    hashes, indices = np.unique(part["hash"].to_numpy(), return_inverse=True)
    _, offsets = np.unique(part["block"].to_numpy(), return_index=True)
    spans = [slice(*bounds) for bounds in pairwise([*offsets.tolist(), part.num_rows])]
    return hashes, [
        (_build_problems(part[span]), indices[span].astype(np.int32)) for span in spans
    ]


def _solve_partition(
    pairs: Iterator[tuple], whitening: np.ndarray
) -> Iterator[pa.Table]:
    """Gather vectors from (partition, vector chunk) pairs, then solve that partition's blocks."""
    vectors, blocks, rank = None, [], len(whitening)
    for part, chunk in pairs:
        if vectors is None:
            required_hashes, blocks = part
            vectors = np.zeros((len(required_hashes), rank))
        chunk_hashes = chunk["hash"].to_numpy()
        indices = np.searchsorted(required_hashes, chunk_hashes).clip(
            max=len(required_hashes) - 1
        )
        is_required = required_hashes[indices] == chunk_hashes
        vectors[indices[is_required]] = to_matrix(chunk["values"], rank)[is_required]
    for problems, indices in blocks:
        yield _solve_problems(problems, vectors[indices] @ whitening, whitening)


def _solve_block(
    block: pa.Table, block_factors: pa.Table, whitening: np.ndarray
) -> pa.Table:
    block = block.sort_by(_BLOCK_ORDER)
    indices = pc.index_in(block["other_id"], block_factors["other_id"]).to_numpy()
    vectors = to_matrix(block_factors["values"], len(whitening))[indices] @ whitening
    return _solve_problems(_build_problems(block), vectors, whitening)


def _solve_problems(
    problems: _Problems, vectors: np.ndarray, whitening: np.ndarray
) -> pa.Table:
    """Return factors for unsplit ids, and partial sums for ids that are split across blocks."""
    (block_id, ids, is_split, offsets, ratings), rank = problems, len(whitening)
    solutions, partial_sums = [], []
    groups = np.split(vectors, offsets[1:]), np.split(ratings, offsets[1:])
    for is_partial, *problem in zip(is_split, *groups, strict=True):
        if is_partial:
            partial_sums.append(_normal_equation_terms(*problem))
        else:
            solutions.append(_solve(*problem))
    factors = np.reshape(solutions, (-1, rank)) @ whitening
    unsplit_factors = _with_gram(ids.filter(~is_split), factors)
    splits = {
        "id": ids.filter(is_split),
        "values": to_list_array(np.reshape(partial_sums, (-1, rank * (rank + 1)))),
        "piece": pa.repeat(block_id, len(partial_sums)),
    }
    return pa.concat_tables(
        [unsplit_factors, pa.table(splits)], promote_options="default"
    )


def _solve_splits(
    batches: Iterator[pa.RecordBatch], whitening: np.ndarray
) -> Iterator[pa.RecordBatch]:
    splits = (
        (row["id"], row["values"].flatten().to_numpy())
        for row in split_batches(batches, 1)
    )
    for key, group in groupby(splits, itemgetter(0)):
        terms = sum(map(itemgetter(1), group)).reshape(-1, len(whitening))
        yield from _with_gram(
            key, _solve_normal_equations(terms)[None] @ whitening
        ).to_batches()
