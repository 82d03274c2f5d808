"""Exact-size random splits and samples, deterministic for a given seed and input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from broadsheet.functions.hashing import seeded_hash
from broadsheet.operators.numbering import number_rows, number_rows_per_group
from broadsheet.schemas import DEFAULT_SEED, USER_ARTICLE_KEY


def _to_decimal(share: float) -> Decimal:
    """Validate a share and convert it to an exact decimal, so 0.29 of 100 is 29 and not 28.99."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not at {share}.")
    return Decimal(str(share))


def _shuffle(df: DataFrame, keys: Sequence[str], seed: int) -> tuple[DataFrame, int]:
    return number_rows(df, [seeded_hash(seed, "split", *keys), *keys], "_turn")


def split_two_way(
    df: DataFrame,
    keys: Sequence[str],
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split_name`` column of 'train' or 'test'. Rows must be unique on ``keys``."""
    shuffled_df, n_rows = _shuffle(df, keys, seed)
    is_train = col("_turn") <= round(n_rows * _to_decimal(train_share))
    split_name = when(is_train, "train").otherwise("test")
    return shuffled_df.withColumn("split_name", split_name).drop("_turn")


def split_three_way(
    df: DataFrame,
    keys: Sequence[str],
    validation_share: float = 0.2,
    test_share_of_rest: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``: 'validation', 'test' or 'train'. Holdout sizes are rounded up."""
    shuffled_df, n_rows = _shuffle(df, keys, seed)
    n_validation = math.ceil(n_rows * _to_decimal(validation_share))
    n_test = math.ceil((n_rows - n_validation) * _to_decimal(test_share_of_rest))
    split_name = (
        when(col("_turn") <= n_validation, "validation")
        .when(col("_turn") <= n_validation + n_test, "test")
        .otherwise("train")
    )
    return shuffled_df.withColumn("split_name", split_name).drop("_turn")


def hold_out_per_user(
    ratings: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark ``floor(n_ratings * test_share)`` of each user's positive ratings as ``is_test``."""
    positive_df = ratings.filter(col("rating") > 0)
    order_by = [seeded_hash(seed, "holdout", *USER_ARTICLE_KEY), "document_id"]
    shuffled_df = number_rows_per_group(
        positive_df, "user_id", order_by, "_turn", "n_ratings"
    )
    is_test = col("_turn") <= col("n_ratings") * lit(_to_decimal(test_share))
    return shuffled_df.withColumn("is_test", is_test).drop("_turn")


def check_disjoint(split_df: DataFrame) -> None:
    """Raise ``ValueError`` if a user-article pair appears in both the training and test sets.

    Pairs are compared by hash first. The long ids are compared only if a hash is in both sets.
    """
    in_both_sets = F.min("is_test") != F.max("is_test")
    hashes_df = split_df.groupBy(xxhash64(*USER_ARTICLE_KEY)).agg(
        in_both_sets.alias("is_suspect")
    )
    if not hashes_df.filter("is_suspect").count():
        return
    overlap = (
        split_df.filter("is_test")
        .join(split_df.filter("NOT is_test"), USER_ARTICLE_KEY, "left_semi")
        .first()
    )
    if overlap is not None:
        raise ValueError(
            f"The rating of {overlap.document_id} by {overlap.user_id} is on both sides of the split."
        )


def sample_from_history(
    history_df: DataFrame, batch_sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """For each user and batch size, sample that many of the user's articles with replacement.

    ``history_df`` must contain distinct user-article pairs. Returns user_id, batch_size, draw_no,
    history_size and document_id.
    """
    numbered_df = number_rows_per_group(
        history_df, "user_id", ["document_id"], "position", "history_size"
    )
    draw_hash = seeded_hash(seed, "history", "user_id", "batch_size", "draw_no")
    draws_df = (
        numbered_df.filter(col("position") == 1)
        .select(
            "user_id",
            "history_size",
            explode(lit(list(batch_sizes))).alias("batch_size"),
        )
        .withColumn("draw_no", explode(sequence(lit(1), "batch_size")))
        .withColumn("position", pmod(draw_hash, "history_size") + 1)
    )
    sampled_df = draws_df.join(
        numbered_df.drop("history_size"), ["user_id", "position"]
    )
    return sampled_df.select(
        "user_id", "batch_size", "draw_no", "history_size", "document_id"
    )


def sample_rows(df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``n`` rows without replacement. Rows must be unique on ``key``."""
    return df.orderBy(seeded_hash(seed, "sample", key), key).limit(n)
