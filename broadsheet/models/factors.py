"""Model-agnostic user and article latent factors, and predictions computed from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    lit,
    posexplode,
    sort_array,
    struct,
)

from broadsheet.functions.numeric import dot
from broadsheet.operators.relational import lookup, never_broadcast
from broadsheet.search.vectors import VectorIndex
from broadsheet.sources.dataset import Dataset


@dataclass(frozen=True)
class Factors:
    """Latent factor tables: ``users`` (user_id, factors), ``articles`` (document_id, factors)."""

    users: DataFrame
    articles: DataFrame

    @classmethod
    def saved_in(cls, dataset: Dataset) -> Factors:
        """Load the precomputed factors from a dataset."""
        return cls(dataset["reader_factors"], dataset["article_factors"])

    def stacked(self) -> DataFrame:
        """Union both tables into one with columns side, entity_id and factors."""
        users = self.users.select(lit("user"), "user_id", "factors")
        articles = self.articles.select(lit("article"), "document_id", "factors")
        return users.union(articles).toDF("side", "entity_id", "factors")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``is_cold``. Cold-start pairs, which lack a vector, score 0."""
        users = self.users.withColumnRenamed("factors", "_user")
        articles = self.articles.withColumnRenamed("factors", "_article")
        joined = lookup(
            lookup(pairs, users, ["user_id"], "left"), articles, ["document_id"], "left"
        )
        return joined.select(
            *pairs.columns,
            coalesce(dot("_user", "_article"), lit(0.0)).alias("prediction"),
            (col("_user").isNull() | col("_article").isNull()).alias("is_cold"),
        )

    def error_on(self, ratings: DataFrame) -> DataFrame:
        """Return one row with the MSE over positive ratings, including cold-start pairs."""
        return self.predict(ratings.filter(col("rating") > 0)).agg(
            count("*").alias("n_ratings"),
            count_if("is_cold").alias("n_cold"),
            avg(F.pow(col("rating") - col("prediction"), 2)).alias("mse"),
        )

    def top_predictions(self, top_k: DataFrame | int) -> DataFrame:
        """Return the top articles, read or unread, given a (user_id, k) table or a global k."""
        if isinstance(top_k, int):
            users = self.users.withColumn("k", lit(top_k))
        else:
            users = never_broadcast(self.users).join(top_k, "user_id")
        queries = users.withColumnsRenamed({"user_id": "query_id", "factors": "vector"})
        matches = self._article_index.nearest(queries)
        return matches.select("query_id", "rank", "match_id", "score").toDF(
            "user_id", "rank", "document_id", "prediction"
        )

    def top_unrated(self, ratings: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` unrated articles for each user in ``ratings``.

        Rated IDs are shuffled to the ranked lists' partitions to avoid reshuffling the long lists.
        """
        by_user = ratings.groupBy("user_id")
        entry = struct("rank", "document_id", "prediction")
        ranked = (
            self.top_predictions(by_user.agg((count("*") + k).alias("k")))
            .groupBy("user_id")
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .select(
                "user_id", col("entries.document_id").alias("ids"), "entries.prediction"
            )
        )
        rated = never_broadcast(by_user.agg(collect_list("document_id").alias("rated")))
        top_ids = posexplode(F.slice(array_except("ids", "rated"), 1, max(k, 0)))
        unrated = ranked.join(rated, "user_id").select(
            "*", top_ids.alias("place", "document_id")
        )
        position = array_position("ids", col("document_id")).cast("int")
        return unrated.select(
            "user_id",
            (col("place") + 1).alias("rank"),
            "document_id",
            element_at("prediction", position).alias("prediction"),
        )

    @cached_property
    def _article_index(self) -> VectorIndex:
        column_mapping = {"document_id": "match_id", "factors": "vector"}
        return VectorIndex(self.articles.withColumnsRenamed(column_mapping))
