"""User-based collaborative filtering using nearest neighbours in latent factor space."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from broadsheet.frames import create_small_df
from broadsheet.functions.numeric import tie_key
from broadsheet.models.als import (
    CURVE_ITERATIONS,
    DEFAULT_ITERATIONS,
    DEFAULT_SETTING,
    SCORE_SCHEMA,
    AlsRun,
    Setting,
)
from broadsheet.models.factors import Factors
from broadsheet.operators.candidates import drop_read
from broadsheet.operators.events import earliest_reads, interactions
from broadsheet.operators.metrics import score_lists
from broadsheet.operators.ratings import (
    top_rating_per_user,
    highest_ratings,
    scaled_dwell_ratings,
)
from broadsheet.operators.relational import (
    first_per_key,
    lookup,
    never_broadcast,
    ordered_list,
    top_k,
    with_titles,
)
from broadsheet.operators.sampling import check_disjoint, hold_out_per_user
from broadsheet.recommenders.audience import DEFAULT_K
from broadsheet.schemas import DEFAULT_SEED, USER_ARTICLE_KEY
from broadsheet.search.vectors import nearest_by_cosine
from broadsheet.sources.output import Output


def _join_neighbour_articles(
    vectors: DataFrame, user_articles: DataFrame, requests: DataFrame | int
) -> DataFrame:
    """Join each ranked neighbour to their article. Neighbours without one leave a rank gap."""
    neighbours = nearest_by_cosine(vectors, "user_id", requests).select(
        "user_id",
        "rank",
        col("match_id").alias("neighbour_id"),
        tie_key("similarity").alias("similarity"),
    )
    neighbour_articles = user_articles.select(
        col("user_id").alias("neighbour_id"), "document_id"
    )
    return lookup(neighbours, never_broadcast(neighbour_articles), ["neighbour_id"])


def recommend_neighbour_favourites(
    vectors: DataFrame, ratings: DataFrame, requests: DataFrame | int
) -> DataFrame:
    """Recommend each neighbour's top-rated article, keeping duplicates and already-read ones."""
    return _join_neighbour_articles(vectors, top_rating_per_user(ratings), requests)


def recommend_neighbour_first_reads(
    vectors: DataFrame, views: DataFrame, requests: DataFrame | int
) -> DataFrame:
    """Recommend each neighbour's earliest read, excluding articles the target user has read."""
    return drop_read(
        _join_neighbour_articles(vectors, earliest_reads(views), requests), views
    )


@dataclass(frozen=True)
class CollaborativeRecommender:
    """Recommends neighbours' top-rated articles from the given user vectors and ratings.

    With ``distinct``, each user's list is deduplicated by article, keeping the nearest neighbour.
    """

    user_vectors: DataFrame
    ratings: DataFrame
    catalogue: DataFrame
    distinct: bool = False

    def recommend(self, requests: DataFrame | int) -> DataFrame:
        """Return recommendations with neighbour_id and similarity.

        An integer ``requests`` is used as ``k`` for every user with a vector.
        """
        recommendations = recommend_neighbour_favourites(
            self.user_vectors, self.ratings, requests
        )
        if self.distinct:
            recommendations = first_per_key(recommendations, USER_ARTICLE_KEY, "rank")
        return with_titles(recommendations, self.catalogue)


def publish_split(
    views: DataFrame,
    output: Output,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Derive ratings from views, then publish and validate a per-user train/test split."""
    ratings = scaled_dwell_ratings(views)
    split = output.publish(
        "rating_split", hold_out_per_user(ratings, test_fraction, seed)
    )
    check_disjoint(split)
    return split


@dataclass(frozen=True)
class CollaborativeFit:
    """Latent factors fitted on a split's training set, with their MSE on its test set."""

    split: DataFrame
    factors: Factors
    test_mse: float | None

    @classmethod
    def from_views(
        cls,
        views: DataFrame,
        output: Output,
        setting: Setting = DEFAULT_SETTING,
        n_iterations: int = DEFAULT_ITERATIONS,
        seed: int = DEFAULT_SEED,
    ) -> CollaborativeFit:
        """Split the ratings, fit ALS, and publish the split, learning curve and factors."""
        split = publish_split(views, output, seed=seed)
        eval_iterations = [
            *(n for n in CURVE_ITERATIONS if n < n_iterations),
            n_iterations,
        ]
        with AlsRun(split, output, [setting], seed=seed) as run:
            curve = [score for n in eval_iterations for score in run.scores(n)]
            factors = run.factors(n_iterations)
        output.publish(
            "learning_curve", create_small_df(output.spark, curve, SCORE_SCHEMA)
        )
        return cls(split, factors, curve[-1].test_mse)

    @property
    def training_ratings(self) -> DataFrame:
        """The ratings used to fit the factors."""
        return self.split.filter(~col("is_test"))

    def recommender(self, catalogue: DataFrame) -> CollaborativeRecommender:
        """Build a recommender from the training ratings only."""
        return CollaborativeRecommender(
            self.factors.users, self.training_ratings, catalogue
        )

    def evaluate(
        self,
        views: DataFrame,
        output: Output,
        k: int = DEFAULT_K,
        truth: Literal["overall", "own"] = "overall",
    ) -> DataFrame:
        """Return per-user recommendations, ground truth, recall and ARHR, plus the test MSE.

        The 'overall' ground truth is the articles with the global top ``k`` test ratings, limited
        to those the user has viewed. The 'own' ground truth is the user's top ``k`` test ratings.
        """
        test_ratings = self.split.filter("is_test")
        if truth == "own":
            relevant = top_k(
                test_ratings, ["user_id"], [desc("rating"), "document_id"], k
            )
        elif truth == "overall":
            top_ratings = output.publish(
                "top_test_ratings", highest_ratings(test_ratings, k)
            )
            articles = top_ratings.groupBy("document_id").agg(
                F.min("rank").alias("rank")
            )
            viewed = lookup(
                interactions(views).select(*USER_ARTICLE_KEY), articles, ["document_id"]
            )
            relevant = viewed.distinct()
        else:
            raise ValueError(f"truth must be 'overall' or 'own', not {truth!r}.")
        ranked_ids = ordered_list("document_id", "rank")
        recommendations = recommend_neighbour_favourites(
            self.factors.users, self.training_ratings, k
        )
        eval_df = (
            recommendations.groupBy("user_id")
            .agg(ranked_ids.alias("recommended"))
            .join(
                relevant.groupBy("user_id").agg(ranked_ids.alias("truth")),
                "user_id",
                "left",
            )
        )
        test_mse = lit(self.test_mse).cast("double").alias("test_mse")
        return score_lists(eval_df).select(*eval_df.columns, "recall", "arhr", test_mse)
