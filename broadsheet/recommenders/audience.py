"""Build per-user recommendation queries and join the results back to requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from broadsheet.operators.relational import lookup

DEFAULT_K = 10


def build_user_queries(users: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Build a query for ``k`` recommendations for each row of ``users``."""
    return users.select("user_id", lit(k).alias("k"))


def get_max_k(queries: DataFrame) -> int:
    """Return the largest ``k`` across all queries, or 0 if there are none."""
    return queries.agg(F.max("k")).first()[0] or 0


def get_requesting_users(requests: DataFrame) -> DataFrame:
    """Return one query per user with a valid request, using their largest ``top_k`` as ``k``."""
    valid_requests = requests.filter(col("user_id").isNotNull() & (col("top_k") > 0))
    return valid_requests.groupBy("user_id").agg(F.max("top_k").alias("k"))


def join_recommendations_to_requests(
    requests: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Join each request to its user's recommendations, limited to the request's ``top_k``."""
    joined = lookup(
        requests.select("request_id", "user_id", "top_k"), recommendations, ["user_id"]
    )
    return joined.filter(col("rank") <= col("top_k")).drop("top_k")
