"""DuckDB reference queries for the deterministic evaluation jobs."""

from broadsheet.plans.factorisation_sql import LIST_ENTRIES
from broadsheet.plans.ingestion_sql import DELIVERED_EVENTS
from broadsheet.plans.ratings_sql import TOP_DWELL_ARTICLES
from broadsheet.plans.serving_sql import (
    CLUSTER_POPULAR,
    CONTENT_RECOMMEND,
    NEIGHBOUR_FAVOURITES,
    PREDICTION_ERRORS,
)

RATING_MSE = f"""
SELECT count(*) AS n_ratings, count(*) FILTER (is_cold) AS n_cold, avg(error * error) AS mse
FROM ({PREDICTION_ERRORS})
"""

RECOMMENDATION_HITS = f"""
SELECT user_id, document_id FROM ({LIST_ENTRIES}) WHERE user_id IS NOT NULL
INTERSECT SELECT user_id, document_id FROM page_views
"""

RECALL_ARHR = f"""
WITH truths AS ({TOP_DWELL_ARTICLES}), hits AS (
    SELECT list_id, document_id, rank
    FROM ({LIST_ENTRIES}) JOIN truths USING (user_id, document_id)
), lists AS (
    SELECT list_id, count(rank) AS n_truth
    FROM candidate_lists LEFT JOIN truths USING (user_id) GROUP BY list_id
)
SELECT list_id, n_truth, count(rank) AS n_hits, count(DISTINCT document_id) AS n_common,
    n_hits / nullif(n_truth, 0) AS recall, coalesce(sum(1 / rank), 0) / nullif(n_truth, 0) AS arhr
FROM lists LEFT JOIN hits USING (list_id) GROUP BY list_id, n_truth
"""

HIT_RATE_ARHR = f"""
WITH cases AS (
    SELECT placement, (
        SELECT min(slot) FROM ({LIST_ENTRIES}) e
        WHERE e.list_id = l.list_id AND e.document_id = l.opened_id) AS slot
    FROM candidate_lists l WHERE opened_id IS NOT NULL
)
SELECT placement, count(*) AS n_cases, count(slot) AS n_hits, n_hits / n_cases AS hit_rate,
    avg(coalesce(1 / slot, 0)) AS arhr
FROM cases GROUP BY placement
"""

BACKTEST_RECOMMENDERS = f"""
WITH later AS MATERIALIZED (
    SELECT DISTINCT user_id, document_id, true AS is_hit FROM ({DELIVERED_EVENTS})
    SEMI JOIN readers USING (user_id) ANTI JOIN page_views USING (user_id, document_id)
    WHERE document_id IS NOT NULL
)
""" + " UNION ALL ".join(
    f"""
    SELECT *, n_hits / nullif(10 * n_users, 0) AS mean_precision FROM (
        SELECT '{model}' AS model, (SELECT count(DISTINCT user_id) FROM later) AS n_users,
            count(DISTINCT user_id) AS n_served, count(is_hit) AS n_hits
        FROM (SELECT DISTINCT user_id, document_id FROM ({query}) SEMI JOIN later USING (user_id))
        LEFT JOIN later USING (user_id, document_id)
    )
    """
    for model, query in (
        ("content", CONTENT_RECOMMEND),
        ("collaborative", NEIGHBOUR_FAVOURITES),
        ("cluster", CLUSTER_POPULAR),
    )
)
