"""DuckDB SQL equivalents of the deterministic serving jobs."""

from broadsheet.plans.articles_sql import RANKING_BY_SEEDS
from broadsheet.plans.factorisation_sql import LIST_ENTRIES, SIMILAR_READERS
from broadsheet.plans.preparation_sql import DISTINCT_ROWS
from broadsheet.plans.ratings_sql import (
    DWELL_RATINGS,
    FAVOURITE_ARTICLES,
    TOP_DWELL_ARTICLES,
)

CONTENT_RECOMMEND = f"""
WITH queries AS (SELECT user_id AS id, 10 AS k FROM readers),
seeds AS (SELECT user_id AS id, document_id FROM ({TOP_DWELL_ARTICLES}))
SELECT id AS user_id, rank, document_id, title, score
FROM ({RANKING_BY_SEEDS}) JOIN ({DISTINCT_ROWS}) USING (document_id)
"""

CLUSTER_LISTS = """
SELECT stored_cluster, row_number() OVER (
        PARTITION BY stored_cluster ORDER BY count(*) DESC, document_id)::INT AS rank,
    document_id, count(*) AS n_views
FROM page_views JOIN readers USING (user_id)
WHERE stored_cluster IS NOT NULL AND document_id IS NOT NULL
GROUP BY stored_cluster, document_id QUALIFY rank <= 10
"""

CLUSTER_POPULAR = f"""
SELECT user_id, rank, stored_cluster, document_id, title, n_views
FROM readers JOIN ({CLUSTER_LISTS}) USING (stored_cluster)
JOIN ({DISTINCT_ROWS}) USING (document_id)
"""

NEIGHBOUR_FAVOURITES = f"""
SELECT near.user_id, rank, neighbour_id, document_id, title
FROM ({SIMILAR_READERS}) near JOIN ({FAVOURITE_ARTICLES}) liked ON liked.user_id = neighbour_id
"""

NEIGHBOUR_FIRST_READS = f"""
WITH earliest AS (
    SELECT user_id AS neighbour_id, document_id FROM page_views WHERE document_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY unix_time, seq) = 1
)
SELECT user_id, rank, neighbour_id, document_id, title
FROM ({SIMILAR_READERS}) JOIN earliest USING (neighbour_id)
ANTI JOIN page_views USING (user_id, document_id) LEFT JOIN ({DISTINCT_ROWS}) USING (document_id)
"""

PREDICTION_ERRORS = f"""
SELECT u.factors IS NULL OR a.factors IS NULL AS is_cold,
    rating - coalesce(list_dot_product(u.factors, a.factors), 0) AS error
FROM ({DWELL_RATINGS})
LEFT JOIN reader_factors u USING (user_id) LEFT JOIN article_factors a USING (document_id)
WHERE rating > 0
"""

HYBRID_FROM_SAVED_MODELS = f"""
WITH lists AS (
    SELECT 'content' AS route, * FROM ({CONTENT_RECOMMEND})
    UNION ALL BY NAME SELECT 'collaborative' AS route, * FROM ({NEIGHBOUR_FAVOURITES})
    UNION ALL BY NAME SELECT 'cluster' AS route, * FROM ({CLUSTER_POPULAR})
), users AS (
    SELECT user_id, unnest(['content_first', 'cluster_first']) AS policy,
        NOT EXISTS (FROM page_views p WHERE p.user_id = r.user_id) AS is_new
    FROM readers r
), routes AS (
    SELECT policy, user_id, CASE
        WHEN NOT is_new AND (SELECT avg(error * error) FROM ({PREDICTION_ERRORS})) < 0.005
            THEN 'collaborative'
        WHEN is_new = (policy = 'content_first') THEN 'content' ELSE 'cluster' END AS route
    FROM users
)
SELECT policy, user_id, rank, route, document_id, title
FROM routes JOIN lists USING (user_id, route)
"""

RERANK_UNREAD_CANDIDATES = f"""
WITH unread AS (
    SELECT list_id, document_id, max(score) FILTER (isfinite(score)) AS score
    FROM ({LIST_ENTRIES}) ANTI JOIN page_views USING (user_id, document_id) GROUP BY ALL
)
SELECT list_id, row_number() OVER (
        PARTITION BY list_id ORDER BY score DESC NULLS LAST, document_id)::INT AS rank,
    document_id, title, score
FROM unread LEFT JOIN ({DISTINCT_ROWS}) USING (document_id) QUALIFY rank <= 10
"""

FLAG_SEEN_CANDIDATES = f"""
SELECT list_id, slot, document_id,
    EXISTS (FROM page_views p WHERE p.user_id = e.user_id AND p.document_id = e.document_id)
        AS already_clicked,
    EXISTS (FROM page_views p WHERE p.user_id = e.user_id) AS has_history
FROM ({LIST_ENTRIES}) e
"""
