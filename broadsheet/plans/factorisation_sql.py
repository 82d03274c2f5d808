"""DuckDB reference queries for jobs on saved latent factors, using brute force over all pairs."""

from broadsheet.plans.preparation_sql import DISTINCT_ROWS

LIST_ENTRIES = """
SELECT list_id, slot::INT AS slot, user_id, entry.document_id, entry.score
FROM (
    SELECT *, unnest(candidates) AS entry, generate_subscripts(candidates, 1) AS slot
    FROM candidate_lists
) WHERE entry.document_id IS NOT NULL
"""

ALS_PREDICT = f"""
SELECT list_id, slot, user_id, document_id,
    coalesce(list_dot_product(u.factors, a.factors), 0) AS prediction,
    u.factors IS NULL OR a.factors IS NULL AS is_cold
FROM ({LIST_ENTRIES})
LEFT JOIN reader_factors u USING (user_id) LEFT JOIN article_factors a USING (document_id)
"""

ALL_PREDICTIONS = """
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(prediction, 9) DESC, document_id)::INT AS rank,
    document_id, prediction
FROM reader_factors u, LATERAL (
    SELECT document_id, list_dot_product(u.factors, a.factors) AS prediction FROM article_factors a
)
"""

ALS_TOP_PREDICTIONS = f"SELECT * FROM ({ALL_PREDICTIONS}) WHERE rank <= 10"

_IS_NONZERO_VECTOR = "list_dot_product(factors, factors) > 0"

SIMILAR_READERS = f"""
WITH users AS (SELECT * FROM reader_factors WHERE {_IS_NONZERO_VECTOR}), pairs AS (
    SELECT a.user_id, b.user_id AS neighbour_id,
        list_cosine_similarity(a.factors, b.factors) AS similarity
    FROM users a JOIN users b ON a.user_id <> b.user_id
)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
    neighbour_id, similarity
FROM pairs QUALIFY rank <= 10
"""

SIMILAR_ARTICLES_LATENT = f"""
WITH vectors AS (SELECT * FROM article_factors WHERE {_IS_NONZERO_VECTOR}), ranked AS (
    SELECT a.document_id, related_id, similarity, row_number() OVER (
        PARTITION BY a.document_id ORDER BY round(similarity, 9) DESC, related_id)::INT AS rank
    FROM vectors a, LATERAL (
        SELECT b.document_id AS related_id,
            list_cosine_similarity(a.factors, b.factors) AS similarity
        FROM vectors b
    ) QUALIFY rank <= 10
)
SELECT ranked.document_id, rank, related_id, title, similarity
FROM ranked LEFT JOIN ({DISTINCT_ROWS}) listed ON listed.document_id = related_id
"""
