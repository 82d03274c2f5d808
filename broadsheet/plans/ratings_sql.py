"""DuckDB SQL equivalents of the rating jobs."""

from broadsheet.plans.preparation_sql import (
    DISTINCT_ROWS,
    FIRST_INTERACTIONS,
    KNOWN_DWELL,
)

DWELL_RATINGS = f"""
WITH known AS (SELECT active_time AS dwell FROM page_views WHERE isfinite(active_time))
SELECT user_id, document_id, coalesce(
    (coalesce(active_time, (SELECT avg(dwell) FROM known)) - (SELECT min(dwell) FROM known))
        / (SELECT nullif(max(dwell) - min(dwell), 0) FROM known), 0) AS rating
FROM ({FIRST_INTERACTIONS})
"""

BINARY_RATINGS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY user_id, unix_time, seq) AS place
    FROM ({FIRST_INTERACTIONS})
)
SELECT user_id, document_id, dense_rank() OVER (ORDER BY user_id) AS uid,
    dense_rank() OVER (ORDER BY first_place) AS tid, 1::DOUBLE AS rating
FROM (SELECT *, min(place) OVER (PARTITION BY document_id) AS first_place FROM placed)
"""

INDEXED_RATINGS = f"""
SELECT user_id, document_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
    dense_rank() OVER (ORDER BY document_id) - 1 AS article_index,
    coalesce({KNOWN_DWELL}, 0) AS rating
FROM wide_views WHERE user_id IS NOT NULL AND document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, document_id ORDER BY export_seq) = 1
"""

TOP_DWELL_ARTICLES = f"""
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY active_time DESC NULLS LAST, document_id)::INT AS rank,
    document_id, active_time
FROM ({FIRST_INTERACTIONS}) QUALIFY rank <= 10
"""

FAVOURITE_ARTICLES = f"""
SELECT user_id, document_id, rating, title
FROM ({DWELL_RATINGS}) LEFT JOIN ({DISTINCT_ROWS}) USING (document_id) WHERE rating > 0
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, document_id) = 1
"""
