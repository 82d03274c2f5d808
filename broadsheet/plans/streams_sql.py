"""DuckDB SQL equivalents of the streaming tables after all input has been processed."""

from broadsheet.plans.factorisation_sql import ALL_PREDICTIONS
from broadsheet.plans.ingestion_sql import DELIVERED_EVENTS, EVENT_COLUMNS
from broadsheet.plans.preparation_sql import (
    DISTINCT_ROWS,
    FIRST_INTERACTIONS,
    KNOWN_DWELL,
)
from broadsheet.plans.serving_sql import CLUSTER_LISTS

STREAM_INGEST_EVENT_LOG = f"SELECT DISTINCT {EVENT_COLUMNS} FROM ({DELIVERED_EVENTS})"

STREAM_RESTORE_WIDE_LOG = """
SELECT export_seq, w.event_id, w.user_id, w.unix_time, w.document_id,
    seq, p.category, p.publish_time
FROM wide_views w LEFT JOIN page_views p
    ON p.event_id = w.event_id AND p.user_id IS NOT DISTINCT FROM w.user_id
QUALIFY row_number() OVER (PARTITION BY export_seq ORDER BY seq) = 1
"""

STREAM_FIRST_INTERACTIONS = f"SELECT * EXCLUDE (event_id) FROM ({FIRST_INTERACTIONS})"

STREAM_READER_ACTIVITY = f"""
SELECT user_id, coalesce(sum({KNOWN_DWELL}), 0) AS active_time, count(*) AS number_events,
    count(DISTINCT document_id) AS number_of_articles_visited, max(unix_time) AS last_seen
FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_CATEGORY_COUNTS = """
SELECT 3600 * floor(unix_time / 3600)::BIGINT AS hour_start, label, count(*) AS n_views
FROM (SELECT unix_time, unnest(string_split(category, '|')) AS label FROM page_views) GROUP BY ALL
"""

STREAM_CLUSTER_POPULAR = CLUSTER_LISTS

STREAM_SERVE_REQUESTS = f"""
SELECT request_id, rank, user_id, document_id, title, prediction AS score
FROM (SELECT DISTINCT request_id, user_id, top_k FROM rec_requests)
JOIN ({ALL_PREDICTIONS}) USING (user_id) LEFT JOIN ({DISTINCT_ROWS}) USING (document_id)
WHERE rank <= top_k
"""
