"""DuckDB reference queries for the ingestion jobs."""

EVENT_COLUMNS = "event_id, category, active_time, title, url, user_id, publish_time, unix_time, document_id"

CLASSIFIED_LINES = """
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS line
    FROM log_lines WHERE NOT contains(file_name, '/')
)
SELECT *, CASE
    WHEN json_type(line) = 'NULL' THEN 'null'
    WHEN json_type(line) = 'OBJECT'
        AND list_bool_and([
            coalesce(json_type(line, key) IN ('BIGINT', 'UBIGINT'), false)
                AND try_cast(line ->> key AS BIGINT) IS NOT NULL
            FOR key IN ['eventId', 'time']])
        AND coalesce(json_type(line, 'activeTime'), 'NULL')
            IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND list_bool_and([
            coalesce(json_type(line, key), 'NULL') IN ('NULL', 'VARCHAR')
            FOR key IN ['category', 'title', 'url', 'userId', 'publishtime', 'documentId']])
    THEN 'event' ELSE 'bad' END AS status
FROM parsed
"""

DELIVERED_EVENTS = f"""
SELECT file_name, line_no, try_cast(line ->> 'eventId' AS BIGINT) AS event_id,
    line ->> 'category' AS category, try_cast(line ->> 'activeTime' AS DOUBLE) AS active_time,
    line ->> 'title' AS title, line ->> 'url' AS url, line ->> 'userId' AS user_id,
    line ->> 'publishtime' AS publish_time, try_cast(line ->> 'time' AS BIGINT) AS unix_time,
    line ->> 'documentId' AS document_id
FROM ({CLASSIFIED_LINES}) WHERE status = 'event'
"""

INGEST_EVENT_LOG = f"SELECT file_name, {EVENT_COLUMNS} FROM ({DELIVERED_EVENTS})"

AUDIT_EVENT_FILES = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'event') AS n_events,
    count(*) FILTER (status = 'null') AS n_null, count(*) FILTER (status = 'bad') AS n_bad,
    min(line_no) FILTER (status = 'bad') AS first_bad_line
FROM ({CLASSIFIED_LINES}) GROUP BY file_name
"""

EXPORT_EVENTS_CSV = f"""
SELECT event_id, nullif(category, '') AS category, active_time, nullif(title, '') AS title,
    nullif(url, '') AS url, nullif(user_id, '') AS user_id,
    nullif(publish_time, '') AS publish_time, unix_time, nullif(document_id, '') AS document_id
FROM ({DELIVERED_EVENTS})
"""

PREPARE_MODEL_INPUTS = """
SELECT 'events' AS dataset, count(*) AS n_rows, count(DISTINCT nullif(user_id, '')) AS n_users,
    count(DISTINCT nullif(document_id, '')) AS n_articles
FROM page_views WHERE user_id IS NOT NULL
UNION ALL
SELECT 'articles', count(DISTINCT document_id), NULL, count(DISTINCT nullif(document_id, ''))
FROM wide_views
UNION ALL
SELECT 'users', count(DISTINCT user_id), count(DISTINCT nullif(user_id, '')), NULL FROM wide_views
"""
