"""DuckDB SQL equivalents of the preparation jobs."""

from broadsheet.schemas import READER_TOTALS

KNOWN_DWELL = "CASE WHEN isfinite(active_time) THEN active_time END"
DWELL_WITHOUT_NAN = "CASE WHEN NOT isnan(active_time) THEN active_time END"

CLEANED_PAGE_VIEWS = (
    f"SELECT * REPLACE ({DWELL_WITHOUT_NAN} AS active_time) FROM page_views"
)
CLEANED_WIDE_VIEWS = (
    f"SELECT * REPLACE ({DWELL_WITHOUT_NAN} AS active_time) FROM wide_views"
)

PROJECT_COLUMNS = f"""
SELECT export_seq, event_id AS eventId, active_time AS activeTime, user_id AS userId, category,
    unix_time AS time, url, document_id AS documentId, title, publish_time AS publishtime
FROM ({CLEANED_WIDE_VIEWS})
"""

ITEM_EVENTS = f"SELECT * FROM ({CLEANED_PAGE_VIEWS}) WHERE document_id IS NOT NULL"

EVENTS_FOR_KEY = f"""
SELECT * FROM ({CLEANED_PAGE_VIEWS}) WHERE user_id = (
    SELECT user_id FROM page_views WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
"""

COMPLETE_ROWS = f"SELECT * FROM ({CLEANED_WIDE_VIEWS}) WHERE COLUMNS(*) IS NOT NULL"

DISTINCT_ROWS = "SELECT DISTINCT * FROM articles"

SPLIT_CATEGORIES = """
SELECT seq, document_id, string_split(category, '|') AS labels
FROM page_views WHERE category IS NOT NULL
"""

UNION_EVENT_LOGS = f"""
SELECT 'wide_views' AS batch, export_seq AS batch_seq, * EXCLUDE (export_seq) FROM ({CLEANED_WIDE_VIEWS})
UNION ALL BY NAME
SELECT 'page_views' AS batch, seq AS batch_seq, * EXCLUDE (seq) FROM ({CLEANED_PAGE_VIEWS})
"""

FIRST_INTERACTIONS = f"""
SELECT user_id, document_id, seq, event_id, unix_time, {KNOWN_DWELL} AS active_time
FROM page_views WHERE user_id IS NOT NULL AND document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, document_id ORDER BY seq) = 1
"""

REQUESTED_READER_HISTORIES = f"""
SELECT seq, user_id, unix_time, document_id, title, {KNOWN_DWELL} AS active_time
FROM page_views SEMI JOIN rec_requests USING (user_id)
"""

ORDERED_EVENTS = """
SELECT seq, row_number() OVER (ORDER BY user_id NULLS LAST, unix_time, seq) AS row_no,
    user_id, unix_time, document_id
FROM page_views
"""

IMPUTE_DWELL = f"""
SELECT seq, known IS NULL AS was_missing, coalesce(known, avg(known) OVER ()) AS mean_filled,
    coalesce(known, round_even(avg(known) OVER (), 0)) AS rounded_filled,
    coalesce(known, 0) AS zero_filled
FROM (SELECT seq, {KNOWN_DWELL} AS known FROM page_views)
"""

IMPUTE_DWELL_BY_CATEGORY = f"""
SELECT export_seq, category, coalesce(known, CASE
    WHEN count(*) OVER own > 1 THEN avg(known) OVER own ELSE avg(known) OVER () END) AS active_time
FROM (SELECT export_seq, category, {KNOWN_DWELL} AS known FROM wide_views)
WINDOW own AS (PARTITION BY category)
QUALIFY category IS NOT NULL
"""

_FINITE_TOTALS = ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in READER_TOTALS
)
READERS_WITH_FINITE_TOTALS = f"SELECT * REPLACE ({_FINITE_TOTALS}) FROM readers"

_SCALED_TOTALS = ", ".join(
    f"({c} - min({c}) OVER ()) / coalesce(nullif(max({c}) OVER () - min({c}) OVER (), 0), 1) AS {c}"
    for c in READER_TOTALS
)
SCALE_READER_ACTIVITY = (
    f"SELECT user_id, {_SCALED_TOTALS} FROM ({READERS_WITH_FINITE_TOTALS})"
)
