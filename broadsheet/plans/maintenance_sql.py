"""DuckDB SQL equivalents of the maintenance jobs."""

from broadsheet.plans.ingestion_sql import DELIVERED_EVENTS, EVENT_COLUMNS
from broadsheet.plans.preparation_sql import (
    CLEANED_WIDE_VIEWS,
    KNOWN_DWELL,
    CLEANED_PAGE_VIEWS,
)
from broadsheet.schemas import READER_TOTALS

RESTORE_WIDE_LOG = f"""
SELECT w.export_seq, p.seq,
    w.* EXCLUDE (export_seq) REPLACE (p.category AS category, p.publish_time AS publish_time)
FROM ({CLEANED_WIDE_VIEWS}) w LEFT JOIN page_views p ON p.event_id = w.event_id
"""

BUILD_ARTICLE_CATALOGUE = f"""
SELECT document_id, title, category, keywords, author, url, publish_time
FROM ({RESTORE_WIDE_LOG}) WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY export_seq, seq) = 1
"""

BUILD_READER_PROFILES = f"""
SELECT user_id, os, device_type, city, country, region_name,
    coalesce(sum({KNOWN_DWELL}) OVER own, 0) AS active_time, count(*) OVER own AS number_events,
    count(DISTINCT document_id) OVER own AS number_of_articles_visited
FROM wide_views WHERE user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY export_seq = min(export_seq) OVER own
"""

MERGE_EVENT_DELIVERY = f"""
SELECT {EVENT_COLUMNS}, CASE
    WHEN count(file_name) OVER same = 0 THEN 'kept'
    WHEN count(seq) OVER same = 0 THEN 'inserted' ELSE 'updated' END AS outcome
FROM ({CLEANED_PAGE_VIEWS} UNION ALL BY NAME SELECT * FROM ({DELIVERED_EVENTS}))
WINDOW same AS (PARTITION BY user_id, event_id)
QUALIFY row_number() OVER (same ORDER BY file_name DESC NULLS LAST, line_no DESC, seq DESC) = 1
"""

_TOTALS_WITHOUT_NAN = ", ".join(
    f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in READER_TOTALS
)

REFRESH_READER_PROFILES = f"""
SELECT * REPLACE ({_TOTALS_WITHOUT_NAN}), 'kept' AS outcome
FROM readers ANTI JOIN wide_views USING (user_id)
UNION ALL
SELECT p.*, r.stored_cluster, CASE WHEN r.user_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM ({BUILD_READER_PROFILES}) p LEFT JOIN readers r ON r.user_id = p.user_id
"""
