"""DuckDB reference queries for the exploration jobs."""

from broadsheet.plans.maintenance_sql import RESTORE_WIDE_LOG
from broadsheet.plans.preparation_sql import (
    COMPLETE_ROWS,
    DISTINCT_ROWS,
    CLEANED_WIDE_VIEWS,
    KNOWN_DWELL,
    CLEANED_PAGE_VIEWS,
)
from broadsheet.schemas import (
    ARTICLE_SCHEMA,
    EVENT_SCHEMA,
    READER_ATTRIBUTES,
    WIDE_EVENT_SCHEMA,
)

DATASET_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, count(*) AS n_events, count(document_id) AS n_article_events,
        count(DISTINCT user_id) AS n_users, count(DISTINCT document_id) AS n_articles,
        count(DISTINCT (user_id, document_id))
            FILTER (user_id IS NOT NULL AND document_id IS NOT NULL) AS n_pairs,
        100 * n_article_events / nullif(n_users * n_articles, 0) AS density_pct,
        100 * n_pairs / nullif(n_users * n_articles, 0) AS pair_density_pct
    FROM ({query})
    """
    for name, query in (
        ("page_views", CLEANED_PAGE_VIEWS),
        ("wide_views", CLEANED_WIDE_VIEWS),
        ("wide_complete", COMPLETE_ROWS),
    )
)

_DWELL_METRICS = f"""
    count(DISTINCT user_id) AS n_users, count(DISTINCT document_id) AS n_articles,
    coalesce(sum({KNOWN_DWELL}), 0) AS total_dwell,
    round_even(total_dwell / nullif(n_users, 0), 2) AS dwell_per_user,
    round_even(total_dwell / nullif(n_articles, 0), 2) AS dwell_per_article,
    count(document_id) FILTER (user_id IS NOT NULL) / nullif(n_users, 0) AS mean_reads
"""

DWELL_SUMMARY = f"SELECT {_DWELL_METRICS} FROM page_views"

DESCRIBE_READER_ACTIVITY = """
SELECT count(*) AS n_users, avg(n) AS mean_articles, stddev_samp(n) AS std_articles,
    min(n) AS min_articles, quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50,
    quantile_cont(n, 0.75) AS q75, max(n) AS max_articles
FROM (
    SELECT count(DISTINCT document_id) AS n FROM page_views
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING n > 0
)
"""

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) - count({column}) AS n_missing, count({column}) AS n_present
    FROM ({query})
    """
    for table, query, columns in (
        ("page_views", CLEANED_PAGE_VIEWS, EVENT_SCHEMA),
        ("wide_views", CLEANED_WIDE_VIEWS, WIDE_EVENT_SCHEMA),
        ("articles", DISTINCT_ROWS, ARTICLE_SCHEMA),
    )
    for column in columns
)

CARDINALITY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count({column}) AS n_distinct, count(*) AS n_distinct_with_null
    FROM (SELECT DISTINCT {column} FROM {table})
    """
    for table, columns in (
        ("page_views", ("category", "url", "user_id", "document_id")),
        ("readers", READER_ATTRIBUTES),
    )
    for column in columns
)

READER_VIEW_COUNTS = """
SELECT user_id, count(document_id) AS n_readings, avg(n_readings) OVER () AS mean_readings
FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id
"""

ARTICLE_MEAN_DWELL = """
SELECT document_id, count(*) AS n_timed_views, avg(active_time) AS mean_dwell
FROM page_views WHERE document_id IS NOT NULL AND isfinite(active_time) GROUP BY document_id
"""

DWELL_EXTREME_EVENTS = f"""
WITH means AS ({ARTICLE_MEAN_DWELL}), extremes AS (
    (SELECT 'shortest' AS extreme, * FROM means ORDER BY round(mean_dwell, 9), document_id LIMIT 1)
    UNION ALL
    (SELECT 'longest', * FROM means ORDER BY round(mean_dwell, 9) DESC, document_id LIMIT 1)
)
SELECT extreme, seq, document_id, mean_dwell, user_id, unix_time, {KNOWN_DWELL} AS active_time
FROM extremes JOIN page_views USING (document_id)
"""

CATEGORY_COUNTS = """
SELECT label, count(*) AS n_views, row_number() OVER (ORDER BY n_views DESC, label)::INT AS rank
FROM (SELECT unnest(string_split(category, '|')) AS label FROM page_views) GROUP BY label
"""

TOP_CATEGORIES = f"SELECT label, n_views FROM ({CATEGORY_COUNTS}) WHERE rank <= 20"

DWELL_HISTOGRAM = """
WITH known AS (
    SELECT active_time AS x, min(x) OVER () AS lo, max(x) OVER () - lo AS span
    FROM page_views WHERE isfinite(active_time)
), counts AS (
    SELECT CASE WHEN span = 0 THEN 0 ELSE least(999, floor(1000 * (x - lo) / span)) END AS bin,
        count(*) AS n
    FROM known GROUP BY bin
), bins AS (
    SELECT lo, span, unnest(range(CASE WHEN span = 0 THEN 1 ELSE 1000 END))::INT AS bin_no
    FROM (SELECT DISTINCT lo, span FROM known)
)
SELECT bin_no, lo + bin_no * span / 1000 AS lower_edge,
    lo + (bin_no + 1) * span / 1000 AS upper_edge, coalesce(n, 0) AS n_views,
    row_number() OVER (ORDER BY n_views DESC, bin_no) = 1 AS is_mode
FROM bins LEFT JOIN counts ON bin = bin_no
"""

READ_COUNT_DENSITY = f"""
WITH users AS (
    SELECT n_readings AS n, stddev_samp(n) OVER () * pow(count(*) OVER (), -0.2) AS h,
        min(n) OVER () - 3 * h AS lo, max(n) OVER () + 3 * h AS hi
    FROM ({READER_VIEW_COUNTS})
), points AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM users WHERE h > 0)
), densities AS (
    SELECT point_no, x, avg(exp(-pow((x - n) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS raw
    FROM points GROUP BY point_no, x
)
SELECT point_no, x, CASE WHEN raw < 1e-100 THEN 0 ELSE raw END AS density FROM densities
"""

EXPLORATION_REPORT = f"""
WITH restored AS (SELECT * EXCLUDE (seq) FROM ({RESTORE_WIDE_LOG})), labels AS (
    SELECT label, count(*) AS n
    FROM (SELECT unnest(string_split(category, '|')) AS label FROM restored) GROUP BY label
)
SELECT count(*) AS n_events,
    (SELECT count(*) FROM restored WHERE COLUMNS(*) IS NOT NULL) AS n_complete,
    {_DWELL_METRICS},
    (SELECT active_time FROM restored WHERE isfinite(active_time)
        GROUP BY active_time ORDER BY count(*) DESC, active_time LIMIT 1) AS modal_dwell,
    (SELECT count(*) FROM labels) AS n_labels,
    (SELECT coalesce(list(label ORDER BY n DESC, label), [])[:5] FROM labels) AS top_labels
FROM restored
"""
