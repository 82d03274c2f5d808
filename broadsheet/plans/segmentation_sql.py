"""DuckDB SQL equivalents of the deterministic segmentation jobs."""

from broadsheet.plans.preparation_sql import READERS_WITH_FINITE_TOTALS
from broadsheet.schemas import READER_ATTRIBUTES, READER_TOTALS

_FIELDS = [(name, name, "1") for name in READER_ATTRIBUTES] + [
    (name, "NULL", name) for name in READER_TOTALS
]

READER_FIELDS = " UNION ALL ".join(f"""
    SELECT user_id, stored_cluster, {field_no} AS field_no, '{name}' AS field_name,
        {level_expr} AS level_name, {value_expr}::DOUBLE AS amount
    FROM ({READERS_WITH_FINITE_TOTALS})
    """ for field_no, (name, level_expr, value_expr) in enumerate(_FIELDS))

ENCODE_READERS = f"""
SELECT user_id, field_name,
    (dense_rank() OVER (ORDER BY field_no, level_name NULLS LAST) - 1)::INT AS feature_index,
    level_name, coalesce(amount, 0) AS feature_value
FROM ({READER_FIELDS})
"""

KMEANS_ASSIGN = f"""
WITH ranged AS (
    SELECT *, min(amount) FILTER (stored_cluster IS NOT NULL) OVER field AS lo,
        max(amount) FILTER (stored_cluster IS NOT NULL) OVER field AS hi
    FROM ({READER_FIELDS}) WINDOW field AS (PARTITION BY field_no)
    QUALIFY count(stored_cluster) OVER (PARTITION BY field_no, level_name) > 0
), cells AS (
    SELECT user_id, stored_cluster, dense_rank() OVER (ORDER BY field_no, level_name) AS place,
        CASE WHEN field_no < {len(READER_ATTRIBUTES)} THEN 1
            ELSE coalesce((amount - lo) / nullif(hi - lo, 0), 0) END AS x
    FROM ranged
), sizes AS (
    SELECT stored_cluster, count(*) AS n FROM readers GROUP BY stored_cluster
), centres AS (
    SELECT stored_cluster AS cluster_id, place, sum(x) / n AS c,
        sum(c * c) OVER (PARTITION BY stored_cluster) AS length2
    FROM cells JOIN sizes USING (stored_cluster) GROUP BY stored_cluster, place, n
), distances AS (
    SELECT user_id, stored_cluster, cluster_id, own2 + length2 - 2 * sum(x * c) AS distance2
    FROM (SELECT *, sum(x * x) OVER (PARTITION BY user_id) AS own2 FROM cells)
    JOIN centres USING (place) GROUP BY user_id, stored_cluster, cluster_id, own2, length2
)
SELECT * FROM distances
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(distance2, 9), cluster_id) = 1
"""
