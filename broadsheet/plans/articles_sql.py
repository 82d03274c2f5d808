"""DuckDB reference queries for the article jobs. Rankings use brute force over all pairs."""

from broadsheet.plans.preparation_sql import DISTINCT_ROWS

_CLEAN_FIELDS = ", ".join(rf"""coalesce(array_to_string([
        token FOR token IN regexp_split_to_array(lower({field}), '[\s\v\x85\p{{Z}}]+')
        IF regexp_full_match(token, '\p{{L}}+') AND NOT list_contains(stops, token)
    ], ' '), '') AS clean_{field}""" for field in ("title", "keywords", "author"))
_STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words) AS stops"

ARTICLE_TEXT = f"""
SELECT document_id, {_CLEAN_FIELDS},
    concat(clean_title, lower(category), clean_keywords, clean_author) AS content_text
FROM (SELECT *, {_STOP_LIST} FROM ({DISTINCT_ROWS}))
"""

STRIP_TITLE_MARKUP = rf"""
SELECT document_id, regexp_replace(coalesce(title, ''), '<.*?>', '', 'g') AS plain_title,
    coalesce(array_to_string(regexp_extract_all(plain_title, '[\pL\pN_]+'), ' '), '') AS title_words
FROM ({DISTINCT_ROWS})
"""

ARTICLE_TFIDF = rf"""
WITH tokenised AS (
    SELECT document_id, count(*) OVER () AS n, [
        token FOR token IN regexp_extract_all(content_text, '[\pL\pN_]{{2,}}')
        IF NOT list_contains(stops, token)] AS tokens
    FROM (SELECT *, {_STOP_LIST} FROM ({ARTICLE_TEXT}))
), occurrences AS (
    SELECT document_id, n, unnest(flatten([
        [array_to_string(tokens[i:i + extra], ' ') FOR i IN range(1, len(tokens) - extra + 1)]
        FOR extra IN [0, 1, 2]])) AS term
    FROM tokenised
), counts AS (
    SELECT document_id, n, term, count(*) AS term_count,
        count(*) OVER (PARTITION BY term) AS doc_freq,
        term_count * (ln((1 + n) / (1 + doc_freq)) + 1) AS raw
    FROM occurrences GROUP BY document_id, n, term
)
SELECT document_id, term, term_count, doc_freq,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY document_id)) AS weight
FROM counts WHERE doc_freq <= 0.8 * n
"""

# Ranks catalogue articles per query. Requires the tables queries(id, k) and seeds(id, document_id).
RANKING_BY_SEEDS = f"""
WITH weights AS MATERIALIZED ({ARTICLE_TFIDF}), scores AS (
    SELECT id, other.document_id, sum(own.weight * other.weight) AS total
    FROM seeds JOIN weights own USING (document_id) JOIN weights other USING (term) GROUP BY ALL
), pairs AS (
    SELECT id, k, unnest((SELECT list(DISTINCT document_id) FROM articles)) AS document_id
    FROM queries
)
SELECT id, row_number() OVER (
        PARTITION BY id ORDER BY round(coalesce(total, 0), 9) DESC, document_id)::INT AS rank,
    document_id, coalesce(total, 0) AS score
FROM pairs ANTI JOIN seeds USING (id, document_id) LEFT JOIN scores USING (id, document_id)
QUALIFY rank <= k
"""

CONTENT_FROM_VIEWED_LISTS = f"""
WITH queries AS (SELECT DISTINCT request_id AS id, top_k AS k, viewed_ids FROM rec_requests),
seeds AS (SELECT id, unnest(viewed_ids) AS document_id FROM queries)
SELECT id AS request_id, rank, document_id, score FROM ({RANKING_BY_SEEDS})
"""

RELATED_ARTICLES_BY_TEXT = f"""
WITH queries AS (SELECT DISTINCT document_id AS id, 10 AS k FROM articles),
seeds AS (SELECT id, id AS document_id FROM queries)
SELECT id AS document_id, rank, ranked.document_id AS related_id, score AS similarity
FROM ({RANKING_BY_SEEDS}) ranked
"""

ARTICLE_FEATURES = """
WITH firsts AS (
    SELECT * FROM wide_views WHERE document_id IS NOT NULL AND category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY export_seq) = 1
)
SELECT document_id, 'category' AS feature_kind, unnest(string_split(category, '|')) AS feature
FROM firsts
UNION
SELECT document_id, 'device', device_type FROM firsts WHERE device_type IS NOT NULL
"""

MULTI_HOT_CATEGORIES = f"""
SELECT document_id, list(place ORDER BY place) AS positions,
    max(max(place)) OVER () + 1 AS n_features
FROM (
    SELECT document_id, dense_rank() OVER (ORDER BY feature_kind, feature) - 1 AS place
    FROM ({ARTICLE_FEATURES})
) GROUP BY document_id
"""

SIMILAR_ARTICLES_BY_FEATURES = f"""
WITH sets AS (
    SELECT document_id, list(feature_kind || '=' || feature) AS features
    FROM ({ARTICLE_FEATURES}) GROUP BY document_id
), pairs AS (
    SELECT a.document_id, b.document_id AS related_id, len(list_intersect(a.features, b.features))
        / sqrt(len(a.features) * len(b.features)) AS similarity
    FROM sets a JOIN sets b ON a.document_id <> b.document_id
)
SELECT document_id, row_number() OVER (
        PARTITION BY document_id ORDER BY round(similarity, 9) DESC, related_id)::INT AS rank,
    related_id, similarity
FROM pairs QUALIFY rank <= 10
"""
