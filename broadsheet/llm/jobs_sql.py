"""DuckDB SQL reference queries for the corpus jobs with exact results. Assumes unique ids."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _windows(table: str, key: str, length: int) -> str:
    """Build SQL for each word, its position and the window of up to ``length`` words it starts."""
    return f"""
        SELECT *, list(word) OVER (
            PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
        ) AS run
        FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM {table})"""


BOILERPLATE_VERDICTS = rf"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text, {_WORDS.format("text")} AS words
    FROM documents),
windows AS ({_windows("docs", "doc_id", 3)}),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE len(run) = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT *, regexp_replace(
        regexp_replace(lower(line), '\pN+', '0', 'g'), '[^\pL\pM0]+', '', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(text) AS digest,
                 unnest(string_split(text, chr(10))) AS line FROM docs)),
duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
losses AS (
    SELECT doc_id, count(*) AS n, sum(length(line) + 1) AS n_characters
    FROM (FROM lines WHERE regexp_matches(line, '[\pL\pN]')
          QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, normalised) > 5)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(duplicates.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(n_characters, 0) <= length(text) + 1 AS kept,
       coalesce(losses.n, 0) AS n_lines_removed,
       1 - coalesce(n_characters, 0) / (length(text) + 1) AS kept_share
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN duplicates USING (doc_id)
     LEFT JOIN losses USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, text, {_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_windows("docs", "doc_id", 5)}) WHERE len(run) = 5 OR place = 1),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sets AS one JOIN sets AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM docs
    UNION
    SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = docs.doc_id) AS n_shingles,
       (SELECT min(other_id) FROM reached WHERE reached.doc_id = docs.doc_id) AS component_id,
       if(len(words) = 0, doc_id, min(doc_id) OVER (PARTITION BY text)) AS copy_of
FROM docs
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
patterns AS (FROM ({_windows("items", "item_id", 13)}) WHERE len(run) = 13 OR place = 1),
starts AS (
    SELECT doc_id, place, run[1:length] AS run
    FROM ({_windows("docs", "doc_id", 13)}), (SELECT DISTINCT len(run) AS length FROM patterns)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(starts.place, starts.place + len(run))) AS place
          FROM starts JOIN patterns USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
windows AS (
    SELECT doc_id, place, word,
           len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat
    FROM ({_windows("docs", "doc_id", 13)})),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM (FROM windows QUALIFY NOT bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
