"""The corpus results that DuckDB SQL can state. The tests compare both forms."""

import string

from tunelake.llm.phrase_index import WORD_PATTERN

_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORDS_EXPR = f"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), '{WORD_PATTERN}') AS words"

BENCHMARK_HITS = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS_EXPR} FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_WORDS_EXPR} FROM benchmark) WHERE len(words) > 0),
numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
following AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM following JOIN windows
    ON words[1] = split_part(phrase, ' ', 1) AND array_to_string(words[:size], ' ') = phrase)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

LISTED_URL_RULES = f"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, len(r.host || r.path)) AS rule
FROM parts p LEFT JOIN url_list r
ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY 1, 2, 3
"""
