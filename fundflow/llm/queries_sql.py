"""DuckDB equivalents of the parts of :mod:`fundflow.llm.queries` that can be expressed in SQL."""

import string


def _lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_PLAIN_WORDS = (
    rf"regexp_extract_all({_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Equivalent to language_model_scores, without the byte-level model's columns.
WORD_MODEL_SCORES = rf"""WITH tokens AS (
    SELECT row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out,
           unnest(list_append(regexp_extract_all({_lower("text")}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (SELECT *, row_number() OVER () AS row_no FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY 1),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, held_out, n"""

# Equivalent to benchmark_overlap, without the longest_match column.
WINDOW_HITS = f"""WITH items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item, size, words[first:first + size - 1] AS run
    FROM (SELECT *, least(len(words), 13) AS size, unnest(range(1, len(words) - size + 2)) AS first FROM items)
    WHERE size > 0),
texts AS (SELECT row_number() OVER () AS row_no, doc_id, {_PLAIN_WORDS} AS words FROM documents),
runs AS (
    SELECT row_no, size, unnest([{{'first': first, 'run': words[first:first + size - 1]}}
                                 FOR first IN range(1, len(words) - size + 2)], max_depth := 2)
    FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT row_no, item, unnest(range(first, first + size)) AS place FROM runs JOIN windows USING (size, run))
    GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_no)"""

URL_VERDICTS = f"""WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT row_number() OVER () AS row_no, page_id, {_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1"""
