"""Independent DuckDB reference queries for expected results, over views named after the tables."""

_ascii_lower_sql = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT_SQL = "coalesce(text, '')"

# Expected counts for `line_quality`.
TEXT_STATISTICS_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS text,
        regexp_extract_all({_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split({_TEXT_SQL}, chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# Expected unigram columns for `language_model_scores`. Requires a folds table (doc_id, held_out).
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all({_ascii_lower_sql(_TEXT_SQL)}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

_WORDS = rf"regexp_extract_all({_ascii_lower_sql(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width,
        unnest([words[p:p + width - 1] FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place,
        unnest([words[p:p + width - 1] FOR p IN range(1, len(words) + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list_distinct(list(item))) AS found
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
        FROM doc_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
