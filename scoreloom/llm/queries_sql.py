"""Declarative DuckDB SQL equivalents of the exact queries, used as reference results in tests."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS n FROM words WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, array_to_string(words[i : i + n - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - n + 2)) AS starts(i)
), document_windows AS (
    SELECT doc_id, i, n, array_to_string(words[i : i + n - 1], ' ') AS phrase
    FROM words, (SELECT DISTINCT n FROM items), unnest(range(1, len(words) - n + 2)) AS starts(i)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM document_windows JOIN item_windows USING (phrase), unnest(range(i, i + n)) AS covered(word)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

TEXT_MEASUREMENTS = r"""
WITH split AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS i,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), repeated AS (
    SELECT doc_id, i FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n FROM repeated, unnest([i, i + 1, i + 2]) AS members(word) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER}) AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
