"""Straightforward DuckDB SQL reference implementations of three corpus queries, used as test oracles."""

QUALITY_RULES_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS line_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM parts
), phrases AS (
    SELECT line_no, place,
           string_agg(word, ' ') OVER (
               PARTITION BY line_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
           ) AS phrase
    FROM numbered QUALIFY place + 4 <= n_words
), repeats AS (
    SELECT line_no, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT line_no, unnest(range(place, place + 5)) AS covered
        FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY line_no, phrase) > 1)
    )
    GROUP BY line_no
), figures AS (
    SELECT doc_id, body, lines, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (line_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (
           base_failed
           OR body ILIKE '%lorem ipsum%'
           OR len(regexp_extract_all(body, '[\x{FFFD}\x00-\x08\x0E-\x1F]')) > greatest(2, 0.01e0 * length(body))
           OR n_symbols > greatest(2, 0.2e0 * n_words)
           OR 2 * len(regexp_extract_all(body, '[\pL\pM]')) < word_chars
           OR len(regexp_extract_all(body, '\p{Lu}')) > greatest(2, 0.45e0 * length(body))
           OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
           OR n_dup_lines > greatest(2, 0.5e0 * len(lines))
           OR len(regexp_extract_all(body, '(?m)^[\t\p{Zs}]*[-*•‣▪]')) > greatest(2, 0.9e0 * len(lines))
           OR len(regexp_extract_all(body, '(?m)(\.\.\.|…)[\t\p{Zs}]*\r?$')) > greatest(2, 0.3e0 * len(lines))
       ) AS kept
FROM figures
"""

PAGE_INDEX_SQL = """
WITH grouped AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[bit:bit + 4])::INT + 1] FOR bit IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM grouped
"""

REPEATED_WORDS_SQL = r"""
WITH parts AS (
    SELECT row_number() OVER () AS line_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT line_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM parts
), phrases AS (
    SELECT *, string_agg(word, ' ') OVER (
                  PARTITION BY line_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
              ) AS phrase
    FROM numbered
), judged AS (
    SELECT line_no, place, word,
           coalesce(place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY phrase) < doc_id, false) AS repeated
    FROM phrases
), kept AS (
    SELECT line_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS body
    FROM (FROM judged QUALIFY NOT bool_or(repeated) OVER (PARTITION BY line_no ORDER BY place ROWS 49 PRECEDING))
    GROUP BY line_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM parts LEFT JOIN kept USING (line_no)
"""
