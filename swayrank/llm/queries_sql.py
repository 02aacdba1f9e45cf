"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Assumes unique ids."""

_WORDS_CTE = r"""
tokenised AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM tokenised
)"""


def _build_windows_cte(size: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    ) AS phrase
    FROM placed QUALIFY place + {size - 1} <= n_words
)"""


def _build_window_dedup_sql(size: int) -> str:
    return f"""
WITH {_WORDS_CTE}, {_build_windows_cte(size)},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + {size})) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM tokenised LEFT JOIN kept USING (doc_id)"""


REPEATED_SUBSTRINGS = _build_window_dedup_sql(13)

REPEATED_PASSAGES = _build_window_dedup_sql(50)

RULE_VERDICTS = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(3)},
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeated FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ) GROUP BY doc_id
),
lined AS (
    SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
        AS lines
    FROM tokenised
),
counted AS (
    SELECT *, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeated, 0) AS n_repeat_words
    FROM lined LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND n_dup_lines <= 0.7::DOUBLE * len(lines)
           AND n_symbols <= 0.1::DOUBLE * n_words
           AND len(regexp_extract_all(text, '!')) <= 0.3::DOUBLE * n_words
           AND len(regexp_extract_all(text, '[A-Z]')) <= 0.4::DOUBLE * word_chars
           AND len(regexp_extract_all(text, '[0-9]')) <= 0.4::DOUBLE * word_chars
           AND len([w FOR w IN words IF NOT regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')])
               <= 0.3::DOUBLE * n_words
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM counted"""
