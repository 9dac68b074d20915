"""DuckDB reference queries for the expected output of some corpus jobs. Written for readability, not performance."""

_WORDS_CTE = r"""
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM texts),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split)"""

_WINDOWS_CTE = """
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = {size}
)"""

SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_CTE}, {_WINDOWS_CTE.format(size=20)},
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(list) AS n_words, len(list) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH {_WORDS_CTE}, {_WINDOWS_CTE.format(size=5)},
twice AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM twice),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts),
counts AS (
    SELECT doc_id, len(list) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           (SELECT count(*) - count(DISTINCT line) FROM lines
            WHERE lines.doc_id = texts.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts JOIN split USING (doc_id)
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts
"""
