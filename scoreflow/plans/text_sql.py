"""Reference SQL (DuckDB dialect) for the text jobs, over views named after the landed tables.

Each constant states what the matching job in ``scoreflow.plans.text`` returns; the test suite runs
both and compares them.
"""

# White space as a default string split sees it (see functions.common.WHITESPACE_CLASS).
_WS = r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

FILE_STEMS_SQL = """
SELECT DISTINCT file_name, split_part(file_name, '.', 1) AS stem FROM text_lines
"""

WORD_CHAR_TOKENS_SQL = """
SELECT file_name, line_no, landed_at, regexp_extract_all(value, '[\\p{L}\\p{N}_"]+') AS tokens FROM text_lines
"""

FIRST_RUN_TOKENS_SQL = """
SELECT file_name, line_no, landed_at,
       list_transform(regexp_extract_all(value, '(?:^| )[^ \\p{L}]*(\\p{L}+)', 1), lambda w: lower(w)) AS tokens
FROM text_lines
"""

LETTERS_ONLY_TOKENS_SQL = f"""
SELECT file_name, line_no, landed_at,
       list_filter(regexp_split_to_array(lower(regexp_replace(value, '[^\\p{{L}}{_WS}]', '', 'g')), '[{_WS}]+'),
                   lambda w: w <> '') AS tokens
FROM text_lines
"""


def _counts(tokens_sql: str) -> str:
    return f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(tokens) AS word FROM ({tokens_sql}))
GROUP BY word
"""


WORD_CHAR_COUNTS_SQL = _counts(WORD_CHAR_TOKENS_SQL)
FIRST_RUN_COUNTS_SQL = _counts(FIRST_RUN_TOKENS_SQL)
LETTERS_ONLY_COUNTS_SQL = _counts(LETTERS_ONLY_TOKENS_SQL)

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_CHAR_COUNTS_SQL})
ORDER BY count DESC, word
LIMIT 20
"""

DISTINCT_WORDS_BY_TOKENIZER_SQL = f"""
SELECT 'letters_only' AS tokenizer, CAST(sum(count) AS BIGINT) AS tokens, count(*) AS distinct_words FROM ({LETTERS_ONLY_COUNTS_SQL})
UNION ALL
SELECT 'first_run', CAST(sum(count) AS BIGINT), count(*) FROM ({FIRST_RUN_COUNTS_SQL})
UNION ALL
SELECT 'word_chars', CAST(sum(count) AS BIGINT), count(*) FROM ({WORD_CHAR_COUNTS_SQL})
"""

MERGED_PARTIAL_COUNTS_SQL = f"""
WITH stripped AS (
  SELECT regexp_replace(line, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS s FROM partial_counts
), split AS (
  SELECT string_split(s, chr(9)) AS parts FROM stripped
), used AS (
  SELECT parts[1] AS word,
         TRY_CAST(regexp_extract(parts[2], '^[{_WS}]*([+-]?[0-9]+)[{_WS}]*$', 1) AS BIGINT) AS n
  FROM split WHERE len(parts) = 2
)
SELECT word, CAST(sum(n) AS BIGINT) AS count FROM used WHERE n IS NOT NULL GROUP BY word
"""

NEWEST_VERSION_COUNTS_SQL = """
WITH versions AS (
  SELECT DISTINCT file_name, landed_at, split_part(file_name, '.', 1) AS stem FROM text_lines
), newest AS (
  SELECT stem, arg_max(file_name, (landed_at, file_name)) AS file_name, max(landed_at) AS landed_at
  FROM versions WHERE stem <> '' GROUP BY stem
), tokens AS (
  SELECT n.stem, unnest(regexp_extract_all(t.value, '[\\p{L}\\p{N}_"]+')) AS word
  FROM text_lines t JOIN newest n USING (file_name, landed_at)
)
SELECT stem, word, count(*) AS count FROM tokens GROUP BY stem, word
"""

WORD_COUNTS_BY_KIND_SQL = """
WITH tokens AS (
  SELECT regexp_extract(file_name, '^\\p{L}*') AS kind, unnest(regexp_extract_all(value, '[\\p{L}\\p{N}_"]+')) AS word FROM text_lines
), counts AS (SELECT kind, word, count(*) AS count FROM tokens GROUP BY kind, word)
SELECT kind, word, count, count / sum(count) OVER (PARTITION BY kind) AS share FROM counts
"""
