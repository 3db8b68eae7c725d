"""Reference SQL (DuckDB dialect) for the word jobs over ``word_lines``."""

TOKENS = r"""
toks AS (
  SELECT file, unnest(CASE WHEN line = '' THEN ['']
                           WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM word_lines
),
counts AS (SELECT word, count(*)::BIGINT AS n FROM toks GROUP BY word)"""

_WITH = "WITH" + TOKENS

TOKENIZE_LINES_SQL = _WITH + "\nSELECT file, word FROM toks"

WORD_COUNT_SQL = _WITH + "\nSELECT word, n FROM counts"

TOP_WORDS_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM counts ORDER BY n DESC, word LIMIT 100"""

DICTIONARY_LOOKUP_SQL = """
SELECT w.file, w.line, coalesce(t.weight, -1.0) AS weight
FROM word_lines w LEFT JOIN term_weights t ON w.line = t.term"""

STREAM_RUNNING_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAM_WORD_COUNT_RESUME_SQL = WORD_COUNT_SQL
STREAM_DURABLE_WORD_COUNTERS_SQL = _WITH + "\nSELECT 'word' AS metric, word AS key, n AS value FROM counts"

WORD_SEARCH_INDEX_SQL = _WITH + """,
held AS (SELECT word, file, count(*)::BIGINT AS n FROM toks WHERE word <> '' GROUP BY word, file),
spread AS (SELECT word, count(*)::BIGINT AS n_files FROM held GROUP BY word)
SELECT word, file, n, n_files, n * ln(1 + (SELECT count(DISTINCT file) FROM word_lines) / n_files) AS weight
FROM held JOIN spread USING (word)"""
