"""Reference SQL (DuckDB dialect) for the word and character reports over ``note_lines``."""

# Words of every line: '' for an empty line, none for a line of spaces, else a split at single
# spaces after trailing spaces are stripped.
_WORDS = r"""
words AS (
  SELECT file_name, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM note_lines WHERE value = '' OR rtrim(value, ' ') <> ''
)"""

WORD_COUNT_SQL = f"WITH {_WORDS} SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word"

FREQUENT_WORDS_SQL = f"WITH {_WORDS} SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word HAVING count(*) >= 2"

WORD_COUNT_BY_FILE_SQL = f"""
WITH {_WORDS} SELECT file_name, word, count(*)::BIGINT AS count FROM words GROUP BY file_name, word
"""

_CHARS = """
SELECT ch, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(word, '.')) AS ch FROM vocabulary)
GROUP BY ch
"""

CHAR_COUNT_SQL = f"WITH {_WORDS}, vocabulary AS (SELECT DISTINCT word FROM words) {_CHARS}"

FREQUENT_WORD_CHARS_SQL = f"""
WITH {_WORDS}, vocabulary AS (SELECT word FROM words GROUP BY word HAVING count(*) >= 2) {_CHARS}
"""

TOP_WORDS_SQL = f"""
WITH {_WORDS}, counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM counts ORDER BY rank LIMIT 20
"""

SCAN_TEXT_LINES_SQL = "SELECT file_name, line_no, value FROM note_lines"

TOKENIZE_WORDS_SQL = r"""
SELECT file_name, line_no, unnest(string_split(rtrim(value, ' '), ' ')) AS word
FROM note_lines WHERE value = '' OR rtrim(value, ' ') <> ''
"""

EXPLODE_CHARS_SQL = f"""
WITH {_WORDS}, vocabulary AS (SELECT DISTINCT word FROM words)
SELECT word, unnest(regexp_extract_all(word, '.')) AS ch FROM vocabulary
"""
