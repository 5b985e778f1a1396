"""DuckDB SQL for :mod:`tallywick.queries.words`."""

# Word length in UTF-16 code units.
_WORD_LENGTH = r"length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))"

_CORPUS_LINES = r"""
SELECT lang, source,
       unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n'))
           AS line
FROM documents WHERE text <> ''
"""


def _select_tokens(lines_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (line, words), generate_subscripts(words, 1)::INTEGER AS word_no,
           unnest(words) AS word
    FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS words FROM ({lines_sql}))
    WHERE line = '' OR rtrim(line, ' ') <> ''
    """


TOKENS = _select_tokens("SELECT * FROM text_lines")

COUNT_DOCUMENTS = "SELECT count(*) AS n_rows FROM text_lines"

TOKENIZE_DOCUMENTS = f"SELECT line_id, word_no, word FROM ({TOKENS})"

DOCUMENT_TERM_COUNTS = (
    f"SELECT line_id, word, count(*) AS n FROM ({TOKENS}) GROUP BY ALL"
)

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({TOKENS}) GROUP BY word"

WORD_AND_LINE_COUNT = f"""
SELECT word, count(*) AS n, count(DISTINCT line_id) AS n_lines FROM ({TOKENS}) GROUP BY word
"""

WORD_COUNT_BY_FILE = f"""
SELECT file_name, word, count(*) AS n_in_file,
       (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n
FROM ({TOKENS}) GROUP BY file_name, word
"""

DISTINCT_WORD_COUNT = f"SELECT count(DISTINCT word) AS n_words FROM ({TOKENS})"

AVERAGE_WORD_LENGTH = f"""
SELECT count(*) AS n_words, coalesce(sum({_WORD_LENGTH}), 0)::BIGINT AS total_length,
       total_length // nullif(n_words, 0) AS avg_word_length
FROM ({WORD_COUNT})
"""

WORD_LENGTH_DISTRIBUTION = f"""
SELECT {_WORD_LENGTH}::INTEGER AS word_length, count(*) AS n_words, sum(n)::BIGINT AS n_tokens
FROM ({WORD_COUNT}) GROUP BY word_length
"""

VOCABULARY_COVERAGE = f"""
SELECT *, row_number() OVER by_frequency AS rank_no,
       sum(n) OVER by_frequency / sum(n) OVER () AS coverage
FROM ({WORD_AND_LINE_COUNT})
WINDOW by_frequency AS (ORDER BY n DESC, word)
"""

VOCABULARY_GROWTH = f"""
WITH tokens AS ({TOKENS}),
debuts AS (SELECT word, min(file_name) AS first_file FROM tokens GROUP BY word),
files AS (SELECT file_name, count(*) AS n_lines FROM text_lines GROUP BY file_name)
SELECT file_name, n_lines,
       (SELECT count(*) FROM tokens WHERE tokens.file_name = files.file_name) AS n_tokens,
       (SELECT count(*) FROM debuts WHERE first_file = file_name) AS n_new_words,
       (SELECT count(*) FROM debuts WHERE first_file <= file_name) AS vocabulary_size,
       (SELECT sum({_WORD_LENGTH})::BIGINT // nullif(count(*), 0)
        FROM debuts WHERE first_file <= file_name) AS avg_word_length
FROM files
"""

VOCABULARY_STATISTICS_BY_SOURCE = f"""
WITH sources AS (SELECT source, count(*) AS n_lines FROM ({_CORPUS_LINES}) GROUP BY source),
counts AS (SELECT source, word, count(*) AS n FROM ({_select_tokens(_CORPUS_LINES)}) GROUP BY ALL)
SELECT sources.source, n_lines, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       coalesce(sum({_WORD_LENGTH}), 0)::BIGINT AS total_length,
       total_length // nullif(n_words, 0) AS avg_word_length
FROM sources LEFT JOIN counts ON sources.source IS NOT DISTINCT FROM counts.source
GROUP BY sources.source, n_lines
"""

TOP_WORDS_BY_LANGUAGE = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, word))::INTEGER AS rank_no,
       word, n, n / sum(n) OVER (PARTITION BY lang) AS token_share
FROM (SELECT lang, word, count(*) AS n FROM ({_select_tokens(_CORPUS_LINES)}) GROUP BY ALL)
QUALIFY rank_no <= 20
"""
