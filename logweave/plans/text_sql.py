"""DuckDB SQL stating what the text-line jobs return."""

_TOKENS = """
cut AS (
  SELECT arrival_ts, host,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ ]+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '[ ]+$', ''), ' ') END AS f
  FROM text_lines),
tokens AS (SELECT arrival_ts, host, unnest(range(len(f)))::INTEGER AS pos, unnest(f) AS word
           FROM cut WHERE len(f) > 0)"""

SPLIT_LINE_TOKENS = f"WITH {_TOKENS} SELECT arrival_ts, host, pos, word FROM tokens"

WORD_COUNT_BATCH = f"WITH {_TOKENS} SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word"
