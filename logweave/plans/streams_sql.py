"""DuckDB SQL stating what the text-stream jobs return once their input is
used up (arrival batches of 5 seconds, times in microseconds)."""

_TOKENS = """
cut AS (
  SELECT arrival_ts, sent_ts,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[ ]+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '[ ]+$', ''), ' ') END AS f
  FROM text_lines),
tokens AS (SELECT epoch_us(arrival_ts) AS a, epoch_us(sent_ts) AS s, unnest(f) AS word
           FROM cut WHERE len(f) > 0)"""

SOCKET_BATCH_WORD_COUNT = f"""WITH {_TOKENS}
SELECT make_timestamp(a // 5000000 * 5000000) AS batch_start, word, count(*)::BIGINT AS n
FROM tokens GROUP BY ALL"""

SOCKET_SLIDING_WORD_COUNT = f"""WITH {_TOKENS},
w AS (SELECT a // 5000000 * 5000000 - k * 5000000 AS start, word FROM tokens, range(3) AS t(k))
SELECT make_timestamp(start) AS window_start, make_timestamp(start + 15000000) AS window_end,
       word, count(*)::BIGINT AS n
FROM w GROUP BY ALL"""

SOCKET_RUNNING_WORD_COUNT = f"""WITH {_TOKENS}
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word"""

SOCKET_SLIDING_WORD_COUNT_KEEP_ZEROS = f"""WITH {_TOKENS},
c AS (SELECT a // 5000000 * 5000000 + 5000000 AS e, word, count(*) AS n FROM tokens GROUP BY ALL),
last AS (SELECT max(epoch_us(arrival_ts)) // 5000000 * 5000000 + 15000000 AS l FROM text_lines),
first AS (SELECT word, min(e) AS fe FROM c GROUP BY word),
grid AS (SELECT word, unnest(range(fe, (SELECT l FROM last) + 1, 5000000)) AS e FROM first)
SELECT make_timestamp(g.e) AS window_end, g.word, coalesce(sum(c.n), 0)::BIGINT AS n
FROM grid g LEFT JOIN c ON c.word = g.word AND c.e > g.e - 15000000 AND c.e <= g.e
GROUP BY ALL"""

SENT_TIME_WORD_COUNT_LATE_DROP = f"""WITH {_TOKENS},
r AS (SELECT a // 5000000 AS b, s, word FROM tokens WHERE s IS NOT NULL),
mb AS (SELECT b, max(s) AS m FROM r GROUP BY b),
wm AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
       FROM mb),
kept AS (SELECT r.* FROM r JOIN wm USING (b)
         WHERE wm.before IS NULL OR r.s // 5000000 * 5000000 + 5000000 > wm.before - 10000000)
SELECT make_timestamp(s // 5000000 * 5000000) AS window_start, word, count(*)::BIGINT AS n
FROM kept GROUP BY ALL"""
