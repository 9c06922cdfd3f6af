"""DuckDB SQL stating what the message-log and consumer-position jobs return."""

from logweave.plans.keyed_sql import _ACCEPTED, _HASHES

_POSITIONS = """
saved AS (SELECT group_id, topic, "partition", arg_max(next_offset, batch_id) AS next_offset
          FROM consumer_positions GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM consumer_positions),
parts AS (SELECT g.group_id, g.topic, r."partition" FROM groups g JOIN (SELECT DISTINCT topic, "partition" FROM topic_records) r USING (topic)
          UNION SELECT group_id, topic, "partition" FROM saved),
pos AS (SELECT p.group_id, p.topic, p."partition", coalesce(s.next_offset, 0)::BIGINT AS next_offset
        FROM parts p LEFT JOIN saved s USING (group_id, topic, "partition")),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL),
lag AS (SELECT p.*, coalesce(e.end_offset, 0)::BIGINT AS end_offset,
               (coalesce(e.end_offset, 0) - p.next_offset)::BIGINT AS lag
        FROM pos p LEFT JOIN ends e USING (topic, "partition"))"""

CURRENT_POSITIONS = f'WITH {_POSITIONS} SELECT group_id, topic, "partition", next_offset FROM pos'

CONSUMER_LAG = f'WITH {_POSITIONS} SELECT group_id, topic, "partition", next_offset, end_offset, lag FROM lag'

RATE_LIMITED_OFFSET_RANGES = f"""WITH {_POSITIONS},
b AS (SELECT topic, "partition", next_offset AS s, end_offset AS e,
             unnest(range(0, ((end_offset - next_offset + 49) // 50)::BIGINT)) AS batch
      FROM lag WHERE group_id = 'clicks-wordcount' AND end_offset > next_offset)
SELECT batch::BIGINT AS batch, topic, "partition", (s + 50 * batch)::BIGINT AS from_offset,
       least(e, s + 50 * batch + 50)::BIGINT AS until_offset
FROM b"""

OFFSET_AUDIT = """
SELECT topic, "partition", count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS repeats,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing
FROM topic_records GROUP BY ALL"""

STAMP_RECORD_TIMES = """
SELECT DISTINCT topic, "partition", "offset", strftime("timestamp", '%Y-%m-%d') AS day,
       (epoch_us("timestamp") // 1000)::BIGINT AS epoch_ms
FROM topic_records"""

DEDUP_TOPIC_RECORDS = """
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM topic_records"""

# Click values cut at tabs using DuckDB's escaped text of the bytes (every
# byte outside printable ASCII, tab included, reads as \xHH).  Only the
# ASCII numeric fields are read from it, so invalid UTF-8 elsewhere in a
# value does not matter.
_CLICK_NUMBERS = r"""
recs AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 'user_clicks'),
esc AS (SELECT "partition", "offset", value::VARCHAR AS t FROM recs WHERE value IS NOT NULL),
cut AS (SELECT "partition", "offset",
          CASE WHEN t = '' THEN ['']
               WHEN regexp_replace(t, '(\\x09)+$', '') = '' THEN []::VARCHAR[]
               ELSE string_split(regexp_replace(t, '(\\x09)+$', ''), '\x09') END AS f
        FROM esc),
clicks AS (
  SELECT "partition", "offset",
         TRY_CAST(f[2] AS BIGINT) AS epoch_ms, TRY_CAST(f[3] AS BIGINT) AS user_id
  FROM cut
  WHERE len(f) = 6
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)"""

HOURLY_UNIQUE_USERS = f"""WITH {_CLICK_NUMBERS}
SELECT date_trunc('hour', make_timestamp(epoch_ms * 1000)) AS hour_start,
       count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users
FROM clicks WHERE epoch_ms BETWEEN -62135596800000 AND 253402300799999 GROUP BY ALL"""

CLICK_GAP_PER_USER = f"""WITH {_CLICK_NUMBERS}
SELECT user_id, epoch_ms, coalesce(lag(epoch_ms) OVER (PARTITION BY user_id ORDER BY epoch_ms), 0) AS prev_epoch_ms
FROM clicks"""

# UTF-8 text of a binary column with each invalid byte as U+FFFD.  DuckDB's
# decode refuses invalid bytes, so a value that fails is re-read from its
# escaped text with the bytes FE and FF (never valid in UTF-8, the invalid
# bytes these logs carry) turned into EF BF BD first.
_DECODE = (r"coalesce(TRY(decode({x})), "
           r"decode(regexp_replace({x}::VARCHAR, '\\x(FF|FE)', '\\xEF\\xBF\\xBD', 'g')::BLOB))")

_NUM = "(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"

_CLICKS = f"""
crecs AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM topic_records
          WHERE topic = 'user_clicks'),
ctxt AS (SELECT "partition", "offset", "timestamp", {_DECODE.format(x='value')} AS t FROM crecs),
ccut AS (SELECT *, CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN ['']
                        WHEN rtrim(t, chr(9)) = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(t, chr(9)), chr(9)) END AS f FROM ctxt),
classified AS (
  SELECT *, CASE WHEN t IS NULL THEN 'null_value'
                 WHEN len(f) <> 6 THEN 'field_count'
                 WHEN NOT ({_NUM.format(x='f[2]')} AND {_NUM.format(x='f[3]')} AND {_NUM.format(x='f[4]')})
                      THEN 'bad_number' END AS reason
  FROM ccut),
good AS (
  SELECT "partition", "offset", "timestamp", f[1] AS day, CAST(f[2] AS BIGINT) AS epoch_ms,
         CAST(f[3] AS BIGINT) AS user_id, CAST(f[4] AS BIGINT) AS page_id, f[5] AS channel, f[6] AS action
  FROM classified WHERE reason IS NULL)"""

PARSE_CLICK_RECORDS = f"""WITH {_CLICKS}
SELECT "partition", "offset", day, epoch_ms, user_id, page_id, channel, action FROM good"""

BAD_CLICK_RECORDS = f"""WITH {_CLICKS}
SELECT "partition", "offset", t AS value_text, reason FROM classified WHERE reason IS NOT NULL"""

DAILY_CHANNEL_ACTION_COUNTS = f"""WITH {_CLICKS}
SELECT day, channel, action, count(*)::BIGINT AS clicks, count(DISTINCT user_id)::BIGINT AS users
FROM good GROUP BY ALL"""

TOP_PAGES_PER_DAY = f"""WITH {_CLICKS},
c AS (SELECT day, page_id, count(*)::BIGINT AS clicks FROM good GROUP BY ALL),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY clicks DESC, page_id) AS rank, page_id, clicks
      FROM c)
SELECT day, rank::INTEGER AS rank, page_id, clicks FROM r WHERE rank <= 10"""

_CLICK_TOKENS = f"""{_CLICKS},
toks AS (SELECT unnest(f) AS word FROM ccut WHERE t IS NOT NULL AND len(f) > 0)"""

TOKEN_SELF_JOIN_REDUCE = f"""WITH {_CLICK_TOKENS}
SELECT word, (count(*) * count(*))::BIGINT AS c1, 1::BIGINT AS c2 FROM toks GROUP BY word"""

DISTINCT_TOKEN_COUNT = f"""WITH {_CLICK_TOKENS}
SELECT count(DISTINCT word)::BIGINT AS tokens FROM toks"""

CLICK_WINDOWED_COUNTS_LATE_DROP = f"""WITH {_CLICKS},
r AS (SELECT epoch_us("timestamp") // 5000000 AS b, epoch_ms * 1000 AS s, channel FROM good
      WHERE epoch_ms BETWEEN -62135596800000 AND 253402300799999),
mb AS (SELECT b, max(s) AS m FROM r GROUP BY b),
wm AS (SELECT b, max(m) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
       FROM mb),
kept AS (SELECT r.* FROM r JOIN wm USING (b)
         WHERE wm.before IS NULL OR floor(r.s / 60000000) * 60000000 + 60000000 > wm.before - 600000000)
SELECT make_timestamp((floor(s / 60000000) * 60000000)::BIGINT) AS window_start, channel,
       count(*)::BIGINT AS clicks
FROM kept GROUP BY ALL"""

UNCONSUMED_RECORDS = f"""WITH {_POSITIONS},
g AS (SELECT topic, "partition", next_offset FROM pos WHERE group_id = 'clicks-wordcount'),
recs AS (SELECT DISTINCT r.topic, r."partition", r."offset", r."key", r.value, r."timestamp"
         FROM topic_records r JOIN g USING (topic, "partition") WHERE r."offset" >= g.next_offset)
SELECT topic, "partition", "offset", {_DECODE.format(x='"key"')} AS "key",
       {_DECODE.format(x='value')} AS value, "timestamp"
FROM recs"""

DECODE_RECORD_VALUES = f"""
SELECT topic, "partition", "offset", {_DECODE.format(x='"key"')} AS key_text,
       {_DECODE.format(x='value')} AS value_text
FROM topic_records"""

CLICKS_WITH_USER_PROFILE = f"""WITH {_CLICKS}, {_ACCEPTED}, {_HASHES}
SELECT g."partition", g."offset", g.user_id, g.page_id, h.fields['city'] AS city, h.fields['level'] AS level
FROM good g LEFT JOIN h ON h.key = 'user:' || CAST(g.user_id AS VARCHAR)"""

TOPIC_WORD_COUNT_WITH_COMMITS = f"""
WITH recs AS (SELECT DISTINCT "partition", "offset", value FROM topic_records
              WHERE topic = 'user_clicks' AND value IS NOT NULL),
txt AS (SELECT {_DECODE.format(x='value')} AS t FROM recs),
cut AS (SELECT CASE WHEN t = '' THEN [''] WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(t, ' '), ' ') END AS f FROM txt)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(f) AS word FROM cut WHERE len(f) > 0) GROUP BY word"""

TOPIC_WORD_COUNT_FROM_LEDGER = f"""WITH {_POSITIONS},
g AS (SELECT "partition", next_offset FROM pos
      WHERE group_id = 'clicks-wordcount' AND topic = 'user_clicks'),
recs AS (SELECT DISTINCT r."partition", r."offset", r.value FROM topic_records r
         LEFT JOIN g USING ("partition")
         WHERE r.topic = 'user_clicks' AND r.value IS NOT NULL AND r."offset" >= coalesce(g.next_offset, 0)),
txt AS (SELECT {_DECODE.format(x='value')} AS t FROM recs),
cut AS (SELECT CASE WHEN t = '' THEN [''] WHEN rtrim(t, chr(9)) = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(t, chr(9)), chr(9)) END AS f FROM txt)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(f) AS word FROM cut WHERE len(f) > 0) GROUP BY word"""

FORMAT_CLICK_RECORDS = f"""WITH {_CLICKS}
SELECT 'key-' || CAST(row_number() OVER (ORDER BY "partition", "offset") AS VARCHAR) AS "key",
       concat_ws(chr(9), day, CAST(epoch_ms AS VARCHAR), CAST(user_id AS VARCHAR),
                 CAST(page_id AS VARCHAR), channel, action) AS value
FROM good"""

REGISTRATION_ATTRIBUTION = f"""WITH {_CLICKS},
v AS (SELECT user_id, epoch_ms, arg_max(channel, ("partition", "offset")) AS channel
      FROM good WHERE action = 'View' GROUP BY ALL)
SELECT r."partition", r."offset", r.user_id, r.epoch_ms, r.channel,
       v.channel AS view_channel, v.epoch_ms AS view_epoch_ms
FROM good r ASOF LEFT JOIN v ON r.user_id = v.user_id AND r.epoch_ms >= v.epoch_ms
WHERE r.action = 'Register'"""

RATE_LIMITED_WORD_COUNTS = f"""WITH {_POSITIONS},
g AS (SELECT "partition", next_offset FROM pos
      WHERE group_id = 'clicks-wordcount' AND topic = 'user_clicks'),
recs AS (SELECT DISTINCT (r."offset" - coalesce(g.next_offset, 0)) // 50 AS batch, r."partition", r."offset", r.value
         FROM topic_records r LEFT JOIN g USING ("partition")
         WHERE r.topic = 'user_clicks' AND r.value IS NOT NULL AND r."offset" >= coalesce(g.next_offset, 0)),
cut AS (SELECT batch, rtrim({_DECODE.format(x='value')}, chr(9)) AS t, octet_length(value) AS n FROM recs)
SELECT batch::BIGINT AS batch, word, count(*)::BIGINT AS n
FROM (SELECT batch, unnest(string_split(t, chr(9))) AS word FROM cut WHERE t <> '' OR n = 0) GROUP BY ALL"""
