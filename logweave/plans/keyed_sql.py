"""DuckDB SQL stating what the key/value store jobs return."""

_ACCEPTED = """
w AS (SELECT DISTINCT seq, key, upper(cmd) AS cmd, field, value, written_at FROM kv_commands),
t AS (SELECT *, CASE cmd WHEN 'SET' THEN 'string' WHEN 'LPUSH' THEN 'list' WHEN 'HSET' THEN 'hash' END AS wtype FROM w),
kt AS (SELECT key, arg_min(wtype, seq) AS type FROM t WHERE wtype IS NOT NULL GROUP BY key),
acc AS (SELECT t.*, kt.type FROM t JOIN kt USING (key) WHERE t.wtype = kt.type)"""

KV_LATEST_STRING = f"""WITH {_ACCEPTED}
SELECT key, arg_max(value, seq) AS value, max(seq) AS seq FROM acc WHERE type = 'string' GROUP BY key"""

KV_LIST_RANGE = f"""WITH {_ACCEPTED}
SELECT key, (row_number() OVER (PARTITION BY key ORDER BY seq DESC) - 1)::BIGINT AS pos, value
FROM acc WHERE type = 'list'"""

_HASHES = """
hf AS (SELECT key, field, arg_max(value, seq) AS value FROM acc
       WHERE type = 'hash' AND field IS NOT NULL GROUP BY key, field),
h AS (SELECT key, map(list(field ORDER BY field), list(value ORDER BY field)) AS fields FROM hf GROUP BY key)"""

KV_HASH_SNAPSHOT = f"WITH {_ACCEPTED}, {_HASHES} SELECT key, fields FROM h"

KV_HASH_LOOKUP = f"""WITH {_ACCEPTED}, {_HASHES}
SELECT key, [fields['nick'], fields['city'], fields['level']] AS values FROM h"""

KV_SCAN_KEYS = f"WITH {_ACCEPTED} SELECT DISTINCT key FROM acc"

KV_COMPACTED_SNAPSHOT = f"""WITH {_ACCEPTED}, {_HASHES},
k AS (
  SELECT key, any_value(type) AS type,
    CASE WHEN any_value(type) = 'string' THEN arg_max(value, seq) END AS str_value,
    CASE WHEN any_value(type) = 'list' THEN list(value ORDER BY seq DESC) END AS list_value,
    count(*)::BIGINT AS writes, arg_max(written_at, seq) AS updated_at
  FROM acc GROUP BY key)
SELECT k.key, k.type, k.str_value, k.list_value, h.fields AS hash_value, k.writes, k.updated_at
FROM k LEFT JOIN h USING (key)"""
