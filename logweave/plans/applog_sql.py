"""DuckDB SQL stating what the app log jobs return, over the same tables.

The jobs run on Spark; these statements are an independent second
derivation used by the tests.  Shared pieces are spelled out as CTE text.
"""

# Lines cut at '|' with trailing empty fields dropped, as the JVM splits.
_FIELDS = """
lines AS (
  SELECT log_file, line,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, '[|]+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '[|]+$', ''), '|') END AS f
  FROM app_log_lines),
split AS (
  SELECT log_file, line, f[1] AS prefix, f[2] AS payload, len(f) AS n_fields,
    len(f) = 2 AND regexp_matches(f[2], '[^\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]') AS valid
  FROM lines),
parsed AS (
  SELECT *, coalesce(json_valid(payload), false)
            AND CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' ELSE false END AS is_object
  FROM split)"""

_EVENTS = """
elements AS (
  SELECT *, unnest(CASE WHEN is_object AND json_type(payload::JSON, '$.et') = 'ARRAY'
                        THEN from_json(json_extract(payload::JSON, '$.et'), '["JSON"]') END) AS e
  FROM parsed),
events AS (
  SELECT log_file, line, prefix, payload, valid,
    json_extract_string(payload::JSON, '$.cm.mid') AS mid_id,
    json_extract_string(payload::JSON, '$.cm.uid') AS user_id,
    json_extract_string(e, '$.en') AS en,
    json_extract_string(e, '$.ett') AS ett,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.id') AS BIGINT) END AS id,
    e
  FROM elements)"""

_DAY = "strftime(epoch_ms(TRY_CAST(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN {x} END AS BIGINT)), '%Y-%m-%d')"

FLATTEN_APP_EVENTS = f"""
WITH {_FIELDS}, {_EVENTS}
SELECT mid_id, user_id, en, ett, id FROM events
"""

FLAG_VALID_LOG_LINES = f"""
WITH {_FIELDS}
SELECT log_file, line, prefix, payload, valid FROM split
"""

SQL_PAYLOAD_FUNCTION = f"""
WITH {_FIELDS}
SELECT log_file, line, payload FROM split
"""

_DISTINCT_FIELDS = _FIELDS.replace("FROM app_log_lines", "FROM (SELECT DISTINCT NULL AS log_file, line FROM app_log_lines)")

DEDUP_APP_EVENTS = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS}
SELECT prefix AS server_time, mid_id, user_id, en, ett, id FROM events
"""

DAILY_EVENT_COUNTS = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
dated AS (SELECT {_DAY.format(x='prefix')} AS dt, en, mid_id FROM events)
SELECT dt, en, count(*)::BIGINT AS events, count(DISTINCT mid_id)::BIGINT AS devices
FROM dated WHERE dt IS NOT NULL GROUP BY dt, en
"""

DAILY_ACTIVE_DEVICES = f"""
WITH {_FIELDS},
dev AS (
  SELECT {_DAY.format(x='prefix')} AS dt, json_extract_string(payload::JSON, '$.cm.mid') AS mid
  FROM parsed
  WHERE payload IS NOT NULL AND is_object AND json_type(payload::JSON, '$.cm.mid') = 'VARCHAR')
SELECT dt, count(DISTINCT mid)::BIGINT AS devices, count(*)::BIGINT AS lines
FROM dev WHERE dt IS NOT NULL GROUP BY dt
"""

DEVICE_EVENT_GAPS = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
g AS (
  SELECT mid_id, CASE WHEN regexp_full_match(ett, '[+-]?[0-9]+') THEN TRY_CAST(ett AS BIGINT) END AS ett_ms
  FROM events WHERE mid_id IS NOT NULL)
SELECT mid_id, ett_ms, coalesce(lag(ett_ms) OVER (PARTITION BY mid_id ORDER BY ett_ms), 0) AS prev_ett_ms
FROM g WHERE ett_ms IS NOT NULL
"""

TOP_DEVICES_PER_DAY = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
c AS (
  SELECT {_DAY.format(x='prefix')} AS dt, mid_id, count(*)::BIGINT AS events
  FROM events WHERE mid_id IS NOT NULL GROUP BY ALL),
r AS (
  SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY events DESC, mid_id) AS rank, mid_id, events
  FROM c WHERE dt IS NOT NULL)
SELECT dt, rank::INTEGER AS rank, mid_id, events FROM r WHERE rank <= 10
"""

FAVORITES_PER_COURSE = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
fav AS (
  SELECT
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.course_id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.course_id') AS BIGINT) END AS course_id,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.userid'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.userid') AS BIGINT) END AS userid
  FROM events WHERE en = 'favorites' AND {_DAY.format(x='prefix')} IS NOT NULL)
SELECT course_id, count(*)::BIGINT AS favorites, count(DISTINCT userid)::BIGINT AS users
FROM fav GROUP BY course_id
"""

COURSES_FAVORITED_TOGETHER = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
marks AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.course_id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.course_id') AS BIGINT) END AS course_id,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.userid'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.userid') AS BIGINT) END AS userid
  FROM events WHERE en = 'favorites' AND {_DAY.format(x='prefix')} IS NOT NULL),
pairs AS (
  SELECT a.course_id, b.course_id AS other_course_id, count(*)::BIGINT AS users
  FROM marks a JOIN marks b ON a.userid = b.userid AND a.userid <> 0 AND a.course_id <> b.course_id GROUP BY ALL),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY course_id ORDER BY users DESC, other_course_id))::INTEGER AS rank FROM pairs)
SELECT course_id, rank, other_course_id, users FROM ranked WHERE rank <= 10
"""

KV_MEMBER_INVENTORY = f"""
WITH {_FIELDS}, {_EVENTS},
kvs AS (SELECT en, json_extract(e, '$.kv') AS kv FROM events
        WHERE json_type(e, '$.kv') = 'OBJECT'),
members AS (SELECT en, m.key AS member, m.type AS t FROM kvs, json_each(kv) AS m)
SELECT en, member, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE t <> 'NULL')::BIGINT AS non_null,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))::BIGINT AS numeric
FROM members GROUP BY en, member
"""

PREVIEW_APP_EVENTS = f"""
WITH {_FIELDS}, {_EVENTS}
SELECT mid_id, user_id, en, ett, id FROM events
ORDER BY mid_id NULLS FIRST, user_id NULLS FIRST, en NULLS FIRST, ett NULLS FIRST, id NULLS FIRST
LIMIT 20
"""

QUARANTINE_BAD_LOG_LINES = f"""
WITH {_FIELDS},
r AS (
  SELECT log_file, line,
    CASE WHEN n_fields < 2 THEN 'no_payload'
         WHEN n_fields > 2 THEN 'extra_fields'
         WHEN NOT valid THEN 'blank_payload'
         WHEN NOT is_object THEN 'bad_json'
         WHEN coalesce(json_type(payload::JSON, '$.et'), 'NULL') <> 'ARRAY' THEN 'no_events'
    END AS reason
  FROM parsed)
SELECT log_file, line, reason FROM r WHERE reason IS NOT NULL
"""

LOAD_FAVORITES_BY_DAY_KEYS = f"""
WITH {_FIELDS}, {_EVENTS},
fav AS (
  SELECT mid_id, user_id,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.id') AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.course_id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.course_id') AS INTEGER) END AS course_id,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.userid'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.userid') AS INTEGER) END AS userid,
    json_extract_string(e, '$.kv.add_time') AS add_time,
    prefix AS server_time, {_DAY.format(x='prefix')} AS dt
  FROM events WHERE en = 'favorites')
SELECT * FROM fav WHERE dt IS NOT NULL
"""

# kv as a map of member name to text: strings unquoted, containers as JSON
# text, JSON null as null.
_KV_MAP = """CASE WHEN json_type(e, '$.kv') = 'OBJECT' THEN
      (SELECT map(list(m.key ORDER BY m.id), list(CASE WHEN m.type = 'NULL' THEN NULL
                                                       WHEN m.type = 'VARCHAR' THEN m.value ->> '$'
                                                       ELSE m.value::VARCHAR END ORDER BY m.id))
       FROM json_each(json_extract(e, '$.kv')) AS m) END"""

REPARSE_EVENT_ARRAY = f"""
WITH {_FIELDS}, {_EVENTS}
SELECT en, ett, {_KV_MAP} AS kv FROM events
"""

_CM = ["version_code", "version_name", "lang", "source", "os", "area", "model", "brand",
       "sdk_version", "gmail", "height_width", "app_time", "network", "lng", "lat"]

APP_EVENTS_WIDE = f"""
WITH {_FIELDS}, {_EVENTS}
SELECT log_file, prefix AS server_time, {_DAY.format(x='prefix')} AS dt,
       json_extract_string(payload::JSON, '$.ap') AS ap, mid_id, user_id,
       """ + ", ".join(f"json_extract_string(payload::JSON, '$.cm.{c}') AS {c}" for c in _CM) + f""",
       en, ett, {_KV_MAP} AS kv
FROM events WHERE valid
"""

LOAD_FAVORITES_BY_DAY = f"""
WITH {_FIELDS}, {_EVENTS},
fav AS (
  SELECT mid_id, user_id,
    """ + ", ".join(f"json_extract_string(payload::JSON, '$.cm.{c}') AS {c}" for c in _CM) + """,
    """ + ", ".join(f"""CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.{k}'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.{k}') AS INTEGER) END AS {k}""" for k in ["id", "course_id", "userid"]) + f""",
    json_extract_string(e, '$.kv.add_time') AS add_time,
    prefix AS server_time, {_DAY.format(x='prefix')} AS dt
  FROM events WHERE en = 'favorites')
SELECT * FROM fav WHERE dt IS NOT NULL
"""

EXTRACT_EVENT_ARRAY = f"""
WITH {_FIELDS}
SELECT log_file, line,
  CASE WHEN NOT valid THEN ''
       WHEN is_object AND json_type(payload::JSON, '$.et') IS DISTINCT FROM 'NULL'
            THEN json_extract(payload::JSON, '$.et')::VARCHAR END AS et_text,
  CASE WHEN valid AND is_object THEN json_extract_string(payload::JSON, '$.ap') END AS ap
FROM parsed
"""

EVENT_ARRAY_ELEMENT = f"""
WITH {_FIELDS},
a AS (SELECT log_file, line,
        CASE WHEN is_object AND json_type(payload::JSON, '$.et') = 'ARRAY'
             THEN from_json(json_extract(payload::JSON, '$.et'), '["JSON"]') END AS arr
      FROM parsed)
SELECT log_file, line, CASE WHEN len(arr) > 1 THEN arr[2]::VARCHAR END AS element,
       len(arr)::INTEGER AS n_events
FROM a
"""

DEVICE_SESSIONS = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
g AS (
  SELECT mid_id, CASE WHEN regexp_full_match(ett, '[+-]?[0-9]+') THEN TRY_CAST(ett AS BIGINT) END AS ett_ms
  FROM events WHERE mid_id IS NOT NULL),
p AS (SELECT mid_id, ett_ms, lag(ett_ms) OVER (PARTITION BY mid_id ORDER BY ett_ms) AS prev
      FROM g WHERE ett_ms IS NOT NULL),
o AS (SELECT mid_id, ett_ms, CASE WHEN prev IS NULL OR ett_ms - prev > 1800000 THEN ett_ms END AS open FROM p),
s AS (SELECT mid_id, ett_ms, max(open) OVER (PARTITION BY mid_id ORDER BY ett_ms
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start_ms
      FROM o)
SELECT mid_id, session_start_ms, max(ett_ms) AS session_end_ms, count(*)::BIGINT AS events
FROM s GROUP BY mid_id, session_start_ms
"""

TOP_COURSES_PER_DAY = f"""
WITH {_DISTINCT_FIELDS}, {_EVENTS},
fav AS (
  SELECT {_DAY.format(x='prefix')} AS dt,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.kv.course_id'), '[+-]?[0-9]+')
         THEN TRY_CAST(json_extract_string(e, '$.kv.course_id') AS BIGINT) END AS course_id
  FROM events WHERE en = 'favorites'),
c AS (SELECT dt, course_id, count(*)::BIGINT AS favorites FROM fav
      WHERE dt IS NOT NULL AND course_id IS NOT NULL GROUP BY ALL),
r AS (SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY favorites DESC, course_id) AS rank,
             course_id, favorites FROM c)
SELECT dt, rank::INTEGER AS rank, course_id, favorites FROM r WHERE rank <= 10
"""

APP_EVENTS_DAILY_ROLLUP = f"""
SELECT dt, en, count(*) AS events, count(DISTINCT mid_id) AS devices, count(DISTINCT user_id) AS users
FROM ({APP_EVENTS_WIDE}) WHERE dt IS NOT NULL GROUP BY dt, en"""

APP_VERSION_HEALTH = f"""WITH {_FIELDS},
sent AS (
  SELECT DISTINCT line, json_extract_string(payload::JSON, '$.cm.version_name') AS version_name,
    json_extract_string(payload::JSON, '$.cm.mid') AS mid,
    CASE WHEN json_type(payload::JSON, '$.et') = 'ARRAY'
         THEN len(list_filter(from_json(json_extract(payload::JSON, '$.et'), '["JSON"]'),
                              lambda e: json_extract_string(e, '$.en') = 'error')) ELSE 0 END AS errors
  FROM parsed WHERE is_object AND json_type(payload::JSON, '$.cm.mid') = 'VARCHAR')
SELECT version_name, count(DISTINCT mid) AS devices, sum(errors)::BIGINT AS errors,
  count(DISTINCT mid) FILTER (WHERE errors > 0) AS error_devices,
  (count(DISTINCT mid) - count(DISTINCT mid) FILTER (WHERE errors > 0)) / count(DISTINCT mid) AS error_free_share
FROM sent GROUP BY version_name"""

DEVICE_RETENTION = f"""WITH {_FIELDS},
active AS (
  SELECT DISTINCT json_extract_string(payload::JSON, '$.cm.mid') AS mid, {_DAY.format(x="prefix")} AS dt
  FROM parsed WHERE is_object AND json_type(payload::JSON, '$.cm.mid') = 'VARCHAR'),
days AS (SELECT *, min(dt) OVER (PARTITION BY mid) AS first_dt FROM active WHERE dt IS NOT NULL)
SELECT first_dt, date_diff('day', first_dt::DATE, dt::DATE)::INT AS days_after,
  (SELECT count(DISTINCT mid) FROM days c WHERE c.first_dt = d.first_dt) AS cohort_devices, count(*) AS devices
FROM days d GROUP BY first_dt, days_after, dt"""

CRASH_GROUPS = f"""WITH {_DISTINCT_FIELDS}, {_EVENTS},
traces AS (
  SELECT json_extract_string(e, '$.kv.errorBrief') AS error, mid_id,
    json_extract_string(payload::JSON, '$.cm.version_name') AS version_name,
    list_filter(string_split(json_extract_string(e, '$.kv.errorDetail'), chr(10)),
                lambda x: starts_with(ltrim(x, ' ' || chr(9)), 'at '))[1] AS place
  FROM events WHERE en = 'error')
SELECT error, string_split(substr(ltrim(place, ' ' || chr(9)), 4), '(')[1] AS frame, count(*) AS events,
  count(DISTINCT mid_id) AS devices, count(DISTINCT version_name) AS versions
FROM traces GROUP BY ALL"""

DAY_ARRIVAL_PROGRESS = f"""WITH {_FIELDS},
first AS (
  SELECT {_DAY.format(x="prefix")} AS dt, line, strftime(min(landed_at), '%Y-%m-%d') AS landed_dt
  FROM split JOIN log_files USING (log_file) GROUP BY ALL)
SELECT dt, landed_dt, count(*) AS lines,
  (SELECT count(*) FROM first e WHERE e.dt = f.dt AND e.landed_dt <= f.landed_dt)
  / (SELECT count(*) FROM first e WHERE e.dt = f.dt) AS landed_share
FROM first f WHERE dt IS NOT NULL GROUP BY dt, landed_dt"""

ENGAGEMENT_FUNNEL = f"""WITH {_FIELDS}, {_EVENTS},
taken AS (
  SELECT DISTINCT {_DAY.format(x="prefix")} AS dt, mid_id, en,
    CASE WHEN regexp_full_match(ett, '[+-]?[0-9]+') THEN TRY_CAST(ett AS BIGINT) END AS ms
  FROM events WHERE mid_id IS NOT NULL),
used AS (SELECT * FROM taken WHERE dt IS NOT NULL AND ms IS NOT NULL),
seen AS (SELECT dt, mid_id, min(ms) AS ms FROM used WHERE en = 'display' GROUP BY ALL),
was_read AS (
  SELECT dt, mid_id, min(u.ms) AS ms FROM used u JOIN seen s USING (dt, mid_id)
  WHERE en = 'newsdetail' AND u.ms >= s.ms GROUP BY ALL),
kept AS (
  SELECT dt, mid_id, min(u.ms) AS ms FROM used u JOIN was_read r USING (dt, mid_id)
  WHERE en = 'favorites' AND u.ms >= r.ms GROUP BY ALL),
reached AS (
  SELECT 1 AS step, dt FROM seen UNION ALL SELECT 2, dt FROM was_read UNION ALL SELECT 3, dt FROM kept)
SELECT dt, step, en, (SELECT count(*) FROM reached r WHERE r.dt = d.dt AND r.step = s.step) AS devices
FROM (SELECT DISTINCT dt FROM used) d, (VALUES (1, 'display'), (2, 'newsdetail'), (3, 'favorites')) s(step, en)"""

LINKED_DEVICES = f"""WITH RECURSIVE {_FIELDS},
sent AS (
  SELECT DISTINCT json_extract_string(payload::JSON, '$.cm.mid') AS mid,
    CASE WHEN json_type(payload::JSON, '$.cm.uid') = 'VARCHAR'
         THEN nullif(nullif(json_extract_string(payload::JSON, '$.cm.uid'), ''), '0') END AS uid
  FROM parsed WHERE is_object AND json_type(payload::JSON, '$.cm.mid') = 'VARCHAR'),
near AS (SELECT DISTINCT a.mid, b.mid AS other FROM sent a JOIN sent b USING (uid)),
reach AS (
  SELECT DISTINCT mid, mid AS other FROM sent
  UNION SELECT r.mid, n.other FROM reach r JOIN near n ON r.other = n.mid),
placed AS (SELECT mid, min(other) AS group_id FROM reach GROUP BY mid)
SELECT p.mid AS mid_id, group_id, g.devices, g.users
FROM placed p JOIN (
  SELECT group_id, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS users
  FROM placed JOIN sent USING (mid) GROUP BY group_id) g USING (group_id)"""
