"""DuckDB SQL stating what the person, profile and score jobs return."""

_INT = "regexp_full_match({x}, '[+-]?[0-9]+')"

_PEOPLE = """
docs AS (
  SELECT value::JSON AS j FROM person_lines
  WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END),
people AS (
  SELECT
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id')::VARCHAR AS BIGINT) END AS id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.age') IS NULL OR json_type(j, '$.age') = 'NULL' THEN 0
         WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.age')::VARCHAR AS INTEGER)
         WHEN json_type(j, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.age'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.age') AS INTEGER)
    END AS age
  FROM docs)"""

TYPED_PERSON_ROWS = f"WITH {_PEOPLE} SELECT id, name, age FROM people"

COUNT_EXACT_NAME = f"""WITH {_PEOPLE}
SELECT 'zhangsan' AS name, count(*) FILTER (WHERE name = 'zhangsan')::BIGINT AS age FROM people"""

COUNT_NAMES_CONTAINING = f"""WITH {_PEOPLE}
SELECT 'zhangsan' || (count(*) FILTER (WHERE contains(name, 'zhangsan')))::VARCHAR AS result FROM people"""

FILTER_PEOPLE_BY_NAME = f"""WITH {_PEOPLE}
SELECT id, name, age FROM people WHERE contains(name, 'zhangsan')"""

CONDITIONAL_NAME_FOLD = f"""WITH {_PEOPLE},
t AS (SELECT id, coalesce(name, '') AS name, coalesce(age, 0)::BIGINT AS age FROM people WHERE id IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY id) AS rn FROM t),
f AS (SELECT * FROM o WHERE rn = 1),
s AS (SELECT min(rn) AS srn FROM o WHERE rn > 1 AND name <> '')
SELECT CASE WHEN f.name <> 'zhangsan' THEN f.name
            ELSE f.name || coalesce((SELECT o.name FROM o, s WHERE o.rn = s.srn), '') END AS name,
       CASE WHEN f.name <> 'zhangsan' THEN f.age
            ELSE f.age + (SELECT coalesce(sum(o.age), 0) FROM o, s WHERE o.rn > 1 AND (s.srn IS NULL OR o.rn <= s.srn)) END::BIGINT AS age
FROM f"""

PERSON_NAME_JSON_PATH = """
SELECT value,
  CASE WHEN json_valid(value) THEN json_extract_string(value::JSON, '$.name') END AS name
FROM person_lines"""

PROFILE_AGE_GENDER = """
WITH docs AS (
  SELECT value::JSON AS j FROM profile_lines
  WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END)
SELECT
  CASE WHEN json_type(j, '$.infos.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.infos.age')::VARCHAR AS BIGINT)
       WHEN json_type(j, '$.infos.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.infos.age'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(j, '$.infos.age') AS BIGINT) END AS age,
  CASE WHEN json_type(j, '$.infos.gender') = 'NULL' THEN NULL
       ELSE json_extract_string(j, '$.infos.gender') END AS gender
FROM docs"""

_MARK = """CASE WHEN json_type(el, '$.{s}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.{s}')::VARCHAR AS BIGINT)
       WHEN json_type(el, '$.{s}') = 'VARCHAR' AND regexp_full_match(json_extract_string(el, '$.{s}'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(el, '$.{s}') AS BIGINT) END AS {s}"""

_SCORES = """
docs AS (
  SELECT value::JSON AS j FROM score_lines
  WHERE json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END),
arr AS (
  SELECT CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.age')::VARCHAR AS BIGINT) END AS age,
         CASE WHEN json_type(j, '$.scores') = 'ARRAY' THEN from_json(json_extract(j, '$.scores'), '["JSON"]') END AS a
  FROM docs),
els AS (SELECT name, age, unnest(range(len(a))) AS pos, unnest(a) AS el FROM arr WHERE len(a) > 0),
rows AS (
  SELECT name, age, pos::INTEGER AS pos, """ + ",\n    ".join(_MARK.format(s=s) for s in ["dili", "shuxue", "yingyu", "yuwen"]) + """
  FROM els)"""

EXPLODE_SCORE_ROWS = f"WITH {_SCORES} SELECT name, age, pos, dili, shuxue, yingyu, yuwen FROM rows"

SCORE_LAG_BY_NAME = f"""WITH {_SCORES}
SELECT name, age, lag(age, 1, 0) OVER (PARTITION BY name ORDER BY age NULLS FIRST) AS prev_age FROM rows"""

SCORE_SUBJECT_AVERAGES = f"""WITH {_SCORES}
SELECT age, count(*)::BIGINT AS elements, avg(dili) AS avg_dili, avg(shuxue) AS avg_shuxue,
       avg(yingyu) AS avg_yingyu, avg(yuwen) AS avg_yuwen
FROM rows GROUP BY age"""

REDUCE_MARKS_BY_NAME = f"""WITH {_SCORES}
SELECT name,
  (CASE WHEN count(*) = 1 THEN any_value(shuxue) ELSE sum(greatest(shuxue, yuwen)) END)::BIGINT AS c1,
  (CASE WHEN count(*) = 1 THEN any_value(yuwen) ELSE min(least(shuxue, yuwen)) END)::BIGINT AS c2
FROM rows WHERE shuxue IS NOT NULL AND yuwen IS NOT NULL GROUP BY name"""
