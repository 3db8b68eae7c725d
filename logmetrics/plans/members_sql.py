"""Reference SQL (DuckDB dialect) for the member jobs."""

PERSON_TABLE_FROM_TEXT_SQL = r"""
WITH ml AS (SELECT string_split(line, ',') AS f FROM member_lines),
p AS (
  SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS name, try_cast(f[3] AS INTEGER) AS age FROM ml
  WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
)
SELECT CAST(row_number() OVER (ORDER BY age DESC, id, name) AS INTEGER) AS position, id, name, age
FROM p WHERE id IS NOT NULL AND age IS NOT NULL AND id > 2"""

MEMBERS_BY_HEIGHT_AGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY height DESC NULLS LAST, age ASC NULLS LAST, id) AS INTEGER)
       AS position, id, name, age, height FROM members"""

MEMBERS_BY_AGE_HEIGHT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC NULLS LAST, height ASC NULLS LAST, id) AS INTEGER)
       AS position, id, name, age, height FROM members"""

MEMBER_COUNTRY_JOIN_SQL = """
SELECT m.id, m.name, m.country_code, c.code, c.en_name, c.cn_name
FROM members m JOIN country_names c ON m.country_code = c.code"""

DB_MEMBER_EXPORT_SQL = "SELECT id, name, age * 10 AS age FROM members"

DB_ID_RANGE_READ_SQL = "SELECT id, name, age FROM members WHERE id >= 100 AND id < 2000"

DB_SAVE_MODES_SQL = "SELECT id, name, age FROM members"

MEMBERS_FILE_ROUNDTRIP_SQL = """
SELECT f.format, m.id, m.name, m.age, m.height, m.country_code, m.updated_at
FROM members m CROSS JOIN (VALUES ('csv'), ('json'), ('parquet')) AS f(format)"""

MEMBER_UPSERT_SQL = r"""
WITH ml AS (SELECT string_split(line, ',') AS f FROM member_lines),
p AS (
  SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS name, try_cast(f[3] AS INTEGER) AS age FROM ml
  WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
),
changes AS (
  SELECT id, min(name) AS name, min(age) AS age FROM p WHERE id IS NOT NULL AND age IS NOT NULL
  GROUP BY id HAVING min(name) = max(name) AND min(age) = max(age)
)
SELECT coalesce(m.id, c.id) AS id, coalesce(c.name, m.name) AS name, coalesce(c.age, m.age) AS age,
       m.height, m.country_code
FROM members m FULL JOIN changes c ON m.id = c.id"""
