"""Reference SQL (DuckDB dialect) for the course-site URL jobs over ``url_log``."""

VISITS = r"""
ul AS (SELECT file, regexp_replace(line, '\r$', '') AS u FROM url_log),
up AS (SELECT file, u, string_split(u, '/') AS p FROM ul),
visits AS (
  SELECT split_part(p[3], '.', 1) AS subject, p[4] AS teacher, p[len(p)] AS last_teacher
  FROM up WHERE len(p) >= 4 AND p[4] <> '' AND split_part(p[3], '.', 1) <> ''
),
counts AS (SELECT subject, teacher, count(*)::BIGINT AS n FROM visits GROUP BY subject, teacher),
last_counts AS (SELECT subject, last_teacher AS teacher, count(*)::BIGINT AS n FROM visits
                GROUP BY subject, last_teacher)"""

_WITH = "WITH" + VISITS

URL_VISITS_SQL = _WITH + "\nSELECT subject, teacher FROM visits"

URL_VISITS_LAST_SEGMENT_SQL = _WITH + "\nSELECT subject, last_teacher AS teacher FROM visits"

TEACHER_VISITS_SQL = _WITH + "\nSELECT teacher, count(*)::BIGINT AS n FROM visits GROUP BY teacher"

SUBJECT_TEACHER_COUNTS_SQL = _WITH + "\nSELECT subject, teacher, n FROM counts"

TOP_TEACHERS_PER_SUBJECT_SQL = _WITH + """
SELECT subject, position, teacher, n FROM (
  SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY n DESC, teacher) AS INTEGER)
         AS position, teacher, n FROM counts) WHERE position <= 2"""

TOP_TEACHERS_LISTED_SUBJECTS_SQL = _WITH + """,
subject_visits AS (SELECT subject, count(*) AS v FROM visits GROUP BY subject),
listed AS (SELECT subject FROM subject_visits ORDER BY v DESC, subject LIMIT 3)
SELECT subject, position, teacher, n FROM (
  SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY n DESC, teacher) AS INTEGER)
         AS position, teacher, n FROM counts) WHERE position <= 2 AND subject IN (SELECT subject FROM listed)"""

SUBJECT_FOLDERS_SQL = SUBJECT_TEACHER_COUNTS_SQL

TEACHER_RANK_REPORT_SQL = _WITH + """
SELECT subject, teacher, n,
       CAST(row_number() OVER (PARTITION BY subject ORDER BY n, teacher) AS INTEGER) AS sub_rk,
       CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS g_rk
FROM last_counts"""

BOTTOM_TEACHERS_PER_SUBJECT_SQL = _WITH + """
SELECT subject, teacher FROM (
  SELECT subject, teacher, row_number() OVER (PARTITION BY subject ORDER BY n, teacher) AS rk
  FROM last_counts) WHERE rk <= 2"""

DISTINCT_SUBJECTS_SQL = _WITH + "\nSELECT DISTINCT subject FROM visits"
