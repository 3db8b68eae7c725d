"""Reference SQL (DuckDB dialect) for the access-log and IP-rule jobs.

Each constant computes the same rows as the job of the same name from the
raw tables ``access_log`` and ``ip_rules``, by a plain BETWEEN join, so the
tests can compare the bucketed Spark plans with an independent statement.
"""

ACCESS_LINES = r"""
al AS (
  SELECT file, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM access_log
),
ap AS (
  SELECT file, f, f[1] AS stamp, f[2] AS ip,
         list_transform(string_split(f[2], '.'), lambda x: try_cast(x AS INTEGER)) AS o
  FROM al
  WHERE len(f) >= 6
    AND regexp_full_match(f[1], '[0-9]{23}')
    AND regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
),
lines AS (
  SELECT file,
         try_strptime(substr(stamp, 1, 14), '%Y%m%d%H%M%S')
           + to_microseconds(CAST(substr(stamp, 15, 6) AS BIGINT)) AS ts,
         ip,
         CAST(o[1] AS BIGINT) * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS ip_num,
         f[3] AS host, f[4] AS path, f[5] AS user_agent, f[6] AS referrer
  FROM ap
  WHERE list_max(o) <= 255
    AND try_strptime(substr(stamp, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
)"""

RULES = r"""
rr AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM ip_rules
),
rules AS (
  SELECT DISTINCT try_cast(f[3] AS BIGINT) AS lo, try_cast(f[4] AS BIGINT) AS hi,
         f[7] AS province, nullif(f[8], '') AS city
  FROM rr
  WHERE len(f) = 15 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND try_cast(f[3] AS BIGINT) IS NOT NULL AND try_cast(f[4] AS BIGINT) IS NOT NULL
    AND try_cast(f[3] AS BIGINT) <= try_cast(f[4] AS BIGINT)
    AND try_cast(f[4] AS BIGINT) <= 4294967295
)"""

# Narrowest containing rule per distinct address of the access log.
LABELS = r"""
addrs AS (SELECT DISTINCT ip_num FROM lines),
cand AS (
  SELECT a.ip_num, r.province, r.city,
         row_number() OVER (PARTITION BY a.ip_num
                            ORDER BY r.hi - r.lo, r.lo DESC, r.province, r.city NULLS FIRST) AS rn
  FROM addrs a JOIN rules r ON a.ip_num BETWEEN r.lo AND r.hi
),
labels AS (
  SELECT a.ip_num, coalesce(c.province, 'unknown') AS province, c.city
  FROM addrs a LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (ip_num)
)"""

_WITH = "WITH" + ACCESS_LINES + "," + RULES + "," + LABELS

ACCESS_LOG_TABLE_SQL = "WITH" + ACCESS_LINES + """
SELECT file, ts, ip, ip_num, host, path, user_agent, referrer FROM lines"""

IP_RANGE_TABLE_SQL = "WITH" + RULES + """
SELECT lo, hi, province, city FROM rules"""

PROVINCE_VISITS_SQL = _WITH + """
SELECT province, count(*)::BIGINT AS n FROM lines JOIN labels USING (ip_num) GROUP BY province"""

PROVINCE_VISITS_RANGE_JOIN_SQL = "WITH" + ACCESS_LINES + "," + RULES + """
SELECT r.province, count(*)::BIGINT AS n
FROM lines l JOIN rules r ON l.ip_num BETWEEN r.lo AND r.hi GROUP BY r.province"""

ACCESS_GEO_ENRICH_SQL = _WITH + """
SELECT file, ts, ip, ip_num, province, city FROM lines JOIN labels USING (ip_num)"""

PROVINCE_DISTINCT_IPS_SQL = _WITH + """
SELECT province, count(DISTINCT ip_num)::BIGINT AS n_ips FROM labels GROUP BY province"""

TOP_HOSTS_PER_PROVINCE_SQL = _WITH + """,
ph AS (SELECT province, host, count(*)::BIGINT AS n FROM lines JOIN labels USING (ip_num)
       GROUP BY province, host),
ranked AS (SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY n DESC, host)
                                 AS INTEGER) AS position, host, n FROM ph)
SELECT province, position, host, n FROM ranked WHERE position <= 3"""

IP_RULE_OVERLAPS_SQL = "WITH" + RULES + """,
ordered AS (SELECT *, row_number() OVER (ORDER BY lo, hi, province, city NULLS FIRST) AS rid FROM rules)
SELECT a.lo AS lo_a, a.hi AS hi_a, a.province AS province_a, a.city AS city_a,
       b.lo AS lo_b, b.hi AS hi_b, b.province AS province_b, b.city AS city_b
FROM ordered a JOIN ordered b ON a.lo <= b.hi AND b.lo <= a.hi AND a.rid < b.rid"""

UNMATCHED_ADDRESS_COUNTS_SQL = _WITH + """
SELECT concat_ws('.', (ip_num >> 24) % 256, (ip_num >> 16) % 256, (ip_num >> 8) % 256, ip_num % 256) AS ip,
       ip_num, count(*)::BIGINT AS n
FROM lines WHERE ip_num NOT IN (SELECT ip_num FROM cand)
GROUP BY ip_num"""

PROVINCE_VISITS_BETWEEN_SQL = _WITH + """
SELECT province, count(*)::BIGINT AS n FROM lines JOIN labels USING (ip_num)
WHERE ts BETWEEN TIMESTAMP '2024-03-06 00:00:00' AND TIMESTAMP '2024-03-08 00:00:00'
GROUP BY province"""

PROVINCE_VISITS_PER_HOUR_SQL = _WITH + """
SELECT date_trunc('hour', ts) AS hour, province, count(*)::BIGINT AS n
FROM lines JOIN labels USING (ip_num) GROUP BY ALL"""

TOP_CLIENT_ADDRESSES_SQL = _WITH + """,
per_ip AS (SELECT ip_num, count(*)::BIGINT AS n FROM lines GROUP BY ip_num),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, ip_num) AS INTEGER) AS position,
                  ip_num, n FROM per_ip)
SELECT position,
       concat_ws('.', (ip_num >> 24) % 256, (ip_num >> 16) % 256, (ip_num >> 8) % 256, ip_num % 256) AS ip,
       ip_num, province, n
FROM ranked JOIN labels USING (ip_num) WHERE position <= 20"""

ACCESS_LOG_INGEST_SQL = "WITH" + ACCESS_LINES + """
SELECT file, ts, ip, ip_num, host, path, user_agent, referrer, CAST(ts AS DATE) AS day FROM lines"""

IP_RULES_DISJOINT_SQL = "WITH" + RULES + """,
cuts AS (SELECT lo AS c FROM rules UNION SELECT hi + 1 FROM rules),
segments AS (SELECT c AS lo, lead(c) OVER (ORDER BY c) - 1 AS hi FROM cuts),
best AS (
  SELECT s.lo, s.hi, r.province, r.city,
         row_number() OVER (PARTITION BY s.lo ORDER BY r.hi - r.lo, r.lo DESC, r.province, r.city NULLS FIRST) AS rn
  FROM segments s JOIN rules r ON s.lo BETWEEN r.lo AND r.hi),
marked AS (
  SELECT lo, hi, province, city,
         CASE WHEN lag(hi) OVER w = lo - 1 AND lag(province) OVER w IS NOT DISTINCT FROM province
                   AND lag(city) OVER w IS NOT DISTINCT FROM city THEN 0 ELSE 1 END AS begins
  FROM best WHERE rn = 1 WINDOW w AS (ORDER BY lo)),
runs AS (SELECT *, sum(begins) OVER (ORDER BY lo) AS run FROM marked)
SELECT min(lo) AS lo, max(hi) AS hi, province, city FROM runs GROUP BY run, province, city"""

VISITOR_SESSIONS_SQL = "WITH" + ACCESS_LINES + """,
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip_num, user_agent ORDER BY ts) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS begins FROM lines),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ip_num, user_agent ORDER BY ts
                                         ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT ip_num, user_agent, min(ts) AS session_start, max(ts) AS session_end,
       count(*)::BIGINT AS n_visits, count(DISTINCT host)::BIGINT AS n_hosts
FROM numbered GROUP BY ip_num, user_agent, session"""

TRAFFIC_BURSTS_SQL = _WITH + """,
h AS (SELECT date_trunc('hour', ts) AS hour, province, count(*)::BIGINT AS n
      FROM lines JOIN labels USING (ip_num) GROUP BY ALL),
b AS (
  SELECT h.hour, h.province, h.n, CAST(coalesce(sum(e.n), 0) AS BIGINT) AS n_before
  FROM h LEFT JOIN h e ON e.province = h.province AND e.hour < h.hour AND e.hour >= h.hour - INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT hour, province, n, n_before FROM b
WHERE n >= 5 AND n * 24 > 3 * n_before AND hour >= (SELECT min(hour) FROM h) + INTERVAL 24 HOUR"""

# The exact numbers that visitors_any_period estimates.
VISITORS_IN_PERIOD_SQL = _WITH + """
SELECT province, count(DISTINCT (ip_num, user_agent)) AS n_visitors FROM lines JOIN labels USING (ip_num)
WHERE CAST(ts AS DATE) BETWEEN DATE '2024-03-06' AND DATE '2024-03-12' GROUP BY province"""
