"""Reference SQL (DuckDB dialect) for the order jobs over ``order_messages``
and ``ip_rules``."""

from logmetrics.plans.geo_sql import RULES

ORDERS = r"""
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM order_messages
),
mt AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL THEN try_cast(decode(value) AS VARCHAR) END AS txt
  FROM msgs
),
mf AS (SELECT *, string_split(txt, ' ') AS f FROM mt WHERE txt IS NOT NULL),
orders AS (
  SELECT topic, "partition", "offset", f[1] AS "user", f[2] AS ip,
         list_transform(string_split(f[2], '.'), lambda x: CAST(x AS BIGINT)) AS o,
         f[3] AS category, f[4] AS product, CAST(f[5] AS DECIMAL(18, 2)) AS price,
         "timestamp" AS ts
  FROM mf
  WHERE len(f) = 5
    AND regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
    AND list_max(list_transform(string_split(f[2], '.'), lambda x: CAST(x AS INTEGER))) <= 255
    AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?')
    AND try_cast(f[5] AS DECIMAL(18, 2)) IS NOT NULL
),
typed AS (
  SELECT topic, "partition", "offset", "user", ip,
         o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS ip_num,
         category, product, price, ts
  FROM orders
)"""

# Narrowest containing rule per order address.
ORDER_LABELS = r"""
oaddrs AS (SELECT DISTINCT ip_num FROM typed),
ocand AS (
  SELECT a.ip_num, r.province, r.city,
         row_number() OVER (PARTITION BY a.ip_num
                            ORDER BY r.hi - r.lo, r.lo DESC, r.province, r.city NULLS FIRST) AS rn
  FROM oaddrs a JOIN rules r ON a.ip_num BETWEEN r.lo AND r.hi
),
olabels AS (
  SELECT a.ip_num, coalesce(c.province, 'unknown') AS province, c.city,
         c.province IS NULL AS uncovered
  FROM oaddrs a LEFT JOIN (SELECT * FROM ocand WHERE rn = 1) c USING (ip_num)
)"""

_WITH = "WITH" + ORDERS
_GEO = "WITH" + ORDERS + "," + RULES + "," + ORDER_LABELS

ORDER_LOG_TABLE_SQL = _WITH + """
SELECT topic, "partition", "offset", "user", ip, ip_num, category, product, price, ts FROM typed"""

ORDER_REVENUE_PER_DAY_SQL = _WITH + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, category,
       CAST(sum(price) AS DECIMAL(38, 2)) AS revenue, count(*)::BIGINT AS n_orders FROM typed GROUP BY ALL"""

ORDER_INGEST_SQL = ORDER_LOG_TABLE_SQL

TOTAL_REVENUE_SQL = _WITH + """
SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(38, 2)) AS revenue, count(*)::BIGINT AS n_orders FROM typed"""

CATEGORY_REVENUE_SQL = _WITH + """
SELECT category, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue, count(*)::BIGINT AS n_orders
FROM typed GROUP BY category"""

PROVINCE_REVENUE_SQL = _GEO + """
SELECT province, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue, count(*)::BIGINT AS n_orders
FROM typed JOIN olabels USING (ip_num) GROUP BY province"""

CATEGORY_RANKING_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS position, category, revenue
FROM (SELECT category, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue FROM typed GROUP BY category)"""

TOP_CITIES_PER_PROVINCE_SQL = _GEO + """,
pc AS (SELECT province, city, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue
       FROM typed JOIN olabels USING (ip_num) WHERE NOT uncovered AND city IS NOT NULL
       GROUP BY province, city)
SELECT province, position, city, revenue FROM (
  SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY revenue DESC, city) AS INTEGER)
         AS position, city, revenue FROM pc) WHERE position <= 3"""

USER_SPEND_SQL = _WITH + """
SELECT "user", CAST(sum(price) AS DECIMAL(38, 2)) AS spend, count(*)::BIGINT AS n_orders
FROM typed GROUP BY "user" """

USER_TAGS_SQL = _WITH + """,
uc AS (SELECT "user", category, CAST(sum(price) AS DECIMAL(38, 2)) AS spend FROM typed GROUP BY ALL)
SELECT "user", category AS tag, spend FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY spend DESC, category) AS rk FROM uc)
WHERE rk = 1"""

CATEGORY_PRICE_GEOMEAN_SQL = _WITH + """
SELECT category, count(*)::BIGINT AS n,
       CASE WHEN count(*) = 1 THEN CAST(min(price) AS DOUBLE)
            WHEN count_if(price = 0) > 0 THEN 0.0
            WHEN count_if(price < 0) % 2 = 1 THEN 'NaN'::DOUBLE
            ELSE exp(avg(ln(abs(CAST(price AS DOUBLE))))) END AS geomean
FROM typed GROUP BY category"""

ORDER_METRICS_STREAM_SQL = _GEO + """
SELECT 'total' AS metric, 'total' AS key, CAST(sum(price) AS DECIMAL(38, 2)) AS value FROM typed
UNION ALL
SELECT 'category', category, CAST(sum(price) AS DECIMAL(38, 2)) FROM typed GROUP BY category
UNION ALL
SELECT 'province', province, CAST(sum(price) AS DECIMAL(38, 2))
FROM typed JOIN olabels USING (ip_num) GROUP BY province"""

KEYED_PUBLISH_SQL = _WITH + """
SELECT "user" AS key, txt AS value FROM typed JOIN mf USING (topic, "partition", "offset")"""

TOPIC_MESSAGE_DUMP_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST(key AS VARCHAR) AS key, CAST(value AS VARCHAR) AS value
FROM (SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM order_messages)"""

PRODUCT_RECOMMENDATIONS_SQL = _WITH + """,
bought AS (SELECT DISTINCT "user", product FROM typed),
buyers AS (SELECT product, count(*) AS b FROM bought GROUP BY product),
alike AS (
  SELECT x.product AS p, y.product AS q, count(*) / sqrt(any_value(a.b) * any_value(c.b)) AS likeness
  FROM bought x JOIN bought y ON x."user" = y."user" AND x.product <> y.product
  JOIN buyers a ON a.product = x.product JOIN buyers c ON c.product = y.product GROUP BY ALL
),
scores AS (
  SELECT b."user", q AS product, round(sum(likeness), 6) AS score
  FROM bought b JOIN alike ON b.product = p
  WHERE NOT EXISTS (FROM bought o WHERE o."user" = b."user" AND o.product = q) GROUP BY ALL
)
SELECT "user", CAST(row_number() OVER (PARTITION BY "user" ORDER BY score DESC, product) AS INTEGER) AS position,
       product, score
FROM scores QUALIFY position <= 5"""

PRICE_CHANGES_SQL = _WITH + """
SELECT topic, "partition", "offset", product, ts, price,
       lag(price) OVER (PARTITION BY product ORDER BY ts, topic, "partition", "offset") AS previous_price FROM typed"""

PRICE_QUANTILES_SQL = _WITH + """
SELECT category, count(*)::BIGINT AS n_orders, quantile_disc(price, 0.5) AS median, quantile_disc(price, 0.9) AS p90
FROM typed GROUP BY category"""

REVENUE_SUBTOTALS_SQL = _GEO + """,
o AS (SELECT province, city, category, price FROM typed JOIN olabels USING (ip_num)),
levels AS (
  SELECT 'province,city,category' AS level, province, city, category, price FROM o
  UNION ALL SELECT 'province,city', province, city, NULL, price FROM o
  UNION ALL SELECT 'province,category', province, NULL, category, price FROM o
  UNION ALL SELECT 'province', province, NULL, NULL, price FROM o
  UNION ALL SELECT 'category', NULL, NULL, category, price FROM o
  UNION ALL SELECT 'total', NULL, NULL, NULL, price FROM o)
SELECT level, province, city, category, CAST(sum(price) AS DECIMAL(38, 2)) AS revenue, count(*)::BIGINT AS n_orders
FROM levels GROUP BY level, province, city, category"""

USER_VALUE_SCORES_SQL = _WITH + """,
u AS (SELECT "user", max(ts) AS last_order, count(*)::BIGINT AS n_orders,
             CAST(sum(price) AS DECIMAL(38, 2)) AS spend FROM typed GROUP BY "user"),
l AS (SELECT *, rank() OVER (ORDER BY last_order) - 1 AS r, rank() OVER (ORDER BY n_orders) - 1 AS f,
             rank() OVER (ORDER BY spend) - 1 AS m, count(*) OVER () AS n FROM u)
SELECT "user", last_order, n_orders, spend, CAST(1 + 5 * r // n AS INTEGER) AS recency,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency, CAST(1 + 5 * m // n AS INTEGER) AS monetary FROM l"""

ORDER_LOCATION_ALERTS_SQL = _GEO + """,
known AS (SELECT typed.*, province FROM typed JOIN olabels USING (ip_num) WHERE NOT uncovered),
before AS (
  SELECT topic, "partition", "offset", "user", ts, province, lag(ts) OVER w AS previous_ts,
         lag(province) OVER w AS previous_province
  FROM known WINDOW w AS (PARTITION BY "user" ORDER BY ts, topic, "partition", "offset"))
SELECT * FROM before WHERE previous_province <> province AND ts - previous_ts <= INTERVAL 1 HOUR"""

ORDER_SESSIONS_SQL = _WITH + """,
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) <= INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS begins FROM typed),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY "user" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT "user", min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_orders,
       CAST(sum(price) AS DECIMAL(38, 2)) AS revenue
FROM numbered GROUP BY "user", session"""
