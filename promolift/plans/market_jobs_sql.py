"""Reference SQL (DuckDB dialect) for the GLOBAL and GEO jobs in ``market_jobs``.

Defaults match the jobs' defaults (GLOBAL campaign 2521, GEO campaign 2531).
"""

from __future__ import annotations

from promolift.plans.crm_tables_sql import CITY_DAILY_REVENUE, DAILY_REVENUE

DAILY_REVENUE_GAP_FILLED = f"""
WITH s AS ({DAILY_REVENUE}),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT d.date, s.revenue FROM d LEFT JOIN s USING (date)
"""

CYCLICAL_DATE_FEATURES = f"""
SELECT date, revenue,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS day_of_week_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS day_of_week_cos,
       CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend
FROM ({DAILY_REVENUE})
"""

GEO_PANEL_DESIGN = f"""
WITH spec AS (SELECT campaign_id, pre_period_start AS s0, CAST(promo_end AS DATE) AS s1,
                     CAST(promo_start AS DATE) AS post_start
              FROM promo_campaigns WHERE mechanic = 'GEO' AND campaign_id = 2531),
roles AS (SELECT campaign_id, city, max(CASE WHEN role = 'treated' THEN 1 ELSE 0 END) AS is_treated
          FROM campaign_cities WHERE role IN ('treated', 'control') GROUP BY 1, 2)
SELECT spec.campaign_id, r.date, r.city, r.revenue, roles.is_treated,
       CASE WHEN r.date >= spec.post_start THEN 1 ELSE 0 END AS is_post,
       roles.is_treated * CASE WHEN r.date >= spec.post_start THEN 1 ELSE 0 END AS did
FROM ({CITY_DAILY_REVENUE}) r
JOIN spec ON r.date BETWEEN spec.s0 AND spec.s1
JOIN roles ON roles.campaign_id = spec.campaign_id AND roles.city = r.city
WHERE r.revenue IS NOT NULL
"""

GLOBAL_BASELINE_FORECAST = f"""
WITH spec AS (SELECT campaign_id, pre_period_start, pre_period_end, post_period_start, post_period_end
              FROM promo_campaigns WHERE mechanic = 'GLOBAL' AND campaign_id = 2521),
s AS (SELECT * FROM ({DAILY_REVENUE}) WHERE revenue IS NOT NULL),
rows AS (
  SELECT campaign_id, 'pre' AS period, date, revenue FROM s JOIN spec ON date BETWEEN pre_period_start AND pre_period_end
  UNION ALL
  SELECT campaign_id, 'post', date, revenue FROM s JOIN spec ON date BETWEEN post_period_start AND post_period_end),
idx AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, period ORDER BY date) - 1
            + CASE WHEN period = 'post' THEN count(*) FILTER (WHERE period = 'pre') OVER (PARTITION BY campaign_id) ELSE 0 END
            AS day_index,
         isodow(date) - 1 AS weekday
  FROM rows),
m AS (
  SELECT campaign_id, count(*) AS n, avg(weekday) AS m1, avg(day_index) AS m2, avg(revenue) AS my,
         sum(weekday * weekday) AS s11r, sum(day_index * day_index) AS s22r, sum(weekday * day_index) AS s12r,
         sum(weekday * revenue) AS s1yr, sum(day_index * revenue) AS s2yr
  FROM idx WHERE period = 'pre' GROUP BY 1),
c AS (
  SELECT campaign_id, m1, m2, my,
         s11r - n * m1 * m1 + 1 AS s11, s22r - n * m2 * m2 + 1 AS s22, s12r - n * m1 * m2 AS s12,
         s1yr - n * m1 * my AS s1y, s2yr - n * m2 * my AS s2y FROM m),
f AS (
  SELECT campaign_id, m1, m2, my,
         (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS c FROM c)
SELECT idx.campaign_id, period, date, day_index::INTEGER AS day_index, weekday::INTEGER AS weekday, revenue,
       (my - b * m1 - c * m2) + b * weekday + c * day_index AS forecast,
       CASE WHEN period = 'post' THEN revenue - ((my - b * m1 - c * m2) + b * weekday + c * day_index) END AS increment
FROM idx JOIN f USING (campaign_id)
"""
