"""Reference SQL (DuckDB dialect) for the CRM data jobs in ``crm_tables``.

Each constant states, as one plain SQL query over the input tables registered
as views under their own names, what the matching Spark job returns. Tests
run both and compare. Defaults match the jobs' defaults (campaign 2507, the
standard load window).
"""

from __future__ import annotations


def norm_sql(x: str) -> str:
    """Normalised customer key: strip outer white space and one '.0'; placeholders become NULL."""
    stripped = f"regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\.0$', '')"
    return f"CASE WHEN {stripped} IN ('nan', 'None', '') THEN NULL ELSE {stripped} END"


def strip_sql(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\.0$', '')"


ORDERS_WITH_CITY = """
SELECT o.order_id, o.customer_rk, o.created_dttm,
       CASE WHEN isnan(o.paid_wo_bonuses_amt) THEN NULL ELSE o.paid_wo_bonuses_amt END AS paid_wo_bonuses_amt,
       CASE WHEN isnan(o.discount_amt) THEN NULL ELSE o.discount_amt END AS discount_amt,
       o.promo_code, c.city
FROM raw_orders o
JOIN (SELECT DISTINCT store_rk, city_dk FROM stores WHERE valid_to_dt = DATE '5999-01-01') s
  ON o.store_rk = s.store_rk
JOIN (SELECT DISTINCT city_dk, city FROM cities) c ON s.city_dk = c.city_dk
WHERE o.created_dttm BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-06-30 23:59:59'
"""

CUSTOMER_ORDERS = f"""
SELECT * REPLACE ({norm_sql('customer_rk')} AS customer_rk)
FROM ({ORDERS_WITH_CITY}) w
WHERE {norm_sql('customer_rk')} IS NOT NULL AND created_dttm IS NOT NULL
"""

CRM_PARAMS = """
SELECT campaign_id, promo_code AS code, promo_start AS s, promo_end AS e,
       promo_start - to_days(pre_period_days) AS pre_start,
       promo_end + to_days(post_period_days) AS post_end,
       CAST(promo_start AS DATE) AS cutoff
FROM promo_campaigns WHERE mechanic = 'CRM'
"""


def campaign_stats_sql(campaign_filter: str) -> str:
    """Per (campaign, customer) statistics over the orders paired with each campaign."""
    return f"""
SELECT p.campaign_id, o.customer_rk,
  count(*) FILTER (WHERE o.created_dttm BETWEEN p.pre_start AND p.post_end) AS window_orders,
  count(*) FILTER (WHERE o.created_dttm >= p.pre_start AND o.created_dttm < p.s) AS pre_orders,
  sum(o.paid_wo_bonuses_amt) FILTER (WHERE o.created_dttm >= p.pre_start AND o.created_dttm < p.s) AS revenue_pre,
  sum(o.paid_wo_bonuses_amt) FILTER (WHERE o.created_dttm >= p.e AND o.created_dttm < p.post_end) AS revenue_post,
  count(*) FILTER (WHERE o.promo_code = p.code AND o.created_dttm BETWEEN p.s AND p.e) AS uses,
  min(o.created_dttm) FILTER (WHERE o.promo_code = p.code AND o.created_dttm BETWEEN p.s AND p.e) AS first_use,
  max(o.created_dttm) FILTER (WHERE o.promo_code = p.code AND o.created_dttm BETWEEN p.s AND p.e) AS last_use,
  count(*) FILTER (WHERE o.created_dttm < p.s) AS history_rows,
  count(o.order_id) FILTER (WHERE o.created_dttm < p.s) AS orders_cnt,
  sum(o.paid_wo_bonuses_amt) FILTER (WHERE o.created_dttm < p.s) AS revenue_sum,
  avg(o.paid_wo_bonuses_amt) FILTER (WHERE o.created_dttm < p.s) AS avg_check,
  avg(CASE WHEN coalesce(o.discount_amt, 0) > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE o.created_dttm < p.s) AS discount_share
FROM ({CUSTOMER_ORDERS}) o JOIN ({CRM_PARAMS}) p ON o.created_dttm <= p.post_end
WHERE {campaign_filter}
GROUP BY 1, 2
"""


def home_city_sql(campaign_filter: str) -> str:
    return f"""
SELECT campaign_id, customer_rk,
       arg_min(city, struct_pack(neg := -n, city := city)) AS home_city,
       max(n) AS city_orders
FROM (
  SELECT p.campaign_id, o.customer_rk, o.city, count(*) AS n
  FROM ({CUSTOMER_ORDERS}) o JOIN ({CRM_PARAMS}) p ON o.created_dttm < p.s
  WHERE o.city IS NOT NULL AND {campaign_filter}
  GROUP BY 1, 2, 3
) GROUP BY 1, 2
"""


CUSTOMER_ID_RESOLUTION = f"""
SELECT customer_rk, min(struct_pack(a := cid IS NULL, b := cid, c := valid_from_dt IS NULL,
       d := valid_from_dt, e := valid_to_dt IS NULL, f := valid_to_dt)).b AS customer_id
FROM (SELECT {norm_sql('customer_rk')} AS customer_rk, {norm_sql('customer_id')} AS cid,
             valid_from_dt, valid_to_dt FROM customer_bridge)
WHERE customer_rk IS NOT NULL
GROUP BY 1
"""


def segments_sql(cutoff_expr: str, extra_from: str = "", extra_key: str = "") -> str:
    key = f"{extra_key}, " if extra_key else ""
    return f"""
SELECT {key}customer_id,
       min(k).c AS customer_segment, min(k).e AS age,
       min(k).g AS gender, max(report_date) AS report_date
FROM (
  SELECT {key}{norm_sql('customer_id')} AS customer_id, customer_segment, age, gender, report_date,
         struct_pack(a := -epoch_ms(report_date), b := customer_segment IS NULL, c := customer_segment,
                     d := age IS NULL, e := age, f := gender IS NULL, g := gender) AS k
  FROM segment_snapshots {extra_from}
  WHERE report_date IS NOT NULL AND report_date <= {cutoff_expr}
)
WHERE customer_id IS NOT NULL
GROUP BY ALL
"""


LATEST_SEGMENTS_AT_CUTOFF = segments_sql("DATE '2025-11-20'")


def cohort_sql(campaign_filter: str, fill: bool = True) -> str:
    def cat(c: str) -> str:
        return f"coalesce({c}, 'Unknown')" if fill else c

    return f"""
SELECT st.campaign_id, st.customer_rk, st.revenue_pre, coalesce(st.revenue_post, 0.0) AS revenue_post,
       coalesce(st.revenue_post, 0.0) AS y, CAST(st.uses > 0 AS INTEGER) AS "T", r.customer_id,
       {cat('g.customer_segment')} AS customer_segment, {cat('g.age')} AS age, {cat('g.gender')} AS gender,
       g.report_date, {cat('h.home_city')} AS home_city, st.orders_cnt,
       coalesce(st.revenue_sum, 0.0) AS revenue_sum, coalesce(st.avg_check, 0.0) AS avg_check,
       coalesce(st.discount_share, 0.0) AS discount_share
FROM ({campaign_stats_sql(campaign_filter)}) st
LEFT JOIN ({home_city_sql(campaign_filter)}) h USING (campaign_id, customer_rk)
LEFT JOIN ({CUSTOMER_ID_RESOLUTION}) r ON r.customer_rk = st.customer_rk
LEFT JOIN ({segments_sql('p.cutoff', f', ({CRM_PARAMS}) p', 'campaign_id')}) g
  ON g.campaign_id = st.campaign_id AND g.customer_id = r.customer_id
WHERE st.revenue_pre > 0
"""


ONE = "p.campaign_id = 2507"

ORDERS_WITH_CITY_LOAD = ORDERS_WITH_CITY

CUSTOMERS_FOR_ORDERS = f"""
SELECT {strip_sql('customer_rk')} AS customer_rk, {strip_sql('customer_id')} AS customer_id
FROM customer_bridge
WHERE {strip_sql('customer_rk')} IN (
  SELECT {strip_sql('customer_rk')} FROM ({ORDERS_WITH_CITY}) w WHERE customer_rk IS NOT NULL)
"""

CUSTOMER_PERIOD_REVENUE = f"""
SELECT campaign_id, customer_rk, coalesce(revenue_pre, 0.0) AS revenue_pre,
       coalesce(revenue_post, 0.0) AS revenue_post
FROM ({campaign_stats_sql(ONE)}) WHERE window_orders > 0
"""

PRE_PERIOD_POPULATION = f"""
SELECT campaign_id, customer_rk, pre_orders FROM ({campaign_stats_sql(ONE)}) WHERE pre_orders > 0
"""

TREATMENT_FLAGS = f"""
SELECT campaign_id, customer_rk, uses, first_use, last_use FROM ({campaign_stats_sql(ONE)}) WHERE uses > 0
"""

RFM_HISTORY_FEATURES = f"""
SELECT campaign_id, customer_rk, orders_cnt, coalesce(revenue_sum, 0.0) AS revenue_sum, avg_check, discount_share
FROM ({campaign_stats_sql(ONE)}) WHERE history_rows > 0
"""

HOME_CITY = home_city_sql(ONE)

PROMO_COHORT_BUILD = cohort_sql(ONE)

ALL_CRM_COHORTS = f"""
WITH c AS ({cohort_sql('TRUE')})
SELECT * FROM c WHERE campaign_id IN (
  SELECT campaign_id FROM c GROUP BY 1 HAVING count(*) FILTER (WHERE "T" = 1) > 0
                                         AND count(*) FILTER (WHERE "T" = 0) > 0)
"""


def profile_sql(campaign_filter: str) -> str:
    return f"""
WITH st AS ({campaign_stats_sql(campaign_filter)}),
     co AS ({cohort_sql(campaign_filter, fill=False)}),
     ids AS (SELECT campaign_id FROM ({CRM_PARAMS}) p WHERE {campaign_filter}),
     f AS (SELECT campaign_id, sum(window_orders) AS orders_in_window,
                  count(*) FILTER (WHERE window_orders > 0) AS customers_in_window,
                  count(*) FILTER (WHERE uses > 0) AS treated_users,
                  count(*) FILTER (WHERE pre_orders > 0) AS pre_active_users
           FROM st GROUP BY 1),
     cv AS (SELECT campaign_id, count(*) AS cohort_users,
                   avg(CASE WHEN customer_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS id_coverage,
                   avg(CASE WHEN report_date IS NOT NULL THEN 1.0 ELSE 0.0 END) AS segment_coverage,
                   count(*) FILTER (WHERE "T" = 1) AS n_treated,
                   count(*) FILTER (WHERE "T" = 0) AS n_control
            FROM co GROUP BY 1)
SELECT ids.campaign_id, coalesce(orders_in_window, 0) AS orders_in_window,
       coalesce(customers_in_window, 0) AS customers_in_window, coalesce(treated_users, 0) AS treated_users,
       coalesce(pre_active_users, 0) AS pre_active_users, coalesce(cohort_users, 0) AS cohort_users,
       id_coverage, segment_coverage, coalesce(n_treated, 0) AS n_treated, coalesce(n_control, 0) AS n_control
FROM ids LEFT JOIN f USING (campaign_id) LEFT JOIN cv USING (campaign_id)
"""


COHORT_PROFILE = f"""
SELECT campaign_id, orders_in_window, customers_in_window, treated_users, pre_active_users,
       cohort_users, id_coverage, segment_coverage
FROM ({profile_sql(ONE)})
"""

TREATMENT_SUMMARY = f"""
SELECT campaign_id, count(*) AS n_total, count(*) FILTER (WHERE "T" = 1) AS n_treated,
       count(*) FILTER (WHERE "T" = 0) AS n_control,
       (count(*) FILTER (WHERE "T" = 1))::DOUBLE / count(*) AS treated_share
FROM ({PROMO_COHORT_BUILD}) GROUP BY 1
"""


def balance_sql(cohort: str) -> str:
    return f"""
SELECT campaign_id, feature,
       avg(value) FILTER (WHERE "T" = 0) AS control_mean,
       avg(value) FILTER (WHERE "T" = 1) AS treated_mean,
       abs(avg(value) FILTER (WHERE "T" = 1) - avg(value) FILTER (WHERE "T" = 0)) AS abs_diff
FROM (
  UNPIVOT (SELECT campaign_id, "T", revenue_pre::DOUBLE AS revenue_pre, revenue_sum::DOUBLE AS revenue_sum,
                  orders_cnt::DOUBLE AS orders_cnt, avg_check::DOUBLE AS avg_check FROM ({cohort}))
  ON revenue_pre, revenue_sum, orders_cnt, avg_check INTO NAME feature VALUE value
) GROUP BY 1, 2
"""


GROUP_BALANCE = balance_sql(PROMO_COHORT_BUILD)

CRM_BALANCE_REPORT = balance_sql(cohort_sql("TRUE"))

PROMO_USAGE = f"""
SELECT p.campaign_id, p.promo_code, count(o.created_dttm) AS n_orders,
       count(*) FILTER (WHERE o.promo_code = p.promo_code) AS n_promo,
       (count(*) FILTER (WHERE o.promo_code = p.promo_code))::DOUBLE / nullif(count(o.created_dttm), 0) AS promo_share
FROM (SELECT * FROM promo_campaigns WHERE mechanic = 'CRM') p
LEFT JOIN ({ORDERS_WITH_CITY}) o ON o.created_dttm BETWEEN p.promo_start AND p.promo_end
GROUP BY 1, 2
"""

PROMO_USAGE_SHARE = PROMO_USAGE

CRM_CAMPAIGN_OVERVIEW = f"""
SELECT f.campaign_id, orders_in_window, customers_in_window, treated_users, pre_active_users, cohort_users,
       id_coverage, segment_coverage, n_treated, n_control,
       n_treated::DOUBLE / nullif(cohort_users, 0) AS treated_share, u.n_promo, u.promo_share
FROM ({profile_sql('TRUE')}) f JOIN ({PROMO_USAGE}) u USING (campaign_id)
"""

CUSTOMER_FEATURE_SNAPSHOT = f"""
WITH o AS (SELECT * FROM ({CUSTOMER_ORDERS}) x WHERE created_dttm < TIMESTAMP '2026-01-01 00:00:00'),
h AS (SELECT customer_rk, count(order_id) AS orders_cnt, coalesce(sum(paid_wo_bonuses_amt), 0.0) AS revenue_sum,
             avg(paid_wo_bonuses_amt) AS avg_check,
             avg(CASE WHEN coalesce(discount_amt, 0) > 0 THEN 1.0 ELSE 0.0 END) AS discount_share
      FROM o GROUP BY 1),
hc AS (SELECT customer_rk, arg_min(city, struct_pack(neg := -n, city := city)) AS home_city
       FROM (SELECT customer_rk, city, count(*) AS n FROM o WHERE city IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT h.customer_rk, orders_cnt, revenue_sum, avg_check, discount_share,
       coalesce(hc.home_city, 'Unknown') AS home_city, r.customer_id, g.customer_segment, g.age, g.gender,
       g.report_date
FROM h LEFT JOIN hc USING (customer_rk)
LEFT JOIN ({CUSTOMER_ID_RESOLUTION}) r USING (customer_rk)
LEFT JOIN ({segments_sql("DATE '2026-01-01'")}) g ON g.customer_id = r.customer_id
"""

PROMO_ORDERS_ONLY = f"""
SELECT * FROM ({ORDERS_WITH_CITY}) w
WHERE promo_code = (SELECT promo_code FROM promo_campaigns WHERE campaign_id = 2507)
"""

DAILY_REVENUE = """
SELECT CAST(created_dttm AS DATE) AS date,
       sum(CASE WHEN isnan(paid_wo_bonuses_amt) THEN NULL ELSE paid_wo_bonuses_amt END) AS revenue
FROM raw_orders
WHERE created_dttm BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-06-30 23:59:59'
GROUP BY 1
"""

CITY_DAILY_REVENUE = f"""
SELECT CAST(created_dttm AS DATE) AS date, city, sum(paid_wo_bonuses_amt) AS revenue
FROM ({ORDERS_WITH_CITY}) w GROUP BY 1, 2
"""
