"""Reference SQL (DuckDB dialect) for the CRM feature jobs in ``crm_features``."""

from __future__ import annotations

from promolift.plans.crm_tables_sql import PROMO_COHORT_BUILD

DERIVED_FEATURES = f"""
SELECT campaign_id, customer_rk, ln(1 + revenue_pre) AS log_revenue_pre,
       CAST(orders_cnt = 1 AS INTEGER) AS is_new_customer,
       revenue_sum / CASE WHEN orders_cnt = 0 THEN 1 ELSE orders_cnt END AS revenue_per_order
FROM ({PROMO_COHORT_BUILD})
"""


def _clip(c: str) -> str:
    return f"CASE WHEN c.{c} IS NULL THEN NULL ELSE least(greatest(c.{c}, b.{c}_lo), b.{c}_hi) END AS {c}"


WINSORIZED_REVENUE = f"""
WITH c AS ({PROMO_COHORT_BUILD}),
b AS (SELECT campaign_id,
             quantile_cont(revenue_pre, 0.01) AS revenue_pre_lo, quantile_cont(revenue_pre, 0.99) AS revenue_pre_hi,
             quantile_cont(revenue_sum, 0.01) AS revenue_sum_lo, quantile_cont(revenue_sum, 0.99) AS revenue_sum_hi,
             quantile_cont(revenue_post, 0.01) AS revenue_post_lo, quantile_cont(revenue_post, 0.99) AS revenue_post_hi
      FROM c GROUP BY 1)
SELECT c.campaign_id, c.customer_rk, {_clip('revenue_pre')}, {_clip('revenue_sum')}, {_clip('revenue_post')}
FROM c JOIN b USING (campaign_id)
"""

_LONG_CATEGORIES = f"""
SELECT campaign_id, customer_rk, category, own_level FROM (
  UNPIVOT (SELECT campaign_id, customer_rk, home_city, customer_segment, age, gender FROM ({PROMO_COHORT_BUILD}))
  ON home_city, customer_segment, age, gender INTO NAME category VALUE own_level)
"""

_LEVELS = f"""
SELECT DISTINCT campaign_id, category, own_level AS level FROM ({_LONG_CATEGORIES}) x
WHERE own_level IS NOT NULL AND own_level <> (
  SELECT min(own_level) FROM ({_LONG_CATEGORIES}) y WHERE y.campaign_id = x.campaign_id AND y.category = x.category)
"""

CATEGORY_ONE_HOT = f"""
SELECT l.campaign_id, l.customer_rk, v.category || '_' || v.level AS feature,
       CASE WHEN l.own_level = v.level THEN 1 ELSE 0 END AS value
FROM ({_LONG_CATEGORIES}) l JOIN ({_LEVELS}) v USING (campaign_id, category)
"""

MODEL_FEATURE_COLUMNS = f"""
SELECT 2507::BIGINT AS campaign_id, unnest(['orders_cnt', 'revenue_pre', 'revenue_sum', 'avg_check', 'discount_share',
       'log_revenue_pre', 'is_new_customer', 'revenue_per_order']) AS feature
UNION ALL
SELECT campaign_id, category || '_' || level FROM ({_LEVELS})
"""

MODEL_FEATURE_MATRIX = f"""
WITH c AS ({PROMO_COHORT_BUILD}),
w AS ({WINSORIZED_REVENUE}),
d AS ({DERIVED_FEATURES}),
num AS (
  SELECT c.campaign_id, c.customer_rk, c."T", c.y, c.orders_cnt::DOUBLE AS orders_cnt,
         w.revenue_pre::DOUBLE AS revenue_pre, w.revenue_sum::DOUBLE AS revenue_sum, c.avg_check::DOUBLE AS avg_check,
         c.discount_share::DOUBLE AS discount_share, d.log_revenue_pre::DOUBLE AS log_revenue_pre,
         d.is_new_customer::DOUBLE AS is_new_customer, d.revenue_per_order::DOUBLE AS revenue_per_order
  FROM c JOIN w USING (campaign_id, customer_rk) JOIN d USING (campaign_id, customer_rk))
SELECT campaign_id, customer_rk, feature, value, "T", y FROM (
  UNPIVOT num ON orders_cnt, revenue_pre, revenue_sum, avg_check, discount_share, log_revenue_pre,
                 is_new_customer, revenue_per_order INTO NAME feature VALUE value)
UNION ALL
SELECT o.campaign_id, o.customer_rk, o.feature, o.value::DOUBLE, c."T", c.y
FROM ({CATEGORY_ONE_HOT}) o JOIN c USING (campaign_id, customer_rk)
"""
