from __future__ import annotations

import pytest

from support import assert_same, duck
from promolift.plans import crm_tables as q
from promolift.plans import crm_tables_sql as sql
from promolift.sources import customers, revenue

CASES = [
    ("orders_with_city_load", q.orders_with_city_load, sql.ORDERS_WITH_CITY_LOAD),
    ("customers_for_orders", q.customers_for_orders, sql.CUSTOMERS_FOR_ORDERS),
    ("customer_id_resolution", customers.customer_id_resolution, sql.CUSTOMER_ID_RESOLUTION),
    ("latest_segments_at_cutoff", customers.latest_segments_at_cutoff, sql.LATEST_SEGMENTS_AT_CUTOFF),
    ("daily_revenue", revenue.daily_revenue, sql.DAILY_REVENUE),
    ("city_daily_revenue", revenue.city_daily_revenue, sql.CITY_DAILY_REVENUE),
    ("customer_period_revenue", q.customer_period_revenue, sql.CUSTOMER_PERIOD_REVENUE),
    ("pre_period_population", q.pre_period_population, sql.PRE_PERIOD_POPULATION),
    ("treatment_flags", q.treatment_flags, sql.TREATMENT_FLAGS),
    ("rfm_history_features", q.rfm_history_features, sql.RFM_HISTORY_FEATURES),
    ("home_city", q.home_city, sql.HOME_CITY),
    ("promo_cohort_build", q.promo_cohort_build, sql.PROMO_COHORT_BUILD),
    ("cohort_profile", q.cohort_profile, sql.COHORT_PROFILE),
    ("treatment_summary", q.treatment_summary, sql.TREATMENT_SUMMARY),
    ("group_balance", q.group_balance, sql.GROUP_BALANCE),
    ("all_crm_cohorts", q.all_crm_cohorts, sql.ALL_CRM_COHORTS),
    ("promo_usage_share", q.promo_usage_share, sql.PROMO_USAGE_SHARE),
    ("crm_campaign_overview", q.crm_campaign_overview, sql.CRM_CAMPAIGN_OVERVIEW),
    ("crm_balance_report", q.crm_balance_report, sql.CRM_BALANCE_REPORT),
    ("customer_feature_snapshot", q.customer_feature_snapshot, sql.CUSTOMER_FEATURE_SNAPSHOT),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, reference):
    assert_same(job(spark, sf001), duck(sf001), reference)
