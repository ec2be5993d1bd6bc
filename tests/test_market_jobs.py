from __future__ import annotations

import pytest

from promolift.plans import market_jobs as q
from promolift.plans import market_jobs_sql as sql
from support import assert_same, duck

CASES = [
    ("daily_revenue_gap_filled", q.daily_revenue_gap_filled, sql.DAILY_REVENUE_GAP_FILLED),
    ("cyclical_date_features", q.cyclical_date_features, sql.CYCLICAL_DATE_FEATURES),
    ("geo_panel_design", q.geo_panel_design, sql.GEO_PANEL_DESIGN),
    ("global_baseline_forecast", q.global_baseline_forecast, sql.GLOBAL_BASELINE_FORECAST),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, reference):
    assert_same(job(spark, sf001), duck(sf001), reference)


def test_global_lift_equals_forecast_increments(spark, sf001):
    fc = q.global_baseline_forecast(spark, sf001).where("period = 'post'").agg({"increment": "sum"}).collect()[0][0]
    est = q.global_incrementality(spark, sf001).collect()[0]
    assert est["revenue_lift"] == pytest.approx(fc)
    assert est["ci_lower"] <= est["ci_upper"]


def test_geo_single_equals_batch(spark, sf001):
    one = q.geo_incrementality(spark, sf001).collect()[0]
    every = {r["campaign_id"]: r for r in q.all_geo_estimates(spark, sf001).collect()}
    assert one["did_coefficient"] == pytest.approx(every[one["campaign_id"]]["did_coefficient"])
