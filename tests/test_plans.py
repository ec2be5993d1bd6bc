"""Plan properties: one scan of the orders per cohort, no Python in the plans, no fan-out."""

from __future__ import annotations

from pyspark.sql import functions as F

from promolift.plans import crm_tables, market_jobs
from promolift.sources import customers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_scans_orders_once_without_python(spark, sf001):
    plan = _plan(crm_tables.cohort_for_campaign(spark, sf001, 2507))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "raw_orders" in line]
    assert len(scans) == 1
    assert "PushedFilters" in scans[0] or "DataFilters" in scans[0]
    assert "paid_wo_bonuses_amt" in scans[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_order_scan_prunes_columns(spark, sf001):
    plan = _plan(market_jobs.daily_revenue_gap_filled(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "raw_orders" in line)
    assert "customer_rk" not in scan and "promo_code" not in scan


def test_geo_estimates_have_no_python(spark, sf001):
    plan = _plan(market_jobs.all_geo_estimates(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_id_resolution_never_fans_out(spark, sf001):
    ids = customers.customer_id_resolution(spark, sf001)
    assert ids.count() == ids.select("customer_rk").distinct().count()
    cohort = crm_tables.cohort_for_campaign(spark, sf001, 2507)
    assert cohort.count() == cohort.select("campaign_id", "customer_rk").distinct().count()


def test_cohort_survives_repartitioning(spark, sf001):
    from promolift.operators.cohort import build_cohorts, single_campaign_params
    from promolift.sources.tables import load_campaign, load_orders_with_city, read_table

    params = single_campaign_params(spark, load_campaign(spark, sf001, 2507))
    orders = load_orders_with_city(spark, sf001)
    bridge = read_table(spark, sf001, "customer_bridge")
    snaps = read_table(spark, sf001, "segment_snapshots")
    a = build_cohorts(orders, params, bridge, snaps)
    b = build_cohorts(orders.repartition(13, "order_id"), params, bridge.repartition(3), snaps)
    cols = ["campaign_id", "customer_rk", "T", "customer_id", "customer_segment", "home_city", "orders_cnt"]
    assert a.select(*cols).exceptAll(b.select(*cols)).isEmpty()
    diff = a.alias("a").join(b.alias("b"), ["campaign_id", "customer_rk"]).where(
        F.abs(F.col("a.revenue_pre") - F.col("b.revenue_pre")) > 1e-6
    )
    assert diff.isEmpty()
