"""Hand-made cases at the edges: closing times, folder tables, unreadable text, failing mechanics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.operators.cohort import attach_segments, campaign_customer_stats, crm_params, orders_for_campaigns
from promolift.operators.features import NUMERIC_FEATURES, feature_columns, fit_vocabulary
from promolift.operators.quantiles import exact_quantiles
from promolift.plans.crm_tables import DEFAULT_CRM_CAMPAIGN, pre_period_population
from promolift.sources.revenue import daily_revenue
from promolift.sources.tables import conform, load_campaign, read_table
from promolift.streaming.revenue_stream import run_daily_revenue_stream


def test_order_at_the_closing_edge_counts_without_revenue(spark):
    start, end = dt.datetime(2026, 1, 10), dt.datetime(2026, 1, 20)
    campaign = spark.createDataFrame(
        [(1, "CODE", start, end, 30, 14)],
        "campaign_id long, promo_code string, promo_start timestamp_ntz, promo_end timestamp_ntz, pre_period_days int, post_period_days int",
    )
    orders = spark.createDataFrame(
        [(1, "7", end + dt.timedelta(days=14), 50.0, 0.0, None, "A"), (2, "7", end + dt.timedelta(days=14, seconds=1), 9.0, 0.0, None, "A")],
        "order_id long, customer_rk string, created_dttm timestamp_ntz, paid_wo_bonuses_amt double, discount_amt double, promo_code string, city string",
    )
    row = campaign_customer_stats(orders_for_campaigns(orders, crm_params(campaign))).first()
    assert (row["window_orders"], row["revenue_post"]) == (1, None)


def test_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    source = tmp_path / "tables"
    read_table(spark, sf0001, "raw_orders").repartition(3).write.parquet(f"{source}/raw_orders.parquet")
    streamed = run_daily_revenue_stream(spark, str(source), str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    expected = {r["date"]: round(r["revenue"] or 0, 2) for r in daily_revenue(spark, sf0001).collect()}
    assert expected
    assert {r["date"]: round(r["revenue"] or 0, 2) for r in streamed.collect()} == expected


def test_unreadable_times_become_null(spark):
    rows = spark.createDataFrame(
        [(1, "7", 1, "2026-01-02 03:04:05", 5.0, 0.0, None), (2, "7", 1, "soon", 5.0, 0.0, None)],
        "order_id long, customer_rk string, store_rk long, created_dttm string, paid_wo_bonuses_amt double, discount_amt double, promo_code string",
    )
    assert [r[0] for r in conform(rows, "raw_orders").orderBy("order_id").select(F.col("created_dttm").isNull()).collect()] == [False, True]


def test_quantiles_of_mostly_equal_values(spark):
    values = [0.0] * 600 + [float(v) for v in range(1, 401)]
    rows = spark.createDataFrame([(g, v) for g in (1, 2) for v in values], "g int, x double")
    found = exact_quantiles(rows, ["g"], "x", [0.01, 0.5995, 0.99]).orderBy("g").collect()
    for row in found:
        assert [row.q0, row.q1, row.q2] == pytest.approx(np.quantile(values, [0.01, 0.5995, 0.99]))


def test_customers_without_an_id_keep_no_segment(spark):
    customers = spark.createDataFrame([("a", "1"), ("b", None), ("c", None), ("d", "9")], "customer_rk string, customer_id string")
    segments = spark.createDataFrame([("1", "gold"), (None, "lost")], "customer_id string, customer_segment string")
    found = attach_segments(customers, segments, ["customer_id"])
    assert {(r.customer_rk, r.customer_segment) for r in found.collect()} == {("a", "gold"), ("b", None), ("c", None), ("d", None)}


def test_feature_columns_without_indicators(spark):
    cohort = spark.createDataFrame(
        [(7, "a", "X", "X", "X", "X")], "campaign_id bigint, customer_rk string, home_city string, customer_segment string, age string, gender string"
    )
    names = [r.feature for r in feature_columns(cohort, fit_vocabulary(cohort)).collect()]
    assert sorted(names) == sorted(NUMERIC_FEATURES)


def test_campaign_bounds_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = pre_period_population(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    start = load_campaign(spark, sf0001, DEFAULT_CRM_CAMPAIGN).window_start
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line and "created_dttm" in line)
    assert f"GreaterThanOrEqual(created_dttm,{start:%Y-%m-%dT%H:%M}" in pushed
