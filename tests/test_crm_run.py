"""End-to-end laws of the full CRM estimate on one campaign of the test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from promolift.plans import crm_models, crm_tables
from promolift.plans.crm_models import run_crm


def test_learners_are_compared_on_the_same_customers(spark, sf0001):
    def overall(customers, target, weight):
        mean = np.average(target, weights=weight) if len(target) else 0.0
        return lambda others: np.full(len(others), mean)

    rows = crm_models.crm_learner_comparison(
        spark, sf0001, n_bootstrap=5, learners={"overall": overall, "boosted": crm_models.XLEARNER_TREES}
    ).collect()
    assert {r["learner"] for r in rows} == {"overall", "boosted"}
    assert len({r["n_treated"] for r in rows}) == 1 and all(r["ci_lower"] <= r["ci_upper"] for r in rows)
    # So few customers allow no split: boosted trees are means as well.
    assert rows[0]["revenue_lift"] == pytest.approx(rows[1]["revenue_lift"])


def test_targets_are_scored_without_fitting_again(spark, sf001):
    targets = crm_models.next_campaign_targets(spark, sf001).collect()
    assert len({r["customer_rk"] for r in targets}) == len(targets) > 0
    for r in targets:
        assert r["revenue_pre"] > 0 and 0 <= r["propensity_score"] <= 1
        low, high = sorted((r["tau_0_pred"], r["tau_1_pred"]))
        assert low - 1e-9 <= r["uplift"] <= high + 1e-9
    # At the measured campaign's own start, its own customers get the scores that fitting gave them.
    start = crm_models.load_campaign(spark, sf001, 2507).promo_start
    again = {r["customer_rk"]: r["uplift"] for r in crm_models.next_campaign_targets(spark, sf001, cutoff=start).collect()}
    fitted = {r["customer_rk"]: r["uplift"] for r in crm_models.xlearner_uplift(spark, sf001).collect()}
    assert fitted and all(again[k] == pytest.approx(v) for k, v in fitted.items())


def test_cohort_without_an_arm_fails_with_its_reason(spark, sf001):
    """Made-up order table: nobody used the code."""
    orders = crm_tables.load_orders_with_city(spark, sf001).withColumn("promo_code", F.lit(None).cast("string"))
    summary = run_crm(spark, sf001, 2507, orders_with_city=orders).summary.collect()[0]
    assert summary["status"] == "FAILED" and summary["n_treated"] == 0 < summary["n_control"]
    assert summary["revenue_lift"] is None
    assert crm_models.why_not(0, 5) == "the cohort has no treated customers"
