"""Planted effects under confounding: the learners must recover them, the raw difference must not."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.functions.hashing import uniform
from promolift.operators.learners import BoostedTrees, cell_mean, in_blocks, linear
from promolift.operators.uplift import bootstrap_revenue_lift, propensity_scored, treated_uplift_total, xlearner_scored

FAST = BoostedTrees(n_trees=30, learning_rate=0.2, max_leaves=8, min_rows_per_leaf=20)
INPUTS = {"numbers": ["x1", "x2"], "categories": []}
TAU = 50.0


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up customers: x1, x2 uniform; P(T=1) = 0.2 + 0.6 x1; y = 100 x1 + 20 x2 + TAU T + noise.
    n = 4000
    base = spark.range(n).select(
        F.lit(1).cast("bigint").alias("campaign_id"),
        F.col("id").cast("string").alias("customer_rk"),
    )
    x1 = uniform(1, "x1", F.col("customer_rk"))
    x2 = uniform(1, "x2", F.col("customer_rk"))
    df = base.withColumns({"x1": x1, "x2": x2})
    df = df.withColumn("T", (uniform(1, "t", F.col("customer_rk")) < 0.2 + 0.6 * F.col("x1")).cast("int"))
    noise = (uniform(1, "e", F.col("customer_rk")) - 0.5) * 10
    df = df.withColumn("y", 100 * F.col("x1") + 20 * F.col("x2") + TAU * F.col("T") + noise)
    df = df.withColumns(
        {
            "propensity_score": F.lit(0.2) + F.lit(0.6) * F.col("x1"),
            "revenue_pre": F.col("x1") * 1000,
            "orders_cnt": (F.col("x2") * 6).cast("bigint"),
        }
    )
    return in_blocks(df).cache()


def test_raw_difference_is_biased(planted):
    means = {r["T"]: r["m"] for r in planted.groupBy("T").agg(F.avg("y").alias("m")).collect()}
    assert means[1] - means[0] > TAU + 10


def test_xlearner_recovers_effect(planted):
    total = treated_uplift_total(xlearner_scored(planted, FAST, **INPUTS)).collect()[0]
    assert total["revenue_lift_avg"] == pytest.approx(TAU, abs=8)


def test_blocks_measure_the_same_effect(planted):
    dealt = in_blocks(planted.drop("block", "blocks"), rows=1000)
    assert dealt.select("block").distinct().count() == 4
    total = treated_uplift_total(xlearner_scored(dealt, FAST, **INPUTS)).collect()[0]
    assert total["n_treated"] == planted.where("T = 1").count()
    assert total["revenue_lift_avg"] == pytest.approx(TAU, abs=8)


def nearest_ten():
    """A learner as a user may write it in a notebook: the mean of the ten customers nearest in x1."""

    def learner(customers, target, weight):
        order = np.argsort(customers.numbers[:, 0])

        def predict(others) -> np.ndarray:
            at = np.searchsorted(customers.numbers[order, 0], others.numbers[:, 0])
            around = np.clip(at[:, None] + np.arange(-5, 5), 0, len(order) - 1)
            return target[order][around].mean(axis=1)

        return predict

    return learner


@pytest.mark.parametrize("learner", [linear, cell_mean, nearest_ten()])
def test_other_learners_recover_effect(planted, learner):
    total = treated_uplift_total(xlearner_scored(planted, learner, **INPUTS)).collect()[0]
    assert total["revenue_lift_avg"] == pytest.approx(TAU, abs=8)


def test_propensity_ranks_and_repeats(planted):
    scored = propensity_scored(planted, BoostedTrees(n_trees=30, min_rows_per_leaf=100, classify=True), **INPUTS)
    again = propensity_scored(planted.repartition(5), BoostedTrees(n_trees=30, min_rows_per_leaf=100, classify=True), **INPUTS)
    found = {r["customer_rk"]: (r["x1"], r["propensity_score"]) for r in scored.collect()}
    assert found == {r["customer_rk"]: (r["x1"], r["propensity_score"]) for r in again.collect()}
    x1, score = np.array(list(found.values())).T
    assert np.corrcoef(x1, score)[0, 1] > 0.9 and 0 <= score.min() and score.max() <= 1


def test_bootstrap_interval_repeats_and_brackets(planted):
    interval, reps = bootstrap_revenue_lift(planted, n_bootstrap=30, seed=7, learner=FAST, **INPUTS)
    a = interval.collect()[0]
    b = bootstrap_revenue_lift(planted.repartition(5), n_bootstrap=30, seed=7, learner=FAST, **INPUTS)[0].collect()[0]
    assert a["ci_lower"] == pytest.approx(b["ci_lower"]) and a["ci_upper"] == pytest.approx(b["ci_upper"])
    n_treated = planted.where("T = 1").count()
    assert a["ci_lower"] <= a["ci_upper"]
    assert a["ci_lower"] / n_treated < TAU + 15 and a["ci_upper"] / n_treated > TAU - 15
    assert reps.count() == 30
