"""Regional residuals, trends and mixes of control cities against dense NumPy; placebo weeks against the estimate."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from promolift.operators.synthetic_control import city_weights, mix_weights, synthetic_control
from promolift.plans import market_jobs

START, POST = dt.date(2024, 1, 1), 8


@pytest.fixture(scope="module", params=[(5, 12), (14, 11)], ids=["more dates", "more cities"])
def panel(spark, request):
    """Made-up unbalanced panel: a fifth of the city-days are missing."""
    cities, days = request.param
    draw = np.random.default_rng(cities)
    rows = [
        (1, START + dt.timedelta(days=d), f"city {c}", float(draw.gamma(2, 50)), int(c < 2), int(d >= POST), int(c < 2 and d >= POST))
        for c, d in itertools.product(range(cities), range(days)) if draw.random() > 0.2
    ]
    return spark.createDataFrame(rows, "campaign_id bigint, date date, city string, revenue double, is_treated int, is_post int, did int"), days


def _specs(spark, days):
    row = (1, START, START + dt.timedelta(days=days - 1), START + dt.timedelta(days=POST))
    return spark.createDataFrame([row], "campaign_id bigint, sample_start date, sample_end date, post_start date")


def _dense(rows, regressor):
    cities, dates = (sorted({r[c] for r in rows}) for c in ("city", "date"))
    x = np.array([[*(r["city"] == c for c in cities), *(r["date"] == d for d in dates), regressor(r)] for r in rows], float)
    y = np.array([r["revenue"] for r in rows])
    inverse = np.linalg.pinv(x.T @ x)
    beta = inverse @ x.T @ y
    return x, y, inverse, beta, np.einsum("ij,jk,ik->i", x, inverse, x)


@pytest.mark.parametrize("seed", range(6))
def test_mix_is_the_best_of_all(seed):
    """No mix on a fine grid, nor the given one moved a little, fits better."""
    draw = np.random.default_rng(seed)
    x, target = draw.gamma(2, 50, (9, 3)), draw.gamma(2, 50, 9)
    found = mix_weights(x.T @ x, x.T @ target)
    assert found.min() >= 0 and found.sum() == pytest.approx(1)
    grid = [(a / 100, b / 100, 1 - a / 100 - b / 100) for a in range(101) for b in range(101 - a)]
    least = min(((x @ np.array(w) - target) ** 2).sum() for w in grid)
    assert ((x @ found - target) ** 2).sum() <= least + 1e-6


def test_equal_cities_share_their_weight():
    x = np.array([[1.0, 1.0, 5.0], [2.0, 2.0, 1.0], [3.0, 3.0, 0.0]])
    assert mix_weights(x.T @ x, x.T @ x[:, 0]) == pytest.approx([0.5, 0.5, 0.0], abs=1e-6)
    # Cities without any revenue fit alike, too.
    assert mix_weights(np.zeros((4, 4)), np.zeros(4)) == pytest.approx([0.25] * 4)


def test_synthetic_control_matches_dense_sums(spark, panel):
    data, days = panel
    weights = {r["city"]: r["weight"] for r in city_weights(data).collect()}
    found = synthetic_control(data, _specs(spark, days), city_weights(data)).collect()[0]
    table = {(r["city"], (r["date"] - START).days): r["revenue"] for r in data.collect()}
    gap = [
        sum(table.get((f"city {c}", d), 0) for c in (0, 1)) / 2 - sum(w * table.get((c, d), 0) for c, w in weights.items())
        for d in range(days)
    ]
    assert found["n_treated_cities"] == 2 and found["n_control_cities"] == len(weights)
    assert found["pre_rmse"] == pytest.approx(np.mean(np.square(gap[:POST])) ** 0.5)
    assert found["revenue_lift"] == pytest.approx(2 * sum(gap[POST:]))
    alone = synthetic_control(data.where("is_treated = 1"), _specs(spark, days), city_weights(data.where("is_treated = 1"))).collect()[0]
    assert alone["status"] == "FAILED" and alone["revenue_lift"] is None


def test_placebo_weeks_start_with_the_estimate(spark, sf0001):
    rows = market_jobs.global_placebo_backtest(spark, sf0001)
    own = {r["campaign_id"]: r for r in rows.where("weeks_back = 0").collect()}
    estimates = {r["campaign_id"]: r for r in market_jobs.all_global_estimates(spark, sf0001).where("status = 'SUCCESS'").collect()}
    assert own.keys() == estimates.keys() and own
    for campaign_id, row in own.items():
        for column in ("revenue_lift", "pre_days", "post_days", "avg_daily_baseline", "avg_daily_actual"):
            assert row[column] == pytest.approx(estimates[campaign_id][column])
    assert rows.where(F.col("weeks_back") > 0).count() > 0
