"""Small hand-built inputs with known answers: window bounds, ids, ties and formulas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from promolift.functions.hashing import uniform
from promolift.functions.ids import norm_id, strip_id
from promolift.operators.cohort import build_cohorts, crm_params
from promolift.operators.diagnostics import ipw_weight, propensity_overlap_table
from promolift.operators.features import clip_outliers
from promolift.operators.uplift import blend_uplift

ORDER_SCHEMA = (
    "order_id BIGINT, customer_rk STRING, created_dttm TIMESTAMP_NTZ, paid_wo_bonuses_amt DOUBLE, "
    "discount_amt DOUBLE, promo_code STRING, city STRING"
)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ORDERS = [
    (1, "1", ts("2026-01-27 00:00"), 100.0, 0.0, None, "B"),
    (2, "1.0", ts("2026-02-10 12:00"), 50.0, 5.0, None, "A"),
    (3, " 1 ", ts("2026-03-01 10:00"), 70.0, 10.0, "PROMO", "A"),
    (4, "1", ts("2026-03-30 09:00"), 40.0, 0.0, None, "A"),
    (5, "2", ts("2026-01-21 08:00"), 30.0, None, None, "C"),
    (6, "2", ts("2026-02-01 08:00"), 90.0, None, None, "C"),
    (7, "2", ts("2026-03-26 15:00"), 60.0, 6.0, "PROMO", "C"),
    (8, "2", ts("2026-04-09 00:00"), 500.0, 0.0, None, "C"),
    (9, "3", ts("2026-02-20 00:00"), 20.0, 0.0, None, None),
    (10, "3", ts("2026-03-26 00:00"), 25.0, 2.0, "PROMO", "B"),
    (11, "4", ts("2026-02-26 00:00"), 80.0, 8.0, "PROMO", "A"),
    (12, "5", ts("2026-02-05 00:00"), 0.0, 0.0, None, "A"),
    (13, "nan", ts("2026-02-05 00:00"), 10.0, 0.0, None, "A"),
]


def test_cohort_window_bounds(spark):
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    params = crm_params(
        spark.createDataFrame(
            [(1, "PROMO", ts("2026-02-26 00:00"), ts("2026-03-26 00:00"), 30, 14)],
            "campaign_id BIGINT, promo_code STRING, promo_start TIMESTAMP_NTZ, promo_end TIMESTAMP_NTZ, "
            "pre_period_days INT, post_period_days INT",
        )
    )
    rows = {r["customer_rk"]: r for r in build_cohorts(orders, params).collect()}
    assert set(rows) == {"1", "2", "3"}
    expected = {
        "1": (1, 150.0, 40.0, "A", 2, 150.0, 75.0, 0.5),
        "2": (0, 90.0, 60.0, "C", 2, 120.0, 60.0, 0.0),
        "3": (1, 20.0, 25.0, "Unknown", 1, 20.0, 20.0, 0.0),
    }
    for rk, (t, pre, y, city, cnt, rsum, avg, share) in expected.items():
        r = rows[rk]
        assert (r["T"], r["revenue_pre"], r["y"], r["home_city"], r["orders_cnt"]) == (t, pre, y, city, cnt)
        assert r["revenue_sum"] == pytest.approx(rsum)
        assert r["avg_check"] == pytest.approx(avg)
        assert r["discount_share"] == pytest.approx(share)
        assert r["customer_segment"] == "Unknown" and r["customer_id"] is None


def test_id_normalisation(spark):
    df = spark.createDataFrame([("123.0",), (" 123 ",), ("nan",), ("None",), ("",), ("NaN",), ("1.00",), (None,)], "x STRING")
    got = [r[0] for r in df.select(norm_id("x")).collect()]
    assert got == ["123", "123", None, None, None, "NaN", "1.00", None]
    stripped = [r[0] for r in df.select(strip_id("x")).collect()]
    assert stripped[:3] == ["123", "123", "nan"]


def test_keys_of_digits_stay_as_they_are(spark):
    """Keys with anything else, even a line break at the end, are cleaned."""
    keys = {"0": "0", "007": "007", "9" * 30: "9" * 30, "12\n": "12", "\t12.0\r\n": "12", "1 2": "1 2", "12.0.0": "12.0", " .0": None}
    df = spark.createDataFrame([(k,) for k in keys], "x STRING")
    assert {r.x: r.key for r in df.select("x", norm_id("x").alias("key")).collect()} == keys


def test_winsorising_exact_quantiles(spark):
    df = spark.createDataFrame([(1, float(v) if v is not None else None) for v in [1, 2, 3, 4, 100, None]], "campaign_id BIGINT, revenue_pre DOUBLE")
    got = [r["revenue_pre"] for r in clip_outliers(df, ["revenue_pre"]).orderBy(F.asc_nulls_last("revenue_pre")).collect()]
    assert got[:5] == pytest.approx([1.04, 2, 3, 4, 96.16])
    assert got[5] is None


def test_ipw_weights(spark):
    df = spark.createDataFrame([(1, 0.01), (1, 0.5), (0, 0.8)], "T INT, propensity_score DOUBLE")
    assert [r[0] for r in df.select(ipw_weight()).collect()] == pytest.approx([20.0, 2.0, 5.0])


def test_overlap_example(spark):
    rows = [(1, 1, v) for v in (0.4, 0.6, 0.9)] + [(1, 0, v) for v in (0.1, 0.5, 0.7)]
    df = spark.createDataFrame(rows, "campaign_id BIGINT, T INT, propensity_score DOUBLE")
    r = propensity_overlap_table(df).collect()[0]
    assert (r["overlap_lower"], r["overlap_upper"]) == (0.4, 0.7)
    assert r["overlap_share"] == pytest.approx(4 / 6)
    assert r["overlap_exists"] is True and r["low_overlap"] is False


def test_overlap_fails_on_empty_arm(spark):
    df = spark.createDataFrame([(1, 1, 0.3)], "campaign_id BIGINT, T INT, propensity_score DOUBLE")
    with pytest.raises(Exception, match="both treatment arms"):
        propensity_overlap_table(df).collect()


def test_uplift_blend(spark):
    df = spark.createDataFrame([(0.2, 10.0, 20.0), (0.99, 10.0, 20.0)], "propensity_score DOUBLE, tau_0_pred DOUBLE, tau_1_pred DOUBLE")
    assert [r["uplift"] for r in blend_uplift(df).collect()] == pytest.approx([18.0, 10.5])
    no_score = df.drop("propensity_score")
    assert [r["uplift"] for r in blend_uplift(no_score).collect()] == pytest.approx([15.0, 15.0])


def test_hash_draw(spark):
    df = spark.createDataFrame([("123",)], "k STRING")
    u = df.select(uniform(42, "7", F.col("k"))).collect()[0][0]
    assert u * 4294967296 == pytest.approx(2759946230)


def test_warehouse_read_rejects_missing_credentials(spark):
    from promolift.sources.tables import read_warehouse_table

    with pytest.raises(ValueError, match="user and password"):
        read_warehouse_table(spark, "jdbc:postgresql://warehouse/db", "orders", "raw_orders", None, None)


def test_missing_required_column_fails(spark):
    from promolift.sources.tables import MissingColumnError, conform

    df = spark.createDataFrame([(1, "a")], "order_id BIGINT, customer_rk STRING")
    with pytest.raises(MissingColumnError, match="store_rk"):
        conform(df, "raw_orders")
