"""Streaming restarts, repeatable samples and export round trips, on small made-up orders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from promolift.plans.order_samples import promo_plus_sample_orders
from promolift.sinks import tables
from promolift.sources.revenue import revenue_by_day, revenue_by_day_and_city
from promolift.sources.tables import attach_city, clean_orders, schema_of
from promolift.streaming.revenue_stream import run_city_revenue_stream, run_daily_revenue_stream

# Invented orders for the tests: late rows, repeats, NaN and null amounts, unknown stores.
BATCHES = [
    [
        (1, "10", 1, dt.datetime(2025, 3, 1, 10), 100.0, None, None),
        (2, "11", 2, dt.datetime(2025, 3, 1, 12), 50.0, 5.0, "PROMO"),
        (3, "12", 1, dt.datetime(2025, 3, 2, 0), float("nan"), None, None),
    ],
    [
        (4, "10", 2, dt.datetime(2025, 3, 3, 9), 70.0, None, None),
        (4, "10", 2, dt.datetime(2025, 3, 3, 9), 70.0, None, None),
        (5, "13", 99, dt.datetime(2025, 3, 3, 9), 30.0, None, None),
    ],
    [
        (6, "11", 1, dt.datetime(2025, 3, 1, 23), 25.0, None, None),
        (7, "14", 2, dt.datetime(2025, 3, 4, 8), None, None, None),
        (8, "15", None, None, 15.0, None, None),
    ],
]


def _write_batch(spark, folder, i, rows):
    """One Parquet file per batch, named like the order table's files."""
    cols = list(zip(*rows))
    table = pa.table(
        {
            "order_id": pa.array(cols[0], pa.int64()),
            "customer_rk": pa.array(cols[1], pa.string()),
            "store_rk": pa.array(cols[2], pa.int64()),
            "created_dttm": pa.array(cols[3], pa.timestamp("us")),
            "paid_wo_bonuses_amt": pa.array(cols[4], pa.float64()),
            "discount_amt": pa.array(cols[5], pa.float64()),
            "promo_code": pa.array(cols[6], pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, f"raw_orders_{i:03d}.parquet"))


def _dims(spark, folder):
    stores = spark.createDataFrame(
        [(1, 1, "one", None, dt.date(5999, 1, 1)), (2, 2, "two", None, dt.date(5999, 1, 1)),
         (2, 1, "two old", None, dt.date(2020, 1, 1))],
        schema_of("stores"),
    )
    cities = spark.createDataFrame([(1, "Alpha"), (2, "Беta")], schema_of("cities"))
    stores.write.parquet(os.path.join(folder, "stores.parquet"))
    cities.write.parquet(os.path.join(folder, "cities.parquet"))
    return stores, cities


def _as_dict(df, keys):
    return {tuple(r[k] for k in keys): r["revenue"] for r in df.collect()}


def test_daily_stream_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="orders-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    result, checkpoint = os.path.join(out, "result"), os.path.join(out, "checkpoint")
    _write_batch(spark, src, 0, BATCHES[0])
    run_daily_revenue_stream(spark, src, result, checkpoint, max_files=1)
    for i in (1, 2):
        _write_batch(spark, src, i, BATCHES[i])
    final = run_daily_revenue_stream(spark, src, result, checkpoint, max_files=1)
    every = spark.createDataFrame([r for b in BATCHES for r in b], schema_of("raw_orders"))
    expected = revenue_by_day(clean_orders(every.where(F.col("created_dttm").isNotNull())))
    assert _as_dict(final, ["date"]) == _as_dict(expected, ["date"])
    assert _as_dict(final, ["date"])[(dt.date(2025, 3, 1),)] == 175.0


def test_city_stream_matches_batch(spark):
    src = tempfile.mkdtemp(prefix="orders-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    stores, cities = _dims(spark, src)
    for i, rows in enumerate(BATCHES):
        _write_batch(spark, src, i, rows)
    final = run_city_revenue_stream(spark, src, src, os.path.join(out, "r"), os.path.join(out, "c"), max_files=2)
    every = spark.createDataFrame([r for b in BATCHES for r in b], schema_of("raw_orders"))
    expected = revenue_by_day_and_city(clean_orders(attach_city(every.where(F.col("created_dttm").isNotNull()), stores, cities)))
    assert _as_dict(final, ["date", "city"]) == _as_dict(expected, ["date", "city"])


def test_promo_plus_sample_keeps_duplicates_and_limit(spark):
    rows = [(i, str(i), dt.datetime(2025, 1, 1), float(i), None, "PROMO" if i % 10 == 0 else None, "A")
            for i in range(5000)]
    df = spark.createDataFrame(
        rows,
        "order_id BIGINT, customer_rk STRING, created_dttm TIMESTAMP_NTZ, paid_wo_bonuses_amt DOUBLE, "
        "discount_amt DOUBLE, promo_code STRING, city STRING",
    )
    out = promo_plus_sample_orders(df, "PROMO", 0.5, 100, 42)
    assert out.where("promo_code = 'PROMO'").count() >= 500
    assert out.count() == 500 + 100


def test_written_results_free_their_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before = spark.conf.get(tables.FREE_SHUFFLES)
    cut = tables.cut_lineage(counts)
    assert cut.count() == counts.count() == tables.write_table(counts, "freed").count() == 10
    assert spark.conf.get(tables.FREE_SHUFFLES) == before


def test_partitioned_rows_stay_for_joins(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    large = tables.partitioned(spark.range(1000).selectExpr("id", "id % 7 as n"), 8, "id")
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    joined = large.join(tables.cut_lineage(spark.range(500)).hint("shuffle_hash"), "id", "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.count() == 1000
