"""Daily revenue series for the service-wide and regional estimators.

Both are plain ``groupBy`` sums: Spark aggregates partially on each map task
and shuffles only one row per (task, day) or (task, day, city), so the shuffle
is bounded by the number of days and cities, not by the number of orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.functions.ids import nan_to_null
from promolift.sources.tables import (
    DEFAULT_LOAD_END,
    DEFAULT_LOAD_START,
    load_orders_with_city,
    orders_in_window,
    read_table,
    ts_lit,
)


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Sum of ``paid_wo_bonuses_amt`` per calendar date; null if all amounts are null."""
    return orders.groupBy(F.to_date("created_dttm").alias("date")).agg(
        F.sum("paid_wo_bonuses_amt").cast("double").alias("revenue")
    )


def revenue_by_day_and_city(orders: DataFrame) -> DataFrame:
    """Sum of ``paid_wo_bonuses_amt`` per date and city name (null city is its own group)."""
    return orders.groupBy(F.to_date("created_dttm").alias("date"), F.col("city")).agg(
        F.sum("paid_wo_bonuses_amt").cast("double").alias("revenue")
    )


def daily_revenue(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str = DEFAULT_LOAD_START,
    end: dt.datetime | str = DEFAULT_LOAD_END,
) -> DataFrame:
    """Revenue per calendar day over all stores; days without orders are absent."""
    raw = read_table(spark, tables_dir, "raw_orders").select("created_dttm", "paid_wo_bonuses_amt")
    return revenue_by_day(clean_orders_amount(orders_in_window(raw, ts_lit(start), ts_lit(end))))


def clean_orders_amount(df: DataFrame) -> DataFrame:
    """NaN paid amounts become null (the series reads no other amount column)."""
    return df.withColumn("paid_wo_bonuses_amt", nan_to_null("paid_wo_bonuses_amt"))


def city_daily_revenue(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime | str = DEFAULT_LOAD_START,
    end: dt.datetime | str = DEFAULT_LOAD_END,
) -> DataFrame:
    """Revenue per calendar day and city of the current store."""
    return revenue_by_day_and_city(load_orders_with_city(spark, tables_dir, start, end))

