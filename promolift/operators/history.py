"""Order-history features that need more than one aggregation level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def home_city_counts(orders: DataFrame, keys: tuple[str, ...] = ("campaign_id", "customer_rk")) -> DataFrame:
    """Most frequent non-null city per key with its order count; ties go to the smallest name.

    Two aggregations: counts per (key, city), then the best city per key via
    ``min(struct(-count, city))``. Both aggregate partially on the map side, so
    an account with millions of orders shuffles one row per city and task.
    """
    per_city = (
        orders.where(F.col("city").isNotNull())
        .groupBy(*keys, "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_city.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("city"))).alias("b"))
    return best.select(
        *keys,
        F.col("b.city").alias("home_city"),
        (-F.col("b.neg_n")).cast("bigint").alias("city_orders"),
    )
