"""Order subsets used for quick checks on live data: promo orders and a repeatable sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.plans.crm_tables import DEFAULT_CRM_CAMPAIGN
from promolift.sources.tables import ORDER_COLUMNS, load_campaign, load_orders_with_city

DEFAULT_FRACTION = 0.002
DEFAULT_LIMIT = 50_000
TWO_POW_53 = float(2**53)


def promo_only(orders: DataFrame, code: str | None) -> DataFrame:
    """Orders whose code equals ``code`` exactly; a null code matches nothing."""
    if code is None:
        return orders.where(F.lit(False))
    return orders.where(F.col("promo_code") == F.lit(code))


def sample_orders(orders: DataFrame, fraction: float | None, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction`` by a hash of seed and all its values.

    The draw depends only on the row's content, so identical rows share one
    decision and reruns or repartitioning keep the same rows. 0 or None means
    no sampling.
    """
    if not fraction:
        return orders
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in orders.columns])
    u = F.pmod(h, F.lit(2**53)).cast("double") / F.lit(TWO_POW_53)
    return orders.where(u < F.lit(float(fraction)))


def limit_rows(df: DataFrame, n: int | None, order_by: list[str]) -> DataFrame:
    """The n rows first in ``order_by`` (ascending, nulls last); None or 0 means no limit."""
    if not n:
        return df
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def promo_orders_only(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Loaded orders carrying the campaign's code, with their city."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    return promo_only(load_orders_with_city(spark, tables_dir), campaign.promo_code)


def order_sample(
    spark: SparkSession, tables_dir: str, fraction: float | None = DEFAULT_FRACTION, seed: int = 42
) -> DataFrame:
    """A repeatable random sample of the loaded orders."""
    return sample_orders(load_orders_with_city(spark, tables_dir), fraction, seed)


def promo_plus_sample_orders(
    orders: DataFrame, code: str | None, fraction: float | None, limit: int | None, seed: int = 42
) -> DataFrame:
    """Bag union of all promo orders and a capped sample of all orders; duplicates stay."""
    sample = limit_rows(sample_orders(orders, fraction, seed), limit, ORDER_COLUMNS)
    return promo_only(orders, code).unionByName(sample)


def promo_plus_sample(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: int = DEFAULT_CRM_CAMPAIGN,
    fraction: float | None = DEFAULT_FRACTION,
    limit: int | None = DEFAULT_LIMIT,
    seed: int = 42,
) -> DataFrame:
    """All orders with the campaign code plus a sample of all orders, as a notebook check's input."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    orders = load_orders_with_city(spark, tables_dir)
    return promo_plus_sample_orders(orders, campaign.promo_code, fraction, limit, seed)
