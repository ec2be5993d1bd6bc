"""CRM data jobs: cohorts, their parts and their profiles.

Each function takes a Spark session and the folder holding the input tables
and returns a DataFrame. Single-campaign jobs take the campaign id; batch jobs
measure every CRM campaign in ``promo_campaigns`` in one pass over the orders.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.functions.ids import norm_id
from promolift.operators.cohort import (
    COHORT_COLUMNS,
    CohortError,
    attach_segments,
    build_cohorts,
    campaign_customer_stats,
    cohort_from_stats,
    crm_params,
    crm_params_from_campaigns,
    customer_orders,
    orders_for_campaigns,
    require_two_arms,
    single_campaign_params,
)
from promolift.operators.diagnostics import group_balance_table, treatment_summary_table
from promolift.operators.history import home_city_counts
from promolift.operators.time_slices import Slices, campaign_totals, code_usage, cut_time, sum_by_slice
from promolift.sinks.tables import cut_lineage, write_table
from promolift.sources.customers import customers_for_keys, latest_segments, resolve_customer_ids
from promolift.sources.tables import (
    DEFAULT_LOAD_END,
    DEFAULT_LOAD_START,
    Campaign,
    load_campaign,
    load_orders_with_city,
    read_campaigns,
    read_table,
    ts_lit,
)

LOG = logging.getLogger(__name__)

# Campaign measured when a job is run without one (an example CRM campaign).
DEFAULT_CRM_CAMPAIGN = 2507


def orders_with_city_load(
    spark: SparkSession,
    tables_dir: str,
    load_start: dt.datetime | str = DEFAULT_LOAD_START,
    load_end: dt.datetime | str = DEFAULT_LOAD_END,
) -> DataFrame:
    """Orders in the load window with the city of their current store."""
    return load_orders_with_city(spark, tables_dir, load_start, load_end)


def customers_for_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge rows of the customers who appear in the loaded orders (ids stripped)."""
    orders = load_orders_with_city(spark, tables_dir)
    bridge = read_table(spark, tables_dir, "customer_bridge")
    return customers_for_keys(bridge, orders)


def _campaign_stats(
    spark: SparkSession, tables_dir: str, campaign: Campaign, first: dt.datetime | None, last: dt.datetime
) -> DataFrame:
    """Customer aggregates over the orders from ``first`` to ``last``; both are literals, which reach the scan."""
    orders = customer_orders(load_orders_with_city(spark, tables_dir)).where(F.col("created_dttm") <= ts_lit(last))
    if first:
        orders = orders.where(F.col("created_dttm") >= ts_lit(first))
    return campaign_customer_stats(orders_for_campaigns(orders, single_campaign_params(spark, campaign)))


def customer_period_revenue(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Each customer's pre-period revenue and post-promo outcome revenue."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    stats = _campaign_stats(spark, tables_dir, campaign, campaign.window_start, campaign.window_end)
    return stats.where(F.col("window_orders") > 0).select(
        "campaign_id",
        "customer_rk",
        F.coalesce(F.col("revenue_pre"), F.lit(0.0)).cast("double").alias("revenue_pre"),
        F.coalesce(F.col("revenue_post"), F.lit(0.0)).cast("double").alias("revenue_post"),
    )


def pre_period_population(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Customers with an order in the pre-period, the cohort's base population."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    stats = _campaign_stats(spark, tables_dir, campaign, campaign.window_start, campaign.promo_start)
    return stats.where(F.col("pre_orders") > 0).select(
        "campaign_id", "customer_rk", F.col("pre_orders").cast("bigint").alias("pre_orders")
    )


def treatment_flags(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Customers who used the campaign code inside the promo window, with first and last use."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    stats = _campaign_stats(spark, tables_dir, campaign, campaign.promo_start, campaign.promo_end)
    return stats.where(F.col("uses") > 0).select(
        "campaign_id",
        "customer_rk",
        F.col("uses").cast("bigint").alias("uses"),
        "first_use",
        "last_use",
    )


def rfm_history_features(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Order count, revenue, average check and discount share before the campaign starts."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    stats = _campaign_stats(spark, tables_dir, campaign, None, campaign.promo_start)
    return stats.where(F.col("history_rows") > 0).select(
        "campaign_id",
        "customer_rk",
        F.col("orders_cnt").cast("bigint").alias("orders_cnt"),
        F.coalesce(F.col("revenue_sum"), F.lit(0.0)).cast("double").alias("revenue_sum"),
        F.col("avg_check").cast("double").alias("avg_check"),
        F.col("discount_share").cast("double").alias("discount_share"),
    )


def home_city(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """The city each customer ordered from most often before the campaign, with that count."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    orders = customer_orders(load_orders_with_city(spark, tables_dir)).where(
        F.col("created_dttm") < ts_lit(campaign.promo_start)
    )
    return home_city_counts(orders.withColumn("campaign_id", F.lit(campaign_id).cast("bigint")))


def cohort_for_campaign(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: int,
    orders_with_city: DataFrame | None = None,
    fill_defaults: bool = True,
) -> DataFrame:
    """The cohort of one CRM campaign, as a lazy DataFrame."""
    return cohort_of(spark, tables_dir, load_campaign(spark, tables_dir, campaign_id), orders_with_city, fill_defaults)


def cohort_of(
    spark: SparkSession,
    tables_dir: str,
    campaign: Campaign,
    orders_with_city: DataFrame | None = None,
    fill_defaults: bool = True,
) -> DataFrame:
    """The cohort for the given campaign parameters, which need not be in ``promo_campaigns``."""
    params = single_campaign_params(spark, campaign)
    orders = orders_with_city if orders_with_city is not None else load_orders_with_city(spark, tables_dir)
    orders = orders.where(F.col("created_dttm") <= ts_lit(campaign.window_end))
    bridge = read_table(spark, tables_dir, "customer_bridge")
    snapshots = read_table(spark, tables_dir, "segment_snapshots")
    return build_cohorts(orders, params, bridge, snapshots, fill_defaults)


def promo_cohort_build(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Build, check and write the cohort of one CRM campaign.

    The cohort is written as a Parquet table partitioned by campaign and read
    back, so every later model fit starts from the written files. The job fails
    if the cohort is empty or lacks a treatment arm.
    """
    cohort = cut_lineage(cohort_for_campaign(spark, tables_dir, campaign_id))
    require_two_arms(cohort, campaign_id)
    return write_table(cohort, "cohort", partition_by=["campaign_id"])


def cohort_profile_table(
    stats: DataFrame, raw_cohort: DataFrame, campaign_ids: DataFrame
) -> DataFrame:
    """How cohorts were formed: window counts, users after each filter, coverage."""
    formation = stats.groupBy("campaign_id").agg(
        F.sum("window_orders").alias("orders_in_window"),
        F.count_if(F.col("window_orders") > 0).alias("customers_in_window"),
        F.count_if(F.col("uses") > 0).alias("treated_users"),
        F.count_if(F.col("pre_orders") > 0).alias("pre_active_users"),
    )
    coverage = raw_cohort.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.avg(F.col("customer_id").isNotNull().cast("double")).alias("id_coverage"),
        F.avg(F.col("report_date").isNotNull().cast("double")).alias("segment_coverage"),
        F.count_if(F.col("T") == 1).alias("n_treated"),
        F.count_if(F.col("T") == 0).alias("n_control"),
    )
    out = campaign_ids.join(formation, "campaign_id", "left").join(coverage, "campaign_id", "left")
    return out.select(
        "campaign_id",
        F.coalesce("orders_in_window", F.lit(0)).cast("bigint").alias("orders_in_window"),
        F.coalesce("customers_in_window", F.lit(0)).cast("bigint").alias("customers_in_window"),
        F.coalesce("treated_users", F.lit(0)).cast("bigint").alias("treated_users"),
        F.coalesce("pre_active_users", F.lit(0)).cast("bigint").alias("pre_active_users"),
        F.coalesce("cohort_users", F.lit(0)).cast("bigint").alias("cohort_users"),
        F.col("id_coverage").cast("double").alias("id_coverage"),
        F.col("segment_coverage").cast("double").alias("segment_coverage"),
        F.coalesce("n_treated", F.lit(0)).cast("bigint").alias("n_treated"),
        F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control"),
    )


def _cohort(spark: SparkSession, tables_dir: str, stats: DataFrame, params: DataFrame, fill_defaults: bool) -> DataFrame:
    bridge = read_table(spark, tables_dir, "customer_bridge")
    snapshots = read_table(spark, tables_dir, "segment_snapshots")
    return cohort_from_stats(stats, bridge, snapshots, params, fill_defaults)


def _sliced(spark: SparkSession, tables_dir: str, params: DataFrame) -> tuple[DataFrame, Slices]:
    """The loaded orders summed up by customer and time slice, and the slices."""
    slices = cut_time(params)
    orders = load_orders_with_city(spark, tables_dir).withColumn("customer_rk", norm_id("customer_rk"))
    return sum_by_slice(orders, slices), slices


def _all_stats(spark: SparkSession, tables_dir: str, params: DataFrame) -> DataFrame:
    return campaign_totals(*_sliced(spark, tables_dir, params))


def cohort_profile(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """One row describing how a CRM campaign's cohort was formed."""
    campaign = load_campaign(spark, tables_dir, campaign_id)
    params = single_campaign_params(spark, campaign)
    # Written once: formation counts and coverage both read it instead of the orders. Neither needs the history.
    stats = cut_lineage(
        _campaign_stats(spark, tables_dir, campaign, campaign.window_start, campaign.window_end)
        .select("campaign_id", "customer_rk", "window_orders", "pre_orders", "uses", "revenue_pre")
    )
    unread = {"home_city": "string", "orders_cnt": "bigint", **dict.fromkeys(["revenue_post", "revenue_sum", "avg_check", "discount_share"], "double")}
    stats = stats.withColumns({c: F.lit(None).cast(t) for c, t in unread.items()})
    raw_cohort = _cohort(spark, tables_dir, stats, params, fill_defaults=False)
    return cohort_profile_table(stats, raw_cohort, params.select("campaign_id")).drop("n_treated", "n_control")


def treatment_summary(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Treated and control counts of a CRM campaign's cohort and the treated share; one row, zeros for an empty cohort."""
    summary = treatment_summary_table(cohort_for_campaign(spark, tables_dir, campaign_id))
    asked = spark.createDataFrame([(campaign_id,)], "campaign_id BIGINT")
    return asked.join(summary, "campaign_id", "left").fillna(0, ["n_total", "n_treated", "n_control"])


def group_balance(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Treated versus control means of the history features on the untrimmed cohort."""
    cohort = cohort_for_campaign(spark, tables_dir, campaign_id)
    return group_balance_table(cohort)


def _all_crm_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm_params_from_campaigns(read_campaigns(spark, tables_dir))


def cohorts_for_campaigns(spark: SparkSession, tables_dir: str, campaign_ids: list[int]) -> DataFrame:
    """Cohorts of several CRM campaigns in one pass, whether they can be measured or not."""
    params = _all_crm_params(spark, tables_dir).where(F.col("campaign_id").isin(campaign_ids))
    return _cohort(spark, tables_dir, _all_stats(spark, tables_dir, params), params, fill_defaults=True)


def all_crm_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts of every CRM campaign in one job, written as one table partitioned by campaign.

    Campaigns whose cohort is empty or has a single arm contribute no rows; they
    are logged and written to a small side table with the reason.
    """
    params = _all_crm_params(spark, tables_dir)
    cohorts = _cohort(spark, tables_dir, _all_stats(spark, tables_dir, params), params, fill_defaults=True)
    written = write_table(cohorts, "all_crm_cohorts", partition_by=["campaign_id"])
    # One row per campaign reaches the driver: the arm sizes that decide what is kept.
    arms = {
        r["campaign_id"]: (r["n_treated"], r["n_control"])
        for r in written.groupBy("campaign_id")
        .agg(F.count_if(F.col("T") == 1).alias("n_treated"), F.count_if(F.col("T") == 0).alias("n_control"))
        .collect()
    }
    skipped = []
    for (campaign_id,) in params.select("campaign_id").collect():
        n_treated, n_control = arms.get(campaign_id, (0, 0))
        if n_treated + n_control == 0:
            skipped.append((campaign_id, "empty cohort"))
        elif n_treated == 0 or n_control == 0:
            skipped.append((campaign_id, "no treated customers" if n_treated == 0 else "no control customers"))
    for campaign_id, reason in skipped:
        LOG.warning("campaign %s skipped: %s", campaign_id, reason)
    write_table(spark.createDataFrame(skipped, "campaign_id BIGINT, reason STRING"), "all_crm_cohorts_skipped")
    valid = [cid for cid, (t, c) in arms.items() if t > 0 and c > 0]
    # The written table is partitioned by campaign, so this filter prunes whole folders.
    return written.where(F.col("campaign_id").isin(valid)).select(*COHORT_COLUMNS)


def promo_usage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loaded orders in each CRM campaign's promo window that carry its code."""
    usage = code_usage(*_sliced(spark, tables_dir, _all_crm_params(spark, tables_dir)))
    codes = read_campaigns(spark, tables_dir).select("campaign_id", "promo_code")
    return usage.join(codes, "campaign_id").select(
        "campaign_id", "promo_code", "n_orders", "n_promo",
        F.try_divide(F.col("n_promo").cast("double"), F.col("n_orders").cast("double")).alias("promo_share"),
    )


def skipped_crm_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CRM campaigns and requests that cannot be measured, as their cohort is empty or lacks an arm."""
    tables = [
        read_table(spark, tables_dir, name).where(F.col("mechanic") == "CRM").withColumn("source", F.lit(name))
        for name in ("promo_campaigns", "campaign_requests")
    ]
    asked = tables[0].select(*tables[1].columns).unionByName(tables[1])
    totals = _all_stats(spark, tables_dir, crm_params(asked)).where(F.col("revenue_pre") > 0)
    arms = totals.groupBy("campaign_id").agg(F.count("*").alias("n_cohort"), F.count_if(F.col("uses") > 0).alias("n_treated"))
    sized = asked.select("source", "campaign_id").join(arms, "campaign_id", "left").fillna(0, ["n_cohort", "n_treated"])
    reason = (
        F.when(F.col("n_cohort") == 0, "empty_cohort")
        .when(F.col("n_treated") == 0, "no_treated")
        .when(F.col("n_treated") == F.col("n_cohort"), "no_control")
    )
    return sized.select("source", "campaign_id", reason.alias("reason"), "n_cohort").where("reason is not null")


def crm_campaign_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per CRM campaign: formation counts, treatment split and code usage."""
    params = _all_crm_params(spark, tables_dir)
    summed, slices = _sliced(spark, tables_dir, params)
    summed = cut_lineage(summed)
    stats = campaign_totals(summed, slices)
    raw_cohort = _cohort(spark, tables_dir, stats, params, fill_defaults=False)
    profile = cohort_profile_table(stats, raw_cohort, params.select("campaign_id"))
    share = F.try_divide(F.col("n_promo").cast("double"), F.col("n_orders").cast("double"))
    usage = code_usage(summed, slices).select("campaign_id", "n_promo", share.alias("promo_share"))
    out = profile.join(usage, "campaign_id", "left")
    return out.select(
        "campaign_id", "orders_in_window", "customers_in_window", "treated_users",
        "pre_active_users", "cohort_users", "id_coverage", "segment_coverage", "n_treated", "n_control",
        F.try_divide(F.col("n_treated").cast("double"), F.col("cohort_users").cast("double")).alias("treated_share"),
        F.coalesce("n_promo", F.lit(0)).cast("bigint").alias("n_promo"),
        F.col("promo_share").cast("double").alias("promo_share"),
    )


def crm_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treated versus control history means for every CRM campaign at once."""
    params = _all_crm_params(spark, tables_dir)
    cohorts = _cohort(spark, tables_dir, _all_stats(spark, tables_dir, params), params, fill_defaults=True)
    return group_balance_table(cohorts)


def customer_feature_table(
    orders_with_city: DataFrame,
    bridge: DataFrame,
    snapshots: DataFrame,
    cutoff: dt.datetime,
) -> DataFrame:
    """Per-customer history, home city, resolved id and latest segment at ``cutoff``."""
    cut = ts_lit(cutoff)
    orders = customer_orders(orders_with_city).where(F.col("created_dttm") < cut)
    discounted = (F.coalesce(F.col("discount_amt"), F.lit(0.0)) > 0).cast("int")
    history = orders.groupBy("customer_rk").agg(
        F.count("order_id").cast("bigint").alias("orders_cnt"),
        F.coalesce(F.sum("paid_wo_bonuses_amt"), F.lit(0.0)).cast("double").alias("revenue_sum"),
        F.avg("paid_wo_bonuses_amt").cast("double").alias("avg_check"),
        F.avg(discounted).cast("double").alias("discount_share"),
        F.coalesce(F.mode("city", True), F.lit("Unknown")).alias("home_city"),
    )
    ids = resolve_customer_ids(bridge)
    segs = latest_segments(snapshots, F.to_date(cut))
    out = attach_segments(history.join(ids, "customer_rk", "left"), segs, ["customer_id"])
    return out.select(
        "customer_rk", "orders_cnt", "revenue_sum", "avg_check", "discount_share", "home_city",
        "customer_id", "customer_segment", "age", "gender", "report_date",
    )


def customer_feature_snapshot(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """Write and return a reusable customer feature table at a cutoff time."""
    table = customer_feature_table(
        load_orders_with_city(spark, tables_dir),
        read_table(spark, tables_dir, "customer_bridge"),
        read_table(spark, tables_dir, "segment_snapshots"),
        cutoff,
    )
    return write_table(table, "customer_feature_snapshot")


__all__ = ["CohortError"]
