"""CRM cohort construction.

A CRM campaign is measured on customers: treatment is "used the code in the
promo window", the outcome is revenue after the promo, and covariates come from
the order history before it. All of these are conditional aggregates over the
same orders, so they are computed in **one** ``groupBy(campaign_id,
customer_rk)``: orders are scanned once and shuffled once (after map-side
partial aggregation), however many features there are.

Jobs for all campaigns take the same quantities from ``time_slices`` instead.

Window bounds, with S/E the promo start/end and P/Q the pre/post days:

* population and ``revenue_pre``: ``[S - P days, S)``
* treatment: ``[S, E]``, exact code match
* outcome ``y``: ``[E, E + Q days)`` (revenue after the promo, not during it)
* history features and home city: everything loaded before ``S``
* segment snapshot: newest ``report_date <= date(S)``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.functions.ids import norm_id
from promolift.sources.customers import resolve_customer_ids, snapshot_order, snapshot_rows
from promolift.sources.tables import Campaign, broadcast_bounded

UNKNOWN = "Unknown"

CATEGORY_COLUMNS = ["home_city", "customer_segment", "age", "gender"]

COHORT_COLUMNS = [
    "campaign_id", "customer_rk", "revenue_pre", "revenue_post", "y", "T", "customer_id",
    "customer_segment", "age", "gender", "report_date", "home_city", "orders_cnt",
    "revenue_sum", "avg_check", "discount_share",
]

PARAM_COLUMNS = ["campaign_id", "code", "S", "E", "pre_start", "post_end", "cutoff"]


class CohortError(ValueError):
    """The cohort cannot be measured (empty, or a single treatment arm)."""


def customer_orders(orders_with_city: DataFrame) -> DataFrame:
    """Orders keyed by the normalised customer key; rows without a key or time drop out."""
    return orders_with_city.withColumn("customer_rk", norm_id("customer_rk")).where(
        F.col("customer_rk").isNotNull() & F.col("created_dttm").isNotNull()
    )


def crm_params_from_campaigns(campaigns: DataFrame) -> DataFrame:
    """Window bounds of every CRM campaign as columns (one row per campaign)."""
    crm = campaigns.where(F.col("mechanic") == F.lit("CRM"))
    return crm_params(crm)


def crm_params(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        F.col("campaign_id"),
        F.col("promo_code").alias("code"),
        F.col("promo_start").alias("S"),
        F.col("promo_end").alias("E"),
        (F.col("promo_start") - F.make_dt_interval(days=F.col("pre_period_days"))).alias("pre_start"),
        (F.col("promo_end") + F.make_dt_interval(days=F.col("post_period_days"))).alias("post_end"),
        F.to_date("promo_start").alias("cutoff"),
    )


def single_campaign_params(spark, campaign: Campaign) -> DataFrame:
    """The parameter row of one campaign, built from its driver-side values."""
    rows = [
        (
            campaign.campaign_id, campaign.promo_code, campaign.promo_start, campaign.promo_end,
            campaign.pre_period_days, campaign.post_period_days,
        )
    ]
    df = spark.createDataFrame(
        rows,
        "campaign_id BIGINT, promo_code STRING, promo_start TIMESTAMP_NTZ, promo_end TIMESTAMP_NTZ, "
        "pre_period_days INT, post_period_days INT",
    )
    return crm_params(df)


def orders_for_campaigns(orders: DataFrame, params: DataFrame) -> DataFrame:
    """Pair each order with every campaign whose outcome window it does not follow; the closing edge counts as inside.

    The parameter table is a few rows per campaign and is broadcast after a
    row count, so this is a map-side join with no shuffle of the orders.
    """
    p = broadcast_bounded(params.select(*PARAM_COLUMNS))
    return orders.join(p, orders["created_dttm"] <= F.greatest(p["S"], p["E"], p["post_end"]), "inner")


def _between_open(ts: Column, lo: Column, hi: Column) -> Column:
    return (ts >= lo) & (ts < hi)


def campaign_customer_stats(orders_by_campaign: DataFrame) -> DataFrame:
    """Every per-customer quantity the CRM jobs need, in one aggregation.

    Input: ``orders_for_campaigns`` output. Unused outputs are pruned by
    Catalyst, so narrower queries built on this pay only for what they read.
    """
    ts = F.col("created_dttm")
    paid = F.col("paid_wo_bonuses_amt")
    in_pre = _between_open(ts, F.col("pre_start"), F.col("S"))
    in_post = _between_open(ts, F.col("E"), F.col("post_end"))
    in_window = ts.between(F.col("pre_start"), F.col("post_end"))
    uses_code = (F.col("promo_code") == F.col("code")) & ts.between(F.col("S"), F.col("E"))
    history = ts < F.col("S")
    discounted = (F.coalesce(F.col("discount_amt"), F.lit(0.0)) > 0).cast("int")
    return orders_by_campaign.groupBy("campaign_id", "customer_rk").agg(
        F.count_if(in_window).alias("window_orders"),
        F.count_if(in_pre).alias("pre_orders"),
        F.sum(F.when(in_pre, paid)).alias("revenue_pre"),
        F.sum(F.when(in_post, paid)).alias("revenue_post"),
        F.count_if(in_pre | in_post).alias("period_orders"),
        F.count_if(uses_code).alias("uses"),
        F.min(F.when(uses_code, ts)).alias("first_use"),
        F.max(F.when(uses_code, ts)).alias("last_use"),
        F.count_if(history).alias("history_rows"),
        F.count(F.when(history, F.col("order_id"))).alias("orders_cnt"),
        F.sum(F.when(history, paid)).alias("revenue_sum"),
        F.avg(F.when(history, paid)).alias("avg_check"),
        F.avg(F.when(history, discounted)).alias("discount_share"),
        F.mode(F.when(history, F.col("city")), True).alias("home_city"),
    )


def attach_segments(customers: DataFrame, segments: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, ``customer_id`` among them.

    Customers without an id match nothing. A further key spreads them over all
    tasks, where a plain join would send them to one.
    """
    spread = F.when(F.col("customer_id").isNull(), F.xxhash64("customer_rk")).otherwise(F.lit(0))
    return (
        customers.withColumn("_spread", spread)
        .join(segments.withColumn("_spread", F.lit(0).cast("bigint")), [*keys, "_spread"], "left")
        .drop("_spread")
    )


def attach_snapshots(cohort: DataFrame, snapshots: DataFrame, params: DataFrame) -> DataFrame:
    """Each customer's newest snapshot at the cutoff of each campaign.

    A customer's snapshots are gathered once, one per report date and its ties, for all campaigns.
    """
    rows = snapshot_rows(snapshots).select("customer_id", snapshot_order().alias("snapshot"))
    gathered = rows.groupBy("customer_id").agg(F.collect_set("snapshot").alias("snapshots"))
    cutoffs = F.broadcast(params.select("campaign_id", "cutoff"))  # one row per campaign
    dated = attach_segments(cohort, gathered, ["customer_id"]).join(cutoffs, "campaign_id")
    newest = F.array_min(F.filter("snapshots", lambda s: s["report_date"] <= F.col("cutoff")))
    found = dated.withColumn("newest", newest)
    return found.select(*cohort.columns, *[f"newest.{c}" for c in ("customer_segment", "age", "gender", "report_date")])


def cohort_from_stats(
    stats: DataFrame,
    bridge: DataFrame | None,
    snapshots: DataFrame | None,
    params: DataFrame,
    fill_defaults: bool = True,
) -> DataFrame:
    """Cohort rows: customers with positive pre-period revenue, with id and segment attached.

    ``bridge``/``snapshots`` may be ``None``; their columns are then null (and
    'Unknown' for categories). With ``fill_defaults=False`` the categories are
    left null, which is what coverage reports measure.
    """
    base = stats.where(F.col("revenue_pre") > 0).select(
        "campaign_id",
        "customer_rk",
        F.col("revenue_pre").cast("double").alias("revenue_pre"),
        F.coalesce(F.col("revenue_post"), F.lit(0.0)).cast("double").alias("revenue_post"),
        (F.col("uses") > 0).cast("int").alias("T"),
        F.col("home_city"),
        F.col("orders_cnt").cast("bigint").alias("orders_cnt"),
        F.coalesce(F.col("revenue_sum"), F.lit(0.0)).cast("double").alias("revenue_sum"),
        F.coalesce(F.col("avg_check"), F.lit(0.0)).cast("double").alias("avg_check"),
        F.coalesce(F.col("discount_share"), F.lit(0.0)).cast("double").alias("discount_share"),
    )
    if bridge is not None:
        ids = resolve_customer_ids(bridge)
        base = base.join(ids, "customer_rk", "left")
    else:
        base = base.withColumn("customer_id", F.lit(None).cast("string"))
    if snapshots is not None and bridge is not None:
        base = attach_snapshots(base, snapshots, params)
    else:
        base = base.withColumns(
            {
                "customer_segment": F.lit(None).cast("string"),
                "age": F.lit(None).cast("string"),
                "gender": F.lit(None).cast("string"),
                "report_date": F.lit(None).cast("date"),
            }
        )
    base = base.withColumn("y", F.col("revenue_post"))
    if fill_defaults:
        base = base.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORY_COLUMNS})
    return base.select(*COHORT_COLUMNS)


def build_cohorts(
    orders_with_city: DataFrame,
    params: DataFrame,
    bridge: DataFrame | None = None,
    snapshots: DataFrame | None = None,
    fill_defaults: bool = True,
) -> DataFrame:
    """Cohorts of all campaigns in ``params`` (one row per campaign and customer)."""
    stats = campaign_customer_stats(orders_for_campaigns(customer_orders(orders_with_city), params))
    return cohort_from_stats(stats, bridge, snapshots, params, fill_defaults)


def arm_counts(cohort: DataFrame) -> DataFrame:
    """Per campaign: rows, treated and control counts."""
    return cohort.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("T") == 1).alias("n_treated"),
        F.count_if(F.col("T") == 0).alias("n_control"),
    )


def require_two_arms(cohort: DataFrame, campaign_id: int) -> tuple[int, int]:
    """Fail clearly unless the cohort has both treated and control customers."""
    row = arm_counts(cohort.where(F.col("campaign_id") == F.lit(campaign_id))).collect()
    n_treated = row[0]["n_treated"] if row else 0
    n_control = row[0]["n_control"] if row else 0
    if n_treated + n_control == 0:
        raise CohortError(f"campaign {campaign_id}: the cohort is empty")
    if n_treated == 0 or n_control == 0:
        arm = "treated" if n_treated == 0 else "control"
        raise CohortError(f"campaign {campaign_id}: the cohort has no {arm} customers")
    return n_treated, n_control
