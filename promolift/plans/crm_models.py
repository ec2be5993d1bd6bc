"""CRM estimation jobs: propensity, X-learner uplift, double ML and bootstrap.

Every job writes the cohorts of its campaigns once, as the models' input, and
all fits read that. Jobs for one campaign and for all of them are the same; the
models of all campaigns are fitted side by side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.operators.cohort import COHORT_COLUMNS, CohortError, arm_counts
from promolift.operators.diagnostics import (
    BALANCE_FEATURES,
    TRIM_LOWER,
    TRIM_UPPER,
    group_balance_table,
    propensity_overlap_table,
    score_summary_table,
    trim_by_propensity,
)
from promolift.operators.dml import cross_fit_residuals, final_stage
from promolift.operators.features import (
    CLIP_COLUMNS,
    NUMERIC_FEATURES,
    add_derived_features,
    clip_bounds,
    clip_to,
    feature_columns,
    fit_vocabulary,
)
from promolift.operators.learners import BLOCK_ROWS, XLEARNER_TREES, Learner, cell_mean, in_blocks, linear
from promolift.operators.uplift import (
    SCORE,
    bootstrap_revenue_lift,
    fit_models,
    propensity_gains,
    propensity_scored,
    score_with_models,
    treated_uplift_total,
    uplift_by_segment,
    xlearner_scored,
)
from promolift.plans.crm_tables import DEFAULT_CRM_CAMPAIGN, cohort_for_campaign, cohort_of, cohorts_for_campaigns
from promolift.sinks.tables import cut_lineage, write_table
from promolift.sources.tables import load_campaign, load_campaigns

METHOD_FULL = "DML + X-Learner + Bootstrap"
METHOD_SOLVER_FAILED = "DML + X-Learner"

T = TypeVar("T")


def side_by_side(jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs at the same time; results keep their order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


@dataclass
class Prepared:
    """Model input of some campaigns: customers in blocks, arm sizes and clipping bounds."""

    customers: DataFrame  # cohort columns, derived features, ``block`` and ``blocks``
    arms: dict[int, tuple[int, int]]  # treated and control customers, for every campaign asked for
    bounds: DataFrame
    cohort: DataFrame

    def measurable(self) -> list[int]:
        return [c for c, (treated, control) in self.arms.items() if treated and control]

    def feature_counts(self) -> DataFrame:
        features = feature_columns(self.cohort, fit_vocabulary(self.cohort))
        return features.groupBy("campaign_id").agg(F.count("*").cast("int").alias("feature_count"))


def why_not(treated: int, control: int) -> str:
    """Why a cohort with these arms cannot be measured."""
    if not treated + control:
        return "the cohort is empty"
    return "the cohort has no treated customers" if not treated else "the cohort has no control customers"


def _arms(customers: DataFrame, campaign_ids: Sequence[int]) -> dict[int, tuple[int, int]]:
    found = {r["campaign_id"]: (r["n_treated"], r["n_control"]) for r in arm_counts(customers).collect()}  # one row per campaign
    return {c: found.get(c, (0, 0)) for c in campaign_ids}


def prepare(
    spark: SparkSession, tables_dir: str, campaign_ids: Sequence[int], orders_with_city: DataFrame | None = None
) -> Prepared:
    """Build the cohorts, count their arms and write the models' input for those that have both."""
    if len(campaign_ids) == 1:
        cohort = cohort_for_campaign(spark, tables_dir, campaign_ids[0], orders_with_city)
    else:
        cohort = cohorts_for_campaigns(spark, tables_dir, list(campaign_ids))
    return prepare_cohort(cohort, campaign_ids)


def prepare_cohort(cohort: DataFrame, campaign_ids: Sequence[int]) -> Prepared:
    cohort = cut_lineage(cohort)
    arms = _arms(cohort, campaign_ids)
    cohort = cohort.where(F.col("campaign_id").isin([c for c, (treated, control) in arms.items() if treated and control]))
    derived = add_derived_features(cohort)
    bounds = cut_lineage(clip_bounds(derived, CLIP_COLUMNS))
    columns = list(dict.fromkeys([*COHORT_COLUMNS, *NUMERIC_FEATURES]))
    customers = write_table(in_blocks(clip_to(derived, bounds, CLIP_COLUMNS).select(columns)), "crm_model_input")
    return Prepared(customers, arms, bounds, cohort)


def _prepare_one(spark: SparkSession, tables_dir: str, campaign_id: int) -> Prepared:
    """As ``prepare``, for a campaign that must have both arms."""
    prep = prepare(spark, tables_dir, [campaign_id])
    if not prep.measurable():
        raise CohortError(f"campaign {campaign_id}: {why_not(*prep.arms[campaign_id])}")
    return prep


def propensity_scores(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """In-sample propensity score of every cohort customer from a class-weighted boosted classifier."""
    scored = propensity_scored(_prepare_one(spark, tables_dir, campaign_id).customers)
    return scored.select("campaign_id", "customer_rk", "T", SCORE)


def importance_table(prep: Prepared) -> DataFrame:
    """All model features of each campaign, ranked by their share of the propensity models' gain."""
    features = feature_columns(prep.cohort, fit_vocabulary(prep.cohort))
    ranked = features.join(propensity_gains(prep.customers), ["campaign_id", "feature"], "left").fillna(0.0, ["importance"])
    # One row per feature of a campaign.
    return ranked.selectExpr(
        "campaign_id", "cast(row_number() over (partition by campaign_id order by importance desc, feature) as int) as rank", "feature", "importance"
    )


def propensity_feature_importance(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Features of the propensity model ranked by their share of its gain."""
    return importance_table(_prepare_one(spark, tables_dir, campaign_id)).orderBy("rank")


UPLIFT_COLUMNS = ["campaign_id", "customer_rk", "T", SCORE, "tau_0_pred", "tau_1_pred", "uplift"]


def _trimmed_scores(spark: SparkSession, tables_dir: str, campaign_id: int) -> DataFrame:
    """Scored customers within the trimming bounds; both arms must be left."""
    scored = propensity_scored(_prepare_one(spark, tables_dir, campaign_id).customers)
    trimmed = cut_lineage(trim_by_propensity(scored, TRIM_LOWER, TRIM_UPPER))
    if not all(_arms(trimmed, [campaign_id])[campaign_id]):
        raise CohortError(f"campaign {campaign_id}: the trimmed cohort lacks a treatment arm")
    return trimmed


def xlearner_uplift(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Individual effects from an X-learner fitted on the propensity-trimmed cohort."""
    return xlearner_scored(_trimmed_scores(spark, tables_dir, campaign_id)).select(*UPLIFT_COLUMNS)


def revenue_lift_with_rows(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> tuple[DataFrame, DataFrame]:
    """X-learner on all scored customers: treated total and average, and the scored customers as a written table."""
    scored = cut_lineage(propensity_scored(_prepare_one(spark, tables_dir, campaign_id).customers))
    rows = write_table(xlearner_scored(scored).select(*UPLIFT_COLUMNS), "revenue_lift_customers")
    return treated_uplift_total(rows), rows


def revenue_lift_prediction(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Treated total and average revenue lift on the untrimmed cohort; its scored customers are written as a side table."""
    return revenue_lift_with_rows(spark, tables_dir, campaign_id)[0]


def dml_cross_fit_residuals(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Five-fold cross-fitted outcome and treatment residuals on the trimmed cohort."""
    return cross_fit_residuals(_trimmed_scores(spark, tables_dir, campaign_id))


def dml_ate(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Average effect by double machine learning with a robust error and 95% interval."""
    return final_stage(cut_lineage(dml_cross_fit_residuals(spark, tables_dir, campaign_id)))


def _bootstrap(trimmed: DataFrame, n_bootstrap: int, seed: int, learner: Learner = XLEARNER_TREES) -> tuple[DataFrame, DataFrame]:
    return bootstrap_revenue_lift(trimmed, n_bootstrap, seed, learner=learner)


def crm_bootstrap_interval(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: int = DEFAULT_CRM_CAMPAIGN,
    n_bootstrap: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Point estimate and resampled interval of CRM revenue lift; replicate totals are written as a side table."""
    trimmed = _trimmed_scores(spark, tables_dir, campaign_id)
    point = treated_uplift_total(xlearner_scored(trimmed))
    interval, replicates = _bootstrap(trimmed, n_bootstrap, seed)
    write_table(replicates, "crm_bootstrap_replicates", partition_by=["campaign_id"])
    return point.join(interval, "campaign_id").select(
        "campaign_id", F.col("revenue_lift").alias("point_estimate"), "ci_lower", "ci_upper", "n_bootstrap"
    )


def crm_bootstrap_replicates(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN, n_bootstrap: int = 100, seed: int = 42
) -> DataFrame:
    """The total of every resampled refit behind a CRM campaign's interval."""
    _, replicates = _bootstrap(_trimmed_scores(spark, tables_dir, campaign_id), n_bootstrap, seed)
    return replicates.select("campaign_id", "replicate", F.col("total").alias("revenue_lift"))


def crm_learner_comparison(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: int = DEFAULT_CRM_CAMPAIGN,
    n_bootstrap: int = 100,
    seed: int = 42,
    learners: Mapping[str, Learner] | None = None,
) -> DataFrame:
    """Lift and interval of one CRM campaign by several learners, each in place of all models of the X-learner.

    ``learners`` maps names to functions as described in ``operators.learners``.
    """
    trimmed = _trimmed_scores(spark, tables_dir, campaign_id)

    def measure(name: str, learner: Learner) -> DataFrame:
        interval, _ = _bootstrap(trimmed, n_bootstrap, seed, learner)
        total = treated_uplift_total(xlearner_scored(trimmed, learner)).join(interval, "campaign_id")
        return cut_lineage(total.select(
            "campaign_id", F.lit(name).alias("learner"), "n_treated", "revenue_lift", "revenue_lift_avg", "ci_lower", "ci_upper"
        ))

    chosen = learners or {"boosted": XLEARNER_TREES, "linear": linear, "cell_mean": cell_mean}
    rows = side_by_side([lambda n=name, f=learner: measure(n, f) for name, learner in chosen.items()])
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


# ---------------------------------------------------------------- pipelines


@dataclass
class CRMRun:
    """Everything one CRM estimate produces."""

    summary: DataFrame
    scored: DataFrame | None = None
    balance: DataFrame | None = None
    overlap: DataFrame | None = None
    importance: DataFrame | None = None
    replicates: DataFrame | None = None
    residuals: DataFrame | None = None


DEBUG_SCHEMA = (
    "campaign_id BIGINT, n_total BIGINT, n_treated BIGINT, n_control BIGINT, treated_share DOUBLE, "
    "feature_count INT, overlap_share DOUBLE, n_trimmed BIGINT, revenue_lift DOUBLE, revenue_lift_avg DOUBLE, "
    "status STRING"
)
FULL_COLUMNS = [
    "campaign_id", "method", "n_total", "n_treated", "n_control", "treated_share", "feature_count",
    "overlap_share", "n_trimmed", "revenue_lift", "revenue_lift_avg", "ci_lower", "ci_upper", "ate_dml",
    "ate_se", "ate_ci_lower", "ate_ci_upper", "status",
]
SCORED_COLUMNS = [
    "campaign_id", "customer_rk", "customer_id", "T", "y", "revenue_pre", "customer_segment", "home_city",
    SCORE, "tau_0_pred", "tau_1_pred", "uplift",
]


def _failed_summary(spark: SparkSession, campaign_id: int, full: bool, counts: tuple[int, int]) -> DataFrame:
    n_treated, n_control = counts
    n_total = n_treated + n_control
    share = (n_treated / n_total) if n_total else None
    row = (campaign_id, n_total, n_treated, n_control, share, None, None, None, None, None, "FAILED")
    df = spark.createDataFrame([row], DEBUG_SCHEMA)
    if full:
        df = df.withColumns(
            {c: F.lit(None).cast("double") for c in ["ci_lower", "ci_upper", "ate_dml", "ate_se", "ate_ci_lower", "ate_ci_upper"]}
        ).withColumn("method", F.lit(METHOD_FULL)).select(*FULL_COLUMNS)
    return df


def run_crm(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: int = DEFAULT_CRM_CAMPAIGN,
    debug_mode: bool = True,
    n_bootstrap: int = 100,
    seed: int = 42,
    orders_with_city: DataFrame | None = None,
) -> CRMRun:
    """Cohort, features, propensity, overlap, trimming, balance, X-learner and totals.

    Unless ``debug_mode``, also the bootstrap interval and double ML on the
    trimmed rows. A cohort that lacks an arm, before or after trimming, gives a
    FAILED summary.
    """
    prep = prepare(spark, tables_dir, [campaign_id], orders_with_city)
    n_treated, n_control = prep.arms[campaign_id]
    if not prep.measurable():
        return CRMRun(_failed_summary(spark, campaign_id, not debug_mode, (n_treated, n_control)))
    scored = cut_lineage(propensity_scored(prep.customers))
    overlap = propensity_overlap_table(scored)
    trimmed = trim_by_propensity(scored, TRIM_LOWER, TRIM_UPPER)
    kept = _arms(trimmed, [campaign_id])[campaign_id]
    if not all(kept):
        return CRMRun(_failed_summary(spark, campaign_id, not debug_mode, (n_treated, n_control)), overlap=overlap)

    def uplift_rows() -> DataFrame:
        return cut_lineage(xlearner_scored(trimmed).select(*SCORED_COLUMNS))

    def residuals() -> DataFrame:
        return cut_lineage(cross_fit_residuals(trimmed, seed=seed))

    def replicates() -> tuple[DataFrame, DataFrame]:
        return _bootstrap(trimmed, n_bootstrap, seed)

    # The estimate, its interval and double ML are independent.
    rows, *more = side_by_side([uplift_rows] if debug_mode else [uplift_rows, residuals, replicates])
    n_total = n_treated + n_control
    summary = overlap.join(treated_uplift_total(rows), "campaign_id").join(prep.feature_counts(), "campaign_id").select(
        "campaign_id",
        F.lit(n_total).cast("bigint").alias("n_total"),
        F.lit(n_treated).cast("bigint").alias("n_treated"),
        F.lit(n_control).cast("bigint").alias("n_control"),
        F.lit(n_treated / n_total).cast("double").alias("treated_share"),
        "feature_count",
        "overlap_share",
        F.lit(n_total - sum(kept)).cast("bigint").alias("n_trimmed"),
        "revenue_lift",
        "revenue_lift_avg",
        F.lit("SUCCESS").alias("status"),
    )
    run = CRMRun(summary, rows, group_balance_table(trimmed, BALANCE_FEATURES), overlap, importance_table(prep))
    if debug_mode:
        return run
    run.residuals, (interval, run.replicates) = more
    ate = final_stage(run.residuals).select(
        "campaign_id", F.col("ate").alias("ate_dml"), F.col("se").alias("ate_se"),
        F.col("ci_lower").alias("ate_ci_lower"), F.col("ci_upper").alias("ate_ci_upper"),
    )
    full = summary.join(interval.drop("n_bootstrap"), "campaign_id").join(ate, "campaign_id")
    run.summary = full.withColumn("method", F.lit(METHOD_FULL)).select(*FULL_COLUMNS)
    return run


def crm_incrementality_debug(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """The CRM estimate without resampling: counts, overlap, trimming and X-learner revenue lift."""
    return run_crm(spark, tables_dir, campaign_id, debug_mode=True).summary


def crm_incrementality_full(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """The debug estimate plus a 100-replicate bootstrap interval and the double ML average effect."""
    return run_crm(spark, tables_dir, campaign_id, debug_mode=False).summary


def crm_segment_lift(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """Which customer segments a CRM campaign's learned revenue lift came from."""
    return uplift_by_segment(xlearner_scored(_trimmed_scores(spark, tables_dir, campaign_id))).select(
        "campaign_id", "customer_segment", "avg_uplift", "treated_cnt", "total_cnt", "revenue_lift"
    )


def propensity_balance_after_trimming(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN
) -> DataFrame:
    """Treated and control means of the history features among the customers that trimming keeps."""
    scored = propensity_scored(_prepare_one(spark, tables_dir, campaign_id).customers)
    balance = group_balance_table(trim_by_propensity(scored, TRIM_LOWER, TRIM_UPPER), BALANCE_FEATURES)
    asked = spark.createDataFrame([(campaign_id, f) for f in BALANCE_FEATURES], "campaign_id BIGINT, feature STRING")
    return asked.join(balance, ["campaign_id", "feature"], "left")


def crm_diagnostics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score range, common support and customers left after trimming, for every CRM campaign.

    The balance of each campaign after trimming is written as a side table.
    """
    prep = prepare(spark, tables_dir, [c.campaign_id for c in load_campaigns(spark, tables_dir, "CRM")])
    scored = cut_lineage(propensity_scored(prep.customers))
    trimmed = trim_by_propensity(scored, TRIM_LOWER, TRIM_UPPER)
    write_table(group_balance_table(trimmed, BALANCE_FEATURES), "balance_after_trimming")
    kept = arm_counts(trimmed).select("campaign_id", F.col("n_treated").alias("treated_kept"), F.col("n_control").alias("control_kept"))
    counts = [(c, treated + control, treated, control) for c, (treated, control) in prep.arms.items()]
    asked = spark.createDataFrame(counts, "campaign_id BIGINT, n_total BIGINT, n_treated BIGINT, n_control BIGINT")
    found = score_summary_table(scored).join(propensity_overlap_table(scored), "campaign_id").join(kept, "campaign_id", "left")
    scores = found.fillna(0, ["treated_kept", "control_kept"])
    return asked.join(scores, "campaign_id", "left").select(
        "campaign_id", "n_total", "n_treated", "n_control", "mean_score", "min_score", "max_score", "has_extreme",
        "overlap_lower", "overlap_upper", "overlap_share", "low_overlap", "treated_kept", "control_kept",
        F.when(F.col("mean_score").isNull(), F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
    )


TARGETS_CUTOFF = dt.datetime(2026, 7, 1)


def next_campaign_targets(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN, cutoff: dt.datetime = TARGETS_CUTOFF
) -> DataFrame:
    """Score the customers active before ``cutoff`` with the models of a measured campaign, to choose whom to address next.

    The models are written as a table, with the categories' levels and the
    clipping bounds that they were fitted with.
    """
    prep = _prepare_one(spark, tables_dir, campaign_id)
    models = write_table(fit_models(prep.customers), "crm_models")
    measured = load_campaign(spark, tables_dir, campaign_id)
    today = replace(measured, promo_code=None, promo_start=cutoff, promo_end=cutoff, post_period_days=0)
    customers = clip_to(add_derived_features(cohort_of(spark, tables_dir, today)), prep.bounds, ["revenue_sum", "revenue_pre"])
    # The report shows the revenue as it is; the models see it clipped.
    paid = cohort_of(spark, tables_dir, today).select("campaign_id", "customer_rk", "revenue_pre")
    scored = score_with_models(customers, models, BLOCK_ROWS).drop("revenue_pre").join(paid, ["campaign_id", "customer_rk"])
    return scored.select(
        "campaign_id", "customer_rk", "customer_id", "customer_segment", "revenue_pre", SCORE, "tau_0_pred", "tau_1_pred", "uplift"
    )


SOLVER_SCHEMA = (
    "campaign_id BIGINT, method STRING, revenue_lift DOUBLE, ci_lower DOUBLE, ci_upper DOUBLE, ate_dml DOUBLE, "
    "dml_ci_lower DOUBLE, dml_ci_upper DOUBLE, n_customers BIGINT, treatment_rate DOUBLE, feature_count INT, "
    "status STRING, error STRING"
)


def solve_crm(
    spark: SparkSession, tables_dir: str, campaign_ids: Sequence[int], n_bootstrap: int = 50, seed: int = 42
) -> CRMRun:
    """Solver variant for any number of campaigns at once: no trimming or diagnostics, interval and double ML on all rows.

    Invalid data (no cohort, or one arm) give status FAILED with the reason;
    other errors propagate.
    """
    prep = prepare(spark, tables_dir, campaign_ids)
    failed = spark.createDataFrame(
        [
            (c, METHOD_SOLVER_FAILED, *[None] * 6, treated + control, treated / (treated + control) if treated + control else None,
             None, "FAILED", f"campaign {c}: {why_not(treated, control)}")
            for c, (treated, control) in prep.arms.items() if not (treated and control)
        ],
        SOLVER_SCHEMA,
    )
    if not prep.measurable():
        return CRMRun(failed)

    def estimates() -> tuple[DataFrame, DataFrame, DataFrame]:
        scored = cut_lineage(propensity_scored(prep.customers))
        return cut_lineage(xlearner_scored(scored).select(*SCORED_COLUMNS)), *_bootstrap(scored, n_bootstrap, seed)

    # Double ML fits its own models, so it runs beside the propensity scores and the X-learner.
    (rows, interval, replicates), residuals = side_by_side(
        [estimates, lambda: cut_lineage(cross_fit_residuals(prep.customers, seed=seed))]
    )
    ate = final_stage(residuals).select(
        "campaign_id", F.col("ate").alias("ate_dml"), F.col("ci_lower").alias("dml_ci_lower"), F.col("ci_upper").alias("dml_ci_upper")
    )
    sizes = rows.groupBy("campaign_id").agg(F.count("*").alias("n_customers"), F.avg("T").alias("treatment_rate"))
    joined = treated_uplift_total(rows)
    for part in (interval, ate, sizes, prep.feature_counts()):
        joined = joined.join(part, "campaign_id")
    solved = joined.select(
        "campaign_id", F.lit(METHOD_FULL).alias("method"), "revenue_lift", "ci_lower", "ci_upper", "ate_dml", "dml_ci_lower",
        "dml_ci_upper", "n_customers", "treatment_rate", "feature_count", F.lit("SUCCESS").alias("status"),
        F.lit(None).cast("string").alias("error"),
    )
    return CRMRun(solved.union(failed), scored=rows, replicates=replicates, residuals=residuals)


def crm_solver(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_CRM_CAMPAIGN) -> DataFrame:
    """One CRM campaign by the solver variant (50 replicates, double ML always on)."""
    return solve_crm(spark, tables_dir, [campaign_id]).summary
