"""Diagnostics of a CRM cohort and its propensity scores.

All diagnostics are grouped aggregates keyed by ``campaign_id`` (plus arm or
feature), so one call covers any number of campaigns and only a handful of
summary rows per campaign ever leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BALANCE_FEATURES = ["revenue_pre", "revenue_sum", "orders_cnt", "avg_check"]

TRIM_LOWER = 0.05
TRIM_UPPER = 0.95


def treatment_summary_table(cohort: DataFrame) -> DataFrame:
    """Per campaign: n_total, n_treated, n_control and the treated share."""
    counts = cohort.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("T") == 1).alias("n_treated"),
        F.count_if(F.col("T") == 0).alias("n_control"),
    )
    return counts.select(
        "campaign_id",
        F.col("n_total").cast("bigint"),
        F.col("n_treated").cast("bigint"),
        F.col("n_control").cast("bigint"),
        F.try_divide(F.col("n_treated").cast("double"), F.col("n_total").cast("double")).alias("treated_share"),
    )


def group_balance_table(cohort: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per campaign and feature: control mean, treated mean and their absolute difference."""
    feats = features or BALANCE_FEATURES
    long = cohort.select(
        "campaign_id",
        "T",
        *[F.col(f).cast("double").alias(f) for f in feats],
    ).unpivot(["campaign_id", "T"], feats, "feature", "value")
    means = long.groupBy("campaign_id", "feature").agg(
        F.avg(F.when(F.col("T") == 0, F.col("value"))).alias("control_mean"),
        F.avg(F.when(F.col("T") == 1, F.col("value"))).alias("treated_mean"),
    )
    return means.select(
        "campaign_id",
        "feature",
        F.col("control_mean").cast("double"),
        F.col("treated_mean").cast("double"),
        F.abs(F.col("treated_mean") - F.col("control_mean")).cast("double").alias("abs_diff"),
    )


def propensity_overlap_table(scored: DataFrame, score_col: str = "propensity_score") -> DataFrame:
    """Common support per campaign: arm ranges, overlap interval and share of rows inside it.

    An empty arm raises an error when the result is computed.
    """
    s = F.col(score_col)
    ranges = scored.groupBy("campaign_id").agg(
        F.min(F.when(F.col("T") == 1, s)).alias("treated_min"),
        F.max(F.when(F.col("T") == 1, s)).alias("treated_max"),
        F.min(F.when(F.col("T") == 0, s)).alias("control_min"),
        F.max(F.when(F.col("T") == 0, s)).alias("control_max"),
        F.count_if(F.col("T") == 1).alias("n1"),
        F.count_if(F.col("T") == 0).alias("n0"),
    )
    lower = F.greatest("treated_min", "control_min")
    upper = F.least("treated_max", "control_max")
    bounds = ranges.select(
        "campaign_id", "treated_min", "treated_max", "control_min", "control_max",
        F.when(
            (F.col("n1") == 0) | (F.col("n0") == 0),
            F.raise_error(F.lit("propensity overlap needs both treatment arms")),
        ).otherwise(lower).cast("double").alias("overlap_lower"),
        upper.alias("overlap_upper"),
    )
    # One summary row per campaign: safe to broadcast back onto the scored rows.
    share = scored.join(F.broadcast(bounds.select("campaign_id", "overlap_lower", "overlap_upper")), "campaign_id").groupBy(
        "campaign_id"
    ).agg(F.avg(s.between(F.col("overlap_lower"), F.col("overlap_upper")).cast("double")).alias("overlap_share"))
    out = bounds.join(share, "campaign_id", "left")
    return out.select(
        "campaign_id",
        F.col("treated_min").cast("double"),
        F.col("treated_max").cast("double"),
        F.col("control_min").cast("double"),
        F.col("control_max").cast("double"),
        F.col("overlap_lower").cast("double"),
        F.col("overlap_upper").cast("double"),
        (F.col("overlap_lower") < F.col("overlap_upper")).alias("overlap_exists"),
        F.col("overlap_share").cast("double"),
        (F.col("overlap_share") < 0.5).alias("low_overlap"),
    )


def score_summary_table(scored: DataFrame, score_col: str = "propensity_score") -> DataFrame:
    """Mean, minimum and maximum score per campaign, and whether any is below 0.01 or above 0.99."""
    s = F.col(score_col)
    return scored.groupBy("campaign_id").agg(
        F.avg(s).cast("double").alias("mean_score"),
        F.min(s).cast("double").alias("min_score"),
        F.max(s).cast("double").alias("max_score"),
        F.coalesce(F.max((s < 0.01) | (s > 0.99)), F.lit(False)).alias("has_extreme"),
    )


def trim_by_propensity(
    scored: DataFrame, lower: float = TRIM_LOWER, upper: float = TRIM_UPPER, score_col: str = "propensity_score"
) -> DataFrame:
    """Rows whose score lies in ``[lower, upper]`` (both inclusive)."""
    return scored.where(F.col(score_col).between(F.lit(lower), F.lit(upper)))


def clipped_score(score_col: str = "propensity_score", lower: float = TRIM_LOWER, upper: float = TRIM_UPPER) -> Column:
    return F.least(F.greatest(F.col(score_col), F.lit(lower)), F.lit(upper))


def ipw_weight(t_col: str = "T", score_col: str = "propensity_score") -> Column:
    """Inverse propensity weight ``T/e + (1-T)/(1-e)`` with ``e`` clipped to [0.05, 0.95]."""
    e = clipped_score(score_col)
    t = F.col(t_col).cast("double")
    return t / e + (F.lit(1.0) - t) / (F.lit(1.0) - e)


def equal_width_histogram(
    df: DataFrame,
    value_col: str,
    n_bins: int,
    group_cols: list[str],
    density: bool = False,
) -> DataFrame:
    """Equal-width histogram per group with empty bins included.

    Each group has its own ``[min, max]`` range (widened by 0.5 on both sides
    when constant); the maximum falls in the last bin. Per-group ranges are a
    few rows and are broadcast back onto the values; the bin grid is generated
    from them, so no value ever passes through the driver.
    """
    v = F.col(value_col)
    vals = df.select(*group_cols, v.cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = vals.groupBy(*group_cols).agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("n"))
    stats = stats.select(
        *group_cols,
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        "n",
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(n_bins)))
    binned = vals.join(F.broadcast(stats.select(*group_cols, "lo", "width")), group_cols).select(
        *group_cols,
        F.least(
            F.floor((F.col("x") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(n_bins)
        ).alias("bin"),
    )
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("cnt"))
    grid = stats.select(*group_cols, "lo", "width", "n", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    out = grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).cast("double").alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).cast("double").alias("bin_hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
        "n",
        "width",
    )
    if density:
        out = out.withColumn("density", (F.col("cnt") / (F.col("n") * F.col("width"))).cast("double"))
    return out.drop("n", "width")


def propensity_histogram_table(scored: DataFrame, n_bins: int = 30, score_col: str = "propensity_score") -> DataFrame:
    """Density histogram of scores per campaign and arm, each arm on its own bins."""
    return equal_width_histogram(scored, score_col, n_bins, ["campaign_id", "T"], density=True)


def uplift_histogram_table(scored: DataFrame, n_bins: int = 40, uplift_col: str = "uplift") -> DataFrame:
    """Counts of predicted effects per campaign in equal-width bins."""
    return equal_width_histogram(scored, uplift_col, n_bins, ["campaign_id"])


def bootstrap_histogram_table(
    replicates: DataFrame, interval: DataFrame, n_bins: int = 40, value_col: str = "total"
) -> DataFrame:
    """Histogram of bootstrap replicate totals with the interval bounds on every bin row."""
    hist = equal_width_histogram(replicates, value_col, n_bins, ["campaign_id"])
    return hist.join(interval.select("campaign_id", "ci_lower", "ci_upper"), "campaign_id", "left")
