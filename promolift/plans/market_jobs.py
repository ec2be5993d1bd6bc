"""Service-wide (GLOBAL) and regional (GEO) campaign jobs.

Daily and city-day revenue are computed once per job and shared by every
campaign measured in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.functions.calendar import add_cyclical_time_features
from promolift.functions.labels import significance
from promolift.operators.did import city_day_residuals, city_roles, did_results, geo_specs, panel_design, parallel_trends
from promolift.operators.synthetic_control import city_weights, synthetic_control
from promolift.operators.timeseries import (
    N_REPLICATES,
    SEED,
    baseline_forecast,
    gap_filled,
    global_estimates,
    global_specs,
    labelled_periods,
    placebo_estimates,
    residual_bootstrap,
    ridge_fit,
)
from promolift.sinks.tables import cut_lineage, write_table
from promolift.sources.revenue import city_daily_revenue, daily_revenue
from promolift.sources.tables import read_campaigns, read_table

# Campaigns measured when a job is run without one (examples of each mechanic).
DEFAULT_GLOBAL_CAMPAIGN = 2521
DEFAULT_GEO_CAMPAIGN = 2531


def daily_revenue_gap_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series made complete from first to last date; missing days are null."""
    return gap_filled(daily_revenue(spark, tables_dir))


def cyclical_date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with cyclical month and weekday features and a weekend flag."""
    return add_cyclical_time_features(daily_revenue(spark, tables_dir), "date")


def _only(specs: DataFrame, campaign_ids: list[int] | None) -> DataFrame:
    return specs if campaign_ids is None else specs.where(F.col("campaign_id").isin(campaign_ids))


def _global_specs(spark: SparkSession, tables_dir: str, *campaign_ids: int) -> DataFrame:
    return _only(global_specs(read_campaigns(spark, tables_dir)), list(campaign_ids))


def global_baseline_forecast(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_GLOBAL_CAMPAIGN
) -> DataFrame:
    """Fitted baseline, actual revenue and daily increment for the pre and post days."""
    rows = labelled_periods(daily_revenue(spark, tables_dir), _global_specs(spark, tables_dir, campaign_id))
    return baseline_forecast(rows, ridge_fit(rows))


def global_residual_bootstrap(
    spark: SparkSession,
    tables_dir: str,
    campaign_id: int = DEFAULT_GLOBAL_CAMPAIGN,
    n_replicates: int = N_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Resampling interval around the total post-period increment."""
    fc = global_baseline_forecast(spark, tables_dir, campaign_id)
    interval, _ = residual_bootstrap(fc, n_replicates, seed)
    return interval


def global_incrementality(
    spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_GLOBAL_CAMPAIGN
) -> DataFrame:
    """Extra revenue of a service-wide campaign: actual minus the pre-period forecast."""
    return global_estimates_for(spark, tables_dir, [campaign_id])


def global_estimates_for(spark: SparkSession, tables_dir: str, campaign_ids: list[int] | None = None) -> DataFrame:
    """Some or all GLOBAL campaigns against their forecast baselines; the orders are read once."""
    specs = _only(global_specs(read_campaigns(spark, tables_dir)), campaign_ids)
    return global_estimates(cut_lineage(daily_revenue(spark, tables_dir)), specs)


def all_global_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GLOBAL campaign against its forecast baseline, over one daily series."""
    return global_estimates_for(spark, tables_dir)


def _panel(spark: SparkSession, tables_dir: str, specs: DataFrame) -> DataFrame:
    roles = city_roles(read_table(spark, tables_dir, "campaign_cities"))
    return panel_design(city_daily_revenue(spark, tables_dir), specs, roles)


def geo_panel(spark: SparkSession, tables_dir: str, campaign_ids: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Specifications of some or all GEO campaigns and their city-day panels, computed once."""
    specs = _only(geo_specs(read_campaigns(spark, tables_dir)), campaign_ids)
    return specs, cut_lineage(_panel(spark, tables_dir, specs))


def geo_estimates_for(spark: SparkSession, tables_dir: str, campaign_ids: list[int] | None = None) -> DataFrame:
    """Some or all GEO campaigns by difference-in-differences."""
    specs, panel = geo_panel(spark, tables_dir, campaign_ids)
    return did_results(panel, specs)


def geo_panel_design(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_GEO_CAMPAIGN) -> DataFrame:
    """City-day panel of a regional campaign labelled with treated, post and did."""
    return _panel(spark, tables_dir, _only(geo_specs(read_campaigns(spark, tables_dir)), [campaign_id]))


def geo_incrementality(spark: SparkSession, tables_dir: str, campaign_id: int = DEFAULT_GEO_CAMPAIGN) -> DataFrame:
    """Extra revenue of a regional campaign by two-way fixed-effects DiD with HC3 errors."""
    return geo_estimates_for(spark, tables_dir, [campaign_id])


def all_geo_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GEO campaign by DiD over one city-day revenue table, with its significance label."""
    est = geo_estimates_for(spark, tables_dir)
    return est.select(
        "campaign_id", "method", "revenue_lift", "ci_lower", "ci_upper", "did_coefficient", "did_std_error",
        "n_treated_post_observations", "model_r_squared", "p_value",
        significance("ci_lower", "ci_upper").alias("significance"),
        "status",
    )


def effect_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each regional campaign's 95% interval labelled positive, negative or not significant."""
    est = geo_estimates_for(spark, tables_dir)
    return est.select("campaign_id", "ci_lower", "ci_upper", significance("ci_lower", "ci_upper").alias("significance"))


def geo_city_day_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted value, residual and leverage of every city-day behind the regional estimates."""
    return city_day_residuals(geo_panel(spark, tables_dir)[1])


def geo_parallel_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether treated and control cities moved in parallel before each regional campaign."""
    specs, panel = geo_panel(spark, tables_dir)
    return parallel_trends(panel, specs)


def geo_synthetic_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every regional campaign against a weighted mix of control cities; the weights are written as a side table."""
    specs, panel = geo_panel(spark, tables_dir)
    return synthetic_control(panel, specs, write_table(city_weights(panel), "synthetic_control_weights"))


def global_placebo_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every service-wide estimate again on the weeks before, when the campaign was not running."""
    series = cut_lineage(daily_revenue(spark, tables_dir))
    specs = global_specs(read_campaigns(spark, tables_dir))
    return placebo_estimates(series, specs)
