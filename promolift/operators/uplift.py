"""Propensity scores, the X-learner and summaries of predicted effects.

The X-learner (Kuenzel et al., 2019) fits outcome models per arm, imputes each
customer's individual effect with the other arm's model, fits effect models to
those imputations (weighted by inverse propensity), and blends the two effect
predictions by the propensity score. All models are fitted block by block.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolift.operators.cohort import CATEGORY_COLUMNS
from promolift.operators.diagnostics import TRIM_LOWER, TRIM_UPPER, clipped_score
from promolift.operators.features import NUMERIC_FEATURES
from promolift.operators.learners import (
    BLOCK,
    PROPENSITY_TREES,
    XLEARNER_TREES,
    BoostedTrees,
    Customers,
    Encoding,
    Forest,
    Learner,
    Predict,
    spread,
)
from promolift.sinks.tables import cut_lineage

SCORE = "propensity_score"
#: Replicates that one task refits on a block.
REPLICATES_PER_TASK = 13


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _arranged(rows: pd.DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> tuple[pd.DataFrame, Customers]:
    """Rows in a fixed order, so that fits repeat however Spark dealt them, and their features."""
    rows = rows.sort_values("customer_rk", ignore_index=True)
    return rows, Encoding.of(rows, numbers, categories)(rows)


# ---------------------------------------------------------------- propensity


def _fit_propensity(customers: Customers, treated: np.ndarray, learner: BoostedTrees) -> Forest:
    """Classifier of the treated, who weigh as much as all others together."""
    n = int(treated.sum())
    return learner(customers, treated.astype(float), np.where(treated, (len(treated) - n) / n if n else 1.0, 1.0))


def propensity_scored(
    df: DataFrame,
    learner: BoostedTrees = PROPENSITY_TREES,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Add each customer's in-sample ``propensity_score``."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, customers = _arranged(rows, numbers, categories)
        return rows.assign(**{SCORE: _fit_propensity(customers, rows["T"].to_numpy() == 1, learner)(customers)})

    unscored = df.drop(SCORE)
    return spread(unscored, *BLOCK).groupBy(*BLOCK).applyInPandas(fit, f"{_fields(unscored)}, {SCORE} double")


def propensity_gains(df: DataFrame, learner: BoostedTrees = PROPENSITY_TREES) -> DataFrame:
    """How much each feature helped the propensity models: ``importance`` sums to 1 per campaign, unless nothing helped."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, customers = _arranged(rows, NUMERIC_FEATURES, CATEGORY_COLUMNS)
        gains = _fit_propensity(customers, rows["T"].to_numpy() == 1, learner).gains
        return pd.DataFrame({"campaign_id": rows["campaign_id"].iloc[0], "feature": [*gains], "gain": [*gains.values()]})

    gains = spread(df, *BLOCK).groupBy(*BLOCK).applyInPandas(fit, "campaign_id bigint, feature string, gain double")
    summed = gains.groupBy("campaign_id", "feature").agg(F.sum("gain").alias("gain"))
    total = F.sum("gain").over(Window.partitionBy("campaign_id"))  # one row per feature
    return summed.select("campaign_id", "feature", F.coalesce(F.try_divide("gain", total), F.lit(0.0)).alias("importance"))


# ---------------------------------------------------------------- blending and totals


def blend_uplift(df: DataFrame, use_scores: bool = True, score_col: str = SCORE) -> DataFrame:
    """``uplift = g*tau_0_pred + (1-g)*tau_1_pred``; g is the clipped score, or 0.5 without one."""
    g = clipped_score(score_col) if use_scores and score_col in df.columns else F.lit(0.5)
    return df.withColumn(
        "uplift", g * F.col("tau_0_pred") + (F.lit(1.0) - g) * F.col("tau_1_pred")
    )


def treated_uplift_total(scored: DataFrame) -> DataFrame:
    """Per campaign: treated count, their total uplift (0 if none) and the average per treated customer."""
    agg = scored.groupBy("campaign_id").agg(
        F.count_if(F.col("T") == 1).alias("n_treated"),
        F.coalesce(F.sum(F.when(F.col("T") == 1, F.col("uplift"))), F.lit(0.0)).alias("revenue_lift"),
    )
    return agg.select(
        "campaign_id",
        F.col("n_treated").cast("bigint"),
        F.col("revenue_lift").cast("double"),
        F.coalesce(
            F.try_divide(F.col("revenue_lift"), F.col("n_treated").cast("double")), F.lit(0.0)
        ).alias("revenue_lift_avg"),
    )


def uplift_by_segment(scored: DataFrame, segment_col: str = "customer_segment") -> DataFrame:
    """Per segment: average uplift, treated and total counts, and treated revenue lift, largest first."""
    agg = scored.where(F.col(segment_col).isNotNull()).groupBy("campaign_id", segment_col).agg(
        F.avg("uplift").cast("double").alias("avg_uplift"),
        F.count_if(F.col("T") == 1).cast("bigint").alias("treated_cnt"),
        F.count(F.lit(1)).cast("bigint").alias("total_cnt"),
        F.coalesce(F.sum(F.when(F.col("T") == 1, F.col("uplift"))), F.lit(0.0)).cast("double").alias("revenue_lift"),
    )
    return agg.orderBy("campaign_id", F.desc("revenue_lift"), F.asc(segment_col))


def top_uplift(scored: DataFrame, k: int = 20, extra: tuple[str, ...] = ("T", "y")) -> DataFrame:
    """The k customers with the largest uplift per campaign (ties by customer_rk), ranked from 1.

    A window top-k: Spark keeps only k rows per partition before the final sort.
    """
    w = Window.partitionBy("campaign_id").orderBy(F.desc("uplift"), F.asc("customer_rk"))
    ranked = scored.where(F.col("uplift").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "campaign_id", F.col("rank").cast("int"), "customer_rk", *extra, "uplift"
    )


# ---------------------------------------------------------------- X-learner


def _xlearner(customers: Customers, treated: np.ndarray, y: np.ndarray, score: np.ndarray, learner: Learner) -> tuple[Predict, Predict]:
    """The two effect models."""
    t, c = np.flatnonzero(treated), np.flatnonzero(~treated)
    of_treated, of_control = customers[t], customers[c]
    control_outcome = learner(of_control, y[c], np.ones(len(c)))
    treated_outcome = learner(of_treated, y[t], np.ones(len(t)))
    chance = np.clip(score, TRIM_LOWER, TRIM_UPPER)
    tau0 = learner(of_control, treated_outcome(of_control) - y[c], 1 / (1 - chance[c]))
    tau1 = learner(of_treated, y[t] - control_outcome(of_treated), 1 / chance[t])
    return tau0, tau1


def xlearner_scored(
    df: DataFrame,
    learner: Learner = XLEARNER_TREES,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Add ``tau_0_pred``, ``tau_1_pred`` and the blended ``uplift`` to scored customers."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, customers = _arranged(rows, numbers, categories)
        tau0, tau1 = _xlearner(customers, rows["T"].to_numpy() == 1, rows["y"].to_numpy(float), rows[SCORE].to_numpy(float), learner)
        return rows.assign(tau_0_pred=tau0(customers), tau_1_pred=tau1(customers))

    return blend_uplift(spread(df, *BLOCK).groupBy(*BLOCK).applyInPandas(fit, f"{_fields(df)}, tau_0_pred double, tau_1_pred double"))


def bootstrap_revenue_lift(
    scored: DataFrame,
    n_bootstrap: int = 100,
    seed: int = 42,
    ci_level: float = 0.95,
    learner: Learner = XLEARNER_TREES,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    categories: Sequence[str] = CATEGORY_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Totals of treated uplift from refitted X-learners, and their percentile interval.

    Each replicate draws as many customers as a block has, with replacement,
    refits the same X-learner as the estimate, and sums the uplift of the treated
    it drew. Draws depend on seed, campaign, block and replicate, so reruns and
    repartitioning repeat them. Returns ``(interval, replicates)``; replicates
    count from 1.
    """

    def refit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        campaign, block, part = map(int, key)
        rows, customers = _arranged(rows, numbers, categories)
        treated, y, score = rows["T"].to_numpy() == 1, rows["y"].to_numpy(float), rows[SCORE].to_numpy(float)
        chance, totals = np.clip(score, TRIM_LOWER, TRIM_UPPER), {}
        for replicate in range(1 + part, n_bootstrap + 1, parts):
            drawn = np.sort(np.random.default_rng([seed, campaign, block, replicate]).integers(0, len(rows), len(rows)))
            tau0, tau1 = _xlearner(customers[drawn], treated[drawn], y[drawn], score[drawn], learner)
            who = drawn[treated[drawn]]
            totals[replicate] = float((chance[who] * tau0(customers[who]) + (1 - chance[who]) * tau1(customers[who])).sum())
        return pd.DataFrame({"campaign_id": campaign, "replicate": [*totals], "total": [*totals.values()]})

    parts = -(-n_bootstrap // REPLICATES_PER_TASK)
    base = scored.select(*BLOCK, "customer_rk", "T", "y", SCORE, *numbers, *categories)
    dealt = base.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    refitted = spread(dealt, *BLOCK, "part").groupBy(*BLOCK, "part").applyInPandas(refit, "campaign_id bigint, replicate int, total double")
    replicates = cut_lineage(refitted.groupBy("campaign_id", "replicate").agg(F.sum("total").alias("total")))
    low = (1.0 - ci_level) / 2.0
    interval = replicates.groupBy("campaign_id").agg(F.percentile("total", [low, 1.0 - low]).alias("bounds")).select(
        "campaign_id",
        F.col("bounds")[0].cast("double").alias("ci_lower"),
        F.col("bounds")[1].cast("double").alias("ci_upper"),
        F.lit(n_bootstrap).cast("int").alias("n_bootstrap"),
    )
    return interval, replicates


# ---------------------------------------------------------------- saved models


def fit_models(df: DataFrame, propensity: BoostedTrees = PROPENSITY_TREES, effects: BoostedTrees = XLEARNER_TREES) -> DataFrame:
    """The models of every block as JSON: encodings, propensity model, and both effect models, fitted on the trimmed customers.

    Where trimming leaves a block without one of its arms, all its customers are used.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, customers = _arranged(rows, NUMERIC_FEATURES, CATEGORY_COLUMNS)
        treated = rows["T"].to_numpy() == 1
        chance = _fit_propensity(customers, treated, propensity)
        score = chance(customers)
        kept = np.flatnonzero((score >= TRIM_LOWER) & (score <= TRIM_UPPER))
        if treated[kept].all() or not treated[kept].any():
            kept = np.arange(len(rows))
        # The effect models see the kept customers in bins of their own, as when they are fitted alone.
        kept_rows = rows.iloc[kept].reset_index(drop=True)
        inner = Encoding.of(kept_rows, NUMERIC_FEATURES, CATEGORY_COLUMNS)
        tau0, tau1 = _xlearner(inner(kept_rows), treated[kept], rows["y"].to_numpy(float)[kept], score[kept], effects)
        model = {"all": asdict(customers.encoding), "kept": asdict(inner), "propensity": asdict(chance), "tau0": asdict(tau0), "tau1": asdict(tau1)}
        return rows[["campaign_id", "block", "blocks"]].head(1).assign(model=json.dumps(model))

    return spread(df, *BLOCK).groupBy(*BLOCK).applyInPandas(fit, "campaign_id bigint, block bigint, blocks bigint, model string")


def score_with_models(customers: DataFrame, models: DataFrame, rows_per_task: int) -> DataFrame:
    """Score customers with saved models, without fitting again.

    A customer goes to the model of the block that its key falls into. ``customers``
    need ``campaign_id``, ``customer_rk`` and the features; a level that a model does
    not know counts as none.
    """
    blocks = F.broadcast(models.groupBy("campaign_id").agg(F.max("blocks").alias("blocks")))
    sizes = customers.groupBy("campaign_id").agg(F.count("*").alias("n")).join(blocks, "campaign_id")
    split = F.broadcast(sizes.select("campaign_id", "blocks", F.ceil(F.col("n") / F.col("blocks") / rows_per_task).alias("parts")))
    keys = [*BLOCK, "part"]
    placed = customers.join(split, "campaign_id").withColumns({
        "block": F.pmod(F.xxhash64("customer_rk"), "blocks"), "part": F.pmod(F.xxhash64(F.lit("part"), "customer_rk"), "parts"),
    }).drop("blocks", "parts")
    each = models.drop("blocks").join(split, "campaign_id").select(*BLOCK, "model", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))

    def score(rows: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        if not len(saved) or not len(rows):
            return rows.head(0).assign(**{c: pd.Series(dtype=float) for c in (SCORE, "tau_0_pred", "tau_1_pred")})
        model = json.loads(saved["model"].iloc[0])
        everyone, kept = (Encoding(**model[e])(rows) for e in ("all", "kept"))
        return rows.assign(**{
            SCORE: Forest(**model["propensity"])(everyone), "tau_0_pred": Forest(**model["tau0"])(kept), "tau_1_pred": Forest(**model["tau1"])(kept),
        })

    fields = f"{_fields(placed)}, {SCORE} double, tau_0_pred double, tau_1_pred double"
    scored = placed.groupBy(*keys).cogroup(each.groupBy(*keys)).applyInPandas(score, fields)
    return blend_uplift(scored).drop("block", "part")
