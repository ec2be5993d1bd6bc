"""Model inputs for the CRM learners.

The cohort becomes a model table in three steps, all column expressions or
small grouped aggregates:

1. derived features from unclipped values (``log1p`` of pre revenue, a new
   customer flag, revenue per order),
2. revenue columns winsorised at their 1st and 99th percentiles per campaign,
3. categories expanded into 0/1 indicators, dropping the first level of each.

Nothing of this passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.operators.cohort import CATEGORY_COLUMNS
from promolift.operators.quantiles import approx_quantiles, exact_quantiles

CLIP_COLUMNS = ["revenue_pre", "revenue_sum", "revenue_post"]
CLIP_LOWER_Q = 0.01
CLIP_UPPER_Q = 0.99

# Numeric model features. Identifiers, treatment, the outcome and its copy revenue_post,
# dates and scores are never features.
NUMERIC_FEATURES = [
    "orders_cnt", "revenue_pre", "revenue_sum", "avg_check", "discount_share",
    "log_revenue_pre", "is_new_customer", "revenue_per_order",
]

# The vocabulary is broadcast only below this many levels.
MAX_LEVELS = 100_000


def add_derived_features(df: DataFrame) -> DataFrame:
    """``log_revenue_pre``, ``is_new_customer`` and ``revenue_per_order`` where their inputs exist."""
    cols = set(df.columns)
    new = {}
    if "revenue_pre" in cols:
        new["log_revenue_pre"] = F.log1p(F.col("revenue_pre").cast("double"))
    if "orders_cnt" in cols:
        new["is_new_customer"] = (F.col("orders_cnt") == 1).cast("int")
    if "revenue_sum" in cols and "orders_cnt" in cols:
        divisor = F.when(F.col("orders_cnt") == 0, F.lit(1)).otherwise(F.col("orders_cnt"))
        new["revenue_per_order"] = (F.col("revenue_sum") / divisor).cast("double")
    return df.withColumns(new)


def clip_bounds(
    df: DataFrame,
    cols: list[str] | None = None,
    lower_q: float = CLIP_LOWER_Q,
    upper_q: float = CLIP_UPPER_Q,
    exact: bool = True,
    group_cols: tuple[str, ...] = ("campaign_id",),
) -> DataFrame:
    """Per group and column: the lower and upper quantile (``{col}_lo``, ``{col}_hi``)."""
    cols = [c for c in (cols or CLIP_COLUMNS) if c in df.columns]
    groups = list(group_cols)
    # All columns in one pass: long form keyed by (group, column).
    long = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        groups, cols, "_column", "_value"
    )
    quantiles = exact_quantiles if exact else approx_quantiles
    q = quantiles(long, [*groups, "_column"], "_value", [lower_q, upper_q])
    wide = q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_column") == c, F.col("q0"))).alias(f"{c}_lo") for c in cols],
        *[F.max(F.when(F.col("_column") == c, F.col("q1"))).alias(f"{c}_hi") for c in cols],
    )
    return df.select(*groups).distinct().join(wide, groups, "left")


def clip_outliers(
    df: DataFrame,
    cols: list[str] | None = None,
    lower_q: float = CLIP_LOWER_Q,
    upper_q: float = CLIP_UPPER_Q,
    exact: bool = True,
    group_cols: tuple[str, ...] = ("campaign_id",),
) -> DataFrame:
    """Winsorise ``cols`` per group at the given quantiles; nulls stay null, absent columns are skipped."""
    cols = [c for c in (cols or CLIP_COLUMNS) if c in df.columns]
    if not cols:
        return df
    return clip_to(df, clip_bounds(df, cols, lower_q, upper_q, exact, group_cols), cols, group_cols)


def clip_to(df: DataFrame, bounds: DataFrame, cols: list[str], group_cols: tuple[str, ...] = ("campaign_id",)) -> DataFrame:
    """Move values of ``cols`` outside the bounds of ``clip_bounds`` to the nearer bound."""
    # One row per campaign: broadcast back onto the customers.
    joined = df.join(F.broadcast(bounds), list(group_cols), "left")
    clipped = {
        c: F.when(
            F.col(c).isNull(), F.lit(None).cast("double")
        ).otherwise(F.least(F.greatest(F.col(c).cast("double"), F.col(f"{c}_lo")), F.col(f"{c}_hi")))
        for c in cols
    }
    return joined.withColumns(clipped).select(*df.columns)


@dataclass(frozen=True)
class Vocabulary:
    """Indicator levels per campaign and category, first level dropped."""

    levels: DataFrame  # campaign_id, category, level, feature


def fit_vocabulary(cohort: DataFrame, categories: list[str] | None = None) -> Vocabulary:
    """Distinct levels per campaign and category, minus the smallest (by code point)."""
    cats = categories or CATEGORY_COLUMNS
    long = cohort.select(
        "campaign_id", *[F.col(c).cast("string").alias(c) for c in cats]
    ).unpivot(["campaign_id"], cats, "category", "level")
    distinct = long.where(F.col("level").isNotNull()).select("campaign_id", "category", "level").distinct()
    first = distinct.groupBy("campaign_id", "category").agg(F.min("level").alias("first_level"))
    kept = distinct.join(first, ["campaign_id", "category"]).where(F.col("level") != F.col("first_level"))
    return Vocabulary(
        kept.select(
            "campaign_id", "category", "level",
            F.concat(F.col("category"), F.lit("_"), F.col("level")).alias("feature"),
        )
    )


def one_hot_long(
    cohort: DataFrame,
    vocab: Vocabulary | None = None,
    categories: list[str] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per customer and kept level: ``feature`` and ``value`` in {0, 1}.

    ``carry`` names cohort columns to keep on every row (so callers need no join back).
    """
    cats = categories or CATEGORY_COLUMNS
    vocab = vocab or fit_vocabulary(cohort, cats)
    keys = ["campaign_id", "customer_rk", *carry]
    long = cohort.select(*keys, *[F.col(c).cast("string").alias(c) for c in cats]).unpivot(
        keys, cats, "category", "own_level"
    )
    levels = vocab.levels
    n_levels = levels.count()
    if n_levels <= MAX_LEVELS:
        levels = F.broadcast(levels)
    joined = long.join(levels, ["campaign_id", "category"])
    return joined.select(
        *keys,
        "feature",
        F.coalesce((F.col("own_level") == F.col("level")).cast("int"), F.lit(0)).alias("value"),
    )


def feature_columns(cohort: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Model feature names per campaign: the numeric features, then the indicators, if any category has two levels."""
    campaigns = cohort.select("campaign_id").distinct()
    numeric = campaigns.select(
        "campaign_id", F.explode(F.array(*[F.lit(f) for f in NUMERIC_FEATURES])).alias("feature")
    )
    return numeric.unionByName(vocab.levels.select("campaign_id", "feature"))


def model_table(cohort: DataFrame, exact: bool = True) -> DataFrame:
    """Cohort plus derived features with revenue columns winsorised (categories still raw)."""
    derived = add_derived_features(cohort)
    return clip_outliers(derived, CLIP_COLUMNS, exact=exact)


def feature_matrix_long(cohort: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Prepared model input in long form: (campaign_id, customer_rk, feature, value, T, y)."""
    vocab = vocab or fit_vocabulary(cohort)
    prepared = model_table(cohort)
    numeric = prepared.select(
        "campaign_id", "customer_rk", "T", "y", *[F.col(f).cast("double").alias(f) for f in NUMERIC_FEATURES]
    ).unpivot(["campaign_id", "customer_rk", "T", "y"], NUMERIC_FEATURES, "feature", "value")
    indicators = one_hot_long(cohort, vocab, carry=("T", "y")).select(
        "campaign_id", "customer_rk", "T", "y", "feature", F.col("value").cast("double").alias("value")
    )
    return numeric.unionByName(indicators).select("campaign_id", "customer_rk", "feature", "value", "T", "y")
