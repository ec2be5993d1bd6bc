"""Regional campaigns against a weighted mix of control cities.

The mix is fitted to the treated cities' mean revenue before the start, by least
squares with weights that are never negative and sum to 1. All that the fit needs
are sums of products between cities, which Spark computes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pulls weights together where several mixes fit equally well, so little that it changes no other fit.
EVENNESS = 1e-10


def mix_weights(products: np.ndarray, with_target: np.ndarray) -> np.ndarray:
    """Weights ``w`` that minimise ``w'Pw - 2w'q`` for products ``P`` and ``q``; of equal ones, those with the smallest squares.

    Starts from an even mix and moves towards the best one among the cities in
    use. A city whose weight reaches 0 is left out, and comes back if that lowers the error.
    """
    n = len(products)
    scale = max(float(np.trace(products)) / n, 1e-300)
    matrix, aim = products / scale + EVENNESS * np.eye(n), with_target / scale
    weights, used = np.full(n, 1 / n), np.ones(n, bool)
    for _ in range(50 * n):
        at = np.flatnonzero(used)
        system = np.ones((len(at) + 1, len(at) + 1))
        system[:-1, :-1], system[-1, -1] = matrix[np.ix_(at, at)], 0
        *best, level = np.linalg.solve(system, np.append(aim[at], 1.0))
        best = np.array(best)
        if (best >= 0).all():
            weights = np.zeros(n)
            weights[at] = best
            gain = aim - matrix @ weights - level
            gain[used] = 0
            if gain.max() <= 1e-12 * max(1.0, float(np.abs(aim).max())):
                break
            used[int(np.argmax(gain))] = True
        else:
            falling = best < 0
            steps = weights[at][falling] / (weights[at][falling] - best[falling])
            weights[at] += steps.min() * (best - weights[at])
            gone = at[falling][steps <= steps.min()]
            weights[gone], used[gone] = 0.0, False
    return weights


def city_weights(panel: DataFrame) -> DataFrame:
    """Weight of every control city that has revenue rows before the start: ``campaign_id, city, weight``."""
    before = panel.where("is_post = 0")
    treated = panel.where("is_treated = 1").groupBy("campaign_id").agg(F.count_distinct("city").alias("n"))
    target = before.where("is_treated = 1").groupBy("campaign_id", "date").agg(F.sum("revenue").alias("total"))
    target = target.join(F.broadcast(treated), "campaign_id").select("campaign_id", "date", (F.col("total") / F.col("n")).alias("target"))
    control = before.where("is_treated = 0").join(F.broadcast(treated), "campaign_id", "left_semi").select("campaign_id", "date", "city", "revenue")
    other = control.select("campaign_id", "date", F.col("city").alias("other"), F.col("revenue").alias("other_revenue"))
    # Cities x cities per campaign, however many orders there are. A missing city-day has revenue 0 and adds nothing.
    products = control.join(other, ["campaign_id", "date"]).groupBy("campaign_id", "city", "other").agg(
        F.sum(F.col("revenue") * F.col("other_revenue")).alias("product")
    )
    with_target = control.join(target, ["campaign_id", "date"], "left").groupBy("campaign_id", "city").agg(
        F.coalesce(F.sum(F.col("revenue") * F.col("target")), F.lit(0.0)).alias("with_target")
    )

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="city", columns="other", values="product").fillna(0.0)
        aim = rows.drop_duplicates("city").set_index("city")["with_target"]
        weights = mix_weights(table[table.index].to_numpy(), aim[table.index].to_numpy())
        return pd.DataFrame({"campaign_id": rows["campaign_id"].iloc[0], "city": table.index, "weight": weights})

    return products.join(with_target, ["campaign_id", "city"]).groupBy("campaign_id").applyInPandas(
        solve, "campaign_id bigint, city string, weight double"
    )


def synthetic_control(panel: DataFrame, specs: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per campaign: fit before the start and revenue beyond the mix of control cities after it."""
    treated = panel.where("is_treated = 1").groupBy("campaign_id").agg(F.count_distinct("city").alias("n_treated_cities"))
    mixed = panel.join(F.broadcast(weights), ["campaign_id", "city"], "left").join(F.broadcast(treated), "campaign_id")
    share = F.when(F.col("is_treated") == 1, F.col("revenue") / F.col("n_treated_cities")).otherwise(-F.col("revenue") * F.coalesce("weight", F.lit(0.0)))
    daily = mixed.groupBy("campaign_id", "date", "is_post").agg(F.sum(share).alias("gap"))
    gaps = daily.groupBy("campaign_id").agg(
        F.sum(F.when(F.col("is_post") == 0, F.col("gap") * F.col("gap"))).alias("squares"),
        F.coalesce(F.sum(F.when(F.col("is_post") == 1, F.col("gap"))), F.lit(0.0)).alias("beyond"),
    )
    controls = weights.groupBy("campaign_id").agg(F.count("*").alias("n_control_cities"))
    out = specs.join(treated, "campaign_id", "left").join(controls, "campaign_id", "left").join(gaps, "campaign_id", "left")
    out = out.fillna(0, ["n_treated_cities", "n_control_cities"])
    # A date on which no city sold anything fits exactly.
    days_before = F.datediff(F.least("post_start", F.date_add("sample_end", 1)), "sample_start")
    ok = (F.col("n_treated_cities") > 0) & (F.col("n_control_cities") > 0) & (F.col("sample_end") >= F.greatest("post_start", "sample_start"))
    return out.select(
        "campaign_id", "n_treated_cities", "n_control_cities",
        F.when(ok, F.sqrt(F.try_divide(F.coalesce("squares", F.lit(0.0)), days_before))).alias("pre_rmse"),
        F.when(ok, F.col("beyond") * F.col("n_treated_cities")).alias("revenue_lift"),
        F.when(ok, "SUCCESS").otherwise("FAILED").alias("status"),
    )
