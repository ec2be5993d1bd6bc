"""Exact and approximate grouped quantiles that never gather a whole group.

Spark's exact ``percentile`` aggregate keeps every value of a group in one
buffer, which does not survive a campaign with hundreds of millions of
customers. ``exact_quantiles`` instead:

1. counts each group and brackets the wanted rank with ``percentile_approx``
   (rank error at most n / accuracy on each side),
2. counts the values below the bracket exactly,
3. counts equal values inside the bracket, adds the counts up in value order
   and reads the two order statistics that the linear interpolation needs. A
   value that most rows share is one row there.

If a bracket misses its rank (the approximate sketch is a guarantee, so this
does not happen in practice) the group falls back to the exact aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10000


def approx_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, qs: list[float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """``percentile_approx`` per group: one column ``q{i}`` per quantile."""
    x = F.col(value_col).cast("double")
    agg = df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(x, qs, accuracy).alias("qa")
    )
    return agg.select(*group_cols, *[F.col("qa")[i].alias(f"q{i}") for i in range(len(qs))])


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, qs: list[float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Exact linearly interpolated quantiles (position q*(n-1)) per group: columns ``q{i}``."""
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    margin = 3.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(q - margin, 0.0), min(q + margin, 1.0)]
    stats = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", probes, accuracy).alias("br"),
    )
    targets = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("n") - 1)
        targets.append(
            stats.select(
                *group_cols,
                F.lit(i).alias("qi"),
                pos.alias("pos"),
                F.floor(pos).cast("long").alias("k"),
                F.col("br")[2 * i].alias("lo_v"),
                F.col("br")[2 * i + 1].alias("hi_v"),
            )
        )
    tgt = targets[0]
    for t in targets[1:]:
        tgt = tgt.unionByName(t)
    # Targets are (groups x quantiles) rows: small, broadcast onto the values.
    tgt_b = F.broadcast(tgt)
    paired = vals.join(tgt_b, group_cols)
    below = paired.groupBy(*group_cols, "qi").agg(F.count_if(F.col("x") < F.col("lo_v")).alias("below"))
    band = paired.where(F.col("x").between(F.col("lo_v"), F.col("hi_v"))).groupBy(
        *group_cols, "qi", "pos", "k", "x"
    ).agg(F.count(F.lit(1)).alias("ties"))
    w = Window.partitionBy(*group_cols, "qi").orderBy("x")
    ranked = band.withColumn("upto", F.sum("ties").over(w)).join(below, [*group_cols, "qi"])
    after = F.col("below") + F.col("upto")

    def holds(rank: Column) -> Column:
        return (rank >= after - F.col("ties")) & (rank < after)

    picks = ranked.groupBy(*group_cols, "qi", "pos", "k").agg(
        F.max(F.when(holds(F.col("k")), F.col("x"))).alias("v0"),
        F.max(F.when(holds(F.col("k") + 1), F.col("x"))).alias("v1"),
    )
    value = F.when(F.col("v1").isNull(), F.col("v0")).otherwise(
        F.col("v0") + (F.col("pos") - F.col("k")) * (F.col("v1") - F.col("v0"))
    )
    found = picks.select(*group_cols, "qi", value.alias("v"), F.col("v0").isNotNull().alias("ok"))
    wide = found.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("v"))).alias(f"q{i}") for i in range(len(qs))],
        F.count_if(F.col("ok")).alias("n_ok"),
    )
    complete = wide.where(F.col("n_ok") == len(qs)).drop("n_ok")
    # Any group whose bracket missed its rank gets the exact aggregate.
    missing = stats.select(*group_cols).join(complete.select(*group_cols), group_cols, "left_anti")
    fallback = (
        vals.join(missing, group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(F.percentile("x", qs).alias("pq"))
        .select(*group_cols, *[F.col("pq")[i].alias(f"q{i}") for i in range(len(qs))])
    )
    return complete.unionByName(fallback)
