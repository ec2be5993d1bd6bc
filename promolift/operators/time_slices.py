"""Customer totals of many campaigns from one pass over the orders.

The bounds of all campaigns' windows cut time into slices. Orders are summed up
once per customer, slice, city and campaign code; a campaign's totals are sums
over the slices in its windows. So no order is ever paired with a campaign.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class Slices:
    """Time cut at the windows' bounds; ``windows`` says which slices each campaign's windows cover."""

    cuts: list[dt.datetime]
    codes: list[str]
    windows: DataFrame
    calendar: DataFrame
    covering: DataFrame


def cut_time(params: DataFrame) -> Slices:
    """Slices for the campaigns in ``params`` (one row each, as ``crm_params`` gives them)."""
    rows = params.collect()  # one small row per campaign

    def bounds(p) -> list[dt.datetime | None]:
        # Windows that include their end reach up to just after it.
        return [p.pre_start, p.S, p.E, p.E and p.E + MICROSECOND, p.post_end, p.post_end and p.post_end + MICROSECOND]

    cuts = sorted({t for p in rows for t in bounds(p) if t})
    spark = params.sparkSession
    # An order at or after a cut lies in slice ``place(cut)`` or later.
    places = {t: i + 1 for i, t in enumerate(cuts)} | {None: None}
    names = ["pre_start", "start", "end", "after_end", "post_end", "after_post"]
    windows = [(p.campaign_id, p.code, *map(places.get, bounds(p))) for p in rows]
    days = range((cuts[-1].date() - cuts[0].date()).days + 1) if cuts else []
    calendar = []
    for day in (dt.datetime.combine(cuts[0].date(), dt.time()) + dt.timedelta(days=n) for n in days):
        low, high = bisect_left(cuts, day), bisect_left(cuts, day + dt.timedelta(days=1))
        calendar.append((day.date(), low, cuts[low:high]))
    covering: dict[int, list[int]] = {}
    for campaign_id, _, pre_start, start, _, after_end, post_end, after_post in windows:
        for low, high in ((pre_start, start), (start, after_end), (pre_start, after_post)):
            for slice_ in range(low or 0, high or 0) if low and high else []:
                covering.setdefault(slice_, []).append(campaign_id)
    return Slices(
        cuts,
        sorted({p.code for p in rows if p.code is not None}),
        spark.createDataFrame(windows, "campaign_id BIGINT, code STRING, " + ", ".join(f"{n} INT" for n in names)),
        spark.createDataFrame(calendar, "day DATE, before INT, times ARRAY<TIMESTAMP_NTZ>"),
        spark.createDataFrame([(s, sorted(set(c))) for s, c in covering.items()], "slice INT, campaigns ARRAY<BIGINT>"),
    )


def sum_by_slice(orders: DataFrame, slices: Slices) -> DataFrame:
    """Orders, amounts and discounts per customer, slice, city and campaign code. A null customer's orders are summed too."""
    time = F.col("created_dttm")
    # One row per day; days before the first cut and after the last have none.
    dated = orders.join(F.broadcast(slices.calendar), F.to_date(time) == F.col("day"), "left")
    outside = F.when(time < F.lit(slices.cuts[0]).cast("timestamp_ntz"), 0).otherwise(len(slices.cuts)) if slices.cuts else F.lit(0)
    within = F.col("before") + F.size(F.filter("times", lambda cut: cut <= time))
    paid = F.col("paid_wo_bonuses_amt")
    return dated.groupBy(
        "customer_rk",
        F.when(F.col("day").isNull(), outside).otherwise(within).alias("slice"),
        "city",
        F.when(F.col("promo_code").isin(slices.codes), F.col("promo_code")).alias("code"),
    ).agg(
        F.count("*").alias("orders"),
        F.count("order_id").alias("numbered"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("paid"),
        F.count(paid).alias("priced"),
        F.count_if(F.col("discount_amt") > 0).alias("discounted"),
    )


def _total(rows: Column, field: str) -> Column:
    zero = F.lit(0.0) if field == "paid" else F.lit(0).cast("bigint")
    return F.aggregate(rows, zero, lambda sum_, row: sum_ + row[field])


def campaign_totals(summed: DataFrame, slices: Slices) -> DataFrame:
    """One row per campaign and customer with an order in its windows, with the totals that cohorts are made from.

    A customer's sums are gathered first: at most one per slice, city and code, however many orders there are.
    """
    fields = F.struct("slice", "city", "code", "orders", "numbered", "paid", "priced", "discounted")
    # One row per slice.
    known = summed.where(F.col("customer_rk").isNotNull()).join(F.broadcast(slices.covering), "slice", "left")
    customers = known.groupBy("customer_rk").agg(
        F.array_sort(F.collect_list(fields)).alias("sums"),
        F.array_distinct(F.flatten(F.collect_set("campaigns"))).alias("campaigns"),
    )
    each = customers.select("customer_rk", "sums", F.explode("campaigns").alias("campaign_id"))
    each = each.join(F.broadcast(slices.windows), "campaign_id")  # one row per campaign

    def during(low: str, high: str) -> Column:
        return F.filter("sums", lambda s: (s["slice"] >= F.col(low)) & (s["slice"] < F.col(high)))

    parts = each.select(
        "campaign_id", "customer_rk", "code",
        F.filter("sums", lambda s: s["slice"] < F.col("start")).alias("history"),
        during("pre_start", "start").alias("pre"),
        during("end", "post_end").alias("post"),
        during("start", "after_end").alias("promo"),
        during("pre_start", "after_post").alias("window"),
    )
    cities = F.array_distinct(F.filter(F.transform("history", lambda s: s["city"]), lambda c: c.isNotNull()))
    orders_in = F.transform(cities, lambda city: F.struct(
        (-_total(F.filter("history", lambda s: s["city"] == city), "orders")).alias("fewest"), city.alias("city")
    ))
    return parts.select(
        "campaign_id", "customer_rk",
        _total(F.col("window"), "orders").alias("window_orders"),
        _total(F.col("pre"), "orders").alias("pre_orders"),
        _total(F.col("pre"), "paid").alias("revenue_pre"),
        _total(F.col("post"), "paid").alias("revenue_post"),
        _total(F.filter("promo", lambda s: s["code"] == F.col("code")), "orders").alias("uses"),
        _total(F.col("history"), "numbered").alias("orders_cnt"),
        _total(F.col("history"), "paid").alias("revenue_sum"),
        F.try_divide(_total(F.col("history"), "paid"), _total(F.col("history"), "priced")).alias("avg_check"),
        F.try_divide(_total(F.col("history"), "discounted"), _total(F.col("history"), "orders")).alias("discount_share"),
        F.array_min(orders_in)["city"].alias("home_city"),
    )


def code_usage(summed: DataFrame, slices: Slices) -> DataFrame:
    """Per campaign: orders in its promo window, and those with its code."""
    # At most one row per slice and code, compared with one row per campaign.
    totals = summed.groupBy("slice", F.col("code").alias("used")).agg(F.sum("orders").alias("orders"))
    during = (F.col("slice") >= F.col("start")) & (F.col("slice") < F.col("after_end"))
    found = F.broadcast(slices.windows).join(totals, during).groupBy("campaign_id").agg(
        F.sum("orders").alias("n_orders"), F.sum(F.when(F.col("used") == F.col("code"), F.col("orders"))).alias("n_promo")
    )
    return slices.windows.select("campaign_id").join(found, "campaign_id", "left").fillna(0, ["n_orders", "n_promo"])
