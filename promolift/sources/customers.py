"""Customer dimensions: key bridge and segment snapshots.

Both are "pick one row per key" problems. They are written as a single
aggregation of ``min`` over a struct whose field order encodes the tie rules,
which Spark evaluates with partial (map-side) aggregation. A hot key, such as
a house account with a tenth of all rows, therefore reaches the shuffle as one
partial row per map task instead of as all of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.functions.ids import norm_id, strip_id
from promolift.sources.tables import read_table


def asc_nulls_last(c: Column) -> list[Column]:
    """Struct fields that sort ``c`` ascending with nulls last under ``min``."""
    return [c.isNull(), c]


def resolve_customer_ids(bridge: DataFrame) -> DataFrame:
    """One customer_id per normalised customer key.

    The chosen id is the first bridge row ordered by normalised id, then
    ``valid_from_dt``, then ``valid_to_dt``, each ascending with nulls last.
    """
    keyed = bridge.select(
        norm_id("customer_rk").alias("customer_rk"),
        norm_id("customer_id").alias("cid"),
        F.col("valid_from_dt"),
        F.col("valid_to_dt"),
    ).where(F.col("customer_rk").isNotNull())
    pick = F.min(
        F.struct(
            *asc_nulls_last(F.col("cid")),
            *asc_nulls_last(F.col("valid_from_dt")),
            *asc_nulls_last(F.col("valid_to_dt")),
        )
    )
    return keyed.groupBy("customer_rk").agg(pick.alias("p")).select(
        "customer_rk", F.col("p.cid").alias("customer_id")
    )


def customer_id_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each normalised customer key in the bridge to exactly one customer id."""
    return resolve_customer_ids(read_table(spark, tables_dir, "customer_bridge"))


def customers_for_keys(bridge: DataFrame, orders: DataFrame) -> DataFrame:
    """Bridge rows whose stripped key appears among the orders' stripped keys.

    A left semi join replaces the literal ``IN (...)`` list: it never builds SQL
    text from data and works for any number of keys, including none.
    """
    keys = (
        orders.select(strip_id("customer_rk").alias("k"))
        .where(F.col("k").isNotNull())
        .distinct()
    )
    stripped = bridge.select(
        strip_id("customer_rk").alias("customer_rk"),
        strip_id("customer_id").alias("customer_id"),
    )
    return stripped.join(keys, stripped["customer_rk"] == keys["k"], "left_semi")


def snapshot_order() -> Column:
    """A snapshot row as a value that is smallest for the newest date; ties go to the smallest segment, age, gender (nulls last)."""
    columns = ["customer_segment", "age", "gender"]
    order = [part.alias(f"order_{i}") for i, part in enumerate(p for c in columns for p in asc_nulls_last(F.col(c)))]
    return F.struct((-F.unix_date("report_date")).alias("neg_day"), *order, *columns, "report_date")


def pick_latest_snapshot(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per ``keys`` in ``snapshot_order``."""
    return rows.groupBy(*keys).agg(F.min(snapshot_order()).alias("p")).select(
        *keys,
        F.col("p.customer_segment").alias("customer_segment"),
        F.col("p.age").alias("age"),
        F.col("p.gender").alias("gender"),
        F.col("p.report_date").alias("report_date"),
    )


def snapshot_rows(snapshots: DataFrame, *extra: str) -> DataFrame:
    """Snapshot rows keyed by normalised customer id; rows without id or date drop out."""
    return snapshots.select(
        *extra,
        norm_id("customer_id").alias("customer_id"),
        "customer_segment", "age", "gender", "report_date",
    ).where(F.col("customer_id").isNotNull() & F.col("report_date").isNotNull())


def latest_segments(snapshots: DataFrame, cutoff: Column | dt.date | str) -> DataFrame:
    """Newest snapshot per normalised customer id with ``report_date <= cutoff``."""
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("date")
    rows = snapshot_rows(snapshots).where(F.col("report_date") <= cut)
    return pick_latest_snapshot(rows, ["customer_id"])


def latest_segments_at_cutoff(
    spark: SparkSession, tables_dir: str, cutoff: dt.date | str = dt.date(2025, 11, 20)
) -> DataFrame:
    """Each customer's newest segment snapshot on or before ``cutoff``."""
    return latest_segments(read_table(spark, tables_dir, "segment_snapshots"), cutoff)
