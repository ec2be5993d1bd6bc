"""Removal of boilerplate lines that appear on many distinct sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.sinks.tables import cut_lineage

MIN_SITES = 3
#: Lines of fewer characters are alike by chance more often, so they must be on more sites.
SHORT_LINE = 16
SHORT_MIN_SITES = 10
SKETCH_ERROR = 0.15


def _lines(docs: DataFrame, min_sites: int, short_min_sites: int) -> DataFrame:
    """One row per line that is not blank, by position and hash, with the sites ``needed`` to remove it."""
    needed = F.when(F.length(F.trim("line")) < SHORT_LINE, max(min_sites, short_min_sites)).otherwise(min_sites)
    return (
        docs.select("id", "row_key", "site", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .filter(F.trim("line") != "")
        .select("id", "row_key", "site", "position", needed.alias("needed"), F.xxhash64(F.trim("line")).alias("line"))
    )


def widespread_lines(lines: DataFrame) -> DataFrame:
    """Lines found on as many sites as ``needed``, with the smallest document id that has each.

    A HyperLogLog sketch per line, merged by the aggregation, settles lines far
    from the threshold; those within three standard errors are counted exactly.
    A sketch may take a few sites for one, so lines on two sites or more that
    need fewer than ``SHORT_MIN_SITES`` are never ruled out by it.
    """
    margin = 3 * SKETCH_ERROR
    site = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    enough = F.col("sites") >= F.col("needed") * (1 - margin)
    several = (F.col("needed") < SHORT_MIN_SITES) & (F.col("low") < F.col("high"))
    sketched = cut_lineage(
        lines.groupBy("line")
        .agg(
            F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("id").alias("first_id"),
            F.min("needed").alias("needed"), F.min(site).alias("low"), F.max(site).alias("high"),
        )
        .filter((enough | several) & ((F.col("needed") < 2) | (F.col("low") < F.col("high"))))
        .select("line", "first_id", "needed", "sites")
    )
    near = F.col("sites") <= F.col("needed") * (1 + margin)
    exact = (
        lines.join(sketched.filter(near).select("line"), "line", "left_semi")
        .select("line", "site").distinct()
        .groupBy("line").agg(F.count("site").alias("exact_sites"))
    )
    settled = sketched.filter(~near).select("line", "first_id")
    return settled.unionByName(sketched.join(exact, "line").filter("exact_sites >= needed").select("line", "first_id"))


def drop_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    short_min_sites: int = SHORT_MIN_SITES,
) -> DataFrame:
    """Remove lines seen on at least ``min_sites`` sites from all documents but the first that has them.

    Lines under ``SHORT_LINE`` characters must be on ``short_min_sites`` sites.

    Returns every input row with its columns, the text without those lines,
    and ``n_dropped_lines``. Lines are compared without outer spaces; blank
    lines stay. The first document is the one with the smallest id. A null text
    stays null, a null site counts as none, rows with a null id are never first
    unless no other has the line, and repeated rows are treated alike.
    """
    keyed = docs.withColumn("row_key", F.xxhash64(F.col(id_col), F.col(text_col), F.col(site_col)))
    lines = _lines(keyed.select(F.col(id_col).alias("id"), "row_key", F.col(site_col).alias("site"), F.col(text_col).alias("text")), min_sites, short_min_sites)
    spread = cut_lineage(widespread_lines(lines))
    dropped = (
        lines.join(spread, "line")
        .filter(~F.col("id").eqNullSafe(F.col("first_id")))
        .groupBy("row_key").agg(F.collect_set("position").alias("dropped"))
    )
    kept = F.array_join(
        F.filter(F.split(F.col(text_col), "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n"
    )
    joined = keyed.join(dropped, "row_key", "left")
    return joined.select(
        *[F.when(F.col("dropped").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col else F.col(c) for c in docs.columns],
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that several sources share."""
    return drop_widespread_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
