"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.positions import running_totals


def byte_shards(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document, in id order, to one of ``n_shards`` consecutive shards.

    A document counts its UTF-8 bytes plus one, a null text none plus one. The
    table's total is cut at equal targets and a document goes where its middle
    byte falls, so shards differ by less than the largest document. ``slot``
    counts a shard's documents from 0. Only ids, sizes and checksums are
    shuffled. Null ids come first, repeated rows are placed one after another,
    other columns are ignored, and no rows give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = running_totals(sized, ["id", "text_crc32", "size"], "size")
    total = placed.agg(F.max(F.col("size_before") + F.col("size"))).first()[0] or 1
    cut = placed.withColumn(
        "shard", F.expr(f"cast((2 * size_before + size) * {n_shards} div {2 * total} as int)")
    )
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    shards = byte_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
