"""Daily and city-day revenue kept current while orders arrive as a stream.

The running sums live in Spark's checkpointed state store (a streaming
``groupBy`` with no watermark, so a late order is added to its own day however
late it arrives; the state holds one row per day or per day and city). Each
micro-batch emits the keys it changed (``update`` mode) and a ``foreachBatch``
sink upserts them into the result table.

The result table is merge-on-read: every batch appends its changed rows under
``batch_id=<n>``; the current value of a key is its row from the highest batch.
A batch replayed after a crash produces the same rows (the state is restored
from the checkpoint), and readers use any one complete copy of a batch, so a
restart at any point neither loses nor double-counts an order.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promolift.sinks.tables import new_table_path
from promolift.sources.tables import (
    DEFAULT_LOAD_END,
    DEFAULT_LOAD_START,
    attach_city,
    clean_orders,
    read_table,
    schema_of,
    ts_lit,
)


def order_stream(spark: SparkSession, source_dir: str, pattern: str = "raw_orders*.parquet", max_files: int | None = None) -> DataFrame:
    """Orders read as a stream (declared schema): files in ``source_dir`` that match ``pattern``, and files in folders that do."""
    reader = spark.readStream.schema(schema_of("raw_orders"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def _windowed(orders: DataFrame, start, end) -> DataFrame:
    return clean_orders(orders.where(F.col("created_dttm").between(ts_lit(start), ts_lit(end))))


def daily_revenue_updates(orders: DataFrame, start=DEFAULT_LOAD_START, end=DEFAULT_LOAD_END) -> DataFrame:
    return _windowed(orders, start, end).groupBy(F.to_date("created_dttm").alias("date")).agg(
        F.sum("paid_wo_bonuses_amt").cast("double").alias("revenue")
    )


def city_revenue_updates(
    orders: DataFrame, stores: DataFrame, cities: DataFrame, start=DEFAULT_LOAD_START, end=DEFAULT_LOAD_END
) -> DataFrame:
    """Stream-static join to the current store's city (broadcast after a count), then city-day sums."""
    with_city = attach_city(_windowed(orders, start, end), stores, cities)
    return with_city.groupBy(F.to_date("created_dttm").alias("date"), F.col("city")).agg(
        F.sum("paid_wo_bonuses_amt").cast("double").alias("revenue")
    )


def upsert_sink(result_dir: str):
    """``foreachBatch`` function appending a batch's changed keys under ``batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{result_dir.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    return write


def start_upserts(updates: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_sink(result_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_upserted(spark: SparkSession, result_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current table: per key, the row of the highest batch that changed it."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [c for c in cols if c not in keys]
    try:
        raw = spark.read.schema(f"{schema}, batch_id BIGINT, attempt STRING").parquet(result_dir)
    except AnalysisException:  # no batch written yet: an empty table
        return spark.createDataFrame([], schema)
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


DAILY_SCHEMA = "date DATE, revenue DOUBLE"
CITY_SCHEMA = "date DATE, city STRING, revenue DOUBLE"


def run_daily_revenue_stream(
    spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Process all available order files into the daily result table and return it."""
    q = start_upserts(daily_revenue_updates(order_stream(spark, source_dir, max_files=max_files)), result_dir, checkpoint_dir)
    q.awaitTermination()
    return read_upserted(spark, result_dir, ["date"], DAILY_SCHEMA)


def run_city_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Process all available order files into the city-day result table and return it."""
    stores = read_table(spark, tables_dir, "stores")
    cities = read_table(spark, tables_dir, "cities")
    updates = city_revenue_updates(order_stream(spark, source_dir, max_files=max_files), stores, cities)
    q = start_upserts(updates, result_dir, checkpoint_dir)
    q.awaitTermination()
    return read_upserted(spark, result_dir, ["date", "city"], CITY_SCHEMA)


def _fresh_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_table_path(spark, name)
    return f"{base}/result", f"{base}/checkpoint"


def daily_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue from ``raw_orders`` read as a stream, upserted into a fresh result table."""
    result, checkpoint = _fresh_dirs(spark, "daily_revenue_stream")
    return run_daily_revenue_stream(spark, tables_dir, result, checkpoint)


def city_daily_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-day revenue from ``raw_orders`` read as a stream, upserted into a fresh result table."""
    result, checkpoint = _fresh_dirs(spark, "city_daily_revenue_stream")
    return run_city_revenue_stream(spark, tables_dir, tables_dir, result, checkpoint)

