"""Input tables: declared schemas, checked reads and the order loader.

Every table is read from a folder of Parquet tables (one ``<name>.parquet``
per table). Reads check that the required columns exist, then cast to the
declared types, so a renamed or missing upstream column fails at once instead
of surfacing as nulls deep inside a job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from promolift.functions.ids import nan_to_null

# Declared input schemas (Spark DDL), one per table this library reads.
SCHEMAS: dict[str, str] = {
    "raw_orders": (
        "order_id BIGINT, customer_rk STRING, store_rk BIGINT, created_dttm TIMESTAMP_NTZ, "
        "paid_wo_bonuses_amt DOUBLE, discount_amt DOUBLE, promo_code STRING"
    ),
    "stores": "store_rk BIGINT, city_dk BIGINT, store_name STRING, valid_from_dt DATE, valid_to_dt DATE",
    "cities": "city_dk BIGINT, city STRING",
    "customer_bridge": "customer_rk STRING, customer_id STRING, valid_from_dt DATE, valid_to_dt DATE",
    "segment_snapshots": (
        "customer_id STRING, customer_segment STRING, age STRING, gender STRING, report_date DATE"
    ),
    "promo_campaigns": (
        "campaign_id BIGINT, promo_name STRING, mechanic STRING, promo_code STRING, "
        "promo_start TIMESTAMP_NTZ, promo_end TIMESTAMP_NTZ, pre_period_days INT, post_period_days INT, "
        "pre_period_start DATE, pre_period_end DATE, post_period_start DATE, post_period_end DATE, "
        "description STRING"
    ),
    "campaign_cities": "campaign_id BIGINT, city STRING, role STRING",
    "campaign_requests": (
        "campaign_id BIGINT, promo_name STRING, mechanic STRING, promo_code STRING, "
        "promo_start TIMESTAMP_NTZ, promo_end TIMESTAMP_NTZ, pre_period_days INT, post_period_days INT"
    ),
}

# Columns a job cannot run without; optional ones are filled with nulls.
REQUIRED: dict[str, list[str]] = {
    "raw_orders": [
        "order_id", "customer_rk", "store_rk", "created_dttm",
        "paid_wo_bonuses_amt", "discount_amt", "promo_code",
    ],
    "stores": ["store_rk", "city_dk", "valid_to_dt"],
    "cities": ["city_dk", "city"],
    "customer_bridge": ["customer_rk", "customer_id"],
    "segment_snapshots": ["customer_id", "customer_segment", "age", "gender", "report_date"],
    "promo_campaigns": ["campaign_id", "mechanic", "promo_start", "promo_end"],
    "campaign_cities": ["campaign_id", "city", "role"],
    "campaign_requests": ["campaign_id", "mechanic", "promo_start", "promo_end"],
}

# Columns whose unreadable values are missing data; in any other column they stop the job.
LENIENT = {"TIMESTAMP_NTZ", "DATE"}

# Validity end that marks the current version of a slowly changing row.
CURRENT_VALID_TO = dt.date(5999, 1, 1)

# Order window every estimator loads unless told otherwise (both ends inclusive).
DEFAULT_LOAD_START = dt.datetime(2025, 1, 1, 0, 0, 0)
DEFAULT_LOAD_END = dt.datetime(2026, 6, 30, 23, 59, 59)

# Dimension tables are broadcast only below this many rows; larger ones shuffle.
BROADCAST_MAX_ROWS = 2_000_000


class MissingColumnError(ValueError):
    """A required input column is absent."""


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns and cast to the declared schema."""
    present = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [c for c in REQUIRED[name] if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema_of(name).fields:
        src = present.get(field.name.lower())
        # A time that cannot be read becomes null; an amount or key that cannot must not vanish.
        lenient = field.dataType.simpleString().upper() in LENIENT
        read = F.col(src).try_cast if src and lenient else F.col(src).cast if src else F.lit(None).cast
        expr = read(field.dataType)
        cols.append(expr.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (only the footer is read to check it)."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only if its row count is under ``max_rows``; otherwise leave it to a shuffle join.

    ``known_rows`` skips the counting job when the size is already known on the driver.
    """
    n = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal; a bare date means midnight."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")


def clean_orders(raw: DataFrame) -> DataFrame:
    """NaN amounts become null so every sum and mean skips them."""
    return raw.withColumns(
        {
            "paid_wo_bonuses_amt": nan_to_null("paid_wo_bonuses_amt"),
            "discount_amt": nan_to_null("discount_amt"),
        }
    )


def current_store_cities(stores: DataFrame, cities: DataFrame) -> DataFrame:
    """(store_rk, city) of every current store version; repeated rows count once."""
    current = (
        stores.where(F.col("valid_to_dt") == F.lit(CURRENT_VALID_TO))
        .select("store_rk", "city_dk")
        .distinct()
    )
    city_names = cities.select("city_dk", "city").distinct()
    return current.join(city_names, "city_dk", "inner").select("store_rk", "city")


def attach_city(orders: DataFrame, stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Inner join of orders to the city of their current store; unmatched orders drop out."""
    dim = broadcast_bounded(current_store_cities(stores, cities))
    return orders.join(dim, "store_rk", "inner")


ORDER_COLUMNS = [
    "order_id", "customer_rk", "created_dttm", "paid_wo_bonuses_amt",
    "discount_amt", "promo_code", "city",
]


def orders_in_window(raw: DataFrame, start: Column, end: Column) -> DataFrame:
    """Orders with ``start <= created_dttm <= end``; null times never match."""
    return raw.where(F.col("created_dttm").between(start, end))


def load_orders_with_city(
    spark: SparkSession,
    tables_dir: str,
    load_start: dt.datetime | str = DEFAULT_LOAD_START,
    load_end: dt.datetime | str = DEFAULT_LOAD_END,
) -> DataFrame:
    """Orders in ``[load_start, load_end]`` with the city of their current store.

    The time filter sits on the raw timestamp column, so it reaches the Parquet
    scan as a pushed filter; the two dimensions are broadcast after a row count.
    """
    raw = read_table(spark, tables_dir, "raw_orders")
    stores = read_table(spark, tables_dir, "stores")
    cities = read_table(spark, tables_dir, "cities")
    windowed = orders_in_window(raw, ts_lit(load_start), ts_lit(load_end))
    return clean_orders(attach_city(windowed, stores, cities)).select(*ORDER_COLUMNS)


@dataclass(frozen=True)
class Campaign:
    """One row of ``promo_campaigns``: the parameters of a measurement."""

    campaign_id: int
    mechanic: str | None
    promo_name: str | None
    promo_code: str | None
    promo_start: dt.datetime | None
    promo_end: dt.datetime | None
    pre_period_days: int | None
    post_period_days: int | None
    pre_period_start: dt.date | None
    pre_period_end: dt.date | None
    post_period_start: dt.date | None
    post_period_end: dt.date | None

    @property
    def window_start(self) -> dt.datetime:
        """Where the pre-period before the promo opens; without days it is empty."""
        return self.promo_start - dt.timedelta(days=self.pre_period_days or 0)

    @property
    def window_end(self) -> dt.datetime:
        """Where the last of the campaign's windows closes."""
        return max(self.promo_start, self.promo_end + dt.timedelta(days=self.post_period_days or 0))


CAMPAIGN_FIELDS = [
    "campaign_id", "mechanic", "promo_name", "promo_code", "promo_start", "promo_end",
    "pre_period_days", "post_period_days", "pre_period_start", "pre_period_end",
    "post_period_start", "post_period_end",
]

# The campaign table is a small parameter list; it is collected only after its size is checked.
MAX_CAMPAIGNS = 100_000


def read_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "promo_campaigns")


def load_campaigns(spark: SparkSession, tables_dir: str, mechanic: str | None = None) -> list[Campaign]:
    """Campaign parameters as driver-side values, ordered by id."""
    df = read_campaigns(spark, tables_dir).select(*CAMPAIGN_FIELDS)
    if mechanic is not None:
        df = df.where(F.col("mechanic") == F.lit(mechanic))
    rows = df.orderBy("campaign_id").limit(MAX_CAMPAIGNS + 1).collect()
    if len(rows) > MAX_CAMPAIGNS:
        raise ValueError(f"more than {MAX_CAMPAIGNS} campaigns; measure them in batches")
    return [Campaign(**r.asDict()) for r in rows]


def load_campaign(spark: SparkSession, tables_dir: str, campaign_id: int) -> Campaign:
    rows = (
        read_campaigns(spark, tables_dir)
        .where(F.col("campaign_id") == F.lit(campaign_id))
        .select(*CAMPAIGN_FIELDS)
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError(f"campaign {campaign_id} is not in promo_campaigns")
    return Campaign(**rows[0].asDict())


def read_warehouse_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    user: str | None,
    password: str | None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 200_000,
) -> DataFrame:
    """Read a table from a PostgreSQL-protocol warehouse over JDBC, split into parallel range reads.

    Missing credentials are rejected before any connection is tried. With a
    numeric ``partition_column`` and bounds, executors read ``num_partitions``
    ranges in parallel; the result is conformed to the declared schema of
    ``name`` like a Parquet read.
    """
    if not user or not password:
        raise ValueError("warehouse user and password are required")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("user", user)
        .option("password", password)
        .option("fetchsize", str(fetch_size))
    )
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), name)
