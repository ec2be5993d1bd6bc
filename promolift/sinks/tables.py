"""Written tables in the cluster's shared folder.

Jobs persist intermediate and final tables as Parquet under the folder named
by ``spark.checkpoint.dir`` (shared storage on a cluster). Writing and reading
back cuts the lineage, so a lost executor recomputes from the written files
instead of from the raw orders. Each write goes to a fresh run folder, so no
job ever deletes or overwrites files it did not create in the same run.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

LIBRARY_FOLDER = "promolift"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_table_path(spark: SparkSession, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{LIBRARY_FOLDER}/{name}/run={stamp}-{uuid.uuid4().hex[:12]}"


_changing = threading.Lock()
#: For each setting that is changed meanwhile: what it was before, once for every job that needs the change.
_changed: dict[str, list[str]] = {}


@contextmanager
def _meanwhile(spark: SparkSession, setting: str, value: str, default: str) -> Iterator[None]:
    """Change a setting for a while. Jobs in several threads share it; the last one puts it back."""
    with _changing:
        before = _changed.setdefault(setting, [])
        before.append(before[0] if before else spark.conf.get(setting, default))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _changing:
            was = before.pop()
            if not before:
                spark.conf.set(setting, was)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Drop a query's shuffle files as soon as its result is written, not when the driver collects garbage.

    The written result replaces them. Should a query run again all the same,
    Spark makes its shuffle files anew.
    """
    return _meanwhile(spark, FREE_SHUFFLES, "true", "false")


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet into a new run folder and return the table read back."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(spark):
        writer.parquet(target)
    out = spark.read.schema(df.schema).parquet(target)
    return out.select(*df.columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        # The setting is read when a DataFrame is made, hence the new one.
        return df.select("*").checkpoint(eager=True)


def partitioned(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """As ``cut_lineage``, dealt by ``keys`` into ``parts`` partitions, where joins by these keys leave the rows.

    Spark forgets how a checkpoint is partitioned if its plan was adaptive.
    """
    with _meanwhile(df.sparkSession, "spark.sql.adaptive.enabled", "false", "true"):
        return cut_lineage(df.repartition(parts, *keys))
