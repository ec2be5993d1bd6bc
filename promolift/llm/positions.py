"""Running totals over a whole ordered table, without a single-task window.

Rows are range-partitioned by their order, each partition adds up its own
rows, and only one total per partition is gathered to shift them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.sinks.tables import cut_lineage


def running_totals(rows: DataFrame, order_by: list[str], size: str) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: count and ``size`` of all rows that come earlier.

    Nulls sort first. The order of rows equal in every ``order_by`` column is
    chosen once and then kept. No rows give no rows.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def local(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        count = total = 0
        for batch in batches:
            sizes = batch.column(size).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(sizes)
            columns = [
                *batch.columns,
                pa.array(np.full(len(sizes), part, np.int32)),
                pa.array(np.arange(count, count + len(sizes), dtype=np.int64)),
                pa.array(ends - sizes),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "part", "local_rows", "local_size"])
            if len(sizes):
                count, total = count + len(sizes), int(ends[-1])

    placed = cut_lineage(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(local, f"{fields}, part int, local_rows long, local_size long")
    )
    # One row per partition: bounded by the number of tasks, not of rows.
    parts = placed.groupBy("part").agg(F.count("*").alias("n"), F.sum(size).alias("size")).orderBy("part").collect()
    shifts, count, total = [], 0, 0
    for p in parts:
        shifts.append((p["part"], count, total))
        count, total = count + p["n"], total + p["size"]
    shift = rows.sparkSession.createDataFrame(shifts, "part int, rows_shift long, size_shift long")
    return placed.join(F.broadcast(shift), "part").select(
        *rows.columns,
        (F.col("local_rows") + F.col("rows_shift")).alias("rows_before"),
        (F.col("local_size") + F.col("size_shift")).alias("size_before"),
    )
