"""Orders delivered as text files instead of warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.functions.ids import nan_to_null
from promolift.sources.tables import schema_of

#: Ways in which deliveries write times; the first that fits is taken.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSS]", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "yyyy-MM-dd")

#: Quoted records: text may hold commas, line breaks and backslashes, and a quote is written twice.
QUOTED = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_time(text: Column, formats: tuple[str, ...] = TIME_FORMATS) -> Column:
    """The time that ``text`` gives in one of ``formats``, or null; a day that does not exist is no time."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats])


def read_text_orders(spark: SparkSession, path: str, formats: tuple[str, ...] = TIME_FORMATS) -> DataFrame:
    """Orders from a folder of quoted text files with a header, in the declared types of ``raw_orders``.

    Every record gives a row. Text comes back unchanged, empty text as null.
    Unreadable times are null and NaN amounts too; any other number that cannot
    be read stops the job. A quoted record may run over several lines, so a file
    is read by one task: deliver many files rather than one large one.
    """
    schema = schema_of("raw_orders")
    text = spark.read.schema(", ".join(f"{f.name} STRING" for f in schema)).options(**QUOTED).csv(path)

    def typed(name: str, kind: str) -> Column:
        if kind == "timestamp_ntz":
            return read_time(F.col(name), formats)
        value = F.when(F.col(name) != "", F.col(name))
        return nan_to_null(value.cast(kind)) if kind == "double" else value.cast(kind)

    return text.select(*[typed(f.name, f.dataType.simpleString()).alias(f.name) for f in schema])
