"""Result labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def significance(ci_lower: Column | str, ci_upper: Column | str) -> Column:
    """Label a 95% interval: 'positive', 'negative', 'not_significant' or 'unavailable'."""
    lo = F.col(ci_lower) if isinstance(ci_lower, str) else ci_lower
    hi = F.col(ci_upper) if isinstance(ci_upper, str) else ci_upper
    return (
        F.when(lo.isNull() | hi.isNull(), F.lit("unavailable"))
        .when(lo > 0, F.lit("positive"))
        .when(hi < 0, F.lit("negative"))
        .otherwise(F.lit("not_significant"))
    )
