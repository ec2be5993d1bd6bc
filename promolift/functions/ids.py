"""Identifier clean-up as column expressions.

Customer keys arrive as text written by several upstream systems: padded with
white space, carrying a float suffix (``123.0``) or holding placeholder words
for missing values. These expressions run inside whole-stage codegen, so key
normalisation costs no Python round trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that mean "no value" once white space and the suffix are gone.
MISSING_ID_TEXTS = ["nan", "None", ""]

_OUTER_SPACE = r"^\s+|\s+$"
_FLOAT_SUFFIX = r"\.0$"
_DIGITS = r"^[0-9]+\z"


def _cleaned(c: Column | str, clean: Callable[[Column], Column]) -> Column:
    """``clean`` only for texts that are not all digits, as most keys are: one look at them instead of several replacements."""
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(text.rlike(_DIGITS), text).otherwise(clean(text))


def _strip(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, _OUTER_SPACE, ""), _FLOAT_SUFFIX, "")


def _norm(text: Column) -> Column:
    stripped = _strip(text)
    return F.when(stripped.isin(*MISSING_ID_TEXTS), F.lit(None).cast("string")).otherwise(stripped)


def strip_id(c: Column | str) -> Column:
    """Remove outer white space, then one trailing ``.0``; nulls stay null."""
    return _cleaned(c, _strip)


def norm_id(c: Column | str) -> Column:
    """``strip_id``, then map the placeholder texts to null (case kept: ``NaN`` stays)."""
    return _cleaned(c, _norm)


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes null, so that sums and means skip it as SQL does."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
