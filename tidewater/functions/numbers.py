"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int = 5) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Division runs in decimal arithmetic, so a quotient that ends exactly in 5
    rounds up as written rather than by its nearest binary double. A zero
    denominator gives NULL.
    """
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), places).cast("double")


def plain_decimal_text(col: Column) -> Column:
    """A double as plain decimal text, trailing zeros removed (one fractional digit kept, as in ``1.0``).

    Exporters use it so small ratios read back as ``0.0005`` rather than
    ``5.0E-4``. Values that 18 decimal places cannot hold exactly keep Spark's own text.
    """
    fixed = col.try_cast("decimal(38,18)")
    fixed = F.when(fixed.cast("double") == col.cast("double"), fixed).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1"), r"\.$", ".0")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(trimmed, col.cast("string")))
