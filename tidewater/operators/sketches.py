"""Mergeable distinct-count sketches (HyperLogLog) and aggregate states.

Sketches are built with ``hll_sketch_agg`` (partial aggregation merges them
map-side), stored as binary columns, merged later with ``hll_union_agg`` and
read with ``hll_sketch_estimate``. With 2^13 registers the standard error is
about 1.2%. Stored sketches are independent of how the input was split, so
daily or per-batch states merge to the same estimate as one pass would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 13


def sketch(col: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate: serialized HyperLogLog sketch of the non-NULL values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def estimate(sketch_col: Column | str) -> Column:
    return F.hll_sketch_estimate(sketch_col)


def merged_estimate(sketch_col: Column | str) -> Column:
    """Aggregate: estimate of the union of stored sketches."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))


def approx_distinct(df: DataFrame, column: str, lg_k: int = DEFAULT_LG_K,
                    name: str = "approx_distinct") -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``column``."""
    return df.agg(estimate(sketch(column, lg_k)).alias(name))


def daily_sketches(df: DataFrame, day: str, value: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One row per day: ``(day, sketch)``."""
    return df.groupBy(day).agg(sketch(value, lg_k).alias("sketch"))


def trailing_uniques(sketches: DataFrame, day: str, as_of: dt.date, days: int = 7,
                     name: str = "uniques") -> DataFrame:
    """Merge the sketches of ``as_of - days`` .. ``as_of`` (both included) into one estimate."""
    lo = as_of - dt.timedelta(days=days)
    window = sketches.where((F.col(day) >= F.lit(lo)) & (F.col(day) <= F.lit(as_of)))
    return window.agg(merged_estimate("sketch").alias(name))


def states(base: DataFrame, group: list[Column | str], code: str, value: str,
           lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Aggregate states per ``group``: a distinct-code sketch and a plain sum."""
    return base.groupBy(*group).agg(sketch(code, lg_k).alias("code_sketch"),
                                    F.sum(value).alias("value_sum"))


def merge_states(stored: DataFrame, group: list[str]) -> DataFrame:
    """Merge stored states to ``group``: estimated distinct codes and the exact sum (0 if none)."""
    return stored.groupBy(*group).agg(
        F.coalesce(merged_estimate("code_sketch"), F.lit(0)).alias("code_uniques"),
        F.coalesce(F.sum("value_sum"), F.lit(0)).cast("bigint").alias("v1_sum"))
