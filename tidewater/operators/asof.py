"""As-of lookup: join each fact to the dimension version in force at a given time.

Versions become validity intervals ``[valid_from, valid_to)`` with one
window over the dimension log (per key, which holds few versions); facts then
join on the key plus an interval condition, so each fact matches at most one
version and nothing fans out. The join is an equi-join on the key: Spark
broadcasts the intervals when their measured size is under the broadcast
threshold and otherwise sort-merges, with adaptive skew splitting for hot keys
on the fact side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def version_intervals(changes: DataFrame, key: str, ts: str, prefer: list[str]) -> DataFrame:
    """One version per (key, ts) with ``valid_to`` (next version's time) and ``is_first``.

    Several rows with the same key and time collapse to the greatest
    ``struct(prefer...)`` (NULLs lowest), which also makes exact copies one row.
    """
    best = (changes.groupBy(key, ts).agg(F.max(F.struct(*prefer)).alias("__v"))
            .select(key, ts, *[F.col(f"__v.{c}").alias(c) for c in prefer]))
    order = Window.partitionBy(key).orderBy(ts)
    return (best.withColumn("valid_to", F.lead(ts).over(order))
            .withColumn("is_first", F.row_number().over(order) == 1))


def asof_lookup(facts: DataFrame, intervals: DataFrame, key: str, at: Column | str, ts: str,
                how: str = "left", before_first: bool = False,
                matched: str = "matched") -> DataFrame:
    """Facts joined to the version whose interval contains ``at``.

    With ``before_first`` a fact earlier than every version takes the first
    one. Adds the version columns (not the key again) and a boolean ``matched``.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    f = facts.withColumn("__at", at_col)
    version_cols = [c for c in intervals.columns if c != key]
    v = intervals.select(F.col(key).alias("__key"), *version_cols)
    starts = F.col(ts) <= F.col("__at")
    if before_first:
        starts = starts | F.col("is_first")
    cond = ((F.col(key) == F.col("__key")) & starts
            & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to"))))
    joined = f.join(v, cond, how)
    return (joined.withColumn(matched, F.col("__key").isNotNull())
            .drop("__key", "__at", "valid_to", "is_first"))
