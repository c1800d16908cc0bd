"""Dropping rows that arrive after the watermark has passed their window.

A streaming watermark is "the greatest event time seen so far, minus a
delay". Replayed over a table in arrival order, a row is late for a window
ending at E when some row strictly before it had ``event - delay >= E``. So a
row's own running maximum is never needed: for each window end E it is enough
to know the earliest arrival of a row that pushes the watermark to E or past
it. A row is late for E exactly when it arrives after that one.

1. Each row's mark ``event - delay`` falls in the step bucket
   ``floor(mark / step) * step``; since window ends are multiples of the step,
   ``mark >= E`` holds exactly when the bucket is ``>= E``. Each bucket keeps
   the earliest arrival among its rows: a grouped ``min`` combined map-side,
   so no hot bucket is ever gathered into one task.
2. The same aggregation collects the distinct window ends, so the table has
   one row per step the data spans, never one per row. A suffix minimum over
   it, in descending key order, gives each window end the earliest arrival of
   any bucket at or after it.
3. Rows are joined to that table on their window end and kept when no row
   reached it, or when they arrive no later than the first one that did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def _arrival(order: list[str]):
    return F.struct(*[F.col(c) for c in order])


def first_passing_arrivals(df: DataFrame, event_col: str, end_col: str, delay_micros: int,
                           step_micros: int, order: list[str] | None = None,
                           marks: DataFrame | None = None) -> DataFrame:
    """One row per distinct window end in ``df``: ``__passed_end`` and ``__passed``,
    the arrival key (a struct of ``order``) of the earliest row whose event time
    minus ``delay_micros`` is at or past that end, or NULL when no row is.

    ``end_col`` holds window ends in epoch microseconds, each a multiple of
    ``step_micros``. The rows that move the watermark are ``marks`` (with
    ``event_col`` and ``order``), by default ``df`` itself; rows may repeat
    (one per window they fall in), since repeats do not change a minimum.
    """
    order = order or ARRIVAL_ORDER
    marks = df if marks is None else marks
    arrival = _arrival(order)
    arrival_type = marks.select(arrival.alias("a")).schema["a"].dataType
    mark = F.unix_micros(F.col(event_col)) - F.lit(delay_micros)
    bucket = mark - F.pmod(mark, F.lit(step_micros))
    # Each mark row adds its bucket, carrying its arrival; each window row adds its end.
    buckets = marks.select(bucket.alias("key"), arrival.alias("first"), F.lit(False).alias("is_end"))
    ends = df.select(F.col(end_col).alias("key"), F.lit(None).cast(arrival_type).alias("first"),
                     F.lit(True).alias("is_end"))
    keyed = (buckets.unionByName(ends)
             .groupBy("key").agg(F.min("first").alias("first"), F.max("is_end").alias("is_end")))
    # One row per key, so a bucket equal to an end counts for it.
    at_or_after = Window.orderBy(F.col("key").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (keyed.withColumn("__passed", F.min("first").over(at_or_after))
            .where(F.col("is_end"))
            .select(F.col("key").alias("__passed_end"), "__passed"))


def drop_late(df: DataFrame, event_col: str, end_col: str, delay_micros: int, step_micros: int,
              order: list[str] | None = None, marks: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose window, ending at ``end_col`` (epoch micros, a multiple
    of ``step_micros``), was still open when they arrived in ``order``.

    A row is dropped when a row strictly before it had ``event - delay >= end``.
    When ``df`` holds one row per (message, window), pass the messages as
    ``marks`` so each message moves the watermark through one row, not one per
    window. The lookup table has one row per window end, so its size follows
    the time span; adaptive execution broadcasts it when it is small and
    otherwise joins on the end with skew splitting.
    """
    order = order or ARRIVAL_ORDER
    passed = first_passing_arrivals(df, event_col, end_col, delay_micros, step_micros, order, marks)
    joined = df.join(passed, df[end_col] == passed["__passed_end"], "left")
    on_time = joined.where(passed["__passed"].isNull() | (_arrival(order) <= passed["__passed"]))
    return on_time.drop(passed["__passed_end"], passed["__passed"])
