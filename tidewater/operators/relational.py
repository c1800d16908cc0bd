"""General relational operators: top-k, most active key, set difference and ordinals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order``; planned as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def most_active_key(df: DataFrame, key: str) -> DataFrame:
    """The key with the most rows (ties to the lowest key) and its row count ``cnt``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.col("cnt").desc(), F.col(key).asc()], 1)


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right``; NULLs compare equal (SQL ``EXCEPT``)."""
    return left.subtract(right)


def with_ordinal(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in a total order.

    A global ``row_number`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted by ``order``; each row's position in
    its partition comes from ``monotonically_increasing_id`` (partition id in
    the upper bits, position in the lower 33), the sorted data is checkpointed
    so both uses see the same partitions, and a per-partition offset table
    (one row per partition) supplies the prefix counts.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order)
                 .withColumn("__mid", F.monotonically_increasing_id())
                 .withColumn("__part", F.shiftright(F.col("__mid"), 33))
                 .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
                 .checkpoint(eager=True))
    sizes = sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    return (sorted_df.join(F.broadcast(offsets), "__part")
            .withColumn(name, F.col("__offset") + F.col("__pos") + 1)
            .drop("__mid", "__part", "__pos", "__offset"))
