"""Taking every message of a topic once, with state that grows with the gaps and not with the messages.

A message may be delivered again, also in a later micro-batch. What a job has taken is kept as
ranges of offsets for each topic and partition. Offsets are handed out without gaps, so the
ranges grow together: a partition read to its end is one range, however long it is.

A micro-batch is compared with the ranges block by block (``BLOCK`` offsets), so neither a busy
partition nor one with many gaps falls to a single task. Messages and ranges of a block are sorted
together and passed once, so the work follows their number also where a batch takes only scattered
offsets. Rows without an offset are told apart within a micro-batch only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.messages import one_per_coordinate
from tidewater.streaming.upsert import read_if_exists

BLOCK = 1 << 16
SOURCE = ["topic", "partition"]


def _block(offset: str):
    return F.floor(F.col(offset) / F.lit(BLOCK))


def _runs(messages: DataFrame) -> DataFrame:
    """The messages' offsets as gapless runs, each within one block."""
    in_block = Window.partitionBy(*SOURCE, "block").orderBy("offset")
    return (messages.where(F.col("offset").isNotNull()).select(*SOURCE, "offset")
            .withColumn("block", _block("offset"))
            .withColumn("run", F.col("offset") - F.dense_rank().over(in_block))
            .groupBy(*SOURCE, "block", "run").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
            .select(*SOURCE, "low", "high"))


def _joined(ranges: DataFrame, within: Column) -> DataFrame:
    """Ranges that touch or overlap, joined into one where they have the same value of ``within``."""
    order = Window.partitionBy(*SOURCE, "within").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("within", within).withColumn("starts", starts)
            .withColumn("group", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*SOURCE, "within", "group").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .drop("within", "group"))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges without common offsets; those that touch are joined into one.

    They are joined within each block first. Only ranges that reach an edge of their block can
    go on in the next one, so few are left to be joined for a whole partition of the topic.
    """
    second, last = (_block("low") + 1) * F.lit(BLOCK), _block("high") * F.lit(BLOCK)
    pieces = F.array(*[F.struct(low.alias("low"), high.alias("high")) for low, high in (
        (F.col("low"), F.least("high", second - 1)), (second, last - 1), (F.greatest(second, last), F.col("high")))])
    cut = ranges.select(*SOURCE, F.inline(F.filter(pieces, lambda p: p["low"] <= p["high"])))
    at_edge = (F.pmod("low", F.lit(BLOCK)) == 0) | (F.pmod(F.col("high") + 1, F.lit(BLOCK)) == 0)
    return _joined(_joined(cut, _block("low")), F.when(~at_edge, _block("low")))


def last_taken(spark: SparkSession, seen_path: str, before: int | None = None) -> int | None:
    """The last batch that was taken whole, or the last one before ``before``.

    Found by the names of the folders; no ranges are read but the first of that batch, since one
    without ranges does not count.
    """
    seen = read_if_exists(spark, seen_path)
    if seen is None:
        return None
    batches = {int(f.rsplit("/batch=", 1)[1].split("/")[0]) for f in seen.inputFiles()}
    earlier = sorted((b for b in batches if before is None or b < before), reverse=True)
    return next((b for b in earlier if not seen.where(F.col("batch") == b).isEmpty()), None)


def unseen(messages: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """One row for each message whose offset is in none of the ranges."""
    new = one_per_coordinate(messages)
    if ranges is None:
        return new
    first, last = _block("low"), _block("high")
    batch = (messages.groupBy(*[F.col(c).alias(f"new_{c}") for c in SOURCE])
             .agg(F.min(_block("offset")).alias("from"), F.max(_block("offset")).alias("to")))
    same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in SOURCE]
    known = (ranges.join(F.broadcast(batch), [*same, first <= F.col("to"), last >= F.col("from")])
             .select(*SOURCE, "low", "high",
                     F.explode(F.sequence(F.greatest(first, "from"), F.least(last, "to"))).alias("block")))
    # A range stands before the message at its first offset. Rows without an offset are spread by their content.
    rows = new.withColumn("block", F.coalesce(_block("offset"), F.xxhash64(*new.columns))).withColumn("at", F.col("offset"))
    rows = rows.unionByName(known.withColumnRenamed("low", "at"), allowMissingColumns=True)
    so_far = (Window.partitionBy(*SOURCE, "block").orderBy("at", F.col("high").desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, 0))
    taken = F.coalesce(F.max("high").over(so_far) >= F.col("at"), F.lit(False))
    return rows.withColumn("taken", taken).where(F.col("high").isNull() & ~F.col("taken")).select(*new.columns)


def each_once(process: Callable[[DataFrame, int], None], seen_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives every message to ``process`` once.

    The ranges are written after ``process`` has returned. A batch that is delivered again
    before that is processed again from the same ranges; one that was taken whole is left out.
    ``process`` gets its messages persisted.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = last_taken(spark, seen_path, batch_id + 1)
        if before == batch_id:
            return
        ranges = None if before is None else spark.read.parquet(f"{seen_path}/batch={before}")
        fresh = unseen(batch, ranges).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            process(fresh, batch_id)
            runs = _runs(fresh)
            merged = merge_ranges(runs if ranges is None else runs.unionByName(ranges))
            merged.write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        finally:
            fresh.unpersist()
    return run


def seen_offsets(checkpoint: str) -> str:
    """Where a query keeps its ranges: with the checkpoint, which numbers its batches."""
    return f"{checkpoint.rstrip('/')}/seen-offsets"
