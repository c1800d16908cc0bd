"""State that a stream hands from one micro-batch to the next, stored under each batch's id.

A batch reads what the last finished batch before it left and writes its own folders, so a
batch that is delivered again starts from the same state and leaves one copy. Every batch
writes its clock last: a batch with a clock is finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.upsert import read_if_exists

NEVER = 2 ** 62


def batch_before(spark: SparkSession, out_dir: str, batch_id: int) -> tuple[int, int] | None:
    """Id and clock of the last finished batch before ``batch_id``."""
    clocks = read_if_exists(spark, f"{out_dir}/clock")
    if clocks is None:
        return None
    last = clocks.where(F.col("batch") < batch_id).orderBy(F.desc("batch")).first()
    return None if last is None else (last["batch"], last["now"])


def write_batch(df: DataFrame, out_dir: str, name: str, batch_id: int, *partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{out_dir}/{name}/batch={batch_id}")


def write_clock(spark: SparkSession, now: int, out_dir: str, batch_id: int) -> None:
    write_batch(spark.createDataFrame([(now,)], "now long"), out_dir, "clock", batch_id)
