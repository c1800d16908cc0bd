"""What the retry loop leaves behind: transactions that wait, and dead letters to repair.

A transaction whose account is unknown waits in a pending table and is tried again at
fixed intervals. These jobs replay the topic by the same rule, to see what waited at a
given time, and to settle what the loop gave up on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timecols import utc_date, utc_floor
from tidewater.operators.asof import asof_lookup
from tidewater.plans import spend
from tidewater.plans.layers import MAX_RETRIES, RETRY_INTERVAL_MICROS, account_versions, with_attempts
from tidewater.session import job_dir
from tidewater.sources.tables import read_table

TRANSACTION = ["topic", "partition", "offset", "account_id", "amount", "transaction_time"]
PENDING_COLUMNS = ["snapshot_time", *TRANSACTION, "attempts", "next_attempt_at"]
REPAIR_COLUMNS = [*TRANSACTION, "status", "segment", "home_city", "version_at"]


def pending_snapshots(tx: DataFrame, changes: DataFrame, interval_micros: int = RETRY_INTERVAL_MICROS,
                      max_retries: int = MAX_RETRIES) -> DataFrame:
    """The pending table after every micro-batch of a replay in arrival order.

    Micro-batches end at whole multiples of the interval. Each completes the attempts due
    before its end: one for a message that arrived in it, and one more for everything that
    the batch before left pending. So after the k-th batch from its arrival on, a
    transaction has made k attempts, and it waits there if none of them found its account.
    That gives every snapshot in one pass, instead of a job for each interval of the history.
    """
    step = F.lit(interval_micros).cast("long")
    arrived = F.unix_micros(utc_floor("timestamp", interval_micros))
    return (with_attempts(tx, changes, interval_micros, max_retries).where("attempts > 0")
            .withColumn("attempts", F.explode(F.sequence(F.lit(1), F.least("attempts", F.lit(max_retries)))))
            .withColumn("snapshot_time", F.timestamp_micros(arrived + F.col("attempts") * step))
            .withColumn("next_attempt_at", F.timestamp_micros(F.unix_micros("timestamp") + F.col("attempts") * step))
            .select(*PENDING_COLUMNS))


def repaired(dead: DataFrame, changes: DataFrame) -> DataFrame:
    """Dead letters joined with the complete account log.

    Each takes its account's version at transaction time, or the first one if it is
    earlier than all; ``status`` is ``unmatched`` if the account has no version at all.
    """
    found = asof_lookup(dead.select(*TRANSACTION), account_versions(changes), "account_id", "transaction_time",
                        "updated_at", before_first=True)
    return (found.withColumn("status", F.when(F.col("matched"), "repaired").otherwise("unmatched"))
            .withColumnRenamed("updated_at", "version_at").select(*REPAIR_COLUMNS))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return spend.transactions(spark, tables_dir, keep=["timestamp"]), read_table(spark, tables_dir, "account_changes")


def retry_pending_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the pending table of every micro-batch, by the day of the snapshot, and return all of them."""
    out_dir = out_dir or job_dir(spark, "retry_pending")
    waiting = pending_snapshots(*_inputs(spark, tables_dir)).withColumn("day", utc_date("snapshot_time"))
    waiting.hint("rebalance", "day").write.partitionBy("day").parquet(out_dir)
    return spark.read.schema(waiting.schema).parquet(out_dir).drop("day")


def dead_letter_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair what the retry loop gave up on; repaired and unmatched transactions are stored apart."""
    out_dir = out_dir or job_dir(spark, "dead_letter_repair")
    tx, changes = _inputs(spark, tables_dir)
    result = repaired(with_attempts(tx, changes).where(F.col("attempts") > MAX_RETRIES), changes)
    result.write.partitionBy("status").parquet(out_dir)
    return spark.read.schema(result.schema).parquet(out_dir).select(*REPAIR_COLUMNS)
