"""The live spend report: topic -> decoded transactions -> keyed hourly totals.

Each micro-batch (in ``foreachBatch``):

1. takes one row per coordinate (the stream drops copies, also across
   batches; see ``start_spend_report``);
2. writes undecodable messages to ``quarantine/batch=<id>`` (overwritten on a
   replay, so a repeated batch leaves one copy);
3. sums decoded amounts per (account, UTC hour) and adds them to the
   ``spend_report`` table, rewriting only the days the batch touches.

Each stored row remembers the last batch that changed it, and a batch is only
added to rows it has not changed yet, so a batch delivered twice, or replayed
after a crash between partitions, counts once. The table itself is the state:
no hour is ever closed, so a late message revises its hour (as the report is
defined), and the state is the size of the report, not of the input.

The stream declares a 5-second event-time watermark on ``transaction_time``;
it drops nothing here (the report never closes an hour) but is published in
the query's progress so consumers can tell how far the report is complete.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.messages import COORDINATES, one_per_coordinate, with_payload
from tidewater.functions.timecols import utc_date, utc_hour
from tidewater.session import job_dir
from tidewater.sources.tables import read_table_stream
from tidewater.streaming.offsets import each_once, seen_offsets
from tidewater.streaming.upsert import add_measures, read_or_empty, upsert_partitions

REPORT_KEYS = ["account_id", "log_ts"]


def process_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                  unique: bool = False) -> None:
    """One micro-batch of decoded-or-not messages (column ``tx``) into quarantine and report.

    With ``unique`` the caller guarantees one row per coordinate and has persisted
    the batch. Otherwise copies are dropped here and the batch, which several
    writes use, is persisted (memory, then disk) for the duration of the call.
    """
    msgs = batch if unique else one_per_coordinate(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = msgs.where(F.col("tx").isNull()).select(*COORDINATES, "key", "value", "timestamp")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        sums = (msgs.where(F.col("tx").isNotNull())
                .select(F.col("tx.account_id").alias("account_id"),
                        utc_hour("tx.transaction_time").alias("log_ts"), F.col("tx.amount").alias("amount"))
                .groupBy(*REPORT_KEYS).agg(F.sum("amount").alias("amount"))
                .withColumn("last_batch", F.lit(batch_id).cast("bigint"))
                .withColumn("day", utc_date("log_ts")))
        upsert_partitions(sums, table_path, REPORT_KEYS, ["day"],
                          combine=add_measures(REPORT_KEYS, ["amount"], batch_id))
    finally:
        if not unique:
            msgs.unpersist()


def start_spend_report(messages: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the report on a streaming DataFrame of topic messages.

    Copies of a message may arrive in different micro-batches. The offsets taken so
    far are kept as ranges beside the checkpoint, so each message counts once.
    """
    watermarked = (with_payload(messages)
                   .withColumn("transaction_time", F.col("tx.transaction_time"))
                   .withWatermark("transaction_time", "5 seconds"))

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, table_path, quarantine_path, unique=True)

    writer = (watermarked.writeStream.foreachBatch(each_once(run, seen_offsets(checkpoint)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_report(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, "account_id long, log_ts timestamp, amount long")


def spend_report_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the report over the messages table as a stream until caught up; return the table."""
    out_dir = out_dir or job_dir(spark, "spend_report")
    query = start_spend_report(read_table_stream(spark, tables_dir, "spend_messages"),
                               f"{out_dir}/spend_report", f"{out_dir}/quarantine",
                               f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return read_report(spark, f"{out_dir}/spend_report")
