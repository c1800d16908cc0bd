"""Average spend in event-time windows on a live stream; each window comes out once, as it closes.

The watermark is exact for every message: the greatest event time that arrived before it, less
a delay. A message is dropped from the windows that the watermark had already passed. Within a
micro-batch this is ``drop_late``; from batch to batch the stream carries the greatest event
time and a table of the windows that are still open. So the result does not depend on
how the topic is split into micro-batches, as long as they come in arrival order.

Each batch stores the sums of the windows it closed and of those it leaves open. The
state is one row for each account and open window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.messages import decoded
from tidewater.functions.timecols import MICROS_PER_HOUR
from tidewater.operators.watermark import drop_late
from tidewater.plans.spend import WATERMARK_DELAY_MICROS
from tidewater.session import job_dir
from tidewater.sources.tables import read_table_stream
from tidewater.streaming.batches import NEVER, batch_before, write_batch, write_clock
from tidewater.streaming.offsets import each_once, seen_offsets

SUMS = "account_id long, window_end long, total long, n long, state string"


def in_windows(tx: DataFrame, size_micros: int, slide_micros: int) -> DataFrame:
    """One row for each transaction and window it falls in, with the window's end in epoch microseconds."""
    t = F.unix_micros("transaction_time")
    first_end = t - F.pmod(t, F.lit(slide_micros)) + F.lit(slide_micros)
    ends = F.sequence(first_end, first_end + F.lit(size_micros - slide_micros), F.lit(slide_micros))
    return tx.withColumn("window_end", F.explode(ends))


def process_window_batch(messages: DataFrame, batch_id: int, out_dir: str, size_micros: int = MICROS_PER_HOUR,
                         slide_micros: int | None = None, delay_micros: int = WATERMARK_DELAY_MICROS) -> None:
    """Add one batch of messages to the open windows and close those that the watermark has passed."""
    spark = messages.sparkSession
    slide_micros = slide_micros or size_micros
    tx = decoded(messages, keep=["timestamp"])
    before = batch_before(spark, out_dir, batch_id)
    reached = -NEVER if before is None else before[1]
    latest = tx.agg(F.max(F.unix_micros("transaction_time"))).first()[0]
    clock = reached if latest is None else max(reached, latest)

    still_open = in_windows(tx, size_micros, slide_micros).where(F.col("window_end") > reached - delay_micros)
    kept = drop_late(still_open, "transaction_time", "window_end", delay_micros, slide_micros, marks=tx)
    sums = kept.groupBy("account_id", "window_end").agg(F.sum("amount").alias("total"), F.count("amount").alias("n"))
    if before is not None:
        carried = (spark.read.schema(SUMS).parquet(f"{out_dir}/windows/batch={before[0]}")
                   .where("state = 'open'").drop("state"))
        sums = (sums.unionByName(carried).groupBy("account_id", "window_end")
                .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    state = F.when(F.col("window_end") <= clock - delay_micros, F.lit("closed")).otherwise(F.lit("open"))
    write_batch(sums.withColumn("state", state), out_dir, "windows", batch_id, "state")
    write_clock(spark, clock, out_dir, batch_id)


def start_windowed_average(messages: DataFrame, out_dir: str, checkpoint: str, size_micros: int = MICROS_PER_HOUR,
                           slide_micros: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the windows under ``out_dir`` from a stream of topic messages."""
    def run(batch: DataFrame, batch_id: int) -> None:
        process_window_batch(batch, batch_id, out_dir, size_micros, slide_micros)

    writer = (messages.writeStream.foreachBatch(each_once(run, seen_offsets(checkpoint)))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_windows(spark: SparkSession, out_dir: str, size_micros: int = MICROS_PER_HOUR,
                 with_open: bool = False) -> DataFrame:
    """The closed windows, each once; with those that the last batch left open if ``with_open``."""
    last = batch_before(spark, out_dir, NEVER)
    if last is None:
        return spark.createDataFrame([], "account_id long, log_ts timestamp, amount long")
    wanted = F.col("state") == "closed"
    if with_open:
        wanted = wanted | (F.col("batch") == last[0])
    return (spark.read.schema(f"{SUMS}, batch long").parquet(f"{out_dir}/windows").where(wanted)
            .select("account_id", F.timestamp_micros(F.col("window_end") - F.lit(size_micros)).alias("log_ts"),
                    F.expr("total div n").alias("amount")))


def tumbling_avg_spend_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly averages of the whole topic: the windows closed on the way and those open at its end.

    All files that lie there at the start are one micro-batch, since a folder of files
    need not hold the messages in the order of their arrival.
    """
    out_dir = out_dir or job_dir(spark, "tumbling_avg_spend")
    stream = read_table_stream(spark, tables_dir, "spend_messages", max_files_per_trigger=None)
    start_windowed_average(stream, out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    return read_windows(spark, out_dir, with_open=True)
