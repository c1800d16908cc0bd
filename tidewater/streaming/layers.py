"""Streaming forms of the lookup join and the retry loop.

Lookup join (``process_lookup_batch``): each micro-batch of transactions is
looked up once against the dimension versions in force at message time; hits
go to ``joined/batch=<id>``, misses to ``retry/batch=<id>``.

Retry loop (``process_retry_batch``): a streaming plan cannot loop, so
transactions still waiting for their account live in a pending table that the
next batch reads. The loop keeps a stream clock, the greatest message time
seen. Attempt i of a transaction is due once the clock reaches message time +
i x interval; a due attempt succeeds if a version of the account existed at
that attempt's time. Each batch writes, under its own batch id,

- ``joined/``: transactions whose first successful attempt is due, with the
  attempt number and the matched segment;
- ``dead_letter/``: transactions whose six attempts (one plus five retries)
  are all due and failed, for offline repair;
- ``pending/`` and ``clock/``: everything else, and the clock.

Outputs are overwritten per batch id, so a replayed batch leaves one copy, and a
restarted query resumes from the pending table of the last finished batch.
``drain`` settles what is still pending once the input has ended. The pending
table only holds transactions younger than the retry horizon (50 minutes by
default), so its size follows the arrival rate, not the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.messages import decoded
from tidewater.functions.timecols import utc_date
from tidewater.operators.asof import asof_lookup
from tidewater.plans.layers import (LAYER_COLUMNS, MAX_RETRIES, RETRY_INTERVAL_MICROS, account_versions,
                                    layer_aggregate, lookup_join)
from tidewater.session import job_dir
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming.batches import NEVER, batch_before, write_batch, write_clock
from tidewater.streaming.offsets import each_once, seen_offsets
from tidewater.streaming.upsert import add_measures, read_if_exists, read_or_empty, upsert_partitions

TX_COLUMNS = ["topic", "partition", "offset", "account_id", "amount", "transaction_time", "timestamp"]
RESULT_COLUMNS = ["topic", "partition", "offset", "account_id", "amount", "transaction_time",
                  "status", "attempts", "segment"]
SPEED_KEYS = ["log_ts", "segment"]
# Stream batches are numbered in steps, so drains between them have ids of their own.
BATCH_STEP = 1 << 20


def process_lookup_batch(tx: DataFrame, batch_id: int, versions: DataFrame, out_dir: str) -> None:
    """Route one batch of transactions (with arrival ``timestamp``) to joined and retry outputs."""
    looked = lookup_join(tx, versions)
    write_batch(looked.where(F.col("route") == "joined"), out_dir, "joined", batch_id)
    write_batch(looked.where(F.col("route") == "retry"), out_dir, "retry", batch_id)


def process_speed_batch(joined: DataFrame, batch_id: int, table_path: str) -> None:
    """Add one batch of joined transactions to the speed table (spend per UTC hour and segment).

    Rows are keyed on (log_ts, segment) and partitioned by UTC day (a day holds
    24 x segments rows, so finer partitions would only add files); only
    touched days are rewritten, and a replayed batch is not added twice.
    """
    rows = (layer_aggregate(joined).withColumn("day", utc_date("log_ts"))
            .withColumn("last_batch", F.lit(batch_id).cast("bigint")))
    upsert_partitions(rows, table_path, SPEED_KEYS, ["day"],
                      combine=add_measures(SPEED_KEYS, ["txn_count", "amount"], batch_id))


def read_speed_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, "log_ts timestamp, segment string, txn_count long, amount long")


def process_retry_batch(new_tx: DataFrame, batch_id: int, changes: DataFrame, out_dir: str,
                        interval_micros: int = RETRY_INTERVAL_MICROS,
                        max_retries: int = MAX_RETRIES, clock_micros: int | None = None,
                        speed_path: str | None = None) -> None:
    """Advance the retry loop by one batch of new transactions (``TX_COLUMNS``).

    With ``speed_path``, the transactions joined in this batch also feed the
    speed table. ``clock_micros`` overrides the stream clock for this batch only.
    """
    spark = new_tx.sparkSession
    before = batch_before(spark, out_dir, batch_id)
    pending = None if before is None else spark.read.parquet(f"{out_dir}/pending/batch={before[0]}")
    batch_max = new_tx.select(F.max(F.unix_micros("timestamp"))).first()[0]
    seen = max(v for v in (before and before[1], batch_max, -NEVER) if v is not None)
    now = seen if clock_micros is None else clock_micros

    fresh = new_tx.select(*TX_COLUMNS).withColumn("next_attempt", F.lit(0))
    work = fresh if pending is None else fresh.unionByName(pending.select(*TX_COLUMNS, "next_attempt"))
    firsts = changes.groupBy("account_id").agg(F.unix_micros(F.min("updated_at")).alias("__first"))
    t = F.unix_micros("timestamp")
    gap = F.col("__first") - t
    needed = (F.when(F.col("__first").isNull(), F.lit(NEVER))
              .when(gap <= 0, F.lit(0))
              .otherwise(F.ceil(gap / F.lit(interval_micros))))
    due = F.least(F.floor((F.lit(now) - t) / F.lit(interval_micros)), F.lit(max_retries))
    staged = (work.join(firsts, "account_id", "left")
              .withColumn("__needed", needed).withColumn("__due", due)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        _settle(staged, batch_id, changes, out_dir, interval_micros, max_retries, speed_path)
    finally:
        staged.unpersist()
    write_clock(spark, seen, out_dir, batch_id)


def _settle(staged: DataFrame, batch_id: int, changes: DataFrame, out_dir: str,
            interval_micros: int, max_retries: int, speed_path: str | None) -> None:
    """Write this batch's joined, dead-letter and still-pending transactions."""
    spark = staged.sparkSession
    t = F.unix_micros("timestamp")
    succeeds = (F.col("__needed") <= max_retries) & (F.col("__needed") <= F.col("__due"))
    probe = F.timestamp_micros(t + F.col("__needed") * F.lit(interval_micros))
    matched = asof_lookup(staged.where(succeeds), account_versions(changes), "account_id", probe,
                          "updated_at", how="inner")
    write_batch(matched.select(*TX_COLUMNS[:-1], F.lit("joined").alias("status"),
                               F.col("__needed").cast("int").alias("attempts"), "segment"),
                out_dir, "joined", batch_id)
    if speed_path:
        process_speed_batch(spark.read.parquet(f"{out_dir}/joined/batch={batch_id}"), batch_id, speed_path)
    dead = staged.where(~succeeds & (F.col("__due") >= max_retries))
    write_batch(dead.select(*TX_COLUMNS[:-1], F.lit("dead_letter").alias("status"),
                            F.lit(max_retries + 1).alias("attempts"), F.lit(None).cast("string").alias("segment")),
                out_dir, "dead_letter", batch_id)
    waiting = staged.where(~succeeds & (F.col("__due") < max_retries))
    write_batch(waiting.select(*TX_COLUMNS, (F.col("__due") + 1).cast("int").alias("next_attempt")),
                out_dir, "pending", batch_id)


def drain(spark: SparkSession, changes: DataFrame, out_dir: str, batch_id: int,
          interval_micros: int = RETRY_INTERVAL_MICROS, max_retries: int = MAX_RETRIES,
          speed_path: str | None = None) -> None:
    """Settle every pending transaction once the input has ended (all attempts become due)."""
    empty = spark.createDataFrame([], "topic string, partition int, offset long, account_id long, "
                                      "amount long, transaction_time timestamp, timestamp timestamp")
    process_retry_batch(empty, batch_id, changes, out_dir, interval_micros, max_retries,
                        clock_micros=NEVER, speed_path=speed_path)


def retry_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every settled transaction: the joined and dead-letter tables together."""
    joined = spark.read.parquet(f"{out_dir}/joined").select(*RESULT_COLUMNS)
    dead = read_if_exists(spark, f"{out_dir}/dead_letter")
    return joined if dead is None else joined.unionByName(dead.select(*RESULT_COLUMNS))


def start_retry_loop(messages: DataFrame, changes: DataFrame | Callable[[], DataFrame], out_dir: str,
                     checkpoint: str, available_now: bool = True, speed_path: str | None = None) -> StreamingQuery:
    """Run the retry loop (and optionally the speed table) on a stream of topic messages.

    ``changes`` is the account log, or a function that is called for every batch and
    returns the log as it is then, so that versions added while the loop runs are seen.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        tx = decoded(batch, keep=["timestamp"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            log = changes() if callable(changes) else changes
            process_retry_batch(tx, batch_id * BATCH_STEP, log, out_dir, speed_path=speed_path)
        finally:
            tx.unpersist()

    writer = (messages.writeStream.foreachBatch(each_once(run, seen_offsets(checkpoint)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def last_batch_id(spark: SparkSession, out_dir: str) -> int:
    clock = read_if_exists(spark, f"{out_dir}/clock")
    return -1 if clock is None else int(clock.select(F.max("batch")).first()[0])


def retry_join_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the retry loop over the messages table as a stream, drain it, return joined and dead letters."""
    out_dir = out_dir or job_dir(spark, "retry_join")
    changes = read_table(spark, tables_dir, "account_changes")
    query = start_retry_loop(read_table_stream(spark, tables_dir, "spend_messages"), changes,
                             out_dir, f"{out_dir}/_checkpoint")
    query.awaitTermination()
    drain(spark, changes, out_dir, last_batch_id(spark, out_dir) + 1)
    return retry_results(spark, out_dir)


def speed_table_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the retry loop with per-batch speed-table upserts over the messages stream; return the table."""
    out_dir = out_dir or job_dir(spark, "speed_layer")
    changes = read_table(spark, tables_dir, "account_changes")
    speed = f"{out_dir}/speed_table"
    query = start_retry_loop(read_table_stream(spark, tables_dir, "spend_messages"), changes,
                             out_dir, f"{out_dir}/_checkpoint", speed_path=speed)
    query.awaitTermination()
    drain(spark, changes, out_dir, last_batch_id(spark, out_dir) + 1, speed_path=speed)
    return read_speed_table(spark, speed)
