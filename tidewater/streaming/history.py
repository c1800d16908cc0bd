"""The full history of every account, kept from the change log while it streams in.

Each version is valid from its own time until the account's next one. Versions may arrive
in any order: one that falls between two others ends the earlier range and begins its own.

The table is stored in buckets of accounts. A micro-batch reads the latest state of the
buckets it touches and writes them anew under its own id, so a reader always finds a
whole bucket, and a batch that is delivered again starts from the same state and writes
the same rows. Buckets of earlier batches stay until the owner of the table removes them.
A running join that reads the history per batch sees new versions in its next batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.asof import version_intervals
from tidewater.plans.layers import PREFER
from tidewater.session import job_dir
from tidewater.sources.tables import ACCOUNT_CHANGE_SCHEMA, read_table_stream
from tidewater.streaming.upsert import read_if_exists

N_BUCKETS = 64
DETAILS = ["account_name", "segment", "home_city", "credit_limit"]
HISTORY_COLUMNS = ["account_id", *DETAILS, "valid_from", "valid_to", "is_current"]


def _latest_buckets(table: DataFrame, before: int | None = None) -> DataFrame:
    """Rows of each bucket's latest batch, or of the latest one before ``before``."""
    if before is not None:
        table = table.where(F.col("batch") < before)
    latest = table.groupBy("bucket").agg(F.max("batch").alias("batch"))
    return table.join(latest, ["bucket", "batch"], "left_semi")


def process_history_batch(changes: DataFrame, batch_id: int, table_path: str) -> None:
    """Fold one batch of account versions into the history."""
    spark = changes.sparkSession
    columns = ACCOUNT_CHANGE_SCHEMA.names
    new = changes.select(*columns).withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(N_BUCKETS)).cast("int"))
    stored = read_if_exists(spark, table_path)
    if stored is not None:
        known = _latest_buckets(stored, batch_id).withColumnRenamed("valid_from", "updated_at")
        touched = new.select("bucket").distinct()
        new = new.unionByName(known.join(F.broadcast(touched), "bucket", "left_semi").select(*new.columns))
    ranges = version_intervals(new, "account_id", "updated_at", PREFER)
    (ranges.select("account_id", *DETAILS, F.col("updated_at").alias("valid_from"), "valid_to",
                   F.col("valid_to").isNull().alias("is_current"),
                   F.pmod(F.xxhash64("account_id"), F.lit(N_BUCKETS)).cast("int").alias("bucket"),
                   F.lit(batch_id).cast("long").alias("batch"))
     .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch").parquet(table_path))


def start_account_history(changes: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the history at ``table_path`` from a stream of account versions; each table has one checkpoint."""
    writer = (changes.writeStream.foreachBatch(lambda df, bid: process_history_batch(df, bid, table_path))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Every version of every account with its validity range; no rows before the first batch."""
    table = read_if_exists(spark, table_path)
    if table is None:
        kinds = {f.name: f.dataType.simpleString() for f in ACCOUNT_CHANGE_SCHEMA}
        return spark.createDataFrame([], ", ".join(
            ["account_id long", *[f"{c} {kinds[c]}" for c in DETAILS], "valid_from timestamp", "valid_to timestamp",
             "is_current boolean"]))
    return _latest_buckets(table).select(*HISTORY_COLUMNS)


def history_log(spark: SparkSession, table_path: str) -> Callable[[], DataFrame]:
    """The history as a change log that is read again at every call, for joins that run while it grows."""
    return lambda: read_history(spark, table_path).select(
        "account_id", *DETAILS, F.col("valid_from").alias("updated_at"))


def account_history_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the account log into a history table until caught up; return the table."""
    out_dir = out_dir or job_dir(spark, "account_history")
    start_account_history(read_table_stream(spark, tables_dir, "account_changes"), f"{out_dir}/table",
                          f"{out_dir}/_checkpoint").awaitTermination()
    return read_history(spark, f"{out_dir}/table")


ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (account_id, updated_at) * FROM account_changes
           ORDER BY account_id, updated_at, credit_limit DESC NULLS LAST, account_name DESC NULLS LAST,
                    segment DESC NULLS LAST, home_city DESC NULLS LAST)
SELECT account_id, account_name, segment, home_city, credit_limit, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY account_id ORDER BY updated_at)
"""
