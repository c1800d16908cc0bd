"""The account dimension table, kept current from the change log stream.

Each micro-batch folds its versions into the stored table: per account the
greatest ``(updated_at, credit_limit, account_name, ...)`` wins (NULLs
lowest), which is idempotent, so a replayed batch changes nothing. Rows whose
latest version is older than the retention (30 days before the newest
version seen) are expired. The table is bucketed by account so a batch
rewrites only the buckets it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.layers import PREFER, RETENTION_DAYS
from tidewater.session import job_dir
from tidewater.sources.tables import ACCOUNT_CHANGE_SCHEMA, read_table_stream
from tidewater.streaming.upsert import upsert_partitions

N_BUCKETS = 16
COLUMNS = ACCOUNT_CHANGE_SCHEMA.names


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("account_id").agg(F.max(F.struct("updated_at", *PREFER)).alias("__v"))
    return best.select("account_id", *[F.col(f"__v.{c}").alias(c) for c in COLUMNS if c != "account_id"])


def keep_latest(retention_days: int):
    def combine(current: DataFrame, updates: DataFrame) -> DataFrame:
        both = current.unionByName(updates)
        newest = both.select(F.max("updated_at")).scalar()
        latest = _latest(both.select(*COLUMNS))
        fresh = latest.where(F.col("updated_at") >= newest - F.expr(f"INTERVAL {retention_days} DAYS"))
        return fresh.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(N_BUCKETS)))
    return combine


def process_batch(batch: DataFrame, batch_id: int, table_path: str,
                  retention_days: int = RETENTION_DAYS) -> None:
    rows = _latest(batch.select(*COLUMNS)).withColumn(
        "bucket", F.pmod(F.xxhash64("account_id"), F.lit(N_BUCKETS)))
    upsert_partitions(rows, table_path, ["account_id"], ["bucket"], combine=keep_latest(retention_days))


def start_dimension_table(changes: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (changes.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_dimension(spark: SparkSession, table_path: str, as_of=None,
                   retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Current rows: latest version within the retention before ``as_of`` (default: newest seen)."""
    table = spark.read.parquet(table_path).select(*COLUMNS)
    bound = F.lit(as_of) if as_of is not None else table.select(F.max("updated_at")).scalar()
    return table.where((F.col("updated_at") <= bound)
                       & (F.col("updated_at") >= bound - F.expr(f"INTERVAL {retention_days} DAYS")))


def run_dimension_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "account_dimension")
    query = start_dimension_table(read_table_stream(spark, tables_dir, "account_changes"),
                                  f"{out_dir}/table", f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return read_dimension(spark, f"{out_dir}/table")
