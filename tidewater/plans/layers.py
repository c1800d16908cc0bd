"""Speed, batch and serving layers for spend per hour and account segment.

Transactions are enriched with the account dimension (``account_changes``,
one row per version) by an as-of lookup:

- the live path looks a transaction up once, at its message time; misses go
  to a retry output and are retried at fixed intervals, up to five times,
  before landing in a dead-letter table for offline repair;
- the speed table aggregates the joined transactions per UTC hour and segment;
- the hourly batch job joins the archive with the archived dimension (a
  transaction earlier than the first version takes the first version) and
  rewrites only the hours it recomputes;
- the serving view answers old hours from the batch table and recent hours
  from the speed table.

The streaming forms of these steps are in ``tidewater.streaming.layers``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timecols import utc_date, utc_hour
from tidewater.operators.asof import asof_lookup, version_intervals
from tidewater.plans import spend
from tidewater.session import job_dir
from tidewater.sources.tables import read_table

# Tie-break among versions with the same time: greatest credit limit, then name.
PREFER = ["credit_limit", "account_name", "segment", "home_city"]
RETRY_INTERVAL_MICROS = 10 * 60 * 1_000_000
MAX_RETRIES = 5
RETENTION_DAYS = 30
DEFAULT_CUTOFF = dt.datetime(2024, 3, 14, 0, 0, 0, tzinfo=dt.timezone.utc)
LAYER_COLUMNS = ["log_ts", "segment", "txn_count", "amount"]


def account_versions(changes: DataFrame) -> DataFrame:
    return version_intervals(changes, "account_id", "updated_at", PREFER)


def current_accounts(changes: DataFrame, as_of=None, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Latest version of each account as of ``as_of``, kept if within the retention.

    ``as_of`` defaults to the greatest ``updated_at`` in the log.
    """
    bound = F.lit(as_of) if as_of is not None else changes.select(F.max("updated_at")).scalar()
    upto = changes.where(F.col("updated_at") <= bound)
    latest = upto.groupBy("account_id").agg(
        F.max(F.struct("updated_at", *PREFER)).alias("__v"))
    return (latest.select("account_id", *[F.col(f"__v.{c}").alias(c) for c in
                                          ["account_name", "segment", "home_city", "credit_limit",
                                           "updated_at"]])
            .where(F.col("updated_at") >= bound - F.expr(f"INTERVAL {retention_days} DAYS")))


def lookup_join(tx_with_arrival: DataFrame, versions: DataFrame) -> DataFrame:
    """Each transaction enriched at its message time; route ``joined`` or ``retry``."""
    looked = asof_lookup(tx_with_arrival, versions, "account_id", "timestamp", "updated_at")
    return looked.select(
        "topic", "partition", "offset", "account_id", "amount", "transaction_time",
        F.when(F.col("matched"), F.lit("joined")).otherwise(F.lit("retry")).alias("route"),
        "segment", "home_city", "credit_limit")


def with_attempts(tx_with_arrival: DataFrame, changes: DataFrame, interval_micros: int = RETRY_INTERVAL_MICROS,
                  max_retries: int = MAX_RETRIES) -> DataFrame:
    """Transactions with ``attempts``: the number of the first attempt that finds the account, or of all if none does.

    Attempt i runs at message time + i x interval and finds the account if it had a version by then.
    """
    first = changes.groupBy("account_id").agg(F.min("updated_at").alias("__first"))
    gap = F.unix_micros("__first") - F.unix_micros("timestamp")
    needed = F.when(gap <= 0, F.lit(0)).otherwise(F.ceil(gap / F.lit(interval_micros)))
    return (tx_with_arrival.join(first, "account_id", "left")
            .withColumn("attempts", F.when(F.col("__first").isNull(), F.lit(max_retries + 1))
                        .when(needed > max_retries, F.lit(max_retries + 1))
                        .otherwise(needed).cast("int")).drop("__first"))


def retry_join(tx_with_arrival: DataFrame, changes: DataFrame, versions: DataFrame,
               interval_micros: int = RETRY_INTERVAL_MICROS,
               max_retries: int = MAX_RETRIES) -> DataFrame:
    """Final status of every transaction under the retry policy.

    Attempt i runs at message time + i x interval. The first attempt that can
    succeed is the first one at or after the account's first version, so it
    is computed from that time directly; the version matched is the one in
    force at that attempt.
    """
    t = F.unix_micros("timestamp")
    staged = with_attempts(tx_with_arrival, changes, interval_micros, max_retries)
    probe = F.timestamp_micros(t + F.col("attempts").cast("bigint") * F.lit(interval_micros))
    joinable = staged.where(F.col("attempts") <= max_retries)
    matched = asof_lookup(joinable, versions, "account_id", probe, "updated_at", how="inner")
    joined = matched.select(*_retry_cols(F.lit("joined"), F.col("segment")))
    dead = staged.where(F.col("attempts") > max_retries).select(
        *_retry_cols(F.lit("dead_letter"), F.lit(None).cast("string")))
    return joined.unionByName(dead)


def _retry_cols(status, segment):
    return ["topic", "partition", "offset", "account_id", "amount", "transaction_time",
            status.alias("status"), F.col("attempts").cast("int").alias("attempts"),
            segment.alias("segment")]


def layer_aggregate(joined: DataFrame) -> DataFrame:
    """Transactions and amount per UTC hour and segment (NULL segment is its own group)."""
    return (joined.groupBy(utc_hour("transaction_time").alias("log_ts"), "segment")
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount")))


def batch_layer(tx: DataFrame, versions: DataFrame) -> DataFrame:
    """Batch table rows: version in force at transaction time, else the first version."""
    enriched = asof_lookup(tx, versions, "account_id", "transaction_time", "updated_at",
                           how="inner", before_first=True)
    return layer_aggregate(enriched)


def serving(batch: DataFrame, speed: DataFrame, cutoff) -> DataFrame:
    """Batch rows before ``cutoff`` and speed rows from it on."""
    c = F.lit(cutoff)
    return (batch.where(F.col("log_ts") < c).select(*LAYER_COLUMNS)
            .unionByName(speed.where(F.col("log_ts") >= c).select(*LAYER_COLUMNS)))


def layer_drift(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Hours and segments where the speed layer disagrees with the batch layer.

    One row per (log_ts, segment) present in either layer whose transaction
    count or amount differs, a missing side counting as zero: both layers'
    figures and the differences (speed minus batch). A NULL segment is its
    own group. Both inputs have one row per hour and segment, so the full
    join is over tables sized by the time span, not by transactions.
    """
    b = batch.select("log_ts", "segment", F.col("txn_count").alias("batch_txn_count"),
                     F.col("amount").alias("batch_amount"))
    s = speed.select(F.col("log_ts").alias("__ts"), F.col("segment").alias("__seg"),
                     F.col("txn_count").alias("speed_txn_count"), F.col("amount").alias("speed_amount"))
    joined = b.join(s, (b["log_ts"] == s["__ts"]) & b["segment"].eqNullSafe(s["__seg"]), "full_outer")
    figures = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("batch_txn_count", "batch_amount", "speed_txn_count", "speed_amount")]
    out = joined.select(F.coalesce("log_ts", "__ts").alias("log_ts"),
                        F.when(F.col("log_ts").isNotNull(), F.col("segment")).otherwise(F.col("__seg"))
                        .alias("segment"), *figures)
    return (out.withColumn("txn_count_diff", F.col("speed_txn_count") - F.col("batch_txn_count"))
            .withColumn("amount_diff", F.col("speed_amount") - F.col("batch_amount"))
            .where((F.col("txn_count_diff") != 0) | (F.col("amount_diff") != 0)))


# ------------------------------------------------------------------ stores

def with_hour_key(rows: DataFrame) -> DataFrame:
    """Add ``hour``: hours since the epoch of ``log_ts``, the partition key of layer tables."""
    return rows.withColumn("hour", F.floor(F.unix_micros("log_ts") / F.lit(3_600_000_000)))


def write_hour_partitions(rows: DataFrame, path: str) -> None:
    """Overwrite only the hour partitions present in ``rows`` (dynamic partition overwrite).

    Rows are rebalanced on the hour first, so each hour is written by one task
    (or a few, if adaptive execution splits a large hour) instead of a small
    file per task and hour.
    """
    (with_hour_key(rows).hint("rebalance", "hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(path))


def read_hour_partitions(spark: SparkSession, path: str) -> DataFrame:
    from tidewater.streaming.upsert import read_or_empty
    return read_or_empty(spark, path, "log_ts timestamp, segment string, txn_count long, amount long")


# ------------------------------------------------------------------ jobs

def _inputs(spark: SparkSession, tables_dir: str):
    changes = read_table(spark, tables_dir, "account_changes")
    return spend.transactions(spark, tables_dir, keep=["timestamp"]), changes, account_versions(changes)


def account_dimension_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidewater.streaming.dimension import run_dimension_table
    return run_dimension_table(spark, tables_dir)


def lookup_join_transactions_job(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Route transactions to the joined and retry outputs; returns both read back."""
    tx, _, versions = _inputs(spark, tables_dir)
    out_dir = out_dir or job_dir(spark, "lookup_join_transactions")
    looked = lookup_join(tx, versions)
    looked.write.mode("errorifexists").partitionBy("route").parquet(out_dir)
    back = spark.read.schema(looked.schema).parquet(out_dir)
    return back.select(*looked.columns)


def retry_join_dead_letter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx, changes, versions = _inputs(spark, tables_dir)
    return retry_join(tx, changes, versions)


def speed_table_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Upsert the speed rows into a keyed day-partitioned table and read it back."""
    from tidewater.streaming.upsert import upsert_partitions
    tx, changes, versions = _inputs(spark, tables_dir)
    path = path or job_dir(spark, "speed_table")
    rows = layer_aggregate(retry_join(tx, changes, versions).where(F.col("status") == "joined"))
    upsert_partitions(rows.withColumn("day", utc_date("log_ts")), path,
                      keys=["log_ts", "segment"], partition_cols=["day"])
    return read_hour_partitions(spark, path)


def batch_layer_refresh_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                            hours: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Recompute the batch table and overwrite the hour partitions recomputed.

    Without ``hours`` every hour is rebuilt (a backfill). With ``hours =
    (start, end)`` only transactions in ``[start, end)`` are read and only
    those hours' partitions are replaced, as the hourly schedule runs it.
    """
    tx, _, versions = _inputs(spark, tables_dir)
    if hours is not None:
        tx = tx.where((F.col("transaction_time") >= F.lit(hours[0]))
                      & (F.col("transaction_time") < F.lit(hours[1])))
    path = path or job_dir(spark, "batch_layer")
    write_hour_partitions(batch_layer(tx, versions), path)
    return read_hour_partitions(spark, path)


def layer_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the speed layer with the batch layer over the whole history.

    The speed layer counts a transaction once the retry loop matches it (dead
    letters never arrive); the batch layer falls back to an account's first
    version. The rows returned show, per hour and segment, what the serving
    view gains or loses by answering from one layer instead of the other.
    """
    tx, changes, versions = _inputs(spark, tables_dir)
    speed = layer_aggregate(retry_join(tx, changes, versions).where(F.col("status") == "joined"))
    return layer_drift(batch_layer(tx, versions), speed)


def serving_view_job(spark: SparkSession, tables_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return serving(batch_layer_refresh_job(spark, tables_dir),
                   speed_table_job(spark, tables_dir), cutoff)


# ------------------------------------------------------------------ reference SQL

_VERSIONS_CTE = """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id, updated_at
             ORDER BY credit_limit DESC NULLS LAST, account_name DESC NULLS LAST,
                      segment DESC NULLS LAST, home_city DESC NULLS LAST) AS rn FROM account_changes),
v AS (SELECT account_id, updated_at, segment, home_city, credit_limit FROM ranked WHERE rn = 1)
"""

ACCOUNT_DIMENSION_CURRENT_SQL = """
WITH b AS (SELECT max(updated_at) AS m FROM account_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC,
        credit_limit DESC NULLS LAST, account_name DESC NULLS LAST, segment DESC NULLS LAST,
        home_city DESC NULLS LAST) AS rn FROM account_changes)
SELECT account_id, account_name, segment, home_city, credit_limit, updated_at
FROM r, b WHERE rn = 1 AND updated_at >= m - INTERVAL 30 DAY
"""

LOOKUP_JOIN_TRANSACTIONS_SQL = spend._DECODED_CTE + _VERSIONS_CTE + """
SELECT d.topic, d."partition", d."offset", d.account_id, d.amount, d.transaction_time,
       CASE WHEN v.account_id IS NULL THEN 'retry' ELSE 'joined' END AS route,
       v.segment, v.home_city, v.credit_limit
FROM d ASOF LEFT JOIN v ON d.account_id = v.account_id AND d."timestamp" >= v.updated_at
"""

_RETRY_CTE = spend._DECODED_CTE + _VERSIONS_CTE + """,
f AS (SELECT account_id, min(updated_at) AS first_at FROM account_changes GROUP BY account_id),
a AS (SELECT d.*, CASE WHEN f.first_at IS NULL THEN 6
                       WHEN f.first_at <= d."timestamp" THEN 0
                       WHEN ceil((epoch_us(f.first_at) - epoch_us(d."timestamp")) / 600000000) > 5 THEN 6
                       ELSE ceil((epoch_us(f.first_at) - epoch_us(d."timestamp")) / 600000000) END AS attempts
      FROM d LEFT JOIN f ON d.account_id = f.account_id),
pr AS (SELECT a.*, a."timestamp" + to_microseconds(CAST(a.attempts AS BIGINT) * 600000000) AS probe FROM a),
r AS (SELECT pr.topic, pr."partition", pr."offset", pr.account_id, pr.amount, pr.transaction_time,
             CASE WHEN pr.attempts <= 5 THEN 'joined' ELSE 'dead_letter' END AS status,
             CAST(pr.attempts AS INTEGER) AS attempts,
             CASE WHEN pr.attempts <= 5 THEN v.segment END AS segment
      FROM pr ASOF LEFT JOIN v ON pr.account_id = v.account_id AND pr.probe >= v.updated_at)
"""

RETRY_JOIN_DEAD_LETTER_SQL = _RETRY_CTE + "SELECT * FROM r"

SPEED_TABLE_SQL = _RETRY_CTE + """
SELECT date_trunc('hour', transaction_time) AS log_ts, segment, count(*) AS txn_count, sum(amount)::BIGINT AS amount
FROM r WHERE status = 'joined' GROUP BY 1, 2
"""

RETRY_PENDING_SNAPSHOT_SQL = _RETRY_CTE + """
SELECT time_bucket(INTERVAL 10 MINUTE, d."timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') + k * INTERVAL 10 MINUTE AS snapshot_time,
       r.topic, r."partition", r."offset", r.account_id, r.amount, r.transaction_time,
       k::INTEGER AS attempts, d."timestamp" + k * INTERVAL 10 MINUTE AS next_attempt_at
FROM r JOIN d USING (topic, "partition", "offset"), range(1, 6) AS rounds(k) WHERE k <= r.attempts
"""

DEAD_LETTER_REPAIR_SQL = _RETRY_CTE + """,
first_version AS (SELECT DISTINCT ON (account_id) * FROM v ORDER BY account_id, updated_at)
SELECT r.topic, r."partition", r."offset", r.account_id, r.amount, r.transaction_time,
       CASE WHEN f.account_id IS NULL THEN 'unmatched' ELSE 'repaired' END AS status,
       CASE WHEN v.account_id IS NULL THEN f.segment ELSE v.segment END AS segment,
       coalesce(v.home_city, f.home_city) AS home_city, coalesce(v.updated_at, f.updated_at) AS version_at
FROM r ASOF LEFT JOIN v ON r.account_id = v.account_id AND r.transaction_time >= v.updated_at
LEFT JOIN first_version f ON r.account_id = f.account_id WHERE r.status = 'dead_letter'
"""

_BATCH_CTE = spend._DECODED_CTE + _VERSIONS_CTE + """,
fv AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY account_id ORDER BY updated_at) AS k FROM v) WHERE k = 1),
e AS (SELECT d.transaction_time, d.amount, coalesce(v.account_id, fv.account_id) AS acct,
             CASE WHEN v.account_id IS NOT NULL THEN v.segment ELSE fv.segment END AS segment
      FROM d ASOF LEFT JOIN v ON d.account_id = v.account_id AND d.transaction_time >= v.updated_at
      LEFT JOIN fv ON d.account_id = fv.account_id),
b AS (SELECT date_trunc('hour', transaction_time) AS log_ts, segment, count(*) AS txn_count, sum(amount)::BIGINT AS amount
      FROM e WHERE acct IS NOT NULL GROUP BY 1, 2)
"""

BATCH_LAYER_REFRESH_SQL = _BATCH_CTE + "SELECT * FROM b"

SERVING_VIEW_SQL = _BATCH_CTE.replace("WITH m AS", "WITH m AS", 1) + """,
s AS (SELECT date_trunc('hour', transaction_time) AS log_ts, segment, count(*) AS txn_count, sum(amount)::BIGINT AS amount
      FROM (""" + RETRY_JOIN_DEAD_LETTER_SQL.replace("SELECT * FROM r", "SELECT * FROM r WHERE status = 'joined'") + """) GROUP BY 1, 2)
SELECT * FROM b WHERE log_ts < TIMESTAMPTZ '2024-03-14 00:00:00+00'
UNION ALL SELECT * FROM s WHERE log_ts >= TIMESTAMPTZ '2024-03-14 00:00:00+00'
"""

LAYER_DRIFT_SQL = _BATCH_CTE + """,
s AS (SELECT date_trunc('hour', transaction_time) AS log_ts, segment, count(*) AS txn_count, sum(amount)::BIGINT AS amount
      FROM (""" + RETRY_JOIN_DEAD_LETTER_SQL.replace("SELECT * FROM r", "SELECT * FROM r WHERE status = 'joined'") + """) GROUP BY 1, 2),
j AS (SELECT coalesce(b.log_ts, s.log_ts) AS log_ts,
             CASE WHEN b.log_ts IS NOT NULL THEN b.segment ELSE s.segment END AS segment,
             coalesce(b.txn_count, 0)::BIGINT AS batch_txn_count, coalesce(b.amount, 0)::BIGINT AS batch_amount,
             coalesce(s.txn_count, 0)::BIGINT AS speed_txn_count, coalesce(s.amount, 0)::BIGINT AS speed_amount
      FROM b FULL OUTER JOIN s ON b.log_ts = s.log_ts AND b.segment IS NOT DISTINCT FROM s.segment)
SELECT *, speed_txn_count - batch_txn_count AS txn_count_diff, speed_amount - batch_amount AS amount_diff
FROM j WHERE speed_txn_count <> batch_txn_count OR speed_amount <> batch_amount
"""
