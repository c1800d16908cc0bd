"""Card spend reports over the ``transactions`` topic, in batch form.

The same functions serve the streaming jobs in ``tidewater.streaming``: a
report is a function of a DataFrame of decoded transactions, whether that
DataFrame is a table or a micro-batch.

Account 1001 is hot (a large share of all messages). Every report is a
``groupBy`` whose partial aggregation collapses the hot account map-side, so
no task sees more than its share of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.messages import COORDINATES, decoded, one_per_coordinate, undecodable, with_payload
from tidewater.functions.timecols import MICROS_PER_HOUR, utc_date, utc_hour, utc_text
from tidewater.operators.cogroup import cogroup
from tidewater.operators.watermark import ARRIVAL_ORDER, drop_late
from tidewater.session import job_dir
from tidewater.sources.tables import read_table

WATERMARK_DELAY_MICROS = 5_000_000


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as read: declared schema, one row per (topic, partition, offset)."""
    return one_per_coordinate(read_table(spark, tables_dir, "spend_messages"))


def transactions(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Decodable messages as typed transactions, one per coordinate.

    Copies of a message are identical rows and decode identically, so copies
    are removed after decoding: the de-duplicating shuffle then carries the
    coordinates and parsed fields, not the raw key and payload text, and its
    partial aggregation still collapses a hot group of copies map-side.
    """
    return one_per_coordinate(decoded(read_table(spark, tables_dir, "spend_messages"), keep))


# ------------------------------------------------------------------ reports

def hourly_spend(tx: DataFrame) -> DataFrame:
    """Total amount per account and UTC clock hour; no hour ever closes."""
    return (tx.groupBy("account_id", utc_hour("transaction_time").alias("log_ts"))
            .agg(F.sum("amount").alias("amount")))


def _integer_average(grouped) -> DataFrame:
    return (grouped.agg(F.sum("amount").alias("__s"), F.count("amount").alias("__n"))
            .withColumn("amount", F.expr("__s div __n")).drop("__s", "__n"))


def tumbling_avg_spend(tx_with_arrival: DataFrame, size_micros: int = MICROS_PER_HOUR,
                       delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Integer average per account and tumbling window, late rows dropped.

    A row is late when its window ended at or before the watermark it met on
    arrival (see ``drop_late``).
    """
    t = F.unix_micros("transaction_time")
    windowed = tx_with_arrival.withColumn("__start", t - F.pmod(t, F.lit(size_micros))).withColumn(
        "__end", F.col("__start") + F.lit(size_micros))
    kept = drop_late(windowed, "transaction_time", "__end", delay_micros, size_micros)
    grouped = kept.groupBy("account_id", F.timestamp_micros("__start").alias("log_ts"))
    return _integer_average(grouped)


def sliding_avg_spend(tx_with_arrival: DataFrame, size_micros: int = 5 * MICROS_PER_HOUR,
                      slide_micros: int = MICROS_PER_HOUR,
                      delay_micros: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Integer average per account over sliding windows; late rows leave closed windows only.

    ``size_micros`` is a multiple of ``slide_micros``, so every window end is
    on the slide grid that ``drop_late`` buckets by.
    """
    n_windows = size_micros // slide_micros
    t = F.unix_micros("transaction_time")
    last_start = t - F.pmod(t, F.lit(slide_micros))
    starts = F.transform(F.sequence(F.lit(0), F.lit(n_windows - 1)),
                         lambda k: last_start - k * F.lit(slide_micros))
    exploded = (tx_with_arrival.select("account_id", "amount", "transaction_time", *ARRIVAL_ORDER,
                                       F.explode(starts).alias("__start"))
                .withColumn("__end", F.col("__start") + F.lit(size_micros)))
    kept = drop_late(exploded, "transaction_time", "__end", delay_micros, slide_micros,
                     marks=tx_with_arrival)
    grouped = kept.groupBy("account_id", F.timestamp_micros("__start").alias("log_ts"))
    return _integer_average(grouped)


def report_messages(report: DataFrame) -> DataFrame:
    """Hourly report rows as keyed text messages: ``account_id`` / ``account_id,log_ts,amount``."""
    key = F.col("account_id").cast("string")
    value = F.concat_ws(",", key, utc_text("log_ts"), F.col("amount").cast("string"))
    return report.select(key.alias("key"), value.alias("value"))


def publish(messages_df: DataFrame, path: str | None = None, topic: str | None = None,
            kafka_options: dict[str, str] | None = None) -> None:
    """Publish keyed text messages to a Kafka topic, or to a Parquet file sink of the same schema."""
    if topic:
        (messages_df.write.format("kafka").options(**(kafka_options or {}))
         .option("topic", topic).save())
    else:
        messages_df.write.mode("errorifexists").parquet(path)


def account_bags(tx: DataFrame, changes: DataFrame, bad: DataFrame) -> DataFrame:
    """Per account id: transaction amounts, dimension version times and undecodable offsets."""
    keyed_bad = bad.where(F.col("key").rlike(r"^[+-]?[0-9]+\z")).select(
        F.col("key").try_cast("bigint").alias("account_id"), "offset").where(
        F.col("account_id").isNotNull())
    return cogroup({
        "amounts": (tx, "account_id", "amount"),
        "versions": (changes, "account_id", "updated_at"),
        "bad_offsets": (keyed_bad, "account_id", "offset"),
    }, key="account_id")


def topic_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: offsets lost, copied, undecodable and sent again by the producer.

    Copies are counted away first, then equal transactions, so a message received or
    sent many times reaches the last aggregation as one row.
    """
    once = messages.groupBy(*COORDINATES, "value").agg(F.count(F.lit(1)).alias("received"))
    sent = (with_payload(once).groupBy("topic", "partition", "tx")
            .agg(F.min("offset").alias("low"), F.max("offset").alias("high"),
                 F.count(F.lit(1)).alias("times"), F.sum("received").alias("received")))
    decodes = F.col("tx").isNotNull()
    totals = sent.groupBy("topic", "partition").agg(
        F.min("low").alias("first_offset"), F.max("high").alias("last_offset"),
        F.sum("times").alias("messages"), F.sum("received").alias("received"),
        F.sum(F.when(decodes, 0).otherwise(F.col("times"))).alias("undecodable"),
        F.sum(F.when(decodes, F.col("times") - 1).otherwise(0)).alias("resent"))
    return totals.select("topic", "partition", "first_offset", "last_offset", "messages",
                         (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
                         (F.col("received") - F.col("messages")).alias("copies"), "undecodable", "resent")


def report_revisions(tx_with_arrival: DataFrame) -> DataFrame:
    """Per UTC day: hourly totals revised after their hour ended, and the late messages behind them.

    A message revises a closed hour when it arrives (broker time) at or after
    the end of the hour its transaction falls in. This sizes how often readers
    of the live report see an already finished hour change.
    """
    hour = utc_hour("transaction_time")
    late = tx_with_arrival.where(
        F.unix_micros("timestamp") >= F.unix_micros(hour) + F.lit(MICROS_PER_HOUR))
    return (late.groupBy(utc_date(hour).alias("day"))
            .agg(F.count_distinct("account_id", hour).alias("revised_hours"),
                 F.count(F.lit(1)).alias("late_messages"),
                 F.sum("amount").alias("late_amount")))


# ------------------------------------------------------------------ jobs

def decode_transactions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed transactions and quarantined messages, written in one pass over the topic.

    Every message is written once, partitioned by ``status`` (``decoded`` or
    ``quarantined``); the decoded partition is returned read back.
    """
    out_dir = out_dir or job_dir(spark, "decode_transactions")
    msgs = with_payload(messages(spark, tables_dir))
    status = F.when(F.col("tx").isNotNull(), F.lit("decoded")).otherwise(F.lit("quarantined"))
    rows = msgs.select("topic", "partition", "offset", "key", "value", "timestamp",
                       "tx.account_id", "tx.amount", "tx.transaction_time", status.alias("status"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir).where(F.col("status") == "decoded").select(
        "topic", "partition", "offset", "account_id", "amount", "transaction_time")


def spend_report_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_revisions(transactions(spark, tables_dir, keep=["timestamp"]))


def topic_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit(read_table(spark, tables_dir, "spend_messages"))


def hourly_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_spend(transactions(spark, tables_dir))


def tumbling_avg_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tumbling_avg_spend(transactions(spark, tables_dir, keep=["timestamp"]))


def sliding_avg_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_avg_spend(transactions(spark, tables_dir, keep=["timestamp"]))


def publish_spend_report_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish the hourly report to a file sink and return the published messages."""
    path = path or job_dir(spark, "publish_spend_report")
    publish(report_messages(hourly_spend(transactions(spark, tables_dir))), path=path)
    return spark.read.parquet(path)


def cogroup_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies are removed after projecting, so only the columns a bag needs are shuffled.
    raw = read_table(spark, tables_dir, "spend_messages")
    bad = one_per_coordinate(undecodable(raw).select(*COORDINATES, "key"))
    changes = read_table(spark, tables_dir, "account_changes")
    return account_bags(transactions(spark, tables_dir), changes, bad)


# ------------------------------------------------------------------ reference SQL

_DECODED_CTE = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM spend_messages),
p AS (SELECT topic, "partition", "offset", "timestamp",
        regexp_extract(value, '^([+-]?[0-9]+),([+-]?[0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?)$', ['a', 'b', 't']) AS f
      FROM m WHERE regexp_full_match(value, '[+-]?[0-9]+,[+-]?[0-9]+,[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')),
tx AS (SELECT topic, "partition", "offset", "timestamp",
        TRY_CAST(f.a AS BIGINT) AS account_id, TRY_CAST(f.b AS BIGINT) AS amount,
        TRY_CAST(f.t AS TIMESTAMP) AT TIME ZONE 'UTC' AS transaction_time FROM p),
d AS (SELECT * FROM tx WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL)
"""

DECODE_TRANSACTIONS_SQL = _DECODED_CTE + """
SELECT topic, "partition", "offset", account_id, amount, transaction_time FROM d
"""

TOPIC_AUDIT_SQL = _DECODED_CTE + """,
r AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
             count(DISTINCT "offset") AS messages, count(*) AS received FROM spend_messages GROUP BY 1, 2),
g AS (SELECT topic, "partition", count(*) AS good, count(DISTINCT (account_id, amount, transaction_time)) AS kinds
      FROM d GROUP BY 1, 2)
SELECT r.topic, r."partition", first_offset, last_offset, messages,
       last_offset - first_offset + 1 - messages AS missing, received - messages AS copies,
       messages - coalesce(good, 0) AS undecodable, coalesce(good - kinds, 0) AS resent
FROM r LEFT JOIN g ON r.topic = g.topic AND r."partition" = g."partition"
"""

HOURLY_SPEND_SQL = _DECODED_CTE + """
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, sum(amount)::BIGINT AS amount
FROM d GROUP BY 1, 2
"""

TUMBLING_AVG_SPEND_SQL = _DECODED_CTE + """,
w AS (SELECT *, max(epoch_us(transaction_time)) OVER (ORDER BY "timestamp", "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm FROM d),
k AS (SELECT * FROM w WHERE wm IS NULL OR epoch_us(date_trunc('hour', transaction_time)) + 3600000000 > wm)
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts,
       CAST(trunc(sum(amount) / count(amount)) AS BIGINT) AS amount
FROM k GROUP BY 1, 2
"""

SLIDING_AVG_SPEND_SQL = _DECODED_CTE + """,
w AS (SELECT *, max(epoch_us(transaction_time)) OVER (ORDER BY "timestamp", "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm FROM d),
e AS (SELECT w.*, epoch_us(date_trunc('hour', transaction_time)) - k * 3600000000 AS s
      FROM w, range(0, 5) r(k)),
kept AS (SELECT * FROM e WHERE wm IS NULL OR s + 5 * 3600000000 > wm)
SELECT account_id, make_timestamp(s) AT TIME ZONE 'UTC' AS log_ts,
       CAST(trunc(sum(amount) / count(amount)) AS BIGINT) AS amount
FROM kept GROUP BY account_id, s
"""

PUBLISH_SPEND_REPORT_SQL = _DECODED_CTE + """,
h AS (SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, sum(amount)::BIGINT AS amount FROM d GROUP BY 1, 2)
SELECT CAST(account_id AS VARCHAR) AS key,
       CAST(account_id AS VARCHAR) || ',' || strftime(log_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' || CAST(amount AS VARCHAR) AS value
FROM h
"""

COGROUP_ACCOUNTS_SQL = _DECODED_CTE + """,
bad AS (SELECT TRY_CAST(key AS BIGINT) AS account_id, "offset" FROM m
        WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.topic = m.topic AND d."partition" = m."partition" AND d."offset" = m."offset")
          AND regexp_full_match(key, '[+-]?[0-9]+')),
k AS (SELECT account_id FROM d UNION SELECT account_id FROM account_changes UNION SELECT account_id FROM bad WHERE account_id IS NOT NULL)
SELECT k.account_id,
  coalesce((SELECT list(amount ORDER BY amount) FROM d WHERE d.account_id = k.account_id), []) AS amounts,
  coalesce((SELECT list(updated_at ORDER BY updated_at) FROM account_changes c WHERE c.account_id = k.account_id), []) AS versions,
  coalesce((SELECT list("offset" ORDER BY "offset") FROM bad WHERE bad.account_id = k.account_id), []) AS bad_offsets
FROM k
"""

SPEND_REPORT_REVISIONS_SQL = _DECODED_CTE + """
SELECT CAST(date_trunc('hour', transaction_time) AS DATE) AS day,
       count(DISTINCT (account_id, date_trunc('hour', transaction_time))) AS revised_hours,
       count(*) AS late_messages, sum(amount)::BIGINT AS late_amount
FROM d WHERE "timestamp" >= date_trunc('hour', transaction_time) + INTERVAL 1 HOUR
GROUP BY 1
"""
