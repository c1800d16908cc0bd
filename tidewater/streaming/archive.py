"""Landing raw streams in warehouse tables partitioned by UTC day, and compacting them.

The account log goes through the Parquet file sink, which commits each micro-batch together
with the checkpoint; exact copies stay copies, as received.

Topic messages are kept once for each (topic, partition, offset), whichever micro-batch
brings a copy (``tidewater.streaming.offsets``). Their archive has one folder for each day
and, below it, one for each micro-batch that wrote into that day. A batch that is delivered
again replaces its own folders only. That also makes the archive safe to compact while the
stream writes on: compaction replaces the folders of batches that were taken whole.
"""

from __future__ import annotations

import math
import uuid
from itertools import accumulate

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.messages import COORDINATES
from tidewater.functions.timecols import utc_date
from tidewater.operators.maintenance import filesystem, located
from tidewater.session import job_dir
from tidewater.sources.tables import ACCOUNT_CHANGE_SCHEMA, MESSAGE_SCHEMA, read_table_stream
from tidewater.streaming.offsets import each_once, last_taken, seen_offsets
from tidewater.streaming.upsert import read_if_exists

# The folder value that Spark gives to rows without a partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def start_archive(stream: DataFrame, day_from: str, path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append ``stream`` with a ``day`` column to a day-partitioned Parquet table."""
    writer = (stream.withColumn("day", utc_date(day_from)).writeStream
              .format("parquet").partitionBy("day")
              .option("path", path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def land_messages(messages: DataFrame, batch_id: int, path: str) -> None:
    """Write one batch of messages into the archive's day folders."""
    (messages.withColumn("day", utc_date("timestamp")).withColumn("batch", F.lit(batch_id).cast("long"))
     .hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))


def start_message_archive(messages: DataFrame, path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Archive every message once per coordinate, key and value unparsed; each archive has one checkpoint."""
    writer = (messages.writeStream
              .foreachBatch(each_once(lambda df, bid: land_messages(df, bid, path), seen_offsets(checkpoint)))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages with their day; no rows before the first batch."""
    schema = T.StructType([*MESSAGE_SCHEMA, T.StructField("day", T.DateType())])
    if read_if_exists(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _day_files(spark: SparkSession, path: str, last_batch: int) -> list[Row]:
    """Files, bytes and batch folders of each day folder, up to ``last_batch``."""
    place = F.col("path")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("length", F.regexp_extract(place, "/(day=[^/]+)/batch=[0-9]+/[^/]+$", 1).alias("day"),
                    F.regexp_extract(place, "/batch=([0-9]+)/[^/]+$", 1).try_cast("long").alias("batch"))
            .where(F.col("batch") <= last_batch)
            .groupBy("day").agg(F.count("length").alias("files"), F.sum("length").alias("size"),
                                F.collect_set("batch").alias("batches")).orderBy("day").collect())


def _move_all(fsys: FileSystem, moves: list[tuple[str, str]]) -> None:
    """Rename folders one by one; if one fails, put the earlier ones back."""
    done = []
    try:
        for source, target in moves:
            fsys.create_dir(target.rsplit("/", 1)[0], recursive=True)
            fsys.move(source, target)
            done.append((source, target))
    except Exception:
        for source, target in reversed(done):
            fsys.move(target, source)
        raise


def compact_messages(spark: SparkSession, path: str, checkpoint: str,
                     target_bytes: int = 128 * 1024 * 1024) -> str | None:
    """Leave each day of the archive in ``ceil(size / target_bytes)`` files.

    One job rewrites every day that has more files than that; the others are not read. Batches
    that the stream at ``checkpoint`` has not finished are left alone. Each day's row count is
    checked before any folder is replaced. A day is replaced by renames, so a query that
    starts in that moment can miss it. Returns the folder that now holds the replaced files,
    or None if there was nothing to do; removing it is left to the archive's owner.
    """
    last_batch = last_taken(spark, seen_offsets(checkpoint))
    if last_batch is None:
        return None
    n_files = {}
    todo = []
    for d in _day_files(spark, path, last_batch):
        wanted = max(1, math.ceil(d["size"] / target_bytes))
        if d["files"] > wanted:
            n_files[d["day"]] = wanted
            todo.append(d)
    if not todo:
        return None
    firsts = [0, *accumulate(n_files.values())]
    days = spark.createDataFrame([(day, n, first) for (day, n), first in zip(n_files.items(), firsts)],
                                 "folder string, n int, first int")
    rows = (spark.read.schema(T.StructType([*MESSAGE_SCHEMA, T.StructField("day", T.StringType()),
                                            T.StructField("batch", T.LongType())]))
            .parquet(path).where(F.col("batch") <= last_batch)
            .withColumn("folder", F.concat(F.lit("day="), F.coalesce("day", F.lit(NO_DAY))))
            .where(F.col("folder").isin([*n_files])))
    staging, replaced = (f"{path.rstrip('/')}.{kind}-{uuid.uuid4().hex}" for kind in ("staging", "replaced"))
    file_no = F.col("first") + F.pmod(F.xxhash64(*COORDINATES), F.col("n")).cast("int")
    (rows.join(F.broadcast(days), "folder")  # one row for each day
     .repartitionById(firsts[-1], file_no).drop("n", "first", "folder").withColumn("batch", F.lit(last_batch))
     .write.partitionBy("day", "batch").parquet(staging))

    fsys, base = filesystem(located(spark, path))
    staged, aside = (filesystem(located(spark, p))[1] for p in (staging, replaced))
    try:
        written = spark.read.schema("day string").parquet(staging).select("day", F.lit(1).alias("more"))
        both = written.unionAll(rows.select("day", F.lit(-1)))
        if not both.groupBy("day").agg(F.sum("more").alias("more")).where("more != 0").isEmpty():
            raise RuntimeError(f"the compacted days of {path} do not have the rows of the old ones")
        for d in todo:
            old = [(f"{base}/{d['day']}/batch={b}", f"{aside}/{d['day']}/batch={b}") for b in d["batches"]]
            new = f"{d['day']}/batch={last_batch}"
            _move_all(fsys, [*old, (f"{staged}/{new}", f"{base}/{new}")])
    finally:
        fsys.delete_dir(staged)
    return replaced


def read_archive(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns, "day")


def archive_spend_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "archive_spend_messages")
    query = start_message_archive(read_table_stream(spark, tables_dir, "spend_messages"),
                                  f"{out_dir}/table", f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return read_messages(spark, f"{out_dir}/table")


def compact_archive_job(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Compact the message archive at ``path`` and return its rows."""
    compact_messages(spark, path, checkpoint)
    return read_messages(spark, path)


def archive_account_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or job_dir(spark, "archive_account_changes")
    query = start_archive(read_table_stream(spark, tables_dir, "account_changes"), "updated_at",
                          f"{out_dir}/table", f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return read_archive(spark, f"{out_dir}/table", ACCOUNT_CHANGE_SCHEMA.names).withColumn(
        "day", F.col("day").cast("date"))


ARCHIVE_SPEND_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp",
       CAST("timestamp" AS DATE) AS day
FROM spend_messages
"""

ARCHIVE_ACCOUNT_CHANGES_SQL = """
SELECT account_id, account_name, segment, home_city, credit_limit, updated_at, CAST(updated_at AS DATE) AS day
FROM account_changes
"""
