"""Reading and writing message topics.

With Spark's Kafka package on the classpath, topics are read and written with
the ``kafka`` format; keys and values are decoded as UTF-8 text, or, for keys
written as four-byte big-endian integers, as numbers. Without it, a folder of
Parquet files with the same schema (topic, partition, offset, key, value,
timestamp) stands in for the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import MESSAGE_SCHEMA


def _int_key(key: Column) -> Column:
    """Four big-endian bytes, read as a signed integer, as a decimal string."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    return F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned).cast("string")


def read_topic(spark: SparkSession, topic: str, options: dict[str, str],
               int_keys: bool = False, stream: bool = True) -> DataFrame:
    """Subscribe to ``topic``: rows of (topic, partition, offset, key, value, timestamp) as text."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**options).option("subscribe", topic).load()
    key = _int_key(F.col("key")) if int_keys else F.col("key").cast("string")
    return raw.select("topic", "partition", "offset", key.alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def read_topic_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet message files read as a stream of the topic schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def keyed_messages(df: DataFrame, key: str, value: Column, int_keys: bool = False) -> DataFrame:
    """``key``/``value`` columns ready for a topic: UTF-8 text, or a four-byte integer key."""
    k = F.unhex(F.right(F.concat(F.lit("0" * 7), F.hex(F.col(key).cast("int"))), F.lit(8))) if int_keys else F.col(key).cast("string")
    return df.select(k.alias("key"), value.cast("string").alias("value"))


def write_topic(messages: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Publish key/value rows to ``topic`` (batch write)."""
    messages.write.format("kafka").options(**options).option("topic", topic).save()


def start_topic_publish(messages: DataFrame, checkpoint: str, topic: str | None = None,
                        options: dict[str, str] | None = None, path: str | None = None,
                        available_now: bool = True):
    """Publish a stream of key/value rows to ``topic``, or to a Parquet folder of the same schema.

    Both sinks are checkpointed, so a restarted query does not publish a batch twice
    to the file sink, and resumes from its last offsets for the topic.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if topic:
        writer = writer.format("kafka").options(**(options or {})).option("topic", topic)
    else:
        writer = writer.format("parquet").option("path", path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
