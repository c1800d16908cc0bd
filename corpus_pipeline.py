"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage is a function of ``(spark, docs, tables_dir)``; its result is written as Parquet
below the session's shared folder and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.compression_rules import compression_quality
from tidewater.llm.decontamination import drop_leaks
from tidewater.llm.near_duplicates import keep_one_of_each
from tidewater.llm.ring_shards import shard_by_ring, slots_in_order
from tidewater.llm.storing import stored
from tidewater.llm.temperature_mix import mix_sources
from tidewater.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word and compression rules."""
    return compression_quality(docs).where(F.col("kept")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to the sources' tempered weights, written in the order of the mix."""
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (mix_sources(docs).repartitionById(parts, F.least(F.floor(F.col("mix_order") * parts), F.lit(parts - 1)).cast("int"))
            .sortWithinPartitions("mix_order", "pass").select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it; a shard's slots follow the order of the stored rows."""
    stored_at = F.struct("_metadata.file_name", "_metadata.row_index").alias("__order")
    return slots_in_order(shard_by_ring(docs.select(*docs.columns, stored_at)), "__order")


STAGES = [("quality rules", quality_rules), ("near-dedup", near_dedup), ("decontamination", decontaminate),
          ("source mix", mix), ("sharding", shard)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
