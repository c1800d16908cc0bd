"""Keyed upserts into partitioned Parquet tables.

Plain Parquet has no ``MERGE``. An upsert here rewrites only the partitions a
batch touches: it reads their current rows (partition pruning), combines them
with the batch, checkpoints the result into the shared checkpoint folder so
the new rows no longer depend on the files about to be replaced, and writes
with dynamic partition overwrite, rebalanced on the partition columns so each
partition is written by one task (more only if it is large). Untouched
partitions are never read or rewritten. The partitions a batch touches are
listed on the driver; their number is bounded by the partitioning (hours or
days per batch), not by rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of the table at ``path``; no rows if no batch has written it yet."""
    table = read_if_exists(spark, path)
    empty = spark.createDataFrame([], schema)
    return empty if table is None else table.select(*empty.columns)


def replace_rows(keys: list[str]) -> Combine:
    """Batch rows replace stored rows with the same key (NULL keys compare equal)."""
    def combine(current: DataFrame, updates: DataFrame) -> DataFrame:
        upd_keys = updates.select(*[F.col(k).alias(f"__u_{k}") for k in keys]).distinct()
        cond = reduce(lambda a, b: a & b,
                      [F.col(k).eqNullSafe(F.col(f"__u_{k}")) for k in keys])
        kept = current.join(upd_keys, cond, "left_anti")
        return kept.unionByName(updates, allowMissingColumns=True)
    return combine


def upsert_partitions(updates: DataFrame, path: str, keys: list[str],
                      partition_cols: list[str], combine: Combine | None = None) -> None:
    """Merge ``updates`` into the table at ``path``, rewriting only touched partitions."""
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    combine = combine or replace_rows(keys)
    touched = [r.asDict() for r in updates.select(*partition_cols).distinct().collect()]
    if not touched:
        return
    current = read_if_exists(spark, path)
    if current is None:
        merged = combine(updates.limit(0), updates)
    else:
        if len(partition_cols) == 1:
            col = partition_cols[0]
            values = [p[col] for p in touched if p[col] is not None]
            in_touched = F.col(col).isin(values)
            if len(values) < len(touched):
                in_touched = in_touched | F.col(col).isNull()
        else:
            in_touched = reduce(lambda a, b: a | b, [
                reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(v)) for c, v in part.items()])
                for part in touched])
        merged = combine(current.where(in_touched).select(*updates.columns), updates)
    merged = merged.checkpoint(eager=True).hint("rebalance", *partition_cols)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def add_measures(keys: list[str], measures: list[str], batch_id: int) -> Combine:
    """Combine that adds a batch's measures to stored rows, once per batch.

    Stored rows carry ``last_batch``, the last batch that changed them; a batch
    is added only to rows with an older ``last_batch``, so replaying a batch
    (after a crash, or a double delivery) changes nothing. Keys compare
    NULL-safe, so a NULL key (such as an unknown segment) is its own row.
    """
    def combine(current: DataFrame, updates: DataFrame) -> DataFrame:
        others = [c for c in updates.columns if c not in keys + measures + ["last_batch"]]
        cur = current.select(*[F.col(c).alias(f"__c_{c}") for c in current.columns])
        cond = reduce(lambda a, b: a & b, [F.col(f"__c_{k}").eqNullSafe(F.col(k)) for k in keys])
        joined = cur.join(updates, cond, "full_outer")
        has_update = reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in measures])
        fresh = F.col("__c_last_batch").isNull() | (F.col("__c_last_batch") < F.lit(batch_id))
        return joined.select(
            *[F.when(has_update, F.col(k)).otherwise(F.col(f"__c_{k}")).alias(k) for k in keys],
            *[(F.coalesce(F.col(f"__c_{m}"), F.lit(0))
               + F.when(has_update & fresh, F.col(m)).otherwise(F.lit(0))).alias(m) for m in measures],
            F.when(has_update, F.lit(batch_id)).otherwise(F.col("__c_last_batch"))
             .cast("bigint").alias("last_batch"),
            *[F.coalesce(F.col(f"__c_{c}"), F.col(c)).alias(c) for c in others])
    return combine
