"""Table maintenance: file inventory, compaction, rebalanced inserts, parallel copy.

File-system work runs in tasks through ``pyarrow.fs`` (local, HDFS or object
stores alike), so listing and copying spread over the cluster:

- the inventory expands a folder tree one level per Spark job, every folder
  of a level listed by some task, each level checkpointed so later levels
  never re-list earlier ones;
- compaction rewrites into a uniquely named staging folder next to the table,
  checks the row count, and only then swaps folders; the replaced files are
  set aside in a sibling folder (returned to the caller), never deleted here;
- the copy deals the files of the inventory into shares of limited size, which
  ``max_tasks`` tasks at a time stream file by file, with one status row per file.

The only driver-side file operations are the final folder renames of a
compaction and the target check of a copy.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.relational import with_ordinal
from tidewater.session import ensure_checkpoint_dir, job_dir

INVENTORY_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size", T.LongType()),
])

COPY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
])

COPY_CHUNK = 8 * 1024 * 1024
COPY_SHARE = 256 * 1024 * 1024


def located(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark reads it from: the cluster's default one if it names none."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    where = hadoop.Path(path)
    if where.toUri().getScheme() is not None:
        return path
    if where.isAbsolute():
        return where.makeQualified(hadoop.FileSystem.getDefaultUri(conf), where).toString()
    return where.getFileSystem(conf).makeQualified(where).toString()


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system holding ``path``, as ``located`` gives it, and the path within it."""
    if "://" not in path or path.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))
    return pafs.FileSystem.from_uri(path)


def _join(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}" if rel else root


# ------------------------------------------------------------------ inventory

def _list_level(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fsys, base = filesystem(root)
        for pdf in batches:
            out = []
            for rel in pdf["path"]:
                selector = pafs.FileSelector(_join(base, rel), recursive=False)
                for info in fsys.get_file_info(selector):
                    child = f"{rel}/{info.base_name}" if rel else info.base_name
                    is_dir = info.type == pafs.FileType.Directory
                    out.append((_join(root, child), child, is_dir, 0 if is_dir else int(info.size or 0)))
            yield pd.DataFrame(out, columns=INVENTORY_SCHEMA.names)
    return run


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder below ``root``: path (relative, ``/``), is_dir, size (0 for folders).

    Hidden names, ``_`` markers and empty files are included.
    """
    ensure_checkpoint_dir(spark)
    root = located(spark, root)
    width = spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "path string")
    levels = []
    while True:
        listed = (frontier.repartition(width)
                  .mapInPandas(_list_level(root), INVENTORY_SCHEMA)
                  .checkpoint(eager=True))
        levels.append(listed)
        frontier = listed.where("is_dir").select("path")
        if frontier.isEmpty():
            break
    found = levels[0]
    for lvl in levels[1:]:
        found = found.unionByName(lvl)
    return found.select("path", "is_dir", "size")


def data_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files of a table (hidden and ``_`` files excluded)."""
    sizes = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(path).select("length"))
    return int(sizes.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


# ------------------------------------------------------------------ compaction

def _swap(spark: SparkSession, old: str, new: str) -> str:
    """Put folder ``new`` in the place of folder ``old``; returns where the old files now are.

    The old files are set aside next to the table, never deleted here: removing
    a table's previous files is left to whoever owns the table, once they have
    checked the new one.
    """
    replaced = f"{old.rstrip('/')}.replaced-{uuid.uuid4().hex}"
    fsys, old_p = filesystem(located(spark, old))
    new_p, replaced_p = (filesystem(located(spark, p))[1] for p in (new, replaced))
    fsys.move(old_p, replaced_p)
    try:
        fsys.move(new_p, old_p)
    except Exception:
        fsys.move(replaced_p, old_p)
        raise
    return replaced


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"


def partition_columns(rows: DataFrame, path: str) -> list[str]:
    """The columns that the folders below the table at ``path`` are named for, outermost first."""
    first = rows.select(F.col("_metadata.file_path")).first()
    folders = unquote(urlsplit(first[0]).path).split("/")[:-1] if first else []
    depth = len(urlsplit(located(rows.sparkSession, path)).path.rstrip("/").split("/"))
    named = {c.lower(): c for c in rows.columns}
    return [named[unquote(f.split("=")[0]).lower()] for f in folders[depth:] if "=" in f]


def dealt(rows: DataFrame, n_files: int) -> tuple[DataFrame, int]:
    """``rows``, as read from files, in ``n_files`` tasks of similar size, and how many rows there are.

    Each task reads its share of the files as they are stored, compressed and without a shuffle.
    Only if the files can't be shared out evenly (few files, or row groups of very different
    size) are the rows dealt one by one.
    """
    joined = rows.coalesce(n_files)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    even = len(sizes) == n_files and max(sizes) * n_files <= 2 * sum(sizes)
    return (joined if even else rows.repartition(n_files)), sum(sizes)


def compact_into_files(spark: SparkSession, path: str, n_files: int) -> str:
    """Rewrite the Parquet table at ``path`` as ``n_files`` files, rows unchanged.

    A partitioned table keeps its partition folders. Its rows are dealt to ``n_files``
    tasks in the order of the partitions, so it has at most ``n_files`` files more than
    partitions, and a large partition is written by several tasks. Returns the folder
    now holding the replaced files.
    """
    rows = spark.read.parquet(path)
    keys = partition_columns(rows, path)
    staging = _staging(path)
    if keys:
        # Read as text, the folder names stay as they are (01 does not become 1).
        expected = rows.count()
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in keys else f for f in rows.schema])
        place = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
        (spark.read.schema(schema).parquet(path).select("*", *place)
         .repartitionByRange(n_files, *keys, "__file", "__row").drop("__file", "__row")
         .write.partitionBy(*keys).parquet(staging))
    else:
        shares, expected = dealt(rows, n_files)
        shares.write.parquet(staging)
    written = spark.read.parquet(staging).count()
    if written != expected:
        fsys, staged = filesystem(located(spark, staging))
        fsys.delete_dir(staged)
        raise RuntimeError(f"compaction of {path} wrote {written} rows, expected {expected}")
    return _swap(spark, path, staging)


def compact_to_size(spark: SparkSession, path: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Compact into ``max(1, ceil(data bytes / target))`` files; returns the file count."""
    n_files = max(1, math.ceil(data_bytes(spark, path) / target_bytes))
    compact_into_files(spark, path, n_files)
    return n_files


def partition_dir(path: str, spec: dict[str, object]) -> str:
    return "/".join([path.rstrip("/")] + [f"{k}={v}" for k, v in spec.items()])


def compact_partition(spark: SparkSession, path: str, spec: dict[str, object], n_files: int = 1) -> str:
    """Compact only the partition ``spec`` of a partitioned table; other partitions are untouched.

    The replaced files are set aside outside the table folder (a sibling of
    the table), so readers of the table never see them; returns that folder.
    """
    target = partition_dir(path, spec)
    shares, expected = dealt(spark.read.parquet(target), n_files)
    staging = _staging(path)
    shares.write.parquet(staging)
    written = spark.read.parquet(staging).count()
    fsys, staged = filesystem(located(spark, staging))
    if written != expected:
        fsys.delete_dir(staged)
        raise RuntimeError(f"compaction of {target} wrote {written} rows, expected {expected}")
    _, target_p = filesystem(located(spark, target))
    name = target_p.rstrip("/").rsplit("/", 1)[-1]
    replaced = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}/{name}"
    _, replaced_p = filesystem(located(spark, replaced))
    fsys.create_dir(replaced_p.rsplit("/", 1)[0], recursive=True)
    fsys.move(target_p, replaced_p)
    try:
        fsys.move(staged, target_p)
    except Exception:
        fsys.move(replaced_p, target_p)
        raise
    return replaced


def create_partitioned_table(spark: SparkSession, name: str, schema: T.StructType,
                             partition_cols: list[str], location: str) -> None:
    """``CREATE TABLE`` with a declared schema, partition columns last, at ``location``."""
    ordered = [f for f in schema.fields if f.name not in partition_cols] + \
              [schema[c] for c in partition_cols]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({parts}) "
              f"LOCATION '{location}'")


def insert_rebalanced(df: DataFrame, table: str, partition_cols: list[str]) -> None:
    """Insert into a partitioned table with a ``REBALANCE`` on the partition columns.

    Adaptive execution then sizes the write tasks to the advisory partition
    size: small partitions share a task and a big one is split, so no
    partition gets more files than its size needs.
    """
    target_cols = df.sparkSession.table(table).columns
    df.hint("rebalance", *partition_cols).select(*target_cols).write.insertInto(table)


# ------------------------------------------------------------------ copy

def _copy_part(src: str, dst: str, ignore_failures: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sfs, sbase = filesystem(src)
        dfs, dbase = filesystem(dst)
        for pdf in batches:
            out = []
            for rel, is_dir, size in zip(pdf["path"], pdf["is_dir"], pdf["size"]):
                target = _join(dbase, rel)
                try:
                    if is_dir:
                        dfs.create_dir(target, recursive=True)
                    else:
                        dfs.create_dir(os.path.dirname(target), recursive=True)
                        with sfs.open_input_stream(_join(sbase, rel)) as fin, \
                                dfs.open_output_stream(target) as fout:
                            while chunk := fin.read(COPY_CHUNK):
                                fout.write(chunk)
                    out.append((rel, int(size), "copied", bool(is_dir)))
                except Exception as err:
                    if not ignore_failures:
                        raise
                    out.append((rel, int(size), f"failed: {err}", bool(is_dir)))
            yield pd.DataFrame(out, columns=COPY_SCHEMA.names)
    return run


def copy_dataset(spark: SparkSession, src: str, dst: str, max_tasks: int = 3,
                 ignore_failures: bool = False, overwrite: bool = False,
                 share_bytes: int = COPY_SHARE) -> DataFrame:
    """Copy the tree under ``src``, or the single file ``src``, into ``dst``, ``max_tasks`` tasks at a time.

    Empty files and folders, hidden names and markers are copied too. A
    non-empty target is refused unless ``overwrite``. A large tree is copied in
    several rounds, so that a task copies about ``share_bytes``, and never more
    than that and the largest file. Returns one row per file (path relative to
    ``src``, size, status); the copy runs once, eagerly.
    """
    ensure_checkpoint_dir(spark)
    src, dst = located(spark, src), located(spark, dst)
    dfs, dpath = filesystem(dst)
    info = dfs.get_file_info(dpath)
    if info.type == pafs.FileType.Directory and not overwrite:
        if dfs.get_file_info(pafs.FileSelector(dpath, recursive=False)):
            raise FileExistsError(f"target {dst} is not empty; pass overwrite=True to copy into it")
    sfs, spath = filesystem(src)
    source = sfs.get_file_info(spath)
    if source.type == pafs.FileType.File:
        src = src.rsplit("/", 1)[0]
        manifest = spark.createDataFrame([(source.base_name, False, source.size)],
                                         "path string, is_dir boolean, size long")
    else:
        manifest = file_inventory(spark, src)
    total = manifest.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    rounds = max(1, math.ceil(total / (max_tasks * share_bytes)))
    # Dealt from the largest file to the smallest, the shares differ by one file at most.
    turn = F.col("rank") - 1
    ranked = with_ordinal(manifest, [F.col("size").desc(), F.col("path")])
    report = job_dir(spark, "copy_report")
    for n in range(rounds):
        (ranked.where(F.pmod(turn, F.lit(rounds)) == n)
         .repartitionById(max_tasks, F.pmod(F.floor(turn / rounds), F.lit(max_tasks)).cast("int"))
         .mapInPandas(_copy_part(src, dst, ignore_failures), COPY_SCHEMA)
         .write.mode("append").parquet(report))
    return spark.read.schema(COPY_SCHEMA).parquet(report).where(~F.col("is_dir")).select("path", "size", "status")
