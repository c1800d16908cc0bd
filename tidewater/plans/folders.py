"""Jobs over folders of text files: searching them by words, importing traffic logs.

The search reads each file whole once and stores an index of words, files and frequencies.
A question is answered from the index alone: it reads only the parts that hold the words
asked for. The import judges every line of every file by one SQL predicate and stores
loaded and rejected lines in a single pass over the folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import text_tokens
from tidewater.functions.udfs import register_sql_function
from tidewater.plans.text import term_counts
from tidewater.plans.traffic import field_columns
from tidewater.session import job_dir
from tidewater.sources.files import scan_whole_files

INDEX_PARTS = 64
# What opening a file costs, in bytes read in that time. Spark's own 4 MB leave 32 small files to a task.
OPEN_COST = 64 * 1024
INDEX = "word string, file string, tf long, part int"
GOOD_LINE = r"""coalesce(size(split(line, r'\t', -1)) >= 10
  AND get(split(line, r'\t', -1), 8) RLIKE r'^[0-9]+\z' AND get(split(line, r'\t', -1), 9) RLIKE r'^[0-9]+\z'
  AND try_cast(get(split(line, r'\t', -1), 8) AS BIGINT) IS NOT NULL
  AND try_cast(get(split(line, r'\t', -1), 9) AS BIGINT) IS NOT NULL, false)"""


# ------------------------------------------------------------------ search

@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside give a task as many small files as it reads in the time of a large one."""
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_COST)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _part(word):
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def word_index(files: DataFrame) -> DataFrame:
    """How often each word occurs in each of ``files`` (``file``, ``text``), sorted by parts of the vocabulary.

    Texts are smaller than their lists of words. So the texts are shuffled to have each file, or
    files of the same name, in one task; their words are counted there and shuffled once, to their
    parts. A task keeps its counts twice while it sums them up, so twice as many tasks count as read.
    """
    by_file = files.repartition(2 * max(1, files.rdd.getNumPartitions()), "file")
    counts = term_counts(by_file.withColumnRenamed("file", "doc_id")).withColumnRenamed("doc_id", "file")
    return (counts.where("word != ''").withColumn("part", _part("word")).hint("rebalance", "part")
            .sortWithinPartitions("part", "word"))


def write_word_index(files: DataFrame, path: str) -> None:
    """Store the index of ``files``, one folder for each part of the vocabulary."""
    word_index(files).write.partitionBy("part").parquet(path)


def files_with_words(spark: SparkSession, index_path: str, phrase: str) -> DataFrame:
    """Files that hold every distinct word of ``phrase``, and how often these words occur there.

    A phrase without words finds nothing.
    """
    tokens = spark.range(1).select(F.array_distinct(text_tokens(F.lit(phrase)))).first()[0]
    words = [w for w in tokens if w]
    index = spark.read.schema(INDEX).parquet(index_path)
    if not words:
        return index.select("file", F.col("tf").alias("hits")).limit(0)
    asked = F.col("part").isin([_part(F.lit(w)) for w in words]) & F.col("word").isin(words)
    return (index.where(asked).groupBy("file").agg(F.count("word").alias("found"), F.sum("tf").alias("hits"))
            .where(F.col("found") == len(words)).select("file", "hits"))


def search_text_folder_job(spark: SparkSession, folder: str, phrase: str = "what is it",
                           index_path: str | None = None) -> DataFrame:
    """Index the text files of ``folder`` and find those that hold every word of ``phrase``."""
    index_path = index_path or job_dir(spark, "word_index")
    files = scan_whole_files(spark, folder).withColumnRenamed("doc", "file")
    with many_small_files(spark):
        write_word_index(files, index_path)
    return files_with_words(spark, index_path, phrase)


# ------------------------------------------------------------------ traffic logs

def import_traffic_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Store every line of the logs in ``folder`` as loaded or rejected; returns the stored lines.

    Only a line feed ends a line. Loaded lines have their fields in named columns, rejected ones
    are kept as they are in ``line``; both have the name of their file. ``good_traffic_line``
    stays registered in the session for use in SQL.
    """
    register_sql_function(spark, "good_traffic_line", "line STRING", "BOOLEAN", GOOD_LINE)
    lines = (spark.read.option("lineSep", "\n").text(folder)
             .select("value", F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"),
                     F.expr("good_traffic_line(value)").alias("good")))
    fields = [F.when(F.col("good"), c).alias(name) for name, c in field_columns(F.col("value")).items()]
    stored = (lines.select("file", *fields, F.when(~F.col("good"), F.col("value")).alias("line"),
                           F.when(F.col("good"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"))
              .withColumns({c: F.col(c).try_cast("bigint") for c in ("upload", "download")}))
    stored.write.partitionBy("outcome").parquet(out_dir)
    return spark.read.schema(stored.schema).parquet(out_dir)


def import_report(stored: DataFrame) -> DataFrame:
    """Per file: its lines, how many were loaded and rejected, and the bytes of the loaded ones."""
    loaded = F.count_if(F.col("outcome") == "loaded")
    return stored.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), loaded.alias("loaded"), (F.count(F.lit(1)) - loaded).alias("rejected"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("upload", "download")])


def import_traffic_folder_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Import a folder of traffic logs and report for each file what became of its lines."""
    return import_report(import_traffic_folder(spark, folder, out_dir or job_dir(spark, "traffic_import")))
