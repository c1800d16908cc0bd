"""Document text jobs: word counts, inverted indexes, term frequencies, marker text.

Tokens come from ``tidewater.functions.text``. Documents are exploded to
tokens inside one code-generated stage; counting uses partial aggregation, so
hot tokens (``the``) are combined map-side before the shuffle. Whole texts
are processed, never prefixes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.marker import marked_text, strip_markers
from tidewater.functions.text import line_tokens, line_words, text_lines
from tidewater.operators.relational import with_ordinal
from tidewater.session import job_dir
from tidewater.sources.files import tab_lines
from tidewater.sources.tables import read_table

# Text that one task counts by document, in bytes. Its tables of words take about 25 times as much memory.
TEXT_BYTES = 8 * 1024 * 1024


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def doc_tokens(docs: DataFrame) -> DataFrame:
    """One row per (doc_id, word) occurrence.

    Two plain generators (lines, then tokens) keep the work in generated code
    rather than in interpreted lambda functions.
    """
    lines = docs.select("doc_id", F.explode(text_lines("text")).alias("line"))
    return lines.select("doc_id", F.explode(line_tokens("line")).alias("word"))


def word_count(docs: DataFrame) -> DataFrame:
    return doc_tokens(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_ranked(docs: DataFrame) -> DataFrame:
    """Word count with a gap-free rank by count descending, then word by code points."""
    return with_ordinal(word_count(docs), [F.col("count").desc(), F.col("word").asc()], "rank")


def inverted_index(docs: DataFrame) -> DataFrame:
    """Word -> ascending distinct doc ids containing it."""
    return (doc_tokens(docs).distinct()
            .groupBy("word").agg(F.sort_array(F.collect_list("doc_id")).alias("docs")))


def term_counts(docs: DataFrame) -> DataFrame:
    """(word, doc_id, tf) for every word occurring in a document."""
    return doc_tokens(docs).groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def text_parts(docs: DataFrame) -> int:
    """How many tasks have about ``TEXT_BYTES`` of the documents' text each."""
    return math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / TEXT_BYTES)


def shared_out(rows: DataFrame, n_parts: int, key: str) -> DataFrame:
    """``rows`` shuffled by ``key`` into ``n_parts`` tasks; adaptive execution decides if these are few."""
    many = n_parts > rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_parts, key) if many else rows.repartition(key)


def inverted_index_tf(docs: DataFrame) -> DataFrame:
    """Word -> (doc_id, tf) postings ordered by doc_id.

    Documents are shuffled by ``doc_id`` and counted in place, their counts by ``word`` and
    collected in place. The number of tasks follows the length of the texts both times, so
    a task's tables and sorted rows fit in memory; only a word's own list can outgrow that.
    """
    n_parts = text_parts(docs)
    counted = term_counts(shared_out(docs, n_parts, "doc_id"))
    return shared_out(counted, n_parts, "word").groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"))


def document_term_frequencies(docs: DataFrame) -> DataFrame:
    """Per document, a map token -> occurrences.

    Documents are shuffled once by ``doc_id``; both aggregations then run in
    place, since that partitioning satisfies them. For long texts the number of
    partitions follows their length, so a task's tables of words stay small.
    """
    counted = (doc_tokens(shared_out(docs, text_parts(docs), "doc_id"))
               .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf")))
    return counted.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "tf"))).alias("terms"))


def doc_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) with 0-based line numbers."""
    return docs.select("doc_id", F.posexplode(text_lines("text")).alias("line_no", "line"))


def marker_lines(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, line_no, text) with every line rendered in the marker format."""
    return doc_lines(docs).select(
        "doc_id", F.col("line_no").cast("int").alias("line_no"),
        marked_text(line_words("line"), seed, F.col("doc_id"), F.col("line_no")).alias("text"))


def write_marker_text(docs: DataFrame, path: str, seed: int) -> None:
    """Write marker-format text files, one ``doc_id TAB line_no TAB text`` line per line."""
    marker_lines(docs, seed).select(
        tab_lines(F.col("doc_id").cast("string"), F.col("line_no").cast("string"), "text")
    ).write.mode("errorifexists").text(path)


def read_marker_text(spark: SparkSession, path: str, keep_markers: bool = False) -> DataFrame:
    """Read marker-format files back to (doc_id, line_no, text), markers removed."""
    parts = F.split(F.col("value"), "\t", 3)
    text = F.get(parts, 2)
    return spark.read.text(path).select(
        F.get(parts, 0).cast("bigint").alias("doc_id"),
        F.get(parts, 1).cast("int").alias("line_no"),
        (text if keep_markers else strip_markers(text)).alias("text"))


# ------------------------------------------------------------------ jobs

def word_count_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Word count written as ``word TAB count`` text lines; returns the lines read back."""
    path = path or job_dir(spark, "word_count")
    counts = word_count(documents(spark, tables_dir))
    counts.select(tab_lines("word", F.col("count").cast("string"))).write.mode("overwrite").text(path)
    back = F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)$", 1)
    n = F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)$", 2)
    return spark.read.text(path).select(back.alias("word"), n.cast("bigint").alias("count"))


def word_count_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_ranked(documents(spark, tables_dir))


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index(documents(spark, tables_dir))


def inverted_index_tf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inverted_index_tf(documents(spark, tables_dir))


def document_term_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_term_frequencies(documents(spark, tables_dir))


def marker_text_write_job(spark: SparkSession, tables_dir: str, seed: int = 7,
                          path: str | None = None) -> DataFrame:
    """Export documents in the marker format; returns the written lines, markers kept."""
    path = path or job_dir(spark, "marker_text")
    write_marker_text(documents(spark, tables_dir), path, seed)
    return read_marker_text(spark, path, keep_markers=True)


def marker_text_read_job(spark: SparkSession, tables_dir: str, seed: int = 7,
                         path: str | None = None) -> DataFrame:
    """Export documents in the marker format, then import them with markers removed."""
    path = path or job_dir(spark, "marker_text")
    write_marker_text(documents(spark, tables_dir), path, seed)
    return read_marker_text(spark, path)


# ------------------------------------------------------------------ reference SQL

_TOKENS_CTE = r"""
WITH d AS (SELECT doc_id, regexp_split_to_array(text, '\r\n|\n|\r') AS parts
           FROM documents WHERE text IS NOT NULL),
l AS (SELECT doc_id, unnest(CASE WHEN parts[-1] = '' THEN parts[1:len(parts) - 1] ELSE parts END) AS line FROM d),
t AS (SELECT doc_id, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                 ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
"""

WORD_COUNT_SQL = _TOKENS_CTE + "SELECT word, count(*) AS count FROM t GROUP BY word"

WORD_COUNT_RANKED_SQL = _TOKENS_CTE + """
SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word COLLATE C) AS rank
FROM t GROUP BY word
"""

INVERTED_INDEX_SQL = _TOKENS_CTE + """
SELECT word, list(DISTINCT doc_id ORDER BY doc_id) AS docs FROM t GROUP BY word
"""

INVERTED_INDEX_TF_SQL = _TOKENS_CTE + """
SELECT word, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings
FROM (SELECT word, doc_id, count(*) AS tf FROM t GROUP BY word, doc_id) GROUP BY word
"""

DOCUMENT_TERM_FREQUENCIES_SQL = _TOKENS_CTE + """
SELECT doc_id, map_from_entries(list({'k': word, 'v': tf})) AS terms
FROM (SELECT doc_id, word, count(*) AS tf FROM t GROUP BY doc_id, word) GROUP BY doc_id
"""
