"""Student records in a wide-column table of cell changes (families ``info`` and ``score``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cells
from tidewater.session import job_dir
from tidewater.sources.tables import read_table

DEFAULT_KEYS = ["s00-0000000", "s00-0000001", "s00-0000002", "s00-0000003", "missing-row"]


def student_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_cells")


def _stored(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Load the change log into a fresh table (named uniquely per run)."""
    name = f"student_cells_{uuid.uuid4().hex[:12]}"
    base = job_dir(spark, "student_cells")
    table = cells.load_cells(spark, name, student_cells(spark, tables_dir),
                             quarantine_path=f"{base}/quarantine", location=f"{base}/table")
    return name, table


def cells_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, tables_dir)[1]


def cells_current_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells.current_cells(student_cells(spark, tables_dir))


def cells_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells.scan_rows(cells.current_cells(student_cells(spark, tables_dir)))


def cells_get_job(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    return cells.get_rows(student_cells(spark, tables_dir), keys or DEFAULT_KEYS)


def cells_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cells.count_rows(cells.current_cells(student_cells(spark, tables_dir)))


def class_scores(current: DataFrame) -> DataFrame:
    """Students and average scores per class, from current cells; a score is one to three digits."""
    def cell(family: str, qualifier: str):
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.trim("value")))

    def average(name: str):
        return F.avg(F.when(F.col(name).rlike(r"^[0-9]{1,3}\z"), F.col(name).try_cast("int"))).alias(f"{name}_avg")

    students = current.groupBy("row_key").agg(
        cell("info", "class").alias("class"), cell("score", "understanding").alias("understanding"),
        cell("score", "programming").alias("programming"))
    return students.groupBy("class").agg(F.count(F.lit(1)).alias("students"),
                                         average("understanding"), average("programming"))


def class_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_scores(cells.current_cells(student_cells(spark, tables_dir)))


def cells_delete_job(spark: SparkSession, tables_dir: str, class_value: str = "8") -> DataFrame:
    """Delete ``score:programming`` of every row whose current ``info:class`` is ``class_value``."""
    name, table = _stored(spark, tables_dir)
    current = cells.current_cells(table)
    targets = current.where((F.col("family") == "info") & (F.col("qualifier") == "class")
                            & (F.col("value") == class_value)).select("row_key")
    next_version = table.select(F.max("version") + 1).scalar()
    cells.append_changes(spark, name, cells.delete_markers(targets, "score", "programming", next_version),
                         job_dir(spark, "cells_quarantine"))
    return cells.current_cells(spark.table(name))


# ------------------------------------------------------------------ reference SQL

_CURRENT_CTE = """
WITH k AS (SELECT * FROM student_cells WHERE family IN ('info', 'score')),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY version DESC, is_delete DESC, value COLLATE C DESC NULLS LAST) AS rn FROM k),
cur AS (SELECT row_key, family, qualifier, value, version FROM r WHERE rn = 1 AND NOT is_delete)
"""

CELLS_CURRENT_SQL = _CURRENT_CTE + "SELECT * FROM cur"

CELLS_COUNT_SQL = _CURRENT_CTE + "SELECT count(DISTINCT row_key) AS live_rows FROM cur"

CLASS_SCORES_SQL = _CURRENT_CTE + """,
s AS (SELECT row_key, max(trim(value, ' ')) FILTER (family = 'info' AND qualifier = 'class') AS class,
             max(trim(value, ' ')) FILTER (family = 'score' AND qualifier = 'understanding') AS u,
             max(trim(value, ' ')) FILTER (family = 'score' AND qualifier = 'programming') AS p
      FROM cur GROUP BY row_key)
SELECT class, count(*) AS students,
       avg(CASE WHEN regexp_full_match(u, '[0-9]{1,3}') THEN TRY_CAST(u AS INTEGER) END) AS understanding_avg,
       avg(CASE WHEN regexp_full_match(p, '[0-9]{1,3}') THEN TRY_CAST(p AS INTEGER) END) AS programming_avg
FROM s GROUP BY class
"""

CELLS_LOAD_SQL = """
SELECT DISTINCT row_key, family, qualifier, value, version, is_delete
FROM student_cells WHERE family IN ('info', 'score')
"""

CELLS_DELETE_SQL = _CURRENT_CTE + """,
t AS (SELECT row_key FROM cur WHERE family = 'info' AND qualifier = 'class' AND value = '8')
SELECT * FROM cur WHERE NOT (family = 'score' AND qualifier = 'programming' AND row_key IN (SELECT row_key FROM t))
"""
