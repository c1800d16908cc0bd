"""Profiling job over bank telemarketing calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import stats
from tidewater.sources.files import scan_csv_schema
from tidewater.sources.tables import BANK_CALL_SCHEMA, read_table

COUNTED_COLUMNS = ["marital", "job", "edu"]
DESCRIBED_COLUMNS = ["age", "dur", "campaign", "prev", "deposit"]
PROFILE_COLUMNS = ["job", "marital", "edu"]
# Marital statuses the calls are coded with; each always gets a crosstab column.
MARITAL_VALUES = ["divorced", "married", "single", "unknown"]


def bank_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_calls")


def load_bank_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``;``-separated call records with a header, bound to the declared 21 columns."""
    return scan_csv_schema(spark, path, BANK_CALL_SCHEMA, sep=";", header=True)


def call_profile(calls: DataFrame, support: float = 0.3) -> DataFrame:
    """Every profile of the calls as one long report ``(section, item, detail)``.

    Each section is its own aggregation; the union is what the job prints.
    """
    def rows(section: str, df: DataFrame, item, detail) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         detail.alias("detail"))

    vc = stats.value_counts(calls, COUNTED_COLUMNS)
    ds = stats.describe_columns(calls, DESCRIBED_COLUMNS)
    cov = stats.covariance(calls, "age", "dur")
    cor = stats.correlation(calls, "age", "dur")
    ct = stats.crosstab(calls, "age", "marital")
    fi = stats.frequent_items(calls, "edu", support)
    ct_cols = [c for c in ct.columns if c != "age_marital"]
    parts = [
        rows("value_counts", vc, F.concat_ws("=", "column_name", F.coalesce("value", F.lit("null"))),
             F.col("cnt").cast("string")),
        rows("describe", ds, F.col("column_name"),
             F.to_json(F.struct("cnt", "mean", "stddev", "min_num", "max_num", "min_text", "max_text"))),
        rows("covariance", cov, F.concat_ws(",", "x", "y"), F.col("covariance").cast("string")),
        rows("correlation", cor, F.concat_ws(",", "x", "y"), F.col("correlation").cast("string")),
        rows("crosstab", ct, F.col("age_marital"), F.to_json(F.struct(*ct_cols))),
        rows("frequent_items", fi, F.coalesce("value", F.lit("null")),
             F.concat_ws(",", F.col("cnt").cast("string"), F.col("share").cast("string"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs

def bank_call_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return call_profile(bank_calls(spark, tables_dir))


def value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.value_counts(bank_calls(spark, tables_dir), COUNTED_COLUMNS)


def describe_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe_columns(bank_calls(spark, tables_dir), DESCRIBED_COLUMNS)


def covariance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.covariance(bank_calls(spark, tables_dir), "age", "dur")


def correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.correlation(bank_calls(spark, tables_dir), "age", "dur")


def crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age by marital status; the coded statuses are always columns (0 when absent)."""
    return stats.crosstab(bank_calls(spark, tables_dir), "age", "marital", always=MARITAL_VALUES)


def frequent_items_job(spark: SparkSession, tables_dir: str, support: float = 0.3) -> DataFrame:
    return stats.frequent_items(bank_calls(spark, tables_dir), "edu", support)


def agg_global_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.agg_global(bank_calls(spark, tables_dir), "dur")


def distinct_call_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.distinct_rows(bank_calls(spark, tables_dir), PROFILE_COLUMNS)


# ------------------------------------------------------------------ reference SQL

VALUE_COUNTS_SQL = """
SELECT 'marital' AS column_name, marital AS value, count(*) AS cnt FROM bank_calls GROUP BY marital
UNION ALL SELECT 'job', job, count(*) FROM bank_calls GROUP BY job
UNION ALL SELECT 'edu', edu, count(*) FROM bank_calls GROUP BY edu
"""

DESCRIBE_COLUMNS_SQL = """
SELECT 'age' AS column_name, count(age) AS cnt, avg(age) AS mean, stddev_samp(age) AS stddev,
       CAST(min(age) AS DOUBLE) AS min_num, CAST(max(age) AS DOUBLE) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM bank_calls
UNION ALL SELECT 'dur', count(dur), avg(dur), stddev_samp(dur), min(dur), max(dur), NULL, NULL FROM bank_calls
UNION ALL SELECT 'campaign', count(campaign), avg(campaign), stddev_samp(campaign), min(campaign), max(campaign), NULL, NULL FROM bank_calls
UNION ALL SELECT 'prev', count(prev), avg(prev), stddev_samp(prev), min(prev), max(prev), NULL, NULL FROM bank_calls
UNION ALL SELECT 'deposit', count(deposit), NULL, NULL, NULL, NULL, min(deposit), max(deposit) FROM bank_calls
"""

COVARIANCE_SQL = """
SELECT 'age' AS x, 'dur' AS y, covar_samp(age, dur) AS covariance
FROM bank_calls WHERE age IS NOT NULL AND dur IS NOT NULL
"""

CORRELATION_SQL = """
SELECT 'age' AS x, 'dur' AS y, corr(age, dur) AS correlation
FROM bank_calls WHERE age IS NOT NULL AND dur IS NOT NULL
"""

CROSSTAB_SQL = """
SELECT coalesce(CAST(age AS VARCHAR), 'null') AS age_marital,
       count(*) FILTER (WHERE marital = 'divorced') AS divorced,
       count(*) FILTER (WHERE marital = 'married') AS married,
       count(*) FILTER (WHERE marital = 'single') AS single,
       count(*) FILTER (WHERE marital = 'unknown') AS unknown
FROM bank_calls GROUP BY 1
"""

FREQUENT_ITEMS_SQL = """
SELECT edu AS value, count(*) AS cnt, count(*) / (SELECT count(*) FROM bank_calls) AS share
FROM bank_calls GROUP BY edu HAVING count(*) / (SELECT count(*) FROM bank_calls) > 0.3
"""

AGG_GLOBAL_SQL = """
SELECT max(dur) AS max_value, min(dur) AS min_value, count(dur) AS cnt, avg(dur) AS mean, sum(dur) AS total
FROM bank_calls
"""

DISTINCT_CALL_PROFILES_SQL = "SELECT DISTINCT job, marital, edu FROM bank_calls"
