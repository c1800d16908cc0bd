"""Declared schemas of the warehouse tables and readers for them.

Every table lives as ``<tables_dir>/<name>.parquet``. Readers bind the declared
schema, so a drifted file fails fast instead of silently changing types.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators.maintenance import filesystem, located

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

ACCOUNT_CHANGE_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("home_city", T.StringType()),
    T.StructField("credit_limit", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

PLATE_SCHEMA = T.StructType([
    T.StructField("batch_num", T.StringType()),
    T.StructField("car_num", T.StringType()),
])

FILM_SCHEMA = T.StructType([
    T.StructField("movieid", T.LongType()),
    T.StructField("moviename", T.StringType()),
    T.StructField("movietype", T.StringType()),
])

FILM_USER_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zipcode", T.StringType()),
])

FILM_RATING_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("movieid", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("times", T.StringType()),
])

FLOW_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

_BANK_TEXT = ["job", "marital", "edu", "credit_default", "housing", "loan",
              "contact", "month", "day"]
_BANK_NUM = ["dur", "campaign", "pdays", "prev"]
_BANK_RATES = ["emp_var_rate", "cons_price_idx", "cons_conf_idx", "euribor3m",
               "nr_employed"]
BANK_CALL_SCHEMA = T.StructType(
    [T.StructField("age", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in _BANK_TEXT]
    + [T.StructField(c, T.DoubleType()) for c in _BANK_NUM]
    + [T.StructField("pout", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in _BANK_RATES]
    + [T.StructField("deposit", T.StringType())]
)

STUDENT_CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("is_delete", T.BooleanType()),
])

PAGE_VISIT_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("visit_time", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("v1", T.LongType()),
    T.StructField("items", T.StringType()),
])

SCHEMAS = {
    "spend_messages": MESSAGE_SCHEMA,
    "account_changes": ACCOUNT_CHANGE_SCHEMA,
    "plate_applications": PLATE_SCHEMA,
    "plate_winners": PLATE_SCHEMA,
    "film_catalog": FILM_SCHEMA,
    "film_users": FILM_USER_SCHEMA,
    "film_ratings": FILM_RATING_SCHEMA,
    "flow_log_lines": FLOW_LINE_SCHEMA,
    "bank_calls": BANK_CALL_SCHEMA,
    "student_cells": STUDENT_CELL_SCHEMA,
    "page_visits": PAGE_VISIT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table, with its declared schema when one exists."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = 256) -> DataFrame:
    """Read one warehouse table as a file stream with its declared schema.

    A table stored as a folder of part files is streamed from that folder, so
    files landed in it become new micro-batches, at most
    ``max_files_per_trigger`` files each. A table stored as a single file is
    streamed from its parent folder, restricted to that file.
    """
    path = table_path(tables_dir, name)
    fsys, local = filesystem(located(spark, path))
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fsys.get_file_info(local).type == pafs.FileType.Directory:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
