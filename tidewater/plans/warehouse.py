"""Warehouse I/O and maintenance jobs: exports, typed round trips, catalog tables, compaction.

Each job takes the table folder and writes under the session's shared
folder (``spark.checkpoint.dir``), in a fresh subfolder per run.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import maintenance
from tidewater.plans import lottery
from tidewater.session import job_dir
from tidewater.sources.files import scan_csv, scan_json_typed, sink_csv, sink_json
from tidewater.sources.tables import FILM_SCHEMA, FILM_USER_SCHEMA, PAGE_VISIT_SCHEMA, read_table


def csv_export_headerless_job(spark: SparkSession, tables_dir: str, path: str | None = None,
                              overwrite: bool = False) -> DataFrame:
    """Export the win rate as headerless CSV (failing if the target exists) and read it back as text."""
    path = path or job_dir(spark, "csv_export")
    rates = lottery.win_rate(*lottery.load_plates(spark, tables_dir))
    sink_csv(rates, path, mode="overwrite" if overwrite else "errorifexists")
    return scan_csv(spark, path)


def json_typed_roundtrip_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write film users as JSON lines (NULL fields omitted) and read them bound to the declared type."""
    path = path or job_dir(spark, "json_users")
    sink_json(read_table(spark, tables_dir, "film_users"), path)
    return scan_json_typed(spark, path, FILM_USER_SCHEMA)


def global_view_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a film table with a declared schema, fill it, and query a global view from a new session."""
    suffix = uuid.uuid4().hex[:12]
    table, view = f"films_{suffix}", f"film_ratings_{suffix}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FILM_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet "
              f"LOCATION '{job_dir(spark, 'global_view_query')}'")
    read_table(spark, tables_dir, "film_catalog").select(*FILM_SCHEMA.names).write.insertInto(table)
    ratings = read_table(spark, tables_dir, "film_ratings")
    counted = (spark.table(table).join(ratings.select("movieid"), "movieid")
               .groupBy("movieid", "moviename").agg(F.count(F.lit(1)).alias("ratings")))
    counted.createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.table(f"global_temp.{view}")


# ------------------------------------------------------------------ maintenance

def compact_into_files_job(spark: SparkSession, table_path: str, n_files: int = 4) -> DataFrame:
    maintenance.compact_into_files(spark, table_path, n_files)
    return spark.read.parquet(table_path)


def compact_to_size_job(spark: SparkSession, table_path: str,
                        target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    maintenance.compact_to_size(spark, table_path, target_bytes)
    return spark.read.parquet(table_path)


def compact_partition_job(spark: SparkSession, table_path: str,
                          day: dt.date = dt.date(2024, 3, 15), n_files: int = 1) -> DataFrame:
    maintenance.compact_partition(spark, table_path, {"visit_date": day.isoformat()}, n_files)
    return spark.read.parquet(table_path).select(*PAGE_VISIT_SCHEMA.names)


def insert_rebalanced_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert visits into an empty table partitioned by day without creating small files."""
    name = f"visits_{uuid.uuid4().hex[:12]}"
    maintenance.create_partitioned_table(spark, name, PAGE_VISIT_SCHEMA, ["visit_date"],
                                         job_dir(spark, "insert_rebalanced"))
    maintenance.insert_rebalanced(read_table(spark, tables_dir, "page_visits"), name, ["visit_date"])
    return spark.table(name).select(*PAGE_VISIT_SCHEMA.names)


def file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.file_inventory(spark, root)


def copy_dataset_job(spark: SparkSession, src: str, dst: str | None = None,
                     max_tasks: int = 3) -> DataFrame:
    return maintenance.copy_dataset(spark, src, dst or job_dir(spark, "copy"), max_tasks=max_tasks)


# ------------------------------------------------------------------ reference SQL

GLOBAL_VIEW_QUERY_SQL = """
SELECT c.movieid, c.moviename, count(*) AS ratings
FROM film_catalog c JOIN film_ratings r ON c.movieid = r.movieid GROUP BY c.movieid, c.moviename
"""

CSV_EXPORT_HEADERLESS_SQL = """
WITH d AS (SELECT batch_num, count(DISTINCT car_num) AS denominator FROM plate_applications GROUP BY batch_num),
m AS (SELECT batch_num, count(*) AS molecule FROM plate_winners GROUP BY batch_num)
SELECT d.batch_num AS _c0, CAST(denominator AS VARCHAR) AS _c1, CAST(molecule AS VARCHAR) AS _c2,
       CAST(CAST(round(CAST(molecule AS DECIMAL(20,0)) / CAST(denominator AS DECIMAL(20,0)), 5) AS DOUBLE) AS VARCHAR) AS _c3
FROM d JOIN m ON d.batch_num = m.batch_num
"""
