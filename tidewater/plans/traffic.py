"""Mobile traffic log jobs over raw tab-separated lines.

Field positions (from zero): 0 epoch ms, 1 subscriber, 2 MAC and network,
3 IP, 4 host, 5 category, 6-7 packets up and down, 8 upload bytes,
9 download bytes, 10 HTTP status. Sums are 64-bit, so a subscriber's totals
never wrap past 2^31 the way 32-bit counters would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import job_dir
from tidewater.sources.tables import read_table

FIELD_NAMES = ["ts", "phone", "mac", "ip", "host", "category", "up_packets",
               "down_packets", "upload", "download", "status"]
KEY_FIELD, UPLOAD_FIELD, DOWNLOAD_FIELD = 1, 8, 9
DIGITS = r"^[0-9]+\z"


def _fields(value: Column) -> Column:
    return F.split(value, "\t", -1)


def field_columns(value: Column) -> dict[str, Column]:
    """The eleven fields by name, as text; missing fields NULL, only ``status`` trimmed of white space."""
    parts = _fields(value)
    cols = {n: F.get(parts, i) for i, n in enumerate(FIELD_NAMES)}
    return cols | {"status": F.regexp_replace(cols["status"], r"^\s+|\s+$", "")}


def parse_fields(lines: DataFrame) -> DataFrame:
    return lines.select(*[c.alias(n) for n, c in field_columns(F.col("value")).items()])


def classify(lines: DataFrame) -> DataFrame:
    """Lines with ``phone``, ``up``, ``down`` and ``good``: at least ten fields, 8 and 9 plain digits."""
    parts = _fields(F.col("value"))
    up_text, down_text = F.get(parts, UPLOAD_FIELD), F.get(parts, DOWNLOAD_FIELD)
    up, down = up_text.try_cast("bigint"), down_text.try_cast("bigint")
    good = ((F.size(parts) >= 10) & up_text.rlike(DIGITS) & down_text.rlike(DIGITS)
            & up.isNotNull() & down.isNotNull())
    return lines.select("value", F.get(parts, KEY_FIELD).alias("phone"),
                        up.alias("up"), down.alias("down"), F.coalesce(good, F.lit(False)).alias("good"))


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Upload, download and total bytes per subscriber over good lines."""
    good = classify(lines).where("good")
    return (good.groupBy("phone").agg(F.sum("up").alias("upload"), F.sum("down").alias("download"))
            .withColumn("total", F.col("upload") + F.col("download")))


def write_totals(totals: DataFrame, path: str) -> None:
    """``phone TAB upload download total`` lines, replacing any earlier output."""
    value = F.concat(F.col("phone"), F.lit("\t"),
                     F.concat_ws(" ", *[F.col(c).cast("string") for c in ("upload", "download", "total")]))
    totals.select(value.alias("value")).write.mode("overwrite").text(path)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t", 2)
    nums = F.split(F.get(parts, 1), " ", -1)
    return spark.read.text(path).select(
        F.get(parts, 0).alias("phone"),
        *[F.get(nums, i).cast("bigint").alias(c) for i, c in enumerate(["upload", "download", "total"])])


# ------------------------------------------------------------------ jobs

def traffic_fields_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_fields(read_table(spark, tables_dir, "flow_log_lines"))


def traffic_totals_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The traffic job: bad lines to a quarantine folder, totals written as text and read back."""
    out_dir = out_dir or job_dir(spark, "traffic_totals")
    lines = read_table(spark, tables_dir, "flow_log_lines")
    classify(lines).where(~F.col("good")).select("value").write.mode("overwrite").text(
        f"{out_dir}/quarantine")
    write_totals(traffic_totals(lines), f"{out_dir}/totals")
    return read_totals(spark, f"{out_dir}/totals")


# ------------------------------------------------------------------ reference SQL

TRAFFIC_TOTALS_SQL = """
WITH p AS (SELECT string_split(value, chr(9)) AS f FROM flow_log_lines),
g AS (SELECT f[2] AS phone, CAST(f[9] AS BIGINT) AS up, CAST(f[10] AS BIGINT) AS down FROM p
      WHERE len(f) >= 10 AND regexp_full_match(f[9], '[0-9]+') AND regexp_full_match(f[10], '[0-9]+'))
SELECT phone, sum(up)::BIGINT AS upload, sum(down)::BIGINT AS download, (sum(up) + sum(down))::BIGINT AS total
FROM g GROUP BY phone
"""

TRAFFIC_FIELDS_PARSE_SQL = r"""
WITH p AS (SELECT string_split(value, chr(9)) AS f FROM flow_log_lines)
SELECT f[1] AS ts, f[2] AS phone, f[3] AS mac, f[4] AS ip, f[5] AS host, f[6] AS category,
       f[7] AS up_packets, f[8] AS down_packets, f[9] AS upload, f[10] AS download,
       regexp_replace(f[11], '^\s+|\s+$', '', 'g') AS status
FROM p
"""
