"""File readers and writers: text, CSV, JSON, Parquet, ORC and JDBC.

Thin on purpose where Spark already has the operation; each function fixes
the options that make the format round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.numbers import plain_decimal_text


# ---------------------------------------------------------------- text

def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``); splittable, so large files spread over tasks."""
    return spark.read.text(path)


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``doc`` (file name) and ``text`` (whole content)."""
    return (spark.read.text(path, wholetext=True)
            .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("doc"),
                    F.col("value").alias("text")))


def sink_text(df: DataFrame, path: str, n_files: int | None = None,
              mode: str = "errorifexists") -> None:
    """Write a single string column as text lines."""
    if len(df.columns) != 1:
        raise ValueError("sink_text takes exactly one string column")
    if n_files:
        df = df.repartition(n_files)
    df.write.mode(mode).text(path)


def tab_lines(*cols: Column | str) -> Column:
    """Columns joined by a tab, as the key/value text jobs write them."""
    return F.concat_ws("\t", *[F.col(c) if isinstance(c, str) else c for c in cols])


def scan_delimited(spark: SparkSession, path: str, names: list[str],
                   sep: str = ",") -> DataFrame:
    """Split text lines into named string columns; only the last is trimmed.

    Missing fields are NULL and fields past ``names`` are ignored.
    """
    parts = F.split(F.col("value"), _regex_literal(sep), -1)
    cols = [F.get(parts, i).alias(n) for i, n in enumerate(names[:-1])]
    cols.append(F.trim(F.get(parts, len(names) - 1)).alias(names[-1]))
    return spark.read.text(path).select(*cols)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


# ---------------------------------------------------------------- CSV

def csv_ready(df: DataFrame) -> DataFrame:
    """Render doubles as plain decimal text so exports never use exponents."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = plain_decimal_text(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists",
             header: bool = False, sep: str = ",") -> None:
    """Headerless (by default) CSV; fails if the target exists unless told otherwise."""
    (csv_ready(df).write.mode(mode)
     .option("header", header).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def scan_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless CSV with every column as text (``_c0``, ``_c1``, ...)."""
    return spark.read.option("sep", sep).option("inferSchema", False).csv(path)


def scan_csv_schema(spark: SparkSession, path: str, schema: T.StructType,
                    sep: str = ";", header: bool = True) -> DataFrame:
    """CSV bound to a declared schema by column position.

    The header line (when present) is skipped and its names are ignored, so
    files whose producers name columns differently still load. A field without text is
    NULL, as is ``\\N``; quotes with nothing in between are an empty text.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", header)
            .option("enforceSchema", True)
            .option("mode", "FAILFAST").option("nullValue", "\\N")
            .csv(path))


# ---------------------------------------------------------------- JSON

def sink_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines, one object per row; NULL fields are omitted."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path)


def scan_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema."""
    return spark.read.json(path)


def scan_json_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines bound by field name to a declared record type.

    Missing fields are NULL; a value of the wrong type fails the read.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


# ---------------------------------------------------------------- Parquet / ORC

def sink_parquet_overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def sink_orc_append(df: DataFrame, path: str) -> None:
    """Append to an ORC dataset; existing files are never touched."""
    df.write.mode("append").orc(path)


def scan_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.orc(path)


# ---------------------------------------------------------------- JDBC

def sink_jdbc_append(df: DataFrame, url: str, table: str,
                     properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table (created if absent), never replacing rows."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str,
              lower: int, upper: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table as ``num_partitions`` parallel range queries on ``column``.

    The bounds only shape the ranges; rows outside them land in the edge ranges.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties or {})
