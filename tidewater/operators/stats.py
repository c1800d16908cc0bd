"""Column profiling: value counts, summaries, covariance, correlation, crosstab, frequent items.

Each profile is a single aggregation pass over the table (several columns are
unpivoted or aggregated together), so the scan happens once whatever the
number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, value) for several columns in one scan; NULL is its own value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    return (df.select(F.inline(pairs))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.NumericType)


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, numeric and text alike.

    Numeric columns fill ``min_num``/``max_num``; text columns fill
    ``min_text``/``max_text`` (code-point order) and leave mean and deviation NULL.
    """
    aggs, rows = [], []
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs.append(F.count(col).alias(f"n{i}"))
        if _is_numeric(df, c):
            aggs += [F.avg(col).alias(f"m{i}"), F.stddev_samp(col).alias(f"s{i}"),
                     F.min(col).cast("double").alias(f"lo{i}"),
                     F.max(col).cast("double").alias(f"hi{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("cnt"),
                                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                 F.col(f"lo{i}").alias("min_num"), F.col(f"hi{i}").alias("max_num"),
                                 null_s.alias("min_text"), null_s.alias("max_text")))
        else:
            text = col.cast("string")
            aggs += [F.min(text).alias(f"lo{i}"), F.max(text).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("cnt"),
                                 null_d.alias("mean"), null_d.alias("stddev"),
                                 null_d.alias("min_num"), null_d.alias("max_num"),
                                 F.col(f"lo{i}").alias("min_text"), F.col(f"hi{i}").alias("max_text")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))


def covariance(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sample covariance over rows where both values are present; NULL below two rows."""
    return _complete_pairs(df, x, y).agg(F.covar_samp("x", "y").alias("covariance")).select(
        F.lit(x).alias("x"), F.lit(y).alias("y"), "covariance")


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation over complete pairs; NULL when a column is constant there.

    Both deviations are taken over the same filtered rows, and the result is
    clamped to [-1, 1] against rounding.
    """
    pairs = _complete_pairs(df, x, y)
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return pairs.agg(F.when(r.isNotNull(), clamped).alias("correlation")).select(
        F.lit(x).alias("x"), F.lit(y).alias("y"), "correlation")


def crosstab(df: DataFrame, row: str, col: str, always: list[str] | None = None) -> DataFrame:
    """Contingency table: one row per ``row`` value (as text), one count column per ``col`` value.

    Values are compared exactly and columns are in their order, so two may differ in case
    only. Those in ``always`` have a column even if absent. NULLs render as the text
    ``null`` on both axes; absent pairs count 0.
    """
    label, key = (F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in (row, col))
    pairs = df.select(label.alias("label"), key.alias("key"))
    values = sorted({r["key"] for r in pairs.select("key").distinct().collect()} | set(always or []))
    counts = [F.count_if(F.col("key") == F.lit(v)).alias(f"n{i}") for i, v in enumerate(values)]
    return pairs.groupBy("label").agg(F.count(F.lit(1)), *counts).drop("count(1)").toDF(f"{row}_{col}", *values)


def frequent_items(df: DataFrame, column: str, support: float) -> DataFrame:
    """Values whose share of all rows is strictly above ``support``, counted exactly.

    NULL counts as a value; the total includes NULL rows.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return (counts.withColumn("share", F.col("cnt") / total)
            .where(F.col("share") > support))


def agg_global(df: DataFrame, column: str) -> DataFrame:
    """Max, min, non-null count, mean and sum of one column over the whole table."""
    c = F.col(column)
    return df.agg(F.max(c).cast("double").alias("max_value"),
                  F.min(c).cast("double").alias("min_value"),
                  F.count(c).alias("cnt"), F.avg(c).alias("mean"),
                  F.sum(c).cast("double").alias("total"))


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct tuples of ``columns``; NULLs equal each other."""
    return df.select(*columns).distinct()
