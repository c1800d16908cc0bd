"""Registering named SQL functions for use in SQL text.

A function whose body is a SQL expression is registered with ``CREATE
TEMPORARY FUNCTION ... RETURN``: it is inlined into the plan and evaluated in
generated JVM code, so filtering with it costs no Python round trip. Only
bodies that SQL cannot express need a Python function (``register_python``),
which then runs as an Arrow-batched pandas function.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """``CREATE OR REPLACE TEMPORARY FUNCTION name(params) RETURNS returns RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_predicate(spark: SparkSession, name: str, body: str, param: str = "x",
                       param_type: str = "BIGINT") -> None:
    """A one-argument boolean function, e.g. ``register_predicate(spark, "big", "x > 5")``."""
    register_sql_function(spark, name, f"{param} {param_type}", "BOOLEAN", body)


def register_python(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                    return_type: T.DataType) -> None:
    """Register a vectorized (pandas) Python function under ``name`` for SQL text."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))
