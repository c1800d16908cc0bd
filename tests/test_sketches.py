"""Distinct-count sketches and mergeable aggregate states."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import sketches


def test_small_exact(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 1, 2, 3, 4, 5]], "u long")
    assert sketches.approx_distinct(df, "u").first()[0] == 5


def test_error_bound(spark):
    df = spark.range(0, 40000).select((F.col("id") % 15000).alias("u"))
    est = sketches.approx_distinct(df, "u").first()[0]
    assert abs(est - 15000) / 15000 < 0.035


def test_trailing_window_bounds(spark):
    as_of = dt.date(2024, 1, 30)
    rows = [(as_of - dt.timedelta(days=7), 1), (as_of - dt.timedelta(days=8), 2),
            (as_of, 3), (as_of + dt.timedelta(days=1), 4)]
    df = spark.createDataFrame(rows, "d date, u long")
    daily = sketches.daily_sketches(df, "d", "u")
    assert sketches.trailing_uniques(daily, "d", as_of).first()[0] == 2


def _visits(spark, rows):
    return spark.createDataFrame(rows, "visit_id long, user_id long, visit_date date, "
                                       "visit_time timestamp, code string, v1 long, items string")
