"""Profiling statistics on small tables with NULLs and constant columns."""

from __future__ import annotations

import math

import pytest

from tidewater.operators import stats


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame([(1, 2.0), (2, 5.0), (3, None), (4, 7.0)], "x int, y double")


def test_covariance_skips_incomplete_pairs(spark, pairs):
    assert stats.covariance(pairs, "x", "y").first().covariance == pytest.approx(11 / 3)


def test_correlation_bounds_and_constant(spark, pairs):
    r = stats.correlation(pairs, "x", "y").first().correlation
    xs, ys = [1, 2, 4], [2.0, 5.0, 7.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    num = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    den = math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert r == pytest.approx(num / den)
    const = spark.createDataFrame([(1, 3.0), (2, 3.0)], "x int, y double")
    assert stats.correlation(const, "x", "y").first().correlation is None
    single = spark.createDataFrame([(1, 3.0)], "x int, y double")
    assert stats.covariance(single, "x", "y").first().covariance is None


def test_value_counts_law(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "x")], "c1 string, c2 string")
    rows = stats.value_counts(df, ["c1", "c2"]).collect()
    got = {(r.column_name, r.value): r.cnt for r in rows}
    assert got == {("c1", "a"): 2, ("c1", None): 1, ("c2", "x"): 2, ("c2", None): 1}


def test_describe_numeric_and_text(spark):
    df = spark.createDataFrame([(1, "b"), (3, None), (None, "a")], "n int, t string")
    got = {r.column_name: r for r in stats.describe_columns(df, ["n", "t"]).collect()}
    assert got["n"].cnt == 2 and got["n"].mean == 2.0 and got["n"].min_num == 1.0
    assert got["n"].stddev == pytest.approx(math.sqrt(2)) and got["n"].min_text is None
    assert got["t"].cnt == 2 and got["t"].mean is None and (got["t"].min_text, got["t"].max_text) == ("a", "b")


def test_crosstab_zero_fill_and_null_labels(spark):
    df = spark.createDataFrame([(30, "single"), (30, "married"), (None, "single"), (41, None)],
                               "age int, marital string")
    got = {r.age_marital: r.asDict() for r in stats.crosstab(df, "age", "marital").collect()}
    assert got["30"]["single"] == 1 and got["30"]["married"] == 1 and got["30"]["null"] == 0
    assert got["null"]["single"] == 1 and got["41"]["null"] == 1


def test_frequent_items_exact(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "e string")
    got = {r.value: (r.cnt, r.share) for r in stats.frequent_items(df, "e", 0.3).collect()}
    assert got == {"a": (3, 0.5), None: (2, pytest.approx(1 / 3))}


def test_agg_global(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 9, 4, 6, 8, 8, 7, 6]] + [(None,)], "v double")
    r = stats.agg_global(df, "v").first()
    assert (r.max_value, r.min_value, r.cnt, r.mean, r.total) == (9, 4, 8, 6.625, 53)
    assert stats.distinct_rows(df.where("v IS NOT NULL"), ["v"]).count() == 6
    empty = stats.agg_global(df.where("v IS NULL"), "v").first()
    assert empty.cnt == 0 and empty.max_value is None
