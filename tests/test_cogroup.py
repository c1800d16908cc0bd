"""Cogroup of keyed bags and its flattening."""

from __future__ import annotations

from tidewater.operators.cogroup import cogroup, flatten_pairs


def test_two_inputs(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("c", 2)], "k string, v long")
    right = spark.createDataFrame([("a", 33), ("a", 44), ("b", 11), ("c", 22)], "k string, v long")
    got = {r.key: (list(r.l), list(r.r)) for r in
           cogroup({"l": (left, "k", "v"), "r": (right, "k", "v")}).collect()}
    assert got == {"a": ([1], [33, 44]), "b": ([2], [11]), "c": ([2, 3], [22])}
    flat = sorted(tuple(r) for r in flatten_pairs(
        cogroup({"l": (left, "k", "v"), "r": (right, "k", "v")}), "key", "l", "r", "x", "y").collect())
    assert flat == [("a", 1, 33), ("a", 1, 44), ("b", 2, 11), ("c", 2, 22), ("c", 3, 22)]


def test_three_inputs_missing_side_and_null_value(spark):
    a = spark.createDataFrame([(1, "x"), (2, None)], "k long, v string")
    b = spark.createDataFrame([(1, 1.5), (2, 2.5), (3, 3.5)], "k long, v double")
    c = spark.createDataFrame([(1, True), (2, False), (3, True)], "k long, v boolean")
    got = {r.key: r for r in cogroup({"a": (a, "k", "v"), "b": (b, "k", "v"), "c": (c, "k", "v")}).collect()}
    assert len(got) == 3
    assert list(got[3].a) == [] and list(got[3].b) == [3.5]
    assert list(got[2].a) == [None]
