"""Wide-column cells: version resolution, scans, deletes and the stored table."""

from __future__ import annotations

import uuid

from tidewater.operators import cells
from tidewater.plans.students import class_scores

SCHEMA = "row_key string, family string, qualifier string, value string, version long, is_delete boolean"


def test_latest_put_wins(spark):
    first = [(f"r{i}", "score", "understanding", v, 1, False) for i, v in enumerate(["75", "85", "80", "60"])]
    second = [(f"r{i}", "score", "understanding", v, 2, False) for i, v in enumerate(["82", "67", "80", "61"])]
    df = spark.createDataFrame(first + second, SCHEMA)
    got = {r.row_key: r.value for r in cells.current_cells(df).collect()}
    assert got == {"r0": "82", "r1": "67", "r2": "80", "r3": "61"}


def test_delete_hides_and_later_put_revives(spark):
    rows = [("a", "info", "class", "1", 1, False), ("a", "info", "class", None, 2, True),
            ("b", "info", "class", "2", 1, False), ("b", "info", "class", None, 2, True),
            ("b", "info", "class", " 3 ", 3, False),
            ("c", "score", "x", "9", 5, False), ("c", "score", "x", None, 5, True),
            ("d", "score", "x", "10", 4, False), ("d", "score", "x", "9", 4, False),
            ("e", "other", "x", "1", 1, False)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.row_key, r.qualifier): r.value for r in cells.current_cells(df).collect()}
    assert got == {("b", "class"): " 3 ", ("d", "x"): "9"}
    assert cells.count_rows(cells.current_cells(df)).first().live_rows == 2
    scan = {r.row_key: (dict(r.info), dict(r.score)) for r in cells.scan_rows(cells.current_cells(df)).collect()}
    assert scan == {"b": ({"class": " 3 "}, {}), "d": ({}, {"x": "9"})}
    got_rows = {r.row_key for r in cells.get_rows(df, ["d", "a", "missing"]).collect()}
    assert got_rows == {"d"}


def test_stored_table_load_delete_and_no_reseed(spark, scratch):
    name = f"cells_{uuid.uuid4().hex[:8]}"
    rows = [(f"r{i}", "info", "class", "8" if i < 3 else "7", 10, False) for i in range(5)] + \
           [(f"r{i}", "score", "programming", "90", 10, False) for i in range(5)] + \
           [("r0", "bogus", "x", "1", 1, False), ("r0", "info", "class", "8", 10, False)]
    df = spark.createDataFrame(rows, SCHEMA)
    stored = cells.load_cells(spark, name, df, f"{scratch}/q", location=f"{scratch}/t")
    assert stored.count() == 10 and spark.read.parquet(f"{scratch}/q").count() == 1
    assert name in cells.list_tables(spark)
    targets = cells.current_cells(stored).where("family = 'info' AND value = '8'").select("row_key")
    cells.append_changes(spark, name, cells.delete_markers(targets, "score", "programming", 11), f"{scratch}/late")
    live = {(r.row_key, r.family) for r in cells.current_cells(spark.table(name)).collect()}
    assert ("r0", "score") not in live and ("r4", "score") in live and ("r0", "info") in live
    assert cells.load_cells(spark, name, df, f"{scratch}/q2").count() == 13
    cells.drop_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_class_scores(spark):
    rows = [("a", "info", "class", " 1 ", 1, False), ("a", "score", "understanding", " 80", 1, False),
            ("b", "info", "class", "1", 1, False), ("b", "score", "understanding", "8x", 1, False),
            ("b", "score", "programming", "70", 1, False), ("c", "score", "programming", "1000", 1, False),
            ("d", "info", "class", None, 1, False), ("e", "info", "class", "1", 2, True)]
    got = class_scores(cells.current_cells(spark.createDataFrame(rows, SCHEMA)))
    assert {tuple(r) for r in got.collect()} == {("1", 2, 80.0, 70.0), (None, 2, None, None)}
