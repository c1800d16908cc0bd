"""Jobs over empty tables, and values that differ in case, padding or emptiness only. All rows are made up."""

from __future__ import annotations

import pytest

from tidewater.operators.stats import crosstab
from tidewater.plans import layers, spend
from tidewater.sources.files import scan_csv_schema
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import history, spend_report


@pytest.fixture(scope="module")
def empty_tables(spark):
    from tidewater.session import job_dir
    folder = job_dir(spark, "empty")
    for name in ("spend_messages", "account_changes"):
        spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    spend.decode_transactions_job, spend_report.spend_report_stream_job, layers.batch_layer_refresh_job,
    layers.lookup_join_transactions_job, layers.speed_table_job, layers.serving_view_job, history.account_history_job])
def test_no_messages_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_crosstab_compares_values_exactly(spark):
    rows = [(30, "single"), (30, "Single"), (40, "a.b"), (40, "single"), (None, None)]
    table = crosstab(spark.createDataFrame(rows, "age int, marital string"), "age", "marital", always=["divorced"])
    assert table.columns == ["age_marital", "Single", "a.b", "divorced", "null", "single"]
    assert sorted(map(tuple, table.collect())) == [("30", 1, 0, 0, 0, 1), ("40", 0, 1, 0, 0, 1), ("null", 0, 0, 0, 1, 0)]


def test_csv_keeps_padding_and_tells_empty_from_null(spark, scratch):
    rows = [(1, " a "), (2, ""), (3, None), (None, "b;c")]
    table = spark.createDataFrame(rows, "n int, text string")
    (table.coalesce(1).write.option("sep", ";").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(scratch))
    assert {tuple(r) for r in scan_csv_schema(spark, scratch, table.schema).collect()} == set(rows)
