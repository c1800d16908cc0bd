"""Physical plans: filters reach the Parquet scans, scans read only needed columns,
and the main batch jobs run without Python evaluation."""

from __future__ import annotations

import os
import re

import pytest

from tidewater.plans import layers, lottery, profile, ratings, retail, spend, students, text, traffic

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[[^\]]*\][^\n]*", plan)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_film_filter_reaches_the_ratings_scan(spark, tables):
    plan = plan_of(ratings.rating_by_age_job(spark, tables))
    rating_scans = [s for s in scans(plan) if "film_ratings" in s]
    assert rating_scans and all("EqualTo(movieid,2116)" in s for s in rating_scans)


def test_year_prefix_reaches_both_lottery_scans(spark, tables):
    plan = plan_of(lottery.win_rate_year(*lottery.load_plates(spark, tables), year="2018"))
    plate_scans = [s for s in scans(plan) if "plate_" in s]
    assert len(plate_scans) == 2 and all("StringStartsWith(batch_num,2018)" in s for s in plate_scans)


def test_order_dates_reach_the_orders_scan(spark, tables):
    plan = plan_of(retail.small_basket_customers_job(spark, tables))
    order_scans = [s for s in scans(plan) if "orders.parquet" in s]
    assert order_scans and all("GreaterThanOrEqual(o_orderdate,1996-01-01" in s for s in order_scans)


def test_message_scan_reads_only_what_the_report_needs(spark, tables):
    plan = plan_of(spend.hourly_spend_job(spark, tables))
    message_scans = [s for s in scans(plan) if "spend_messages" in s]
    assert message_scans
    for s in message_scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
        assert "key:" not in read and "timestamp:" not in read and "value:" in read


def lottery_win_rate(spark, tables):
    return lottery.win_rate(*lottery.load_plates(spark, tables))


@pytest.mark.parametrize("job", [
    lottery_win_rate, ratings.top_movies_by_sex_job, ratings.top_reviewer_favourites_job,
    retail.small_basket_customers_job,
    spend.hourly_spend_job, spend.tumbling_avg_spend_job, spend.sliding_avg_spend_job,
    layers.layer_drift_job, profile.describe_columns_job, profile.crosstab_job,
    text.inverted_index_tf_job, traffic.traffic_fields_parse_job, students.cells_scan_job,
], ids=lambda j: j.__name__)
def test_batch_jobs_stay_in_the_jvm(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)
