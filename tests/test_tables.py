"""Jobs over the smallest test tables, compared with their reference SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tidewater.plans import layers, lottery, profile, ratings, retail, spend, students, text, traffic

CASES = [
    (lottery.win_rate_job, lottery.WIN_RATE_SQL),
    (lottery.attempt_histogram_job, lottery.ATTEMPT_HISTOGRAM_SQL),
    (lottery.winner_multipliers_job, lottery.WINNER_MULTIPLIERS_SQL),
    (lottery.rate_by_multiplier_job, lottery.RATE_BY_MULTIPLIER_SQL),
    (ratings.top_movies_by_sex_job, ratings.TOP_MOVIES_BY_SEX_SQL),
    (ratings.top_reviewer_favourites_job, ratings.TOP_REVIEWER_FAVOURITES_SQL),
    (retail.small_basket_customers_job, retail.SMALL_BASKET_CUSTOMERS_SQL),
    (spend.hourly_spend_job, spend.HOURLY_SPEND_SQL),
    (spend.tumbling_avg_spend_job, spend.TUMBLING_AVG_SPEND_SQL),
    (spend.sliding_avg_spend_job, spend.SLIDING_AVG_SPEND_SQL),
    (profile.crosstab_job, profile.CROSSTAB_SQL),
    (profile.describe_columns_job, profile.DESCRIBE_COLUMNS_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (traffic.traffic_totals_job, traffic.TRAFFIC_TOTALS_SQL),
    (students.cells_delete_job, students.CELLS_DELETE_SQL),
    (students.class_scores_job, students.CLASS_SCORES_SQL),
    (spend.topic_audit_job, spend.TOPIC_AUDIT_SQL),
    (layers.retry_join_dead_letter_job, layers.RETRY_JOIN_DEAD_LETTER_SQL),
    (layers.batch_layer_refresh_job, layers.BATCH_LAYER_REFRESH_SQL),
    (layers.layer_drift_job, layers.LAYER_DRIFT_SQL),
]


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


@pytest.fixture(scope="module")
def tables(data_root):
    path = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{path}/{f}'")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    path, con = tables
    got = sorted(repr(tuple(norm(x) for x in r)) for r in job(spark, path).collect())
    want = sorted(repr(tuple(norm(x) for x in r)) for r in con.execute(sql).fetchall())
    assert got == want
