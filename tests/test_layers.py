"""As-of lookups, the retry policy and the layer tables, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from tidewater.operators.asof import asof_lookup, version_intervals
from tidewater.plans import layers

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def naive_utc(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def changes_df(spark, rows):
    return spark.createDataFrame(rows, "account_id long, account_name string, segment string, "
                                       "home_city string, credit_limit long, updated_at timestamp")


def make_changes(rnd):
    rows = []
    for acct in range(1, 6):
        for k in range(rnd.randint(0, 3)):
            t = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
            rows.append((acct, f"n{k}", rnd.choice(["retail", "smb", None]), "c", rnd.choice([100, None]), t))
            if rnd.random() < 0.3:
                rows.append((acct, f"m{k}", "corporate", "c", 500, t))  # same time: tie to break
    return rows


def brute_version(rows, acct, at, before_first=False):
    mine = [r for r in rows if r[0] == acct]
    if not mine:
        return None
    key = lambda r: (r[5], (r[4] is not None, r[4] or 0), (r[1] is not None, r[1] or ""),
                     (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or ""))
    upto = [r for r in mine if r[5] <= at]
    if upto:
        return max(upto, key=key)
    if before_first:
        first = min(r[5] for r in mine)
        return max([r for r in mine if r[5] == first], key=key)
    return None


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = make_changes(rnd)
    facts = [(i, rnd.randint(1, 6), T0 + dt.timedelta(minutes=rnd.randint(-60, 700))) for i in range(200)]
    fdf = spark.createDataFrame(facts, "id long, account_id long, at timestamp")
    versions = version_intervals(changes_df(spark, rows), "account_id", "updated_at", layers.PREFER)
    for before_first in (False, True):
        got = {r.id: (r.segment, r.credit_limit, r.account_name) if r.matched else None
               for r in asof_lookup(fdf, versions, "account_id", "at", "updated_at",
                                    before_first=before_first).collect()}
        want = {}
        for i, acct, at in facts:
            v = brute_version(rows, acct, at, before_first)
            want[i] = (v[2], v[4], v[1]) if v else None
        assert got == want


def test_retry_policy(spark):
    rows = [(1, "a", "retail", "c", 1, T0 + dt.timedelta(minutes=25)),
            (2, "b", "smb", "c", 1, T0 - dt.timedelta(minutes=1)),
            (3, "c", "corporate", "c", 1, T0 + dt.timedelta(minutes=51))]
    tx = [("transactions", 0, i, acct, 10, T0, T0) for i, acct in enumerate([1, 2, 3, 4])]
    txdf = spark.createDataFrame(tx, "topic string, partition int, offset long, account_id long, "
                                     "amount long, transaction_time timestamp, timestamp timestamp")
    changes = changes_df(spark, rows)
    got = {r.account_id: (r.status, r.attempts, r.segment)
           for r in layers.retry_join(txdf, changes, layers.account_versions(changes)).collect()}
    assert got == {1: ("joined", 3, "retail"), 2: ("joined", 0, "smb"),
                   3: ("dead_letter", 6, None), 4: ("dead_letter", 6, None)}


def test_serving_has_each_key_once(spark):
    schema = "log_ts timestamp, segment string, txn_count long, amount long"
    cut = T0 + dt.timedelta(hours=2)
    batch = spark.createDataFrame([(T0 + dt.timedelta(hours=h), s, 1, 1) for h in range(4)
                                   for s in ("retail", None)], schema)
    speed = spark.createDataFrame([(T0 + dt.timedelta(hours=h), s, 2, 2) for h in range(1, 5)
                                   for s in ("retail", None)], schema)
    rows = layers.serving(batch, speed, cut).collect()
    keys = [(naive_utc(r.log_ts), r.segment) for r in rows]
    assert len(keys) == len(set(keys)) == 10
    assert all((r.txn_count == 1) == (naive_utc(r.log_ts) < naive_utc(cut)) for r in rows)


def test_batch_layer_takes_first_version_for_early_facts(spark):
    rows = [(1, "a", "retail", "c", 1, T0 + dt.timedelta(hours=5)),
            (1, "a", "smb", "c", 1, T0 + dt.timedelta(hours=8))]
    tx = spark.createDataFrame([(1, 10, T0), (1, 20, T0 + dt.timedelta(hours=9)), (2, 5, T0)],
                               "account_id long, amount long, transaction_time timestamp")
    got = {(naive_utc(r.log_ts).hour, r.segment): (r.txn_count, r.amount)
           for r in layers.batch_layer(tx, layers.account_versions(changes_df(spark, rows))).collect()}
    assert got == {(0, "retail"): (1, 10), (9, "smb"): (1, 20)}


def test_current_accounts_retention(spark):
    rows = [(1, "old", "retail", "c", 1, T0), (1, "new", "smb", "c", 1, T0 + dt.timedelta(days=40)),
            (2, "gone", "smb", "c", 1, T0), (3, "x", None, "c", None, T0 + dt.timedelta(days=41)),
            (3, "y", None, "c", 5, T0 + dt.timedelta(days=41))]
    got = {r.account_id: r.account_name for r in layers.current_accounts(changes_df(spark, rows)).collect()}
    assert got == {1: "new", 3: "y"}


def test_hourly_refresh_replaces_only_its_hours(spark, scratch):
    rows = [(1, "a", "retail", "c", 1, T0)]
    schema = "account_id long, amount long, transaction_time timestamp"
    versions = layers.account_versions(changes_df(spark, rows))
    first = spark.createDataFrame([(1, 10, T0 + dt.timedelta(hours=h)) for h in range(3)], schema)
    layers.write_hour_partitions(layers.batch_layer(first, versions), scratch)
    again = spark.createDataFrame([(1, 99, T0 + dt.timedelta(hours=1, minutes=5))], schema)
    layers.write_hour_partitions(layers.batch_layer(again, versions), scratch)
    got = {naive_utc(r.log_ts).hour: r.amount for r in layers.read_hour_partitions(spark, scratch).collect()}
    assert got == {0: 10, 1: 99, 2: 10}


def test_layer_drift_lists_only_disagreements(spark):
    # Made-up layer rows: one equal, one NULL segment, one present in each layer only.
    schema = "log_ts timestamp, segment string, txn_count long, amount long"
    h = [T0 + dt.timedelta(hours=i) for i in range(4)]
    batch = spark.createDataFrame([(h[0], "gold", 3, 30), (h[0], None, 2, 5), (h[1], "gold", 1, 7),
                                   (h[2], "gold", 4, 40)], schema)
    speed = spark.createDataFrame([(h[0], "gold", 3, 30), (h[0], None, 1, 2), (h[2], "gold", 4, 41),
                                   (h[3], None, 2, 9)], schema)
    got = {(naive_utc(r.log_ts), r.segment): tuple(r)[2:] for r in layers.layer_drift(batch, speed).collect()}
    assert got == {
        (naive_utc(h[0]), None): (2, 5, 1, 2, -1, -3),
        (naive_utc(h[1]), "gold"): (1, 7, 0, 0, -1, -7),
        (naive_utc(h[2]), "gold"): (4, 40, 4, 41, 0, 1),
        (naive_utc(h[3]), None): (0, 0, 2, 9, 2, 9),
    }
