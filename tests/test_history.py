"""Account history, waiting retries and dead letters, against plain Python loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.test_streaming import T0, land, stream_of
from tidewater.functions.messages import decoded
from tidewater.plans import layers, retries
from tidewater.sources.tables import ACCOUNT_CHANGE_SCHEMA, MESSAGE_SCHEMA
from tidewater.streaming import history
from tidewater.streaming import layers as stream_layers

MINUTE = dt.timedelta(minutes=1)


def version(account, minute, limit=None, name="n"):
    return (account, name, "retail", "X", limit, T0 + minute * MINUTE)


def expected_history(rows):
    best = {}
    for r in rows:
        best[r[0], r[5]] = max(best.get((r[0], r[5]), r), r, key=lambda x: (x[4] is not None, x[4] or 0, x[1]))
    out = []
    for (account, start), r in best.items():
        later = [t for a, t in best if a == account and t > start]
        out.append((account, *r[1:5], start, min(later, default=None), not later))
    return sorted(map(repr, out))


def read_rows(spark, path):
    rows = history.read_history(spark, path).collect()
    return sorted(repr((*r[:5], *[t and t.astimezone(dt.timezone.utc) for t in r[5:7]], r[7])) for r in rows)


def test_history_in_any_order_of_arrival(spark, scratch):
    rng = random.Random(4)
    rows = [version(i % 9, rng.randrange(40), rng.choice([None, 1, 2]), rng.choice("ab")) for i in range(120)]
    path = f"{scratch}/history"
    assert history.read_history(spark, path).count() == 0
    for batch_id, start in enumerate(range(0, 120, 40)):
        batch = spark.createDataFrame(rows[start:start + 40], ACCOUNT_CHANGE_SCHEMA)
        history.process_history_batch(batch, batch_id, path)
        history.process_history_batch(batch, batch_id, path)  # delivered again
        assert read_rows(spark, path) == expected_history(rows[:start + 40])


def test_running_retry_loop_sees_versions_added_meanwhile(spark, scratch):
    def message(offset, account, minute):
        t = T0 + minute * MINUTE
        return ("transactions", 0, offset, str(account), f"{account},5,{t:%Y-%m-%d %H:%M:%S}", t)

    path, out = f"{scratch}/history", f"{scratch}/loop"
    history.process_history_batch(spark.createDataFrame([version(1, -5)], ACCOUNT_CHANGE_SCHEMA), 0, path)
    land(spark, f"{scratch}/topic", [message(0, 1, 0), message(1, 2, 1)], "a")
    log = history.history_log(spark, path)
    query = stream_layers.start_retry_loop(stream_of(spark, f"{scratch}/topic"), log, out, f"{scratch}/ck", available_now=False)
    try:
        query.processAllAvailable()
        history.process_history_batch(spark.createDataFrame([version(2, 8)], ACCOUNT_CHANGE_SCHEMA), 1, path)
        land(spark, f"{scratch}/topic", [message(2, 1, 30)], "b")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.offset: (r.status, r.attempts) for r in stream_layers.retry_results(spark, out).collect()}
    assert got == {0: ("joined", 0), 1: ("joined", 1), 2: ("joined", 0)}


def retry_rows():
    rng = random.Random(6)
    times = [rng.choice([0, 10, 20, 10 * rng.random() * 12]) for _ in range(80)]
    messages = [("transactions", i % 2, i, str(i % 8), f"{i % 8},{i},{T0:%Y-%m-%d %H:%M:%S}", T0 + t * MINUTE)
                for i, t in enumerate(times)]
    return messages, [version(a, m) for a, m in [(0, -9), (1, 15), (2, 40), (3, 70), (4, 20), (4, 90), (5, 500)]]


def test_pending_snapshots_match_a_batch_by_batch_replay(spark):
    messages, changes = retry_rows()
    first = {a: min(c[5] for c in changes if c[0] == a) for a in {c[0] for c in changes}}
    pending, expected, end, step = [], [], T0, 10 * MINUTE
    while end < T0 + 200 * MINUTE:
        end += step
        pending += [[m, 0] for m in messages if end - step <= m[5] < end]
        left = []
        for m, made in pending:
            while made < 6 and m[5] + made * step < end:
                if first.get(int(m[3]), T0 + 10_000 * MINUTE) <= m[5] + made * step:
                    break
                made += 1
            else:
                if made < 6:
                    left.append([m, made])
        pending = left
        expected += [(end, m[2], made, m[5] + made * step) for m, made in pending]
    tx = decoded(spark.createDataFrame(messages, MESSAGE_SCHEMA), keep=["timestamp"])
    log = spark.createDataFrame(changes, ACCOUNT_CHANGE_SCHEMA)
    got = retries.pending_snapshots(tx, log).select(
        F.unix_micros("snapshot_time"), "offset", "attempts", F.unix_micros("next_attempt_at")).collect()

    def micros(t):
        return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    assert expected and sorted(map(tuple, got)) == sorted((micros(s), o, n, micros(t)) for s, o, n, t in expected)
    ends = {r.offset: r.attempts for r in layers.retry_join(tx, log, layers.account_versions(log)).collect()}
    for offset, attempts in ends.items():
        assert sum(r.offset == offset for r in got) == min(attempts, 5)


def test_dead_letters_are_repaired_with_later_versions(spark):
    messages, changes = retry_rows()
    tx = decoded(spark.createDataFrame(messages, MESSAGE_SCHEMA), keep=["timestamp"])
    got = {r.account_id: (r.status, r.version_at is None) for r in retries.repaired(
        tx.where("account_id in (5, 6)"), spark.createDataFrame(changes, ACCOUNT_CHANGE_SCHEMA)).collect()}
    assert got == {5: ("repaired", False), 6: ("unmatched", True)}
