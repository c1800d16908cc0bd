"""Decoding messages and the spend reports, against brute-force replays."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidewater.functions.messages import decoded, one_per_coordinate, undecodable
from tidewater.plans import spend
from tidewater.sources.tables import MESSAGE_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def msgs(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def naive_utc(ts: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive local times of this process; compare them as UTC."""
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts.replace(tzinfo=None)


def test_decoding_rules(spark):
    # made-up payloads: three valid, the rest malformed in the ways the topic shows
    values = ["1001,145,2024-03-08 00:46:58.019", "-5,+7,2024-03-08 00:46:58", "1,2,2024-03-08 00:46:58.1",
              "1,2", "1;2;2024-03-08 00:46:58", "1,n/a,2024-03-08 00:46:58", "1,12.50,2024-03-08 00:46:58",
              "1,2,2024-03-08 00:46:58,EUR", "1,2,2024-03-01T11:16:01.052Z", "1,,2024-03-08 00:46:58",
              None, "1,2,2024-02-30 00:00:00", "1,2,2024-03-08 00:46:58.1234"]
    rows = [("transactions", 0, i, "1", v, T0) for i, v in enumerate(values)]
    df = one_per_coordinate(msgs(spark, rows + [rows[0]]))
    good = {r.offset: (r.account_id, r.amount, naive_utc(r.transaction_time)) for r in decoded(df).collect()}
    assert good == {0: (1001, 145, dt.datetime(2024, 3, 8, 0, 46, 58, 19000)),
                    1: (-5, 7, dt.datetime(2024, 3, 8, 0, 46, 58)),
                    2: (1, 2, dt.datetime(2024, 3, 8, 0, 46, 58, 100000))}
    assert undecodable(df).count() == len(values) - 3


def test_hourly_spend_example(spark):
    # made-up transactions in one hour: (account, amount, minute)
    data = [(1, 188, 12), (1, 379, 53), (2, 374, 47), (2, 351, 32), (3, 112, 36), (3, 320, 31),
            (4, 478, 3), (4, 259, 19), (5, 208, 8), (5, 273, 42)]
    rows = [("transactions", 0, i, str(a), f"{a},{amt},2020-01-01 00:{m:02d}:00", T0 + dt.timedelta(seconds=i))
            for i, (a, amt, m) in enumerate(data)]
    tx = decoded(msgs(spark, rows), keep=["timestamp"])
    got = {r.account_id: r.amount for r in spend.hourly_spend(tx).collect()}
    assert got == {1: 567, 2: 725, 3: 432, 4: 737, 5: 481}
    avg = {r.account_id: r.amount for r in spend.tumbling_avg_spend(tx).collect()}
    assert avg == {1: 283, 2: 362, 3: 216, 4: 368, 5: 240}
    sliding = spend.sliding_avg_spend(tx).collect()
    assert len(sliding) == 25


def test_late_row_revises_hourly_but_not_windows(spark):
    # one row per arrival: 10 at 00:10, 1 at 09:00, 1 at 09:30, then a late 5 at 00:20
    data = [(10, "00:10"), (1, "09:00"), (1, "09:30"), (5, "00:20")]
    rows = [("transactions", 0, i, "1", f"1,{a},2024-03-01 {t}:00", T0 + dt.timedelta(hours=10, seconds=i))
            for i, (a, t) in enumerate(data)]
    tx = decoded(msgs(spark, rows), keep=["timestamp"])
    hourly = {naive_utc(r.log_ts).hour: r.amount for r in spend.hourly_spend(tx).collect()}
    assert hourly == {0: 15, 9: 2}
    tumbling = {naive_utc(r.log_ts).hour: r.amount for r in spend.tumbling_avg_spend(tx).collect()}
    assert tumbling == {0: 10, 9: 1}
    sliding = {naive_utc(r.log_ts).hour: r.amount for r in spend.sliding_avg_spend(tx).collect()}
    assert sliding[0] == 10 and sliding[23] == 10 and sliding[5] == 1


def brute_windows(events, size_h, slide_h, delay_s=5):
    """events: (arrival order, account, amount, event time) -> {(account, start): int avg}."""
    seen, sums = None, {}
    for _, acct, amount, t in sorted(events, key=lambda e: e[0]):
        wm = None if seen is None else seen - dt.timedelta(seconds=delay_s)
        last = t.replace(minute=0, second=0, microsecond=0)
        for k in range(size_h // slide_h):
            start = last - dt.timedelta(hours=k * slide_h)
            end = start + dt.timedelta(hours=size_h)
            if wm is None or end > wm:
                s, n = sums.get((acct, start), (0, 0))
                sums[(acct, start)] = (s + amount, n + 1)
        seen = t if seen is None else max(seen, t)
    return {k: int(s / n) for k, (s, n) in sums.items()}


@pytest.mark.parametrize("size_h,slide_h", [(1, 1), (5, 1)])
def test_windows_match_replay(spark, size_h, slide_h):
    rnd = random.Random(7)
    events = []
    for i in range(300):
        t = T0 + dt.timedelta(minutes=7 * i + rnd.randint(0, 5))
        if rnd.random() < 0.1:
            t -= dt.timedelta(minutes=rnd.randint(1, 180))
        events.append((i, rnd.randint(1, 3), rnd.randint(-50, 500), t))
    rows = [("transactions", i % 3, i, str(a), f"{a},{amt},{t:%Y-%m-%d %H:%M:%S}", T0 + dt.timedelta(seconds=i))
            for i, a, amt, t in events]
    tx = decoded(msgs(spark, rows), keep=["timestamp"])
    fn = spend.tumbling_avg_spend if size_h == 1 else spend.sliding_avg_spend
    got = {(r.account_id, naive_utc(r.log_ts)): r.amount for r in fn(tx).collect()}
    want = {(a, naive_utc(s)): v for (a, s), v in brute_windows(events, size_h, slide_h).items()}
    assert got == want


def test_report_messages(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 3, 1, 5, tzinfo=UTC), -3)], "account_id long, log_ts timestamp, amount long")
    r = spend.report_messages(df).first()
    assert (r.key, r.value) == ("7", "7,2024-03-01 05:00:00,-3")


def test_report_revisions_count_late_messages(spark):
    # made-up messages: two arrive after their hour ended (one hour revised twice), one on time
    rows = [("transactions", 0, 0, "1", "1,5,2024-03-01 00:10:00", T0 + dt.timedelta(minutes=20)),
            ("transactions", 0, 1, "1", "1,7,2024-03-01 00:30:00", T0 + dt.timedelta(hours=2)),
            ("transactions", 0, 2, "1", "1,3,2024-03-01 00:40:00", T0 + dt.timedelta(hours=3)),
            ("transactions", 0, 3, "2", "2,4,2024-03-01 01:00:00", T0 + dt.timedelta(hours=1))]
    tx = decoded(msgs(spark, rows), keep=["timestamp"])
    got = [tuple(r) for r in spend.report_revisions(tx).collect()]
    assert got == [(dt.date(2024, 3, 1), 1, 2, 10)]


def test_topic_audit(spark):
    sent = "1,5,2024-03-01 10:00:00"
    rows = [("t", 0, 3, sent), ("t", 0, 3, sent), ("t", 0, 4, sent), ("t", 0, 7, "junk"), ("t", 0, 8, None),
            ("t", 1, 0, None)]
    got = spend.topic_audit(spark.createDataFrame(rows, "topic string, partition int, offset long, value string"))
    assert {tuple(r) for r in got.collect()} == {("t", 0, 3, 8, 4, 2, 1, 2, 1), ("t", 1, 0, 0, 1, 0, 0, 1, 0)}
