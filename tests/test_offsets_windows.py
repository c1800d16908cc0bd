"""Messages taken once by ranges of offsets, and live windows, against plain Python loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import random
from collections import defaultdict

import pytest

from tests.test_streaming import T0
from tidewater.plans import spend
from tidewater.sources.tables import MESSAGE_SCHEMA
from tidewater.streaming import offsets, windows

HOUR = 3_600_000_000


def messages_of(numbers, partition=0):
    return [("transactions", partition, n, "1", f"1,{n},2024-03-01 00:00:00", T0) for n in numbers]


@pytest.mark.parametrize("block", [4, 1 << 16])
def test_each_message_once_and_ranges_grow_together(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(offsets, "BLOCK", block)
    rng = random.Random(block)
    got = []
    take = offsets.each_once(lambda df, bid: got.extend((r.partition, r.offset) for r in df.collect()), scratch)
    order = list(range(60))
    rng.shuffle(order)
    batches = [messages_of(order[i:i + 20]) + messages_of(order[:i:3]) + messages_of(order[i:i + 5], None)
               for i in (0, 20, 40)]
    for batch_id, rows in enumerate(batches):
        take(spark.createDataFrame(rows + rows[:4], MESSAGE_SCHEMA), batch_id)
        taken = sorted({(r[1] is not None, r[2]) for b in batches[:batch_id + 1] for r in b})
        assert sorted((p is not None, n) for p, n in got) == taken
        ranges = spark.read.parquet(f"{scratch}/batch={batch_id}").collect()
        assert sum(r.high - r.low + 1 for r in ranges) == len(taken)
    take(spark.createDataFrame(batches[2], MESSAGE_SCHEMA), 2)  # delivered again after it was taken whole
    assert len(got) == len(taken)
    assert [(r.low, r.high) for r in ranges if r.partition == 0] == [(0, 59)]


def test_a_batch_that_failed_is_taken_again(spark, scratch):
    got = []

    def fail_first(df, batch_id):
        got.append(sorted(r.offset for r in df.collect()))
        if len(got) == 2:
            raise RuntimeError("made up")

    take = offsets.each_once(fail_first, scratch)
    take(spark.createDataFrame(messages_of(range(3)), MESSAGE_SCHEMA), 0)
    second = spark.createDataFrame(messages_of(range(2, 6)), MESSAGE_SCHEMA)
    with pytest.raises(RuntimeError):
        take(second, 1)
    take(second, 1)
    assert got == [[0, 1, 2], [3, 4, 5], [3, 4, 5]]


def test_the_last_batch_is_found_without_reading_earlier_ones(spark, scratch):
    assert offsets.last_taken(spark, scratch) is None
    take = offsets.each_once(lambda df, bid: None, scratch)
    for batch_id in range(4):  # the last one has no message with an offset
        take(spark.createDataFrame(messages_of([None] if batch_id == 3 else [batch_id]), MESSAGE_SCHEMA), batch_id)
    spark.createDataFrame([], "topic string, partition int, low long, high long").write.parquet(f"{scratch}/batch=4")
    for file in glob.glob(f"{scratch}/batch=1/*.parquet"):
        with open(file, "wb") as f:
            f.write(b"made-up damage")
    assert [offsets.last_taken(spark, scratch, b) for b in (None, 4, 3, 1, 0)] == [3, 3, 2, 0, None]


def looped(rows, size_h, slide_h):
    """The definition, message by message."""
    sums, latest = defaultdict(list), None
    for _, account, amount, at in rows:
        start = at.replace(minute=0, second=0)
        while start.hour % slide_h:
            start -= dt.timedelta(hours=1)
        while start > at - dt.timedelta(hours=size_h):
            if latest is None or start + dt.timedelta(hours=size_h) > latest - dt.timedelta(seconds=5):
                sums[account, start].append(amount)
            start -= dt.timedelta(hours=slide_h)
        latest = at if latest is None else max(latest, at)
    return {k: int(sum(v) / len(v)) for k, v in sums.items()}


@pytest.mark.parametrize("cuts,size_h,slide_h", [((), 1, 1), ((7, 8, 31), 1, 1), ((20, 20, 50), 3, 1)])
def test_windows_do_not_depend_on_the_split(spark, scratch, cuts, size_h, slide_h):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), rng.randrange(-50, 50),
             T0 + dt.timedelta(minutes=9 * i) - dt.timedelta(minutes=rng.choice([0, 0, 0, 45, 130]))) for i in range(60)]
    edges = [0, *cuts, len(rows)]
    closed = 0
    for batch_id, (low, high) in enumerate(zip(edges, edges[1:])):
        part = [("transactions", 0, i, None, f"{a},{n},{at:%Y-%m-%d %H:%M:%S}", T0 + dt.timedelta(seconds=i))
                for i, a, n, at in rows[low:high]] + [("transactions", 1, low, None, "broken", T0)]
        for _ in range(2):  # every batch is delivered twice
            windows.process_window_batch(spark.createDataFrame(part, MESSAGE_SCHEMA), batch_id, scratch,
                                         size_h * HOUR, slide_h * HOUR)
        now_closed = windows.read_windows(spark, scratch, size_h * HOUR).count()
        assert now_closed >= closed
        closed = now_closed
    got = windows.read_windows(spark, scratch, size_h * HOUR, with_open=True).collect()
    assert 0 < closed < len(got)
    assert {(r.account_id, r.log_ts.astimezone(dt.timezone.utc)): r.amount for r in got} == looped(rows, size_h, slide_h)
    assert len({(r.account_id, r.log_ts) for r in got}) == len(got)


def test_live_windows_equal_the_replay(spark, data_root):
    tables = f"{data_root}/sf0.001"
    live, replay = windows.tumbling_avg_spend_stream_job(spark, tables), spend.tumbling_avg_spend_job(spark, tables)
    assert live.count() == replay.count() > 0 and live.exceptAll(replay).count() == 0


def test_scattered_offsets_are_not_compared_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 16)
    taken = {n for n in range(200) if n % 3 == 0 or 60 <= n < 130}
    runs = [("transactions", p, n, n) for n in sorted(taken) for p in (0, None)]
    ranges = offsets.merge_ranges(spark.createDataFrame(runs, "topic string, partition int, low long, high long"))
    assert [(r.low, r.high) for r in ranges.where("partition = 0 AND high > low").collect()] == [(60, 129)]
    batch = messages_of(range(40, 220)) + messages_of(range(90, 150), None) + messages_of([5, None, None], 1)
    new = offsets.unseen(spark.createDataFrame(batch, MESSAGE_SCHEMA), ranges)
    got = sorted(((r.partition, r.offset) for r in new.collect()), key=str)
    assert got == sorted([(0, n) for n in range(40, 220) if n not in taken]
                         + [(None, n) for n in range(90, 150) if n not in taken] + [(1, 5), (1, None)], key=str)
    assert "LeftAnti" not in new._jdf.queryExecution().executedPlan().toString()
