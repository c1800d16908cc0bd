"""Late-row dropping against a message-by-message replay of the watermark."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.operators.watermark import drop_late, first_passing_arrivals

UTC = dt.timezone.utc
HOUR = 3_600_000_000
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def replay(rows, delay_s):
    """rows: (timestamp, partition, offset, event) -> set of (partition, offset) kept."""
    kept, seen = set(), None
    for ts, part, off, event in sorted(rows, key=lambda r: r[:3]):
        end = event.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        if seen is None or end > seen - dt.timedelta(seconds=delay_s):
            kept.add((part, off))
        seen = event if seen is None else max(seen, event)
    return kept


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "timestamp timestamp, partition int, offset long, event timestamp"
    ).withColumn("end", F.unix_micros("event") - F.pmod(F.unix_micros("event"), F.lit(HOUR)) + F.lit(HOUR))


def test_hot_arrival_second_matches_replay(spark):
    # A third of the messages share one arrival timestamp, as in a bulk reload.
    rnd = random.Random(11)
    rows = []
    for i in range(900):
        ts = T0 + dt.timedelta(hours=2) if i % 3 == 0 else T0 + dt.timedelta(seconds=20 * i)
        event = T0 + dt.timedelta(seconds=20 * i - rnd.randint(0, 7200))
        rows.append((ts, i % 4, i, event))
    got = {(r.partition, r.offset) for r in drop_late(frame(spark, rows), "event", "end", 5_000_000, HOUR).collect()}
    assert got == replay(rows, 5)


def test_edges_of_the_watermark(spark):
    rows = [
        (T0, 0, 1, T0 + dt.timedelta(hours=1, seconds=5)),          # sets the watermark to exactly 01:00
        (T0 + dt.timedelta(seconds=1), 0, 2, T0 + dt.timedelta(minutes=59)),  # window ends 01:00: late
        (T0 + dt.timedelta(seconds=1), 1, 1, T0 + dt.timedelta(hours=1)),     # window ends 02:00: kept
        (T0 + dt.timedelta(seconds=2), 0, 3, T0 + dt.timedelta(hours=1, seconds=4)),
        (T0 - dt.timedelta(seconds=1), 0, 0, T0 - dt.timedelta(hours=5)),     # first to arrive: kept
    ]
    got = {(r.partition, r.offset) for r in drop_late(frame(spark, rows), "event", "end", 5_000_000, HOUR).collect()}
    assert got == replay(rows, 5) == {(0, 0), (0, 1), (1, 1), (0, 3)}


def test_the_lookup_table_has_one_row_per_window_end(spark):
    rows = [(T0 + dt.timedelta(seconds=i), 0, i, T0 + dt.timedelta(minutes=i)) for i in range(300)]
    table = first_passing_arrivals(frame(spark, rows), "event", "end", 5_000_000, HOUR)
    assert table.count() == 5


def test_the_callers_columns_are_kept_as_they_are(spark):
    rows = [(T0, 0, 1, T0), (T0 + dt.timedelta(seconds=1), 0, 2, T0)]
    df = frame(spark, rows).withColumnRenamed("end", "__end")
    out = drop_late(df, "event", "__end", 5_000_000, HOUR)
    assert out.columns == df.columns and out.count() == 2
