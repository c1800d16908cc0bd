"""Inputs that must not slip through, and values that must survive a round trip."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from tidewater.functions.messages import parse_payload
from tidewater.plans.traffic import DIGITS
from tidewater.sources import files
from tidewater.sources.topics import _int_key, keyed_messages
from tidewater.streaming import layers


def test_trailing_line_breaks_do_not_decode(spark):
    good = "7,12,2024-03-08 00:46:58.019"
    df = spark.createDataFrame([(good,), (good + "\n",), (good + "\r",)], "value string")
    assert [r[0] is not None for r in df.select(parse_payload(F.col("value"))).collect()] == [True, False, False]
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "value string")
    assert [r[0] for r in df.select(F.col("value").rlike(DIGITS)).collect()] == [True, False, False]


def test_negative_integer_keys_round_trip(spark):
    keys = [-2, -(1 << 31), 0, 5, (1 << 31) - 1]
    df = keyed_messages(spark.createDataFrame([(k,) for k in keys], "k int"), "k", F.lit("v"), int_keys=True)
    assert [int(r[0]) for r in df.select(_int_key(F.col("key"))).collect()] == keys


def test_csv_keeps_spaces_and_small_numbers(spark, scratch):
    df = spark.createDataFrame([(" a ", 1e-20), ("b", 0.0005)], "t string, x double")
    files.sink_csv(df, scratch)
    assert sorted(map(tuple, spark.read.schema(df.schema).csv(scratch).collect())) == [(" a ", 1e-20), ("b", 0.0005)]


def test_settled_transactions_stay_settled(spark, scratch):
    """An empty pending batch in the middle, then a drain, then more messages."""
    start = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)
    changes = spark.createDataFrame([(1, "n", "retail", "c", 5, start)],
                                    "account_id long, account_name string, segment string, home_city string, "
                                    "credit_limit long, updated_at timestamp")

    def batch(offset, account, minutes):
        when = start + datetime.timedelta(minutes=minutes)
        return spark.createDataFrame([("t", 0, offset, account, 10 ** offset, when, when)],
                                     "topic string, partition int, offset long, account_id long, amount long, "
                                     "transaction_time timestamp, timestamp timestamp")

    speed = f"{scratch}/speed"
    step = layers.BATCH_STEP
    for i, tx in enumerate([batch(0, 1, -5), batch(1, 1, 20), batch(2, 1, 25)]):
        layers.process_retry_batch(tx, i * step, changes, scratch, speed_path=speed)
    layers.drain(spark, changes, scratch, layers.last_batch_id(spark, scratch) + 1, speed_path=speed)
    layers.process_retry_batch(batch(3, 1, 30), 3 * step, changes, scratch, speed_path=speed)
    layers.process_retry_batch(batch(4, 9, 31), 4 * step, changes, scratch, speed_path=speed)
    results = layers.retry_results(spark, scratch).collect()
    assert sorted(r.offset for r in results) == [0, 1, 2, 3]
    assert layers.read_speed_table(spark, speed).agg(F.sum("txn_count"), F.sum("amount")).first()[:] == (4, 1111)
