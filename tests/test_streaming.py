"""Streaming jobs: stream equals batch, restarts resume, replayed batches count once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tidewater.functions.messages import decoded, with_payload
from tidewater.plans import spend
from tidewater.sources.tables import MESSAGE_SCHEMA, read_table
from tidewater.streaming import archive, dimension, spend_report

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def message_rows(n, start=0):
    # Made-up topic messages: every seventh is two hours late, every ninth payload is deliberately malformed.
    rows = []
    for i in range(start, start + n):
        t = T0 + dt.timedelta(minutes=13 * i)
        late = dt.timedelta(hours=2) if i % 7 == 3 else dt.timedelta(0)
        value = f"{i % 4},{i * 3 - 20},{(t - late):%Y-%m-%d %H:%M:%S}" if i % 9 else "broken"
        rows.append(("transactions", i % 2, i, str(i % 4), value, t))
    return rows


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder))


def batch_totals(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return {(r.account_id, r.log_ts): r.amount for r in spend.hourly_spend(decoded(df.dropDuplicates(
        ["topic", "partition", "offset"]))).collect()}


def test_report_stream_restart_and_copies(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    first, second = message_rows(40), message_rows(40, start=40)
    second = second + second[:3]  # exact copies arriving again in the same file
    land(spark, src, first, "a")
    q = spend_report.start_spend_report(stream_of(spark, src), f"{out}/t", f"{out}/q", f"{out}/ck")
    q.awaitTermination()
    land(spark, src, second, "b")
    q = spend_report.start_spend_report(stream_of(spark, src), f"{out}/t", f"{out}/q", f"{out}/ck")
    q.awaitTermination()
    got = {(r.account_id, r.log_ts): r.amount for r in spend_report.read_report(spark, f"{out}/t").collect()}
    assert got == batch_totals(spark, first + second)
    assert spark.read.parquet(f"{out}/q").count() == sum(1 for r in first + message_rows(40, 40) if r[4] == "broken")


def test_copies_in_later_batches_count_once(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    rows = message_rows(30)
    land(spark, src, rows[:20], "a")
    land(spark, src, rows[10:], "b")  # offsets 10-19 arrive again, one micro-batch later
    q = spend_report.start_spend_report(stream_of(spark, src), f"{out}/t", f"{out}/q", f"{out}/ck")
    q.awaitTermination()
    got = {(r.account_id, r.log_ts): r.amount for r in spend_report.read_report(spark, f"{out}/t").collect()}
    assert got == batch_totals(spark, rows)
    assert spark.read.parquet(f"{out}/q").count() == sum(1 for r in rows if r[4] == "broken")


def test_replayed_batch_counts_once(spark, scratch):
    rows = message_rows(30)
    batch = with_payload(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    for batch_id in (0, 0, 1):
        part = batch.where(F.col("offset") < 15) if batch_id == 0 else batch.where(F.col("offset") >= 15)
        spend_report.process_batch(part, batch_id, f"{scratch}/t", f"{scratch}/q")
    got = {(r.account_id, r.log_ts): r.amount for r in spend_report.read_report(spark, f"{scratch}/t").collect()}
    assert got == batch_totals(spark, rows)


def test_message_archive_once_per_coordinate(spark, scratch):
    src = f"{scratch}/src"
    rows = message_rows(25)
    land(spark, src, rows + rows[:2], "a")
    q = archive.start_message_archive(stream_of(spark, src), f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    q = archive.start_message_archive(stream_of(spark, src), f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    back = archive.read_archive(spark, f"{scratch}/t", MESSAGE_SCHEMA.names)
    assert back.count() == 25
    assert back.where(F.col("day") != F.to_date("timestamp")).count() == 0


def test_message_archive_keeps_copies_out_and_late_arrivals_in(spark, scratch):
    src = f"{scratch}/src"
    rows = message_rows(20)
    land(spark, src, rows[:12], "a")
    # A later batch repeats offsets 8-11 and brings one message stamped two days earlier.
    old = ("transactions", 0, 500, "1", "1,5,2024-02-28 00:00:00", T0 - dt.timedelta(days=2))
    land(spark, src, rows[8:] + [old], "b")
    q = archive.start_message_archive(stream_of(spark, src), f"{scratch}/t", f"{scratch}/ck")
    q.awaitTermination()
    back = archive.read_archive(spark, f"{scratch}/t", MESSAGE_SCHEMA.names)
    assert sorted(r.offset for r in back.collect()) == list(range(20)) + [500]


def test_dimension_table_keeps_latest(spark, scratch):
    schema = "account_id long, account_name string, segment string, home_city string, " \
             "credit_limit long, updated_at timestamp"
    b1 = spark.createDataFrame([(1, "a", "retail", "x", 1, T0), (2, "b", "smb", "y", 1, T0)], schema)
    b2 = spark.createDataFrame([(1, "a2", "retail", "x", 2, T0 + dt.timedelta(days=35)),
                                (3, "c", None, "z", None, T0 + dt.timedelta(days=34))], schema)
    for bid, b in enumerate([b1, b2, b2]):
        dimension.process_batch(b, bid, f"{scratch}/t")
    got = {r.account_id: r.account_name for r in dimension.read_dimension(spark, f"{scratch}/t").collect()}
    assert got == {1: "a2", 3: "c"}


def test_retry_loop_matches_relational_policy(spark, scratch):
    from tidewater.plans import layers
    from tidewater.streaming import layers as stream_layers
    schema = "account_id long, account_name string, segment string, home_city string, " \
             "credit_limit long, updated_at timestamp"
    # account 1 appears 25 minutes in, account 2 before everything, account 3 too late, 4 never
    changes = spark.createDataFrame([
        (1, "a", "retail", "x", 1, T0 + dt.timedelta(minutes=25)),
        (1, "a", "smb", "x", 1, T0 + dt.timedelta(minutes=70)),
        (2, "b", "smb", "y", 1, T0 - dt.timedelta(minutes=1)),
        (3, "c", "corporate", "z", 1, T0 + dt.timedelta(minutes=200))], schema)
    rows = [("transactions", 0, i, str(i % 4 + 1), f"{i % 4 + 1},{i},{(T0 + dt.timedelta(minutes=4 * i)):%Y-%m-%d %H:%M:%S}",
             T0 + dt.timedelta(minutes=4 * i)) for i in range(60)]
    tx = decoded(spark.createDataFrame(rows, MESSAGE_SCHEMA), keep=["timestamp"])
    out = f"{scratch}/retry"
    batches = [tx.where(F.col("offset") < 20), tx.where((F.col("offset") >= 20) & (F.col("offset") < 40)),
               tx.where(F.col("offset") >= 40)]
    speed = f"{scratch}/speed"
    stream_layers.process_retry_batch(batches[0], 0, changes, out, speed_path=speed)
    stream_layers.process_retry_batch(batches[1], 1, changes, out, speed_path=speed)
    stream_layers.process_retry_batch(batches[1], 1, changes, out, speed_path=speed)  # delivered again
    stream_layers.process_retry_batch(batches[2], 2, changes, out, speed_path=speed)
    stream_layers.drain(spark, changes, out, 3, speed_path=speed)
    got = sorted(tuple(r) for r in stream_layers.retry_results(spark, out).collect())
    want = sorted(tuple(r) for r in layers.retry_join(tx, changes, layers.account_versions(changes)).collect())
    assert got == want
    statuses = {r.status for r in stream_layers.retry_results(spark, out).collect()}
    assert statuses == {"joined", "dead_letter"}
    relational = layers.retry_join(tx, changes, layers.account_versions(changes)).where("status = 'joined'")
    want_speed = sorted(tuple(r) for r in layers.layer_aggregate(relational).collect())
    got_speed = sorted(tuple(r) for r in stream_layers.read_speed_table(spark, speed).collect())
    assert got_speed == want_speed


def test_windowed_averages_close_and_drop_late_rows(spark, scratch):
    from tidewater.functions.timecols import MICROS_PER_HOUR as HOUR
    from tidewater.streaming.windows import read_windows, start_windowed_average
    src = f"{scratch}/src"
    # one message per file and micro-batch: 10 at 00:10, 1 at 09:00, 1 at 09:30, a late 5 at 00:20,
    # then a message two days later that moves the watermark past every earlier window
    events = [(10, "2024-03-01 00:10:00"), (1, "2024-03-01 09:00:00"), (1, "2024-03-01 09:30:00"),
              (5, "2024-03-01 00:20:00"), (7, "2024-03-03 00:00:00")]
    for i, (amount, at) in enumerate(events):
        row = [("transactions", 0, i, "1", f"1,{amount},{at}", T0 + dt.timedelta(hours=10, seconds=i))]
        spark.createDataFrame(row, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{src}/m{i}")
    stream = (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(src))
    q = start_windowed_average(stream, f"{scratch}/tumbling", f"{scratch}/ck1")
    q.awaitTermination()
    got = {r.log_ts.astimezone(UTC).replace(tzinfo=None) if r.log_ts.tzinfo else r.log_ts: r.amount
           for r in read_windows(spark, f"{scratch}/tumbling").collect()}
    assert got == {dt.datetime(2024, 3, 1, 0): 10, dt.datetime(2024, 3, 1, 9): 1}
    q = start_windowed_average(stream, f"{scratch}/sliding", f"{scratch}/ck2", 5 * HOUR, HOUR)
    q.awaitTermination()
    sliding = {r.log_ts.astimezone(UTC).replace(tzinfo=None) if r.log_ts.tzinfo else r.log_ts: r.amount
               for r in read_windows(spark, f"{scratch}/sliding", 5 * HOUR).collect()}
    assert sliding[dt.datetime(2024, 3, 1, 0)] == 10 and sliding[dt.datetime(2024, 3, 1, 5)] == 1
    assert len(sliding) == 10


def test_lookup_batches_route_like_the_batch_join(spark, scratch):
    from tidewater.plans import layers
    from tidewater.streaming import layers as stream_layers
    schema = "account_id long, account_name string, segment string, home_city string, " \
             "credit_limit long, updated_at timestamp"
    changes = spark.createDataFrame([(1, "a", "retail", "x", 5, T0 + dt.timedelta(minutes=30)),
                                     (2, "b", None, "y", None, T0 - dt.timedelta(days=1))], schema)
    versions = layers.account_versions(changes)
    rows = message_rows(40)
    tx = decoded(spark.createDataFrame(rows, MESSAGE_SCHEMA), keep=["timestamp"])
    stream_layers.process_lookup_batch(tx.where("offset < 20"), 0, versions, scratch)
    stream_layers.process_lookup_batch(tx.where("offset >= 20"), 1, versions, scratch)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/joined").drop("batch").unionByName(
        spark.read.parquet(f"{scratch}/retry").drop("batch")).collect())
    want = sorted(tuple(r) for r in layers.lookup_join(tx, versions).collect())
    assert got == want
    assert {r.route for r in spark.read.parquet(f"{scratch}/retry").collect()} == {"retry"}


def test_table_stream_reads_folder_tables_in_bounded_batches(spark, scratch):
    from tidewater.sources.tables import read_table_stream
    rows = message_rows(30)
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(f"{scratch}/spend_messages.parquet")
    seen = []
    q = (read_table_stream(spark, scratch, "spend_messages", max_files_per_trigger=1).writeStream
         .foreachBatch(lambda df, bid: seen.append(df.count()))
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sum(seen) == 30 and len([n for n in seen if n]) == 3


def test_report_over_split_table_with_every_message_twice(spark, scratch, data_root):
    # Every message of the table appears twice, spread over four files streamed one per batch.
    tables = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, tables, "spend_messages")
    raw.unionByName(raw).repartition(4).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    q = spend_report.start_spend_report(stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck")
    q.awaitTermination()
    got = spend_report.read_report(spark, f"{scratch}/t")
    want = spend.hourly_spend_job(spark, tables)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retry_loop_over_split_table_with_every_message_twice(spark, scratch, data_root):
    from tidewater.plans import layers
    from tidewater.streaming import layers as stream_layers
    # Every message of the table appears twice, spread over four files streamed one per batch.
    tables = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, tables, "spend_messages")
    raw.unionByName(raw).repartition(4).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src")
    changes = read_table(spark, tables, "account_changes")
    out = f"{scratch}/retry"
    q = stream_layers.start_retry_loop(stream, changes, out, f"{scratch}/ck")
    q.awaitTermination()
    stream_layers.drain(spark, changes, out, stream_layers.last_batch_id(spark, out) + 1)
    got = stream_layers.retry_results(spark, out)
    tx = spend.transactions(spark, tables, keep=["timestamp"])
    want = layers.retry_join(tx, changes, layers.account_versions(changes)).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
