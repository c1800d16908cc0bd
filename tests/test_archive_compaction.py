"""Compacting the message archive while its stream writes on. All messages are made up."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.test_streaming import T0, land, stream_of
from tidewater.streaming import archive


def day_messages(low, high):
    return [("transactions", i % 2, i, None if i % 5 == 0 else "k", f"value {i}" * 20,
             None if i % 10 == 7 else T0 + dt.timedelta(hours=7 * (i % 9))) for i in range(low, high)]


def files_by_day(table):
    return Counter(f.split("/")[-3] for f in glob.glob(f"{table}/day=*/batch=*/*.parquet"))


def stored(spark, table):
    return sorted(archive.read_messages(spark, table).drop("day").collect(), key=lambda r: r.offset)


def test_compaction_between_runs_of_the_stream(spark, scratch):
    source, table, checkpoint = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    assert archive.compact_messages(spark, table, checkpoint) is None

    def stream_on():
        archive.start_message_archive(stream_of(spark, source), table, checkpoint).awaitTermination()

    for name, low in (("a", 0), ("b", 40), ("c", 80)):
        land(spark, source, day_messages(low, low + 50), name)  # ten messages of each file come again in the next
    stream_on()
    before = stored(spark, table)
    assert [r.offset for r in before] == list(range(130)) and max(files_by_day(table).values()) == 3
    replaced = archive.compact_messages(spark, table, checkpoint)
    assert set(files_by_day(table).values()) == {1} and len(files_by_day(table)) == 4
    assert stored(spark, table) == before
    assert len(glob.glob(f"{replaced}/day=*/batch=*")) == 12
    assert archive.compact_messages(spark, table, checkpoint) is None

    land(spark, source, day_messages(100, 150), "d")
    stream_on()
    assert [r.offset for r in stored(spark, table)] == list(range(150))
    archive.compact_messages(spark, table, checkpoint, target_bytes=4000)
    assert [r.offset for r in stored(spark, table)] == list(range(150))
    assert not glob.glob(f"{table}.staging-*")


def test_days_in_few_files_are_not_read(spark, scratch):
    source, table, checkpoint = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    land(spark, source, [("transactions", 0, 0, None, "early", T0 - dt.timedelta(days=9))], "a")
    for name, low in (("b", 1), ("c", 41)):
        land(spark, source, day_messages(low, low + 40), name)
    archive.start_message_archive(stream_of(spark, source), table, checkpoint).awaitTermination()
    alone = glob.glob(f"{table}/day=2024-02-21/batch=*/*.parquet")
    assert len(alone) == 1
    with open(alone[0], "wb") as f:
        f.write(b"made-up damage")
    assert archive.compact_messages(spark, table, checkpoint)
    assert glob.glob(f"{table}/day=2024-02-21/batch=*/*.parquet") == alone
    assert set(files_by_day(table).values()) == {1}
    later = spark.read.schema("offset long, day date").parquet(table).where("day IS NULL OR day >= '2024-03-01'")
    assert sorted(r.offset for r in later.collect()) == list(range(1, 81))


def test_a_failed_count_leaves_the_old_files(spark, scratch, monkeypatch):
    source, table, checkpoint = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    for name, low in (("a", 0), ("b", 40)):
        land(spark, source, day_messages(low, low + 40), name)
    archive.start_message_archive(stream_of(spark, source), table, checkpoint).awaitTermination()
    before, files = stored(spark, table), files_by_day(table)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: write(
        self._df.where("offset != 7").write.partitionBy("day", "batch") if ".staging-" in path else self, path, *a, **b))
    with pytest.raises(RuntimeError, match="do not have the rows"):
        archive.compact_messages(spark, table, checkpoint)
    assert stored(spark, table) == before and files_by_day(table) == files


def test_a_failed_swap_puts_the_old_files_back(spark, scratch, monkeypatch):
    source, table, checkpoint = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ck"
    for name, low in (("a", 0), ("b", 40)):
        land(spark, source, day_messages(low, low + 40), name)
    archive.start_message_archive(stream_of(spark, source), table, checkpoint).awaitTermination()
    before, files = stored(spark, table), files_by_day(table)
    real = archive.filesystem

    class Failing:
        def __init__(self, fsys):
            self.fsys = fsys

        def __getattr__(self, name):
            return getattr(self.fsys, name)

        def move(self, source, target):
            if ".staging-" in source:
                raise OSError("made up")
            self.fsys.move(source, target)

    monkeypatch.setattr(archive, "filesystem", lambda p: (Failing(real(p)[0]), real(p)[1]))
    with pytest.raises(OSError):
        archive.compact_messages(spark, table, checkpoint)
    assert stored(spark, table) == before and files_by_day(table) == files
