"""Property tests: tokenizing, ordinal ranking and late-row dropping against plain Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import text_tokens
from tidewater.operators.relational import with_ordinal
from tidewater.operators.watermark import drop_late

# Generated text mixes spaces, tabs, every line break form and a few letters.
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab \t\r\nÜ")), max_size=30))


def java_split_lines(t):
    if not t:
        return []
    lines = re.split(r"\r\n|\n|\r", t)
    if lines[-1] == "":
        lines = lines[:-1]
    out = []
    for ln in lines:
        if ln == "":
            out.append("")
            continue
        parts = ln.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        out.extend(parts)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokens_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    got = {r.id: list(r.t) for r in df.select("id", text_tokens("text").alias("t")).collect()}
    assert got == {i: java_split_lines(t) for i, t in enumerate(texts)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.text(alphabet="abcé", min_size=1, max_size=4), st.integers(1, 5), min_size=1, max_size=40))
def test_ordinal_is_the_sorted_position(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: r["rank"] for r in with_ordinal(df, [F.col("n").desc(), F.col("word").asc()]).collect()}
    ordered = sorted(counts, key=lambda w: (-counts[w], w.encode("utf-8")))
    assert got == {w: i + 1 for i, w in enumerate(ordered)}


T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HOUR_US = 3_600_000_000
# (arrival second, partition, event minute offset): arrival seconds collide often.
MESSAGES = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1), st.integers(-300, 300)),
                    min_size=1, max_size=25)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(MESSAGES, st.integers(0, 3600))
def test_drop_late_matches_replay(spark, messages, delay_s):
    rows = [(T0 + dt.timedelta(seconds=ts), part, off, T0 + dt.timedelta(minutes=m))
            for off, (ts, part, m) in enumerate(messages)]
    kept, seen = set(), None
    for ts, part, off, event in sorted(rows, key=lambda r: r[:3]):
        end = event.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
        if seen is None or end > seen - dt.timedelta(seconds=delay_s):
            kept.add(off)
        seen = event if seen is None else max(seen, event)
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, event timestamp")
    t = F.unix_micros("event")
    df = df.withColumn("end", t - F.pmod(t, F.lit(HOUR_US)) + F.lit(HOUR_US))
    got = {r.offset for r in drop_late(df, "event", "end", delay_s * 1_000_000, HOUR_US).collect()}
    assert got == kept
