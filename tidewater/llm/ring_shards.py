"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Documents are ordered by their place on the ring. A shard takes the documents before its
points until it holds its share; the rest continue clockwise to the next shard with
room. Which stretch of the order goes where follows from the number of documents before
each point, so the plan is made from these counts and applied to all rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storing import stored

POINTS = 64
_LOCAL = (1 << 33) - 1  # monotonically_increasing_id: partition above, row in the partition below


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions (signed 64-bit) of every shard's virtual nodes, and their shards."""
    places = np.array([xxhash.xxh64_intdigest(f"{s}/{p}") for s in range(shards) for p in range(points)], np.uint64)
    order = np.argsort(places.view(np.int64), kind="stable")
    return places.view(np.int64)[order], np.repeat(np.arange(shards), points)[order]


def bounded_loads(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """Stretches ``(first document, shard, first slot)`` of the ring order, given the documents before each point.

    Every shard takes ``sum(counts) // shards`` documents, the first ones one more. A point
    takes its own documents first, then those that overflowed on the way to it.
    """
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, stretches, moving = [0] * shards, [], []
    ends = np.cumsum(counts).tolist()
    for turn in range(2):
        for end, count, shard in zip(ends, counts.tolist(), owners.tolist(), strict=True):
            waiting = ([(end - count, end)] if count and not turn else []) + moving
            moving = []
            for start, stop in waiting:
                taken = min(stop - start, room[shard])
                if taken:
                    stretches.append((start, shard, filled[shard]))
                    filled[shard] += taken
                    room[shard] -= taken
                if start + taken < stop:
                    moving.append((start + taken, stop))
    return sorted(stretches)


def shard_by_ring(docs: DataFrame, shards: int = 40, key: str = "doc_id", points: int = POINTS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most, also if one key holds most rows: rows of one
    place on the ring are cut by their number. Null keys have one place on the ring.
    An empty table stays empty. Columns of the caller's named like the two are replaced.
    """
    places, owners = ring(shards, points)
    docs = docs.drop("shard", "slot")
    placed = (docs.withColumn("__place", F.xxhash64(key)).withColumn("__row", F.monotonically_increasing_id()))
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = stored(placed.repartitionByRange(parts, "__place", "__row").sortWithinPartitions("__place", "__row")
                     .withColumn("__at", F.monotonically_increasing_id()), "ring-shards")

    def before_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(places), np.int64)
        for batch in batches:
            total += np.bincount(np.searchsorted(places, batch[0].to_numpy()) % len(places), minlength=len(places))
        yield pa.RecordBatch.from_pydict({"point": np.arange(len(places)), "n": total})

    counts = np.zeros(len(places), np.int64)
    for point, n in ordered.select("__place").mapInArrow(before_points, "point long, n long").groupBy("point").agg(
            F.sum("n")).collect():
        counts[point] = n
    # Documents after the last point wrap around to the first one, yet come last in the order.
    wrapped = ordered.where(F.col("__place") > int(places[-1])).count()
    sizes = (ordered.groupBy(F.shiftright("__at", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy("part").toPandas())
    total = int(counts.sum())
    stretches = bounded_loads(counts, owners, shards)
    starts = np.array([s[0] for s in stretches], np.int64)
    numbers = np.array([s[1:] for s in stretches], np.int64).reshape(-1, 2)
    part_ids, offsets = sizes["part"].to_numpy(), (sizes["n"].cumsum() - sizes["n"]).to_numpy()

    @F.pandas_udf("shard int, slot long")
    def assign(at: pd.Series) -> pd.DataFrame:
        at = at.to_numpy()
        nth = (offsets[np.searchsorted(part_ids, at >> 33)] + (at & _LOCAL) + wrapped) % total
        stretch = np.searchsorted(starts, nth, "right") - 1
        return pd.DataFrame({"shard": numbers[stretch, 0].astype("int32"),
                             "slot": numbers[stretch, 1] + nth - starts[stretch]})

    return (ordered.withColumn("__to", assign("__at")).select(*docs.columns, "__to.shard", "__to.slot"))


def slots_in_order(sharded: DataFrame, order: str) -> DataFrame:
    """Number the slots of every shard anew by the column ``order``, which is dropped; ties in any order.

    Rows are sorted by range, so a shard is never gathered in one task. Shards stay as
    they are; an empty table stays empty.
    """
    parts = max(1, int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = stored(sharded.repartitionByRange(parts, "shard", order).sortWithinPartitions("shard", order)
                     .drop("slot", order).withColumn("__at", F.monotonically_increasing_id()), "ring-shards")
    part = F.shiftright("__at", 33)
    runs = (ordered.groupBy("shard", part.alias("__part")).agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("n"))
            .withColumn("__before", F.sum("n").over(Window.partitionBy("shard").orderBy("__part")) - F.col("n")))
    return (ordered.withColumn("__part", part).join(F.broadcast(runs.drop("n")), ["shard", "__part"])
            .select(*[c for c in ordered.columns if c not in ("shard", "__at")], "shard",
                    (F.col("__at") - F.col("__first") + F.col("__before")).alias("slot")))
