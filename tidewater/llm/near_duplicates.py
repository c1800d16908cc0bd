"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Two texts are linked if their sets of word shingles have a Jaccard similarity of at
least the threshold. The steps:

1. Texts with the same shingle set form one class, so copies are handled once.
2. Each class is posted under the (coordinate, value) pairs of its signature. Classes
   that agree in ``MATCHES`` coordinates must share one of their ``COORDINATES -
   MATCHES + 1`` rarest pairs, so only these are posted.
3. Classes that meet under a rare pair are all compared. Under a frequent pair, each
   class is compared with one central class (that with the fewest shingles of its own);
   a class that these links leave in another component is compared with those that share
   one of its edits, the shingles that its nearest centre lacks, and with those small
   enough to be linked to it without. Classes in one component need no further comparison.
4. Pairs that agree in enough coordinates are confirmed on the full shingle sets.
5. Components of the confirmed links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storing import stored
from tidewater.llm.words import by_size, hash_words, mix, shingles

COORDINATES = 32
# At a similarity of 0.8, fewer than 14 of 32 coordinates agree with a chance below 1e-6.
MATCHES = 14
RARE = 16
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_HIGH = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            runs, ends = shingles(*hash_words(batch["text"]), width, whole_if_shorter=True)
            sizes, nodes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            for i in np.flatnonzero(np.diff(ends)):
                own = np.unique(runs[ends[i]:ends[i + 1]])
                sizes[i], nodes[i] = len(own), mix(own).sum(dtype=np.uint64)
            full = np.flatnonzero(sizes)
            least = np.empty((len(full), COORDINATES), np.uint64)
            for k, seed in enumerate(_SEEDS if len(full) else []):
                least[:, k] = np.minimum.reduceat((runs ^ seed) * _SEEDS[-1 - k], ends[full]) >> np.uint64(32)
            lists = np.zeros(batch.num_rows + 1, np.int32)
            lists[1:] = np.cumsum(sizes > 0) * COORDINATES
            pairs = pa.ListArray.from_arrays(pa.array(lists), pa.array((least | _HIGH).ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["locator"], pa.array(nodes.view(np.int64)), pa.array(sizes), pairs],
                ["doc_id", "locator", "node", "n", "pairs"])
    return run


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            runs, ends = shingles(*hash_words(batch["text"]), width, whole_if_shorter=True)
            nodes = batch["node"].to_numpy()
            for i in range(batch.num_rows):
                own = np.unique(runs[ends[i]:ends[i + 1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), nodes[i])), pa.array(np.full(len(own), len(own))), pa.array(own)],
                    ["node", "n", "shingle"])
    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text_a"):
            left, right = (shingles(*hash_words(batch[c]), width, whole_if_shorter=True)
                           for c in ("text_a", "text_b"))
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = (np.unique(runs[ends[i]:ends[i + 1]]) for runs, ends in (left, right))
                shared = len(a) + len(b) - len(np.union1d(a, b))
                linked[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
            keep = pa.array(linked)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])
    return run


def _beside_centre(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text_a"):
            left, right = (shingles(*hash_words(batch[c]), width, whole_if_shorter=True)
                           for c in ("text_a", "text_b"))
            shared, edits = np.zeros(batch.num_rows, np.int64), []
            for i in range(batch.num_rows):
                a, b = (np.unique(runs[ends[i]:ends[i + 1]]) for runs, ends in (left, right))
                edits.append(np.setdiff1d(a, b, assume_unique=True).view(np.int64))
                shared[i] = len(a) - len(edits[i])
            yield pa.RecordBatch.from_arrays([batch["a"], pa.array(shared), pa.array(edits, pa.list_(pa.int64()))],
                                             ["node", "shared", "edits"])
    return run


def _member(name: str) -> Column:
    return F.struct("node", "n", "pairs", "own").alias(name)


def _likely(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of different classes that sizes, own shingles and signatures allow to be linked.

    A link needs a common part of ``percent / (100 + percent)`` of both sizes' sum, and
    no shingle that only one class has is in it.
    """
    needed = F.expr(f"{percent} * (x.n + y.n)")
    return (pairs.where((F.col("x.node") != F.col("y.node"))
                        & ((100 + percent) * (F.col("x.n") - F.col("x.own")) >= needed)
                        & ((100 + percent) * (F.col("y.n") - F.col("y.own")) >= needed)
                        & (F.size(F.array_intersect("x.pairs", "y.pairs")) >= MATCHES))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    return stored(_with_texts(pairs, texts).mapInArrow(_confirm(width, percent), "a long, b long"), "near-duplicates")


def _size_bin(size: Column) -> Column:
    return F.floor(F.log(size.cast("double")) * 20).cast("int")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are ``percent`` % similar or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links reach),
    ``kept`` (whether that is the row's own) and ``locator`` (a hash of the text). ASCII letters are compared in lower
    case. A text of fewer than ``width`` words counts as one shingle. A null text, or one
    without words, has no shingle and is its own group. Repeated rows are in one group;
    rows with a null doc_id take part, and a group of only such rows has a null id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("locator"))
    sketches = stored(docs.mapInArrow(
        _sketch(width), "doc_id long, locator long, node long, n long, pairs array<long>"), "near-duplicates")
    classes = stored(sketches.where("n > 0").groupBy("node", "n").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("locator", "doc_id", "pairs")).alias("first"))
        .select("node", "n", "least_id", "first.*"), "near-duplicates")

    posted = classes.select("node", F.explode("pairs").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    prefix = (posted.join(shared, "pair").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("df", "pair"))).alias("met"))
              .select("node", F.explode(F.expr(
                  f"slice(met, 1, greatest(0, size(met) - {MATCHES - 1}))")).alias("m"))
              .select("node", "m.*"))
    postings = stored(prefix.join(classes.select("node", "n", "pairs"), "node")
                      .withColumn("own", F.lit(0).cast("long")), "near-duplicates")

    few, many = postings.where(F.col("df") <= RARE), postings.where(F.col("df") > RARE)
    met = stored(_likely(few.select("pair", _member("x")).join(few.select("pair", _member("y")), "pair")
                         .where("x.node < y.node"), percent), "near-duplicates")
    needed = (met.select(F.col("a").alias("node")).unionByName(met.select(F.col("b").alias("node")))
              .unionByName(many.select("node")).distinct())
    texts = stored(
        docs.join(classes.join(needed, "node").select("node", "locator", F.col("doc_id").alias("first_id")),
                  "locator").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("node", "text").dropDuplicates(["node"]), "near-duplicates")
    links = _confirmed(met, texts, width, percent)

    shingled = (texts.join(many.select("node").distinct(), "node").select("node", "text")
                .mapInArrow(_shingle_rows(width), "node long, n long, shingle long"))
    only = (shingled.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"), F.min("node").alias("node")).where("df = 1")
            .groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    many = stored(many.drop("own").join(only, "node", "left").fillna(0, ["own"]), "near-duplicates")
    central = many.groupBy("pair").agg(F.min(F.struct(
        (F.col("own") / F.col("n")).alias("share"), "node", "n", "pairs", "own")).alias("y"))
    to_centre = _likely(many.select("pair", _member("x")).join(central, "pair"), percent)
    central_links = _confirmed(to_centre, texts, width, percent)

    roots = stored(connected_components(
        links.unionByName(central_links).toDF("src", "dst"), "near-duplicates"), "near-duplicates")
    many = stored(many.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "near-duplicates")
    central = many.groupBy("pair").agg(F.min(F.struct(
        (F.col("own") / F.col("n")).alias("share"), "node", "root", "pairs")).alias("centre"))

    def reach(common: str) -> Column:
        """The greatest size of a set that can be linked to one of size ``n`` by ``common`` shingles."""
        return F.expr(f"{100 + percent} * {common} / {percent} - n")

    loose = (many.join(central, "pair").where("root <> centre.root")
             .where(reach("(n - own)") * 100 >= F.col("n") * percent))
    nearest = loose.groupBy(F.col("node").alias("a")).agg(F.max(F.struct(
        F.size(F.array_intersect("pairs", "centre.pairs")), F.col("centre.node").alias("b"))).getField("b").alias("b"))
    beside = stored(_with_texts(nearest, texts).mapInArrow(
        _beside_centre(width), "node long, shared long, edits array<long>"), "near-duplicates")
    # Without a common edit, a link has only shingles of the centre, so the other set is small.
    probes = (loose.join(beside.select("node", "shared"), "node").withColumn("reach", reach("shared"))
              .where(F.col("reach") * 100 >= F.col("n") * percent)
              .select("pair", "root", "reach", _member("x"), F.explode(F.sequence(
                  _size_bin(F.col("n") * percent / 100), _size_bin(F.col("reach")))).alias("bin")))
    others = many.select("pair", F.col("root").alias("other"), _member("y"), _size_bin(F.col("n")).alias("bin"))
    smaller = probes.join(others, ["pair", "bin"]).where("root <> other AND y.n <= reach").select("x", "y")
    members = many.select("node", "root", _member("member")).dropDuplicates(["node"])
    # Let a class have ``shared`` shingles of its centre. A link to a set of more than reach(shared) needs common
    # edits, the more the larger the set is. So one of them has so many more frequent edits before it (``rank``)
    # that the set is no larger than reach(shared + rank + 1). Both bounds are widened against rounding.
    frequent = shingled.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    ranked = (beside.select(F.col("node").alias("a"), "shared", F.explode("edits").alias("shingle"))
              .join(frequent, "shingle").groupBy("a", "shared")
              .agg(F.sort_array(F.collect_list(F.struct("df", "shingle")), asc=False).alias("met"))
              .select("a", "shared", F.posexplode("met").alias("rank", "m"))
              .join(members.select(F.col("node").alias("a"), "member.n"), "a")
              .select("a", "m.shingle", (F.greatest(reach("shared"), F.col("n") * percent / 100) - 0.001).alias("over"),
                      (F.least(reach("(shared + rank + 1)"), F.col("n") * 100 / percent) + 0.001).alias("upto"))
              .where("over <= upto")
              .withColumn("bin", F.explode(F.sequence(_size_bin(F.col("over")), _size_bin(F.col("upto"))))))
    holders = shingled.select("shingle", F.col("node").alias("b"), F.col("n").alias("size"),
                              _size_bin(F.col("n")).alias("bin"))
    edited = (ranked.join(holders, (ranked["shingle"] == holders["shingle"]) & (ranked["bin"] == holders["bin"])
                          & F.expr("a <> b AND size BETWEEN over AND upto"))
              .select("a", "b").distinct()
              .join(members.toDF("a", "root", "x"), "a").join(members.toDF("b", "other", "y"), "b")
              .where("root <> other").select("x", "y"))
    rest = _likely(smaller.unionByName(edited), percent)
    loose_links = _confirmed(rest, texts, width, percent)

    roots = connected_components(roots.toDF("src", "dst").unionByName(loose_links.toDF("src", "dst")),
                                 "near-duplicates")
    grouped = classes.join(roots, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    groups = grouped.join(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    return (sketches.select("doc_id", "node", "n", "locator")
            .join(groups.select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.col("doc_id").eqNullSafe(F.when(F.col("n") > 0, F.col("component_id")).otherwise(
                        F.col("doc_id"))).alias("kept"), "locator"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that with the smallest doc_id.

    Texts without words count as copies of each other only if doc_id and text are equal.
    """
    kept = (near_duplicates(docs, width, percent).where("kept")
            .select(F.xxhash64("doc_id", "locator").alias("__row")).distinct())
    return (docs.withColumn("__row", F.xxhash64("doc_id", F.xxhash64("text")))
            .join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row"))
