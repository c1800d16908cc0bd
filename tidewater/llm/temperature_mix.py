"""Mix sources to tempered weights, as blocks in random order under a token budget.

Each source's share of tokens is raised to an exponent between 0 (equal weights) and 1
(as found). The exponent is found by narrowing an interval until the weights have the
wanted entropy, without repeating any source beyond a limit. The budget is the smallest
one that uses every document at least once, so nothing is dropped: sources whose weight
grew are passed over again, the last time in part, by whole blocks of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storing import stored

BLOCKS = 256
PROBES = 15
ROUNDS = 5


def count_words(text: Column) -> Column:
    """Number of words (runs of characters other than ASCII white space); null counts as empty."""
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.translate(plain, " ", "")) + 1).cast("long")


def tempered_exponent(sources: DataFrame, evenness: float, max_passes: float) -> float:
    """The largest exponent whose weights have ``evenness`` of the greatest possible entropy,
    or the smallest that needs at most ``max_passes`` passes over a source, if that is larger.

    ``sources`` has the ``tokens`` of each source. Only sums over all sources reach the driver.
    """
    total, n, least, most = sources.agg(F.sum("tokens"), F.count(F.lit(1)), F.min("tokens"), F.max("tokens")).first()
    if not n or least == most:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        probes = [low + (high - low) * i / (PROBES + 1) for i in range(1, PROBES + 2)]
        sums = sources.agg(*[F.sum(F.pow(share, F.lit(a))) for a in probes],
                           *[F.sum(F.pow(share, F.lit(a)) * F.log(share)) for a in probes]).first()
        step = (high - low) / (PROBES + 1)
        for a, powers, logs in zip(probes, sums[:len(probes)], sums[len(probes):], strict=True):
            if math.log(powers) - a * logs / powers < evenness * math.log(n):
                break
            low = a
        high = min(1.0, low + step)
    # The smallest source is passed over (most / least) ** (1 - exponent) times as often as the largest.
    return max(low, 1 - math.log(max_passes) / math.log(most / least))


def _draw(*parts: Column) -> Column:
    """A number from 0 to 1 (exclusive) drawn by a hash."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, evenness: float = 0.9, max_passes: float = 2.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that the sources' shares of words follow tempered weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns its columns, ``pass`` (0 for the
    first use of a document) and ``mix_order`` (0 to 1): read in this order, every stretch
    has the sources in their weights, each as its blocks in a new random order per pass.
    Every document is used at least once. The tokens of a source meet its budget up to a block,
    1/256 of it. A null source is a source; sources without words are passed over once;
    rows with the same doc_id and text are in the same block. Columns of the caller's
    named like the two are replaced.
    """
    docs = docs.drop("pass", "mix_order")
    block = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(BLOCKS))
    blocks = stored(docs.select("source", block.alias("block"), count_words(F.col("text")).alias("tokens"))
                    .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "temperature-mix")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    exponent = tempered_exponent(sources, evenness, max_passes)
    most = sources.agg(F.max("tokens")).first()[0]
    passes = F.pow(F.lit(most) / F.col("tokens"), F.lit(1 - exponent))
    last = F.floor("passes").cast("int")
    running = F.sum("size").over(Window.partitionBy("of").orderBy("draw", "block")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    plan = (sources.select(F.col("source").alias("of"), F.col("tokens").alias("all"), passes.alias("passes"))
            .join(blocks.withColumnRenamed("tokens", "size"), F.col("of").eqNullSafe(F.col("source")))
            .withColumn("draw", _draw(F.col("block"), last, F.lit(seed)))
            .withColumn("before", running - F.col("size") / 2)
            .groupBy("of", "passes").agg(F.coalesce(
                F.max(F.when(F.col("before") <= (F.col("passes") - last) * F.col("all"), F.col("draw"))),
                F.lit(-1.0)).alias("cut"))
            .select(F.struct("of", "passes", "cut").alias("__plan")))

    full = F.coalesce(F.floor("__plan.passes").cast("int"), F.lit(1))
    once_more = _draw(F.col("__block"), full, F.lit(seed)) <= F.coalesce("__plan.cut", F.lit(-1.0))
    return (docs.withColumn("__block", block)
            .join(plan, F.col("source").eqNullSafe(F.col("__plan.of")), "left")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), full - 1 + once_more.cast("int"))))
            .withColumn("mix_order", (F.col("pass") + _draw(F.col("__block"), F.col("pass"), F.lit(seed)))
                        / F.coalesce("__plan.passes", F.lit(1.0)))
            .withColumn("mix_order", F.least("mix_order", F.lit(1.0)))
            .select(*docs.columns, "pass", "mix_order"))
