"""Find and sanitise personal data by how much words disclose about it.

Email addresses, network addresses, card and phone numbers are found by pattern. Other words
of the same text can give them away too: a word that hardly occurs in the corpus except
together with one address names its owner. What a reader of the word still doesn't know
about the entity is ``-log2 p(entity | word)`` bits, estimated from the documents that hold
both. Words that leave at most one bit are generalised; those that leave next to nothing are removed.

Everything is built-in column expressions. Positions come from running sums over the pieces
of a text, so a text with very many matches takes time in proportion to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storing import stored

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "general", "remove")
# Possessive forms, begun only where no earlier start could have matched, keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Bits that a word may leave open at most. One more document with the word, but without the entity, is assumed:
# a word seen once, beside the entity, leaves one bit; one seen four times, always beside it, a third.
GENERALISE, REMOVE, ASSUMED = 1.0, 0.33, 1
_SPANS = "array<struct<start:int,kind:int,stop:int>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether digits pass the Luhn test: from the right, every second one is doubled, less 9 if over 9."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(
        F.when(i % 2 == 1, d.try_cast("int") * 2 - F.when(d > "4", 9).otherwise(0)).otherwise(d.try_cast("int")),
        F.lit(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & _luhn(_digits(found))
    return F.length(_digits(found)).between(9, 15) if kind == "phone" else F.lit(True)


def _placed(pieces: DataFrame, *of: str) -> DataFrame:
    """``pieces`` (columns ``of``, ``i``, ``piece``) with where each begins and ends in its text, in code points."""
    running = Window.partitionBy(*of).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (pieces.withColumn("stop", F.sum(F.length("piece")).over(running).cast("int"))
            .withColumn("start", F.col("stop") - F.length("piece")))


def _marked(text: Column, kind: str) -> Column:
    """``text`` with every match of a kind's pattern between two marks."""
    return F.regexp_replace(F.translate(text, "\x01", "\x02"), PATTERNS[kind], "\x01$0\x01")


def _entities(texts: DataFrame) -> DataFrame:
    """``key, start, kind, stop, value`` of every match in ``texts (key, text)`` that passes its kind's test."""
    pieces = texts.select("key", F.posexplode(F.array(*[F.split(_marked(F.col("text"), kind), "\x01") for kind in BASE]))
                          .alias("kind", "parts")).select("key", "kind", F.posexplode("parts").alias("i", "piece"))
    valid = F.coalesce(*[F.when(F.col("kind") == k, _valid(kind, F.col("piece"))) for k, kind in enumerate(BASE)])
    return (_placed(pieces, "key", "kind").where("i % 2 = 1").where(valid)
            .select("key", "start", "kind", "stop", F.col("piece").alias("value")))


def _revealing(docs: DataFrame, texts: DataFrame, entities: DataFrame) -> DataFrame:
    """``key, start, kind, stop`` of the words that reveal an entity of their text.

    Entities in the same texts are told by the same words, so they are judged once.
    """
    value = F.when(F.col("kind") >= 2, _digits(F.col("value"))).otherwise(F.lower("value"))
    held = entities.select("key", "kind", value.alias("value")).distinct()
    places = held.groupBy("kind", "value").agg(F.struct(
        F.bit_xor(F.xxhash64("key", F.lit(1))), F.bit_xor(F.xxhash64("key", F.lit(2)))).alias("group"))
    groups = held.join(places, ["kind", "value"]).select("key", "group").distinct()

    letters = F.split("text", r"(?<=\p{L})(?=\P{L})|(?<=\P{L})(?=\p{L})")
    words = stored(_placed(texts.select("key", "rows", F.posexplode(letters).alias("i", "piece")), "key", "rows")
                   .where(F.col("piece").rlike(r"^\p{L}"))
                   .select("key", "rows", F.lower("piece").alias("word"), "start", "stop"), "disclosure")
    known = (docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("with_word")))
    both = (words.select("key", "rows", "word").distinct().join(groups, "key")
            .groupBy("group", "word").agg(F.sum("rows").alias("both")))
    left_open = -F.log2(F.col("both") / (F.greatest("with_word", "both") + ASSUMED))
    told = (both.join(known, "word").withColumn("bits", left_open).where(F.col("bits") <= GENERALISE)
            .join(groups, "group").groupBy("key", "word").agg(F.min("bits").alias("bits")))
    kind = F.when(F.col("bits") <= REMOVE, KINDS.index("remove")).otherwise(KINDS.index("general"))
    revealing = words.join(told, ["key", "word"]).select("key", "start", kind.alias("kind"), "stop")
    return _outside(revealing, entities)


def _outside(terms: DataFrame, entities: DataFrame) -> DataFrame:
    """``terms`` that don't begin inside an entity of their text."""
    before = Window.partitionBy("key").orderBy("start", F.col("kind")).rowsBetween(Window.unboundedPreceding, 0)
    both = terms.unionByName(entities.select("key", "start", "kind", "stop"))
    return (both.withColumn("taken", F.max(F.when(F.col("kind") < len(BASE), F.col("stop"))).over(before))
            .where((F.col("kind") >= len(BASE)) & (F.coalesce("taken", F.lit(0)) <= F.col("start"))).drop("taken"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(F.lit(list(KINDS)), s["kind"]), s["start"], s["stop"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole ``text`` of ``docs``, one row each.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``; ``base_sha256``, the digest of
    their spans; ``spans``, these and the revealing words as ``kind:start:end`` in code points, by
    start, joined with commas; and ``found``, the same as an array for ``sanitised``. Every word of a
    text with an entity is judged, however far from it. A null text counts as empty; repeated rows each
    have a row and count as documents; a long text takes time in proportion to its length; other
    columns are ignored; no rows give no rows.
    """
    marked = F.greatest(*[F.contains(_marked(F.col("text"), kind), F.lit("\x01")) for kind in BASE])
    texts = stored(docs.select("text").where(marked).groupBy(F.xxhash64("text").alias("key"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.any_value("text").alias("text")), "disclosure")
    entities = stored(_entities(texts), "disclosure")
    spans = (entities.select("key", "start", "kind", "stop").unionByName(_revealing(docs, texts, entities))
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "stop"))).alias("found")))
    found = F.coalesce("found", F.array()).cast(_SPANS)
    base = F.filter("found", lambda s: s["kind"] < len(BASE))
    counts = [F.expr(f"cast(size(filter(found, m -> m.kind = {k})) as long)").alias(f"n_{kind}")
              for k, kind in enumerate(BASE)]
    return (docs.select("doc_id", F.xxhash64("text").alias("key")).join(spans, "key", "left").withColumn("found", found)
            .select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                    _joined(F.col("found")).alias("spans"), "found"))


def sanitised(text: Column, found: Column) -> Column:
    """``text`` with each span of ``found`` replaced by its kind in angle brackets, or by nothing for ``remove``.

    A span that begins inside an earlier one is covered by its replacement.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(
        found.cast(_SPANS), start,
        lambda done, s: F.when(s["start"] < done["at"], F.struct(
            F.greatest(done["at"], s["stop"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
                s["stop"].alias("at"), F.concat(done["parts"], F.array(
                    F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                    F.when(s["kind"] == KINDS.index("remove"), "").otherwise(
                        F.concat(F.lit("<"), F.get(F.lit(list(KINDS)), s["kind"]), F.lit(">"))))).alias("parts"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
