"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Text is folded first, so that look-alike letters and digits in place of letters don't hide
a word. The lexicon holds words and word beginnings that toxic documents use far more
often than clean ones, each weighted by how much more often. One Aho-Corasick pass finds
all entries in a text; the longest at each word counts, unless it lies in an exception
phrase. The sum is compared with what clean text of the same length adds up to, since
long texts meet some entries by chance, and turned into a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored
from tidewater.llm.words import by_size

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁɡαβεηικνορτυχ", "abekmhopctyxijsdgabenikvoptux")
# Digits and signs written for letters; l and i are one letter, as 1 stands for both.
SUBSTITUTES = str.maketrans("0134579@$!|l", "oieastgasiii")
_FOREIGN = re.compile("[ɐ-ԯ]")
_INSIDE = re.compile(r"(?:(?<=[^\W\d_])|(?<!\S))[0-9@$!|]+(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")

# Harmless phrases around words that are often used as insults.
EXCEPTIONS = ["trash can", "trash bin", "trash bag", "clown fish", "circus clown", "loser bracket", "pond scum"]
SHORTEST, LONGEST = 3, 12
# An entry's least log ratio of document shares, and the likelihood ratio it must reach against chance.
LEAST_WEIGHT, LEAST_EVIDENCE = 2.0, 15.0
MOST_ENTRIES = 50_000
COUNTED_AT_ONCE = 500_000


def folded(text: str) -> str:
    """Lower-case words of ``text`` after undoing disguises, with one space before, between and after them."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if _FOREIGN.search(text):
            text = text.translate(LOOK_ALIKES)
    text = _INSIDE.sub(lambda m: m[0].translate(SUBSTITUTES), text).replace("l", "i")
    return f" {' '.join(_WORD.findall(text))} "


def beginnings(word: str) -> list[str]:
    """What a word may match: its beginnings, and the whole word with a closing space."""
    return [word[:k] for k in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [word + " "]


def _closed(toxic: dict[str, int]) -> set[str]:
    """Entries that no longer entry replaces: one with a tenth fewer toxic documents or less."""
    longer: Counter[str] = Counter()
    for entry, count in toxic.items():
        parent = entry[:min(len(entry) - 1, LONGEST)]
        longer[parent] = max(longer[parent], count)
    return {entry for entry, count in toxic.items() if longer[entry] < 0.9 * count}


@dataclass
class Lexicon:
    """Weighted entries, exception phrases, and how sums of weights become a probability."""
    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=lambda: list(EXCEPTIONS))
    chance: tuple[float, float] = (0.0, 0.0)
    curve: tuple[float, float] = (-30.0, 0.0)

    def matcher(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(" " + entry, (len(entry), weight))
        for phrase in self.exceptions:
            if folded(phrase).strip():
                machine.add_word(folded(phrase), (len(folded(phrase)) - 1, None))
        machine.make_automaton()
        return machine

    def score(self, total: float, words: int) -> float:
        """The chance that a text of ``words`` words with this sum of weights is toxic."""
        excess = (total - self.chance[0] * words) / math.sqrt(1 + self.chance[1] * words)
        return 1 / (1 + math.exp(-max(min(self.curve[0] + self.curve[1] * math.log1p(max(excess, 0.0)), 500), -500)))


def matches(text: str, machine: ahocorasick.Automaton) -> list[float]:
    """Weights of the longest entry at each word of a folded text, without those in exception phrases."""
    if not len(machine):
        return []
    found, exempt = {}, []
    for end, (length, weight) in machine.iter(text):
        if weight is None:
            exempt.append((end - length, end))
        else:
            found[end - length] = weight
    for start, end in exempt:
        for at in [at for at in range(start, end) if at in found]:
            del found[at]
    return list(found.values())


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``entry, toxic, clean``: documents of each kind that hold it, added up over a stretch of rows."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        entries = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(
            pa.array([side[e] for e in entries], pa.int64()) for side in reversed(counts))], ["entry", "toxic", "clean"])
        for side in counts:
            side.clear()
        return out

    for batch in by_size(batches, "text"):
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({b for word in set(folded(text).split()) for b in beginnings(word)})
            if len(counts[0]) + len(counts[1]) > COUNTED_AT_ONCE:
                yield flush()
    yield flush()


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, with a slight pull towards a flat one."""
    rows, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        pull = np.array([1e-6, 1e-2])
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(pull), rows.T @ (y - p) - pull * beta)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
                  exceptions: list[str] = EXCEPTIONS) -> Lexicon:
    """Learn from ``docs (doc_id, text)`` with ``labels (doc_id, toxic)``, 1 for toxic.

    About ``sample`` documents of each label are used, chosen by a hash of their id; equal
    texts count once. Entries are learned from seven eighths of them, and the curve from
    the sums and lengths of the rest. Labels that are null, or only one kind of label,
    teach nothing: every text then gets the same score.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, exceptions, curve=(30.0 if 1 in sizes else -30.0, 0.0))
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    chosen = labels.where(place * F.when(F.col("toxic") == 1, sizes[1]).otherwise(sizes[0]) < sample)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select(F.coalesce("text", F.lit("")).alias("text"), "toxic").dropDuplicates(["text"])
                   .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(8))), "toxicity")

    learning = texts.where("fold > 0")
    kinds = {r["toxic"]: r["count"] for r in learning.groupBy("toxic").count().collect()}
    toxic, clean = (F.lit(float(kinds.get(k, 0))) for k in (1, 0))
    counts = (learning.select("text", "toxic").mapInArrow(_count_entries, "entry string, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")))
    weight = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    expected = (F.col("a") + F.col("b")) / (toxic + clean)
    evidence = 2 * (F.col("a") * F.log(F.col("a") / (expected * toxic))
                    + F.when(F.col("b") > 0, F.col("b") * F.log(F.col("b") / (expected * clean))).otherwise(0.0))
    entries = (counts.where("a > 0").select("entry", "a", weight.alias("weight"), evidence.alias("evidence"))
               .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
               .orderBy(F.desc("evidence"), "entry").limit(MOST_ENTRIES).collect())
    kept = _closed({r["entry"]: r["a"] for r in entries})
    lexicon = Lexicon({r["entry"]: r["weight"] for r in entries if r["entry"] in kept}, exceptions)

    rest = np.array(weighed(texts.where("fold = 0"), lexicon, ["toxic"]).select("toxic", "total", "squares", "words").collect(),
                    float).reshape(-1, 4)
    if len(set(rest[:, 0])) < 2:
        lexicon.curve = (-3.0, 2.0)
        return lexicon
    clean_words = max(rest[rest[:, 0] == 0, 3].sum(), 1.0)
    lexicon.chance = tuple(float(rest[rest[:, 0] == 0, k].sum() / clean_words) for k in (1, 2))
    excess = (rest[:, 1] - lexicon.chance[0] * rest[:, 3]) / np.sqrt(1 + lexicon.chance[1] * rest[:, 3])
    lexicon.curve = _logistic(np.log1p(np.maximum(excess, 0)), rest[:, 0])
    return lexicon


def weighed(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``words``, the ``total`` of the weights found in ``text``, their ``squares``
    and the ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.matcher()
        for batch in by_size(batches, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                text = folded(text or "")
                found, words = matches(text, machine), len(text.split())
                rows.append((words, sum(found), sum(w * w for w in found), lexicon.score(sum(found), words)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), *(pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), [pa.int64(), *[pa.float64()] * 3], strict=True))],
                [*keep, "words", "total", "squares", "score"])

    kinds = "".join(f"`{c}` {dict(docs.dtypes)[c]}, " for c in keep)
    return docs.select(*keep, "text").mapInArrow(run, f"{kinds}words long, total double, squares double, score double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text of ``docs (doc_id, text)``.

    ``score`` is the chance that the text is toxic, ``predicted`` 1 from ``threshold`` on.
    Null and empty texts score like texts without any entry. Repeated rows each have a
    row; other columns are ignored; no rows give no rows.
    """
    return weighed(docs, lexicon, ["doc_id"]).select(
        "doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
