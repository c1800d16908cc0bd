"""Scan text for secrets: known patterns, and strings of high local entropy.

Random keys have a near-even spread of characters inside every short stretch, which
words, numbers and paths lack. Each candidate string is scanned by a window whose
Shannon entropy is kept up to date as characters enter and leave it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.words import by_size

ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Character class: candidate strings, what they must hold, window length, least entropy in bits.
CLASSES = [
    ("hex_entropy", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![0-9A-Za-z])"),
     (re.compile("[0-9]"), re.compile("[A-Fa-f]")), 20, 3.0),
    ("base64_entropy", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"),
     (re.compile("[0-9]"), re.compile("[A-Z]"), re.compile("[a-z]")), 20, 3.7),
]
# Strings that look random but are no secrets: identifiers of the 8-4-4-4-12 form, alphabets and counted digits.
ALLOWED = [r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", r"(?i).*abcdefghijkl.*", r".*0123456789.*"]


def entropy_spans(text: str, width: int, least: float) -> list[tuple[int, int]]:
    """The merged windows of ``width`` characters whose Shannon entropy is at least ``least`` bits."""
    weight = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    counts: Counter[str] = Counter()
    spread, spans = 0.0, []
    for i, char in enumerate(text):
        if i >= width:
            gone = text[i - width]
            spread += weight[counts[gone] - 1] - weight[counts[gone]]
            counts[gone] -= 1
        spread += weight[counts[char] + 1] - weight[counts[char]]
        counts[char] += 1
        if i >= width - 1 and math.log2(width) - spread / width >= least - 1e-9:
            start = i - width + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def find_secrets(text: str, allowed: re.Pattern) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Spans ``(start, end, kind)`` of known patterns and of high entropy, each by start, then kind."""
    known = [[(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6],
             [(*m.span(), "access") for m in ACCESS.finditer(text)],
             [(*m.span(), "hex") for m in HEX.finditer(text)]]
    random = []
    for kind, candidates, needs, width, least in CLASSES:
        for found in candidates.finditer(text):
            if all(need.search(found[0]) for need in needs) and not allowed.fullmatch(found[0]):
                random += [(found.start() + a, found.start() + b, kind)
                           for a, b in entropy_spans(found[0], width, least)]
    return sorted(sum(known, []), key=lambda s: s[0]), sorted(random, key=lambda s: s[0])


def scan_secrets(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """Secrets in every whole ``text`` of ``docs``.

    Returns ``doc_id``, the number of known patterns of each kind (``n_assign``: a value
    given to a name like password, ``n_access``: access key ids, ``n_hex``: long hex
    strings), ``base_sha256`` (digest of their spans) and ``spans``: these and the
    high-entropy strings as ``kind:start:end`` in code points, by start, joined with
    commas. Strings that fully match a pattern of ``allowed`` are no high-entropy finds.
    A null text counts as empty; repeated rows each get a row; other columns are ignored.
    """
    allow = re.compile("|".join(f"(?:{p})" for p in (re.sub(r"^\(\?i\)(.*)$", r"(?i:\1)", p) for p in allowed)) or "(?!)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            rows = []
            for text in batch["text"]:
                known, random = find_secrets(text.as_py() or "", allow)
                kinds = Counter(kind for *_, kind in known)
                base = ",".join(f"{kind}:{a}:{b}" for a, b, kind in known)
                merged = sorted(known + random, key=lambda s: s[0])
                rows.append((kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(base.encode()).hexdigest(),
                             ",".join(f"{kind}:{a}:{b}" for a, b, kind in merged)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
