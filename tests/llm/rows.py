"""Small document tables for the tests; all text in them is made up."""

import random

SYLLABLES = ["tor", "mel", "ka", "rin", "sho", "ven", "dul", "pi", "gar", "os", "lem", "tu"]


def prose(seed: int, words: int) -> str:
    """Made-up words with punctuation and line breaks."""
    rng = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))
        out.append(word.capitalize() + (".\n" if i % 17 == 16 else " ") if i % 17 in (0, 16) else word + " ")
    return "".join(out).strip()


def odd_documents() -> list[tuple]:
    """``(doc_id, text, lang, source)``: nulls, empty and long texts, repeated rows, odd white space."""
    long = prose(99, 60_000)
    return [
        (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (None, prose(1, 50), "en", "a"),
        (None, None, None, None), (4, long, "en", "b"), (5, prose(2, 30), "en", "b"), (5, prose(2, 30), "en", "b"),
        (6, "x" * 20_000, None, "b"), (7, "word", "de", "c"), (8, "a\x1cb\u00a0c \x85 d", "de", "c"),
        (9, "\U0001f600 caf\u00e9 " + prose(3, 40), "fr", None), (5, prose(4, 30), "en", "c"),
    ]


SCHEMA = "doc_id long, text string, lang string, source string"
# Columns that a caller may have, named like an operator's own.
CLASHING = ["kept", "n", "node", "key", "tokens", "block", "pass", "shard", "slot", "found", "score", "part", "draw"]
