"""Public tokenizer files as encoders whose tokens are known byte strings.

A file is read once where the job starts and its content travels with the tasks, so
executors need no copy of their own.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

import sentencepiece
import tiktoken

# How a byte-level vocabulary splits text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Encoder(NamedTuple):
    """``encode`` turns a text into token ids, special tokens being plain text; ``tokens`` holds each id's bytes."""
    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level files: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level(content: bytes) -> Encoder:
    """A byte-level BPE from its JSON file; the text it is given gets a leading space.

    Merges must be ranked by token id, as in every vocabulary learned merge by merge.
    """
    model = json.loads(content)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not ranked by token id")
    letters = _byte_letters()
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for text, token_id in model["vocab"].items():
        if all(c in letters for c in text):
            tokens[token_id] = bytes(letters[c] for c in text)
    plain = set(merged) | {model["vocab"][c] for c in letters}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={tokens[i]: i for i in plain},
                                 special_tokens={})
    return Encoder(lambda text: encoding.encode_ordinary(" " + text), tokens)


def pieces(content: bytes) -> Encoder:
    """A sentence-piece model from its file; the model itself puts a space before a text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Encoder(model.encode, tokens)
