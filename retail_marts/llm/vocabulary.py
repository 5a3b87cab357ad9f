"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

DEFAULT_FILE = "byte_bpe_50k.json"

# How such a vocabulary splits a text into words before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_definition(path: str | None = None) -> str:
    """The vocabulary file's content; by default the usual file in ``$TOKENIZER_DIR``.

    It is read on the driver and travels to the tasks, which need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte value in the file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    hidden = (b for b in range(256) if b not in set(plain))
    return letters | {chr(256 + n): b for n, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """``pieces``: the bytes of each id; ``merges``: pairs of ids in rank order; ``special``: ids by text."""

    pieces: list[bytes]
    merges: list[tuple[int, int]]
    special: dict[str, int]


@lru_cache(maxsize=2)
def parse(definition: str) -> Vocabulary:
    """Read a definition; a kind of tokenizer other than plain byte-level BPE is an error."""
    content = json.loads(definition)
    model, split = content["model"], content["pre_tokenizer"] or {}
    if content["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError("the vocabulary is not a plain byte-level BPE")
    letters = byte_letters()
    ids, special = model["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
    pieces = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, n in ids.items():
        pieces[n] = token.encode() if token in special else bytes(letters[c] for c in token)
    for token, n in special.items():
        pieces[n] = token.encode()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return Vocabulary(pieces, [(ids[a], ids[b]) for a, b in pairs], special)
