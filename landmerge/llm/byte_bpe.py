"""Byte-level BPE vocabularies read from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in the file: themselves, or from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes with their ids, and special strings with theirs.

    The ids must follow the order of merges, which lets them serve as ranks.
    """
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    letters = byte_letters()
    tokens = {bytes(letters[c] for c in t): i for t, i in data["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
    made = [data["model"]["vocab"]["".join(m)] for m in merges]
    if any(a >= b for a, b in zip(made, made[1:], strict=False)):
        raise ValueError(f"{path}: token ids do not follow the order of merges")
    return tokens, special


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder that gives the ids the file's own library gives, special strings in texts included."""
    tokens, special = vocabulary(path)
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special)


def encode(path: str, text: str | None) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit numbers; none for null."""
    if not text:
        return np.zeros(0, "<u4")
    return encoder(path).encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
