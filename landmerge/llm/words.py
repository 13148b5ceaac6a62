"""Hashes of the words and word runs of UTF-8 texts, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20
#: Letters, digits and bytes of non-ASCII characters, A-Z as a-z; a space for every other byte.
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
#: White space and control characters as spaces, all else as it is.
PLAIN = bytes(i if i > 32 and i != 127 else 32 for i in range(256))

#: 0 for a space, 1 for bytes of words, 2 for signs.
_CLASS = np.array([0 if i == 32 else 1 if FOLD[i] != 32 else 2 for i in range(256)], np.uint8)
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_STEP = 0xD1342543DE82EF95
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers: list[np.ndarray] = [np.zeros(0, np.uint64)] * 2


def powers(length: int) -> list[np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64."""
    if len(_powers[0]) < length:
        for i, step in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            _powers[i] = np.cumprod(np.full(max(length, BLOCK + 4096), step, np.uint64))
    return _powers


def _block_hashes(text: bytes, letters: int | None) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    kinds = _CLASS[data]
    bounds = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(data)]])
    words = np.flatnonzero(kinds[bounds[:-1]])
    starts, ends = bounds[words], bounds[words + 1]
    ends = ends if letters is None else np.minimum(ends, starts + letters)
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


def word_hashes(text: bytes | None, table: bytes = FOLD, letters: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word, and with PLAIN of every run of signs, in order.

    With ``letters``, of no more than so many bytes at its start.

    Works in blocks that end at spaces, so a long text takes no more memory
    than its hashes.  Null and empty texts have none.
    """
    text, parts, at = (text or b"").translate(table), [np.zeros(0, np.uint64)], 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        parts.append(_block_hashes(text[at:end], letters))
        at = end
    return np.concatenate(parts)


def gram_hashes(words: np.ndarray, size: int, kind: int = 0) -> np.ndarray:
    """A well-mixed hash of every run of ``size`` words; runs of another ``kind`` hash differently."""
    total = np.full(max(0, len(words) - size + 1), kind, np.uint64)
    for i in range(size):
        total *= _MIX
        total += words[i : i + len(total)]
    total ^= total >> np.uint64(32)
    total *= _MIX
    return total ^ (total >> np.uint64(29))
