"""Exact token counts of every prefix of a text, by dynamic programming over byte-level BPE.

The encoding of a prefix ends in one token, and what stands before it is the
encoding of a shorter prefix.  So the last token of each prefix is the longest
vocabulary entry that ends there and that merging would leave standing next to
the last token of the prefix before it.  One pass over a word gives the counts
of all its prefixes; words are cut as the tokenizer cuts them.  The stored
counts answer how many tokens any prefix has, and how much text fits a budget.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from landmerge.llm.byte_bpe import PATTERN, byte_letters, vocabulary

#: Words whose counts a worker remembers.
REMEMBERED = 600_000
#: Bytes of the longest pieces that are counted many at a time.
TOGETHER = 48
AT_ONCE = 30_000
#: First byte from which on characters take three bytes or more.
WIDE = 0xE0
#: Pairs of tokens of which a worker remembers whether they may stand side by side.
PAIRS = 1 << 18
#: Marks the last byte of a piece in stored counts, which start anew with each piece.
LAST = 1 << 30
_PIECES = regex.compile(PATTERN)
#: A space between two characters that are no white space: texts can be cut before it.
_CUT = regex.compile(r"(?<=\S)(?= \S)")
#: Where prefixes may be cut otherwise than the whole: in runs of white space and long contractions.
_UNEVEN = regex.compile(r"\s\s|'[rvl]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, none: int) -> np.ndarray:
    """The values of ``wanted`` among sorted ``keys``, or ``none``."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], none)


class Merges:
    """Which tokens a vocabulary has, and which may stand side by side."""

    def __init__(self, path: str):
        self.ids, self.special = vocabulary(path)
        self.longest = max(map(len, self.ids))
        #: Which byte follows which within a token.
        self.joined = np.zeros((256, 256), bool)
        for token in self.ids:
            self.joined[list(token[:-1]), list(token[1:])] = True
        with open(path, encoding="utf-8") as f:
            merges = json.load(f)["model"]["merges"]
        letters, size = byte_letters(), max(self.ids.values()) + 1
        halves = [m.split(" ") if isinstance(m, str) else m for m in merges]
        halves = [[bytes(letters[c] for c in half) for half in pair] for pair in halves]
        pairs = np.array([[self.ids[a], self.ids[b]] for a, b in halves], np.int64)
        made = np.array([self.ids[a + b] for a, b in halves])
        #: Of each token: its two halves, and when they were merged; -1 for single bytes.
        self.left, self.right, self.when = (np.full(size, -1, np.int64) for _ in range(3))
        self.left[made], self.right[made], self.when[made] = *pairs.T, np.arange(len(pairs))
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_when = np.argsort(keys)
        self.pairs = keys[self.pair_when]
        #: The same for one pair and one token at a time.
        self.pair_at = {tuple(pair): i for i, pair in enumerate(pairs.tolist())}
        self.halves = {token: (i, *pair) for i, (token, pair) in enumerate(zip(made.tolist(), pairs.tolist(), strict=True))}
        self.fit = lru_cache(PAIRS)(self._fit)
        #: Finds the tokens in a long piece, whose bytes are written as the characters of the same number.
        self.found = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.found.add_word(token.decode("latin-1"), (len(token), i))
        self.found.make_automaton()
        #: By length: sorted hashes of the tokens, and their ids.
        self.hashed = {}
        for length in {len(t) for t in self.ids if len(t) <= TOGETHER}:
            tokens = [t for t in self.ids if len(t) == length]
            hashes = np.zeros(len(tokens), np.uint64)
            for column in np.frombuffer(b"".join(tokens), np.uint8).reshape(-1, length).T:
                hashes = hashes * _BASE + column + np.uint64(1)
            order = np.argsort(hashes)
            self.hashed[length] = hashes[order], np.array([self.ids[t] for t in tokens])[order]

    def side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves neighbouring tokens as they are.

        Takes the tokens apart in reverse order of their merges.  At no time
        may the two parts that touch have had a merge that came first.
        """
        fits, until = np.ones(len(left), bool), np.full(len(left), len(self.pairs))
        open_, left, right = np.arange(len(left)), left.copy(), right.copy()
        while len(open_):
            early = _find(self.pairs, self.pair_when, left << 32 | right, len(self.pairs)) < until
            fits[open_[early]] = False
            a, b = self.when[left], self.when[right]
            go = ~early & ((a >= 0) | (b >= 0))
            open_, left, right, a, b = open_[go], left[go], right[go], a[go], b[go]
            until = np.where(a > b, a, b + 1)
            left, right = np.where(a > b, self.right[left], left), np.where(a > b, right, self.left[right])
        return fits

    def count_together(self, pieces: list[bytes]) -> np.ndarray:
        """Token counts of all prefixes of many pieces, longest first: one column each, by length of the prefix."""
        n, length = len(pieces), len(pieces[0])
        data = np.frombuffer(b"".join(p.ljust(length) for p in pieces), np.uint8).reshape(n, length)
        sizes = np.array([-len(p) for p in pieces])
        sums, power = np.zeros((length + 1, n), np.uint64), np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE)])
        for i in range(length):
            sums[i + 1] = sums[i] * _BASE + data[:, i] + np.uint64(1)
        last, counts = np.full((length + 1, n), -1), np.zeros((length + 1, n), np.int32)
        for end in range(1, length + 1):
            left = np.arange(np.searchsorted(sizes, -end, side="right"))
            for start in range(max(0, end - self.longest), end):
                if end - start not in self.hashed:
                    continue
                wanted = sums[end, left] - sums[start, left] * power[end - start]
                tokens = _find(*self.hashed[end - start], wanted, -1)
                at = np.flatnonzero(tokens >= 0)
                if start and len(at):
                    at = at[self.side_by_side(last[start, left[at]], tokens[at])]
                if len(at):
                    rows = left[at]
                    last[end, rows], counts[end, rows] = tokens[at], counts[start, rows] + 1
                    left = np.delete(left, at)
                if not len(left):
                    break
        return counts[1:]

    def _fit(self, left: int, right: int) -> bool:
        """``side_by_side`` for one pair of tokens."""
        until, byte = len(self.pair_at), (-1, -1, -1)
        while self.pair_at.get((left, right), until) >= until:
            a, b = self.halves.get(left, byte), self.halves.get(right, byte)
            if a[0] == b[0] == -1:
                return True
            until, left, right = (a[0], a[2], right) if a[0] > b[0] else (b[0] + 1, left, b[1])
        return False

    def count_long(self, piece: bytes) -> np.ndarray:
        """The same for one long piece; tokens that end at one place are found longest first."""
        last, counts = [-1] * (len(piece) + 1), [0] * (len(piece) + 1)
        for at, (length, token) in self.found.iter(piece.decode("latin-1")):
            end, start = at + 1, at + 1 - length
            if last[end] < 0 and (not start or self.fit(last[start], token)):
                last[end], counts[end] = token, counts[start] + 1
        return np.array(counts[1:], np.int32)


def _running(counts: bytes) -> np.ndarray:
    """Counts that start anew after each mark, summed up from the first on."""
    found = np.frombuffer(counts, "<i4")
    ends = np.flatnonzero(found & LAST)
    found = found & ~LAST
    return found + np.repeat(np.r_[0, np.cumsum(found[ends])[:-1]], np.diff(np.r_[-1, ends])).astype("<i4")


def _marked(counts: np.ndarray) -> bytes:
    found = counts.astype("<i4")
    found[-1] |= LAST
    return found.tobytes()


class PrefixCounts:
    """Remembers, for pieces and for words, the token counts of their prefixes.

    Counts are int32 bytes.  They start anew with each piece, whose last count
    carries the mark LAST.
    """

    def __init__(self, path: str):
        self.merges = Merges(path)
        self.special = self.merges.special
        self.pieces: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def learn_pieces(self, pieces: Iterable[bytes]) -> None:
        new = set(pieces).difference(self.pieces)
        cut = [p for p in new if len(p) > TOGETHER or max(p) >= WIDE]
        self._learn_whole(new.difference(cut))
        if cut:
            self._learn_cut(cut)

    def _learn_cut(self, pieces: list[bytes]) -> None:
        """Cuts pieces wherever no token can cross, as the parts are merged on their own.

        Scripts of which the vocabulary has few words fall into single characters.
        """
        text, ends = b"".join(pieces), np.cumsum([len(p) for p in pieces])
        data = np.frombuffer(text, np.uint8)
        apart = np.append(~self.merges.joined[data[:-1], data[1:]], True)
        apart[ends - 1] = True
        cuts = (np.flatnonzero(apart) + 1).tolist()
        spans = [text[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]
        self._learn_whole(set(spans).difference(self.pieces))
        counts = _running(b"".join([self.pieces[span] for span in spans]))
        counts -= np.repeat(np.r_[0, counts[ends[:-1] - 1]], np.diff(np.r_[0, ends])).astype("<i4")
        counts[ends - 1] |= LAST
        stored, ends = counts.tobytes(), (4 * ends).tolist()
        self.pieces.update(zip(pieces, [stored[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))

    def _learn_whole(self, pieces: set[bytes]) -> None:
        new = sorted(pieces, key=len, reverse=True)
        long = sum(len(piece) > TOGETHER for piece in new)
        for piece in new[:long]:
            self._keep([piece], self.merges.count_long(piece)[:, None])
        for at in range(long, len(new), AT_ONCE):
            self._keep(new[at : at + AT_ONCE], self.merges.count_together(new[at : at + AT_ONCE]))

    def _keep(self, pieces: list[bytes], counts: np.ndarray) -> None:
        sizes = np.array([len(p) for p in pieces])
        counts = counts.T.astype("<i4")
        counts[np.arange(len(pieces)), sizes - 1] |= LAST
        data, step = counts.tobytes(), 4 * counts.shape[1]
        self.pieces.update((p, data[i * step : i * step + 4 * len(p)]) for i, p in enumerate(pieces))

    def counted(self, piece: bytes) -> np.ndarray:
        if piece not in self.pieces:
            self.learn_pieces([piece])
        return np.frombuffer(self.pieces[piece], "<i4") & ~LAST

    def of_text(self, pieces: list[str]) -> np.ndarray:
        """Counts for the pieces of a text in which prefixes may be cut otherwise than the whole.

        A prefix that ends in white space ends in all of it as one piece, and
        one that ends within a contraction has a sign and a letter there.
        """
        counts, total, before, run = [], 0, 0, b""
        for piece in pieces:
            own = piece.encode()
            part = total + self.counted(own)
            if piece.isspace():
                before = before if run else total
                run += own
                part = np.append(before + self.counted(run)[-len(own) :], part[-1:])
                total, part = int(part[-1]), part[:-1]
            else:
                if run and own[:1] == b" ":
                    part[0] = before + self.counted(run + b" ")[-1]
                if own[:1] == b"'" and own[1:].isalpha() and len(own) == 3:
                    part[1] = total + 2
                total, run = int(part[-1]), b""
            counts.append(part)
        # After white space the count of the whole may differ from that of the prefix that ends there.
        return np.concatenate(counts)

    def of_start(self, text: str) -> bytes:
        """Marked counts of a text's first word, which may be all of a text without spaces."""
        pieces = _PIECES.findall(text)
        if not pieces or text[0].isspace() or text[-1].isspace() or _UNEVEN.search(text):
            return _marked(self.of_text(pieces))
        pieces = [p.encode() for p in pieces]
        self.learn_pieces(pieces)
        return b"".join([self.pieces[p] for p in pieces])

    def learn_words(self, words: Iterable[str]) -> None:
        """Words are what stands between single spaces; each is counted with the space before it."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.pieces.clear()
        new = [w for w in set(words).difference(self.words) if w and not w[0].isspace() and not w[-1].isspace()]
        cut = [_PIECES.findall(" " + w) for w in new]
        self.learn_pieces(p.encode() for pieces in cut for p in pieces)
        for word, pieces in zip(new, cut, strict=True):
            if _UNEVEN.search(word):
                self.words[word] = _marked(self.of_text(pieces))
            else:
                self.words[word] = b"".join([self.pieces[p.encode()] for p in pieces])


@cache
def prefix_counts(path: str) -> PrefixCounts:
    return PrefixCounts(path)


def _plain(text: str, table: PrefixCounts) -> np.ndarray:
    """Counts of a text without special strings."""
    first, *words = text.split(" ")
    parts = [] if not first or first[-1].isspace() else [table.words.get(w) for w in words]
    if not parts and words or None in parts:
        first, *words = _CUT.split(text)
        parts = [_marked(table.of_text(_PIECES.findall(w))) for w in words]
    return _running(b"".join([table.of_start(first), *parts]))


def count_prefixes(texts: Iterable[str | None], path: str) -> Iterator[np.ndarray]:
    """For each text, the tokens of its first byte, of its first two, and so on to the whole.

    Only places where a character ends are prefixes of the text.  A special
    string is one token where it is whole; a prefix that ends inside it counts
    as ordinary text.  Null and empty texts have no prefixes.
    """
    table, texts = prefix_counts(path), [text or "" for text in texts]
    table.learn_pieces(piece.encode() for text in texts for piece in _PIECES.findall(text.split(" ", 1)[0]))
    table.learn_words(chain.from_iterable(text.split(" ")[1:] for text in texts))
    marks = regex.compile("(" + "|".join(map(regex.escape, table.special)) + ")") if table.special else None
    for text in texts:
        if not text:
            yield np.zeros(0, "<i4")
        elif marks is None or not any(m in text for m in table.special):
            yield _plain(text, table)
        else:
            counts, total, before = [], 0, ""
            for part in marks.split(text):
                if part in table.special:
                    own = total + _plain(before + part, table)[len(before.encode()) :]
                    total += int(_plain(before, table)[-1]) + 1 if before else 1
                    own[-1] = total
                    counts.append(own)
                    before = ""
                elif part:
                    counts.append(total + _plain(part, table))
                    before = part
            yield np.concatenate(counts)


def prefix_table(text: Column, tokenizer: str) -> Column:
    """Token counts by byte length of the prefix, as an array; empty for null and empty texts."""

    @F.pandas_udf("array<int>")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series(list(count_prefixes(texts, tokenizer)))

    return each(text)


def within(counts: np.ndarray, limit: int) -> int:
    """Bytes of the longest prefix of at most ``limit`` tokens."""
    fits = np.flatnonzero(counts <= limit)
    return int(fits[-1]) + 1 if len(fits) else 0


def budget(text: Column, tokenizer: str, limit: int) -> Column:
    """``n_bytes``, ``n_tokens`` and ``n_chars_within``, the characters that fit ``limit`` tokens, of each text.

    Null and empty texts have none.  The three come from the prefix counts;
    nothing is encoded again.
    """

    @F.pandas_udf("n_bytes BIGINT, n_tokens BIGINT, n_chars_within BIGINT")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text, counts in zip(texts, count_prefixes(texts, tokenizer), strict=True):
                if not len(counts):
                    rows.append((0, 0, 0))
                elif counts[-1] <= limit:
                    rows.append((len(counts), int(counts[-1]), len(text)))
                else:
                    data = text.encode()
                    ends = np.flatnonzero(np.append((np.frombuffer(data, np.uint8)[1:] & 0xC0) != 0x80, True))
                    rows.append((len(counts), int(counts[-1]), within(counts[ends], limit)))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "n_chars_within"])

    return each(text)
