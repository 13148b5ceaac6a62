"""Group the spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an edit adds at most one letter to a word and takes at most
one away.  So words are arranged in a trie by how many letters they have of one
group of letters after another, and a depth-first search from a word's own
counts may once go one above and once one below.  The few words in the leaves
that it reaches are compared letter by letter.

The trie is spread over the cluster.  Its upper nodes, those above many words,
are known to all; each subtree below them belongs to one part, and a word is
searched in the parts that its search can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.llm.components import stored

#: Letters that are counted together, one group for each level of the trie; one more level counts all others.
GROUPS = ("en", "ao", "it", "rh", "su", "lc", "df")
_LEVEL = {letter: level for level, group in enumerate(GROUPS) for letter in group}
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent as a variant its usual form is.
FORM_RATIO = 5
#: Words of one part of the trie.
PART_WORDS = 30_000
#: Different words that a task counts before it passes them on.
HELD_WORDS = 150_000


def letter_counts(word: str) -> list[int]:
    """How many letters of each group the word has."""
    counts = [0] * (len(GROUPS) + 1)
    for letter in word:
        counts[_LEVEL.get(letter, -1)] += 1
    return counts


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a != b and a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def steps(counts: list[int], level: int, more: bool, less: bool) -> Iterator[tuple[int, bool, bool]]:
    """The counts that a search may follow at a level, and whether it may still go above and below afterwards."""
    yield counts[level], more, less
    if more:
        yield counts[level] + 1, False, less
    if less and counts[level]:
        yield counts[level] - 1, more, False


def _halves(word: str, letters: int) -> tuple[str, str]:
    """The word's start and end; an edit between it and a word leaves one alone, ``letters`` being the shorter's length."""
    return word[: letters // 2] + "<", ">" + word[len(word) - letters + letters // 2 :]


class Trie:
    """Words with their numbers of occurrences, by letter counts and in the leaves by their halves."""

    def __init__(self, words: dict[str, int]):
        self.words, self.root = words, {}
        for word in words:
            node = self.root
            for count in letter_counts(word):
                node = node.setdefault(count, {})
            for half in {*_halves(word, len(word)), *_halves(word, len(word) - 1)}:
                node.setdefault(half, []).append(word)

    def near(self, word: str) -> set[str]:
        """All words near ``word``."""
        counts, found, stack = letter_counts(word), set(), [(self.root, 0, True, True)]
        same, shorter = _halves(word, len(word)), _halves(word, len(word) - 1)
        while stack:
            node, level, more, less = stack.pop()
            if level == len(counts):
                for half in shorter if more and not less else same:
                    found.update(other for other in node.get(half, ()) if near(word, other))
                continue
            for count, above, below in steps(counts, level, more, less):
                if count in node:
                    stack.append((node[count], level + 1, above, below))
        return found


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words that are long and frequent enough."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(LETTERS.findall(text.lower().decode(errors="replace")) if text else ())
                if len(held) > HELD_WORDS:
                    yield _long_words(held)
                    held.clear()
        yield _long_words(held)

    # Only A-Z change case, as bytes do.
    found = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word STRING, n BIGINT")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _long_words(held: Counter) -> pd.DataFrame:
    rows = [(word, n) for word, n in held.items() if len(word) >= MIN_LETTERS]
    return pd.DataFrame(rows, columns=["word", "n"]).astype({"n": "int64"})


def _path(counts: list[int]) -> str:
    return ".".join(map(str, counts))


def upper_nodes(words: DataFrame, part_words: int) -> dict[str, int]:
    """The nodes above more than ``part_words`` words, with their sizes: at most one for each level and part."""

    @F.pandas_udf("ARRAY<STRING>")
    def paths(batch: pd.Series) -> pd.Series:
        counts = batch.map(letter_counts)
        return counts.map(lambda c: [_path(c[:level]) for level in range(1, len(c) + 1)])

    sizes = words.select(F.explode(paths("word")).alias("path")).groupBy("path").agg(F.count("*").alias("n"))
    return {row["path"]: row["n"] for row in sizes.filter(F.col("n") > part_words).collect()}


def parts_of(word: str, upper: dict[str, int], parts: int, part_words: int) -> tuple[int, list[int]]:
    """The part that holds ``word``, and all parts in which words near it can be.

    The search walks the upper nodes only.  A leaf that is itself too large is
    dealt to several parts, all of which are searched.
    """
    counts, reached, home = letter_counts(word), set(), 0
    stack = [((), True, True)]
    while stack:
        path, more, less = stack.pop()
        name, level = _path(path), len(path)
        if level < len(counts) and (not path or name in upper):
            stack.extend(((*path, count), above, below) for count, above, below in steps(counts, level, more, less))
            continue
        blocks = -(-upper.get(name, 1) // part_words)
        places = [crc32(f"{name}/{block}".encode()) % parts for block in range(blocks)]
        reached.update(places)
        if list(path) == counts[:level]:
            home = places[crc32(word.encode()) % blocks]
    return home, sorted(reached)


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, its number of near words ``n_near`` and the most frequent of them, for words that have any.

    ``words`` holds distinct words and their frequency ``n``.  Only sums and
    maxima leave a part, never pairs.
    """
    parts = max(1, -(-words.count() // part_words))
    sent = words.sparkSession.sparkContext.broadcast(upper_nodes(words, part_words) if parts > 1 else {})

    @F.pandas_udf("home INT, parts ARRAY<INT>")
    def places(batch: pd.Series) -> pd.DataFrame:
        found = [parts_of(word, sent.value, parts, part_words) if parts > 1 else (0, [0]) for word in batch]
        return pd.DataFrame(found, columns=["home", "parts"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["own"]]
        trie = Trie(dict(zip(own["word"], own["n"].tolist(), strict=True)))
        found = []
        for word in rows["word"]:
            others = trie.near(word)
            if others:
                best = min(others, key=lambda other: (-trie.words[other], other))
                found.append((word, len(others), trie.words[best], best))
        return pd.DataFrame(found, columns=["word", "n_near", "best_n", "best"])

    visits = words.withColumn("p", places("word")).select("word", "n", "p.home", F.explode("p.parts").alias("part"))
    visits = visits.select("word", "n", "part", (F.col("home") == F.col("part")).alias("own"))
    found = visits.groupBy("part").applyInPandas(search, "word STRING, n_near BIGINT, best_n BIGINT, best STRING")
    best = F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", (-F.col("b.order")).alias("best_n"), "b.best"
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to; ``forms`` has no circles.

    Each round doubles the steps that are taken at once.
    """
    found, moved = stored(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not longer.filter("moved").isEmpty()
        found = longer.drop("moved")
    return found


def variants(docs: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """The frequent words of all texts, each with its usual form.

    Columns: ``word``; ``form``, its most frequent near word if that is at
    least five times as frequent, else null; ``root``, the last form that forms
    lead to, or the word itself; ``n``, ``n_near`` (number of near words) and
    ``form_n``.  Of equally frequent near words the first by code points counts.

    Words are runs of Latin letters, A-Z in lower case, of six letters or more
    that occur at least five times.  Null and empty texts have none; repeated
    rows count each; an empty table gives no rows.
    """
    words = stored(word_counts(docs))
    usual = F.col("best_n") >= FORM_RATIO * F.col("n")
    found = words.join(near_words(words, part_words), "word", "left")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")))
    ends = roots(found.filter("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
