"""Find benchmark passages in training documents by winnowed fingerprints.

A benchmark item occurs in a document where they share ten words in a row, or
the whole item if it is shorter.  Both sides are reduced to the smallest hash
of five-word runs in every window of six such runs.  Ten shared words are one
such window, so they always share a fingerprint, wherever they stand.  Equal
fingerprints are joined, compared word by word and extended to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.llm.components import stored
from landmerge.llm.words import FOLD, gram_hashes, word_hashes

SPAN_WORDS = 10
GRAM_WORDS = 5
#: log2 of the number of bits in the table of hashes that benchmark items have.
TABLE_BITS = 26


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of every ``window`` neighbours; all of them in a tie."""
    windows = max(0, len(hashes) - window + 1)
    least = hashes[:windows].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i : i + windows], out=least)
    best = np.zeros(len(hashes), np.uint64)
    for i in range(window):
        np.maximum(best[i : i + windows], least, out=best[i : i + windows])
    return np.flatnonzero((hashes == best) & (windows > 0))


def fingerprints(text: bytes | None, words: np.ndarray, spans: list[int], table: np.ndarray | None = None) -> list[dict]:
    """The text's fingerprints with the words around them.

    ``spans`` lists the lengths that shared passages must have: ten words, or
    those of shorter items, for which every run of so many words counts.
    ``table`` keeps only hashes whose bit is set there.
    """
    found, plain = [], None
    for span in spans:
        size = GRAM_WORDS if span == SPAN_WORDS else span
        hashes = gram_hashes(words, size, span)
        at = winnowed(hashes, SPAN_WORDS - GRAM_WORDS + 1) if span == SPAN_WORDS else np.arange(len(hashes))
        if table is not None:
            slots = hashes[at] >> np.uint64(64 - TABLE_BITS)
            at = at[(table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1]
        for i in at.tolist():
            plain = plain or text.translate(FOLD).split()
            before = min(i, span - size)
            around = b" ".join(plain[i - before : i + span])
            found.append({"start": i, "span": span, "hash": int(hashes[i].astype(np.int64)), "before": before, "words": around})
    return found


FOUND = "n_words BIGINT, hits ARRAY<STRUCT<start: INT, span: INT, hash: BIGINT, before: INT, words: BINARY>>"


def _scan(spans: list[int] | None, table=None):
    """A column function from texts to their word counts and fingerprints.

    Without ``spans``, each text is a benchmark item and sets its own.
    """

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bits = None if table is None else np.frombuffer(table.value, np.uint64)
        for texts in batches:
            counts, hits = [], []
            for text in texts:
                words = word_hashes(text)
                counts.append(len(words))
                own = [min(SPAN_WORDS, len(words))] if len(words) else []
                hits.append(fingerprints(text, words, own if spans is None else spans, bits))
            yield pd.DataFrame({"n_words": counts, "hits": hits})

    return scan


def overlap(span: int, before: int, words: bytes, item_before: int, item_words: bytes) -> tuple[int, int] | None:
    """Words shared to the left of a fingerprint, and from its start on; None if they are fewer than ``span``."""
    if span < SPAN_WORDS:
        return (0, span) if words == item_words else None
    ours, theirs = words.split(), item_words.split()
    left, right = 0, 0
    while left < min(before, item_before) and ours[before - 1 - left] == theirs[item_before - 1 - left]:
        left += 1
    for a, b in zip(ours[before:], theirs[item_before:], strict=False):
        if a != b:
            break
        right += 1
    return (left, right) if right >= GRAM_WORDS and left + right >= span else None


def _overlaps(*columns: str) -> Column:
    @F.pandas_udf("left INT, right INT")
    def each(span: pd.Series, before: pd.Series, words: pd.Series, item_before: pd.Series, item_words: pd.Series) -> pd.DataFrame:
        found = [overlap(*x) or (None, None) for x in zip(span, before, words, item_before, item_words, strict=True)]
        return pd.DataFrame(found, columns=["left", "right"]).astype("Int32")

    return each(*columns)


def _table(items: DataFrame):
    """Broadcast bits of the items' hashes: 2**TABLE_BITS of them, however many items there are."""
    slots = items.select(F.shiftrightunsigned("hash", 64 - TABLE_BITS).alias("slot"))
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    rows, table = words.toPandas(), np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return items.sparkSession.sparkContext.broadcast(table.tobytes())


def _found(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", _scan(None)(F.col("text").cast("binary")).alias("f"))
    items = stored(items.select("item_id", F.inline("f.hits")))
    spans = [SPAN_WORDS, *sorted(r[0] for r in items.filter(F.col("span") < SPAN_WORDS).select("span").distinct().collect())]

    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _scan(spans, _table(items))(F.col("text").cast("binary")).alias("f"))
    rows = stored(scanned.select("doc_id", "text_key", "f.*"))
    hits = rows.select("doc_id", "text_key", F.inline("hits"))
    theirs = items.select("hash", "item_id", F.col("before").alias("item_before"), F.col("words").alias("item_words"))
    shared = (
        hits.join(theirs, "hash")
        .withColumn("o", _overlaps("span", "before", "words", "item_before", "item_words"))
        .filter("o.left IS NOT NULL")
        .select("doc_id", "text_key", "item_id", F.sequence(F.expr("start - o.left"), F.expr("start + o.right - 1")).alias("at"))
    )
    hit = shared.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("at")))).cast("bigint").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    none = F.array().cast("array<string>")
    return rows.join(hit, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``docs``.

    ``n_hit`` counts the words inside any shared passage, once each; ``items``
    holds the distinct ids of the benchmark items that occur, sorted as
    strings.  Null and empty texts have no words and are never hit; items
    without words occur nowhere, items without an id hit words but are not
    listed.  Repeated rows each get the same result.
    """
    return _found(docs, benchmark).drop("text_key")


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, all columns kept."""
    hit = _found(docs, benchmark).filter("n_hit > 0").select("doc_id", "text_key").distinct().alias("h")
    same = docs["doc_id"].eqNullSafe(F.col("h.doc_id")) & (F.xxhash64(docs["text"]) == F.col("h.text_key"))
    return docs.join(hit, same, "left_anti")
