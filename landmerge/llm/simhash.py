"""Near-duplicate documents by SimHash fingerprints and tables of distances to pivots.

Every text gets a 64-bit fingerprint.  Two texts are linked when their
fingerprints differ in at most two bits, and linked texts form groups.

Comparing all pairs is out of the question, so each fingerprint is first
described by its Hamming distances to a fixed set of reference fingerprints,
the pivots.  Two fingerprints that differ in at most two bits have distances
that differ by at most two at every pivot.  The pivots are laid out so that
the distances can also serve as join keys: one pivot is the origin, and the
others differ from it within one quarter of the bits only.  What a quarter's
pivots add to or take from the distance to the origin depends on that quarter
alone.  Two changed bits leave at least two of four quarters alone, so linked
fingerprints agree exactly on the distances of at least one pair of quarters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.llm.components import components, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
MASK_SEED = 4
QUARTERS = 4
#: Largest set of fingerprints with one key whose pairs are compared one by one.
PAIRED_GROUP = 64

ORIGIN = 0x5A5A_3C3C_6969_0FF0
BLOCK = 1 << 18
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_OFFSETS = np.arange(0, 2048, 256)


def quarter_masks() -> list[int]:
    """Sixteen-bit masks by which a quarter's pivots differ from the origin.

    Pseudo-random, with a seed under which no two values of a quarter have the
    same distances to all eleven: equal distances mean equal quarters.
    """
    return [xxhash.xxh64_intdigest(bytes([i]), MASK_SEED) & 0xFFFF for i in range(11)]


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case.  Each
    shingle counts as often as it occurs.  A bit is set when it is set in more
    than half of the shingles' hashes.  A text with fewer words than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    counts, total = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, total, BLOCK):
        block = words[at : at + BLOCK + size - 1]
        shingles = zip(*(block[i:] for i in range(size)), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        each = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _OFFSETS).ravel(), minlength=2048)
        counts += (each.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text; null counts as empty."""

    @F.pandas_udf("bigint")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, size) for x in texts], dtype="int64")

    return each(text.cast("binary"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def pivots() -> list[int]:
    """The origin, then the pivots of each quarter."""
    return [ORIGIN, *(ORIGIN ^ (mask << 16 * q) for q in range(QUARTERS) for mask in quarter_masks())]


def pivot_table(prints: DataFrame) -> DataFrame:
    """``fp`` with its Hamming distances to all pivots, one byte each."""
    distances = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(p)))).cast("tinyint") for p in pivots()]
    return prints.select("fp", F.array(*distances).alias("distances"))


def _keys() -> Column:
    """One key for each pair of quarters: all that their pivots add to the distance to the origin."""
    n = len(quarter_masks())
    origin = F.col("distances")[0]
    quarter = [F.array(*(F.col("distances")[1 + q * n + i] - origin for i in range(n))) for q in range(QUARTERS)]
    return F.array(*(F.xxhash64(F.lit(i), quarter[a], quarter[b]) for i, (a, b) in enumerate(combinations(range(QUARTERS), 2))))


def links(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within two bits of each other.

    ``prints`` holds distinct fingerprints in ``fp``.  Where few fingerprints
    share a key, their pairs are compared: a difference above two at any pivot
    discards the pair, and the survivors' bits are counted.  Where very many
    near copies share one, comparing pairs would grow with the square of the
    group.  Each of those is instead linked to the 64 values one bit away:
    two fingerprints are within two bits exactly if they have such a value, or
    each other, in common.  No link is lost either way.
    """
    keyed = pivot_table(prints).select("fp", "distances", F.explode(_keys()).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    keyed = stored(keyed.join(sizes, "key"))

    few = keyed.filter(F.col("n") <= PAIRED_GROUP)
    a, b = few.alias("a"), few.alias("b")
    apart = F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)))
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp")))
        .filter(apart <= MAX_BITS)
        .filter(near)
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    )
    many = keyed.filter(F.col("n") > PAIRED_GROUP).select("fp").distinct()
    flips = F.array(*(F.lit(_signed(1 << i)) for i in range(64)))
    steps = many.select(F.col("fp").alias("a"), F.explode(flips).alias("flip"))
    return pairs.union(steps.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b")))


def _grouped(docs: DataFrame, size: int) -> DataFrame:
    """Id, hash of the text, fingerprint, group and smallest id of the group of every row."""
    keys = F.xxhash64("text").alias("text_key")
    rows = stored(docs.select("doc_id", keys, fingerprints(F.col("text"), size).alias("fp")))
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(prints.select("fp")))
    grouped = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(least, "root").select("fp", "root", "component_id"))
    return rows.join(named, "fp")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id of the group, which is the row's own
    where nothing is linked to it, and null only if no row of the group has an
    id.  A null text counts as empty; all texts without words form one group.
    Repeated rows and ids stay as they are.  Exact copies collapse to one
    fingerprint before any comparison.
    """
    return _grouped(docs, size).select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest id, all columns kept."""
    rows = _grouped(docs, size).groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = stored(rows)
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select("root", "first.doc_id", "first.text_key")
    rows, first = rows.alias("r"), first.alias("f")
    same = (F.col("r.root") == F.col("f.root")) & F.col("r.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.text_key") == F.col("f.text_key"))
    others = rows.join(first, same, "left_anti").select("doc_id", "text_key")
    again = stored(rows.join(first, same, "left_semi").filter("n > 1").select("doc_id", "text_key"))
    kept = _without(docs, others)
    if again.isEmpty():
        return kept
    copies = docs.join(again.alias("k"), _is_row(docs), "left_semi")
    return _without(kept, again).unionByName(copies.dropDuplicates(["doc_id", "text"]))


def _is_row(docs: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(F.col("k.doc_id")) & (F.xxhash64(docs["text"]) == F.col("k.text_key"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(keys.alias("k"), _is_row(docs), "left_anti")
