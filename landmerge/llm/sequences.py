"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from binascii import crc32
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.byte_bpe import encode
from landmerge.llm.components import stored
from landmerge.llm.packing import plan

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Parts into which the pieces of one length are split to number them.
PARTS = 64

PIECES = "piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids BINARY"


def cuts(total: int, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all of ``size``, only the first may be shorter."""
    first = total % size or size
    return [(0, first), *((at, size) for at in range(first, total, size))]


def pieces(text: Column, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> Column:
    """The pieces of each text, an end mark included; a null text has the mark only."""

    @F.pandas_udf(f"ARRAY<STRUCT<{PIECES.replace(' ', ': ').replace(',:', ',')}>>")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                ids = np.append(encode(tokenizer, text), np.uint32(END_OF_TEXT)).astype("<u4")
                parts = [(i, at, n, ids[at : at + n].tobytes()) for i, (at, n) in enumerate(cuts(len(ids), size))]
                found.append([{"piece": i, "start": at, "length": n, "ids_crc32": crc32(b), "ids": b if with_ids else None} for i, at, n, b in parts])
            yield pd.Series(found)

    return each(text)


def _places(counts: np.ndarray, size: int) -> dict[int, np.ndarray]:
    """For each length, runs of places: the first rank, first sequence, first offset and places in each sequence.

    Its size is bounded by the configurations of the plan, whatever the number of documents.
    """
    runs: dict[int, list[tuple]] = {}
    next_rank, sequence = dict.fromkeys(range(size + 1), 0), 0
    for one, times in plan(counts, size):
        offset = 0
        for length, n in one.items():
            runs.setdefault(length, []).append((next_rank[length], sequence, offset, n))
            next_rank[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in runs.items()}


def _placed(places: dict[int, np.ndarray]):
    @F.pandas_udf("sequence_id BIGINT, offset BIGINT")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        rank, by_length = ranks.to_numpy(np.int64), lengths.to_numpy(np.int64)
        for length in np.unique(by_length):
            at, runs = np.flatnonzero(by_length == length), places[int(length)]
            first, start, begin, each = runs[np.searchsorted(runs[:, 0], rank[at], side="right") - 1].T
            sequence[at] = start + (rank[at] - first) // each
            offset[at] = begin + (rank[at] - first) % each * length
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return place


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and its place there.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; with
    ``with_ids`` also ``ids``, little-endian 32-bit numbers.  Sequences have no
    gaps.  Null and empty texts are packed as their end mark; repeated rows
    are packed each.  An empty table gives no rows.

    The plan needs the histogram of lengths only, at most ``size`` rows.
    Pieces of one length are alike, so each takes the place of its rank; ranks
    are counted in parts, as one length may hold a large share of all pieces.
    """
    found = docs.select("doc_id", F.inline(pieces(F.col("text"), tokenizer, size, with_ids)))
    if not with_ids:
        found = found.drop("ids")
    found = stored(found.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")))
    sums = found.groupBy("length", "part").agg(F.count("*").alias("n")).toPandas().sort_values(["length", "part"])
    counts = np.zeros(size + 1, np.int64)
    np.add.at(counts, sums["length"].to_numpy(np.int64), sums["n"].to_numpy(np.int64))
    sums["before"] = sums.groupby("length")["n"].cumsum() - sums["n"]
    before = np.zeros((size + 1) * PARTS, np.int64)
    before[sums["length"].to_numpy(np.int64) * PARTS + sums["part"].to_numpy(np.int64)] = sums["before"]

    @F.pandas_udf("bigint")
    def earlier(lengths: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series(before[lengths.to_numpy(np.int64) * PARTS + parts.to_numpy(np.int64)])

    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = found.withColumn("rank", own - 1).withColumn("rank", F.col("rank") + earlier("length", "part"))
    placed = ranked.withColumn("at", _placed(_places(counts, size))("length", "rank"))
    return placed.select(*(c for c in found.columns if c != "part"), "at.sequence_id", "at.offset")
