"""Select documents that resemble a target set, by importance resampling.

Two generative models count hashed words, signs and pairs of them: one over
all documents, one over those labelled good.  The logarithm of their ratio is
a document's importance weight.  Adding Gumbel noise and keeping the highest
draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.llm.components import stored
from landmerge.llm.words import PLAIN, gram_hashes, word_hashes

#: log2 of the number of counts in a model.
BUCKET_BITS = 16
#: Ids that are sent to every executor; more are joined by a shuffle.
SENT_IDS = 4_000_000
SEED = 17


def buckets(text: bytes | None) -> np.ndarray:
    """The bucket of every word or run of signs, and of every pair of neighbours."""
    words = word_hashes(text, PLAIN)
    grams = np.concatenate([gram_hashes(words, 1, 1), gram_hashes(words, 2, 2)])
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"], strict=True):
            found = buckets(text)
            np.add.at(total[0], found, 1)
            if good is True:
                np.add.at(total[1], found, 1)
    bucket = np.flatnonzero(total[0])
    yield pd.DataFrame({"bucket": bucket, "in_all": total[0, bucket], "in_good": total[1, bucket]})


def log_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """For each bucket, the logarithm of its share in good documents over its share in all."""
    ids = good_ids.select("doc_id", F.lit(True).alias("good")).distinct()
    if ids.limit(SENT_IDS + 1).count() <= SENT_IDS:
        ids = F.broadcast(ids)
    marked = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, "doc_id", "left").select("text", "good")
    sums = marked.mapInPandas(_counts, "bucket INT, in_all BIGINT, in_good BIGINT").groupBy("bucket").agg(F.sum("in_all"), F.sum("in_good"))
    rows = sums.toPandas().to_numpy(np.int64).reshape(-1, 3)
    counts = np.ones((2, 1 << BUCKET_BITS))
    counts[:, rows[:, 0]] += rows[:, 1:].T
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def _weight(ratios) -> Column:
    @F.pandas_udf("double")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = ratios.value
        for texts in batches:
            yield pd.Series([float(table[buckets(text)].sum()) for text in texts], dtype="float64")

    return each


def kth_largest(rows: DataFrame, column: str, k: int, collected: int = 10_000) -> float:
    """The k-th largest value of a column, by counting ever finer slices of its range.

    Only the last slice is collected, once it has few distinct values.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        inside = rows.filter(F.col(column).between(low, high)).groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
        width = (high - low) / 1024
        if width <= 0 or inside.limit(collected + 1).count() <= collected:
            values = inside.toPandas().sort_values("v", ascending=False)
            reached = values["n"].cumsum() + above >= k
            return float(values["v"][reached].iloc[0])
        place = F.least(F.floor((F.col("v") - low) / width), F.lit(1023))
        slices = inside.groupBy(place.alias("s")).agg(F.sum("n").alias("n"), F.min("v").alias("a"), F.max("v").alias("b"))
        for part in slices.orderBy(F.desc("s")).collect():
            if above + part["n"] >= k:
                low, high = part["a"], part["b"]
                break
            above += part["n"]


def resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled rows of ``docs`` by id, with their log weight and the noisy key they were ranked by.

    As many documents are drawn as the labels have good ones in proportion.
    Noise comes from a hash of id and text, so a second run draws the same
    sample; rows equal in both are drawn together.  Null and empty texts have
    weight 0 in logarithms.  Without labels nothing is drawn.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    good, count = known.agg(F.sum("quality"), F.count("*")).first()
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, known.filter("quality = 1")))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    weighted = docs.select("doc_id", _weight(ratios)(F.col("text").cast("binary")).alias("log_weight"), chance.alias("u"))
    rows = stored(weighted.select("doc_id", "log_weight", (F.col("log_weight") - F.log(-F.log("u"))).alias("key")))
    wanted = round(rows.count() * (good or 0) / count) if count else 0
    if not wanted:
        return rows.limit(0)
    return rows.filter(F.col("key") >= kth_largest(rows, "key", wanted))
