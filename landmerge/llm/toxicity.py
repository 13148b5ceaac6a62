"""Severity of toxic language, by cumulative-link ordinal regression on the words of a text.

One set of word weights serves all grades.  Each grade above the first has a
threshold of its own, and the thresholds are ordered: the chance of at least a
grade falls from grade to grade.  Their sum is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.llm.words import gram_hashes, word_hashes

#: log2 of the number of word weights.
SLOT_BITS = 18
#: Most labelled documents that the model is fitted on.
FITTED_ROWS = 12_000
GRADES = 4
STEPS, RATE, DECAY = 200, 0.1, 1e-5
#: Bytes of a word's start that count as a feature of their own, for inflected forms.
STEM_BYTES = 4
#: Fitted documents that a feature must occur in to get a weight, and standard
#: errors by which its share in toxic documents must differ from that in others.
LEAST_DOCUMENTS, LEAST_DEVIATION = 5, 4.0


def word_slots(text: bytes | None) -> np.ndarray:
    """The distinct words and word starts of a text as places in the table of weights."""
    grams = np.concatenate([gram_hashes(word_hashes(text), 1), gram_hashes(word_hashes(text, letters=STEM_BYTES), 1, STEM_BYTES)])
    return np.unique(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def shares_by_kind(rows: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For other and for toxic documents: how many have each slot, and how many there are."""
    counts = np.zeros((2, 1 << SLOT_BITS))
    for row, kind in zip(rows, toxic, strict=True):
        counts[int(kind), row] += 1
    return counts, np.bincount(toxic, minlength=2)[:, None]


def telling(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """For each slot, whether toxic documents have it clearly more or less often than others."""
    counts, sizes = shares_by_kind(rows, toxic)
    sizes = np.maximum(1, sizes)
    shares, share = counts / sizes, counts.sum(axis=0) / sizes.sum()
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum())
    return (counts.sum(axis=0) >= LEAST_DOCUMENTS) & (np.abs(shares[1] - shares[0]) >= LEAST_DEVIATION * error)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each grade from 1 on, or a higher one: a row for each score."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int = GRADES) -> OrdinalModel:
    """Fit weights and ordered thresholds to documents, given as word slots, by gradient steps on the likelihood."""
    used = telling(rows, (grades > 0).astype(int))
    rows = [row[used[row]] for row in rows]
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    weights = np.zeros(1 << SLOT_BITS)
    # The first threshold and the logarithms of the steps to the next ones keep the order.
    free = np.r_[1.0, np.zeros(n_grades - 2)]
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(free), np.zeros_like(free)]
    for step in range(1, STEPS + 1):
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.r_[0, np.cumsum(gaps)]
        scores = np.bincount(owner, weights[flat], len(rows))
        above = np.c_[np.ones(len(rows)), _sigmoid(scores[:, None] - thresholds), np.zeros(len(rows))]
        slope, each = above * (1 - above), np.arange(len(rows))
        chance = np.maximum(above[each, grades] - above[each, grades + 1], 1e-9)
        by_score = -(slope[each, grades] - slope[each, grades + 1]) / chance / len(rows)
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades, slope[each, grades] / chance / len(rows))
        np.add.at(by_threshold, grades + 1, -slope[each, grades + 1] / chance / len(rows))
        by_threshold = by_threshold[1:-1]
        by_free = np.r_[by_threshold.sum(), np.cumsum(by_threshold[::-1])[::-1][1:] * gaps]
        by_weight = np.bincount(flat, by_score[owner], len(weights)) + DECAY * weights
        for value, slope_, m, v in ((weights, by_weight, *moments[:2]), (free, by_free, *moments[2:])):
            m += 0.1 * (slope_ - m)
            v += 0.01 * (slope_**2 - v)
            value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(weights.astype(np.float32), free[0] + np.r_[0, np.cumsum(np.exp(free[1:]))])


def severity_grades(rows: list[np.ndarray], toxic: np.ndarray, n_grades: int = GRADES) -> np.ndarray:
    """Grades for documents that are only labelled toxic or not: 0 if not, else by marked words.

    A word is marked if it is at least ten times as common among the toxic
    documents as among the others.  The toxic documents are split evenly into
    the grades above 0 by how many marked words they have.
    """
    counts, sizes = shares_by_kind(rows, toxic)
    rates = (counts + 0.5) / (sizes + 1)
    marked = (rates[1] >= 10 * rates[0]) & (counts[1] > 2)
    found = np.array([marked[r].sum() for r in rows])
    bounds = np.quantile(found[toxic == 1], np.arange(1, n_grades - 1) / (n_grades - 1)) if toxic.any() else np.zeros(n_grades - 2)
    return np.where(toxic == 1, 1 + (found[:, None] > bounds).sum(axis=1), 0)


def _slots(text: Column) -> Column:
    @F.pandas_udf("array<int>")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([word_slots(text) for text in texts], dtype="object")

    return each(text)


def fit_labelled(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model on at most FITTED_ROWS labelled documents, chosen by a hash of their id."""
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FITTED_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("toxic", _slots(F.col("text").cast("binary")).alias("slots")).toPandas()
    rows = rows[rows["slots"].map(len) > 0]
    toxic = rows["toxic"].to_numpy(np.int64)
    if not len(rows) or toxic.min() == toxic.max():
        return OrdinalModel(np.zeros(1 << SLOT_BITS, np.float32), np.full(GRADES - 1, 40.0 if not toxic.any() else -40.0))
    slots = [np.asarray(r, np.int32) for r in rows["slots"]]
    return fit(slots, severity_grades(slots, toxic))


def _graded(model) -> Column:
    @F.pandas_udf("severity INT, expected_severity DOUBLE, toxic BOOLEAN")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted: OrdinalModel = model.value
        for texts in batches:
            scores = np.array([fitted.weights[word_slots(text)].sum() for text in texts], float)
            above = fitted.at_least(scores)
            chances = np.c_[np.ones(len(scores)), above] - np.c_[above, np.zeros(len(scores))]
            yield pd.DataFrame({"severity": chances.argmax(axis=1), "expected_severity": above.sum(axis=1), "toxic": above[:, 0] >= 0.5})

    return each


def severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, most likely grade, expected severity and whether any toxic grade is likelier than none.

    One row for every row of ``docs``.  Null and empty texts are scored as
    texts without words.  Labels without an id or value are left out, and of
    several for one id the highest counts.  Without labels of both kinds there
    is nothing to tell apart, and all texts get the only kind, or grade 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_labelled(docs, labels))
    return docs.select("doc_id", _graded(model)(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")
