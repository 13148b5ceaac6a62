"""Rank all documents for each of a set of query texts, exactly, by term weights.

Documents become sparse vectors over the terms of the queries.  Every task
answers all queries over the documents it holds, in shards.  There each term's
posting list is cut into blocks of similar documents, and a block is summed up
by the largest value that each term reaches in it.  A query's product with that
summary bounds the scores of the block, so a block is passed over only if its
bound is below the query's tenth best score so far.  Lists of terms that cannot
reach that score even together are not opened at all.

A first round over a sample of documents gives each query a score to start
from.  It only saves work: the result holds the best of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.components import stored
from landmerge.llm.words import word_hashes

BEST = 10
#: Terms of the queries that are answered in one pass, and terms whose values are laid out side by side.
PASS_TERMS = 2_000_000
GROUP_TERMS = 8192
#: Documents of a shard, of a block on average, and of the first round.
SHARD = 4096
BLOCK = 32
SAMPLE = 8192
#: Directions onto which documents are projected to compare them.
DIRECTIONS = 24

FOUND = "item BIGINT, doc_id BIGINT, no_id BOOLEAN, score BIGINT"


@dataclass
class Query:
    """A text's place in the table of queries, its distinct terms and what each term counts."""

    item: int
    terms: np.ndarray
    weights: np.ndarray


def term_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``n``, and the numbers and counts of those among the sorted hashes ``terms``."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("n BIGINT, terms ARRAY<INT>, counts ARRAY<INT>")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = sent.value
        for texts in batches:
            rows = []
            for text in texts:
                words = word_hashes(text)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                found, counts = np.unique(at[known[at] == words], return_counts=True)
                rows.append((len(words), found.astype(np.int32), counts.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return docs.select("doc_id", each(F.col("text").cast("binary")).alias("v")).select("doc_id", "v.*").filter("n > 0")


def term_weights(found_in: np.ndarray, documents: int) -> np.ndarray:
    """What a term counts, from the number of documents that hold it."""
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * found_in + 1))).astype(np.int64)


class Shard:
    """Documents as rows of term values, with posting lists that are cut into blocks when first needed."""

    def __init__(self, values: np.ndarray, partners: list[np.ndarray]):
        self.values = values
        self.partners = partners
        self.peaks = values.max(axis=0).astype(np.int64)
        directions = np.random.default_rng(11).standard_normal((values.shape[1], DIRECTIONS), np.float32)
        places = values.astype(np.float32) @ directions
        self.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents by block, where blocks start, and their largest values for the term's partners."""
        if term not in self.lists:
            docs = np.flatnonzero(self.values[:, term])
            centres = docs[:: BLOCK]
            nearest = (self.places[docs] @ self.places[centres].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            starts = np.flatnonzero(np.concatenate([[True], nearest[1:] != nearest[:-1]]))
            summary = np.maximum.reduceat(self.values[np.ix_(docs, self.partners[term])], starts, axis=0)
            self.lists[term] = docs, np.append(starts, len(docs)), summary
        return self.lists[term]

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``least`` or more, and their scores; some lower ones may be among them."""
        reach = self.peaks[query.terms] * query.weights
        order = np.argsort(reach, kind="stable")
        order = order[(np.cumsum(reach[order]) >= least) & (reach[order] > 0)]
        opened = np.zeros(len(self.values), bool)
        for term in query.terms[order]:
            docs, starts, summary = self.blocks(int(term))
            bounds = summary[:, np.searchsorted(self.partners[term], query.terms)].astype(np.int64) @ query.weights
            inside = np.repeat(bounds >= least, np.diff(starts))
            opened[docs[inside]] = True
        docs = np.flatnonzero(opened)
        return docs, self.values[np.ix_(docs, query.terms)].astype(np.int64) @ query.weights


def grouped(queries: list[Query]) -> list[tuple[np.ndarray, list[np.ndarray], list[Query]]]:
    """Queries in groups of few distinct terms: the terms, each term's partners in queries, and the queries.

    Terms are numbered anew in each group.  A query of very many terms is a group of its own.
    """
    groups, own, known = [], [], set()
    for query in queries:
        if own and len(known | set(query.terms.tolist())) > GROUP_TERMS:
            groups.append(own)
            own, known = [], set()
        own.append(query)
        known.update(query.terms.tolist())
    out = []
    for own in [*groups, own] if own else groups:
        terms = np.unique(np.concatenate([q.terms for q in own]))
        own = [Query(q.item, np.searchsorted(terms, q.terms), q.weights) for q in own]
        partners: list[list[np.ndarray]] = [[] for _ in terms]
        for query in own:
            for term in query.terms:
                partners[term].append(query.terms)
        out.append((terms, [np.unique(np.concatenate(p)) for p in partners], own))
    return out


def _best(rows: pd.DataFrame) -> pd.DataFrame:
    """The ten best rows of each item; equal scores by id, those without one first."""
    rows = rows.sort_values(["item", "score", "no_id", "doc_id"], ascending=[True, False, False, True], kind="stable")
    return rows.groupby("item").head(BEST)


def _values(batch: pd.DataFrame, terms: np.ndarray) -> np.ndarray:
    """What each term adds to the score of each document, before its weight."""
    sizes = batch["terms"].map(len).to_numpy(np.int64)
    row = np.repeat(np.arange(len(batch)), sizes)
    term, count = (np.concatenate([np.zeros(0, np.int64), *batch[c]]).astype(np.int64) for c in ("terms", "counts"))
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    known = terms[at] == term
    row, at, count = row[known], at[known], count[known]
    values = np.zeros((len(batch), len(terms)), np.int32)
    values[row, at] = 1_000_000_000 * count // (1000 * count + 8 * batch["m"].to_numpy(np.int64)[row])
    return values


def _searched(index: DataFrame, queries, least: dict[int, int]) -> DataFrame:
    """The best documents for every query among those of each task."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, floor = queries.value, dict(least)
        best = pd.DataFrame({"item": [], "doc_id": [], "no_id": [], "score": []}).astype({"item": int, "doc_id": int, "no_id": bool, "score": int})
        for batch in batches:
            for terms, partners, own in groups:
                step = max(64, min(SHARD, SHARD * GROUP_TERMS // len(terms)))
                for at in range(0, len(batch), step):
                    part = batch.iloc[at : at + step]
                    shard, found = Shard(_values(part, terms), partners), [best]
                    ids, no_id = part["doc_id"].to_numpy(np.int64), part["no_id"].to_numpy(bool)
                    for query in own:
                        docs, scores = shard.search(query, floor.get(query.item, 1))
                        good = scores >= floor.get(query.item, 1)
                        docs, scores = docs[good], scores[good]
                        found.append(pd.DataFrame({"item": query.item, "doc_id": ids[docs], "no_id": no_id[docs], "score": scores}))
                    best = _best(pd.concat(found))
                    tenth = best.groupby("item")["score"].agg(["size", "min"])
                    floor.update(tenth["min"][tenth["size"] == BEST].to_dict())
        yield best

    return index.mapInPandas(search, FOUND)


def _one_pass(docs: DataFrame, items: pd.DataFrame) -> DataFrame:
    """The ten best documents of each row of ``items`` (``item``, ``hashes``)."""
    context = docs.sparkSession.sparkContext
    hashes = [np.frombuffer(h, np.uint64) for h in items["hashes"]]
    terms = np.unique(np.concatenate(hashes))
    index = stored(term_index(docs, terms))
    documents, total = index.agg(F.count("*"), F.sum("n")).first()
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toPandas()
    found_in = np.zeros(len(terms), np.int64)
    found_in[holding["term"].to_numpy(np.int64)] = holding["df"]
    weights = term_weights(found_in, documents)

    queries = []
    for item, own in zip(items["item"], hashes, strict=True):
        term, times = np.unique(np.searchsorted(terms, own), return_counts=True)
        queries.append(Query(int(item), term, weights[term] * times))
    sent = context.broadcast(grouped(queries))
    # A document's length against the mean; decimals, as the product outgrows 64 bits in a large corpus.
    length = F.expr(f"25 + CAST(75 * n AS DECIMAL(20, 0)) * {documents} div {total or 1}").alias("m")
    index = index.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "terms", "counts", length)
    first = index.sample(min(1.0, SAMPLE / max(1, documents)), seed=3).coalesce(8)
    tenth = _top(_searched(first, sent, {})).filter(F.col("rank") == BEST).select("item", "score").toPandas()
    return _top(_searched(index, sent, dict(zip(tenth["item"].tolist(), tenth["score"].tolist(), strict=True))))


def _top(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.desc("no_id"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)


def ranked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ten best rows of ``docs`` for every row of ``items``: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case.  Only scores above 0 count, so an item without terms, or with
    none that a document holds, has no rows; nor has any in an empty table.
    Equal scores are ranked by id, a null id first.  Null texts have no terms.
    Repeated rows of ``docs`` are ranked each; those of ``items`` count once.

    Very many items are answered in several passes over the documents.
    """
    hashes = F.pandas_udf(lambda texts: texts.map(lambda text: word_hashes(text).tobytes()), "binary")
    table = items.select("item_id", "text").distinct().select("item_id", F.xxhash64("item_id", "text").alias("item"), hashes(F.col("text").cast("binary")).alias("hashes"))
    table = stored(table.filter(F.length("hashes") > 0))
    passes = -(-(table.agg(F.sum(F.length("hashes"))).first()[0] or 0) // (8 * PASS_TERMS))
    answers = docs.sparkSession.createDataFrame([], "item BIGINT, rank INT, doc_id BIGINT, score BIGINT")
    for i in range(passes):
        own = table.filter(F.pmod("item", F.lit(passes)) == i).select("item", "hashes").toPandas()
        if len(own):
            found = _one_pass(docs, own).select("item", "rank", F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "score")
            answers = answers.union(found)
    return answers.join(table.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
