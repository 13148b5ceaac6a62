"""Mix the sources of a corpus by target weights.

Each source gets a budget of words.  A budget of more than the source's size
first takes every document once, or as often as it goes; what is left of it
buys a sample without replacement.  For the sample each document draws an
exponential key, scaled by its quality weight, and documents are taken in the
order of their keys until the budget is spent.

Keys are sorted in two steps.  They are cut into slices, whose sizes are added
up by source; only the slice in which a budget ends is put in order row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.llm.components import stored
from landmerge.llm.quality_rules import RULES, base_failed, broken, measures
from landmerge.operators.scan import dense_positions

#: Weights of the sources, dealt in the order of their names.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: How often a document may be taken.
MOST = 2
SLICES = 1 << 16
SEED = 23


def weighed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, ``quality`` weight and ``chance`` (0 to 1) of every row.

    A document's weight is 1 and falls with each quality rule it breaks.  The
    chance is a hash of id and text, so that a second run draws the same.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    counted = docs.select("doc_id", "source", chance.alias("chance"), measures().alias("m"))
    counted = counted.select("doc_id", "source", "chance", "m.words.*", "m.lines.*", "m.n_symbols")
    faults = F.size(broken(RULES)) + base_failed().cast("int")
    return counted.select("doc_id", "source", F.col("n_words").cast("bigint").alias("size"), (1 / (1 + faults)).alias("quality"), "chance")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    Targets are in proportion to the weights, which the sources get in turn in
    the order of their names, null last.  None exceeds ``most`` times the size
    of its source; what a source cannot take goes to the others by weight.
    The common level is found by sums over the table, which stays distributed.
    """
    turns = dense_positions(sizes, [F.col("source").asc_nulls_last()], "turn")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = stored(turns.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).cast("double").alias("cap")))
    wanted = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = F.col("cap") <= level * F.col("weight")
        capped, free = table.agg(F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = max(level, (wanted - (capped or 0)) / free) if free else level, level
    return table.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def _edges(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the slice in which each source's budget ends and the words in the slices before it."""
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    slices = slices.select("source", "slice", "words", (upto - F.col("words")).alias("before"))
    ends = slices.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
    ends = ends.filter("before <= budget AND budget < before + words").select("p.source", F.col("slice").alias("edge"), "before")
    same = F.col("p.source").eqNullSafe(F.col("e.source"))
    return plan.alias("p").join(ends.alias("e"), same, "left").select("p.*", "e.edge", "e.before")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """How many words of every row of ``docs`` the mix takes.

    Columns: ``doc_id``, ``size``, ``source_size`` and ``target`` of its source,
    and ``taken``, its size times the number of copies in the mix.  Documents
    are taken whole, so a source's sum differs from its target by at most half
    of one document.  Null and empty texts have size 0; a null source is a
    source of its own.  Repeated rows count each.  An empty table gives no rows.
    """
    key = -F.log("chance") / F.col("quality")
    place = F.least(F.floor((1 - F.exp(-key)) * SLICES), F.lit(SLICES - 1)).cast("int")
    rows = stored(weighed(docs).select("doc_id", "source", "size", key.alias("key"), place.alias("slice")))
    plan = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = plan.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = stored(_edges(rows, plan))

    joined = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    joined = joined.select("r.*", "p.source_size", "p.target", "p.epochs", "p.budget", "p.edge", "p.before")
    at_edge = F.col("slice") == F.col("edge")
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    last = joined.filter(at_edge).withColumn("earlier", F.col("before") + F.coalesce(earlier, F.lit(0)))
    return _taken(last, 2 * F.col("earlier") + F.col("size") <= 2 * F.col("budget")).union(
        _taken(joined.filter(~F.coalesce(at_edge, F.lit(False))), F.coalesce(F.col("slice") < F.col("edge"), F.lit(False)))
    )


def _taken(rows: DataFrame, sampled: Column) -> DataFrame:
    copies = F.col("epochs") + sampled.cast("int")
    return rows.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("bigint").alias("taken"))
