"""Small plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows over all cores by ``keys`` where they come in far fewer pieces than there are cores.

    A small file is read in one piece, and parsing it there would leave the
    other cores idle.  Large tables have more pieces than cores and stay as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 2 * df.rdd.getNumPartitions() <= cores else df


def fence(df: DataFrame) -> DataFrame:
    """Stop filters above from being rewritten into the expressions below.

    Catalyst pushes a filter through a projection by substituting the
    projected expressions into it.  When those are regex tokenizers or
    date parsers referenced many times, the pushed filter (and any join
    condition it lands in) evaluates them over and over.  Passing the rows
    through a one-element ``inline`` generator keeps the filter above it,
    so every expression below is computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
