"""Merges of classified extract rows into a target.

All merges take the target and a frame of *changes*: rows carrying the
target's key, the typed payload, an ``action`` ('update' or 'insert') and
``has_<column>`` flags saying which columns the extract actually has.  An
update writes every column the extract has -- nulls included -- and
leaves the others alone; an insert fills the columns the extract lacks
with their defaults, null if none is declared.  Nothing is ever deleted.

The target is joined to the updates with a left outer join, so the
(small) change set can be broadcast by AQE and the target is streamed
without a shuffle when the change set fits the broadcast limit; the
inserts are appended with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.operators.classify import INSERT, UPDATE
from landmerge.sources.extracts import has_col
from landmerge.spec import TargetSpec


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    spec: TargetSpec,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite target rows that have an update row, column by column.

    ``updates`` must hold at most one row per key.  ``columns`` limits the
    columns written (default: every non-key column); a column is written
    only where the update row's ``has_<column>`` flag is true.
    """
    key = spec.key
    cols = list(columns) if columns is not None else spec.payload
    u = updates.select(
        F.col(key).alias("_u_key"),
        *[F.col(c).alias(f"_u_{c}") for c in cols],
        *[F.col(has_col(c)).alias(f"_u_has_{c}") for c in cols],
    )
    joined = target.join(u, target[key] == u["_u_key"], "left")
    matched = F.col("_u_key").isNotNull()
    out = []
    for c in spec.names:
        if c in cols:
            out.append(
                F.when(matched & F.col(f"_u_has_{c}"), F.col(f"_u_{c}").cast(spec.column(c).spark_type()))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            out.append(F.col(c))
    return joined.select(*out)


def insert_rows(inserts: DataFrame, spec: TargetSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """New target rows from change rows: columns absent from the extract, or not in ``columns``, get their defaults."""
    cols = set(columns) if columns is not None else set(spec.names)
    out = []
    for c in spec.names:
        typ = spec.column(c).spark_type()
        if c == spec.key:
            out.append(F.col(c).cast(typ).alias(c))
        elif c in cols:
            value = F.when(F.col(has_col(c)), F.col(c).cast(typ)).otherwise(spec.column(c).default_value())
            out.append(value.alias(c))
        else:
            out.append(spec.column(c).default_value().alias(c))
    return inserts.select(*out)


def apply_changes(target: DataFrame, changes: DataFrame, spec: TargetSpec) -> DataFrame:
    """Target after applying update rows, then appending insert rows."""
    updated = apply_updates(target, changes.where(F.col("action") == UPDATE), spec)
    inserted = insert_rows(changes.where(F.col("action") == INSERT), spec)
    return updated.unionByName(inserted)


def conform(target: DataFrame, spec: TargetSpec) -> DataFrame:
    """Target columns in spec order and spec types."""
    return target.select(*[F.col(c.name).cast(c.spark_type()).alias(c.name) for c in spec.columns])


def empty_like(df: DataFrame) -> DataFrame:
    """A frame with the schema of ``df`` and no rows."""
    return df.where(F.lit(False))
