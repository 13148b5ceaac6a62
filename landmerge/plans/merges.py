"""Single-extract merges into the target, with the checks that guard them.

Each merge checks its failure rules first (one small aggregate over the
file's classified rows) and returns an empty frame when the merge would be
refused, so a caller never sees a half-applied result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.operators import classify as cl
from landmerge.operators.merge import apply_changes, apply_updates, conform, empty_like, insert_rows
from landmerge.plans.landing import Landing
from landmerge.sources.extracts import has_col


def file_checks(lz: Landing, file_id: int) -> dict:
    """Counts that decide whether a single-file merge may run."""
    rows = lz.file_rows(file_id)
    key = lz.spec.key
    written = F.col("action").isin(cl.INSERT, cl.UPDATE)
    per_key = rows.where(F.col("kept")).groupBy(key).agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.count_if(F.col("action") == cl.INSERT).alias("n_insert"),
        F.count_if(F.col("action") == cl.UPDATE).alias("n_update"),
    )
    a = rows.agg(
        F.count_if(F.col("action") == cl.INVALID).alias("invalid_rows"),
        F.count_if(written & ~lz.spec.fits()).alias("too_long_rows"),
        F.count_if(F.col("kept") & ~lz.spec.fits()).alias("too_long_kept_rows"),
    ).collect()[0]
    b = per_key.agg(
        F.coalesce(F.max("n_kept"), F.lit(0)).alias("max_kept"),
        F.coalesce(F.max("n_insert"), F.lit(0)).alias("max_insert"),
        F.coalesce(F.max("n_update"), F.lit(0)).alias("max_update"),
    ).collect()[0]
    return {**a.asDict(), **b.asDict()}


def _changes(lz: Landing, file_id: int) -> DataFrame:
    return lz.file_rows(file_id).where(F.col("action").isin(cl.INSERT, cl.UPDATE))


def update_changed(lz: Landing, file_id: int = 1) -> DataFrame:
    """Target with the file's changed rows written over the stored rows."""
    base = conform(lz.target, lz.spec)
    c = file_checks(lz, file_id)
    if c["invalid_rows"] or c["max_update"] >= 2:
        return empty_like(base)
    ups = _changes(lz, file_id).where(F.col("action") == cl.UPDATE)
    return apply_updates(base, ups, lz.spec)


def insert_new(lz: Landing, file_id: int = 1) -> DataFrame:
    """Target plus the file's rows with new keys; existing rows untouched."""
    base = conform(lz.target, lz.spec)
    c = file_checks(lz, file_id)
    if c["invalid_rows"] or c["max_insert"] >= 2:
        return empty_like(base)
    ins = _changes(lz, file_id).where(F.col("action") == cl.INSERT)
    return base.unionByName(insert_rows(ins, lz.spec))


def upsert(lz: Landing, file_id: int = 1) -> DataFrame:
    """Update changed rows, then insert new keys; never deletes.

    Refused (empty result) whenever the file's load would be refused.
    """
    base = conform(lz.target, lz.spec)
    if not lz.outcome_of(file_id)["succeeded"]:
        return empty_like(base)
    return apply_changes(base, _changes(lz, file_id), lz.spec)


def loaded_state(lz: Landing, file_id: int = 1) -> DataFrame:
    """Target after loading one file; the target unchanged when the load is refused."""
    base = conform(lz.target, lz.spec)
    if not lz.outcome_of(file_id)["succeeded"]:
        return base
    return apply_changes(base, _changes(lz, file_id), lz.spec)


def upsert_every_match(lz: Landing, file_id: int = 1) -> DataFrame:
    """Merge with no version test: every kept row with a known key overwrites it.

    Columns the target lacks are ignored.  Refused when a key is on two
    kept rows, a kept row is invalid, or a written value is too long.
    """
    base = conform(lz.target, lz.spec)
    c = file_checks(lz, file_id)
    if c["invalid_rows"] or c["max_kept"] >= 2 or c["too_long_kept_rows"]:
        return empty_like(base)
    kept = lz.file_rows(file_id).where(F.col("kept"))
    changes = kept.withColumn(
        "action", F.when(F.col("stored_exists").isNotNull(), F.lit(cl.UPDATE)).otherwise(F.lit(cl.INSERT))
    )
    return apply_changes(base, changes, lz.spec)


def update_from(lz: Landing, file_id: int = 1, columns: Sequence[str] | None = None) -> DataFrame:
    """Update chosen columns from the file's kept rows joined on the key; no inserts."""
    spec = lz.spec
    base = conform(lz.target, spec)
    c = file_checks(lz, file_id)
    if c["invalid_rows"] or c["max_kept"] >= 2:
        return empty_like(base)
    cols = list(columns) if columns is not None else spec.payload
    unknown = [x for x in cols if x not in spec.payload]
    if unknown:
        raise ValueError(f"not non-key columns of {spec.table}: {unknown}")
    kept = lz.file_rows(file_id).where(F.col("kept") & F.col("stored_exists").isNotNull())
    return apply_updates(base, kept, spec, cols)


def insert_select(
    lz: Landing,
    file_id: int = 1,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Append selected rows of the file into the listed columns; others are null.

    Refused when a selected key is null, already in the target, or selected twice.
    """
    spec = lz.spec
    key = spec.key
    base = conform(lz.target, spec)
    cols = list(columns) if columns is not None else [key, *spec.payload[:3]]
    if key not in cols:
        raise ValueError("the key column must be listed")
    pred = where if where is not None else (F.col("action") == cl.INSERT)
    sel = lz.file_rows(file_id).where(pred)
    bad = sel.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col("stored_exists").isNotNull()).alias("existing"),
        (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias("repeats"),
    ).collect()[0]
    if bad["null_keys"] or bad["existing"] or bad["repeats"]:
        return empty_like(base)
    return base.unionByName(insert_rows(sel, spec, cols))


def load_delta_preview(lz: Landing, file_id: int = 1) -> DataFrame:
    """Every column value one load would change, old and new, as text; nothing is written."""
    spec = lz.spec
    key = spec.key
    schema = "id BIGINT, action STRING, column_name STRING, old_value STRING, new_value STRING"
    spark = lz.target.sparkSession
    if not lz.outcome_of(file_id)["succeeded"]:
        return spark.createDataFrame([], schema).withColumnRenamed("id", key)
    ch = _changes(lz, file_id)
    stored = lz.target.select(F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in spec.payload])
    j = ch.join(stored, ch[key] == stored["_s_key"], "left")
    items = []
    for c in spec.names:
        new = F.col(c).cast("string")
        if c == key:
            cond = F.col("action") == cl.INSERT
            old = F.lit(None).cast("string")
        else:
            old = F.when(F.col("action") == cl.UPDATE, F.col(f"_s_{c}").cast("string"))
            cond = F.col(has_col(c)) & (
                ((F.col("action") == cl.UPDATE) & ~new.eqNullSafe(old))
                | ((F.col("action") == cl.INSERT) & new.isNotNull())
            )
        items.append(
            F.when(
                cond,
                F.struct(F.lit(c).alias("column_name"), old.alias("old_value"), new.alias("new_value")),
            )
        )
    ex = j.select(key, "action", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_c"))
    return ex.select(key, "action", "_c.column_name", "_c.old_value", "_c.new_value")
