"""Typed view of staged rows and their outcome against a target.

``typed_rows`` applies the key filter, the key cast and the version parse;
``classify`` adds the target's key and version for every row and labels it:

``rejected``   the key text holds a non-digit (the load drops the row)
``invalid``    kept, but the key is null or overflows, or the date is bad
``insert``     the key is not in the target
``update``     in the target, both dates present and different
``unchanged``  anything else (same date, or a null date on either side)

Only the target's key and version are read for this, so a columnar target
is scanned for two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landmerge.functions import text
from landmerge.functions.plan import fence
from landmerge.spec import UNCONVERTED, TargetSpec

REJECTED = "rejected"
INVALID = "invalid"
INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def typed_rows(staged: DataFrame, spec: TargetSpec) -> DataFrame:
    """Staged rows plus kept, key_text, key (BIGINT), overflow, version (DATE), version_ok, unconverted.

    All columns are replaced by their typed values; the original texts of key
    and version stay in ``key_text`` and ``version_text``.
    """
    key, ver = spec.key, spec.version
    kept = text.is_numeric_key(F.col(key))
    key_num = F.when(kept, text.key_to_bigint(F.col(key)))
    parsed = F.when(kept, text.parse_version(F.col(ver)))
    typed = staged.select(
        "*",
        kept.alias("kept"),
        F.col(key).alias("key_text"),
        F.col(ver).alias("version_text"),
    ).select(
        *[c for c in staged.columns if c not in (key, ver)],
        "kept",
        "key_text",
        "version_text",
        key_num.alias(key),
        (F.col("kept") & F.col("key_text").isNotNull() & key_num.isNull()).alias("overflow"),
        parsed.alias(ver),
    )
    typed = fence(typed)
    typed = typed.withColumn("version_ok", F.col("version_text").isNull() | F.col(ver).isNotNull())
    return _converted(typed, spec)


def _converted(rows: DataFrame, spec: TargetSpec) -> DataFrame:
    """Values of typed columns in place of their texts, and the names of those that did not convert."""
    values = {c.name: c.converted(F.col(c.name)) for c in spec.typed_columns}
    failed = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)) for name, value in values.items()]
    names = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return rows.withColumns({**values, UNCONVERTED: names})


def action_of(spec: TargetSpec, stored_version: str = "stored_version", exists: str = "stored_exists"):
    key, ver = spec.key, spec.version
    return (
        F.when(~F.col("kept"), F.lit(REJECTED))
        .when(F.col(key).isNull() | ~F.col("version_ok"), F.lit(INVALID))
        .when(F.col(exists).isNull(), F.lit(INSERT))
        .when(
            F.col(ver).isNotNull()
            & F.col(stored_version).isNotNull()
            & (F.col(ver) != F.col(stored_version)),
            F.lit(UPDATE),
        )
        .otherwise(F.lit(UNCHANGED))
    )


def classify(staged: DataFrame, target: DataFrame, spec: TargetSpec) -> DataFrame:
    """Typed rows joined to the target's key and version, with ``action``.

    Adds stored_exists (true or null) and stored_version.
    """
    key, ver = spec.key, spec.version
    typed = typed_rows(staged, spec)
    stored = target.select(
        F.col(key).alias("_stored_key"),
        F.col(ver).alias("stored_version"),
        F.lit(True).alias("stored_exists"),
    )
    # Rows without a key match nothing; a number of their own keeps them out of one partition.
    spare = F.coalesce(typed[key], -F.abs(F.hash("file_id", "line_no").cast("bigint")))
    matched = (spare == stored["_stored_key"]) & typed[key].isNotNull()
    joined = typed.join(stored, matched, "left").drop("_stored_key")
    return joined.withColumn("action", action_of(spec))
