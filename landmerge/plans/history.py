"""The target over time: its versions, its newest rows, and how it would look without a file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landmerge.operators import classify as cl
from landmerge.operators.merge import conform
from landmerge.operators.scan import dense_positions
from landmerge.plans.landing import Landing
from landmerge.plans.merges import loaded_state
from landmerge.plans.replay import ORDER, apply_in_order, arrivals, ragged_lines, replay
from landmerge.sources.extracts import TSV, has_col, stageable
from landmerge.spec import LoadError


def newest_state(lz: Landing) -> DataFrame:
    """Per key the newest values ever seen, whatever order the files arrived in.

    Stored rows compete with all valid rows of all files, also of files whose
    own load would fail.  The latest version date wins, then the later arrival;
    a column that the winning file lacks comes from the newest row that has it.
    Rows with too many or too few TSV fields or with overlong values are left out.
    """
    spec = lz.spec
    key, ver = spec.key, spec.version
    ragged = lz.records.where((F.col("fmt") == TSV) & (F.col("n_fields") != F.col("n_header")))
    arrivals = dense_positions(lz.tables.landed_files.select(*ORDER), ORDER, "_seq").select("file_id", "_seq")
    rows = (
        lz.classified.where(F.col("action").isin(cl.INSERT, cl.UPDATE, cl.UNCHANGED) & spec.fits())
        .join(ragged.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
        .join(arrivals, "file_id")
        .select(*spec.names, "_seq", "line_no", *[has_col(c) for c in spec.payload])
    )
    stored = conform(lz.target, spec).select(
        "*",
        F.lit(0).cast("bigint").alias("_seq"),
        F.lit(0).cast("bigint").alias("line_no"),
        *[F.lit(True).alias(has_col(c)) for c in spec.payload],
    )
    age = F.struct(ver, "_seq", "line_no")
    newest = [
        F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(has_col(c)), age)).alias(c)
        for c in spec.payload
        if c != ver
    ]
    best = stored.unionByName(rows).groupBy(key).agg(*newest, F.max(ver).alias(ver))
    return conform(best.select(key, ver, *[F.col(c)["v"].alias(c) for c in spec.payload if c != ver]), spec)


def version_history(lz: Landing) -> DataFrame:
    """Every version of every row, as the target held it, with the file behind it and its time.

    Versions are the stored rows and all rows that successful loads wrote when
    the files are applied in arrival order.
    """
    spec = lz.spec
    key = spec.key
    written = replay(lz).writes.select(
        key,
        "seq",
        "file_id",
        F.col("landed_at").alias("valid_from"),
        *[
            F.when(F.col("is_insert") | F.col(has_col(c)), F.struct(F.col("row")[c].alias("v"))).alias(c)
            for c in spec.payload
        ],
    )
    stored = conform(lz.target, spec).select(
        key,
        F.lit(0).alias("seq"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in spec.payload],
    )
    in_order = Window.partitionBy(key).orderBy("seq")
    return stored.unionByName(written).select(
        key,
        F.row_number().over(in_order).cast("bigint").alias("version"),
        *[F.last(c, ignorenulls=True).over(in_order)["v"].alias(c) for c in spec.payload],
        "file_id",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def left_behind(lz: Landing) -> DataFrame:
    """Keys that are missing or older in the target, after all loads, than the newest version delivered.

    ``problem`` is ``missing`` or ``behind``; ``file_id`` is the file with the
    newest version, the last to arrive if several have it, and ``succeeded``
    whether that file was loaded.
    """
    spec = lz.spec
    key, ver = spec.key, spec.version
    result = replay(lz)
    files = result.outcomes.select("file_id", "seq", "succeeded")
    delivered = lz.classified.where(F.col("action").isin(cl.INSERT, cl.UPDATE, cl.UNCHANGED)).select("file_id", "line_no", key, ver)
    delivered = delivered.join(ragged_lines(lz), ["file_id", "line_no"], "left_anti").join(files, "file_id")
    newest = delivered.groupBy(key).agg(F.max(F.struct(ver, "seq", "file_id", "succeeded")).alias("_new"))
    held = result.state.select(F.col(key).alias("_held"), F.col(ver).alias("_date"))
    both = newest.join(held, F.col(key) == F.col("_held"), "left")
    date = F.col("_new")[ver]
    behind = date.isNotNull() & (F.col("_date").isNull() | (date > F.col("_date")))
    problem = F.when(F.col("_held").isNull(), "missing").when(behind, "behind")
    return both.select(
        key, problem.alias("problem"), F.col("_date").alias(ver), date.alias(f"newest_{ver}"), "_new.file_id", "_new.succeeded"
    ).where("problem IS NOT NULL")


def without_file(lz: Landing, file_id: int) -> DataFrame:
    """The changes that make the target look as if ``file_id`` had never landed.

    Later files are judged anew, as their loads may depend on what the file wrote.
    """
    spec = lz.spec
    key = spec.key
    landed = arrivals(lz)
    row = F.struct(*[F.col(c) for c in spec.payload])
    now = apply_in_order(lz, landed).state.select(key, row.alias("_now"))
    then = apply_in_order(lz, landed.without(file_id)).state.select(key, row.alias("_then"))
    both = now.join(then, key, "full").where(~F.col("_now").eqNullSafe(F.col("_then")))
    action = F.when(F.col("_then").isNull(), "delete").when(F.col("_now").isNull(), "insert").otherwise("update")
    return both.select(key, action.alias("action"), *[F.col("_then")[c].alias(c) for c in spec.payload])


def export_differences(lz: Landing, file_id: int) -> DataFrame:
    """Keys on which a full export and the target, after loading that export, disagree."""
    spec = lz.spec
    key, ver = spec.key, spec.version
    if lz.headers.where((F.col("file_id") == file_id) & stageable() & (F.col("target_table") == spec.table)).isEmpty():
        raise LoadError(f"file {file_id} is no readable export of {spec.table}", ["not_an_export"])
    target = loaded_state(lz, file_id).select(
        F.col(key).alias("_key"), *[F.col(c).alias(f"_t_{c}") for c in spec.payload]
    )
    same = F.col("version_ok")
    for c in spec.payload:
        value = F.col(c).cast(spec.column(c).spark_type())
        same = same & (~F.col(has_col(c)) | value.eqNullSafe(F.col(f"_t_{c}")))
    export = lz.typed.where((F.col("file_id") == file_id) & F.col(key).isNotNull())
    keys = (
        export.join(target, F.col(key) == F.col("_key"), "full")
        .groupBy(F.coalesce(key, "_key").alias(key))
        .agg(F.max(F.col(key).isNotNull()).alias("_out"), F.max(F.col("_key").isNotNull()).alias("_in"), F.max(same).alias("_same"))
    )
    problem = (
        F.when(~F.col("_out"), "missing_in_export").when(~F.col("_in"), "missing_in_target").when(~F.col("_same"), "differs")
    )
    return keys.select(key, problem.alias("problem")).where(F.col("problem").isNotNull())
