"""Why a file cannot be loaded, and whether its load succeeds on its own.

Two kinds of problems stop a load:

* file-level ones, known from the listing and the header alone
  (``file_problems``): unsupported extension, empty file, unknown target,
  unusable header names, missing key or version column, columns the target
  lacks, and TSV records with the wrong field count;
* row-level ones, known after classification (``row_facts``): invalid
  keys or dates, a new key on two rows, two rows updating one key, and a
  written value that is longer than its column allows or not of its type.

Every check is an aggregate by file (or by file and key) with map-side
partial aggregation, so a file holding a large share of all records does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.operators.classify import INSERT, INVALID, REJECTED, UNCHANGED, UPDATE
from landmerge.sources.extracts import TSV, data_records, pos_col
from landmerge.spec import UNCONVERTED, TargetSpec

UNSUPPORTED = "unsupported_extension"
EMPTY = "empty_file"
UNKNOWN_TARGET = "unknown_target"
BAD_HEADER = "bad_header"
MISSING_KEY = "missing_key_column"
MISSING_VERSION = "missing_version_column"
EXTRA_COLUMN = "extra_column"
RAGGED = "ragged_record"
WRONG_TARGET = "wrong_target"
INVALID_KEY = "invalid_key"
INVALID_DATE = "invalid_date"
DUPLICATE_NEW_KEY = "duplicate_new_key"
UPDATE_CONFLICT = "update_conflict"
VALUE_TOO_LONG = "value_too_long"
#: Followed by a colon and the name of the column.
UNCONVERTED_VALUE = "unconverted_value"


def _codes(*pairs: tuple[Column, str]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))


def ragged_tsv_files(headers: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """file_id of TSV files with a data record whose field count differs from the header's."""
    recs = data_records(headers.where(F.col("fmt") == TSV), extract_lines)
    return (
        recs.where(F.col("n_fields") != F.col("n_header"))
        .groupBy("file_id")
        .agg(F.lit(True).alias("ragged"))
    )


def file_problems(
    headers: DataFrame, extract_lines: DataFrame, known_targets: DataFrame, spec: TargetSpec
) -> DataFrame:
    """One row per landed file: file_id, target_table, problems (sorted codes), plus the header.

    ``known_targets`` holds one column ``target_table`` with the tables
    that have a column spec.
    """
    ragged = ragged_tsv_files(headers, extract_lines)
    known = known_targets.select("target_table", F.lit(True).alias("_known")).distinct()
    h = headers.join(ragged, "file_id", "left").join(known, "target_table", "left")
    has_header = F.col("fmt").isNotNull() & (F.col("n_lines") > 0)
    problems = _codes(
        (F.col("fmt").isNull(), UNSUPPORTED),
        (F.col("n_lines") == 0, EMPTY),
        (F.col("_known").isNull(), UNKNOWN_TARGET),
        (has_header & ~F.col("names_valid"), BAD_HEADER),
        (has_header & (F.col(pos_col(spec.key)) == 0), MISSING_KEY),
        (has_header & (F.col(pos_col(spec.version)) == 0), MISSING_VERSION),
        (has_header & (F.size("extra_names") > 0), EXTRA_COLUMN),
        (F.col("ragged").isNotNull(), RAGGED),
    )
    return h.withColumn("problems", problems).drop("ragged", "_known")


def load_blockers(file_probs: DataFrame, spec: TargetSpec) -> DataFrame:
    """Add ``blockers``: the file-level codes that fail a load into ``spec.table``."""
    wrong_target = F.col("target_table") != spec.table
    blockers = F.array_sort(
        F.array_distinct(
            F.concat(
                F.col("problems"),
                F.filter(F.array(F.when(wrong_target, F.lit(WRONG_TARGET))), lambda x: x.isNotNull()),
            )
        )
    )
    return file_probs.withColumn("blockers", blockers)


def key_groups(classified: DataFrame, spec: TargetSpec) -> DataFrame:
    """Per file and key: n_insert and n_update rows (kept rows with a valid key only)."""
    key = spec.key
    return (
        classified.where(F.col("action").isin(INSERT, UPDATE))
        .groupBy("file_id", key)
        .agg(
            F.count_if(F.col("action") == INSERT).alias("n_insert"),
            F.count_if(F.col("action") == UPDATE).alias("n_update"),
        )
    )


#: Columns of ``row_facts`` that count rows, with the action they count.
COUNTS = {
    "rejected_rows": REJECTED,
    "invalid_rows": INVALID,
    "unchanged_rows": UNCHANGED,
    "update_rows": UPDATE,
    "insert_rows": INSERT,
}


def row_facts(classified: DataFrame, spec: TargetSpec) -> DataFrame:
    """One row per file with staged rows: its number of rows by action, and ``row_problems`` (sorted codes).

    Rows are summed up by file and key first, then by file, so that counts
    and repeated keys come from one pass over the records.
    """
    key = spec.key
    action = F.col("action")
    written = action.isin(INSERT, UPDATE)
    unconverted = {f"_bad_{c.name}": f"{UNCONVERTED_VALUE}:{c.name}" for c in spec.typed_columns}
    per_key = classified.groupBy("file_id", key).agg(
        F.count("*").alias("staged_rows"),
        *[F.count_if(action == value).alias(name) for name, value in COUNTS.items()],
        F.max((action == INVALID) & F.col(key).isNull()).alias("_bad_key"),
        F.max((action == INVALID) & F.col(key).isNotNull() & ~F.col("version_ok")).alias("_bad_date"),
        F.max(written & ~spec.short_enough()).alias("_too_long"),
        *[F.max(written & F.array_contains(UNCONVERTED, c.name)).alias(f"_bad_{c.name}") for c in spec.typed_columns],
    )
    facts = per_key.groupBy("file_id").agg(
        *[F.sum(name).alias(name) for name in ("staged_rows", *COUNTS)],
        *[F.max(name).alias(name) for name in ("_bad_key", "_bad_date", "_too_long", *unconverted)],
        F.max(F.col("insert_rows") >= 2).alias("_dup_new"),
        F.max(F.col("update_rows") >= 2).alias("_conflict"),
    )
    codes = _codes(
        (F.col("_bad_key"), INVALID_KEY),
        (F.col("_bad_date"), INVALID_DATE),
        (F.col("_dup_new"), DUPLICATE_NEW_KEY),
        (F.col("_conflict"), UPDATE_CONFLICT),
        (F.col("_too_long"), VALUE_TOO_LONG),
        *[(F.col(name), code) for name, code in unconverted.items()],
    )
    return facts.select("file_id", "staged_rows", *COUNTS, codes.alias("row_problems"))


def load_outcomes(file_blockers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per landed file: file_id, path, target_table, landed_at, failures (sorted codes), succeeded and its counts."""
    out = file_blockers.join(facts, "file_id", "left")
    failures = F.array_sort(
        F.array_distinct(F.concat(F.col("blockers"), F.coalesce(F.col("row_problems"), F.array().cast("array<string>"))))
    )
    return out.select(
        "file_id",
        "path",
        "target_table",
        "landed_at",
        failures.alias("failures"),
        (F.size(failures) == 0).alias("succeeded"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in ("staged_rows", *COUNTS)],
    )
