"""Read-only views over a landing zone: headers, records, keys, dates, outcomes.

Each function takes a :class:`~landmerge.plans.landing.Landing` and returns
a lazy DataFrame.  Files are judged alone against the landing's target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landmerge.functions import text
from landmerge.operators import classify as cl
from landmerge.plans.landing import Landing
from landmerge.plans.status import COUNTS, key_groups
from landmerge.sources.extracts import CSV, TSV, has_col, pos_col, stage_rows, stageable, staged_value
from landmerge.sources.store import saved
from landmerge.spec import UNCONVERTED, LoadError

# --------------------------------------------------------------------------- headers


def header_inventory(lz: Landing) -> DataFrame:
    """One row per header field of every supported file: position, raw and cleaned name."""
    h = lz.headers.where(F.col("fmt").isNotNull() & (F.col("n_lines") > 0))
    return h.select("file_id", F.posexplode("raw_names").alias("_pos", "raw_name")).select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        text.clean_name(F.col("raw_name")).alias("clean_name"),
    )


def clean_headers(lz: Landing) -> DataFrame:
    """Per supported file with a header: cleaned names in order and whether they can be staged."""
    h = lz.headers.where(F.col("fmt").isNotNull() & (F.col("n_lines") > 0))
    return h.select("file_id", F.col("clean_names").alias("names"), F.col("names_valid").alias("valid"))


def header_name_problems(lz: Landing) -> DataFrame:
    """Cleaned names (lower case) that are empty or shared by several fields of one header."""
    inv = header_inventory(lz).withColumn("_lc", F.lower("clean_name"))
    grouped = inv.groupBy("file_id", "_lc").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("position", "raw_name"))).alias("_fields"),
    )
    return grouped.where((F.col("_lc") == "") | (F.col("_n") >= 2)).select(
        "file_id",
        F.col("_lc").alias("clean_name"),
        F.transform("_fields", lambda s: s["raw_name"]).alias("raw_names"),
        F.when(F.col("_lc") == "", F.lit("empty")).otherwise(F.lit("repeated")).alias("problem"),
    )


def schema_drift_report(lz: Landing) -> DataFrame:
    """Per file with a usable header: added columns, missing target columns, reordering."""
    spec = lz.spec
    h = lz.headers.where(
        F.col("fmt").isNotNull()
        & (F.col("n_lines") > 0)
        & F.col("names_valid")
        & (F.col("target_table") == spec.table)
    )
    missing = F.filter(
        F.array(*[F.when(F.col(pos_col(n)) == 0, F.lit(n)) for n in spec.names]),
        lambda x: x.isNotNull(),
    )
    shared = F.filter(F.array(*[F.col(pos_col(n)) for n in spec.names]), lambda p: p > 0)
    return h.select(
        "file_id",
        F.col("extra_names").alias("extra"),
        missing.alias("missing"),
        (shared != F.array_sort(shared)).alias("reordered"),
    )


# --------------------------------------------------------------------------- records


def _padded(values: Column, n: Column) -> Column:
    """Values padded with nulls or cut to ``n`` entries."""
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(n - F.size(values), F.lit(0)))
    return F.slice(F.concat(values, pad), 1, n)


def read_csv_extract(lz: Landing) -> DataFrame:
    """CSV data records as arrays of text values, padded or cut to the header's width."""
    r = lz.records.where(F.col("fmt") == CSV)
    values = F.transform("tokens", lambda t: text.empty_to_null(text.csv_unquote(t)))
    return r.select("file_id", "line_no", _padded(values, F.col("n_header")).alias("fields"))


def read_tsv_extract(lz: Landing) -> DataFrame:
    """TSV data records split on every tab, keeping their own field count."""
    r = lz.records.where(F.col("fmt") == TSV)
    return r.select("file_id", "line_no", F.transform("tokens", text.empty_to_null).alias("fields"))


def strip_quotes(lz: Landing) -> DataFrame:
    """CSV records with every quote character deleted from every value."""
    return read_csv_extract(lz).select(
        "file_id", "line_no", F.transform("fields", text.delete_quotes).alias("fields")
    )


def ragged_records(lz: Landing) -> DataFrame:
    """Data records whose field count differs from the header's."""
    r = lz.records.where(F.col("n_fields") != F.col("n_header"))
    return r.select(
        "file_id",
        "line_no",
        F.col("n_header").cast("int").alias("expected"),
        F.col("n_fields").cast("int").alias("actual"),
    )


def tsv_unsafe_values(lz: Landing) -> DataFrame:
    """Fields of CSV files (header included) holding a tab or a line break."""
    unsafe = "[\t\n\r]"
    data = read_csv_extract(lz).select("file_id", "line_no", F.posexplode("fields").alias("_p", "v"))
    hdr = lz.headers.where((F.col("fmt") == CSV) & (F.col("n_lines") > 0)).select(
        "file_id",
        F.col("header_line_no").alias("line_no"),
        F.posexplode("raw_names").alias("_p", "v"),
    )
    both = data.unionByName(hdr)
    return both.where(F.col("v").rlike(unsafe)).select(
        "file_id", "line_no", (F.col("_p") + 1).cast("int").alias("position")
    )


def read_landing_zone(lz: Landing) -> DataFrame:
    """One row per data record and header field of every stageable target file.

    Values are bound to each file's own header names, so reordered layouts
    never swap values.  Raises when the zone holds no file for the target.
    Files of other formats are skipped; :func:`skipped_files` names them.
    """
    spec = lz.spec
    files = lz.tables.landed_files.where(F.col("target_table") == spec.table)
    if files.limit(1).count() == 0:
        raise LoadError(f"landing zone for {spec.table!r} is empty", ["empty_zone"])
    h = lz.headers.where(
        F.col("fmt").isNotNull()
        & (F.col("n_lines") > 0)
        & F.col("names_valid")
        & (F.col("target_table") == spec.table)
    ).select("file_id", "clean_names")
    recs = lz.records.join(h, "file_id")
    exploded = recs.select(
        "file_id", "line_no", "fmt", "tokens", F.posexplode("clean_names").alias("_p", "column")
    )
    return exploded.select(
        "file_id",
        "line_no",
        "column",
        staged_value(F.col("tokens"), F.col("fmt"), F.col("_p") + 1).alias("value"),
    )


def skipped_files(lz: Landing) -> DataFrame:
    """``file_id``, ``path`` and ``target_table`` of the target's files that no reader supports."""
    return lz.headers.where(F.col("fmt").isNull() & (F.col("target_table") == lz.spec.table)).select(
        "file_id", "path", "target_table"
    )


def profile_columns(lz: Landing) -> DataFrame:
    """Per target table and column name what the landed values look like.

    Values are counted first, so that each different value is examined once and
    a frequent one adds one row per task to the shuffle.
    """
    named = lz.headers.where(stageable()).select(
        "file_id", "target_table", F.transform("clean_names", F.lower).alias("_names")
    )
    keys = ["target_table", "column_name"]
    files = named.select("target_table", F.explode("_names").alias("column_name")).groupBy(keys).agg(
        F.count("*").alias("files")
    )
    cells = lz.records.join(named, "file_id").select(
        "target_table", "fmt", "tokens", F.posexplode("_names").alias("_p", "column_name")
    )
    value = staged_value(F.col("tokens"), F.col("fmt"), F.col("_p") + 1)
    values = cells.select(*keys, value.alias("_v")).groupBy(*keys, "_v").agg(F.count("*").alias("_n"))

    def times(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    found = values.groupBy(keys).agg(
        F.sum("_n").alias("records"),
        times(F.col("_v").isNull()).alias("nulls"),
        F.count("_v").alias("distinct_values"),
        F.max(F.char_length("_v")).alias("max_length"),
        times(F.col("_v").rlike(r"\A[0-9]+\z")).alias("whole_numbers"),
        times(text.parse_version(F.col("_v")).isNotNull()).alias("dates"),
    )
    none_if_empty = ["records", "nulls", "distinct_values", "whole_numbers", "dates"]
    return files.join(found, keys, "left").fillna(0, none_if_empty).select(
        *keys, "files", "records", "nulls", "distinct_values", "max_length", "whole_numbers", "dates"
    )


# Repeated data records per file, in SQL over extract_lines.
DUPLICATE_RECORDS_SQL = """
WITH f AS (SELECT file_id, min(line_no) AS first_no FROM extract_lines GROUP BY file_id)
SELECT e.file_id, e.line, count(*) AS n, min(e.line_no) AS first_line_no
FROM extract_lines e JOIN f USING (file_id)
WHERE e.line_no > f.first_no AND e.line <> ''
GROUP BY e.file_id, e.line
HAVING count(*) >= 2
"""


def duplicate_records(lz: Landing) -> DataFrame:
    """Data records repeated verbatim within one file, with count and first line."""
    lines = lz.tables.extract_lines
    first = lines.groupBy("file_id").agg(F.min("line_no").alias("_first"))
    data = lines.join(saved(first, "first-lines"), "file_id").where((F.col("line_no") > F.col("_first")) & (F.col("line") != ""))
    # Nearly all records differ, so summing up before they are dealt out would only fill memory.
    return (
        data.repartition("file_id", "line")
        .groupBy("file_id", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n") >= 2)
    )


#: Line numbers that are put in order together.
LINE_BLOCK = 10_000


def line_positions(lines: DataFrame) -> DataFrame:
    """``lines`` with each file's line numbers closed up to 1, 2, 3 and so on.

    Lines are numbered within blocks, on top of the number of lines in the
    file's earlier blocks, so that a large file is not one task.
    """
    lines = lines.select("file_id", "line_no", "line", F.floor(F.col("line_no") / LINE_BLOCK).alias("_block"))
    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_id", "_block").agg(F.count("*").alias("_size"))
    blocks = blocks.select("file_id", "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("file_id", "_block").orderBy("line_no", "line"))
    lines = lines.withColumn("_own", own).join(blocks, ["file_id", "_block"])
    return lines.select("file_id", (F.col("_before") + F.col("_own")).alias("line_no"), "line")


def redelivered_files(lz: Landing) -> DataFrame:
    """Files that repeat an earlier file: same path, same lines in the same order.

    Each file gets a content fingerprint (line count plus two order-aware
    hash sums, an aggregate with map-side combine).  Within a path, files
    with equal fingerprints are candidates; each is then checked line by
    line against the earliest candidate only, never against all pairs.
    """
    twice = lz.tables.landed_files.groupBy("path").agg(F.count("*").alias("_times")).where("_times > 1")
    again = lz.tables.landed_files.join(twice, "path", "left_semi").select("file_id")
    lines = line_positions(lz.tables.extract_lines.join(again, "file_id", "left_semi"))
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line", "line_no").cast("decimal(38,0)")
    fp = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    files = lz.tables.landed_files.join(again, "file_id", "left_semi").select("file_id", "path", "landed_at").join(fp, "file_id", "left")
    files = files.select(
        "file_id",
        "path",
        "landed_at",
        F.coalesce("_n", F.lit(0)).alias("_n"),
        F.coalesce("_h1", F.lit(0).cast("decimal(38,0)")).alias("_h1"),
        F.coalesce("_h2", F.lit(0).cast("decimal(38,0)")).alias("_h2"),
    )
    orig = files.groupBy("path", "_n", "_h1", "_h2").agg(
        F.min(F.struct("landed_at", "file_id"))["file_id"].alias("original_file_id")
    )
    cand = files.join(orig, ["path", "_n", "_h1", "_h2"]).where(F.col("file_id") != F.col("original_file_id"))
    # Exact check: every line of the copy equals the original's line in the same place.
    pair_lines = cand.select("file_id", "original_file_id", "_n").join(lines, "file_id")
    orig_lines = lines.select(
        F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("_orig_line")
    )
    matched = (
        pair_lines.join(orig_lines, ["original_file_id", "line_no"], "left")
        .groupBy("file_id", "original_file_id", "_n")
        .agg(F.count_if(F.col("line").eqNullSafe(F.col("_orig_line"))).alias("_same"))
    )
    verified = matched.where(F.col("_same") == F.col("_n")).select("file_id", "original_file_id")
    empty_copies = cand.where(F.col("_n") == 0).select("file_id", "original_file_id")
    return verified.unionByName(empty_copies)


# --------------------------------------------------------------------------- staging


def stage_rows_for_any_target(lz: Landing) -> DataFrame:
    """The same for every stageable file, whichever table it is meant for."""
    rows = stage_rows(lz.headers, lz.tables.extract_lines, lz.spec)
    return rows.select("file_id", "line_no", *lz.spec.names)


def stage_rows_for_target(lz: Landing) -> DataFrame:
    """Staged rows (all text, bound by name) of every stageable target file."""
    return lz.staged.select("file_id", "line_no", *lz.spec.names)


def align_by_name(lz: Landing, extra: str = "error") -> DataFrame:
    """Staged rows bound to the target's columns by name.

    ``extra='error'`` leaves out files holding a column the target lacks;
    ``extra='ignore'`` keeps them and drops those columns.
    """
    if extra not in ("error", "ignore"):
        raise ValueError("extra must be 'error' or 'ignore'")
    rows = lz.staged
    if extra == "error":
        clean = lz.headers.where(F.size("extra_names") == 0).select("file_id")
        rows = rows.join(clean, "file_id", "left_semi")
    return rows.select("file_id", "line_no", *lz.spec.names)


# --------------------------------------------------------------------------- keys and dates


def filter_numeric_keys(lz: Landing) -> DataFrame:
    key = lz.spec.key
    return lz.staged.where(text.is_numeric_key(F.col(key))).select("file_id", "line_no", key)


def rejected_key_rows(lz: Landing) -> DataFrame:
    key = lz.spec.key
    return lz.staged.where(~text.is_numeric_key(F.col(key))).select("file_id", "line_no", key)


def cast_key(lz: Landing) -> DataFrame:
    key = lz.spec.key
    return lz.typed.where("kept").select("file_id", "line_no", key, "overflow")


def parse_version(lz: Landing) -> DataFrame:
    ver = lz.spec.version
    return lz.typed.where("kept").select("file_id", "line_no", ver, F.col("version_ok").alias("valid"))


def invalid_version_rows(lz: Landing) -> DataFrame:
    ver = lz.spec.version
    return lz.typed.where(F.col("kept") & ~F.col("version_ok")).select(
        "file_id", "line_no", F.col("version_text").alias(ver)
    )


# --------------------------------------------------------------------------- classification


def classify_extract_rows(lz: Landing) -> DataFrame:
    spec = lz.spec
    return lz.classified.select("file_id", "line_no", spec.key, spec.version, "action")


def changed_rows(lz: Landing) -> DataFrame:
    spec = lz.spec
    return lz.classified.where(F.col("action") == cl.UPDATE).select(
        "file_id", "line_no", spec.key, spec.version, F.col("stored_version").alias(f"stored_{spec.version}")
    )


def new_rows(lz: Landing) -> DataFrame:
    spec = lz.spec
    return lz.classified.where(F.col("action") == cl.INSERT).select("file_id", "line_no", spec.key, spec.version)


def version_regressions(lz: Landing) -> DataFrame:
    spec = lz.spec
    ver = spec.version
    ch = changed_rows(lz)
    return ch.where(F.col(ver) < F.col(f"stored_{ver}")).withColumn(
        "days_back", F.datediff(F.col(f"stored_{ver}"), F.col(ver)).cast("int")
    )


def null_version_blocks(lz: Landing) -> DataFrame:
    spec = lz.spec
    ver = spec.version
    u = lz.classified.where(
        (F.col("action") == cl.UNCHANGED) & (F.col(ver).isNull() | F.col("stored_version").isNull())
    )
    side = (
        F.when(F.col(ver).isNull() & F.col("stored_version").isNull(), F.lit("both"))
        .when(F.col("stored_version").isNull(), F.lit("stored"))
        .otherwise(F.lit("file"))
    )
    return u.select("file_id", "line_no", spec.key, side.alias("side"))


def ignored_same_day_changes(lz: Landing) -> DataFrame:
    """Unchanged rows with the stored date but different values in columns the file has."""
    spec = lz.spec
    key, ver = spec.key, spec.version
    same_day = lz.classified.where(
        (F.col("action") == cl.UNCHANGED)
        & F.col(ver).isNotNull()
        & F.col("stored_version").isNotNull()
        & (F.col(ver) == F.col("stored_version"))
    )
    cols = [c.name for c in spec.text_columns]
    stored = lz.target.select(F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in cols])
    j = same_day.join(stored, same_day[key] == stored["_s_key"])
    diffs = F.filter(
        F.array(
            *[
                F.when(F.col(has_col(c)) & ~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c))
                for c in cols
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return j.select("file_id", "line_no", key, diffs.alias("columns")).where(F.size("columns") > 0)


def flip_flop_keys(lz: Landing) -> DataFrame:
    """Keys with a copy matching the stored date and exactly one copy that differs."""
    spec = lz.spec
    key, ver = spec.key, spec.version
    valid = lz.classified.where(
        F.col("action").isin(cl.INSERT, cl.UPDATE, cl.UNCHANGED) & F.col("stored_exists").isNotNull()
    )
    g = valid.groupBy("file_id", key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(ver) == F.col("stored_version")).alias("_same"),
        F.count_if(F.col(ver).isNotNull() & (F.col(ver) != F.col("stored_version"))).alias("_diff"),
        F.max(F.col("stored_version").isNotNull()).alias("_stored"),
    )
    return g.where((F.col("_same") >= 1) & (F.col("_diff") == 1) & F.col("_stored")).select(
        "file_id", key, "n"
    )


def key_violations(lz: Landing) -> DataFrame:
    key = lz.spec.key
    g = lz.typed.where("kept").groupBy("file_id", key).agg(F.count(F.lit(1)).alias("n"))
    return g.where(F.col(key).isNull() | (F.col("n") >= 2))


def merge_conflicts(lz: Landing) -> DataFrame:
    key = lz.spec.key
    return (
        key_groups(lz.classified, lz.spec)
        .where(F.col("n_update") >= 2)
        .select("file_id", key, F.col("n_update").alias("n"))
    )


def cast_to_target(lz: Landing) -> DataFrame:
    spec = lz.spec
    w = lz.classified.where(F.col("action").isin(cl.INSERT, cl.UPDATE))
    return w.select("file_id", "line_no", *spec.names, spec.fits().alias("fits"))


def payload_violations(lz: Landing) -> DataFrame:
    spec = lz.spec
    w = lz.classified.where(F.col("action").isin(cl.INSERT, cl.UPDATE))
    checks = F.array(
        *[
            F.when(
                F.char_length(F.col(c.name)) > c.max_length,
                F.struct(F.lit(c.name).alias("column_name"), F.char_length(F.col(c.name)).alias("length")),
            )
            for c in spec.text_columns
            if c.max_length is not None
        ]
    )
    return w.select("file_id", "line_no", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("_v")).select(
        "file_id", "line_no", "_v.column_name", F.col("_v.length").cast("int").alias("length")
    )


# --------------------------------------------------------------------------- per-file outcomes


def file_load_summary(lz: Landing) -> DataFrame:
    """Per landed file its staged rows by action, and whether it loads on its own."""
    return lz.outcomes.select("file_id", "staged_rows", *COUNTS, "succeeded")


def merge_counts(lz: Landing) -> DataFrame:
    s = file_load_summary(lz).where("succeeded")
    return s.select("file_id", F.col("update_rows").alias("updated_rows"), F.col("insert_rows").alias("inserted_rows"))


def validate_landing_files(lz: Landing) -> DataFrame:
    return lz.file_problems.select("file_id", "problems")


def estimate_delta_size(lz: Landing, relative_sd: float = 0.01) -> DataFrame:
    """Rows the whole zone would update and insert, and distinct new keys.

    Row counts are exact (one aggregate); new keys use a HyperLogLog++
    sketch, merged map-side, with 1% standard error.
    """
    key = lz.spec.key
    c = lz.classified
    return c.agg(
        F.count_if(F.col("action") == cl.UPDATE).cast("double").alias("est_update_rows"),
        F.count_if(F.col("action") == cl.INSERT).cast("double").alias("est_insert_rows"),
        F.approx_count_distinct(F.when(F.col("action") == cl.INSERT, F.col(key)), relative_sd)
        .cast("double")
        .alias("est_new_keys"),
    )


def quarantine_rows(lz: Landing) -> DataFrame:
    """Every staged row a load drops or fails on, once per reason, with its raw record."""
    spec = lz.spec
    key = spec.key
    c = lz.classified
    groups = key_groups(c, spec)
    j = c.join(groups, ["file_id", key], "left")
    written = F.col("action").isin(cl.INSERT, cl.UPDATE)
    reasons = F.filter(
        F.array(
            F.when(F.col("action") == cl.REJECTED, F.lit("non_numeric_key")),
            F.when(F.col("kept") & F.col("key_text").isNull(), F.lit("null_key")),
            F.when(F.col("overflow"), F.lit("key_overflow")),
            F.when(F.col("kept") & ~F.col("version_ok"), F.lit("invalid_date")),
            F.when((F.col("action") == cl.INSERT) & (F.col("n_insert") >= 2), F.lit("duplicate_new_key")),
            F.when((F.col("action") == cl.UPDATE) & (F.col("n_update") >= 2), F.lit("update_conflict")),
            F.when(written & ~spec.short_enough(), F.lit("value_too_long")),
            F.when(written & (F.size(UNCONVERTED) > 0), F.lit("unconverted_value")),
        ),
        lambda x: x.isNotNull(),
    )
    q = j.select("file_id", "line_no", F.explode(reasons).alias("reason"))
    lines = lz.tables.extract_lines.select("file_id", "line_no", "line")
    return q.join(lines, ["file_id", "line_no"])


# Null or repeated ids of the stored contacts, in SQL.
TARGET_KEY_VIOLATIONS_SQL = """
SELECT id, count(*) AS n FROM contacts GROUP BY id HAVING id IS NULL OR count(*) >= 2
"""


def target_key_violations(target: DataFrame, key: str = "id") -> DataFrame:
    g = target.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return g.where(F.col(key).isNull() | (F.col("n") >= 2))


def target_spec_violations(lz: Landing) -> DataFrame:
    spec = lz.spec
    key = spec.key
    checks = []
    for c in spec.columns:
        if c.max_length is not None:
            checks.append(
                F.when(
                    F.char_length(F.col(c.name)) > c.max_length,
                    F.struct(F.lit(c.name).alias("column_name"), F.lit("too_long").alias("problem")),
                )
            )
        if not c.nullable:
            checks.append(
                F.when(
                    F.col(c.name).isNull(),
                    F.struct(F.lit(c.name).alias("column_name"), F.lit("null").alias("problem")),
                )
            )
    return (
        lz.target.select(key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_v"))
        .select(key, "_v.column_name", "_v.problem")
    )


# --------------------------------------------------------------------------- rewrites


def tsv_rewrite(lz: Landing) -> DataFrame:
    """CSV files as unquoted TSV lines (header first), files holding tabs or line breaks left out.

    Values are parsed as a CSV reader does (padded or cut to the header),
    then every quote character is deleted; null is written as nothing.
    The lines are stored with a mark on those that no TSV file can carry, so
    that finding the files to leave out does not parse the records again.
    """
    data = read_csv_extract(lz)
    hdr = lz.headers.where((F.col("fmt") == CSV) & (F.col("n_lines") > 0)).select(
        "file_id", F.col("header_line_no").alias("line_no"), F.col("raw_names").alias("fields")
    )
    rows = data.unionByName(hdr).select(
        "file_id", "line_no", F.transform("fields", text.delete_quotes).alias("fields")
    )
    unsafe = F.exists("fields", lambda v: v.rlike("[\t\n\r]"))
    rows = rows.select("file_id", "line_no", F.array_join("fields", "\t", "").alias("line"), unsafe.alias("unsafe"))
    rows = saved(rows, "tsv-lines")
    refused = saved(rows.where("unsafe").select("file_id").distinct(), "refused")
    return rows.join(refused, "file_id", "left_anti").select("file_id", "line_no", "line")
