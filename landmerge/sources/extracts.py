"""Extract files as DataFrames: formats, headers, records and staged rows.

The landing zone is held as two tables: a listing of arrived files and
their records (one row per record, multi-line quoted values included).
Everything below is a plan over those two tables:

* ``file_formats``  -- the reader each file gets from its extension;
* ``file_headers``  -- each file's first record split into raw and cleaned
  names, with the position of every target column in it;
* ``data_records``  -- every later non-blank record split into tokens;
* ``stage_rows``    -- records bound to the target's columns *by name*, as
  all-text values, which is what a staging table holds.

Nothing is collected: headers are one row per file, stored once by the
landing zone, and are joined back to the records by ``file_id`` (a broadcast
when that table is small, a skew-split sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landmerge.functions import text
from landmerge.functions.plan import fence
from landmerge.sources.store import saved
from landmerge.spec import TargetSpec

CSV = "csv"
TSV = "tsv"


def file_formats(landed_files: DataFrame) -> DataFrame:
    """Listing plus ``fmt``: 'csv' or 'tsv' by extension (case ignored), else null."""
    lowered = F.lower(F.col("path"))
    fmt = F.when(lowered.endswith(".csv"), F.lit(CSV)).when(lowered.endswith(".tsv"), F.lit(TSV))
    return landed_files.select("file_id", "path", "target_table", "landed_at", fmt.alias("fmt"))


def split_record(line: Column, fmt: Column) -> Column:
    """Raw tokens of one record: quote-aware for CSV, on every tab for TSV."""
    return F.when(fmt == CSV, text.csv_tokens(line)).when(fmt == TSV, text.tsv_tokens(line))


def field_values(tokens: Column, fmt: Column) -> Column:
    """Token values as a reader gives them: CSV unquoted, TSV as is."""
    return F.when(fmt == CSV, F.transform(tokens, text.csv_unquote)).otherwise(tokens)


def matched_name(name: Column | str, respelled: bool) -> Column | str:
    """What names are compared by: letters in lower case, and with ``respelled`` no underscores."""
    if isinstance(name, str):
        return name.lower().replace("_", "") if respelled else name.lower()
    return F.translate(F.lower(name), "_", "") if respelled else F.lower(name)


def file_headers(
    landed_files: DataFrame, extract_lines: DataFrame, spec: TargetSpec, respelled: bool = False
) -> DataFrame:
    """One row per landed file, with its header when it has any line.

    With ``respelled`` underscores do not matter when names are matched.

    Columns: file_id, path, target_table, landed_at, fmt, n_lines,
    header_line_no, header_line, raw_names, clean_names, names_valid,
    n_header, extra_names, pos_<column> for every target column (0 when
    the file lacks it).
    """
    # Only numbers are aggregated over all records; the few header texts are fetched by join.
    first = extract_lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"), F.count("*").alias("n_lines"))
    first = extract_lines.join(saved(first, "first-lines"), ["file_id", "line_no"]).dropDuplicates(["file_id"])
    files = file_formats(landed_files).join(first, "file_id", "left")
    header_line = text.strip_bom(F.col("line"))
    raw = field_values(split_record(header_line, F.col("fmt")), F.col("fmt"))
    files = files.select(
        "file_id",
        "path",
        "target_table",
        "landed_at",
        "fmt",
        F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
        F.col("line_no").alias("header_line_no"),
        F.col("line").alias("header_line"),
        raw.alias("raw_names"),
    )
    clean = F.transform(F.col("raw_names"), text.clean_name)
    files = fence(files.withColumn("clean_names", clean))
    lower = F.transform(F.col("clean_names"), lambda x: matched_name(x, respelled))
    names_valid = (~F.exists(F.col("clean_names"), lambda x: x == "")) & (
        F.size(F.array_distinct(lower)) == F.size(lower)
    )
    known = F.array(*[F.lit(matched_name(n, respelled)) for n in spec.names])
    extra = F.filter(F.col("clean_names"), lambda x: ~F.array_contains(known, matched_name(x, respelled)))
    out = files.select(
        "*",
        F.coalesce(names_valid, F.lit(False)).alias("names_valid"),
        F.size(F.col("raw_names")).alias("n_header"),
        extra.alias("extra_names"),
        *[
            F.coalesce(F.array_position(lower, F.lit(matched_name(n, respelled))), F.lit(0)).cast("int").alias(pos_col(n))
            for n in spec.names
        ],
    )
    return fence(out)


def pos_col(name: str) -> str:
    return f"pos_{name}"


def has_col(name: str) -> str:
    return f"has_{name}"


def stageable() -> Column:
    """A file can be staged: supported, has a header, clean names usable."""
    return F.col("fmt").isNotNull() & (F.col("n_lines") > 0) & F.col("names_valid")


def data_records(headers: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Data records of supported files that have a header.

    Columns: file_id, line_no, line, fmt, n_header, tokens, n_fields.
    Blank records are skipped.  ``tokens`` are raw (CSV quoting kept).
    """
    hdr = headers.where(F.col("fmt").isNotNull() & (F.col("n_lines") > 0)).select(
        "file_id", "fmt", "header_line_no", "n_header"
    )
    recs = extract_lines.join(hdr, "file_id").where(
        (F.col("line_no") > F.col("header_line_no")) & (F.col("line") != "")
    )
    tokens = split_record(F.col("line"), F.col("fmt"))
    out = recs.select(
        "file_id",
        "line_no",
        "line",
        "fmt",
        "n_header",
        tokens.alias("tokens"),
    )
    return fence(out).withColumn("n_fields", F.size("tokens"))


def staged_value(tokens: Column, fmt: Column, pos: Column) -> Column:
    """Text of the token at ``pos`` as staging holds it.

    CSV values lose every quote character (quotes that were data too);
    TSV values keep theirs.  Empty values are null, as are positions past
    the end of a short record.
    """
    tok = F.when(pos > 0, F.try_element_at(tokens, pos))
    return F.when(fmt == CSV, text.delete_quotes(tok)).otherwise(text.empty_to_null(tok))


def _staged_tokens(line: Column, fmt: Column) -> Column:
    """All tokens of a record as staging holds them, empty ones not yet null."""
    tokens = split_record(line, fmt)
    bare = F.transform(tokens, lambda token: F.translate(token, '"', ""))
    return F.when((fmt == CSV) & line.contains('"'), bare).otherwise(tokens)


def stage_rows(headers: DataFrame, extract_lines: DataFrame, spec: TargetSpec) -> DataFrame:
    """All-text staged rows of every stageable file in ``headers``, bound to the target by name.

    Columns: file_id, line_no, <target columns as text>, has_<column> flags
    for the non-key columns (whether the file has that column).
    """
    ok = headers.where(stageable()).select(
        "file_id", "fmt", "header_line_no", "n_header", *[pos_col(n) for n in spec.names]
    )
    recs = extract_lines.join(ok, "file_id").where(
        (F.col("line_no") > F.col("header_line_no")) & (F.col("line") != "")
    )
    tokens = _staged_tokens(F.col("line"), F.col("fmt"))
    recs = recs.select("file_id", "line_no", tokens.alias("_tok"), *[pos_col(n) for n in spec.names])
    recs = fence(recs)
    # Quotes are gone by now, which keeps the code of a column short: the JVM only interprets methods that grow too long.
    return fence(
        recs.select(
            "file_id",
            "line_no",
            *[text.empty_to_null(F.get("_tok", F.col(pos_col(n)) - 1)).alias(n) for n in spec.names],
            *[(F.col(pos_col(n)) > 0).alias(has_col(n)) for n in spec.payload],
        )
    )
