"""Extract files in a folder, read as the listing and the records that loads work on.

The folder holds one subfolder per target table and in it one numbered
subfolder per delivery: ``<table>/<number>/<path of the file>``.  The listing
comes from the files' names and times alone, without opening them.

A record ends with a line break, LF or CRLF, unless the break stands inside a
quoted CSV value.  Large files are read in splits, so a split can begin inside
such a value.  Each line therefore gets two answers: would it end inside quotes
if it began outside, and if it began inside?  Chained over the lines of a split
and then over the splits of a file, they tell where every record begins.  Only
files with a value that is left open at the end of a line take that way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landmerge.operators.scan import prior_value
from landmerge.sources.extracts import CSV, file_formats
from landmerge.sources.store import saved

FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
RECORD_SCHEMA = "file_id BIGINT, line_no BIGINT, line STRING"

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"
#: The characters that Windows-1252 has in place of the control characters of Latin-1.
_C1 = {chr(i): bytes([i]).decode("cp1252", "ignore") for i in range(128, 160)}

#: Complete fields, then a quoted one that the line leaves open.
OPEN_QUOTE = r'\A(?:(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]|"")*+\z'


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list many folders in a few tasks per core.

    Left alone it makes up to 10,000 tasks, about one for each delivery, and
    these take longer to start than to run.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _part(path: Column, folder: str, group: int) -> Column:
    """The table (1), number (2) or own path (3) of a file in ``folder``."""
    # Spark writes one folder as file:/a or file:///a, so only what follows scheme and host is compared.
    inside = re.sub(r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")
    return F.regexp_extract(path, rf"\Q{inside}\E/([^/]+)/([0-9]+)/(.+)\z", group)


def listing(files: DataFrame, folder: str) -> DataFrame:
    """``file_id``, ``path``, ``target_table`` and ``landed_at`` of files listed by the ``binaryFile`` source."""
    path = F.col("path")
    found = files.select(
        _part(path, folder, 2).try_cast("bigint").alias("file_id"),
        _part(path, folder, 3).alias("path"),
        _part(path, folder, 1).alias("target_table"),
        F.col("modificationTime").alias("landed_at"),
    )
    return found.where("file_id IS NOT NULL")


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files that are in ``folder`` now."""
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return listing(files.select("path", "modificationTime"), folder)


def decoded(value: Column, encoding: str) -> Column:
    """The text of a line that was read as UTF-8, whatever its bytes are."""
    if encoding == UTF_8:
        return value
    if encoding != WINDOWS_1252:
        raise ValueError(f"encoding must be {UTF_8} or {WINDOWS_1252}")
    known = {control: own for control, own in _C1.items() if own}
    return F.translate(F.decode(value.cast("binary"), "ISO-8859-1"), "".join(known), "".join(known.values()))


def read_records(spark: SparkSession, folder: str, files: DataFrame, encoding: str = UTF_8) -> DataFrame:
    """``file_id``, ``line_no`` and ``line`` of every record of the CSV and TSV files among ``files``.

    Line numbers ascend within a file with gaps.  The lines are copied to the
    run's folder, so later changes to the files do not matter.
    """
    known = file_formats(files).where("fmt IS NOT NULL").select("file_id", "fmt", "target_table")
    deliveries = [f"{folder.rstrip('/')}/{row['target_table']}/{row['file_id']}" for row in known.collect()]
    if not deliveries:
        return spark.createDataFrame([], RECORD_SCHEMA)
    with few_listing_tasks(spark):
        text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(deliveries)
    # The reader gives paths in the form of links, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = text.select(
        _part(path, folder, 2).cast("bigint").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("_id"),
        decoded(F.col("value"), encoding).alias("line"),
    )
    lines = lines.join(known.select("file_id", (F.col("fmt") == CSV).alias("_quoted")), "file_id")
    lines = lines.withColumn("open", F.col("_quoted") & F.col("line").rlike(OPEN_QUOTE)).drop("_quoted")
    lines = saved(lines, "lines")
    # One pass finds where splits begin and which files are broken; stored, it is small enough to reach the lines by broadcast.
    splits = lines.groupBy("file_id", "split").agg(F.min("_id").alias("_first"), F.max("open").alias("_broken"))
    splits = saved(splits, "splits")
    broken = splits.where("_broken").select("file_id").distinct()
    # A line has at least one byte, so a split's numbers end before those of the next begin.
    number = F.col("split") + F.col("_id") - F.col("_first") + 1
    lines = lines.join(splits, ["file_id", "split"]).select("file_id", "split", number.alias("line_no"), "line", "open")
    whole = lines.join(broken, "file_id", "left_anti").select("file_id", "line_no", "line")
    records = whole if broken.isEmpty() else whole.union(_stitched(lines.join(broken, "file_id", "left_semi")))
    # Loads go over the records several times, so they are numbered and put together once.
    return saved(records.select("file_id", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line")), "records")


def _chained(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Turn each row's ``outside`` and ``inside`` into those of all rows up to it, one after the other.

    A row that ends the same way from both starts settles all before it; one
    that turns both around is counted; the others change nothing.
    """
    upto = Window.partitionBy(*keys).orderBy(order)
    turns = F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(upto)
    settled = F.last(F.when(F.col("outside") == F.col("inside"), F.struct("outside", "_turns")), ignorenulls=True)
    rows = rows.withColumn("_turns", turns).withColumn("_settled", settled.over(upto))

    def end(begin: bool) -> Column:
        start = F.coalesce("_settled.outside", F.lit(begin)).cast("int")
        return (start + F.col("_turns") - F.coalesce("_settled._turns", F.lit(0))) % 2 == 1

    return rows.withColumns({"outside": end(False), "inside": end(True)}).drop("_turns", "_settled")


def _stitched(lines: DataFrame) -> DataFrame:
    """Records of CSV files in which values span lines, put together again."""
    split = ["file_id", "split"]
    rows = lines.withColumns(
        {"outside": F.col("open"), "inside": F.concat(F.lit('"'), "line").rlike(OPEN_QUOTE)}
    )
    rows = _chained(rows, split, "line_no")
    ends = rows.groupBy(*split).agg(*[F.max_by(c, "line_no").alias(c) for c in ("outside", "inside")])
    before = F.lag("outside", 1, False).over(Window.partitionBy("file_id").orderBy("split"))
    ends = _chained(ends, ["file_id"], "split").select(*split, before.alias("_begins"))
    after = F.when(F.col("_begins"), F.col("inside")).otherwise(F.col("outside"))
    within = F.coalesce(F.lag(after).over(Window.partitionBy(*split).orderBy("line_no")), F.col("_begins"))
    rows = rows.join(ends, split).withColumn("_within", within)
    # A line inside a value belongs to the last one that began outside.
    rows = rows.withColumn("_start", F.when(~F.col("_within"), F.col("line_no")))
    rows = prior_value(rows.select("file_id", "line_no", "line", "_start"), ["file_id"], "line_no", "_start", "_earlier")
    rows = rows.groupBy("file_id", F.coalesce("_start", "_earlier").alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines")
    )
    return rows.select("file_id", F.col("record").alias("line_no"), F.array_join("lines.line", "\n").alias("line"))
