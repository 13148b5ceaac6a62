"""One landing zone and one target, with the frames every job builds on.

``Landing`` holds the opened tables and builds, lazily and once, the
shared plans: headers, staged rows, classified rows, per-file problems and
per-file outcomes ("does this file load on its own against the current
target?").  Headers, one row per file, are found once and stored; all else
is a lazy plan, so each job's plan is optimised end to end (column pruning
reaches the scans).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.operators import classify as cl
from landmerge.plans import status
from landmerge.sources import extracts, files, store
from landmerge.sources.tables import LandingTables, open_tables
from landmerge.spec import ColumnSpec, TargetSpec, read_spec


class Landing:
    def __init__(self, tables: LandingTables, headers: DataFrame | None = None):
        self.tables = tables
        self.spec = tables.spec
        self._headers = headers

    @classmethod
    def open(cls, spark: SparkSession, folder: str, target: str = "contacts") -> "Landing":
        return cls(open_tables(spark, folder, target))

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        folder: str,
        target_columns: DataFrame,
        target: DataFrame,
        table: str = "contacts",
        listing: DataFrame | None = None,
        encoding: str = files.UTF_8,
    ) -> "Landing":
        """A landing zone of real files: those in ``folder``, or only those of a ``listing`` of it."""
        listing = store.saved(files.list_folder(spark, folder) if listing is None else listing, "listing")
        records = files.read_records(spark, folder, listing, encoding)
        return cls(LandingTables(listing, records, target_columns, target, read_spec(target_columns, table)))

    def widened(self, names: Sequence[str], max_length: int) -> "Landing":
        """The landing zone with text columns added to the target, null in its rows, and respelled headers accepted."""
        t = self.tables
        last = len(t.spec.columns)
        added = [ColumnSpec(n, last + i, "varchar", max_length, True, False, False) for i, n in enumerate(names, 1)]
        spec = TargetSpec(t.spec.table, (*t.spec.columns, *added))
        target = t.target.withColumns({n: F.lit(None).cast("string") for n in names})
        headers = store.saved(extracts.file_headers(t.landed_files, t.extract_lines, spec, respelled=True), "headers")
        return Landing(LandingTables(t.landed_files, t.extract_lines, t.target_columns, target, spec), headers)

    def for_table(self, table: str) -> "Landing":
        """The files meant for another table, which has the target's columns and no rows yet."""
        t = self.tables
        listing = t.landed_files.where(F.col("target_table") == table)
        columns = t.target_columns.where(F.col("table_name") == t.spec.table).withColumn("table_name", F.lit(table))
        spec = TargetSpec(table, t.spec.columns)
        headers = self.headers.where(F.col("target_table") == table)
        return Landing(LandingTables(listing, t.extract_lines, columns, t.target.limit(0), spec), headers)

    def with_target(self, target: DataFrame) -> "Landing":
        """The same landing zone judged against another state of the target."""
        t = self.tables
        return Landing(
            LandingTables(t.landed_files, t.extract_lines, t.target_columns, target, t.spec), self.headers
        )

    def only(self, chosen: DataFrame | Sequence[int]) -> "Landing":
        """The landing zone as if only these files had arrived.

        Narrowing the tables before any plan is built lets the filter reach
        the scans: the other files' records are neither read nor parsed.
        Headers that were found before are kept.
        """

        def narrowed(table: DataFrame) -> DataFrame:
            if isinstance(chosen, DataFrame):
                return table.join(chosen.select("file_id"), "file_id", "left_semi")
            return table.where(F.col("file_id").isin(*chosen))

        t = self.tables
        known = vars(self).get("headers", self._headers)
        tables = LandingTables(narrowed(t.landed_files), narrowed(t.extract_lines), t.target_columns, t.target, t.spec)
        return Landing(tables, None if known is None else narrowed(known))

    @property
    def target(self) -> DataFrame:
        return self.tables.target

    @cached_property
    def headers(self) -> DataFrame:
        if self._headers is not None:
            return self._headers
        found = extracts.file_headers(self.tables.landed_files, self.tables.extract_lines, self.spec)
        return store.saved(found, "headers")

    @cached_property
    def records(self) -> DataFrame:
        return extracts.data_records(self.headers, self.tables.extract_lines)

    @cached_property
    def staged(self) -> DataFrame:
        meant = self.headers.where(F.col("target_table") == self.spec.table)
        return extracts.stage_rows(meant, self.tables.extract_lines, self.spec)

    @cached_property
    def typed(self) -> DataFrame:
        return cl.typed_rows(self.staged, self.spec)

    @cached_property
    def classified(self) -> DataFrame:
        return cl.classify(self.staged, self.target, self.spec)

    @cached_property
    def known_targets(self) -> DataFrame:
        return self.tables.target_columns.select(F.col("table_name").alias("target_table")).distinct()

    @cached_property
    def file_problems(self) -> DataFrame:
        return status.file_problems(self.headers, self.tables.extract_lines, self.known_targets, self.spec)

    @cached_property
    def file_blockers(self) -> DataFrame:
        return status.load_blockers(self.file_problems, self.spec)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Per landed file: file_id, path, target_table, landed_at, failures, succeeded and its row counts."""
        return status.load_outcomes(self.file_blockers, status.row_facts(self.classified, self.spec))

    def file_rows(self, file_id: int) -> DataFrame:
        return self.classified.where(F.col("file_id") == file_id)

    def outcome_of(self, file_id: int) -> dict:
        """Outcome of loading one file on its own (one small action)."""
        rows = self.outcomes.where(F.col("file_id") == file_id).collect()
        if not rows:
            return {"file_id": file_id, "succeeded": False, "failures": ["missing_file"]}
        return rows[0].asDict()
