"""A target stored by year of its version date, of which a load rewrites only the years it touches.

Each publish writes the touched years to a fresh folder and then adds one row
per such year to the list of parts, in a single file.  A year's newest entry is
where its rows are, so readers see all of a publish or nothing of it, rows that
moved to another year leave no old copy, and other years' files stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.operators.classify import INSERT, UPDATE
from landmerge.operators.merge import apply_changes, conform
from landmerge.sources.store import new_state_name
from landmerge.spec import TargetSpec

PART_SCHEMA = "publish BIGINT, part STRING, folder STRING"
PART = "version_year"


def part_of(version: Column) -> Column:
    """The part a row belongs to: its version's year, or ``none`` without a date."""
    return F.coalesce(F.year(version).cast("string"), F.lit("none"))


@dataclass
class YearlyTable:
    spark: SparkSession
    root: str
    spec: TargetSpec

    @classmethod
    def create(cls, root: str, target: DataFrame, spec: TargetSpec) -> "YearlyTable":
        table = cls(target.sparkSession, root, spec)
        table._write(conform(target, spec), 0, [])
        return table

    def parts(self) -> dict[str, str | None]:
        """Folder of each year's rows, null for a year without rows: one entry per year."""
        listed = self.spark.read.schema(PART_SCHEMA).parquet(f"{self.root}/parts")
        newest = listed.groupBy("part").agg(F.max_by("folder", "publish").alias("folder"))
        return {r["part"]: r["folder"] for r in newest.collect()}

    def read(self, only: set[str] | None = None) -> DataFrame:
        """The stored rows, or those of some years."""
        found = self.parts()
        paths = [f"{self.root}/{f}/{PART}={p}" for p, f in found.items() if f and (only is None or p in only)]
        schema = ", ".join(f"`{c.name}` {c.spark_type().simpleString()}" for c in self.spec.columns)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def merge(self, changes: DataFrame) -> None:
        """Apply classified changes, reading and writing only the years that they touch."""
        changes = changes.where(F.col("action").isin(INSERT, UPDATE))
        old = F.when(F.col("action") == UPDATE, part_of(F.col("stored_version")))
        years = F.array_compact(F.array(part_of(F.col(self.spec.version)), old))
        touched = sorted(r[0] for r in changes.select(F.explode(years)).distinct().collect())
        if touched:
            last = self.spark.read.schema(PART_SCHEMA).parquet(f"{self.root}/parts").agg(F.max("publish")).first()[0]
            self._write(apply_changes(self.read(set(touched)), changes, self.spec), last + 1, touched)

    def _write(self, rows: DataFrame, publish: int, touched: list[str]) -> None:
        folder = new_state_name()
        rows = rows.withColumn(PART, part_of(F.col(self.spec.version))).hint("rebalance", PART)
        rows.write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        stored = self.spark.read.schema(f"{PART} STRING").parquet(f"{self.root}/{folder}").distinct()
        filled = {r[0] for r in stored.collect()}
        listing = [(publish, p, folder if p in filled else None) for p in sorted(filled | set(touched))]
        parts = self.spark.createDataFrame(listing, PART_SCHEMA)
        parts.coalesce(1).write.mode("append").parquet(f"{self.root}/parts")
