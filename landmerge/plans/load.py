"""End-to-end load of one landed extract into a stored target.

Order of work, as a data team would run it:

1. refuse a missing target before reading anything;
2. stage the file (reader picked by extension, header cleaned, columns
   bound by name) into the all-text staging table, replacing it;
3. classify the staged rows against the target's key and version and run
   every check (file-level and row-level) before writing;
4. on success publish the new target state once (skipped when nothing
   changes), append a DML record and an ``Info:`` run record;
5. on failure leave the target as it was, append an ``Error:`` run record
   and raise :class:`~landmerge.spec.LoadError`;
6. drop the staging table either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landmerge.operators import classify as cl
from landmerge.operators.merge import apply_changes, conform
from landmerge.plans import status
from landmerge.plans.landing import Landing
from landmerge.sources import store
from landmerge.spec import LoadError

SCRIPT_NAME = "landmerge.load"


@dataclass
class LoadResult:
    table: str
    file_id: int
    succeeded: bool
    updated_rows: int = 0
    inserted_rows: int = 0
    failures: list[str] = field(default_factory=list)

    @property
    def message(self) -> str:
        if self.succeeded:
            return (
                f"Info: file {self.file_id} loaded into {self.table}: "
                f"{self.updated_rows} updated, {self.inserted_rows} inserted"
            )
        return f"Error: file {self.file_id} not loaded into {self.table}: {', '.join(self.failures)}"


@dataclass
class AuditLogs:
    dml_path: str
    run_path: str

    @classmethod
    def under(cls, folder: str) -> "AuditLogs":
        return cls(f"{folder}/logs/dml", f"{folder}/logs/program")

    def dml(self, spark: SparkSession) -> DataFrame:
        return store.read_delimited(spark, self.dml_path, store.DML_SCHEMA)

    def runs(self, spark: SparkSession) -> DataFrame:
        return store.read_delimited(spark, self.run_path, store.RUN_SCHEMA)


def instance_name(spark: SparkSession) -> str:
    return f"{spark.sparkContext.appName}@{spark.sparkContext.applicationId}"


def write_dml_records(spark: SparkSession, logs: AuditLogs, results: DataFrame, batch: str = "") -> None:
    """Append DML records; ``results`` has Table, UpdatedRows, InsertedRows."""
    rec = results.select(
        F.current_timestamp().alias("Timestamp"),
        F.lit(f"{instance_name(spark)} {batch}".strip()).alias("Instance"),
        F.col("Table").cast("string"),
        F.col("UpdatedRows").cast("bigint"),
        F.col("InsertedRows").cast("bigint"),
    )
    store.append_delimited(rec, [f.name for f in store.DML_SCHEMA.fields], logs.dml_path)


def write_run_records(spark: SparkSession, logs: AuditLogs, results: DataFrame) -> None:
    """Append run records; ``results`` has Table, LogMessage, Line and Trace."""
    rec = results.select(
        F.current_timestamp().alias("Timestamp"),
        F.lit(instance_name(spark)).alias("Instance"),
        F.col("Table").cast("string"),
        F.col("LogMessage").cast("string"),
        F.lit(SCRIPT_NAME).alias("ScriptName"),
        F.col("Line").cast("string"),
        F.lit(None).cast("int").alias("ScriptLineNumber"),
        F.col("Trace").cast("string"),
    )
    store.append_delimited(rec, [f.name for f in store.RUN_SCHEMA.fields], logs.run_path)


def log_skipped(spark: SparkSession, logs: AuditLogs, skipped: DataFrame) -> None:
    """One error record for every file that was left out because no reader supports it."""
    name = F.col("file_id").cast("string")
    message = F.concat(F.lit("Error: file "), name, F.lit(" skipped, unsupported extension: "), F.col("path"))
    records = skipped.select(
        F.col("target_table").alias("Table"),
        message.alias("LogMessage"),
        name.alias("Line"),
        F.lit("unsupported_extension").alias("Trace"),
    )
    write_run_records(spark, logs, records)


def _one_record(spark: SparkSession, **values) -> DataFrame:
    return spark.createDataFrame([values])


def run_load(
    lz: Landing,
    file_id: int,
    target: store.StoredTable,
    staging: store.StagingTable,
    logs: AuditLogs,
) -> LoadResult:
    """Load one landed file into ``target``; raises LoadError when refused."""
    spark = target.spark
    spec = lz.spec
    table = spec.table
    if not target.exists():
        result = LoadResult(table, file_id, False, failures=["missing_target"])
        _log_run(spark, logs, result)
        raise LoadError(result.message, result.failures)
    current = target.read()
    zone = lz.with_target(current)
    try:
        blockers_row = zone.file_blockers.where(F.col("file_id") == file_id).select("blockers").collect()
        blockers = list(blockers_row[0]["blockers"]) if blockers_row else ["missing_file"]
        if any(b in (status.UNSUPPORTED, "missing_file") for b in blockers):
            res = LoadResult(table, file_id, False, failures=blockers)
            _log_run(spark, logs, res)
            raise LoadError(res.message, res.failures)
        staged = staging.replace(zone.staged.where(F.col("file_id") == file_id))
        classified = cl.classify(staged, current, spec)
        facts = status.row_facts(classified, spec).first()
        failures = sorted(set(blockers) | set(facts["row_problems"] if facts else []))
        if failures:
            res = LoadResult(table, file_id, False, failures=failures)
            _log_run(spark, logs, res)
            raise LoadError(res.message, res.failures)
        changes = classified.where(F.col("action").isin(cl.INSERT, cl.UPDATE))
        updated, inserted = (facts["update_rows"], facts["insert_rows"]) if facts else (0, 0)
        res = LoadResult(table, file_id, True, updated, inserted)
        if res.updated_rows or res.inserted_rows:
            target.publish(apply_changes(conform(current, spec), changes, spec))
        write_dml_records(
            spark,
            logs,
            _one_record(spark, Table=table, UpdatedRows=res.updated_rows, InsertedRows=res.inserted_rows),
        )
        _log_run(spark, logs, res)
        return res
    except LoadError:
        raise
    except Exception as err:
        _log_run(spark, logs, LoadResult(table, file_id, False, failures=[type(err).__name__]))
        raise
    finally:
        staging.drop()


def _log_run(spark: SparkSession, logs: AuditLogs, res: LoadResult) -> None:
    write_run_records(
        spark,
        logs,
        _one_record(
            spark,
            Table=res.table,
            LogMessage=res.message,
            Line=str(res.file_id),
            Trace=",".join(res.failures),
        ),
    )


@dataclass
class LoadSession:
    """A stored copy of a target with its staging table and logs, in one run folder."""

    spark: SparkSession
    folder: str
    catalog: store.Catalog
    target: store.StoredTable
    staging: store.StagingTable
    logs: AuditLogs

    @classmethod
    def start(cls, lz: Landing, label: str = "load") -> "LoadSession":
        spark = lz.target.sparkSession
        folder = store.new_run_folder(spark, label)
        catalog = store.Catalog.create(spark, folder)
        target = store.StoredTable(catalog, lz.spec.table).create(conform(lz.target, lz.spec))
        return cls(spark, folder, catalog, target, store.StagingTable(catalog, lz.spec.table), AuditLogs.under(folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str, table: str) -> "LoadSession":
        """Go on with the target and the logs that an earlier process stored in ``folder``."""
        catalog = store.Catalog.create(spark, folder)
        target = store.StoredTable(catalog, table).open()
        return cls(spark, folder, catalog, target, store.StagingTable(catalog, table), AuditLogs.under(folder))

    def load(self, lz: Landing, file_id: int) -> LoadResult:
        return run_load(lz, file_id, self.target, self.staging, self.logs)

    def try_load(self, lz: Landing, file_id: int) -> LoadResult:
        try:
            return self.load(lz, file_id)
        except LoadError as err:
            return LoadResult(lz.spec.table, file_id, False, failures=err.problems)


def run_records_for_all(lz: Landing, logs: AuditLogs) -> DataFrame:
    """Judge every landed file alone against the target and append one run record each."""
    spark = lz.target.sparkSession
    out = lz.outcomes.select(
        "file_id",
        F.col("target_table").alias("Table"),
        "succeeded",
        F.when(
            F.col("succeeded"),
            F.concat(F.lit("Info: file "), F.col("file_id").cast("string"), F.lit(" loads into "), F.col("target_table")),
        )
        .otherwise(
            F.concat(
                F.lit("Error: file "),
                F.col("file_id").cast("string"),
                F.lit(" not loaded: "),
                F.array_join("failures", ", "),
            )
        )
        .alias("LogMessage"),
        F.array_join("failures", ",").alias("Trace"),
    )
    write_run_records(spark, logs, out.select("Table", "LogMessage", F.col("file_id").cast("string").alias("Line"), "Trace"))
    back = logs.runs(spark)
    return back.select(
        F.col("Line").cast("bigint").alias("file_id"),
        "Table",
        F.col("LogMessage").startswith("Info:").alias("succeeded"),
        "LogMessage",
    )
