"""Stored tables: the target, its staging table and the audit logs.

Parquet tables have no row-level UPDATE, so a published state is written
to a fresh folder.  One row added to the table's list of commits then makes
it the current state, and the catalog table is pointed at it with
``ALTER TABLE ... SET LOCATION``: readers see the old or the new folder,
never a mix, and a failed write leaves the old state in place.  The list
outlasts the session, so a later process finds the newest state by folder.

All folders live under a run folder inside the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local
disk.  A session without that setting (a local test) gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landmerge.spec import LoadError


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set here only when unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise LoadError("spark.checkpoint.dir must name a folder that all executors share", ["no_shared_folder"])
        root = tempfile.mkdtemp(prefix="landmerge-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    return f"{shared_root(spark)}/landmerge/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once and read back from a run folder, so that plans know how large it is."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Catalog:
    """A database of its own for one run's tables."""

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> "Catalog":
        name = "lm_" + uuid.uuid4().hex[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}/db'")
        return cls(spark, name, folder)

    def qualified(self, table: str) -> str:
        return f"{self.database}.{table}"


COMMIT_SCHEMA = "version BIGINT, state STRING, batch STRING"

#: States that stay on disk: the current one and those before it that a reader may still use.
KEPT_STATES = 2


class StoredTable:
    """A stored table whose state is replaced whole.

    Older states written by this object are removed once ``KEPT_STATES``
    newer or equal ones exist; those of earlier processes are left alone.
    """

    def __init__(self, catalog: Catalog, table: str):
        self.catalog = catalog
        self.spark = catalog.spark
        self.table = table
        self.name = catalog.qualified(table)
        self.root = f"{catalog.folder}/tables/{table}"
        self._written: list[str] = []

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def commits(self) -> DataFrame:
        """Every published state: its number, its folder's name and the batch that made it."""
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")

    def create(self, df: DataFrame) -> "StoredTable":
        self._write(df, 0, new_state_name(), None)
        return self.open()

    def open(self) -> "StoredTable":
        """Enter the newest stored state in this session's catalog."""
        newest = self.commits().orderBy(F.desc("version")).first()
        self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{self.root}/{newest['state']}'")
        return self

    def read(self) -> DataFrame:
        if not self.exists():
            raise LoadError(f"target table {self.name} does not exist", ["missing_target"])
        return self.spark.table(self.name)

    def publish(self, df: DataFrame, batch: str | None = None, state: str | None = None) -> None:
        """Make ``df`` the new state.

        ``batch`` names the work behind it, so that a repeated attempt can tell
        that it was done; ``state`` is a name from ``new_state_name``.
        """
        if not self.exists():
            raise LoadError(f"target table {self.name} does not exist", ["missing_target"])
        state = state or new_state_name()
        self._write(df, self.commits().agg(F.max("version")).first()[0] + 1, state, batch)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{self.root}/{state}'")
        self.spark.catalog.refreshTable(self.name)
        while len(self._written) > KEPT_STATES:
            remove_folder(self.spark, f"{self.root}/{self._written.pop(0)}")

    def _write(self, df: DataFrame, version: int, state: str, batch: str | None) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{state}")
        commit = self.spark.createDataFrame([(version, state, batch)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._written.append(state)


def new_state_name() -> str:
    return f"state-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class StagingTable:
    """All-text staging table of one target: replaced per load or appended to."""

    def __init__(self, catalog: Catalog, target: str):
        self.catalog = catalog
        self.spark = catalog.spark
        self.name = catalog.qualified(f"temp_{target}")
        self.path = f"{catalog.folder}/staging/temp_{target}"

    def replace(self, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").option("path", self.path).saveAsTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> DataFrame:
        """Create the table only if absent, then add rows bound by column name."""
        if self.spark.catalog.tableExists(self.name):
            cols = self.spark.table(self.name).columns
            df.select(*cols).write.mode("append").insertInto(self.name)
        else:
            df.write.mode("append").option("path", self.path).saveAsTable(self.name)
        return self.spark.table(self.name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


DML_SCHEMA = T.StructType(
    [
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("Instance", T.StringType()),
        T.StructField("Table", T.StringType()),
        T.StructField("UpdatedRows", T.LongType()),
        T.StructField("InsertedRows", T.LongType()),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("Instance", T.StringType()),
        T.StructField("Table", T.StringType()),
        T.StructField("LogMessage", T.StringType()),
        T.StructField("ScriptName", T.StringType()),
        T.StructField("Line", T.StringType()),
        T.StructField("ScriptLineNumber", T.IntegerType()),
        T.StructField("Trace", T.StringType()),
    ]
)

_CSV_LOG_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def append_delimited(df: DataFrame, columns: list[str], path: str) -> None:
    """Append rows as quoted, pipe-delimited UTF-8 text; earlier records are never rewritten.

    Every written part carries a header line; the reader below drops it,
    so the log reads back with one header however many appends were made.
    """
    df.select(*columns).write.mode("append").options(**_CSV_LOG_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_CSV_LOG_OPTIONS).csv(path)
