"""The tables a load reads, opened from one folder of Parquet files.

``landed_files``   one row per file that arrived in the landing zone
``extract_lines``  the records of those files, one row per record
``target_columns`` column spec of the target tables
``<target>``       the target table itself (``contacts`` by default)
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landmerge.functions.plan import spread
from landmerge.spec import TargetSpec, read_spec


@dataclass
class LandingTables:
    landed_files: DataFrame
    extract_lines: DataFrame
    target_columns: DataFrame
    target: DataFrame
    spec: TargetSpec


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def open_tables(spark: SparkSession, folder: str, target: str = "contacts") -> LandingTables:
    """Open the landing listing, the extract records, the spec and the target."""
    read = spark.read.parquet
    target_columns = read(table_path(folder, "target_columns"))
    return LandingTables(
        landed_files=read(table_path(folder, "landed_files")),
        extract_lines=spread(read(table_path(folder, "extract_lines")), "file_id", "line_no"),
        target_columns=target_columns,
        target=read(table_path(folder, target)),
        spec=read_spec(target_columns, target),
    )
