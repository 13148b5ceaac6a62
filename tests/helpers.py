"""Build small landing zones in memory for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from landmerge.plans.landing import Landing
from landmerge.sources.tables import LandingTables
from landmerge.spec import read_spec

SPEC_ROWS = [
    ("contacts", "id", 1, "bigint", None, False, True, False),
    ("contacts", "first_name", 2, "varchar", 10, True, False, False),
    ("contacts", "last_name", 3, "varchar", 10, True, False, False),
    ("contacts", "email", 4, "varchar", 100, True, False, False),
    ("contacts", "gender", 5, "varchar", 20, True, False, False),
    ("contacts", "ip_address", 6, "varchar", 100, True, False, False),
    ("contacts", "updated_at", 7, "date", None, True, False, True),
]
SPEC_SCHEMA = (
    "table_name STRING, column_name STRING, position INT, data_type STRING, max_length INT, "
    "nullable BOOLEAN, is_key BOOLEAN, is_version BOOLEAN"
)
CONTACTS_SCHEMA = (
    "id BIGINT, first_name STRING, last_name STRING, email STRING, gender STRING, "
    "ip_address STRING, updated_at DATE"
)
FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


def landing(spark: SparkSession, contacts: list[tuple], files: dict[int, tuple[str, list[str]]]) -> Landing:
    """``files`` maps file_id to (path, lines); lines are numbered from 1 in order."""
    spec_df = spark.createDataFrame(SPEC_ROWS, SPEC_SCHEMA)
    target = spark.createDataFrame(contacts, CONTACTS_SCHEMA)
    listing = []
    lines = []
    base = dt.datetime(2026, 1, 1)
    for fid, (path, body) in files.items():
        listing.append((fid, path, "contacts", base + dt.timedelta(hours=fid)))
        lines.extend((fid, i + 1, line) for i, line in enumerate(body))
    lf = spark.createDataFrame(listing, FILES_SCHEMA)
    el = spark.createDataFrame(lines, "file_id BIGINT, line_no BIGINT, line STRING")
    return Landing(LandingTables(lf, el, spec_df, target, read_spec(spec_df, "contacts")))
