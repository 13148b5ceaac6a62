"""Jobs on chosen files: what they read, and what refuses them."""

import os

from helpers import d, landing
from pyspark.sql import functions as F

from landmerge import jobs
from landmerge.functions import text
from landmerge.plans.appended import load_appended
from landmerge.plans.landing import Landing
from landmerge.plans.reports import redelivered_files, stage_rows_for_any_target

HEADER = "id,first_name,last_name,email,gender,ip_address,updated_at"
STORED = [(1, "Ann", "A", "a@x", "Female", "1.1.1.1", d("2026-01-01"))]


def test_long_quoted_values_are_read(spark):
    value = '"' + "a,""" * 250_000 + '""' + '"'
    row = spark.createDataFrame([(value,)], "v STRING").select(F.length(text.csv_unquote(F.col("v")))).first()
    assert row[0] == len(value) - 3


def test_version_takes_one_space_before_the_time(spark):
    rows = spark.createDataFrame([("3/4/2023 10:11",), ("3/4/2023  10:11",)], "v STRING")
    assert [r[0] for r in rows.select(text.parse_version(F.col("v"))).collect()] == [d("2023-03-04"), None]


def test_one_file_is_filtered_at_the_scan(spark, data_dir):
    zone = Landing.open(spark, os.path.join(data_dir, "sf0.001")).only([1])
    plan = zone.classified._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "extract_lines" in line]
    assert scans and all("EqualTo(file_id,1)" in line for line in scans)


def test_chosen_files_that_are_missing_or_meant_elsewhere_refuse_the_batch(spark):
    zone = landing(spark, STORED, {1: ("a.csv", [HEADER, "2,B,B,b@x,Male,1.1.1.2,1/2/2026"]), 2: ("b.csv", [HEADER, "3,C,C,c@x,Male,1.1.1.3,1/2/2026"])})
    zone.tables.landed_files = zone.tables.landed_files.withColumn("target_table", F.when(F.col("file_id") == 2, "contacts_eu").otherwise("contacts"))
    assert {r.id for r in load_appended(zone, [1]).collect()} == {1, 2}
    for chosen in ([1, 2], [1, 99], [99]):
        assert {r.id for r in load_appended(zone, chosen).collect()} == {1}


def test_publish_equals_upsert(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    published, merged = (job(spark, folder) for job in (jobs.publish_target, jobs.upsert))
    assert merged.count() > 0 and published.exceptAll(merged).isEmpty() and merged.exceptAll(published).isEmpty()


def test_staging_takes_files_for_any_table(spark):
    zone = landing(spark, STORED, {1: ("a.csv", [HEADER, "2,B,B,b@x,Male,1.1.1.2,1/2/2026"])})
    zone.tables.landed_files = zone.tables.landed_files.withColumn("target_table", F.lit("contacts_eu"))
    assert [(r.id, r.line_no) for r in stage_rows_for_any_target(zone).collect()] == [("2", 2)]


def test_redelivered_copy_may_skip_line_numbers(spark):
    lines = [HEADER, "2,B,B,b@x,Male,1.1.1.2,1/2/2026", "3,C,C,c@x,Male,1.1.1.3,1/2/2026"]
    zone = landing(spark, STORED, {1: ("a.csv", lines), 2: ("a.csv", lines), 3: ("a.csv", [lines[0], lines[2], lines[1]]), 4: ("b.csv", lines)})
    spread = F.when(F.col("file_id") == 2, F.col("line_no") * 9_999).otherwise(F.col("line_no"))
    zone.tables.extract_lines = zone.tables.extract_lines.withColumn("line_no", spread)
    assert [tuple(r) for r in redelivered_files(zone).select("file_id", "original_file_id").collect()] == [(2, 1)]
