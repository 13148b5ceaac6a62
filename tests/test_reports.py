"""What each report says about a small landing zone, with values written by hand."""

import os
import re

import pytest

from helpers import d, landing
from landmerge import jobs
from landmerge.plans import history, merges, reports
from landmerge.plans.load import AuditLogs, LoadSession, log_skipped, run_records_for_all
from landmerge.sources import store

# Made-up contacts and files with one fault or oddity each.
CONTACTS = [
    (1, "Ann", "A", None, "Female", None, d("2023-01-01")),
    (2, "Bob", "B", None, None, None, d("2023-01-01")),
    (3, "Cleopatra the Long", "C", None, None, None, None),
    (4, "Dan", "D", None, None, None, d("2023-01-01")),
]
FILES = {
    1: ("a.csv", ["id,First Name,updated_at", "1,x,1/2/2023", "1,y,1/1/2023"]),
    2: ("b.csv", ["updated_at,id,first_name,phone", "1/1/2022,2,Rob,5", "1/1/2023,4,Don,6", ",1,z,7"]),
    3: ("c.tsv", ["id\tfirst_name\tupdated_at", "7\ta\t1/5/2023", "8\tb", "9\tc\t1/5/2023\tmore"]),
    4: ("d.csv", ["id,first_name,updated_at", "10,a,2/2/2023", "10,b,2/2/2023", "12x,c,2/2/2023", ",d,2/2/2023", "2,e,soon"]),
    5: ("e.csv", ["id,e-mail,email,??,updated_at", "1,a,b,c,1/1/2023"]),
    6: ("f.xlsx", ["id,updated_at", "1,1/1/2024"]),
    7: ("g.csv", ["id,first_name,updated_at", "3,c,1/1/2023", "4,much too long,1/9/2023", "2,r,1/3/2023", "2,s,1/4/2023"]),
    8: ("h.csv", ["id,first_name,updated_at", '11,"a\tb",1/1/2023', "99999999999999999999,q,1/1/2023"]),
}


@pytest.fixture(scope="module")
def zone(spark):
    return landing(spark, CONTACTS, FILES)


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=str)


def test_headers(zone):
    assert rows(reports.header_name_problems(zone)) == [(5, "", ("??",), "empty"), (5, "email", ("e-mail", "email"), "repeated")]
    drift = {r["file_id"]: (r["extra"], r["missing"], r["reordered"]) for r in reports.schema_drift_report(zone).collect()}
    gone = ["last_name", "email", "gender", "ip_address"]
    assert drift[1] == (["FirstName"], ["first_name", *gone], False)
    assert drift[2] == (["phone"], gone, True) and set(drift) == {1, 2, 3, 4, 7, 8}


def test_records(zone):
    assert rows(reports.ragged_records(zone)) == [(3, 3, 3, 2), (3, 4, 3, 4)]
    assert rows(reports.tsv_unsafe_values(zone)) == [(8, 2, 2)]
    aligned = reports.align_by_name(zone, "ignore").where("file_id = 2 AND line_no = 2")
    assert rows(aligned) == [(2, 2, "2", "Rob", None, None, None, None, "1/1/2022")]
    assert {r["file_id"] for r in reports.align_by_name(zone).collect()} == {3, 4, 7, 8}
    with pytest.raises(ValueError):
        reports.align_by_name(zone, "drop")


def test_landing_zone_reports_skipped_files(spark, zone):
    values = reports.read_landing_zone(zone).where("file_id = 2 AND line_no = 4")
    assert rows(values) == [(2, 4, "first_name", "z"), (2, 4, "id", "1"), (2, 4, "phone", "7"), (2, 4, "updated_at", None)]
    logs = AuditLogs.under(store.new_run_folder(spark, "test"))
    log_skipped(spark, logs, reports.skipped_files(zone))
    assert [(r["Line"], r["LogMessage"]) for r in logs.runs(spark).collect()] == [("6", "Error: file 6 skipped, unsupported extension: f.xlsx")]


def test_keys_and_dates(zone):
    assert rows(reports.key_violations(zone)) == [(1, 1, 2), (4, 10, 2), (4, None, 1), (7, 2, 2), (8, None, 1)]
    assert rows(reports.merge_conflicts(zone)) == [(7, 2, 2)]
    assert rows(reports.version_regressions(zone)) == [(2, 2, 2, d("2022-01-01"), d("2023-01-01"), 365)]
    assert rows(reports.null_version_blocks(zone)) == [(2, 4, 1, "file"), (7, 2, 3, "stored")]
    assert rows(reports.ignored_same_day_changes(zone)) == [(2, 3, 4, ("first_name",))]
    assert rows(reports.flip_flop_keys(zone)) == [(1, 1, 2)]
    assert rows(reports.payload_violations(zone)) == [(7, 3, "first_name", 13)]
    fits = {(r["file_id"], r["line_no"]): r["fits"] for r in reports.cast_to_target(zone).where("file_id = 7").collect()}
    assert fits == {(7, 3): False, (7, 4): True, (7, 5): True}


def test_target(zone):
    assert rows(reports.target_spec_violations(zone)) == [(3, "first_name", "too_long")]
    assert rows(reports.target_key_violations(zone.target.union(zone.target.where("id = 1")))) == [(1, 2)]
    size = reports.estimate_delta_size(zone).first()
    assert (size["est_update_rows"], size["est_insert_rows"], round(size["est_new_keys"])) == (5, 6, 5)


def test_quarantine(zone):
    found = {(r["file_id"], r["line_no"], r["reason"]) for r in reports.quarantine_rows(zone).collect()}
    assert found == {
        (4, 2, "duplicate_new_key"), (4, 3, "duplicate_new_key"), (4, 4, "non_numeric_key"), (4, 5, "null_key"), (4, 6, "invalid_date"),
        (7, 3, "value_too_long"), (7, 4, "update_conflict"), (7, 5, "update_conflict"), (8, 3, "key_overflow"),
    }


def test_run_records_and_preview(spark, zone):
    logs = AuditLogs.under(store.new_run_folder(spark, "test"))
    assert {r["file_id"] for r in run_records_for_all(zone, logs).where("succeeded").collect()} == set()
    good = landing(spark, CONTACTS, {1: ("a.csv", ["id,first_name,updated_at", "1,x,1/2/2023", "5,,1/2/2023"])})
    assert rows(merges.load_delta_preview(good, 1)) == [
        (1, "update", "first_name", "Ann", "x"), (1, "update", "updated_at", "2023-01-01", "2023-01-02"),
        (5, "insert", "id", None, "5"), (5, "insert", "updated_at", None, "2023-01-02"),
    ]
    session = LoadSession.start(good, "test")
    result = session.load(good, 1)
    assert (result.updated_rows, result.inserted_rows) == (1, 1)


def test_left_behind(zone):
    assert rows(history.left_behind(zone)) == [
        (1, "behind", d("2023-01-01"), d("2023-01-02"), 1, False),
        (10, "missing", None, d("2023-02-02"), 4, False),
        (11, "missing", None, d("2023-01-01"), 8, False),
        (2, "behind", d("2023-01-01"), d("2023-01-04"), 7, False),
        (3, "behind", None, d("2023-01-01"), 7, False),
        (4, "behind", d("2023-01-01"), d("2023-01-09"), 7, False),
        (7, "missing", None, d("2023-01-05"), 3, False),
    ]


def test_files_go_to_the_tables_they_name(zone):
    other = zone.for_table("suppliers")
    assert other.target.isEmpty() and other.spec.table == "suppliers" and other.outcomes.isEmpty()


@pytest.mark.parametrize("job", [jobs.load_every_target, jobs.contacts_left_behind, jobs.read_landing_zone])
def test_jobs_run_on_the_tables(spark, data_dir, job):
    assert not job(spark, os.path.join(data_dir, "sf0.001")).isEmpty()


def test_repeated_records_of_one_file_are_counted_in_many_tasks(zone):
    plan = reports.duplicate_records(zone)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(file_id#\d+L, line#\d+", plan)
    assert not re.search(r"hashpartitioning\(file_id#\d+L, \d+\)", plan)
