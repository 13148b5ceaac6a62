"""The target over time, on a small landing zone made up for the test."""

import datetime as dt
import os

from helpers import d, landing
from pyspark.sql import functions as F

from landmerge import jobs
from landmerge.plans import history, reports
from landmerge.sources import store
from landmerge.sources.store import new_run_folder

STORED = [
    (1, "ann", "a1", "ann@x", "F", "10.0.0.1", d("2023-01-10")),
    (2, "bob", "b2", "bob@x", "M", "10.0.0.2", None),
    (3, "cy", "c3", "cy@x", "F", "10.0.0.3", d("2021-05-05")),
]
FILES = {
    1: ("a.csv", ["id,first_name,updated_at", "1,Anne,2/1/2024", "4,dee,3/1/2022"]),
    2: ("b.csv", ["id,email,updated_at", "1,anne@y,1/1/2023", "2,bob@y,1/1/2020"]),
    3: ("c.csv", ["id,first_name,updated_at", "4,Dee,4/1/2022", "5,eve,2/30/2023"]),  # fails: no such date
    4: ("d.tsv", ["id\tfirst_name\tupdated_at", '4\t"D"\t5/1/2022']),
}


def rows(df):
    return {tuple(r) for r in df.collect()}


def landed(file_id):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=file_id)


def test_newest_values_win_whatever_the_order(spark):
    assert rows(history.newest_state(landing(spark, STORED, FILES))) == {
        (1, "Anne", "a1", "ann@x", "F", "10.0.0.1", d("2024-02-01")),
        (2, "bob", "b2", "bob@y", "M", "10.0.0.2", d("2020-01-01")),
        (3, "cy", "c3", "cy@x", "F", "10.0.0.3", d("2021-05-05")),
        (4, '"D"', None, None, None, None, d("2022-05-01")),
    }


def test_backing_out_a_file_judges_later_ones_anew(spark):
    zone = landing(spark, STORED, FILES)
    assert rows(history.without_file(zone, 1)) == {
        (1, "update", "ann", "a1", "anne@y", "F", "10.0.0.1", d("2023-01-01")),
    }
    assert rows(history.without_file(zone, 4)) == {(4, "update", "dee", None, None, None, None, d("2022-03-01"))}
    assert rows(history.without_file(zone, 3)) == set()


def test_export_is_compared_with_the_loaded_target(spark):
    lines = ["id,first_name,updated_at", "1,Ann,1/10/2023", "1,Ann,1/10/2023", "2,bob,", "4,dee,3/1/2022", "x,y,"]
    zone = landing(spark, STORED, {1: ("a.csv", lines)})
    assert rows(history.export_differences(zone, 1)) == {(1, "differs"), (3, "missing_in_export")}
    refused = landing(spark, STORED, {1: ("a.csv", [*lines, "5,eve,2/30/2023"])})
    assert rows(history.export_differences(refused, 1)) == {
        (1, "differs"), (3, "missing_in_export"), (4, "missing_in_target"), (5, "missing_in_target"),
    }


def test_column_profile(spark):
    files = {
        1: ("a.csv", ["ID,Nick Name,updated_at", "1,né,2/1/2024", "x,,2/30/2024", "7"]),
        2: ("b.tsv", ["updated_at\tid"]),
        3: ("c.csv", ["id,id", "1,2"]),
    }
    assert rows(reports.profile_columns(landing(spark, STORED, files))) == {
        ("contacts", "id", 2, 3, 0, 3, 1, 2, 0),
        ("contacts", "nickname", 1, 3, 2, 1, 2, 0, 0),
        ("contacts", "updated_at", 2, 3, 1, 2, 9, 0, 1),
    }


def test_headers_are_found_once_for_all_scheduled_runs(spark, data_dir, monkeypatch):
    labels, write = [], store.saved
    monkeypatch.setattr(store, "saved", lambda df, label: labels.append(label) or write(df, label))
    loaded = jobs.resume_stored_target(spark, os.path.join(data_dir, "sf0.001"))
    assert labels.count("headers") == 1 and not loaded.isEmpty()
