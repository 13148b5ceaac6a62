"""Real extract files: records across lines and splits, encodings, and a folder that files go on arriving in."""

import os
import random
import re

import pytest

from helpers import  d, landing
from landmerge.sources import files, store


def put(folder, number, path, data, at=1_700_000_000):
    place = os.path.join(folder, "contacts", str(number), path)
    os.makedirs(os.path.dirname(place))
    with open(place, "wb") as out:
        out.write(data)
    os.utime(place, (at, at))


def records(spark, folder, encoding=files.UTF_8):
    found = files.read_records(spark, folder, files.list_folder(spark, folder), encoding).collect()
    lines = {}
    for row in sorted(found):
        lines.setdefault(row["file_id"], []).append(row["line"])
    return lines


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "90")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def test_values_that_span_lines_and_splits(spark, tmp_path, small_splits):
    draw, folder = random.Random(2), str(tmp_path / "landing zone")
    # Made-up fields with every kind of quoting; the last is a stray quote inside a plain field.
    fields = ["", "a", '""', '"a,b"', '"x\ny"', '"x\r\ny"', '"\n"', '"say ""hi""\n,"""', '"1,""\n\n""2"', 'five 5" pipes', "é日"]
    expected = {}
    for number, end in ((1, "\n"), (2, "\r\n")):
        expected[number] = ["id,name"] + [",".join(draw.choices(fields, k=draw.randint(2, 4))) for _ in range(120)]
        put(folder, number, "a b/C+d%20.CSV", "".join(line + end for line in expected[number]).encode())
    expected[3] = ['id\t"name', '1\t"x', "", '2\ty"']
    put(folder, 3, "x.tsv", "\r\n".join(expected[3]).encode())
    put(folder, 4, "empty.csv", b"")
    put(folder, 5, "other.xlsx", b'not read\n"')
    assert records(spark, folder) == expected


def test_stored_lines_are_read_twice(spark, tmp_path, monkeypatch):
    put(str(tmp_path), 1, "a.csv", b"id,name\n\n3,z")
    put(str(tmp_path), 2, "b.tsv", b'id\tname\n4\t"q\n')
    scans = []

    def saved(df, label):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans.extend(re.findall(r"Relation \[[^\]]*\b_id#", plan))
        return store.saved(df, label)

    monkeypatch.setattr(files, "saved", saved)
    assert records(spark, str(tmp_path)) == {1: ["id,name", "", "3,z"], 2: ["id\tname", '4\t"q']}
    assert len(scans) == 2  # once to find splits and values that span lines, once to number the lines


def test_windows_1252(spark, tmp_path):
    text = "id,name\n1,Zoë “€” Œuvre\n2,ÿ\n"
    put(str(tmp_path), 1, "a.csv", text.encode("cp1252"))
    assert records(spark, str(tmp_path), files.WINDOWS_1252) == {1: text.split("\n")[:-1]}
    with pytest.raises(ValueError):
        records(spark, str(tmp_path), "latin-9")


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_folder_in_every_spelling(spark, tmp_path, scheme):
    put(str(tmp_path), 1, "a.csv", b"id\n1\n")
    assert records(spark, f"{scheme}{tmp_path}") == {1: ["id", "1"]}


def test_many_deliveries_are_listed_in_few_tasks(spark, tmp_path):
    for number in range(40):
        put(str(tmp_path), number, "a.csv", b"id\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "list a folder")
    found = files.list_folder(spark, str(tmp_path))
    jobs = [context.statusTracker().getJobInfo(i) for i in context.statusTracker().getJobIdsForGroup("listing")]
    context.setLocalProperty("spark.jobGroup.id", None)
    tasks = [context.statusTracker().getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert 0 < max(tasks) <= 4 * context.defaultParallelism
    assert found.count() == 40
