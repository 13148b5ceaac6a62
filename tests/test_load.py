"""Single-file loads on a small hand-built landing zone (names and rows made up for the test)."""

from pyspark.sql import functions as F

from helpers import d, landing
from landmerge.plans import merges, reports
from landmerge.plans.load import LoadSession

CONTACTS = [
    (1, "ann", "a1", "ann@x", "F", "10.0.0.1", d("2023-01-10")),
    (2, "bob", "b2", "bob@x", "M", "10.0.0.2", d("2023-01-10")),
    (3, "cy", "c3", "cy@x", "F", "10.0.0.3", d("2023-01-10")),
    (4, "dee", "d4", "dee@x", "F", "10.0.0.4", None),
    (5, "eve", "e5", "eve@x", "F", "10.0.0.5", d("2023-01-10")),
    (6, "fay", "f6", "fay@x", "F", "10.0.0.6", d("2023-01-10")),
    (7, "gus", "g7", "gus@x", "M", "10.0.0.7", d("2023-01-10")),
    (8, "hal", "h8", "hal@x", "M", "10.0.0.8", d("2023-01-10")),
]

# Dirty header (BOM, reordered, quoted, no last_name/email/gender/ip), odd keys and dates.
GOOD = [
    '﻿id,updated_at,"first_name"',
    "1,1/10/2023,ANN",
    "2,2/1/2023,BOB",
    "3,12/31/2022,CY",
    "4,2/1/2023,DEE",
    "5,,EVE",
    "007,2/1/2023,",
    "8,2023-01-10 18:30:00,HAL",
    '9,3/4/2023,"i""v,y"',
    "10,,jo",
    "x11,not a date,kim",
    "-12,3/4/2023,lee",
    "1.5,3/4/2023,max",
    "",
]


def state(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_single_load_rules(spark):
    lz = landing(spark, CONTACTS, {1: ("in/a.csv", GOOD)})
    out = lz.outcome_of(1)
    assert out["succeeded"], out
    counts = {r["action"]: r["count"] for r in lz.classified.groupBy("action").count().collect()}
    assert counts == {"unchanged": 4, "update": 3, "insert": 2, "rejected": 3}
    s = state(merges.loaded_state(lz, 1))
    assert len(s) == 10
    assert s[1]["first_name"] == "ann" and s[8]["first_name"] == "hal"  # same date: ignored
    assert s[2]["first_name"] == "BOB" and s[2]["updated_at"] == d("2023-02-01")
    assert s[3]["updated_at"] == d("2022-12-31")  # an older date still overwrites
    assert s[4]["first_name"] == "dee" and s[5]["first_name"] == "eve"  # null dates block
    assert s[7]["first_name"] is None and s[7]["last_name"] == "g7"  # null overwrites; absent column kept
    assert s[9]["first_name"] == "iv,y" and s[9]["last_name"] is None  # quotes deleted; absent -> null
    assert s[10]["updated_at"] is None
    assert s[6] == dict(zip(["id", "first_name", "last_name", "email", "gender", "ip_address", "updated_at"], CONTACTS[5]))


def test_failures(spark):
    files = {
        1: ("a.csv", ["id,updated_at,first_name", "1,2/1/2023,a", ",2/1/2023,b"]),  # empty key
        2: ("b.csv", ["id,updated_at", "2147483648000000000000,2/1/2023"]),  # overflow
        3: ("c.csv", ["id,updated_at", "1,2/30/2023"]),  # impossible date
        4: ("d.csv", ["id,updated_at", "20,2/1/2023", "020,2/1/2023"]),  # new key twice
        5: ("e.csv", ["id,updated_at", "1,2/1/2023", "1,3/1/2023"]),  # two updates of one key
        6: ("f.csv", ["id,updated_at", "1,1/10/2023", "1,3/1/2023"]),  # one copy matches: fine
        7: ("g.csv", ["id,updated_at,nickname", "1,2/1/2023,x"]),  # column the target lacks
        8: ("h.csv", ["id,updated_at,first_name", "30,2/1/2023,abcdefghijk"]),  # too long, written
        9: ("i.csv", ["id,updated_at,first_name", "1,1/10/2023,abcdefghijk"]),  # too long, unchanged
        10: ("j.tsv", ["id\tupdated_at", "1\t2/1/2023\textra"]),  # ragged TSV
        11: ("k.csv", ["id,updated_at,na me!,name"]),  # names collide after cleaning
        12: ("l.json", ["id,updated_at"]),
        13: ("m.csv", ["id,first_name,Updated At", "1,a,2/1/2023"]),
        14: ("n.csv", ["id,updated_at"]),  # header only
        15: ("o.tsv", ["id\tupdated_at\tfirst_name", '40\t2/1/2023\t"q"']),
        16: ("p.csv", ["first_name,updated_at,id", "z,2/1/2023,41"]),  # key last
    }
    lz = landing(spark, CONTACTS, files)
    got = {r["file_id"]: (r["succeeded"], r["failures"]) for r in lz.outcomes.collect()}
    assert got[1] == (False, ["invalid_key"])
    assert got[2] == (False, ["invalid_key"])
    assert got[3] == (False, ["invalid_date"])
    assert got[4] == (False, ["duplicate_new_key"])
    assert got[5] == (False, ["update_conflict"])
    assert got[6] == (True, [])
    assert got[7] == (False, ["extra_column"])
    assert got[8] == (False, ["value_too_long"])
    assert got[9] == (True, [])
    assert got[10] == (False, ["ragged_record"])
    assert got[11][0] is False and "bad_header" in got[11][1]
    assert got[12] == (False, ["unsupported_extension"])
    assert set(got[13][1]) == {"extra_column", "missing_version_column"}
    assert got[14] == (True, [])
    assert got[15] == (True, [])
    assert got[16] == (True, [])
    s15 = state(merges.loaded_state(lz, 15))
    assert s15[40]["first_name"] == '"q"'  # TSV keeps quotes


def test_merge_variants(spark):
    lz = landing(spark, CONTACTS, {1: ("in/a.csv", GOOD)})
    assert merges.upsert(lz, 1).count() == 10
    assert merges.update_changed(lz, 1).count() == 8
    assert merges.insert_new(lz, 1).count() == 10
    every = state(merges.upsert_every_match(lz, 1))
    assert every[1]["first_name"] == "ANN" and every[5]["first_name"] == "EVE"
    frm = state(merges.update_from(lz, 1, ["first_name"]))
    assert len(frm) == 8 and frm[1]["first_name"] == "ANN" and frm[1]["updated_at"] == d("2023-01-10")
    sel = state(merges.insert_select(lz, 1))
    assert len(sel) == 10 and sel[9]["updated_at"] is None and sel[9]["first_name"] == "iv,y"
    bad = landing(spark, CONTACTS, {1: ("a.csv", ["id,updated_at", "1,2/1/2023", "1,3/1/2023"])})
    assert merges.upsert(bad, 1).count() == 0


def test_stored_load_publishes_once_and_logs(spark):
    lz = landing(spark, CONTACTS, {1: ("in/a.csv", GOOD), 2: ("b.csv", ["id,updated_at", "1,2/1/2023", "1,3/1/2023"])})
    sess = LoadSession.start(lz, "test")
    first = sess.try_load(lz, 1)
    assert first.succeeded and (first.updated_rows, first.inserted_rows) == (3, 2)
    again = sess.try_load(lz, 1)
    assert (again.updated_rows, again.inserted_rows) == (0, 0)
    failed = sess.try_load(lz, 2)
    assert not failed.succeeded
    assert sess.target.read().count() == 10
    runs = sess.logs.runs(spark).collect()
    assert sorted(r["LogMessage"].split(":")[0] for r in runs) == ["Error", "Info", "Info"]
    dml = sess.logs.dml(spark).collect()
    assert sorted((r["UpdatedRows"], r["InsertedRows"]) for r in dml) == [(0, 0), (3, 2)]
    assert not spark.catalog.tableExists(sess.staging.name)


def test_reports_on_small_zone(spark):
    lz = landing(spark, CONTACTS, {1: ("in/a.csv", GOOD + ["1,1/10/2023,ANN"])})
    dup = reports.duplicate_records(lz).collect()
    assert [(r["line"], r["n"], r["first_line_no"]) for r in dup] == [("1,1/10/2023,ANN", 2, 2)]
    inv = reports.header_inventory(lz).orderBy("position").collect()
    assert [r["raw_name"] for r in inv] == ["id", "updated_at", "first_name"]
    rej = sorted(r["id"] for r in reports.rejected_key_rows(lz).collect())
    assert rej == ["-12", "1.5", "x11"]
    fv = reports.file_load_summary(lz).collect()[0]
    assert fv["staged_rows"] == fv["rejected_rows"] + fv["invalid_rows"] + fv["unchanged_rows"] + fv["update_rows"] + fv["insert_rows"]
    assert reports.flip_flop_keys(lz).where(F.col("id") == 1).count() == 0


def test_tsv_rewrite_and_appended(spark):
    files = {
        1: ("a.csv", ['id,"first_name",updated_at', '1,"A ""q""",2/1/2023', "50,b,"]),
        2: ("b.csv", ["updated_at,first_name,id", "3/1/2023,c,51"]),
        3: ("c.csv", ["id,first_name,updated_at", '2,"x\ty",2/1/2023']),  # value with a tab
    }
    lz = landing(spark, CONTACTS, files)
    lines = {(r["file_id"], r["line_no"]): r["line"] for r in reports.tsv_rewrite(lz).collect()}
    assert lines == {
        (1, 1): "id\tfirst_name\tupdated_at",
        (1, 2): "1\tA q\t2/1/2023",
        (1, 3): "50\tb\t",
        (2, 1): "updated_at\tfirst_name\tid",
        (2, 2): "3/1/2023\tc\t51",
    }
    from landmerge.plans.appended import load_appended

    s = state(load_appended(lz, [1, 2]))
    assert len(s) == 10 and s[1]["first_name"] == "A q" and s[51]["first_name"] == "c"
    assert s[50]["updated_at"] is None


def test_tsv_rewrite_parses_records_once(spark):
    # Made-up files with odd records: blank, missing, short and long ones, and a tab in a header.
    files = {
        1: ("a.csv", ["id,name", "1,x,cut\toff", "", None, "2", "2"]),
        2: ("b.csv", ["id,name"]),
        3: ("c.csv", ['id,"na\tme"', "1,x"]),
        4: ("d.csv", []),
        5: ("e.tsv", ["id\tname", "1\tx"]),
    }
    lines = reports.tsv_rewrite(landing(spark, CONTACTS, files))
    found = sorted((r["file_id"], r["line_no"], r["line"]) for r in lines.collect())
    assert found == [(1, 1, "id\tname"), (1, 2, "1\tx"), (1, 5, "2\t"), (1, 6, "2\t"), (2, 1, "id\tname")]
    # The files to leave out are found in the stored lines.
    assert "transform(" not in lines._jdf.queryExecution().optimizedPlan().toString()
