"""Arrival-order replay against a brute-force sequential load."""

import os
import re

from helpers import d, landing
from landmerge.plans import merges
from test_load import CONTACTS


def brute_force(spark, lz):
    order = [r["file_id"] for r in lz.tables.landed_files.orderBy("landed_at", "path", "file_id").collect()]
    state = spark.createDataFrame(lz.target.collect(), lz.target.schema)
    outcomes = {}
    for fid in order:
        cur = lz.with_target(state)
        ok = cur.outcome_of(fid)["succeeded"]
        outcomes[fid] = bool(ok)
        if ok:
            state = spark.createDataFrame(merges.loaded_state(cur, fid).collect(), state.schema)
    return outcomes, sorted(map(tuple, state.collect()))


def test_records_are_parsed_by_code_that_the_jvm_compiles(spark, capsys):
    lz = landing(spark, CONTACTS, {1: ("a.csv", ["id,updated_at,first_name", "50,2/1/2023,new"])})
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        lz.typed.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert 0 < max(sizes) < 8000  # beyond that the JVM interprets a method


def test_part_of_a_landing_zone_keeps_the_headers_that_were_found(spark):
    files = {i: (f"{i}.csv", ["id,firstname,updated_at", f"{i},new,2/1/2023"]) for i in (1, 2)}
    lz = landing(spark, CONTACTS, files).widened(["phone"], 20)  # accepts respelled names
    for part in (lz.only([2]), lz.only(spark.createDataFrame([(2,)], "file_id BIGINT"))):
        assert [(r["file_id"], r["pos_first_name"]) for r in part.headers.collect()] == [(2, 2)]
