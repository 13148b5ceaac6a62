"""Column expressions on small rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landmerge.functions import text


def one(spark, expr, values, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_csv_tokens_split_outside_quotes(spark):
    rows = ["a,,b", ",a", "a,", '"x,y",z', '"a""b",c', '"multi\nline",2', ' 7 ,"",x', "solo"]
    got = one(spark, text.csv_tokens, rows)
    assert got == [
        ["a", "", "b"],
        ["", "a"],
        ["a", ""],
        ['"x,y"', "z"],
        ['"a""b"', "c"],
        ['"multi\nline"', "2"],
        [" 7 ", '""', "x"],
        ["solo"],
    ]


def test_csv_tokens_without_quotes_keep_line_breaks_and_empty_ends(spark):
    assert one(spark, text.csv_tokens, ["a\nb,,", "", ",", None]) == [["a\nb", "", ""], [""], ["", ""], None]


def test_csv_unquote(spark):
    got = one(spark, text.csv_unquote, ['"a""b"', '""', "plain", 'in"side', '"x,y"'])
    assert got == ['a"b', "", "plain", 'in"side', "x,y"]


def test_delete_quotes_and_empty(spark):
    assert one(spark, text.delete_quotes, ['"i""v,y"', '""', "ok", None]) == ["iv,y", None, "ok", None]


def test_numeric_key_filter(spark):
    vals = ["007", "12", None, "x123", "-5", "12.0", " 7", "7 ", "N/A", "#12", "1e5", "12a", "7\n", "١٢"]
    got = one(spark, text.is_numeric_key, vals)
    assert got == [True, True, True] + [False] * 11


def test_key_cast_and_overflow(spark):
    vals = ["0000405", "9223372036854775807", "9223372036854775808", "00000000000000000000001"]
    assert one(spark, text.key_to_bigint, vals) == [405, 9223372036854775807, None, 1]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("3/4/2023", dt.date(2023, 3, 4)),
        ("03/04/2023", dt.date(2023, 3, 4)),
        ("3-4-2023", dt.date(2023, 3, 4)),
        ("3.4.2023", dt.date(2023, 3, 4)),
        ("3/4/23", dt.date(2023, 3, 4)),
        ("3/4/49", dt.date(2049, 3, 4)),
        ("3/4/50", dt.date(1950, 3, 4)),
        ("2023-01-10", dt.date(2023, 1, 10)),
        ("20230110", dt.date(2023, 1, 10)),
        ("2023-01-10 18:30:00", dt.date(2023, 1, 10)),
        ("3/4/2023 10:11", dt.date(2023, 3, 4)),
        ("3/4/2023 7:05:09.123", dt.date(2023, 3, 4)),
        ("  2/29/2024  ", dt.date(2024, 2, 29)),
        ("2/30/2026", None),
        ("13/4/2026", None),
        ("March 4 2026", None),
        ("TBD", None),
        ("3/4-2023", None),
        ("3/4/2023 25:00", None),
        ("3/4/2023\n", None),
        ("#2023-3-4", None),
    ],
)
def test_parse_version(spark, raw, expected):
    assert one(spark, text.parse_version, [raw]) == [expected]


def test_clean_name(spark):
    got = one(spark, text.clean_name, ["First Name", "E-mail", "﻿id", "préféré", "Updated At", "a_1"])
    assert got == ["FirstName", "Email", "id", "prfr", "UpdatedAt", "a_1"]
