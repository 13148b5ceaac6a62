"""Column expressions for the text side of a load.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation and runs on the
executors next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: any run of quoted segments ("..." with "" for a quote),
# plain characters other than comma and quote, or a stray quote.  Every
# match starts with the comma that precedes the field, so the record is
# prefixed with one comma before matching.  Possessive quantifiers keep
# the match linear in the record length.
CSV_FIELD_PATTERN = r',((?:"(?:[^"]|"")*+"|[^,"]++|")*+)'

# A field that is one quoted segment from start to end.
QUOTED_FIELD_PATTERN = r'\A"(?:[^"]|"")*+"\z'

# Characters a header name keeps when it is cleaned.
NAME_DELETE_PATTERN = r"[^A-Za-z0-9_]"

BOM = "\ufeff"


def strip_bom(line: Column) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def csv_tokens(line: Column) -> Column:
    """Split a CSV record into raw tokens on commas outside double quotes.

    Tokens keep their quoting; use :func:`csv_unquote` for the value.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    # Most records have no quotes, and splitting on every comma takes a fraction of the time.
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def csv_unquote(token: Column) -> Column:
    """Value of one CSV token: enclosing quotes removed and ``""`` read as ``"``.

    Tokens that are not one quoted segment are returned as they are.
    """
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(
        token.rlike(QUOTED_FIELD_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(token)


def tsv_tokens(line: Column) -> Column:
    """Split a TSV record on every tab; quotes are ordinary characters."""
    return F.split(line, "\t", -1)


def delete_quotes(value: Column) -> Column:
    """Delete every double-quote character; an emptied value becomes null."""
    return F.nullif(F.translate(value, '"', ""), F.lit(""))


def empty_to_null(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def clean_name(name: Column) -> Column:
    """Keep only ASCII letters, digits and underscores of a header name."""
    return F.regexp_replace(name, NAME_DELETE_PATTERN, "")


def is_numeric_key(key: Column) -> Column:
    """True when the key text is null or made only of ASCII digits.

    Testing for any non-digit (instead of anchoring ``^[0-9]+$``) also
    refuses a trailing line break, which ``$`` would let through.
    """
    return key.isNull() | ~key.rlike("[^0-9]")


def key_to_bigint(key: Column) -> Column:
    """Digits read as a 64-bit integer; null when absent or out of range."""
    return key.try_cast("bigint")


# Accepted version texts.  Month-first dates with /, - or . (one separator
# used twice), ISO dates, and compact yyyyMMdd; each may carry a 24-hour
# time after one space, which is dropped.
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
_MF = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2"

# Each rule turns one accepted form into an ISO date.  Two-digit years
# 00-49 are read as 20yy and 50-99 as 19yy.  The most common form comes first.
VERSION_RULES = [
    (_MF + r"([0-9]{4})" + _TIME + r"\z", "$4-$1-$3"),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + r"\z", "$1-$2-$3"),
    (_MF + r"([0-4][0-9])" + _TIME + r"\z", "20$4-$1-$3"),
    (_MF + r"([5-9][0-9])" + _TIME + r"\z", "19$4-$1-$3"),
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})" + _TIME + r"\z", "$1-$2-$3"),
]


def parse_version(text: Column) -> Column:
    """Version text to DATE, month first; null when absent or not accepted.

    Surrounding spaces are ignored.  A date that does not exist (February
    30, month 13) is not accepted.
    """
    norm = F.trim(text)
    # A text is rewritten by the one rule that it matches; the others are not tried.
    iso = [F.when(norm.rlike(pattern), F.regexp_replace(norm, pattern, form)) for pattern, form in VERSION_RULES]
    return F.coalesce(*iso).try_cast("date")


_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_CLOCK = r" ([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]+)?)\z"

# Accepted points in time, always read as UTC: month first, or ISO with a space or a T.
MOMENT_RULES = [
    (r"\A([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})" + _CLOCK, "#$4-$1-$3 $5Z"),
    (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)Z?\z", "#$1-$2-$3 $4Z"),
]


def parse_moment(text: Column) -> Column:
    """Text to TIMESTAMP; null when absent or not accepted.  A date alone is its first moment."""
    norm = F.trim(text)
    for pattern, replacement in MOMENT_RULES:
        norm = F.regexp_replace(norm, pattern, replacement)
    day = F.concat(F.date_format(parse_version(text), "yyyy-MM-dd"), F.lit(" 00:00:00Z"))
    dated = parse_version(text).isNotNull() & ~F.trim(text).contains(":")
    return F.when(norm.startswith("#"), F.substring(norm, 2, 64).try_cast("timestamp")).when(dated, day.try_cast("timestamp"))


def parse_flag(text: Column) -> Column:
    """``true`` or ``1`` and ``false`` or ``0``, in any letter case, to BOOLEAN; null otherwise."""
    word = F.lower(F.trim(text))
    return F.when(word.isin("true", "1"), F.lit(True)).when(word.isin("false", "0"), F.lit(False))


def parse_number(text: Column, data_type: str) -> Column:
    """Decimal digits with sign, point and exponent to a number; null when not accepted or out of range."""
    number = F.when(F.trim(text).rlike(_NUMBER), F.trim(text).try_cast(data_type))
    return F.when(F.abs(number) < float("inf"), number) if data_type in ("double", "float") else number


def char_length(value: Column) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts characters)."""
    return F.char_length(value)
