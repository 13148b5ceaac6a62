"""Target table description and load errors.

A target is described by rows of a column-spec table (``target_columns``):
one row per column with its position, type, length limit, nullability and
the key and version flags, and if it has a column ``default_value`` also the
value that new rows get where an extract lacks the column.  The spec is a handful of rows per table, so it
is read once on the driver and turned into column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landmerge.functions import text

#: Column of typed rows that names the columns whose text did not convert.
UNCONVERTED = "unconverted"


class LoadError(Exception):
    """A load was refused; the target was left as it was."""

    def __init__(self, message: str, problems: list[str] | None = None):
        super().__init__(message)
        self.problems = list(problems or [])


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    position: int
    data_type: str
    max_length: int | None
    nullable: bool
    is_key: bool
    is_version: bool
    default: str | None = None

    def spark_type(self) -> T.DataType:
        name = self.data_type.lower()
        dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
        if dec:
            return T.DecimalType(int(dec.group(1)), int(dec.group(2)))
        return {
            "bigint": T.LongType(),
            "int": T.IntegerType(),
            "integer": T.IntegerType(),
            "date": T.DateType(),
            "double": T.DoubleType(),
            "float": T.FloatType(),
            "boolean": T.BooleanType(),
            "timestamp": T.TimestampType(),
        }.get(name, T.StringType())

    def converted(self, value: Column) -> Column:
        """A text as a value of the column's type; null where it does not convert."""
        kind = self.spark_type()
        if isinstance(kind, T.StringType):
            return value
        if isinstance(kind, T.BooleanType):
            return text.parse_flag(value)
        if isinstance(kind, T.TimestampType):
            return text.parse_moment(value)
        if isinstance(kind, T.DateType):
            return text.parse_version(value)
        return text.parse_number(value, kind.simpleString())

    def default_value(self) -> Column:
        """What a new row gets where the extract lacks the column."""
        return self.converted(F.lit(self.default)).cast(self.spark_type())


@dataclass(frozen=True)
class TargetSpec:
    """Columns of one target table, in position order."""

    table: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> str:
        return next(c.name for c in self.columns if c.is_key)

    @property
    def version(self) -> str:
        return next(c.name for c in self.columns if c.is_version)

    @property
    def payload(self) -> list[str]:
        """Columns other than the key, in position order (version included)."""
        return [c.name for c in self.columns if not c.is_key]

    @property
    def text_columns(self) -> list[ColumnSpec]:
        return [c for c in self.columns if not c.is_key and not c.is_version]

    @property
    def typed_columns(self) -> list[ColumnSpec]:
        """Columns other than key and version whose texts have to be converted."""
        return [c for c in self.text_columns if not isinstance(c.spark_type(), T.StringType)]

    def column(self, name: str) -> ColumnSpec:
        lowered = name.lower()
        return next(c for c in self.columns if c.name.lower() == lowered)

    def fits(self) -> Column:
        """True when every value has its column's type and none is too long."""
        return self.short_enough() & (F.size(UNCONVERTED) == 0)

    def short_enough(self) -> Column:
        """True when no text value is longer than its column's limit."""
        checks = [
            F.coalesce(F.char_length(F.col(c.name)) <= c.max_length, F.lit(True))
            for c in self.text_columns
            if c.max_length is not None and c not in self.typed_columns
        ]
        out = F.lit(True)
        for check in checks:
            out = out & check
        return out


def read_spec(target_columns: DataFrame, table: str) -> TargetSpec:
    """Read the column spec of ``table``; raises when the table has none."""
    rows = (
        target_columns.where(F.col("table_name") == table)
        .dropDuplicates(["table_name", "column_name"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise LoadError(f"target table {table!r} does not exist", ["unknown_target"])
    cols = tuple(
        ColumnSpec(
            name=r["column_name"],
            position=int(r["position"]),
            data_type=r["data_type"],
            max_length=r["max_length"],
            nullable=bool(r["nullable"]),
            is_key=bool(r["is_key"]),
            is_version=bool(r["is_version"]),
            default=r["default_value"] if "default_value" in target_columns.columns else None,
        )
        for r in rows
    )
    return TargetSpec(table=table, columns=cols)
