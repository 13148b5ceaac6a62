"""Keep typed tables up to date from CSV and TSV extracts, on Spark."""

from landmerge.spec import LoadError, TargetSpec

__all__ = ["LoadError", "TargetSpec"]
