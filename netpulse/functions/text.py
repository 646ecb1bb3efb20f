"""Small text expressions shared by the ingest jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[-+]?[0-9]+$"
NUMBER_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def blank_to_null(text: Column) -> Column:
    s = strip(text)
    return F.when(s != "", s)


def utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))
