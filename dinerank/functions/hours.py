"""Splitting one opening-hours line into its day name and time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions with UNICODE_CHARACTER_CLASS, so \s covers every
# Unicode white-space character (U+202F, U+2009, tabs ...), like Python's str.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A colon followed by white space, or a run of two or more white-space characters.
_SEPARATOR = r"(?U):\s+|\s{2,}"


def split_hours_line(line: Column) -> tuple[Column, Column]:
    """(day_name, time_text) of one line, split once at the leftmost separator.

    A line without a separator keeps its original, unstripped text as the day
    name and gets '' as the time text.
    """
    stripped = F.regexp_replace(line, _EDGE_SPACE, "")
    parts = F.split(stripped, _SEPARATOR, 2)
    has_sep = F.size(parts) == 2
    day = F.when(has_sep, F.get(parts, 0)).otherwise(line)
    time_text = F.when(has_sep, F.get(parts, 1)).otherwise(F.lit(""))
    return day, time_text
