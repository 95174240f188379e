"""Opening-hours splitting and the data-quality check semantics."""

import pytest
from pyspark.sql import functions as F

from dinerank.functions.hours import split_hours_line
from dinerank.operators import quality


@pytest.mark.parametrize(
    "line, day, time_text",
    [
        ("Monday: 11:00 AM - 9:00 PM", "Monday", "11:00 AM - 9:00 PM"),
        ("Tuesday: Closed", "Tuesday", "Closed"),
        ("Wednesday  Closed", "Wednesday", "Closed"),
        ("Open 24 hours", "Open 24 hours", ""),
        ("\tThursday: 7:00 AM – 8:30 PM ", "Thursday", "7:00 AM – 8:30 PM"),
        (" Sunday ", " Sunday ", ""),
        ("", "", ""),
    ],
)
def test_split_hours_line(spark, line, day, time_text):
    d, t = split_hours_line(F.col("line"))
    row = spark.createDataFrame([(line,)], "line string").select(d.alias("d"), t.alias("t")).first()
    assert (row["d"], row["t"]) == (day, time_text)


def test_unique_counts_repeated_non_null_values(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,), (None,), ("y",)], "k string")
    row = quality.repeated_values(df, "k").first()
    assert (row["repeated_values"], row["rows_involved"]) == (1, 2)


def test_accepted_values_ignore_null(spark):
    df = spark.createDataFrame([("INSERT",), ("DELETE",), (None,)], "change_type string")
    rows = quality.values_outside(df, "change_type", ["INSERT", "UPDATE"]).collect()
    assert [(r["value"], r["rows"]) for r in rows] == [("DELETE", 1)]


def test_null_counts_treat_empty_as_present(spark):
    df = spark.createDataFrame([("", []), (None, None)], "a string, b array<string>")
    rows = {r["column_name"]: (r["null_rows"], r["passed"]) for r in quality.null_counts(df).collect()}
    assert rows == {"a": (1, False), "b": (1, False)}
