"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: Column) -> Column:
    """Whether text that is valid as the value of an object's key is also valid as an array's only element.

    Spark's JSON functions stop at the end of a value and ignore what follows. After a value, an
    object allows only a brace or another key, and an array only a bracket or another value. So text
    that passes as both is one value with nothing after it.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
