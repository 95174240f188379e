"""Expressions over the nine tracked listing fields: images, digests and equality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinerank.config import TRACKED_FIELDS

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def tracked_struct(prefix: str = "") -> Column:
    """The tracked fields as one struct with keys in sorted order."""
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in sorted(TRACKED_FIELDS)])


def image_json(prefix: str = "") -> Column:
    """JSON object of the tracked fields: sorted keys, arrays as arrays, NULL as null."""
    return F.to_json(tracked_struct(prefix), _JSON_OPTIONS)


def fingerprint(prefix: str = "") -> Column:
    """32-hex digest of the typed tracked values.

    The JSON text is injective over the typed values: NULL and '' differ,
    numbers are written from their typed value (4 and 4.0 give the same double),
    arrays keep their order and strings are escaped, so equal digests mean
    equal tracked values.
    """
    return F.md5(image_json(prefix))


def tracked_equal(left: str, right: str) -> Column:
    """True when all nine tracked fields agree, NULL equal to NULL."""
    return reduce(
        lambda acc, f: acc & F.col(f"{left}{f}").eqNullSafe(F.col(f"{right}{f}")),
        TRACKED_FIELDS[1:],
        F.col(f"{left}{TRACKED_FIELDS[0]}").eqNullSafe(F.col(f"{right}{TRACKED_FIELDS[0]}")),
    )


def differing_fields(left: str, right: str) -> Column:
    """Sorted names of the tracked fields that differ between two column prefixes."""
    return F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"{left}{f}").eqNullSafe(F.col(f"{right}{f}")), F.lit(f))
                for f in sorted(TRACKED_FIELDS)
            ]
        )
    )
