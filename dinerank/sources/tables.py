"""Typed access to the Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dinerank import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    The schema is explicit, so Spark neither samples files nor merges schemas,
    and filters and column selections reach the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty frame standing in for a table that has never been written."""
    return spark.createDataFrame([], schemas.TABLES[name])
