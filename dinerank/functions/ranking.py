"""Global positions without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.session import shared_folder

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ``order`` (keys assumed unique).

    A window without PARTITION BY would sort every row in one task. Instead the
    rows are range-partitioned on the order, sorted inside each range and
    checkpointed, so partition numbers and in-partition row numbers are fixed.
    Each row's position is its row number in its range plus the sizes of the
    ranges before it (one small row per range).
    """
    spark = df.sparkSession
    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_mid", 33).alias("_range"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    )
    sizes = ids.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
    )
    return (
        ids.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
        .drop("_range", "_local", "_offset", "_mid")
    )
