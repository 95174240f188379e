"""Intermediate results as written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinerank.session import new_run_folder

ROW_GROUP_BYTES = 32 << 20


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder that all executors share, and read it from there.

    What follows neither computes it again nor depends on the executors that did. Written tables
    are much smaller than checkpoints of rows, and texts take a third less with zstd than with Spark's
    usual codec. Their row groups are small, since each task that writes or reads one holds it. The
    folder stays, as later results still read it.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.option("parquet.block.size", ROW_GROUP_BYTES).option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
