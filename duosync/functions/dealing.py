"""Partitions of like size, whatever the files that the rows come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 4096


def dealt_out(df: DataFrame) -> DataFrame:
    """The same rows, dealt out over the shuffle partitions one after the other.

    A well compressed file gives one task tens of millions of narrow rows.  Where nearly all of them
    are groups of their own, the partial step of a grouping then holds them all in memory.  Rows that
    are equal go to all partitions, so each still sums up its share of a large group.
    """
    return (df.withColumn("__slice", F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)))
            .repartition("__slice").drop("__slice"))
