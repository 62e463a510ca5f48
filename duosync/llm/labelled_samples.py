"""Bounded samples of labelled rows, on which the text classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """The third of all documents whose labels no classifier sees, for measuring it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def sample_per_label(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, or all where there are fewer; rows without a label are left out.

    A row is taken by the hash of its ``doc_id`` alone, so the sample is the same in every run.
    There are few labels, hence their counts are sent to all tasks and no other row moves.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("in_all"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 33) / F.lit(float(1 << 31))
    return rows.join(F.broadcast(counts), label).where(draw * F.col("in_all") < size).drop("in_all")
