"""Telling rows apart where a ``doc_id`` may stand for several texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """One number for each pair of ``doc_id`` and text."""
    return F.xxhash64("doc_id", "text")


def by_row(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the number of the row as its ``doc_id``, for operators that decide by document."""
    return docs.select(row_key().alias("doc_id"), "text")


def only(docs: DataFrame, decided: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs``, with their own columns, whose number is a ``doc_id`` of ``decided``, or is none with ``left_anti``."""
    return docs.join(decided.select(F.col("doc_id").alias("row key")), row_key() == F.col("row key"), how)
