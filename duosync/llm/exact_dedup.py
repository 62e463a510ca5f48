"""Exact deduplication against a history of documents already held.

Every document is reduced to the SHA-256 digest of its text.  The distinct digests
of the history are stored under a minimal perfect hash: n digests fill n slots, and a
slot holds the whole digest, the document that stays and how often the text occurred.
A new document is looked up in its one possible slot and compared byte by byte; texts
the history does not have are grouped among themselves.

Copies are counted before any row moves, so a text that a third of all documents share
costs one row per task, and the tables are built in buckets of distinct digests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm.word_hashes import mixed
from duosync.sources.files import read_table

DIGESTS_PER_BUCKET = 50_000


class PerfectHash:
    """A minimal perfect hash over distinct digests, given as rows of four 64-bit numbers.

    Each level puts the digests that are left into twice as many places; those alone in
    theirs stay there, the others go on to the next level.  A digest's slot is the number
    of taken places before its own.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = digests, 0
        while len(left):
            at = self._place(left, len(self.levels), 2 * len(left))
            taken = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append((taken, before + np.cumsum(taken) - 1))
            before += int(taken.sum())
            left = left[~taken[at]]

    @staticmethod
    def _place(digests: np.ndarray, level: int, places: int) -> np.ndarray:
        return (mixed(digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))) % np.uint64(places)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The only slot each digest could have; -1 where no level has its place taken."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for level, (taken, slot) in enumerate(self.levels):
            at = self._place(digests[left], level, len(taken))
            hit = taken[at]
            found[left[hit]] = slot[at[hit]]
            left = left[~hit]
        return found


def _as_numbers(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _merge_bucket(groups: pd.DataFrame) -> pd.DataFrame:
    """Winner and size of each text of one bucket, from its history and its new documents."""
    held, new = groups[groups["old"]], groups[~groups["old"]]
    keys, asked = _as_numbers(held["digest"]), _as_numbers(new["digest"])
    table = PerfectHash(keys)
    order = np.empty(len(held), np.int64)
    order[table.slots(keys)] = np.arange(len(held))
    digest, numbers = held["digest"].to_numpy()[order], keys[order]
    winner, size = held["keep_id"].to_numpy()[order], held["group_size"].to_numpy()[order]

    slot = table.slots(asked)
    known = slot >= 0
    known[known] = (numbers[slot[known]] == asked[known]).all(axis=1)
    at, found, fresh = slot[known], new[known], new[~known]
    winner[at] = np.maximum(winner[at], found["keep_id"].to_numpy())
    size[at] += found["group_size"].to_numpy()
    return pd.concat([pd.DataFrame({"digest": digest, "keep_id": winner, "group_size": size}),
                      fresh[["digest", "keep_id", "group_size"]]])


def mark_repeats(docs: DataFrame, in_history: Column) -> DataFrame:
    """One row per document: which document of its text stays, and whether it is this one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  ``in_history`` says
    which rows belong to the history; the result does not depend on it.  Texts are equal when
    their bytes are; a null text equals an empty one.  The largest ``doc_id`` of a text stays.
    Rows that repeat both ``doc_id`` and text are one document and share one decision.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; no rows for an empty table.
    """
    rows = docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                       F.coalesce(in_history, F.lit(False)).alias("old"))
    buckets = max(1, math.ceil(docs.count() / DIGESTS_PER_BUCKET))
    groups = (rows.groupBy("digest", "old")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .groupBy(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"))
              .applyInPandas(lambda one: _merge_bucket(one), "digest binary, keep_id long, group_size long"))
    return (rows.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_repeats(docs: DataFrame, in_history: Column) -> DataFrame:
    """``docs`` with its own columns, one row for each distinct text: one of the largest ``doc_id``.

    Rows that repeat a document are copies like others, and a null text is one with an empty one.
    Texts that share a ``doc_id`` all stay.  An empty table stays empty.
    """
    kept = mark_repeats(docs, in_history).where("kept").select(
        F.col("doc_id").alias("kept id"), F.col("text_sha256").alias("kept text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (docs.join(kept, (F.col("doc_id") == F.col("kept id")) & (digest == F.col("kept text")), "left_semi")
            .withColumn("kept text", digest).dropDuplicates(["kept text"]).drop("kept text"))


def half_of_ids() -> Column:
    """Half of all documents, taken as the history where a table has no record of its own."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each distinct text of ``documents`` stays."""
    return mark_repeats(read_table(spark, root, "documents"), half_of_ids())
