"""Split a corpus into shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in the order of their hash and cut into consecutive shards.
The cuts are the best there are: a binary search finds the smallest capacity with which
greedy filling needs no more shards than asked for.

The driver never sees all groups.  It searches over a histogram of the hash range with a
fixed number of cells, then has Spark divide only those cells in which a cut can fall,
until every such cell is a single group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from duosync.session import cut_lineage
from duosync.sources.files import read_table

HASH_BITS, STEP_BITS = 63, 10
SLOT_BUCKETS = 4096


class Cell(NamedTuple):
    """Groups whose hash starts alike: those from ``start`` up to the next cell."""

    start: int
    shift: int
    size: int
    whole: bool


def _fill(ends: np.ndarray, whole: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Where greedy filling ends each shard, in bytes from the start; None if some bytes are left.

    Cells that are not whole may be cut anywhere.
    """
    cuts, done = [], 0
    for _ in range(shards):
        reach = done + capacity
        cell = int(np.searchsorted(ends, reach, "right"))
        if cell == len(ends):
            return [*cuts, int(ends[-1]) if len(ends) else 0]
        start = int(ends[cell - 1]) if cell else 0
        done = max(done, start) if whole[cell] else reach
        cuts.append(done)
    return None


def _least_capacity(ends: np.ndarray, whole: np.ndarray, shards: int) -> int:
    low, high = 0, int(ends[-1]) if len(ends) else 0
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, whole, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _cells(groups: DataFrame, shift: int, inside: list[int] | None) -> list[Cell]:
    """The histogram of the hash range in cells of 2^shift values, or of the cells ``inside`` one step wider."""
    if inside is not None:
        groups = groups.where(F.shiftright("place", shift + STEP_BITS).isin(inside))
    found = groups.groupBy(F.shiftright("place", shift).alias("cell")).agg(F.sum("size"), F.count(F.lit(1))).collect()
    return [Cell(cell << shift, shift, size, n == 1) for cell, size, n in found]


def balanced_boundaries(groups: DataFrame, shards: int) -> list[int]:
    """The hash values at which shards 1, 2, ... begin, for ``groups`` of ``place`` (distinct) and ``size``."""
    cells = sorted(_cells(groups, HASH_BITS - STEP_BITS, None))
    while True:
        ends = np.cumsum([c.size for c in cells], dtype=np.int64)
        whole, solid = np.array([c.whole for c in cells], bool), np.ones(len(cells), bool)
        least, enough = _least_capacity(ends, whole, shards), _least_capacity(ends, solid, shards)
        cuts = _fill(ends, solid, enough, shards) or []
        if least == enough:
            starts = [c.start for c in cells] + [1 << HASH_BITS]
            begins = [starts[int(np.searchsorted(ends, cut, "right"))] for cut in cuts[:-1]]
            return begins + [1 << HASH_BITS] * (shards - 1 - len(begins))
        # The k-th cut of the best capacity lies between these two, whatever the capacity is.
        furthest = _fill(ends, whole, enough, shards) or []
        nearest, done = [], 0
        for _ in furthest:
            cell = int(np.searchsorted(ends, done + least, "right"))
            done = max(done, int(ends[cell - 1]) if cell else 0)
            nearest.append(done)
        open_cells = {i for low, high in zip(nearest, furthest)
                      for i in range(int(np.searchsorted(ends, low, "right")), min(len(ends), int(np.searchsorted(ends, high, "right")) + 1))
                      if not whole[i]}
        finer = []
        for shift in {cells[i].shift for i in open_cells}:
            asked = [cells[i].start >> shift for i in open_cells if cells[i].shift == shift]
            finer += _cells(groups, max(0, shift - STEP_BITS), asked)
        cells = sorted([c for i, c in enumerate(cells) if i not in open_cells] + finer)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every document with its shard and its place in it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A document's size is
    the number of its UTF-8 bytes plus one, so that empty and null texts count too.  Documents
    of equal text share a shard; the largest shard is as small as that allows.  ``slot`` counts
    from 0 without gaps in each shard, in an order that mixes the corpus.  With fewer distinct
    texts than shards, the last shards stay empty.
    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("place"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_BUCKETS)).alias("bucket")))
    groups = cut_lineage(rows.groupBy("place").agg(F.sum("size").alias("size")))
    shard = F.lit(0)
    for begin in balanced_boundaries(groups, shards):
        # 2^63 stands for a shard that stays empty, and no hash reaches it.
        shard = shard + (F.col("place") >= F.lit(begin)).cast("int") if begin < 1 << HASH_BITS else shard
    rows = rows.withColumn("shard", shard)
    # At most shards x SLOT_BUCKETS rows, however large the corpus is.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "bucket").count()
               .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "place")
    return (rows.withColumn("slot", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("slot") + F.col("offset")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in eight shards of nearly equal bytes."""
    return shard_documents(read_table(spark, root, "documents"), 8)
