"""Find groups of nearly equal documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class, and classes are compared in three steps:

1. *Sketches.*  One hash function orders all shingles, and a class keeps its least ones.
   Inverted lists of the retained values tell how many of them other classes retained too.
   Similar sets have most in common, so a class with less than half goes no further.
2. *Candidates.*  The classes that are left list their rarest shingles, as many as one of
   them must share with any similar set.  Each list compares its members with one leader:
   the sketch of the union estimates the similarity, the full sets confirm it.
3. *The rest.*  Only classes of one list that are not connected yet can add anything.  Pairs
   of them are compared if their sizes and what is left of them after the shared shingle
   still allow the similarity.

A group of thousands of copies thus costs about one comparison per copy, not one per pair,
and no link that could connect two groups is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm.components import connected_components
from duosync.llm.rows import by_row, only
from duosync.llm.word_hashes import Powers, bytes_outside, runs, word_blocks
from duosync.session import cut_lineage
from duosync.sources.files import read_table

IN_WORD = bytes_outside((0x09, 0x0D), (0x20, 0x20))
MISSED_LINKS = 1e-6


def sketch_size(percent: int) -> int:
    """How many values to retain so that similar sets share half of them, but for one pair in a million.

    Each value of the union's sketch is shared with the probability of the similarity; this is
    the Chernoff bound for less than half being so.
    """
    t = percent / 100
    return math.ceil(math.log(MISSED_LINKS) / (0.5 * math.log(4 * t * (1 - t))))


def _shingle_sets(texts: pa.Array, words: int, powers: Powers) -> Iterator[np.ndarray]:
    """The distinct shingles of every text as rising hashes; texts of fewer words are one shingle."""
    for block in word_blocks(texts, IN_WORD, powers):
        hashes = runs(block.words, words) >> np.uint64(1)
        for first, last in zip(block.bounds[:-1], block.bounds[1:]):
            if last - first >= words:
                yield np.unique(hashes[first:last - words + 1])
            else:
                yield runs(block.words[first:last], last - first) >> np.uint64(1) if last > first else np.empty(0, np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64))


def _with_sets(docs: DataFrame, words: int, keep: int | None) -> DataFrame:
    """``doc_id, n_shingles, digest, shingles`` with the ``keep`` least shingles, or all; no digest without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            sizes, digests, kept = [], [], []
            for one in _shingle_sets(batch.column(1), words, powers):
                sizes.append(len(one))
                digests.append(blake2b(one.tobytes(), digest_size=16).digest() if len(one) else None)
                kept.append(one[:keep])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(kept)],
                ["doc_id", "n_shingles", "digest", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, digest binary, shingles array<long>")


def _possible_classes(sketches: DataFrame) -> DataFrame:
    """The classes of which others retained at least half the values."""
    values = sketches.select("class", F.size("shingles").alias("retained"), F.explode("shingles").alias("value"))
    common = values.groupBy("value").count().where("count > 1").select("value")
    return (values.join(common, "value").groupBy("class", "retained").count()
            .where(2 * F.col("count") >= F.col("retained")).select("class"))


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of which a set must share one with any similar set: ``value, class, n, at``.

    Shingles are ordered from rare to frequent; ``at`` says how many come before, those that no
    other set has included, which need no list.
    """
    values = sets.select("class", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    common = values.groupBy("value").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = F.col("n") - F.size("shared")
    must_share = F.ceil(F.col("n") * percent / 100)
    return (values.join(common, "value").groupBy("class", "n")
            .agg(F.array_sort(F.collect_list(F.struct("sets", "value"))).alias("shared"))
            .select("class", "n", own.alias("own"), (F.col("n") - must_share + 1 - own).cast("int").alias("listed"), "shared")
            .where("listed > 0")
            .select("class", "n", "own", F.posexplode(F.slice("shared", F.lit(1), F.col("listed"))))
            .select("col.value", "class", "n", (F.col("own") + F.col("pos")).alias("at")))


def _may_match(percent: int, mine: str, theirs: str) -> Column:
    """Whether the shared shingle and those after it could suffice for the similarity."""
    both = F.col(f"{mine}.n") + F.col(f"{theirs}.n")
    left = F.least(F.col(f"{mine}.n") - F.col(f"{mine}.at"), F.col(f"{theirs}.n") - F.col(f"{theirs}.at"))
    return (100 + percent) * left >= percent * both


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, keep: int | None) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, by the sketch of their union first if there are sketches."""
    def least(name: str) -> Column:
        return F.slice(name, 1, keep)

    shared, likely = F.size(F.array_intersect("of_a", "of_b")), F.lit(True)
    if keep:
        union = F.slice(F.array_sort(F.array_union(least("of_a"), least("of_b"))), 1, keep)
        likely = 2 * F.size(F.array_intersect(union, F.array_intersect(least("of_a"), least("of_b")))) >= F.size(union)
    return (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b")), "b")
            .where(likely)
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared))
            .select("a", "b"))


def _pairs(found: DataFrame, mine: str, theirs: str) -> DataFrame:
    return found.select(F.least(mine, theirs).alias("a"), F.greatest(mine, theirs).alias("b")).distinct()


def _connected_classes(sets: DataFrame, percent: int, keep: int | None) -> DataFrame:
    """``class, component`` of every class that is similar to another one."""
    listed = cut_lineage(_rare_shingles(sets, percent))
    member = F.struct("at", "n", "class")
    leaders = listed.groupBy("value").agg(F.min(member).alias("leader"), F.count(F.lit(1)).alias("members")).where("members > 1")
    led = (listed.alias("m").join(leaders, "value")
           .where((F.col("m.class") != F.col("leader.class")) & _may_match(percent, "m", "leader")))
    links = cut_lineage(_confirmed(_pairs(led, "m.class", "leader.class"), sets, percent, keep))
    groups = connected_components(links).select(F.col("node").alias("class"), "component")

    placed = cut_lineage(listed.join(groups, "class", "left").withColumn("component", F.coalesce("component", "class")))
    open_lists = (placed.groupBy("value")
                  .agg(F.min(F.struct("at", "n", "class", "component")).alias("leader"), F.min("n").alias("least_n"),
                       F.min("component").alias("first"), F.max("component").alias("last"))
                  .where(F.col("first") != F.col("last")).select("value", "leader", "least_n"))
    # One of two unconnected members is not connected to the leader either.
    apart = (placed.join(open_lists, "value").where(F.col("component") != F.col("leader.component"))
             .where((100 + percent) * (F.col("n") - F.col("at")) >= percent * (F.col("n") + F.col("least_n"))))
    met = (apart.alias("x").join(placed.alias("y"), F.col("x.value") == F.col("y.value"))
           .where((F.col("x.component") != F.col("y.component")) & _may_match(percent, "x", "y")))
    more = _confirmed(_pairs(met, "x.class", "y.class"), sets, percent, keep)
    return connected_components(groups.toDF("a", "b").union(more)).withColumnRenamed("node", "class")


def mark_near_duplicates(docs: DataFrame, words: int, percent: int, sketches: bool = True) -> DataFrame:
    """One row per document: the least ``doc_id`` that links of similar documents reach from it.

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent``
    of a hundred of their union.  Words are what ASCII white space separates, with A-Z in lower
    case; a text of fewer words is one shingle.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are not read.  A text that is null, empty or blank is linked with nothing.

    Sketches save most of the work and miss a link at the very limit with a chance below
    ``MISSED_LINKS``.  Without ``sketches``, and for limits outside 51 to 99, which they cannot
    serve, full sets are compared from the start and no link is missed.
    Returns ``doc_id, n_shingles, component_id, kept``; rows that repeat a document each get one.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent is 1 to 100")
    keep = sketch_size(percent) if sketches and 50 < percent < 100 else None
    read = cut_lineage(_with_sets(docs, words, keep))
    # Short numbers for the classes keep the lists small; the checkpoint makes them final.
    classes = cut_lineage(read.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                          .withColumn("class", F.monotonically_increasing_id()))
    sketched = read.select("digest", "doc_id", "shingles").join(classes, ["digest", "doc_id"]).select("class", "shingles")
    possible = cut_lineage(classes.join(_possible_classes(sketched), "class", "left_semi")) if keep else classes
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(possible.select("doc_id"), "doc_id", "left_semi")
    sets = cut_lineage(_with_sets(texts, words, None).join(possible.select("digest", "class"), "digest")
                       .select("class", "shingles").dropDuplicates(["class"]))

    groups = classes.join(_connected_classes(sets, percent, keep), "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = groups.join(first, "component").select("digest", "component_id")
    return (read.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``docs`` with its own columns, one document of each group of near duplicates.

    Each row is judged by its own text, also where several share a ``doc_id``; rows equal in both
    share their fate.  Texts without words, null ones included, all stay.
    """
    return only(docs, mark_near_duplicates(by_row(docs), words, percent).where("kept"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their three-word shingles."""
    return mark_near_duplicates(read_table(spark, root, "documents"), 3, 85)
