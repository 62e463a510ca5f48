"""The trie of conversation prefixes: how many conversations share each opening, and what that saves.

A node stands for a distinct sequence of first turns.  Totals over the nodes below one come from a
rollup by depth bands, each about as high as the trie has bands:

1. Every node adds its own values to its ancestors within its band.
2. The root of every band, a node at its top, adds what it has to the band roots above it.
3. Band roots, now complete, add their totals to their ancestors in the next band up.

So a trie of any depth takes three rounds, and no node goes to more ancestors than about the
square root of the depth.

Turns are sorted across partitions; what a turn needs to know of those before it is kept up within
a partition, and carried over from earlier ones for the one conversation that a partition continues.
Neither a very long conversation nor one that very many others repeat ends up in a single task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duosync.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
IDS_PER_TEXT = 1000
NODE = ["depth", "a", "b"]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins; the end comes last."""
    new = np.ones(len(columns[0]) + 1, bool)
    new[1:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _along(rows: DataFrame, names: list[str], total, add: np.ufunc, undo: np.ufunc) -> DataFrame:
    """``rows`` with each named column replaced by its total so far in the conversation.

    ``rows`` are checkpointed in the order of their conversations and name their partition in ``part``.
    """
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = {r["part"]: [r[n] for n in names] for r in
               rows.groupBy("conv_id", "part").agg(*[total(n).alias(n) for n in names])
               .select("part", *[total(n).over(earlier).alias(n) for n in names]).where(F.col(names[0]).isNotNull())
               .collect()}  # at most one row for each partition

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, [0] * len(names)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            if current is None:
                held = carried.get(batch.column("part")[0].as_py(), held)
            elif current != ids[0]:
                held = [0] * len(names)
            current, edges = ids[-1], _runs(ids)
            for k, name in enumerate(names):
                value = batch.column(name).to_numpy()
                sums = np.concatenate([[0], add.accumulate(value)])
                value = undo(sums[1:], np.repeat(sums[edges[:-1]], np.diff(edges)))
                value[:edges[1]] = add(value[:edges[1]], held[k])
                held[k] = value[-1]
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(value))
            yield batch
    return rows.mapInArrow(step, rows.schema)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text, part``: the turns of each conversation numbered from 1.

    They are ordered by ``turn``, null first, and where that ties by role and text.  A null role or
    text counts as empty, and rows without a ``conv_id`` are left out.
    """
    rows = (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
            .orderBy("conv_id", "turn", "role", "text")
            .select("conv_id", F.lit(1).cast("long").alias("depth"), "role", "text", F.spark_partition_id().alias("part")))
    return _along(cut_lineage(rows), ["depth"], F.sum, np.add, np.subtract)


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, up_a, up_b, words`` for each conversation and each length of its prefix, 0 included.

    A prefix is named by its depth and 128 bits: those of its turns combined, each with its position.
    """
    own = [F.xxhash64("depth", "role", "text"), F.xxhash64(F.lit("b"), "text", "depth", "role")]
    rows = cut_lineage(numbered_turns(turns).select(
        "conv_id", "part", "depth", own[0].alias("a"), own[1].alias("b"), own[0].alias("own_a"), own[1].alias("own_b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")))
    named = _along(rows, ["a", "b"], F.bit_xor, np.bitwise_xor, np.bitwise_xor).select(
        "conv_id", *NODE, F.col("a").bitwiseXOR(F.col("own_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("up_b"), "words")
    zero = F.lit(0).cast("long")
    tops = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", *[zero.alias(c) for c in NODE], *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")], zero.alias("words"))
    return cut_lineage(named.union(tops))


def _added_up(found: DataFrame) -> DataFrame:
    """Totals per ancestor; the least conversation that adds to a node is its own."""
    return found.groupBy(*[F.col(f"up.{c}").alias(c) for c in NODE]).agg(
        F.min("own.conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _rolled_up(nodes: DataFrame, prefixes: DataFrame, height: int) -> DataFrame:
    """``leaves`` and ``saved`` of every node summed over itself and all nodes below it."""
    def band(side: str) -> Column:
        return F.floor(F.col(f"{side}.depth") / height)

    def to(ancestors: DataFrame, adding: DataFrame, where: Column) -> DataFrame:
        return _added_up(adding.alias("own").join(ancestors.alias("up"), (F.col("own.conv_id") == F.col("up.conv_id")) & where))

    path = prefixes.select("conv_id", *NODE)
    not_below = F.col("up.depth") <= F.col("own.depth")
    within = cut_lineage(to(path, nodes, (band("up") == band("own")) & not_below))
    is_root = F.col("depth") % height == 0
    complete = to(path.where(is_root), within.where(is_root), not_below)
    above = to(path, complete, band("up") == band("own") - 1)
    return within.unionByName(above).groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _texts_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined conversation ids of each node, in pieces that start with their first id."""
    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in (*NODE, "conv_id")]
        edges = np.union1d(_runs(*columns[:3]), np.arange(0, batch.num_rows, IDS_PER_TEXT))
        ids = columns[3].tolist()
        texts = [",".join(map(str, ids[i:j])) for i, j in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([*[pa.array(c[edges[:-1]]) for c in columns], pa.array(texts, pa.string())],
                                         [*NODE, "conv_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the joined pieces of each node, which follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield _digest_batch(done)
    if node:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [*NODE, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids in rising order."""
    node = ", ".join(f"{c} long" for c in NODE)
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("last.*", "conv_id")
    return (last.orderBy(*NODE, "conv_id").mapInArrow(_texts_of_ids, f"{node}, conv_id long, ids string")
            .repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(_digests, f"{node}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` needs ``conv_id, turn, role, text`` and is read as by ``numbered_turns``, so rows that
    repeat are turns of their own; other columns are not read.  ``conversations`` names in
    ``conv_id`` all conversations there are, for those without turns; by default those of ``turns``.

    ``conv_id`` is the least conversation that starts with the node's turns, ``parent_conv_id`` that
    of the node above, null for the root at ``depth`` 0.  ``n_convs`` conversations start this way,
    ``n_children`` ways lead on, and ``n_leaves`` nodes below, or the node itself, lead no further.
    ``saved_tokens`` are the words that need not be read again when each shared turn from here on is
    read once.  ``ends_sha256`` digests the comma-joined ids of the conversations that end here.
    Without conversations there is no node.
    """
    prefixes = _prefixes(turns, turns if conversations is None else conversations)
    nodes = cut_lineage(prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("up_a").alias("up_a"),
        F.first("up_b").alias("up_b"), ((F.count(F.lit(1)) - 1) * F.first("words")).alias("saved")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                        .withColumn("leaves", (F.col("n_children") == 0).cast("long")))
    height = math.ceil(math.sqrt((nodes.agg(F.max("depth")).first()[0] or 0) + 1))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    facts = nodes.join(_rolled_up(nodes, prefixes, height), NODE).join(_ends(prefixes), NODE, "left")
    return facts.join(parents, ["depth", "up_a", "up_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
