"""Pack documents into training sequences of a fixed length with little room wasted.

Best fit, largest piece first: a piece goes to the fullest open sequence that has room for
it and no conflict with it.  Two pieces conflict when they come from the same source or
are copies of each other, so that no sequence shows a model the same voice or text twice.
Open sequences are kept in the order of their room; each carries a bitmap of its sources
and one of its groups of copies, and the search steps on from the tightest sequence until
the bitmaps share no bit with the piece.

Documents are dealt by the hash of their id into batches of a bounded size, which are
packed independently: every batch mixes all sources, and only its last sequences stay open.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.sources.files import read_table

PIECES_PER_BATCH = 4096
SEQUENCE_LENGTH = 8192


def best_fit(sizes: Sequence[int], sources: Sequence[int], copies: Sequence[int], length: int) -> list[int]:
    """The sequence of each piece; ``sources`` and ``copies`` are bitmaps, 0 for pieces without conflict."""
    room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_copies: list[int] = []
    chosen = [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source, copy = sizes[piece], sources[piece], copies[piece]
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held_sources[room[at][1]] & source or held_copies[room[at][1]] & copy):
            at += 1
        if at < len(room):
            left, target = room.pop(at)
        else:
            left, target = length, len(held_sources)
            held_sources.append(0)
            held_copies.append(0)
        held_sources[target] |= source
        held_copies[target] |= copy
        if left > size:
            insort(room, (left - size, target))
        chosen[piece] = target
    return chosen


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; the others, and nulls, conflict with nothing."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)))
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def _pack_batch(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["doc_id", "piece"], ignore_index=True)
    # A source that occurs once cannot conflict, so both bitmaps need no more bits than there are repeats.
    target = pd.Series(best_fit(pieces["size"].tolist(), _bits(pieces["source"]), _bits(pieces["copies"]), length), dtype="int64")
    pieces["sequence_id"] = pieces["batch"] * (1 << 32) + target
    pieces["slot"] = pieces.groupby("sequence_id").cumcount()
    return pieces[["doc_id", "piece", "start_char", "n_chars", "sequence_id", "slot", "text_hash"]]


def pack_documents(docs: DataFrame, length: int = SEQUENCE_LENGTH, copies: Column | None = None) -> DataFrame:
    """Where each piece of each document goes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are not read.  ``copies``
    names a document's group of copies; by default documents of equal text form one.  A
    sequence has room for ``length`` characters, one of which ends each piece; a longer document
    is cut into pieces that fill sequences of their own and a rest.  Empty and null texts take
    one character.  A null source conflicts with nothing.  Rows that repeat a document are
    packed like other copies.  Returns ``doc_id, piece, start_char, n_chars, sequence_id, slot``;
    the pieces of a document join to its whole text.
    """
    return _packed(docs, length, copies).drop("text_hash")


def _packed(docs: DataFrame, length: int, copies: Column | None = None) -> DataFrame:
    """``pack_documents`` with a hash that tells texts of one ``doc_id`` apart."""
    most = length - 1
    n_chars = F.coalesce(F.char_length("text"), F.lit(0))
    pieces = (docs.select("doc_id", "source", n_chars.alias("all_chars"), F.xxhash64("text").alias("text_hash"),
                          (F.xxhash64("text") if copies is None else copies).alias("copies"))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("all_chars") / most) - 1).cast("int"))))
              .withColumn("start_char", F.col("piece") * most)
              .withColumn("n_chars", F.least(F.lit(most), F.col("all_chars") - F.col("start_char")))
              .withColumn("size", F.col("n_chars") + 1))
    total = docs.select(F.sum(F.greatest(F.lit(1), F.ceil(n_chars / most)))).first()[0] or 0
    batches = max(1, math.ceil(total / PIECES_PER_BATCH))
    return (pieces.withColumn("batch", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(batches)))
            .groupBy("batch").applyInPandas(
                lambda one: _pack_batch(one, length),
                "doc_id long, piece int, start_char int, n_chars int, sequence_id long, slot int, text_hash long"))


def packed_texts(docs: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of ``pack_documents`` with their part of the text, ready to be written as sequences.

    Every row of ``docs`` comes out once, in one or more pieces, also if rows repeat or share a
    ``doc_id``; a null text comes out empty.  An empty table gives no pieces.
    """
    texts = (docs.groupBy("doc_id", F.xxhash64("text").alias("text_hash"))
             .agg(F.coalesce(F.first("text"), F.lit("")).alias("text")))
    return (_packed(docs, length).join(texts, ["doc_id", "text_hash"]).drop("text_hash")
            .withColumn("text", F.substring("text", F.col("start_char") + 1, F.col("n_chars"))))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 8,192 characters."""
    return pack_documents(read_table(spark, root, "documents"))
