"""Find benchmark passages in a corpus by winnowing.

A passage counts once 13 consecutive words of a benchmark item, or a whole shorter item,
stand in a document.  Hashing every run of 13 words of every document would be wasteful, so
both sides keep fingerprints only: of the nine runs of five words in each window of 13, the
one with the least hash.  The same 13 words choose the same run wherever they stand, hence
no shared window is missed.  A fingerprint carries the hashes of the eight words on either
side of its run; where a document and an item meet in one, these say how far the shared
words reach, and the document words of every window they cover are hit.

Documents far outnumber benchmark items.  A bitmap of a fixed size over the items'
fingerprint hashes goes to the tasks that read the documents, and only fingerprints that
pass it enter the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.llm.rows import by_row, only
from duosync.llm.word_hashes import Powers, bytes_outside, runs, word_blocks
from duosync.session import cut_lineage
from duosync.sources.files import read_table

WINDOW, RUN = 13, 5
BESIDE = WINDOW - RUN
FILTER_BITS = 25
IN_WORD = bytes_outside((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
IN_WORD[ord("A"):ord("Z") + 1] = True
_PRINT = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("length", pa.int32()),
                    ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])


def _least_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the runs of five words begin that are the least of some window of 13, in each text."""
    hashes = runs(words, RUN)
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, BESIDE + 1)
    chosen = np.arange(len(windows)) + windows.argmin(axis=1)
    inside = np.zeros(len(words) + 1, bool)
    # Windows that begin in the last 12 words of a text reach into the next one.
    lengths = np.diff(bounds)
    for back in range(1, WINDOW):
        inside[bounds[1:][lengths >= back] - back] = True
    return np.unique(chosen[~inside[:len(windows)]])


def _short_runs(words: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` words begin that stay inside their text."""
    starts = np.arange(max(0, len(words) - length + 1))
    return starts[starts + length <= bounds[np.searchsorted(bounds, starts, "right")]]


def _fingerprints(texts: pa.Array, powers: Powers, lengths: list[int] | None, allowed: np.ndarray | None) -> pa.StructArray:
    """Word count and fingerprints of every text.

    ``lengths`` are those of the short items to look for; None takes texts as items, so that one
    of fewer than 13 words is a single run.  ``allowed`` is the bitmap a hash must pass.
    """
    n_words, counts, columns = [], [], [[], [], [], [], []]
    for block in word_blocks(texts, IN_WORD, powers):
        words, bounds = block.words, block.bounds
        sizes = np.diff(bounds)
        found = [(RUN, _least_runs(words, bounds))]
        for length in range(1, WINDOW) if lengths is None else lengths:
            at = bounds[:-1][sizes == length] if lengths is None else _short_runs(words, bounds, length)
            found.append((-length, at))
        hashes, starts, kinds = [], [], []
        for kind, at in found:
            if len(at):
                value = runs(words, abs(kind))[at] + np.uint64(kind < 0)
                passed = np.ones(len(at), bool) if allowed is None else _passes(allowed, value)
                hashes.append(value[passed])
                starts.append(at[passed])
                kinds.append(np.full(int(passed.sum()), abs(kind) if kind < 0 else WINDOW, np.int32))
        n_words.append(sizes)
        if not hashes:
            counts.append(np.zeros(len(sizes), np.int64))
            continue
        value, at, kind = np.concatenate(hashes), np.concatenate(starts), np.concatenate(kinds)
        order = np.argsort(at, kind="stable")
        value, at, kind = value[order], at[order], kind[order]
        text = np.searchsorted(bounds, at, "right") - 1
        counts.append(np.bincount(text, minlength=len(sizes)))
        columns[0].append(value.view(np.int64))
        columns[1].append((at - bounds[text]).astype(np.int32))
        columns[2].append(kind)
        # Hash 0 stands where the text has no word; the sides of short items are not needed.
        around = np.concatenate([np.zeros(BESIDE, np.uint64), words, np.zeros(WINDOW, np.uint64)])
        steps = np.arange(BESIDE)
        for side, away in ((3, at[:, None] - 1 - steps), (4, at[:, None] + RUN + steps)):
            outside = (away < bounds[text][:, None]) | (away >= bounds[text + 1][:, None])
            columns[side].append(np.where(outside, np.uint64(0), around[away + BESIDE]).view(np.int64).ravel())
    flat = [np.concatenate(c) if c else np.empty(0, np.int64 if i not in (1, 2) else np.int32) for i, c in enumerate(columns)]
    sides = [pa.ListArray.from_arrays(np.arange(0, len(flat[0]) * BESIDE + 1, BESIDE, np.int32), flat[i]) for i in (3, 4)]
    prints = pa.StructArray.from_arrays([pa.array(flat[0]), pa.array(flat[1]), pa.array(flat[2]), *sides], fields=list(_PRINT))
    ends = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
    return pa.array(np.concatenate([[], *n_words]).astype(np.int64)), pa.ListArray.from_arrays(ends, prints)


def _passes(allowed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
    return (allowed[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _fingerprint_table(table: DataFrame, key: str, lengths: list[int] | None, allowed) -> DataFrame:
    """``table`` as ``key, n_words, prints``; ``allowed`` is a broadcast bitmap or None."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        bits = None if allowed is None else np.frombuffer(allowed.value, np.uint8)
        for batch in batches:
            n_words, prints = _fingerprints(batch.column(1), powers, lengths, bits)
            yield pa.RecordBatch.from_arrays([batch.column(0), n_words, prints], [key, "n_words", "prints"])

    kind = table.schema[key].dataType.simpleString()
    return table.select(key, "text").mapInArrow(
        read, f"{key} {kind}, n_words long, prints array<struct<hash:long,at:int,length:int,before:array<long>,after:array<long>>>")


def _filter_of(prints: DataFrame) -> bytes:
    """A bitmap over the low bits of the hashes: 4 MB, however many items there are."""
    # Spark's bitmap functions number their pages from 1 and the bits of positive values from 1.
    place = F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    pages = (prints.groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for page, bits in pages:
        bitmap[(page - 1) * len(bits):page * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap.tobytes()


def _reach(mine: str, theirs: str) -> Column:
    """How many words are equal, counted from the run outwards."""
    same = F.zip_with(mine, theirs, lambda a, b: (a == b) & (a != 0))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.lit(BESIDE)).otherwise(first_other - 1).cast("int")


def _covered(spans: str) -> Column:
    """The number of positions that the spans (``begin``, ``end``), in order of ``begin``, cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen.n + F.greatest(F.lit(0), s.end - F.greatest(s.begin, seen.upto))).alias("n"),
        F.greatest(seen.upto, s.end).alias("upto")), lambda seen: seen.n)


def mark_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are not read.  Words are runs of letters and digits, with A-Z in lower case; every non-ASCII
    character counts as a letter.  A document is contaminated if at least a twentieth of its words
    are hit.  Null and empty texts have no words and match nothing; items of equal text all count.
    A ``doc_id`` that repeats gets the hits of all its rows.
    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    known = cut_lineage(_fingerprint_table(items, "item_id", None, None)
                        .select("item_id", F.inline("prints")))
    lengths = [row[0] for row in known.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    allowed = docs.sparkSession.sparkContext.broadcast(_filter_of(known))
    read = cut_lineage(_fingerprint_table(docs, "doc_id", sorted(lengths), allowed))

    theirs = known.select("item_id", "hash", "length", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    met = (read.where(F.size("prints") > 0).select("doc_id", F.inline("prints")).join(theirs, ["hash", "length"])
           .withColumn("left", F.when(F.col("length") < WINDOW, 0).otherwise(_reach("before", "item_before")))
           .withColumn("right", F.when(F.col("length") < WINDOW, 0).otherwise(_reach("after", "item_after")))
           .where((F.col("length") < WINDOW) | (F.col("left") + F.col("right") >= BESIDE)))
    run = F.when(F.col("length") < WINDOW, F.col("length")).otherwise(RUN)
    spans = met.select("doc_id", "item_id", (F.col("at") - F.col("left")).alias("begin"), (F.col("at") + run + F.col("right")).alias("end"))
    hits = spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    none = F.array().cast("array<string>")
    return (read.select("doc_id", "n_words").join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce(_covered("spans"), F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with its own columns, without the contaminated ones.

    Each row is judged by its own text, also where several share a ``doc_id``.  Texts without words,
    null ones included, stay, and without items all do.
    """
    return only(docs, mark_contaminated(by_row(docs), items).where("contaminated"), "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The share of ``benchmark`` items in every one of ``documents``."""
    return mark_contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
