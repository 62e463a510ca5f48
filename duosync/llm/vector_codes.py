"""Compress vectors to one byte per part by product quantisation, in exact integer arithmetic.

A vector's components become integers and are cut into equal parts; each part position has a
codebook of up to 256 entries, refined by Lloyd's rounds.  Most parts keep their entry from one
round to the next, and adaptive bounds prove it without measuring all entries: the state of a
part, checkpointed between rounds, holds

* the entry it is assigned to,
* its ``b`` next closest entries with a lower bound on the distance to each, in order, and
* one outer bound below the distance to every entry that is not listed.

When entries move, the bounds shrink by how far they moved.  A part whose distance to its own
entry is below all its bounds stays.  If only listed entries come into question, those are
measured; only where the outer bound gives way, all are.  Distances are compared as integers, so
bounds never decide a near tie.  Each round reports how long the lists had to be, and the next one
keeps that many entries.

Only codebooks and their sums, whose size does not depend on the number of vectors, reach the
Spark driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.session import cut_lineage
from duosync.sources.files import read_table

SCALE = 1024
FIRST_LISTED = 16
# Of all parts, so many may have to measure every entry before the lists grow.
LISTS_SUFFICE = 0.99
# Distances between components below this limit fit into 64 bits for parts of up to 2,048 components.
LARGEST_COMPONENT = 1 << 25
STATE = "vec_id long, label {label}, x binary, entry binary, listed binary, bounds binary"


class Codebooks(NamedTuple):
    """``entries[p, k]`` is entry k of part position p; ``moved[p, k]`` how far it moved in the last round."""

    entries: np.ndarray
    moved: np.ndarray


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row of ``x`` to every entry."""
    largest = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles are exact up to 2**53, and much faster to multiply.
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)).astype(np.int64)


def _below(distances: np.ndarray) -> np.ndarray:
    """Square roots rounded down to single precision."""
    return np.nextafter(np.sqrt(distances.astype(np.float64)).astype(np.float32), np.float32(-1))


def listed_anew(x: np.ndarray, entries: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assigned entry, the next ``b`` entries by distance, and their bounds with the outer one last."""
    far = squared_distances(x, entries)
    own = far.argmin(1)
    far[np.arange(len(x)), own] = -1
    order = far.argsort(1, kind="stable")[:, 1:b + 2]
    bounds = np.full((len(x), b + 1), np.inf, np.float32)
    bounds[:, :order.shape[1]] = _below(np.take_along_axis(far, order, 1))
    return own.astype(np.uint8), order[:, :b].astype(np.uint8), bounds


def reassigned(x: np.ndarray, own: np.ndarray, listed: np.ndarray, bounds: np.ndarray, entries: np.ndarray,
               moved: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The state of parts after the entries moved, and how many listed entries each part had to look at.

    Parts whose outer bound gave way count as having looked at one more than are listed.
    """
    width = listed.shape[1]
    bounds = bounds.copy()
    bounds[:, :width] -= moved[listed]
    bounds[:, width] -= moved.max(initial=0)
    bounds = np.nextafter(bounds, np.float32(-np.inf))
    apart = x.astype(np.int64) - entries[own]
    near = (apart * apart).sum(1)
    reach = np.nextafter(np.sqrt(near.astype(np.float64)).astype(np.float32), np.float32(np.inf))
    open_ = bounds <= reach[:, None]
    looked = np.where(open_.any(1), width + 1 - open_[:, ::-1].argmax(1), 0)

    own, listed = own.copy(), listed.copy()
    some = np.flatnonzero((looked > 0) & (looked <= width))
    if len(some):
        # The own entry and all listed ones are measured and put in order; the outer bound still holds.
        among = np.concatenate([own[some, None], listed[some]], 1)
        apart = x[some, None, :].astype(np.int64) - entries[among]
        far = (apart * apart).sum(2)
        order = np.lexsort((among, far), axis=1)
        among, far = np.take_along_axis(among, order, 1), np.take_along_axis(far, order, 1)
        own[some], listed[some], bounds[some, :width] = among[:, 0], among[:, 1:], _below(far[:, 1:])
    # A shorter list leaves what it drops to the outer bound.
    keep = min(b, width)
    outer = bounds[:, keep:].min(1)
    listed = np.concatenate([listed[:, :keep], np.zeros((len(x), b - keep), np.uint8)], 1)
    bounds = np.concatenate([bounds[:, :keep], np.full((len(x), b - keep), np.inf, np.float32), outer[:, None]], 1)
    every = np.flatnonzero(looked > width) if b <= width else np.arange(len(x))
    if len(every):
        own[every], listed[every], bounds[every] = listed_anew(x[every], entries, b)
    return own, listed, bounds, looked


def _rows(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    """A binary column whose values all have one length, as one array."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, kind).reshape(len(column), *shape)


def _column(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _as_integers(width: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            at = np.diff(vectors.offsets.to_numpy())
            flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
            if len(flat) and np.abs(flat).max() >= LARGEST_COMPONENT:
                raise ValueError(f"components must be below {LARGEST_COMPONENT // SCALE} in size")
            x = np.zeros((len(at), width), np.int32)
            x[np.arange(width) < at[:, None]] = flat
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _column(x)],
                                             ["vec_id", "label", "x"])
    return convert


def _assign(books: Codebooks, b: int, before: int | None):
    """Assign every part to its nearest entry; ``before`` is the length of the lists so far, None at the start."""
    parts, _, size = books.entries.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("x"), np.int32, parts, size)
            own, looked = np.zeros((2, len(x), parts), np.uint8)
            listed, bounds = np.zeros((len(x), parts, b), np.uint8), np.zeros((len(x), parts, b + 1), np.float32)
            if before is not None:
                old = (_rows(batch.column("entry"), np.uint8, 2, parts)[:, 0],
                       _rows(batch.column("listed"), np.uint8, parts, before),
                       _rows(batch.column("bounds"), np.float32, parts, before + 1))
            for p in range(parts):
                if before is None:
                    own[:, p], listed[:, p], bounds[:, p] = listed_anew(x[:, p], books.entries[p], b)
                else:
                    own[:, p], listed[:, p], bounds[:, p], looked[:, p] = reassigned(
                        x[:, p], *(o[:, p] for o in old), books.entries[p], books.moved[p], b)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("x"),
                 _column(np.stack([own, looked], 1)), _column(listed), _column(bounds)],
                ["vec_id", "label", "x", "entry", "listed", "bounds"])
    return step


def _tally(parts: int, entries: int, size: int):
    """Per task: for each part position and entry the number and the sum of its parts; then how far lists were read."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, looks = np.zeros((parts, entries, size + 1), np.int64), np.zeros(257, np.int64)
        for batch in batches:
            x = _rows(batch.column("x"), np.int32, parts, size)
            state = _rows(batch.column("entry"), np.uint8, 2, parts)
            looks += np.bincount(state[:, 1].ravel(), minlength=257)
            for p in range(parts):
                own = state[:, 0, p]
                sums[p, :, 0] += np.bincount(own, minlength=entries)
                for c in range(size):
                    sums[p, :, c + 1] += np.bincount(own, x[:, p, c], entries).astype(np.int64)
        total = np.concatenate([sums.ravel(), looks])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "total"])
    return step


def _refined(state: DataFrame, books: Codebooks, b: int) -> tuple[Codebooks, int]:
    """Codebooks of the means of their parts, and the length that the lists should have next."""
    parts, entries, size = books.entries.shape
    total = np.zeros(parts * entries * (size + 1) + 257, np.int64)
    for r in (state.select("x", "entry").mapInArrow(_tally(parts, entries, size), "place long, total long")
              .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        total[r["place"]] = r["total"]
    sums, looks = total[:-257].reshape(parts, entries, size + 1), total[-257:]
    count = sums[:, :, :1]
    new = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), books.entries)
    apart = (new - books.entries).astype(np.float64)
    moved = np.nextafter(np.sqrt((apart * apart).sum(2)).astype(np.float32), np.float32(np.inf))
    moved[(apart == 0).all(2)] = 0
    # Lists that were too short double; others shrink to what was read.
    needed = int(np.searchsorted(np.cumsum(looks), LISTS_SUFFICE * looks.sum()))
    return Codebooks(new, moved), min(2 * b if needed > b else max(needed, 1), entries - 1)


def _final(books: Codebooks):
    parts, _, size = books.entries.shape

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column("x"), np.int32, parts, size).astype(np.int64)
            own = _rows(batch.column("entry"), np.uint8, 2, parts)[:, 0]
            apart = x - books.entries[np.arange(parts), own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in own], pa.string()),
                 pa.array((apart * apart).sum((1, 2)))], ["vec_id", "label", "code", "error"])
    return step


def compressed(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks ``[part position, entry, component]`` it refers to.

    ``vectors`` needs ``vec_id``, ``vector`` (an array of numbers) and ``label``; other columns are not
    read.  Rows whose vector is null or holds a null, infinite or undefined component are dropped.
    Codebooks start with the vectors of the smallest ``vec_id``; rows that repeat one count each, in the
    order of their vectors.  A vector shorter than the longest, or than a multiple of ``parts``, counts
    as having zeros at its end.  Without vectors the result has no rows and the codebooks no entries.

    Returns ``vec_id, label, code, error``: two hex digits per part, and the squared distance to the
    entries that the code names.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = vectors.select("vec_id", "label", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(1, -(-longest // parts))
    label = vectors.schema["label"].dataType.simpleString()
    x = cut_lineage(kept.mapInArrow(_as_integers(parts * size), f"vec_id long, label {label}, x binary"))

    seeds = kept.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    first = np.zeros((parts, len(seeds), size), np.int64)
    for k, (seed,) in enumerate(seeds):
        padded = np.zeros(parts * size)
        padded[:len(seed)] = np.floor(np.array(seed, np.float64) * SCALE)
        first[:, k] = padded.reshape(parts, size)
    if not seeds:
        return x.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), first

    books, before, state = Codebooks(first, np.zeros(first.shape[:2], np.float32)), None, x
    b = min(FIRST_LISTED, len(seeds) - 1)
    for n in range(rounds + 1):
        state = cut_lineage(state.mapInArrow(_assign(books, b, before), STATE.format(label=label)))
        before = b
        if n < rounds:
            books, needed = _refined(state, books, b)
            # The first round has measured everything and says nothing about the lists.
            b = needed if n else b
    return state.mapInArrow(_final(books), f"vec_id long, label {label}, code string, error long"), books.entries


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all ``embeddings``, with the error of each label and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings").withColumnRenamed("embedding", "vector")
    codes, codebooks = compressed(vectors)
    codes = cut_lineage(codes)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
