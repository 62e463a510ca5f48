"""Vector compression against a plain version that measures every entry, on vectors made up for these tests."""

import random

import numpy as np
import pytest

from duosync.llm.vector_codes import compressed

SCHEMA = "vec_id long, vector array<float>, label int, x string, entry int"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of (vec_id, vector) by measuring all entries in every round."""
    rows = sorted(rows)
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024).astype(int)
    x = x.reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for n in range(rounds + 1):
        far = ((x[:, :, None] - books[None]) ** 2).sum(3)
        own = far.argmin(2)
        for p in range(parts):
            for k in range(books.shape[1]):
                mine = x[own[:, p] == k, p]
                if len(mine) and n < rounds:
                    books[p, k] = mine.sum(0) // len(mine)
    error = far.min(2).sum(1)
    return {i: (bytes(o.tolist()).hex(), e) for (i, _), o, e in zip(rows, own, error)}, books


def vectors(seed, n, size=16, spread=1.0):
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(size)] for _ in range(9)]
    return [(i, [c + draw.gauss(0, spread) for c in draw.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("rows, entries", [
    (vectors(1, 700, spread=0.05), 256), (vectors(2, 400, spread=1.0), 20), (vectors(3, 30), 256), (vectors(4, 50), 1),
    ([(i, [float(i % 3)] * 8) for i in range(60)], 8),   # ties and repeated vectors
    (vectors(5, 40) + [(i, [0.5] * 16) for i in range(40, 200)], 32)])
def test_codes_equal_measuring_every_entry(spark, rows, entries):
    table = spark.createDataFrame([(i, v, i % 3, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    codes, books = compressed(table, entries=entries)
    want, want_books = plain(rows, entries=entries)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == want
    assert (books == want_books).all()


def test_odd_vectors_are_dropped_or_padded(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, None), (2, [None, 1.0]), (3, [inf, 1.0]), (4, [nan]), (5, [1.0] * 5), (6, []), (6, []), (7, [-0.25] * 8)]
    table = spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA)
    codes, books = compressed(table)
    assert sorted((r["vec_id"], r["label"], r["error"]) for r in codes.collect()) == [
        (5, None, 0), (6, None, 0), (6, None, 0), (7, None, 0)]
    assert books.shape == (4, 4, 2) and books[:, 0].ravel().tolist() == [1024] * 5 + [0] * 3


def test_no_vectors_give_no_codes(spark):
    codes, books = compressed(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA))
    assert codes.collect() == [] and books.size == 0 and codes.columns == ["vec_id", "label", "code", "error"]
