"""A Bloom filter over the keys of one table, to thin out another before a join shuffles it.

Its bits are rows of 64, so it is built by an ordinary aggregation and its size has a fixed bound,
however many keys go in.  It lets some rows without a partner pass, and never stops one that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^25 bits in rows of 16 bytes make at most 8 MiB to broadcast.  A million keys let 4 other rows in
# 1,000 pass, ten million one in five.
BITS = 1 << 25
HASHES = 2


def _place(key, n: int) -> Column:
    """The bit that hash function ``n`` gives a key."""
    return F.pmod(F.xxhash64(F.lit(n), *key), F.lit(BITS))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def likely_in(df: DataFrame, keys: DataFrame, key) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys``, and a few others.

    Keys of different types may be equal and still hash apart: then all rows stay.
    """
    if [df.select(k).schema[0].dataType for k in key] != [keys.select(k).schema[0].dataType for k in key]:
        return df
    places = keys.select(F.explode(F.array(*[_place(key, n) for n in range(HASHES)])).alias("place"))
    bits = places.groupBy(F.shiftright("place", 6).alias("__word")).agg(F.bit_or(_bit(F.col("place"))).alias("__bits"))
    for n in range(HASHES):
        place = _place([df[k] for k in key], n)
        word = bits.toDF(f"__word_{n}", f"__bits_{n}")
        df = df.join(F.broadcast(word), (F.shiftright(place, 6) == F.col(f"__word_{n}"))
                     & (F.col(f"__bits_{n}").bitwiseAND(_bit(place)) != 0), "left_semi")
    return df
