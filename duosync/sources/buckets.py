"""Copies laid out in key buckets, so that an update rewrites only the buckets of its keys.

A row's bucket follows from its key.  The buckets are partitions of a Parquet dataset, and a copy
names them one by one.  Its successor takes over all those that did not change.  The partition
column tells the number of buckets and stands for the key columns, so a copy whose table got another
key is not mistaken for one in buckets.  Readers of a single bucket do not see that column.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = re.compile(r"/(bucket_(\d+)_[0-9a-f]{8})=(\d+)$")


def bucket_of(path: str) -> int | None:
    """The bucket that a dataset of a copy holds; None if it may hold any key."""
    found = BUCKET.search(path)
    return int(found[3]) if found else None


@dataclass(frozen=True)
class Buckets:
    key: tuple[str, ...]
    count: int

    @classmethod
    def behind(cls, paths, key) -> Buckets | None:
        """The layout of a copy by ``key``; None if any of its datasets is laid out otherwise."""
        first = BUCKET.search(paths[0])
        layout = cls(tuple(key), int(first[2])) if first else None
        return layout if layout and all(f"/{layout.column}=" in p for p in paths) else None

    @property
    def column(self) -> str:
        return f"bucket_{self.count}_{crc32(','.join(self.key).lower().encode()):08x}"

    def number(self, like: DataFrame) -> Column:
        """The bucket of a row, its key taken in the types of the table ``like``: equal keys share a bucket."""
        return F.pmod(F.xxhash64(*[F.col(k).cast(like.schema[like.select(k).columns[0]].dataType) for k in self.key]), F.lit(self.count))

    def touched(self, rows: DataFrame, like: DataFrame) -> set[int]:
        """The buckets that the keys of ``rows`` fall into: at most ``count`` numbers."""
        return {r[0] for r in rows.select(self.number(like)).distinct().collect()}

    def write(self, df: DataFrame, path: str) -> tuple[str, ...]:
        """Write the rows by bucket and return the buckets' paths; large buckets get several files."""
        (df.withColumn(self.column, self.number(df)).hint("rebalance", F.col(self.column))
         .write.mode("errorifexists").partitionBy(self.column).parquet(path))
        # Only the partition column is asked for, so this reads no data pages.
        held = df.sparkSession.read.parquet(path).select(self.column).distinct().collect()
        return tuple(f"{path}/{self.column}={n}" for n in sorted(r[0] for r in held))
