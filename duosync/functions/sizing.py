"""Size checks that decide whether a join side may be broadcast.

A side is broadcast only when its size is known to be under the limit
``spark.duosync.maxBroadcastBytes`` (64 MiB by default); otherwise the join
stays a shuffle join.  Sizes come from exact counts the jobs already have, or
from one aggregate over a checkpointed side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BROADCAST_CONF = "spark.duosync.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST = 64 * 1024 * 1024
# Allowance per row for the row header and per text value for its length prefix.
ROW_OVERHEAD = 16


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_BROADCAST_CONF, str(DEFAULT_MAX_BROADCAST)))


def key_row_bytes(df: DataFrame, cols) -> int:
    """Upper estimate of one row of fixed-width columns; text counts 256 bytes."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return ROW_OVERHEAD + sum(256 if isinstance(types[c], (T.StringType, T.BinaryType)) else 8 for c in cols)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of a (checkpointed) DataFrame's values: text and binary by their length."""
    parts = [F.lit(ROW_OVERHEAD)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(f.name), F.lit(0)) + 4)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return int(df.agg(F.coalesce(F.sum(total), F.lit(0))).first()[0])


def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """``df`` marked for broadcast when its known size is under the limit."""
    if size_bytes is not None and size_bytes <= broadcast_limit(df):
        return F.broadcast(df)
    return df
