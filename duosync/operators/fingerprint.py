"""Sync projection and row/key fingerprints of one table copy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duosync.functions.canonical import canonical_text, is_supported, key_hash, row_hash
from duosync.functions.dealing import dealt_out


@dataclass(frozen=True)
class SyncSpec:
    """What is compared for one table: the match key and the synced non-key columns.

    Names are the DataFrame's column names, in A's column order.  ``lobs``
    marks large-object columns, fingerprinted through their own digest and
    left out of conflict JSON.
    """

    table_name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    lobs: tuple[str, ...] = ()

    @property
    def synced(self) -> tuple[str, ...]:
        return self.key + self.columns

    @property
    def plain_columns(self) -> tuple[str, ...]:
        """Synced columns that are not large objects, key first."""
        lob = {c.upper() for c in self.lobs}
        return tuple(c for c in self.synced if c.upper() not in lob)


def sync_projection(a: DataFrame, b: DataFrame, table_name: str, key, excluded=(), lobs=()) -> SyncSpec:
    """Columns present on both sides (case-insensitive), of a supported type on both,
    not excluded; key columns are always kept even when excluded."""
    b_types = {f.name.upper(): f.dataType for f in b.schema.fields}
    a_names = {c.upper(): c for c in a.columns}
    key_cols = tuple(a_names[k.upper()] for k in key)
    excl = {c.strip().upper() for c in excluded}
    cols = []
    for f in a.schema.fields:
        u = f.name.upper()
        if f.name in key_cols or u not in b_types:
            continue
        if u in excl:
            continue
        if not (is_supported(f.dataType) and is_supported(b_types[u])):
            continue
        cols.append(f.name)
    lob_cols = tuple(a_names[c.upper()] for c in lobs if c.upper() in a_names and a_names[c.upper()] in cols)
    return SyncSpec(table_name.upper(), key_cols, tuple(cols), lob_cols)


def key_fingerprints(df: DataFrame, key) -> DataFrame:
    """Distinct keys of one copy with their fingerprint ``pk_hash_key``."""
    key = list(key)
    return dealt_out(df.select(*key)).dropDuplicates().select(*key, key_hash(df, key).alias("pk_hash_key"))


def row_fingerprints(df: DataFrame, spec: SyncSpec, with_key_hash: bool = True) -> DataFrame:
    """Distinct synced rows of one copy with ``pk_hash_key`` and ``row_hash``.

    The row hash covers every synced column, key included, so two rows have
    equal hashes exactly when all their synced values are equal.
    """
    # Hash first, then drop repeats on the narrow (key, hash) pair: the shuffle
    # carries 64-character digests instead of whole rows.
    out = [*spec.key]
    if with_key_hash:
        out.append(key_hash(df, spec.key).alias("pk_hash_key"))
    out.append(row_hash(df, spec.synced, spec.lobs).alias("row_hash"))
    return dealt_out(df.select(*out)).dropDuplicates([*spec.key, "row_hash"])


def canonicalize(df: DataFrame, spec: SyncSpec) -> DataFrame:
    """Key and row canonical texts of every row: the inputs of the two digests."""
    ordered = sorted(spec.synced, key=str.upper)
    return df.select(
        *spec.key,
        canonical_text(df, spec.key).alias("key_text"),
        canonical_text(df, ordered, spec.lobs).alias("row_text"),
    )


def tag_side(df: DataFrame, side: str) -> DataFrame:
    return df.withColumn("side", F.lit(side))
