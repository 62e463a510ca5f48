"""Locale-independent canonical text of values, and the SHA-256 fingerprints built on it.

Rules per Spark type (all JVM-side expressions, no UDF):

* integers: decimal text (``-5``, ``42``);
* decimals: shortest decimal text, trailing fractional zeros removed, so
  ``79.90`` and ``79.9`` render alike;
* floating point: ``-0.0`` folded to ``0``, NaN and infinities spelled out;
* timestamps without zone and dates: ``yyyy-MM-dd HH:mm:ss.ffffff``, a date
  being its midnight; instants are rendered in UTC, so the session time zone
  never changes a fingerprint;
* text: the value with ``\\``, ``~`` and ``<`` escaped by a backslash;
* binary: upper-case hex;
* large objects (flagged by the caller): text in full and binary through
  their own SHA-256 digest, nested inside the row digest;
* NULL of any type: ``<NULL>``, which no escaped value can spell.

Parts are joined by ``~~``.  Escaping makes the joined text injective: no two
different tuples of values share a canonical text, so equal digests mean equal
rows except with negligible chance.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duosync.functions.times import time_text, utc

NULL_TEXT = "<NULL>"
SEPARATOR = "~~"

UNSUPPORTED_TYPES = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def is_supported(dtype: T.DataType) -> bool:
    """Whether a column of this type can be fingerprinted and synced."""
    return not isinstance(dtype, UNSUPPORTED_TYPES)


def escape_text(c: Column) -> Column:
    # Backslash first, so the escapes added next are not escaped again.
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("~"), F.lit("\\~"))
    return F.replace(c, F.lit("<"), F.lit("\\<"))


def _decimal_text(c: Column) -> Column:
    s = c.cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def _float_text(c: Column) -> Column:
    return (F.when(F.isnan(c), F.lit("NaN"))
            .when(c == 0, F.lit("0"))
            .otherwise(c.cast("string")))


def value_text(c: Column, dtype: T.DataType, lob: bool = False) -> Column:
    """Canonical text of one column, NULL still NULL (see ``canonical``)."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(dtype, T.DecimalType):
        return _decimal_text(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return _float_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, T.TimestampNTZType):
        return time_text(c)
    if isinstance(dtype, T.TimestampType):
        return time_text(utc(c))
    if isinstance(dtype, T.DateType):
        return F.concat(c.cast("string"), F.lit(" 00:00:00.000000"))
    if isinstance(dtype, T.BinaryType):
        return F.upper(F.sha2(c, 256)) if lob else F.upper(F.hex(c))
    if isinstance(dtype, T.StringType):
        if lob:
            # A long text enters the row text through its own digest.
            return F.upper(F.sha2(c, 256))
        return escape_text(c)
    if not is_supported(dtype):
        raise TypeError(f"type {dtype.simpleString()} cannot be fingerprinted")
    return escape_text(c.cast("string"))


def canonical(c: Column, dtype: T.DataType, lob: bool = False) -> Column:
    """Canonical text of one column with NULL as ``<NULL>``."""
    return F.coalesce(value_text(c, dtype, lob), F.lit(NULL_TEXT))


def canonical_text(df: DataFrame, cols: Iterable[str], lobs: Iterable[str] = ()) -> Column:
    """Canonical text of a tuple of columns, in the order given, joined by ``~~``."""
    lob_set = {c.upper() for c in lobs}
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [canonical(F.col(c), types[c], c.upper() in lob_set) for c in cols]
    if not parts:
        return F.lit("")
    return parts[0] if len(parts) == 1 else F.concat_ws(SEPARATOR, *parts)


def digest(text: Column) -> Column:
    """64 upper-case hex digits of the SHA-256 of a text's UTF-8 bytes."""
    return F.upper(F.sha2(text, 256))


def key_hash(df: DataFrame, key: Iterable[str]) -> Column:
    """Key fingerprint: digest of the key parts in key order."""
    return digest(canonical_text(df, list(key)))


def row_hash(df: DataFrame, cols: Iterable[str], lobs: Iterable[str] = ()) -> Column:
    """Row fingerprint over the given columns, taken in name order so that
    column order in a file never changes it."""
    ordered = sorted(set(cols), key=lambda c: c.upper())
    return digest(canonical_text(df, ordered, lobs))


# Text mixed into the second comparison hash so that it is independent of the first.
SECOND_HASH_PREFIX = "duosync-second-hash"


def comparison_hashes(df: DataFrame, cols: Iterable[str], lobs: Iterable[str] = ()) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's canonical text (columns in name order).

    Diffs compare rows of the same key only, so 128 bits make a false match
    negligible; being fixed-width longs, they aggregate in a hash aggregate
    and cost far less than SHA-256.  Large texts are hashed in full; binary
    large objects enter through their own digest.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    ordered = sorted(set(cols), key=lambda c: c.upper())
    binary_lobs = [c for c in lobs if isinstance(types.get(c), T.BinaryType)]
    text = canonical_text(df, ordered, binary_lobs)
    return F.xxhash64(text), F.xxhash64(F.lit(SECOND_HASH_PREFIX), text)
