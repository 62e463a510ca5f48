"""What makes two copies differ: the columns, and whether it is more than spaces, case or empty text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duosync.operators.apply import semi_join
from duosync.operators.diff import table_diff
from duosync.operators.fingerprint import SyncSpec
from duosync.policy import CONFLICT_CANDIDATE


def _kind(a: Column, b: Column, text: bool) -> Column:
    """The first of EMPTY, NULL, SPACE, CASE and VALUE that explains why two values differ; NULL if they do not."""
    kind = F.when(a.eqNullSafe(b), None)
    if text:
        kind = kind.when(F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit("")), "EMPTY")
    kind = kind.when(a.isNull() | b.isNull(), "NULL")
    if text:
        bare = [F.trim(a), F.trim(b)]
        kind = kind.when(bare[0] == bare[1], "SPACE").when(
            F.translate(bare[0], ascii_uppercase, ascii_lowercase) == F.translate(bare[1], ascii_uppercase, ascii_lowercase), "CASE")
    return kind.otherwise("VALUE")


def drift_by_column(a: DataFrame, b: DataFrame, spec: SyncSpec) -> DataFrame:
    """``column_name, kind, differing_keys, only_cause`` over the keys that each side holds with one row.

    ``only_cause`` counts the keys that differ in no other column, so that leaving the column out of
    sync would settle them.  Only rows of differing keys are read in full.
    """
    key = list(spec.key)
    keys = table_diff(a, b, spec).filter(F.col("diff_type") == CONFLICT_CANDIDATE).select(*key)
    rows = None
    for side, df in (("a", a), ("b", b)):
        own = semi_join(df, keys, key).select(*spec.synced).distinct().select(
            *key, F.lit(side).alias("of side"), F.struct(*spec.columns).alias("row"))
        rows = own if rows is None else rows.union(own)
    is_a = F.col("of side") == "a"
    pairs = (rows.groupBy(*key).agg(F.count_if(is_a).alias("n_a"), F.count_if(~is_a).alias("n_b"),
                                    F.max(F.when(is_a, F.col("row"))).alias("a"), F.max(F.when(~is_a, F.col("row"))).alias("b"))
             .filter("n_a = 1 AND n_b = 1"))
    types = dict(a.dtypes)
    kinds = F.array(*[F.struct(F.lit(c.upper()).alias("column_name"), _kind(F.col("a")[c], F.col("b")[c], types[c] == "string").alias("kind"))
                      for c in spec.columns])
    differing = pairs.select(F.filter(kinds, lambda k: k.kind.isNotNull()).alias("found"))
    return (differing.select(F.explode("found").alias("one"), (F.size("found") == 1).alias("alone")).groupBy("one.column_name", "one.kind")
            .agg(F.count(F.lit(1)).alias("differing_keys"), F.count_if("alone").alias("only_cause")))
