"""Referential repair and checks: missing parents, orphan children, rows a target rejects.

Files enforce no foreign keys, so the checks are joins: parents are copied
before a child is written instead of after a failed insert, and the written
result is validated with anti-joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duosync.functions.key_filter import likely_in
from duosync.functions.sizing import broadcast_if_small, broadcast_limit, key_row_bytes
from duosync.operators.apply import semi_join
from duosync.session import cut_lineage


def references(children: DataFrame, child_cols, parent_cols) -> DataFrame:
    """Distinct non-NULL parent keys the children point to, under the parent's names.

    The distinct is a partial aggregate: a hot parent referenced by a third
    of all children collapses to one row per task before the shuffle.
    """
    refs = children.select(*[F.col(c).alias(p) for c, p in zip(child_cols, parent_cols)])
    return refs.dropna().dropDuplicates()


def missing_parents(children: DataFrame, child_cols, parent_src: DataFrame, parent_dst: DataFrame,
                    parent_cols) -> tuple[DataFrame, DataFrame]:
    """Parents to copy from ``parent_src`` into ``parent_dst`` for the given children.

    Returns (rows of ``parent_src`` that the children reference and the
    destination lacks, referenced keys that neither side has).  The lacking
    keys are broadcast if they are few; otherwise a Bloom filter over them
    drops most of ``parent_src`` before it is shuffled.
    """
    key = list(parent_cols)
    lacking = cut_lineage(semi_join(references(children, child_cols, key), parent_dst, key, "left_anti"))
    n = lacking.count()
    if n * key_row_bytes(lacking, key) > broadcast_limit(lacking):
        parent_src = likely_in(parent_src, lacking, key)
    copy = semi_join(parent_src, lacking, key, key_rows=n).dropDuplicates(key)
    failed = semi_join(lacking, parent_src, key, "left_anti")
    return copy, failed


def fk_violations(child: DataFrame, parent: DataFrame, child_cols, parent_cols) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (a NULL part is no violation).

    The references are de-duplicated first (a partial aggregate, so a parent
    referenced by a third of all children costs one row per task), the
    distinct references are anti-joined to the parent keys, and only then
    are the children holding a missing reference fetched, broadcasting the
    missing set when its counted size is under the limit.
    """
    child_cols, parent_cols = list(child_cols), list(parent_cols)
    c = child.dropna(subset=child_cols)
    refs = references(c, child_cols, parent_cols)
    missing = cut_lineage(semi_join(refs, parent.select(*parent_cols), parent_cols, "left_anti"))
    n = missing.count()
    m = missing.select(*[F.col(pc).alias(f"__fk_{i}") for i, pc in enumerate(parent_cols)])
    m = broadcast_if_small(m, n * key_row_bytes(missing, parent_cols))
    cond = None
    for i, cc in enumerate(child_cols):
        e = c[cc] == m[f"__fk_{i}"]
        cond = e if cond is None else cond & e
    return c.join(m, cond, "left_semi")


@dataclass(frozen=True)
class ColumnLimit:
    """What a target declares for one column: maximum characters and whether it is required."""

    column: str
    max_chars: int | None = None
    required: bool = False


def write_violations(rows: DataFrame, key, limits) -> DataFrame:
    """One row per key and column that the target would reject.

    ``TOO_LONG``: more characters than declared; ``NULL_REQUIRED``: NULL in a
    required column.  Both checks run in one pass over the rows.
    """
    checks = []
    for lim in limits:
        col = F.col(lim.column)
        if lim.required:
            checks.append(F.when(col.isNull(), F.struct(F.lit(lim.column.upper()).alias("column_name"),
                                                         F.lit("NULL_REQUIRED").alias("violation"))))
        if lim.max_chars is not None:
            checks.append(F.when(F.length(col) > lim.max_chars,
                                 F.struct(F.lit(lim.column.upper()).alias("column_name"),
                                          F.lit("TOO_LONG").alias("violation"))))
    if not checks:
        return rows.select(*key, F.lit(None).cast("string").alias("column_name"),
                           F.lit(None).cast("string").alias("violation")).filter(F.lit(False))
    found = rows.select(*key, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    return found.select(*key, "v.column_name", "v.violation")
