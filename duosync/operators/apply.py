"""Turning a plan into rows: change sets, new table copies and conflict records.

Parquet has no in-place update, so a target's new copy is computed from the
old snapshot and the plan, then written to a new location by the caller.
Operations join on the real key columns with null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duosync.functions.canonical import key_hash
from duosync.functions.sizing import broadcast_if_small, key_row_bytes
from duosync.operators.fingerprint import SyncSpec
from duosync.policy import CONFLICT_CANDIDATE


def semi_join(df: DataFrame, keys: DataFrame, key, how: str = "left_semi",
              key_rows: int | None = None) -> DataFrame:
    """``left_semi``/``left_anti`` join on the key columns, NULL matching NULL.

    The right side's columns are renamed so that a key set derived from the
    same scan never resolves to the left side's own attributes.
    """
    k = keys.select(*[F.col(c).alias(f"__k_{i}") for i, c in enumerate(key)])
    if key_rows is not None:
        k = broadcast_if_small(k, key_rows * key_row_bytes(keys, key))
    cond = None
    for i, c in enumerate(key):
        e = df[c].eqNullSafe(k[f"__k_{i}"])
        cond = e if cond is None else cond & e
    return df.join(k, cond, how)


def dedupe(df: DataFrame, known_unique: bool = False) -> DataFrame:
    """Drop exact repeated rows, unless the caller has proven there are none."""
    return df if known_unique else df.dropDuplicates()


def change_set(source: DataFrame, plan: DataFrame, spec: SyncSpec, actions,
               planned_rows: int | None = None, source_unique: bool = False) -> DataFrame:
    """The source's synced rows behind the planned operations of the given actions,
    with the planned ``action``.

    The plan is narrowed first and the source is joined to it on the key;
    with ``planned_rows`` known, the planned keys are broadcast when their
    size is under the limit.  The source holds one synced row per planned key
    (tables with conflicting rows are blocked before this point), so repeats
    are dropped on the key, unless the caller knows the source has none.
    """
    key = list(spec.key)
    planned = plan.filter(F.col("action").isin(*actions)).select(
        *[F.col(k).alias(f"__p_{k}") for k in key], "action")
    if planned_rows is not None:
        planned = broadcast_if_small(planned, planned_rows * (key_row_bytes(plan, key) + 32))
    rows = source.select(*spec.synced)
    cond = None
    for k in key:
        c = rows[k].eqNullSafe(planned[f"__p_{k}"])
        cond = c if cond is None else cond & c
    out = rows.join(planned, cond, "inner").select(*spec.synced, "action")
    return out if source_unique else out.dropDuplicates(key)


def apply_changes(target: DataFrame, changes: DataFrame, spec: SyncSpec,
                  insert_action: str | None, update_action: str | None,
                  target_unique: bool = False, changes_bytes: int | None = None) -> DataFrame:
    """New copy of a target after its planned inserts and updates.

    ``changes`` holds the source's synced columns and ``action``.  Updated
    keys take every synced non-key column from the source, NULLs included;
    columns the target has but does not sync keep their values.  Inserted
    rows carry the synced columns and NULL elsewhere.  Repeated target rows
    are kept once.  With ``changes_bytes`` known and under the broadcast
    limit, the updates are broadcast and the target is never shuffled;
    otherwise both sides shuffle on the key.
    """
    t = dedupe(target, target_unique)
    ins = changes.filter(F.col("action") == insert_action).drop("action") if insert_action else changes.limit(0)
    inserted = ins.select(*[
        (F.col(_match(ins.columns, c)) if _match(ins.columns, c) else F.lit(None)).cast(f.dataType).alias(c)
        for c, f in ((f.name, f) for f in t.schema.fields)
    ])
    if update_action is None:
        return t.unionByName(inserted)
    upd = changes.filter(F.col("action") == update_action).drop("action")
    synced = {c.upper() for c in spec.columns}
    u = upd.select(*[F.col(c).alias(f"__src_{c}") for c in spec.synced]).withColumn("__matched", F.lit(True))
    u = broadcast_if_small(u, changes_bytes)
    cond = None
    for k in spec.key:
        c = t[k].eqNullSafe(u[f"__src_{k}"])
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "left")
    matched = F.col("__matched").isNotNull()
    cols = []
    for c in t.columns:
        if c.upper() in synced:
            src = [s for s in spec.columns if s.upper() == c.upper()][0]
            cols.append(F.when(matched, F.col(f"__src_{src}")).otherwise(t[c]).alias(c))
        else:
            cols.append(t[c])
    updated = joined.select(*cols)
    return updated.unionByName(inserted) if insert_action else updated


def _match(cols, name):
    for c in cols:
        if c.upper() == name.upper():
            return c
    return None


def apply_inserts(target: DataFrame, source: DataFrame, plan: DataFrame, spec: SyncSpec,
                  insert_action: str) -> DataFrame:
    """Target plus the source rows of the keys it lacks; no target row changes."""
    return apply_changes(target, change_set(source, plan, spec, [insert_action]), spec, insert_action, None)


def apply_updates(target: DataFrame, source: DataFrame, plan: DataFrame, spec: SyncSpec,
                  update_action: str) -> DataFrame:
    """Target with its planned keys overwritten by the source's synced values."""
    return apply_changes(target, change_set(source, plan, spec, [update_action]), spec, None, update_action)


def apply_upsert(target: DataFrame, source: DataFrame, plan: DataFrame, spec: SyncSpec,
                 insert_action: str, update_action: str) -> DataFrame:
    """Inserts and updates of one direction in one pass."""
    changes = change_set(source, plan, spec, [insert_action, update_action])
    return apply_changes(target, changes, spec, insert_action, update_action)


def pk_display(df: DataFrame, key) -> Column:
    """Readable key ``K1=v1, K2=v2`` with upper-case names and whole values."""
    return F.concat_ws(", ", *[F.concat(F.lit(f"{k.upper()}="), F.coalesce(df[k].cast("string"), F.lit("NULL"))) for k in key])


def row_json(df: DataFrame, cols) -> Column:
    """JSON object of the given columns under their upper-case names; NULL is JSON null."""
    return F.to_json(F.struct(*[df[c].alias(c.upper()) for c in cols]), {"ignoreNullFields": "false"})


def conflict_log(a: DataFrame, b: DataFrame, plan: DataFrame, spec: SyncSpec,
                 conflict_rows: int | None = None) -> DataFrame:
    """One record per differing key, resolved or not, with both rows before any write.

    Both copies are narrowed to the differing keys with semi-joins before the
    JSON is built, so the cost follows the number of conflicts, not the table.
    """
    key = list(spec.key)
    conflicts = plan.filter(F.col("diff_type") == CONFLICT_CANDIDATE).select(
        *key, "logged_strategy", "resolved_side")
    cols = spec.plain_columns
    ra = semi_join(a.select(*spec.synced), conflicts, key, key_rows=conflict_rows).dropDuplicates(key)
    rb = semi_join(b.select(*spec.synced), conflicts, key, key_rows=conflict_rows).dropDuplicates(key)
    ja = ra.select(*[F.col(k).alias(f"__a_{k}") for k in key], row_json(ra, cols).alias("value_a"))
    jb = rb.select(*[F.col(k).alias(f"__b_{k}") for k in key], row_json(rb, cols).alias("value_b"))
    ca = None
    cb = None
    for k in key:
        x = conflicts[k].eqNullSafe(ja[f"__a_{k}"])
        y = conflicts[k].eqNullSafe(jb[f"__b_{k}"])
        ca = x if ca is None else ca & x
        cb = y if cb is None else cb & y
    out = conflicts.join(ja, ca, "left").join(jb, cb, "left")
    return out.select(
        *key,
        key_hash(conflicts, key).alias("pk_hash_key"),
        pk_display(conflicts, key).alias("pk_display"),
        "value_a", "value_b",
        F.col("logged_strategy").alias("strategy"),
        "resolved_side",
    )
