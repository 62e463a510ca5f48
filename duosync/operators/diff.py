"""Diff of two copies, its resolution under a policy, and the dry-run counters.

The diff runs in one shuffle: both sides' (key, row hashes) are unioned
and grouped by the real key columns.  Grouping is null-safe by nature (a NULL
key part is a value), exact repeated rows collapse in the map-side partial
aggregate before the shuffle, and the same pass tells whether a key is held
by two different rows on one side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duosync.functions.canonical import comparison_hashes
from duosync.functions.dealing import dealt_out
from duosync.operators.fingerprint import SyncSpec
from duosync.policy import (
    CONFLICT, CONFLICT_CANDIDATE, DIRECTION_FORCED, INSERT_TO_A, INSERT_TO_B,
    UPDATE_TO_A, UPDATE_TO_B,
)

RowHashes = Callable[[DataFrame, SyncSpec], DataFrame]


def row_hashes(df: DataFrame, spec: SyncSpec, *more: Column) -> DataFrame:
    """The key and the two comparison hashes ``h1``, ``h2`` of every row, and ``more`` columns."""
    h1, h2 = comparison_hashes(df, spec.synced, spec.lobs)
    return df.select(*spec.key, h1.alias("h1"), h2.alias("h2"), *more)


def key_states(a: DataFrame, b: DataFrame, spec: SyncSpec, hashes: RowHashes = row_hashes) -> DataFrame:
    """One row per key present on either side.

    ``copies_a``/``copies_b`` count the rows holding the key, repeats
    included.  ``a1``..``a2x`` (and B's) are the minimum and maximum of the
    two 64-bit comparison hashes of the side's rows: a key whose minimum and
    maximum differ is held by two different rows on that side.  All buffers
    are fixed-width, so the grouping runs as a hash aggregate with a partial
    (map-side) step.  ``hashes`` gives the rows' hashes, computed or kept from
    earlier runs.
    """
    key = list(spec.key)
    u = hashes(a, spec).withColumn("on_a", F.lit(True)).unionByName(hashes(b, spec).withColumn("on_a", F.lit(False)))
    on_a, on_b = F.col("on_a"), ~F.col("on_a")
    aggs = [F.count_if(on_a).alias("copies_a"), F.count_if(on_b).alias("copies_b")]
    for side, cond in (("a", on_a), ("b", on_b)):
        for h in ("h1", "h2"):
            n = h[1]
            aggs.append(F.min(F.when(cond, F.col(h))).alias(f"{side}{n}"))
            aggs.append(F.max(F.when(cond, F.col(h))).alias(f"{side}{n}x"))
    return u.groupBy(*key).agg(*aggs)


def _varies(side: str) -> Column:
    return (F.col(f"{side}1") != F.col(f"{side}1x")) | (F.col(f"{side}2") != F.col(f"{side}2x"))


def diff_type_expr() -> Column:
    in_a = F.col("copies_a") > 0
    in_b = F.col("copies_b") > 0
    same = ~_varies("a") & ~_varies("b") & (F.col("a1") == F.col("b1")) & (F.col("a2") == F.col("b2"))
    return (F.when(in_a & ~in_b, F.lit(INSERT_TO_B))
            .when(~in_a & in_b, F.lit(INSERT_TO_A))
            .when(~same, F.lit(CONFLICT_CANDIDATE)))


def classify(states: DataFrame, key, keep_repeats: bool = False) -> DataFrame:
    """Keys whose copies are not identical, with their ``diff_type``; equal keys dropped.

    Also keeps ``conflicting_a``/``conflicting_b``: the key is held by two
    different rows on that side.  With ``keep_repeats``, equal keys held by
    several rows on a side stay too, with a NULL ``diff_type``, so that one
    pass also tells whether a side holds exact repeats (``repeated_a``/``_b``).
    """
    out = states.withColumn("diff_type", diff_type_expr())
    keep = F.col("diff_type").isNotNull()
    if keep_repeats:
        keep = keep | (F.col("copies_a") > 1) | (F.col("copies_b") > 1)
    return (out.filter(keep)
            .select(*key, "diff_type",
                    _varies("a").alias("conflicting_a"),
                    _varies("b").alias("conflicting_b"),
                    (F.col("copies_a") > 1).alias("repeated_a"),
                    (F.col("copies_b") > 1).alias("repeated_b")))


def table_diff(a: DataFrame, b: DataFrame, spec: SyncSpec, keep_repeats: bool = False,
               hashes: RowHashes = row_hashes) -> DataFrame:
    """INSERT_TO_B (key only in A), INSERT_TO_A (only in B) or CONFLICT_CANDIDATE."""
    return classify(key_states(a, b, spec, hashes), spec.key, keep_repeats)


def lob_only_changes(a: DataFrame, b: DataFrame, spec: SyncSpec) -> DataFrame:
    """Keys on both sides whose rows differ in large objects and in nothing else.

    ``lob_chars_a`` and ``lob_chars_b`` are the sizes of each side's large objects, the largest where
    a side holds a key with several rows.  Texts are hashed and measured where they are read: only
    numbers are shuffled, and nothing is joined.
    """
    def numbers(df: DataFrame, side: str) -> DataFrame:
        plain, lobs = comparison_hashes(df, spec.plain_columns), comparison_hashes(df, spec.lobs, spec.lobs)
        chars = sum((F.coalesce(F.length(c), F.lit(0)) for c in spec.lobs), F.lit(0)).cast("bigint")
        return df.select(*spec.key, *(h.alias(f"__{n}") for n, h in zip(("p1", "p2", "l1", "l2"), (*plain, *lobs))),
                         chars.alias(f"lob_chars_{side}"))

    def varies(*hashes: str) -> Column:
        return reduce(or_, (F.min(h) != F.max(h) for h in hashes))

    rows = dealt_out(numbers(a, "a").unionByName(numbers(b, "b"), allowMissingColumns=True))
    sizes = [F.max(c).alias(c) for c in ("lob_chars_a", "lob_chars_b")]
    return (rows.groupBy(*spec.key).agg(*sizes, varies("__p1", "__p2").alias("__plain"), varies("__l1", "__l2").alias("__lobs"))
            .filter(F.col("lob_chars_a").isNotNull() & F.col("lob_chars_b").isNotNull() & ~F.col("__plain") & F.col("__lobs"))
            .drop("__plain", "__lobs"))


def direction_filter(diff: DataFrame, direction: str) -> DataFrame:
    """A_TO_B drops INSERT_TO_A, B_TO_A drops INSERT_TO_B, BIDIRECTIONAL keeps both.

    When the diff carries the repeat and conflict flags, a dropped key that
    is repeated or held by different rows stays as a marker with a NULL
    ``diff_type``: the table's blocking and dedupe decisions still see it.
    """
    if direction == "BIDIRECTIONAL":
        return diff
    if direction not in ("A_TO_B", "B_TO_A"):
        raise ValueError(f"cannot sync in direction {direction}")
    dropped = F.col("diff_type").eqNullSafe(F.lit(INSERT_TO_A if direction == "A_TO_B" else INSERT_TO_B))
    flags = [c for c in ("conflicting_a", "conflicting_b", "repeated_a", "repeated_b") if c in diff.columns]
    if not flags:
        return diff.filter(~dropped)
    marked = F.lit(False)
    for c in flags:
        marked = marked | F.coalesce(F.col(c), F.lit(False))
    return (diff.withColumn("diff_type", F.when(dropped, F.lit(None).cast("string")).otherwise(F.col("diff_type")))
            .filter(F.col("diff_type").isNotNull() | marked))


def resolution(direction: str, strategy: str) -> tuple[str, str, str | None, bool]:
    """(action, logged strategy, resolved side, counted as conflict) for a differing key."""
    if direction == "A_TO_B":
        return UPDATE_TO_B, DIRECTION_FORCED, "A", False
    if direction == "B_TO_A":
        return UPDATE_TO_A, DIRECTION_FORCED, "B", False
    if strategy == "SOURCE_A_WINS":
        return UPDATE_TO_B, "SOURCE_A_WINS", "A", True
    if strategy == "SOURCE_B_WINS":
        return UPDATE_TO_A, "SOURCE_B_WINS", "B", True
    return CONFLICT, "ERROR_ON_CONFLICT", None, True


def resolve_conflicts(diff: DataFrame, direction: str, strategy: str) -> DataFrame:
    """Give every diff row its ``action``, ``logged_strategy``, ``resolved_side`` and
    ``counted_conflict``.  One decision per table, so the choice is a literal
    Catalyst folds into the projection."""
    action, logged, side, counted = resolution(direction, strategy)
    cand = F.col("diff_type") == CONFLICT_CANDIDATE
    return (diff
            .withColumn("action", F.when(cand, F.lit(action)).otherwise(F.col("diff_type")))
            .withColumn("logged_strategy", F.when(cand, F.lit(logged)))
            .withColumn("resolved_side", F.when(cand, F.lit(side)).cast("string"))
            .withColumn("counted_conflict", F.coalesce(cand & F.lit(counted), F.lit(False))))


def mode_actions(mode: str) -> tuple[str, ...]:
    """The write actions a sync mode keeps."""
    inserts = (INSERT_TO_A, INSERT_TO_B)
    updates = (UPDATE_TO_A, UPDATE_TO_B)
    if mode == "INSERT":
        return inserts
    if mode == "UPDATE":
        return updates
    if mode == "INSERT_UPDATE":
        return inserts + updates
    raise ValueError(f"unknown sync mode {mode}")


def mode_filter(plan: DataFrame, mode: str) -> DataFrame:
    """The operations a mode applies; standing conflicts and skipped kinds drop out."""
    return plan.filter(F.col("action").isin(*mode_actions(mode)))


def plan_table(a: DataFrame, b: DataFrame, spec: SyncSpec, direction: str, strategy: str,
               keep_repeats: bool = False, hashes: RowHashes = row_hashes) -> DataFrame:
    """Diff, direction filter and resolution: every planned or standing row of a table.

    With ``keep_repeats`` the plan also keeps marker rows (NULL ``diff_type``
    and ``action``) for repeated or conflicting keys that need no operation.
    """
    kept = direction_filter(table_diff(a, b, spec, keep_repeats, hashes), direction)
    if not keep_repeats:
        kept = kept.filter(F.col("diff_type").isNotNull())
    return resolve_conflicts(kept, direction, strategy)


def counter_columns(mode: str) -> list[Column]:
    kept = set(mode_actions(mode))

    def n(action):
        return (F.count_if(F.col("action") == action) if action in kept else F.lit(0)).cast("bigint")

    conflicts = F.count_if(F.col("counted_conflict")).cast("bigint")
    return [
        n(INSERT_TO_A).alias("inserts_to_a"),
        n(INSERT_TO_B).alias("inserts_to_b"),
        n(UPDATE_TO_A).alias("updates_to_a"),
        n(UPDATE_TO_B).alias("updates_to_b"),
        conflicts.alias("conflicts"),
    ]


def sync_counters(plan: DataFrame, mode: str) -> DataFrame:
    """One row: the four operation counts under the mode, the conflict count
    (conflicts are counted before the mode filter) and the status."""
    return (plan.agg(*counter_columns(mode))
            .withColumn("status", F.when(F.col("conflicts") > 0, F.lit("SUCCESS_WITH_CONFLICTS"))
                        .otherwise(F.lit("SUCCESS"))))
