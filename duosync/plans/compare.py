"""Comparison jobs over the business copies of a store.

Each function takes a session and the folder of a store (one Parquet dataset
per table copy plus the control tables) and returns a lazy DataFrame.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.operators import drift
from duosync.operators.apply import (
    apply_inserts, apply_updates, apply_upsert, change_set, conflict_log, pk_display,
)
from duosync.operators.diff import (
    counter_columns, lob_only_changes, plan_table, resolution, resolve_conflicts, sync_counters, table_diff,
)
from duosync.operators.fingerprint import canonicalize, key_fingerprints, row_fingerprints
from duosync.plans.context import BUSINESS_TABLES, table_context
from duosync.policy import (
    CONFLICT_CANDIDATE, INSERT_TO_A, INSERT_TO_B, MODES, UPDATE_TO_A, UPDATE_TO_B,
)


def _both_sides(fa: DataFrame, fb: DataFrame) -> DataFrame:
    return fa.withColumn("side", F.lit("A")).unionByName(fb.withColumn("side", F.lit("B")))


def key_fingerprint_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Distinct keys of both copies with their key fingerprint."""
    ctx = table_context(spark, root, table)
    key = list(ctx.spec.key)
    out = _both_sides(key_fingerprints(ctx.a, key), key_fingerprints(ctx.b, key))
    return out.select("side", *key, "pk_hash_key")


def account_key_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Key fingerprint of every distinct account on both sides."""
    return key_fingerprint_table(spark, root, "ACCOUNT")


def purchase_line_key_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of the composite (purchase_id, line_no) key on both sides."""
    return key_fingerprint_table(spark, root, "PURCHASE_LINE")


def product_row_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Key and row fingerprints of every distinct product row on both sides."""
    ctx = table_context(spark, root, "PRODUCT")
    out = _both_sides(row_fingerprints(ctx.a, ctx.spec), row_fingerprints(ctx.b, ctx.spec))
    return out.select("side", *ctx.spec.key, "pk_hash_key", "row_hash")


def account_lob_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Row fingerprints of accounts, long notes included through their own digest."""
    ctx = table_context(spark, root, "ACCOUNT")
    out = _both_sides(row_fingerprints(ctx.a, ctx.spec, with_key_hash=False),
                      row_fingerprints(ctx.b, ctx.spec, with_key_hash=False))
    return out.select("side", *ctx.spec.key, "row_hash")


def canonical_row_text(spark: SparkSession, root: str) -> DataFrame:
    """Canonical key and row text of every business row on both sides, repeats included."""
    parts = []
    for t in BUSINESS_TABLES:
        ctx = table_context(spark, root, t)
        for side, df in (("A", ctx.a), ("B", ctx.b)):
            parts.append(canonicalize(df, ctx.spec).select(
                F.lit(t).alias("table_name"), F.lit(side).alias("side"), "key_text", "row_text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diff_of(spark: SparkSession, root: str, table: str) -> DataFrame:
    ctx = table_context(spark, root, table)
    return table_diff(ctx.a, ctx.b, ctx.spec).select(*ctx.spec.key, "diff_type")


def account_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every account key whose copies differ, by diff type."""
    return diff_of(spark, root, "ACCOUNT")


def purchase_line_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase-line key whose copies differ or exist on one side only."""
    return diff_of(spark, root, "PURCHASE_LINE")


def direction_filter_a_to_b(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-line differences a one-way A_TO_B sync acts on, resolved."""
    ctx = table_context(spark, root, "PURCHASE_LINE")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, "A_TO_B", ctx.policy.conflict_strategy)
    return plan.select(*ctx.spec.key, "action", "logged_strategy", "resolved_side")


# Settings compared by the resolution report: (setting, direction, strategy).
RESOLUTION_SETTINGS = (
    ("A_TO_B", "A_TO_B", "SOURCE_A_WINS"),
    ("B_TO_A", "B_TO_A", "SOURCE_A_WINS"),
    ("SOURCE_A_WINS", "BIDIRECTIONAL", "SOURCE_A_WINS"),
    ("SOURCE_B_WINS", "BIDIRECTIONAL", "SOURCE_B_WINS"),
    ("ERROR_ON_CONFLICT", "BIDIRECTIONAL", "ERROR_ON_CONFLICT"),
)


def resolve_product_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Each differing product key resolved under each direction and strategy."""
    ctx = table_context(spark, root, "PRODUCT")
    cand = table_diff(ctx.a, ctx.b, ctx.spec).filter(F.col("diff_type") == CONFLICT_CANDIDATE)
    key = list(ctx.spec.key)
    parts = []
    for setting, direction, strategy in RESOLUTION_SETTINGS:
        action, logged, side, counted = resolution(direction, strategy)
        parts.append(cand.select(*key, F.lit(setting).alias("setting"), F.lit(action).alias("action"),
                                 F.lit(logged).alias("logged_strategy"),
                                 F.lit(side).cast("string").alias("resolved_side"),
                                 F.lit(counted).alias("counted_conflict")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_mode_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Account operation counts under each sync mode, from one pass over the plan."""
    ctx = table_context(spark, root, "ACCOUNT")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, ctx.policy.direction, ctx.policy.conflict_strategy)
    aggs = []
    for mode in MODES:
        aggs.append(F.struct(F.lit(mode).alias("mode"), *counter_columns(mode)))
    return plan.agg(F.array(*aggs).alias("m")).select(F.explode("m").alias("r")).select(
        "r.mode", "r.inserts_to_a", "r.inserts_to_b", "r.updates_to_a", "r.updates_to_b", "r.conflicts")


def table_counters(spark: SparkSession, root: str, table: str, mode: str | None = None) -> DataFrame:
    ctx = table_context(spark, root, table)
    p = ctx.policy.with_mode(mode)
    plan = plan_table(ctx.a, ctx.b, ctx.spec, p.direction, p.conflict_strategy)
    return sync_counters(plan, p.sync_mode)


def purchase_line_sync_counters(spark: SparkSession, root: str) -> DataFrame:
    """Dry-run counters and status of the purchase lines under their policy."""
    return table_counters(spark, root, "PURCHASE_LINE")


def account_change_set_to_b(spark: SparkSession, root: str) -> DataFrame:
    """A's synced account rows behind every planned insert and update into B."""
    ctx = table_context(spark, root, "ACCOUNT")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, ctx.policy.direction, ctx.policy.conflict_strategy)
    return change_set(ctx.a, plan, ctx.spec, [INSERT_TO_B, UPDATE_TO_B])


def account_conflict_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per account key whose copies differ, with both rows as JSON."""
    ctx = table_context(spark, root, "ACCOUNT")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, ctx.policy.direction, ctx.policy.conflict_strategy)
    return conflict_log(ctx.a, ctx.b, plan, ctx.spec)


def product_conflict_log(spark: SparkSession, root: str) -> DataFrame:
    """Standing product conflicts left by ERROR_ON_CONFLICT, with both labels and prices."""
    ctx = table_context(spark, root, "PRODUCT")
    key = list(ctx.spec.key)
    plan = plan_table(ctx.a, ctx.b, ctx.spec, ctx.policy.direction, ctx.policy.conflict_strategy)
    cand = plan.filter(F.col("diff_type") == CONFLICT_CANDIDATE).select(*key, "logged_strategy", "resolved_side")
    ra = ctx.a.select(*key, F.col("label").alias("label_a"), F.col("unit_price").alias("price_a")).dropDuplicates(key)
    rb = ctx.b.select(*key, F.col("label").alias("label_b"), F.col("unit_price").alias("price_b")).dropDuplicates(key)
    j = cand.join(ra, key, "left").join(rb, key, "left")
    return j.select(*key, pk_display(j, key).alias("pk_display"), "label_a", "label_b", "price_a", "price_b",
                    F.col("logged_strategy").alias("strategy"), "resolved_side")


def apply_inserts_products_b(spark: SparkSession, root: str) -> DataFrame:
    """New B product copy after adding the products only A has; B's rows unchanged."""
    ctx = table_context(spark, root, "PRODUCT")
    plan = resolve_conflicts(table_diff(ctx.a, ctx.b, ctx.spec), "BIDIRECTIONAL", "ERROR_ON_CONFLICT")
    return apply_inserts(ctx.b, ctx.a, plan, ctx.spec, INSERT_TO_B)


def apply_updates_accounts_b(spark: SparkSession, root: str) -> DataFrame:
    """New B account copy after overwriting differing accounts with A's synced values."""
    ctx = table_context(spark, root, "ACCOUNT")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, "BIDIRECTIONAL", "SOURCE_A_WINS")
    return apply_updates(ctx.b, ctx.a, plan, ctx.spec, UPDATE_TO_B)


def apply_upsert_purchase_lines_a(spark: SparkSession, root: str) -> DataFrame:
    """New A purchase-line copy after a one-way B_TO_A insert-and-update."""
    ctx = table_context(spark, root, "PURCHASE_LINE")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, "B_TO_A", ctx.policy.conflict_strategy)
    return apply_upsert(ctx.a, ctx.b, plan, ctx.spec, INSERT_TO_A, UPDATE_TO_A)




def drift_by_column(spark: SparkSession, root: str) -> DataFrame:
    """For each business table, the columns that make its copies differ and how, to see what to exclude or clean."""
    out = None
    for table in BUSINESS_TABLES:
        ctx = table_context(spark, root, table)
        one = drift.drift_by_column(ctx.a, ctx.b, ctx.spec).select(F.lit(table).alias("table_name"), "*")
        out = one if out is None else out.union(one)
    return out


def lob_only_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose copies differ only in their large notes text, with the
    text size on each side: the traffic a sync spends on large objects alone."""
    ctx = table_context(spark, root, "ACCOUNT")
    return lob_only_changes(ctx.a, ctx.b, ctx.spec)


# Reference SQL (DuckDB dialect, tables registered as views under their file
# names) stating what the jobs above return.

ACCOUNT_DIFF_SQL = """
WITH a AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_a),
     b AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_b)
SELECT coalesce(a.account_id, b.account_id) AS account_id,
       CASE WHEN b.account_id IS NULL THEN 'INSERT_TO_B'
            WHEN a.account_id IS NULL THEN 'INSERT_TO_A'
            ELSE 'CONFLICT_CANDIDATE' END AS diff_type
FROM a FULL JOIN b ON a.account_id IS NOT DISTINCT FROM b.account_id
WHERE a.account_id IS NULL OR b.account_id IS NULL
   OR a.full_name IS DISTINCT FROM b.full_name
   OR a.email IS DISTINCT FROM b.email
   OR a.notes IS DISTINCT FROM b.notes
"""

PURCHASE_LINE_DIFF_SQL = """
WITH a AS (SELECT DISTINCT purchase_id, line_no, product_id, quantity FROM purchase_line_a),
     b AS (SELECT DISTINCT purchase_id, line_no, product_id, quantity FROM purchase_line_b),
     j AS (SELECT coalesce(a.purchase_id, b.purchase_id) AS purchase_id,
                  coalesce(a.line_no, b.line_no) AS line_no,
                  CASE WHEN b.purchase_id IS NULL THEN 'INSERT_TO_B'
                       WHEN a.purchase_id IS NULL THEN 'INSERT_TO_A'
                       ELSE 'CONFLICT_CANDIDATE' END AS diff_type
           FROM a FULL JOIN b ON a.purchase_id = b.purchase_id AND a.line_no = b.line_no
           WHERE a.purchase_id IS NULL OR b.purchase_id IS NULL
              OR a.product_id IS DISTINCT FROM b.product_id
              OR a.quantity IS DISTINCT FROM b.quantity)
SELECT * FROM j
"""

def _drift_sql(table: str, file: str, key: str, columns: str) -> str:
    """Kinds of difference per column; ``columns`` marks those that are text with a star."""
    names = [c.strip("*") for c in columns.split()]
    same = " + ".join(f"(a.{c} IS DISTINCT FROM b.{c})::INT" for c in names)
    one = ("(SELECT {k}, {cols} FROM (SELECT DISTINCT {k}, {cols} FROM {f}) QUALIFY count(*) OVER (PARTITION BY {k}) = 1)")
    a, b = (one.format(k=key, cols=", ".join(names), f=f"{file}_{s}") for s in "ab")
    parts = []
    for c in columns.split():
        name, text = c.strip("*"), c.endswith("*")
        bare = [f"trim({s}.{name}, ' ')" for s in "ab"]
        folded = [f"translate({x}, '{ascii_uppercase}', '{ascii_lowercase}')" for x in bare]
        kind = f"WHEN coalesce(a.{name}, '') = coalesce(b.{name}, '') THEN 'EMPTY' " if text else ""
        kind += f"WHEN a.{name} IS NULL OR b.{name} IS NULL THEN 'NULL' "
        kind += f"WHEN {bare[0]} = {bare[1]} THEN 'SPACE' WHEN {folded[0]} = {folded[1]} THEN 'CASE' " if text else ""
        parts.append(f"""SELECT '{table}' AS table_name, '{name.upper()}' AS column_name, CASE {kind} ELSE 'VALUE' END AS kind,
       count(*) AS differing_keys, count(*) FILTER (WHERE {same} = 1) AS only_cause
FROM {a} a JOIN {b} b USING ({key}) WHERE a.{name} IS DISTINCT FROM b.{name} GROUP BY ALL""")
    return "\nUNION ALL\n".join(parts)


DRIFT_BY_COLUMN_SQL = "\nUNION ALL\n".join([
    _drift_sql("ACCOUNT", "account", "account_id", "full_name* email* notes*"),
    _drift_sql("PRODUCT", "product", "product_id", "label* unit_price active*"),
    _drift_sql("PURCHASE", "purchase", "purchase_id", "account_id purchased_at status* channel*"),
    _drift_sql("PURCHASE_LINE", "purchase_line", "purchase_id, line_no", "product_id quantity")])

DIRECTION_FILTER_A_TO_B_SQL = f"""
SELECT purchase_id, line_no,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'UPDATE_TO_B' ELSE diff_type END AS action,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'DIRECTION_FORCED' END AS logged_strategy,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'A' END AS resolved_side
FROM ({PURCHASE_LINE_DIFF_SQL}) d
WHERE diff_type <> 'INSERT_TO_A'
"""

ACCOUNT_MODE_MATRIX_SQL = f"""
WITH d AS ({ACCOUNT_DIFF_SQL}),
     c AS (SELECT count(*) FILTER (WHERE diff_type = 'INSERT_TO_A') AS ia,
                  count(*) FILTER (WHERE diff_type = 'INSERT_TO_B') AS ib,
                  count(*) FILTER (WHERE diff_type = 'CONFLICT_CANDIDATE') AS cc FROM d)
SELECT 'INSERT' AS mode, ia AS inserts_to_a, ib AS inserts_to_b, 0 AS updates_to_a, 0 AS updates_to_b,
       cc AS conflicts FROM c
UNION ALL SELECT 'UPDATE', 0, 0, 0, cc, cc FROM c
UNION ALL SELECT 'INSERT_UPDATE', ia, ib, 0, cc, cc FROM c
"""

PURCHASE_LINE_SYNC_COUNTERS_SQL = f"""
WITH d AS ({PURCHASE_LINE_DIFF_SQL})
SELECT count(*) FILTER (WHERE diff_type = 'INSERT_TO_A') AS inserts_to_a,
       count(*) FILTER (WHERE diff_type = 'INSERT_TO_B') AS inserts_to_b,
       0 AS updates_to_a,
       count(*) FILTER (WHERE diff_type = 'CONFLICT_CANDIDATE') AS updates_to_b,
       count(*) FILTER (WHERE diff_type = 'CONFLICT_CANDIDATE') AS conflicts,
       CASE WHEN count(*) FILTER (WHERE diff_type = 'CONFLICT_CANDIDATE') > 0
            THEN 'SUCCESS_WITH_CONFLICTS' ELSE 'SUCCESS' END AS status
FROM d
"""

ACCOUNT_KEY_FINGERPRINTS_SQL = """
SELECT DISTINCT 'A' AS side, account_id, upper(sha256(CAST(account_id AS VARCHAR))) AS pk_hash_key FROM account_a
UNION ALL
SELECT DISTINCT 'B', account_id, upper(sha256(CAST(account_id AS VARCHAR))) FROM account_b
"""

PURCHASE_LINE_KEY_FINGERPRINTS_SQL = """
SELECT DISTINCT 'A' AS side, purchase_id, line_no,
       upper(sha256(CAST(purchase_id AS VARCHAR) || '~~' || CAST(line_no AS VARCHAR))) AS pk_hash_key
FROM purchase_line_a
UNION ALL
SELECT DISTINCT 'B', purchase_id, line_no,
       upper(sha256(CAST(purchase_id AS VARCHAR) || '~~' || CAST(line_no AS VARCHAR)))
FROM purchase_line_b
"""

PRODUCT_CANDIDATES_SQL = """
SELECT a.product_id
FROM (SELECT DISTINCT * FROM product_a) a JOIN (SELECT DISTINCT * FROM product_b) b USING (product_id)
WHERE a.label IS DISTINCT FROM b.label OR a.unit_price IS DISTINCT FROM b.unit_price
   OR a.active IS DISTINCT FROM b.active
"""

RESOLVE_PRODUCT_CONFLICTS_SQL = f"""
WITH c AS ({PRODUCT_CANDIDATES_SQL}),
     s(setting, action, logged_strategy, resolved_side, counted_conflict) AS (VALUES
       ('A_TO_B', 'UPDATE_TO_B', 'DIRECTION_FORCED', 'A', false),
       ('B_TO_A', 'UPDATE_TO_A', 'DIRECTION_FORCED', 'B', false),
       ('SOURCE_A_WINS', 'UPDATE_TO_B', 'SOURCE_A_WINS', 'A', true),
       ('SOURCE_B_WINS', 'UPDATE_TO_A', 'SOURCE_B_WINS', 'B', true),
       ('ERROR_ON_CONFLICT', 'CONFLICT', 'ERROR_ON_CONFLICT', NULL, true))
SELECT c.product_id, s.* FROM c, s
"""

PRODUCT_CONFLICT_LOG_SQL = f"""
SELECT c.product_id, 'PRODUCT_ID=' || c.product_id AS pk_display,
       a.label AS label_a, b.label AS label_b, a.unit_price AS price_a, b.unit_price AS price_b,
       'ERROR_ON_CONFLICT' AS strategy, CAST(NULL AS VARCHAR) AS resolved_side
FROM ({PRODUCT_CANDIDATES_SQL}) c
JOIN (SELECT DISTINCT * FROM product_a) a USING (product_id)
JOIN (SELECT DISTINCT * FROM product_b) b USING (product_id)
"""

ACCOUNT_CHANGE_SET_TO_B_SQL = f"""
SELECT a.account_id, a.full_name, a.email, a.notes,
       CASE WHEN d.diff_type = 'INSERT_TO_B' THEN 'INSERT_TO_B' ELSE 'UPDATE_TO_B' END AS action
FROM ({ACCOUNT_DIFF_SQL}) d
JOIN (SELECT DISTINCT account_id, full_name, email, notes FROM account_a) a USING (account_id)
WHERE d.diff_type IN ('INSERT_TO_B', 'CONFLICT_CANDIDATE')
"""

ACCOUNT_CONFLICT_LOG_SQL = f"""
SELECT d.account_id, upper(sha256(CAST(d.account_id AS VARCHAR))) AS pk_hash_key,
       'ACCOUNT_ID=' || d.account_id AS pk_display,
       CAST(json_object('ACCOUNT_ID', a.account_id, 'FULL_NAME', a.full_name, 'EMAIL', a.email) AS VARCHAR)
         AS value_a,
       CAST(json_object('ACCOUNT_ID', b.account_id, 'FULL_NAME', b.full_name, 'EMAIL', b.email) AS VARCHAR)
         AS value_b,
       'SOURCE_A_WINS' AS strategy, 'A' AS resolved_side
FROM ({ACCOUNT_DIFF_SQL}) d
JOIN (SELECT DISTINCT account_id, full_name, email, notes FROM account_a) a USING (account_id)
JOIN (SELECT DISTINCT account_id, full_name, email, notes FROM account_b) b USING (account_id)
WHERE d.diff_type = 'CONFLICT_CANDIDATE'
"""

APPLY_INSERTS_PRODUCTS_B_SQL = """
SELECT DISTINCT * FROM product_b
UNION ALL
SELECT DISTINCT * FROM product_a WHERE product_id NOT IN (SELECT product_id FROM product_b)
"""

APPLY_UPDATES_ACCOUNTS_B_SQL = """
WITH b AS (SELECT DISTINCT * FROM account_b),
     a AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_a)
SELECT b.account_id,
       CASE WHEN a.account_id IS NULL THEN b.full_name ELSE a.full_name END AS full_name,
       CASE WHEN a.account_id IS NULL THEN b.email ELSE a.email END AS email,
       b.created_at,
       CASE WHEN a.account_id IS NULL THEN b.notes ELSE a.notes END AS notes
FROM b LEFT JOIN a ON a.account_id = b.account_id
"""

APPLY_UPSERT_PURCHASE_LINES_A_SQL = """
SELECT DISTINCT * FROM purchase_line_b
UNION ALL
SELECT DISTINCT * FROM purchase_line_a a
WHERE NOT EXISTS (SELECT 1 FROM purchase_line_b b WHERE b.purchase_id = a.purchase_id AND b.line_no = a.line_no)
"""

LOB_ONLY_ACCOUNT_CHANGES_SQL = """
WITH a AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_a),
     b AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_b)
SELECT a.account_id, coalesce(length(a.notes), 0) AS lob_chars_a, coalesce(length(b.notes), 0) AS lob_chars_b
FROM a JOIN b ON a.account_id = b.account_id
WHERE a.full_name IS NOT DISTINCT FROM b.full_name AND a.email IS NOT DISTINCT FROM b.email
  AND a.notes IS DISTINCT FROM b.notes
"""
