"""Catalog jobs: compatibility checks, eligibility, discovery, policy upkeep,
key resolution, sync projection, table bootstrap and FK catalog integrity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.functions.times import wall_clock
from duosync.operators import compat
from duosync.operators.quality import conflicting_keys
from duosync.plans.context import BUSINESS_TABLES, table_context
from duosync.session import cut_lineage, workspace_dir
from duosync.sources.audit import AuditStore, new_id, utc_now
from duosync.sources.catalog import catalog_columns, catalog_tables, fk_constraints, sync_policies
from duosync.sources.files import column_map, side_file, try_read_side


def audit_store(spark: SparkSession, out: str | None = None) -> AuditStore:
    return AuditStore(out or f"{workspace_dir(spark)}/audit")


def non_unique_tables(spark: SparkSession, root: str, tables=BUSINESS_TABLES) -> DataFrame:
    """Names of the tables whose data holds, on some side, a key with two different rows."""
    parts = []
    for t in tables:
        if try_read_side(spark, root, t, "A") is None or try_read_side(spark, root, t, "B") is None:
            continue
        ctx = table_context(spark, root, t)
        for df in (ctx.a, ctx.b):
            parts.append(conflicting_keys(df, ctx.spec.key).select(F.lit(t).alias("table_name")).distinct())
    if not parts:
        return spark.createDataFrame([], "table_name string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Several checks ask for these few names; the data is scanned once.
    return cut_lineage(out.distinct())


def effective_keys(spark: SparkSession, root: str) -> DataFrame:
    """Match key of each side-A table: declared first, configured as fallback."""
    return compat.effective_keys(catalog_tables(spark, root), sync_policies(spark, root))


def column_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """First failing column rule per column of every table with columns on both sides."""
    return compat.column_compatibility(catalog_columns(spark, root), effective_keys(spark, root))


def table_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """Table-level blockers, duplicate business keys checked on the data."""
    return compat.table_compatibility(catalog_tables(spark, root), sync_policies(spark, root),
                                      non_unique_tables(spark, root))


def catalog_issues(spark: SparkSession, root: str, check_data: bool = True) -> DataFrame:
    """Every structural issue.  ``check_data`` also scans the business copies
    for keys held by different rows (KEY_NOT_UNIQUE); a sync skips it because
    its own diff pass finds those keys."""
    return compat.catalog_issues(catalog_tables(spark, root), catalog_columns(spark, root),
                                 sync_policies(spark, root), non_unique_tables(spark, root) if check_data else None)


def run_compatibility_check(spark: SparkSession, root: str, audit: AuditStore | None = None,
                            check_id: str | None = None, now: datetime | None = None
                            ) -> tuple[str, DataFrame, bool]:
    """Check every catalog table, store the issues under one check id and tell
    whether any table is blocked.  Returns (check id, stored issues, blocked)."""
    audit = audit or audit_store(spark)
    now = now or utc_now()
    check_id = check_id or new_id("check", now)
    issues = catalog_issues(spark, root).withColumn("check_id", F.lit(check_id)).withColumn(
        "logged_at", wall_clock(now))
    audit.append("issue", issues)
    stored = audit.read(spark, "issue").filter(F.col("check_id") == check_id)
    blocked = not stored.filter(F.col("severity") == compat.BLOCKING).isEmpty()
    return check_id, stored, blocked


def check_catalog_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """All structural issues of every catalog table, stored under a new check id."""
    _, stored, _ = run_compatibility_check(spark, root)
    return stored.select("table_name", "column_name", "issue_type", "severity")


def blocking_summary(spark: SparkSession, root: str) -> DataFrame:
    """BLOCKING issues of a new catalog check, per table and issue type."""
    _, stored, _ = run_compatibility_check(spark, root)
    return compat.blocking_summary(stored)


def eligible_tables(spark: SparkSession, root: str) -> DataFrame:
    """Configured tables that may sync now: active and free of blocking issues."""
    return compat.eligible_tables(sync_policies(spark, root), catalog_issues(spark, root))


def discover_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary tables on both sides with the default policy."""
    return compat.discover_tables(catalog_tables(spark, root))


def extend_policies(spark: SparkSession, root: str) -> DataFrame:
    """Existing policies plus a profile for every common table without one."""
    return compat.extend_policies(sync_policies(spark, root), catalog_tables(spark, root),
                                  catalog_columns(spark, root))


def policy_catalog_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Policies that name no side-A table exactly."""
    return compat.policy_catalog_orphans(sync_policies(spark, root), catalog_tables(spark, root))


def sync_projection(spark: SparkSession, root: str) -> DataFrame:
    """Columns each common table syncs."""
    return compat.sync_columns(catalog_columns(spark, root), catalog_tables(spark, root), sync_policies(spark, root))


def bootstrap_missing_tables(spark: SparkSession, root: str, dry_run: bool = False,
                             out: str | None = None, run_id: str | None = None,
                             now: datetime | None = None) -> DataFrame:
    """Columns to create in B for each active configured table present only in A.

    Outside a dry run, a table whose A copy is in the store is created in the
    output folder as an empty B copy with the planned columns (the normal
    inserts then fill it) and TABLE_CREATED_IN_B is logged.
    """
    plan = compat.bootstrap_plan(catalog_tables(spark, root), catalog_columns(spark, root),
                                 sync_policies(spark, root))
    if dry_run:
        return plan
    now = now or utc_now()
    run_id = run_id or new_id("run", now)
    out = out or f"{workspace_dir(spark)}/tables/{run_id}"
    by_table: dict[str, list[str]] = {}
    for r in plan.select("table_name", "column_name", "column_id").orderBy("table_name", "column_id").collect():
        by_table.setdefault(r["table_name"], []).append(r["column_name"])
    events = []
    for table, cols in by_table.items():
        a = try_read_side(spark, root, table, "A")
        if a is None:
            continue
        a.select(*column_map(a, cols)).filter(F.lit(False)).write.mode("errorifexists").parquet(
            f"{out}/{side_file(table, 'B')}.parquet")
        events.append({"run_id": run_id, "table_name": table, "event_type": "TABLE_CREATED_IN_B",
                       "severity": "WARNING", "detail": ",".join(cols), "logged_at": now})
    audit_store(spark).append_rows(spark, "event", events)
    return plan


def fk_catalog_integrity(spark: SparkSession, root: str) -> DataFrame:
    """FK constraints that name tables or columns side A's catalog lacks."""
    return compat.fk_catalog_integrity(fk_constraints(spark, root), catalog_tables(spark, root),
                                       catalog_columns(spark, root))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_UNSUPPORTED = ", ".join(f"'{t}'" for t in compat.UNSUPPORTED_CATALOG_TYPES)
_LOB = ", ".join(f"'{t}'" for t in compat.LOB_CATALOG_TYPES)

EFFECTIVE_KEYS_SQL = """
WITH a AS (SELECT table_name, first(key_columns) FILTER (WHERE key_columns IS NOT NULL) AS declared
           FROM catalog_table WHERE side = 'A' GROUP BY table_name),
     p AS (SELECT upper(trim(table_name)) AS table_name,
                  first(key_columns) FILTER (WHERE key_columns IS NOT NULL) AS configured
           FROM sync_policy GROUP BY 1)
SELECT a.table_name, coalesce(declared, configured) AS key_columns,
       CASE WHEN declared IS NOT NULL THEN 'DECLARED' WHEN configured IS NOT NULL THEN 'CONFIGURED'
            ELSE 'NONE' END AS source
FROM a LEFT JOIN p ON p.table_name = a.table_name
"""

COLUMN_COMPATIBILITY_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM catalog_column),
     a AS (SELECT * FROM c WHERE side = 'A'), b AS (SELECT * FROM c WHERE side = 'B'),
     common AS (SELECT table_name FROM a INTERSECT SELECT table_name FROM b),
     k AS ({EFFECTIVE_KEYS_SQL}),
     j AS (SELECT coalesce(a.table_name, b.table_name) AS table_name,
                  coalesce(a.column_name, b.column_name) AS column_name,
                  a.data_type AS adt, b.data_type AS bdt,
                  a.data_length AS al, b.data_length AS bl, a.data_precision AS ap, b.data_precision AS bp,
                  a.data_scale AS asc_, b.data_scale AS bs, a.nullable AS an, b.nullable AS bn
           FROM a FULL JOIN b ON a.table_name = b.table_name AND a.column_name = b.column_name),
     r AS (SELECT j.table_name, j.column_name,
                  CASE WHEN adt IS NULL THEN 'MISSING_IN_A'
                       WHEN bdt IS NULL THEN 'MISSING_IN_B'
                       WHEN adt IN ({_UNSUPPORTED}) OR bdt IN ({_UNSUPPORTED}) THEN 'UNSUPPORTED_TYPE'
                       WHEN adt <> bdt THEN 'TYPE_MISMATCH'
                       WHEN al IS DISTINCT FROM bl OR ap IS DISTINCT FROM bp OR asc_ IS DISTINCT FROM bs
                         THEN 'LENGTH_MISMATCH'
                       WHEN an IS DISTINCT FROM bn THEN 'NULLABLE_MISMATCH' END AS issue_type,
                  coalesce(list_contains(k.key_columns, j.column_name), false) AS is_key
           FROM j JOIN common ON common.table_name = j.table_name
           LEFT JOIN k ON k.table_name = j.table_name)
SELECT table_name, column_name, issue_type,
       CASE WHEN issue_type IN ('MISSING_IN_A', 'MISSING_IN_B', 'UNSUPPORTED_TYPE')
            THEN CASE WHEN is_key THEN 'BLOCKING' ELSE 'WARNING' END
            WHEN issue_type = 'NULLABLE_MISMATCH' THEN 'WARNING' ELSE 'BLOCKING' END AS severity
FROM r WHERE issue_type IS NOT NULL
"""


def _dup_tables_sql() -> str:
    from duosync.plans.checks import BUSINESS_KEY_COLUMNS
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {f}_{s}) "
        f"GROUP BY ALL HAVING count(*) > 1)"
        for t, (f, k) in BUSINESS_KEY_COLUMNS.items() for s in ("a", "b"))


TABLE_COMPATIBILITY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM catalog_table),
     names AS (SELECT DISTINCT table_name FROM t),
     a AS (SELECT table_name, first(key_columns) FILTER (WHERE key_columns IS NOT NULL) AS key_a
           FROM t WHERE side = 'A' AND table_kind = 'TABLE' GROUP BY 1),
     b AS (SELECT table_name, first(key_columns) FILTER (WHERE key_columns IS NOT NULL) AS key_b
           FROM t WHERE side = 'B' AND table_kind = 'TABLE' GROUP BY 1),
     p AS (SELECT upper(trim(table_name)) AS table_name,
                  first(key_columns) FILTER (WHERE key_columns IS NOT NULL) AS key_p
           FROM sync_policy GROUP BY 1),
     d AS (SELECT DISTINCT table_name FROM ({_dup_tables_sql()})),
     j AS (SELECT n.table_name, a.table_name IS NOT NULL AS on_a, b.table_name IS NOT NULL AS on_b,
                  key_a, key_b, key_p, d.table_name IS NOT NULL AS is_dup
           FROM names n LEFT JOIN a ON a.table_name = n.table_name LEFT JOIN b ON b.table_name = n.table_name
           LEFT JOIN p ON p.table_name = n.table_name LEFT JOIN d ON d.table_name = n.table_name),
     f AS (SELECT table_name, key_b,
                  CASE WHEN NOT on_a THEN 'MISSING_IN_A' WHEN NOT on_b THEN 'MISSING_IN_B'
                       WHEN key_a IS NULL AND key_p IS NULL THEN 'PK_MISSING'
                       WHEN is_dup THEN 'KEY_NOT_UNIQUE'
                       WHEN key_a IS NOT NULL AND (key_b IS NULL OR key_a <> key_b) THEN 'PK_MISMATCH' END AS issue_type
           FROM j)
SELECT table_name, issue_type,
       CASE WHEN issue_type = 'PK_MISMATCH' AND key_b IS NULL THEN 'WARNING' ELSE 'BLOCKING' END AS severity
FROM f WHERE issue_type IS NOT NULL
"""

CHECK_CATALOG_COMPATIBILITY_SQL = f"""
WITH ti AS ({TABLE_COMPATIBILITY_SQL}),
     both_sides AS (SELECT table_name FROM catalog_table WHERE side = 'A' AND table_kind = 'TABLE'
                    INTERSECT SELECT table_name FROM catalog_table WHERE side = 'B' AND table_kind = 'TABLE'),
     ok AS (SELECT table_name FROM both_sides EXCEPT
            SELECT table_name FROM ti WHERE issue_type IN ('MISSING_IN_A', 'MISSING_IN_B', 'PK_MISSING',
                                                           'KEY_NOT_UNIQUE'))
SELECT table_name, CAST(NULL AS VARCHAR) AS column_name, issue_type, severity FROM ti
UNION ALL
SELECT c.table_name, c.column_name, c.issue_type, c.severity
FROM ({COLUMN_COMPATIBILITY_SQL}) c WHERE c.table_name IN (SELECT table_name FROM ok)
"""

BLOCKING_SUMMARY_SQL = f"""
SELECT table_name, issue_type, count(*) AS issues
FROM ({CHECK_CATALOG_COMPATIBILITY_SQL}) WHERE severity = 'BLOCKING' GROUP BY ALL
"""

ELIGIBLE_TABLES_SQL = f"""
SELECT upper(trim(table_name)) AS table_name, direction, sync_mode, conflict_strategy, priority
FROM sync_policy
WHERE enabled = 'Y' AND direction <> 'DISABLED'
  AND upper(trim(table_name)) NOT IN (SELECT table_name FROM ({CHECK_CATALOG_COMPATIBILITY_SQL})
                                      WHERE severity = 'BLOCKING')
"""

DISCOVER_TABLES_SQL = """
SELECT table_name, 'Y' AS enabled, 'BIDIRECTIONAL' AS direction, 'INSERT_UPDATE' AS sync_mode,
       'ERROR_ON_CONFLICT' AS conflict_strategy, 100 AS priority
FROM (SELECT table_name FROM catalog_table WHERE side = 'A' AND table_kind = 'TABLE'
      INTERSECT SELECT table_name FROM catalog_table WHERE side = 'B' AND table_kind = 'TABLE')
"""

EXTEND_POLICIES_SQL = f"""
SELECT table_name, direction, sync_mode, conflict_strategy, priority, excluded_columns, false AS is_new
FROM sync_policy
UNION ALL
SELECT d.table_name, 'BIDIRECTIONAL', 'INSERT', 'ERROR_ON_CONFLICT', 10, ex.cols, true
FROM ({DISCOVER_TABLES_SQL}) d
LEFT JOIN (SELECT table_name, list(column_name ORDER BY column_id) AS cols
           FROM (SELECT DISTINCT * FROM catalog_column)
           WHERE side = 'A' AND column_name IN ('START_DATE', 'VERSION') GROUP BY 1) ex
  ON ex.table_name = d.table_name
WHERE d.table_name NOT IN (SELECT upper(trim(table_name)) FROM sync_policy)
"""

POLICY_CATALOG_ORPHANS_SQL = """
SELECT table_name, upper(trim(table_name)) AS normalized_name, false AS exact_match,
       upper(trim(table_name)) IN (SELECT table_name FROM catalog_table WHERE side = 'A') AS normalized_match
FROM sync_policy
WHERE table_name NOT IN (SELECT table_name FROM catalog_table WHERE side = 'A')
"""

SYNC_PROJECTION_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM catalog_column),
     k AS ({EFFECTIVE_KEYS_SQL}),
     p AS (SELECT upper(trim(table_name)) AS table_name,
                  first(excluded_columns) FILTER (WHERE excluded_columns IS NOT NULL) AS excl
           FROM sync_policy GROUP BY 1)
SELECT a.table_name, a.column_name, a.column_id, a.data_type IN ({_LOB}) AS is_lob
FROM c a JOIN c b ON b.side = 'B' AND b.table_name = a.table_name AND b.column_name = a.column_name
LEFT JOIN k ON k.table_name = a.table_name LEFT JOIN p ON p.table_name = a.table_name
WHERE a.side = 'A' AND a.data_type NOT IN ({_UNSUPPORTED}) AND b.data_type NOT IN ({_UNSUPPORTED})
  AND (coalesce(list_contains(k.key_columns, a.column_name), false)
       OR NOT coalesce(list_contains(p.excl, a.column_name), false))
"""

BOOTSTRAP_MISSING_TABLES_SQL = f"""
WITH only_a AS (SELECT table_name FROM catalog_table WHERE side = 'A' AND table_kind = 'TABLE'
                EXCEPT SELECT table_name FROM catalog_table WHERE side = 'B'),
     p AS (SELECT upper(trim(table_name)) AS table_name,
                  first(excluded_columns) FILTER (WHERE excluded_columns IS NOT NULL) AS excl
           FROM sync_policy WHERE enabled = 'Y' AND direction <> 'DISABLED' GROUP BY 1),
     k AS ({EFFECTIVE_KEYS_SQL})
SELECT c.table_name, c.column_name, c.column_id, c.data_type, c.data_length, c.data_precision, c.data_scale,
       c.nullable
FROM (SELECT DISTINCT * FROM catalog_column WHERE side = 'A') c
JOIN only_a ON only_a.table_name = c.table_name
JOIN p ON p.table_name = c.table_name
LEFT JOIN k ON k.table_name = c.table_name
WHERE coalesce(list_contains(k.key_columns, c.column_name), false)
   OR NOT coalesce(list_contains(p.excl, c.column_name), false)
"""

FK_CATALOG_INTEGRITY_SQL = """
WITH a_tables AS (SELECT DISTINCT table_name FROM catalog_table WHERE side = 'A'),
     a_cols AS (SELECT DISTINCT table_name, column_name FROM catalog_column WHERE side = 'A')
SELECT constraint_name, 'CHILD_TABLE_MISSING' AS problem FROM fk_constraint
WHERE child_table NOT IN (SELECT table_name FROM a_tables)
UNION ALL
SELECT constraint_name, 'PARENT_TABLE_MISSING' FROM fk_constraint WHERE parent_table NOT IN (SELECT table_name FROM a_tables)
UNION ALL
SELECT DISTINCT constraint_name, 'CHILD_COLUMN_MISSING'
FROM (SELECT constraint_name, child_table AS t, unnest(child_columns) AS col FROM fk_constraint
      WHERE child_table IN (SELECT table_name FROM a_tables)) x
WHERE NOT EXISTS (SELECT 1 FROM a_cols c WHERE c.table_name = x.t AND c.column_name = x.col)
UNION ALL
SELECT DISTINCT constraint_name, 'PARENT_COLUMN_MISSING'
FROM (SELECT constraint_name, parent_table AS t, unnest(parent_columns) AS col FROM fk_constraint
      WHERE parent_table IN (SELECT table_name FROM a_tables)) x
WHERE NOT EXISTS (SELECT 1 FROM a_cols c WHERE c.table_name = x.t AND c.column_name = x.col)
UNION ALL
SELECT constraint_name, 'COLUMN_COUNT_MISMATCH' FROM fk_constraint WHERE len(child_columns) <> len(parent_columns)
"""
