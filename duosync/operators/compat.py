"""Structural checks over the two catalogs, run for a whole catalog in one job.

Inputs are the column inventory (``side, table_name, column_name, column_id,
data_type, data_length, data_precision, data_scale, nullable``), the table
inventory (``side, table_name, table_kind, key_columns, ...``) and the
normalised policies.  Issue rows carry ``table_name, column_name,
issue_type, severity``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duosync.sources.catalog import active_policies

# Catalog types that cannot be compared or copied.
UNSUPPORTED_CATALOG_TYPES = ("LONG", "LONG RAW", "BFILE", "XMLTYPE", "SDO_GEOMETRY")
# Catalog types of large objects.
LOB_CATALOG_TYPES = ("CLOB", "NCLOB", "BLOB")
# Columns a new policy profile leaves out of sync when the table has them.
DEFAULT_AUDIT_COLUMNS = ("START_DATE", "VERSION")

BLOCKING = "BLOCKING"
WARNING = "WARNING"
FINAL_TABLE_ISSUES = ("MISSING_IN_A", "MISSING_IN_B", "PK_MISSING", "KEY_NOT_UNIQUE")


def side_tables(tables: DataFrame, side: str, kind: str | None = "TABLE") -> DataFrame:
    t = tables.filter(F.col("side") == side)
    if kind is not None:
        t = t.filter(F.col("table_kind") == kind)
    return t


def effective_keys(tables: DataFrame, policies: DataFrame) -> DataFrame:
    """Match key of every side-A table: declared key, else the configured one, else none."""
    a = tables.filter(F.col("side") == "A").select("table_name", F.col("key_columns").alias("declared"))
    a = a.groupBy("table_name").agg(F.first("declared", ignorenulls=True).alias("declared"))
    p = policies.groupBy("table_name").agg(F.first("key_columns", ignorenulls=True).alias("configured"))
    j = a.join(p, "table_name", "left")
    return j.select(
        "table_name",
        F.coalesce("declared", "configured").alias("key_columns"),
        F.when(F.col("declared").isNotNull(), F.lit("DECLARED"))
        .when(F.col("configured").isNotNull(), F.lit("CONFIGURED"))
        .otherwise(F.lit("NONE")).alias("source"),
    )


def _column_pairs(columns: DataFrame) -> DataFrame:
    """Full outer join of both sides' columns on (table, exact column name),
    restricted to tables with columns on both sides."""
    cols = ["column_id", "data_type", "data_length", "data_precision", "data_scale", "nullable"]
    a = columns.filter(F.col("side") == "A").select(
        "table_name", "column_name", *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("in_a"))
    b = columns.filter(F.col("side") == "B").select(
        "table_name", "column_name", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("in_b"))
    common = (a.select("table_name").distinct().join(b.select("table_name").distinct(), "table_name"))
    pairs = a.join(b, ["table_name", "column_name"], "full_outer")
    return pairs.join(common, "table_name", "left_semi")


def column_compatibility(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """First failing rule per column of every table with columns on both sides.

    ``keys`` holds ``table_name, key_columns`` (the effective key).
    """
    pairs = _column_pairs(columns).join(keys.select("table_name", "key_columns"), "table_name", "left")
    is_key = F.coalesce(F.array_contains(F.col("key_columns"), F.col("column_name")), F.lit(False))
    in_a = F.col("in_a").isNotNull()
    in_b = F.col("in_b").isNotNull()
    unsupported = (F.col("a_data_type").isin(*UNSUPPORTED_CATALOG_TYPES)
                   | F.col("b_data_type").isin(*UNSUPPORTED_CATALOG_TYPES))
    length_differs = ~(F.col("a_data_length").eqNullSafe(F.col("b_data_length"))
                       & F.col("a_data_precision").eqNullSafe(F.col("b_data_precision"))
                       & F.col("a_data_scale").eqNullSafe(F.col("b_data_scale")))
    key_sev = F.when(is_key, F.lit(BLOCKING)).otherwise(F.lit(WARNING))
    rule = (F.when(~in_a, F.struct(F.lit("MISSING_IN_A").alias("t"), key_sev.alias("s")))
            .when(~in_b, F.struct(F.lit("MISSING_IN_B").alias("t"), key_sev.alias("s")))
            .when(unsupported, F.struct(F.lit("UNSUPPORTED_TYPE").alias("t"), key_sev.alias("s")))
            .when(F.col("a_data_type") != F.col("b_data_type"),
                  F.struct(F.lit("TYPE_MISMATCH").alias("t"), F.lit(BLOCKING).alias("s")))
            .when(length_differs, F.struct(F.lit("LENGTH_MISMATCH").alias("t"), F.lit(BLOCKING).alias("s")))
            .when(~F.col("a_nullable").eqNullSafe(F.col("b_nullable")),
                  F.struct(F.lit("NULLABLE_MISMATCH").alias("t"), F.lit(WARNING).alias("s"))))
    return (pairs.withColumn("r", rule).filter(F.col("r").isNotNull())
            .select("table_name", "column_name", F.col("r.t").alias("issue_type"),
                    F.col("r.s").alias("severity")))


def table_compatibility(tables: DataFrame, policies: DataFrame, non_unique: DataFrame | None = None) -> DataFrame:
    """The first issue of every table named in the table inventory, if it has one.

    In order, all BLOCKING: MISSING_IN_A, also for a table that neither side has
    or that is a view there; MISSING_IN_B; PK_MISSING; KEY_NOT_UNIQUE (from
    ``non_unique``: table names whose data holds a key with two different rows on
    some side).  Last PK_MISMATCH, when A declares a key and B's declared key is
    not the same ordered list: WARNING if B declares none, else BLOCKING.
    """
    names = tables.select("table_name").distinct()
    a = side_tables(tables, "A").groupBy("table_name").agg(
        F.first("key_columns", ignorenulls=True).alias("key_a"), F.lit(True).alias("on_a"))
    b = side_tables(tables, "B").groupBy("table_name").agg(
        F.first("key_columns", ignorenulls=True).alias("key_b"), F.lit(True).alias("on_b"))
    p = policies.groupBy("table_name").agg(F.first("key_columns", ignorenulls=True).alias("key_p"))
    j = names.join(a, "table_name", "left").join(b, "table_name", "left").join(p, "table_name", "left")
    if non_unique is not None:
        j = j.join(non_unique.select("table_name").distinct().withColumn("dup", F.lit(True)),
                   "table_name", "left")
    else:
        j = j.withColumn("dup", F.lit(None).cast("boolean"))
    mismatch = F.col("key_a").isNotNull() & ~F.coalesce(F.col("key_a") == F.col("key_b"), F.lit(False))
    issue = (F.when(F.col("on_a").isNull(), "MISSING_IN_A")
             .when(F.col("on_b").isNull(), "MISSING_IN_B")
             .when(F.col("key_a").isNull() & F.col("key_p").isNull(), "PK_MISSING")
             .when(F.col("dup").isNotNull(), "KEY_NOT_UNIQUE")
             .when(mismatch, "PK_MISMATCH"))
    undeclared = (F.col("issue_type") == "PK_MISMATCH") & F.col("key_b").isNull()
    return (j.withColumn("issue_type", issue).filter(F.col("issue_type").isNotNull())
            .select("table_name", "issue_type", F.when(undeclared, WARNING).otherwise(BLOCKING).alias("severity")))


def catalog_issues(tables: DataFrame, columns: DataFrame, policies: DataFrame,
                   non_unique: DataFrame | None = None) -> DataFrame:
    """Every structural issue: table rows, and column rows for tables present on
    both sides with no final table issue."""
    t_issues = table_compatibility(tables, policies, non_unique)
    keys = effective_keys(tables, policies)
    both = side_tables(tables, "A").select("table_name").join(
        side_tables(tables, "B").select("table_name"), "table_name", "left_semi").distinct()
    final = t_issues.filter(F.col("issue_type").isin(*FINAL_TABLE_ISSUES)).select("table_name")
    checkable = both.join(final, "table_name", "left_anti")
    c_issues = column_compatibility(columns.join(checkable, "table_name", "left_semi"), keys)
    return (t_issues.select("table_name", F.lit(None).cast("string").alias("column_name"),
                            "issue_type", "severity")
            .unionByName(c_issues))


def blocked_tables(issues: DataFrame) -> DataFrame:
    return issues.filter(F.col("severity") == BLOCKING).select("table_name").distinct()


def eligible_tables(policies: DataFrame, issues: DataFrame) -> DataFrame:
    """Active policies of tables with no BLOCKING issue in this check."""
    return (active_policies(policies).join(blocked_tables(issues), "table_name", "left_anti")
            .select("table_name", "direction", "sync_mode", "conflict_strategy", "priority"))


def blocking_summary(issues: DataFrame) -> DataFrame:
    return (issues.filter(F.col("severity") == BLOCKING)
            .groupBy("table_name", "issue_type").agg(F.count(F.lit(1)).alias("issues")))


def sync_columns(columns: DataFrame, tables: DataFrame, policies: DataFrame) -> DataFrame:
    """Columns each common table syncs: on both sides (exact names), supported on
    both, not excluded unless a key column; with A's position and a LOB flag."""
    pairs = _column_pairs(columns).filter(F.col("in_a").isNotNull() & F.col("in_b").isNotNull())
    keys = effective_keys(tables, policies)
    excl = policies.groupBy("table_name").agg(F.first("excluded_columns", ignorenulls=True).alias("excl"))
    j = pairs.join(keys, "table_name", "left").join(excl, "table_name", "left")
    is_key = F.coalesce(F.array_contains("key_columns", F.col("column_name")), F.lit(False))
    excluded = F.coalesce(F.array_contains("excl", F.col("column_name")), F.lit(False))
    supported = ~(F.col("a_data_type").isin(*UNSUPPORTED_CATALOG_TYPES)
                  | F.col("b_data_type").isin(*UNSUPPORTED_CATALOG_TYPES))
    return (j.filter(supported & (is_key | ~excluded))
            .select("table_name", "column_name", F.col("a_column_id").alias("column_id"),
                    F.col("a_data_type").isin(*LOB_CATALOG_TYPES).alias("is_lob")))


def discover_tables(tables: DataFrame) -> DataFrame:
    """Ordinary tables on both sides with the default policy."""
    both = (side_tables(tables, "A").select("table_name")
            .join(side_tables(tables, "B").select("table_name"), "table_name", "left_semi").distinct())
    return both.select("table_name", F.lit("Y").alias("enabled"), F.lit("BIDIRECTIONAL").alias("direction"),
                       F.lit("INSERT_UPDATE").alias("sync_mode"),
                       F.lit("ERROR_ON_CONFLICT").alias("conflict_strategy"),
                       F.lit(100).cast("int").alias("priority"))


def extend_policies(policies: DataFrame, tables: DataFrame, columns: DataFrame,
                    direction="BIDIRECTIONAL", sync_mode="INSERT", conflict_strategy="ERROR_ON_CONFLICT",
                    priority=10, audit_columns=DEFAULT_AUDIT_COLUMNS) -> DataFrame:
    """Existing policies unchanged plus a profile for every common table with none."""
    existing = policies.select(
        F.col("raw_name").alias("table_name"), "direction", "sync_mode", "conflict_strategy", "priority",
        "excluded_columns", F.lit(False).alias("is_new"))
    new_tables = discover_tables(tables).select("table_name").join(
        policies.select("table_name"), "table_name", "left_anti")
    audit = (columns.filter((F.col("side") == "A") & F.col("column_name").isin(*audit_columns))
             .groupBy("table_name")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("column_id", "column_name"))),
                              lambda s: s["column_name"]).alias("excluded_columns")))
    new = new_tables.join(audit, "table_name", "left").select(
        "table_name", F.lit(direction).alias("direction"), F.lit(sync_mode).alias("sync_mode"),
        F.lit(conflict_strategy).alias("conflict_strategy"), F.lit(priority).cast("int").alias("priority"),
        "excluded_columns", F.lit(True).alias("is_new"))
    return existing.unionByName(new)


def policy_catalog_orphans(policies: DataFrame, tables: DataFrame) -> DataFrame:
    """Policies naming no side-A table exactly, and whether the normalised name would match."""
    a_names = tables.filter(F.col("side") == "A").select("table_name").distinct()
    exact = a_names.select(F.col("table_name").alias("raw_name"), F.lit(True).alias("exact_match"))
    norm = a_names.select(F.col("table_name").alias("normalized_name"), F.lit(True).alias("normalized_match"))
    p = policies.select("raw_name", F.col("table_name").alias("normalized_name"))
    j = p.join(exact, "raw_name", "left").join(norm, "normalized_name", "left")
    return (j.select(F.col("raw_name").alias("table_name"), "normalized_name",
                     F.coalesce("exact_match", F.lit(False)).alias("exact_match"),
                     F.coalesce("normalized_match", F.lit(False)).alias("normalized_match"))
            .filter(~F.col("exact_match")))


def bootstrap_plan(tables: DataFrame, columns: DataFrame, policies: DataFrame) -> DataFrame:
    """Columns to create in B for each active configured table present only in A."""
    only_a = side_tables(tables, "A").select("table_name").join(
        tables.filter(F.col("side") == "B").select("table_name"), "table_name", "left_anti").distinct()
    act = active_policies(policies).groupBy("table_name").agg(
        F.first("excluded_columns", ignorenulls=True).alias("excl"))
    keys = effective_keys(tables, policies)
    targets = only_a.join(act, "table_name").join(keys, "table_name", "left")
    cols = columns.filter(F.col("side") == "A").join(targets, "table_name")
    is_key = F.coalesce(F.array_contains("key_columns", F.col("column_name")), F.lit(False))
    excluded = F.coalesce(F.array_contains("excl", F.col("column_name")), F.lit(False))
    return cols.filter(is_key | ~excluded).select(
        "table_name", "column_name", "column_id", "data_type", "data_length", "data_precision",
        "data_scale", "nullable")


def fk_catalog_integrity(fks: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Constraints naming tables or columns that side A's catalog lacks."""
    a_tables = tables.filter(F.col("side") == "A").select("table_name").distinct()
    a_cols = columns.filter(F.col("side") == "A").select("table_name", "column_name").distinct()
    out = []
    for role in ("child", "parent"):
        t = fks.select("constraint_name", F.col(f"{role}_table").alias("table_name"),
                       F.col(f"{role}_columns").alias("cols"))
        missing_t = t.join(a_tables, "table_name", "left_anti")
        out.append(missing_t.select("constraint_name", F.lit(f"{role.upper()}_TABLE_MISSING").alias("problem")))
        present = t.join(a_tables, "table_name", "left_semi")
        exploded = present.select("constraint_name", "table_name", F.explode("cols").alias("column_name"))
        missing_c = exploded.join(a_cols, ["table_name", "column_name"], "left_anti")
        out.append(missing_c.select("constraint_name",
                                    F.lit(f"{role.upper()}_COLUMN_MISSING").alias("problem")).distinct())
    out.append(fks.filter(F.size("child_columns") != F.size("parent_columns"))
               .select("constraint_name", F.lit("COLUMN_COUNT_MISMATCH").alias("problem")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res
