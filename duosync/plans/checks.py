"""Data checks over the business copies of a store: keys, sizes, checksums,
declared-schema conformance, foreign keys, parent backfill and write limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.operators.diff import plan_table
from duosync.operators.apply import change_set, semi_join
from duosync.operators import quality
from duosync.operators.quality import offending_rows, repeated_keys, schema_conformance
from duosync.operators.references import ColumnLimit, fk_violations, missing_parents, write_violations
from duosync.operators.volume import gap_rows, row_counts, table_checksum, volume_verdicts
from duosync.functions.ranking import global_position
from duosync.plans.context import BUSINESS_TABLES, table_context
from duosync.policy import INSERT_TO_B, UPDATE_TO_B
from duosync.sources.catalog import catalog_columns, fk_constraints, remembered
from duosync.session import workspace_dir
from duosync.sources.audit import new_id
from duosync.sources.files import column_map, read_side, side_file, try_read_side


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each business table's key is unique on each side (exact repeats allowed)."""
    parts = []
    for t in BUSINESS_TABLES:
        ctx = table_context(spark, root, t)
        for side, df in (("A", ctx.a), ("B", ctx.b)):
            parts.append(quality.key_uniqueness(df, ctx.spec.key).select(
                F.lit(t).alias("table_name"), F.lit(side).alias("side"), "*"))
    return _union(parts)


def quarantine_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys held by two or more rows per business table and side: exact repeats
    (kept once by the sync) apart from conflicting rows (which block the table)."""
    parts = []
    for t in BUSINESS_TABLES:
        ctx = table_context(spark, root, t)
        for side, df in (("A", ctx.a), ("B", ctx.b)):
            parts.append(repeated_keys(df, ctx.spec.key).select(
                F.lit(t).alias("table_name"), F.lit(side).alias("side"),
                "pk_display", "copies", "distinct_rows", "reason"))
    return _union(parts)


def business_frames(spark: SparkSession, root: str) -> dict[tuple[str, str], DataFrame | None]:
    return {(t, s): try_read_side(spark, root, t, s) for t in BUSINESS_TABLES for s in ("A", "B")}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows of every business table copy, counted in one job."""
    return row_counts(business_frames(spark, root))


def volume_check(spark: SparkSession, root: str, tables=BUSINESS_TABLES, frames=None) -> DataFrame:
    """Exact sizes of the requested tables on both sides, presence and verdict.

    ``frames`` may give the copies to count, keyed by (table, side); by
    default they are read from the store.
    """
    frames = frames or {(t, s): try_read_side(spark, root, t, s) for t in tables for s in ("A", "B")}
    present = spark.createDataFrame(
        [(t, frames[(t, "A")] is not None, frames[(t, "B")] is not None) for t in tables],
        "table_name string, in_a boolean, in_b boolean")
    counts = row_counts(frames) if any(v is not None for v in frames.values()) else \
        spark.createDataFrame([], "table_name string, side string, row_count bigint")
    return volume_verdicts(counts, present)


def volume_check_business(spark: SparkSession, root: str) -> DataFrame:
    """Exact business table sizes on both sides with a verdict per table."""
    return volume_check(spark, root)


def table_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent size and content checksum of every business table copy."""
    parts = []
    for (t, s), df in business_frames(spark, root).items():
        if df is not None:
            parts.append(table_checksum(df).select(F.lit(t).alias("table_name"), F.lit(s).alias("side"), "*"))
    return _union(parts)


def exact_count_gap_business(spark: SparkSession, root: str) -> DataFrame:
    """Business tables whose exact row counts differ between sides, largest gap first."""
    counts = table_row_counts(spark, root)
    piv = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "A", F.col("row_count"))).cast("bigint").alias("rows_a"),
        F.sum(F.when(F.col("side") == "B", F.col("row_count"))).cast("bigint").alias("rows_b"))
    g = gap_rows(piv.filter(F.col("rows_a") != F.col("rows_b")))
    g = g.withColumn("diff_pct", F.round("diff_pct", 2).cast("double"))
    return global_position(g, [F.abs(F.col("diff")).desc(), F.col("table_name").asc()], "rank").select(
        "table_name", "rows_a", "rows_b", "diff", "diff_pct", "rank")


def export_schema_conformance(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Each business file against its side's catalog declaration.

    Rows with a missing required value or a too-long text are also written
    to a quarantine folder (``<workspace>/quarantine/<id>`` unless given),
    one dataset per file, with the problems found, so that a sync can leave
    them out or a team can repair them.
    """
    cols = catalog_columns(spark, root).filter(F.col("table_name").isin(*BUSINESS_TABLES)).collect()
    quarantine = quarantine or f"{workspace_dir(spark)}/quarantine/{new_id('conformance')}"
    parts = []
    for t in BUSINESS_TABLES:
        for s in ("A", "B"):
            df = try_read_side(spark, root, t, s)
            declared = [r.asDict() for r in cols if r["table_name"] == t and r["side"] == s]
            if df is None:
                continue
            offending_rows(df, declared).write.mode("errorifexists").parquet(
                f"{quarantine}/{side_file(t, s)}.parquet")
            parts.append(schema_conformance(df, declared).select(
                F.lit(t).alias("table_name"), F.lit(s).alias("side"), "column_name", "problem", "bad_rows"))
    return _union(parts)


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    parent: str
    child_columns: tuple[str, ...]
    parent_columns: tuple[str, ...]
    deferrable: bool


def foreign_keys(spark: SparkSession, root: str, child: str | None = None) -> list[ForeignKey]:
    """Side A's declared foreign keys (constraint metadata), optionally of one child table."""
    def fetch():
        f = fk_constraints(spark, root)
        if child is not None:
            f = f.filter(F.col("child_table") == child)
        return [ForeignKey(r["constraint_name"], r["child_table"], r["parent_table"], tuple(r["child_columns"]),
                           tuple(r["parent_columns"]), bool(r["deferrable"])) for r in f.collect()]
    return remembered(spark, root, "foreign_keys", child or "", fetch)


def fk_violation_rows(spark: SparkSession, root: str, table: str, extra=()) -> DataFrame:
    """Rows of each side whose non-NULL reference has no parent on the same side."""
    key = table_context(spark, root, table).spec.key
    parts = []
    for fk in foreign_keys(spark, root, table):
        for s in ("A", "B"):
            child = read_side(spark, root, table, s)
            parent = try_read_side(spark, root, fk.parent, s)
            if parent is None:
                continue
            cc = column_map(child, fk.child_columns)
            pc = column_map(parent, fk.parent_columns)
            keep = list(dict.fromkeys([*key, *cc, *extra]))
            bad = fk_violations(child.select(*keep), parent, cc, pc)
            parts.append(bad.select(F.lit(s).alias("side"), *key, *extra, F.lit(fk.name).alias("constraint_name"),
                                    F.col(cc[0]).alias("missing_id")))
    out = _union(parts)
    return out.dropDuplicates(["side", *key, *extra, "constraint_name"])


def fk_violations_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines whose purchase or product is missing on their own side."""
    return fk_violation_rows(spark, root, "PURCHASE_LINE")


def fk_violations_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose account is missing on their own side."""
    out = fk_violation_rows(spark, root, "PURCHASE", extra=("account_id",))
    return out.select("side", "purchase_id", "account_id", "constraint_name")


def inserts_to_b(child: DataFrame, child_b: DataFrame, key) -> DataFrame:
    """Rows of A's copy whose key B's copy lacks."""
    return semi_join(child, child_b, list(key), "left_anti")


def backfill_account_parents(spark: SparkSession, root: str) -> DataFrame:
    """Accounts B must receive from A so that purchases bound for B keep their buyer."""
    copy, _ = account_backfill(spark, root)
    return copy


def account_backfill(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    pur = table_context(spark, root, "PURCHASE")
    acc = table_context(spark, root, "ACCOUNT")
    bound = inserts_to_b(pur.a, pur.b, pur.spec.key)
    copy, failed = missing_parents(bound, ["account_id"], acc.a, acc.b, ["account_id"])
    return copy.select("account_id", "full_name", "email", "notes"), failed


def multi_level_backfill_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor row B must receive from A, up the chain, for lines bound for B."""
    line = table_context(spark, root, "PURCHASE_LINE")
    pur = table_context(spark, root, "PURCHASE")
    prod = table_context(spark, root, "PRODUCT")
    acc = table_context(spark, root, "ACCOUNT")
    bound = inserts_to_b(line.a, line.b, line.spec.key)
    purchases, _ = missing_parents(bound, ["purchase_id"], pur.a, pur.b, ["purchase_id"])
    products, _ = missing_parents(bound, ["product_id"], prod.a, prod.b, ["product_id"])
    accounts, _ = missing_parents(purchases, ["account_id"], acc.a, acc.b, ["account_id"])
    return _union([
        purchases.select(F.lit("PURCHASE").alias("table_name"), F.col("purchase_id").alias("parent_id"),
                         F.lit(1).alias("level")),
        products.select(F.lit("PRODUCT").alias("table_name"), F.col("product_id").alias("parent_id"),
                        F.lit(1).alias("level")),
        accounts.select(F.lit("ACCOUNT").alias("table_name"), F.col("account_id").alias("parent_id"),
                        F.lit(2).alias("level")),
    ]).dropDuplicates(["table_name", "parent_id"])


def declared_limits(spark: SparkSession, root: str, table: str, side: str, df: DataFrame) -> list[ColumnLimit]:
    """Length and NOT NULL limits of a side's declared columns that the file has."""
    rows = remembered(spark, root, f"columns_{side}", table, lambda: (
        catalog_columns(spark, root).filter((F.col("table_name") == table) & (F.col("side") == side)).collect()))
    by_upper = {c.upper(): c for c in df.columns}
    out = []
    for r in rows:
        col = by_upper.get(r["column_name"].upper())
        if col is None:
            continue
        bounded = r["data_type"] in ("VARCHAR2", "NVARCHAR2", "CHAR")
        out.append(ColumnLimit(col, r["data_length"] if bounded else None, r["nullable"] == "N"))
    return [x for x in out if x.max_chars is not None or x.required]


def write_violations_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account rows bound for B that B's declared schema would reject."""
    ctx = table_context(spark, root, "ACCOUNT")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, ctx.policy.direction, ctx.policy.conflict_strategy)
    rows = change_set(ctx.a, plan, ctx.spec, [INSERT_TO_B, UPDATE_TO_B])
    limits = [x for x in declared_limits(spark, root, "ACCOUNT", "B", ctx.b) if x.column in rows.columns]
    return write_violations(rows, list(ctx.spec.key), limits)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

BUSINESS_KEY_COLUMNS = {
    "ACCOUNT": ("account", "account_id"),
    "PRODUCT": ("product", "product_id"),
    "PURCHASE": ("purchase", "purchase_id"),
    "PURCHASE_LINE": ("purchase_line", "purchase_id, line_no"),
}


def _per_copy(template: str) -> str:
    return "\nUNION ALL\n".join(
        template.format(table=t, file=f, side=s, key=k, lower=s.lower())
        for t, (f, k) in BUSINESS_KEY_COLUMNS.items() for s in ("A", "B"))


KEY_UNIQUENESS_SQL = _per_copy(
    "SELECT '{table}' AS table_name, '{side}' AS side, (SELECT count(*) FROM {file}_{lower}) AS row_count, "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {file}_{lower})) AS distinct_rows, "
    "(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {file}_{lower})) AS distinct_keys, "
    "(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {file}_{lower})) = "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM {file}_{lower})) AS unique")

TABLE_ROW_COUNTS_SQL = _per_copy(
    "SELECT '{table}' AS table_name, '{side}' AS side, count(*) AS row_count FROM {file}_{lower}")

VOLUME_CHECK_BUSINESS_SQL = f"""
WITH c AS ({TABLE_ROW_COUNTS_SQL}),
     p AS (SELECT table_name, sum(row_count) FILTER (WHERE side = 'A') AS rows_a,
                  sum(row_count) FILTER (WHERE side = 'B') AS rows_b FROM c GROUP BY table_name)
SELECT table_name, CAST(rows_a AS BIGINT) AS rows_a, CAST(rows_b AS BIGINT) AS rows_b, 'BOTH' AS presence,
       CASE WHEN rows_a = rows_b THEN 'ALIGNED' WHEN rows_b > rows_a THEN 'B_LARGER' ELSE 'A_LARGER' END
         AS verdict
FROM p
"""

EXACT_COUNT_GAP_BUSINESS_SQL = f"""
WITH c AS ({TABLE_ROW_COUNTS_SQL}),
     p AS (SELECT table_name, CAST(sum(row_count) FILTER (WHERE side = 'A') AS BIGINT) AS rows_a,
                  CAST(sum(row_count) FILTER (WHERE side = 'B') AS BIGINT) AS rows_b FROM c GROUP BY table_name)
SELECT table_name, rows_a, rows_b, rows_b - rows_a AS diff,
       CAST(round(CAST(abs(rows_b - rows_a) AS DECIMAL(38, 10)) * 100 / greatest(rows_a, rows_b), 2) AS DOUBLE)
         AS diff_pct,
       CAST(row_number() OVER (ORDER BY abs(rows_b - rows_a) DESC, table_name) AS INTEGER) AS rank
FROM p WHERE rows_a <> rows_b
"""

_KEY_DISPLAY = {
    "ACCOUNT": "'ACCOUNT_ID=' || account_id",
    "PRODUCT": "'PRODUCT_ID=' || product_id",
    "PURCHASE": "'PURCHASE_ID=' || purchase_id",
    "PURCHASE_LINE": "'PURCHASE_ID=' || purchase_id || ', LINE_NO=' || line_no",
}

QUARANTINE_REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{s}' AS side, {_KEY_DISPLAY[t]} AS pk_display, c.copies,
       d.distinct_rows, CASE WHEN d.distinct_rows = 1 THEN 'REPEATED_ROW' ELSE 'KEY_NOT_UNIQUE' END AS reason
FROM (SELECT {k}, count(*) AS copies FROM {f}_{s.lower()} GROUP BY ALL HAVING count(*) > 1) c
JOIN (SELECT {k}, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {f}_{s.lower()}) GROUP BY ALL) d
  USING ({k})"""
    for t, (f, k) in BUSINESS_KEY_COLUMNS.items() for s in ("A", "B"))

FK_VIOLATIONS_PURCHASES_SQL = """
SELECT DISTINCT 'A' AS side, p.purchase_id, p.account_id, 'FK_PURCHASE_ACCOUNT' AS constraint_name
FROM purchase_a p WHERE p.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_a a WHERE a.account_id = p.account_id)
UNION ALL
SELECT DISTINCT 'B', p.purchase_id, p.account_id, 'FK_PURCHASE_ACCOUNT'
FROM purchase_b p WHERE p.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_b a WHERE a.account_id = p.account_id)
"""

FK_VIOLATIONS_PURCHASE_LINES_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{s}' AS side, l.purchase_id, l.line_no, 'FK_LINE_PURCHASE' AS constraint_name,
       l.purchase_id AS missing_id
FROM purchase_line_{s.lower()} l WHERE l.purchase_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_{s.lower()} p WHERE p.purchase_id = l.purchase_id)
UNION ALL
SELECT DISTINCT '{s}', l.purchase_id, l.line_no, 'FK_LINE_PRODUCT', l.product_id
FROM purchase_line_{s.lower()} l WHERE l.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_{s.lower()} p WHERE p.product_id = l.product_id)"""
    for s in ("A", "B"))

BACKFILL_ACCOUNT_PARENTS_SQL = """
SELECT DISTINCT a.account_id, a.full_name, a.email, a.notes
FROM account_a a
WHERE a.account_id IN (SELECT p.account_id FROM purchase_a p
                       WHERE p.purchase_id NOT IN (SELECT purchase_id FROM purchase_b))
  AND a.account_id NOT IN (SELECT account_id FROM account_b)
"""

MULTI_LEVEL_BACKFILL_LINES_SQL = """
WITH bound AS (SELECT * FROM purchase_line_a l
               WHERE NOT EXISTS (SELECT 1 FROM purchase_line_b b
                                 WHERE b.purchase_id = l.purchase_id AND b.line_no = l.line_no)),
     pur AS (SELECT DISTINCT purchase_id FROM purchase_a
             WHERE purchase_id IN (SELECT purchase_id FROM bound)
               AND purchase_id NOT IN (SELECT purchase_id FROM purchase_b)),
     prod AS (SELECT DISTINCT product_id FROM product_a
              WHERE product_id IN (SELECT product_id FROM bound)
                AND product_id NOT IN (SELECT product_id FROM product_b)),
     acc AS (SELECT DISTINCT account_id FROM account_a
             WHERE account_id IN (SELECT account_id FROM purchase_a WHERE purchase_id IN (SELECT purchase_id FROM pur))
               AND account_id NOT IN (SELECT account_id FROM account_b))
SELECT 'PURCHASE' AS table_name, purchase_id AS parent_id, 1 AS level FROM pur
UNION ALL SELECT 'PRODUCT', product_id, 1 FROM prod
UNION ALL SELECT 'ACCOUNT', account_id, 2 FROM acc
"""

WRITE_VIOLATIONS_ACCOUNTS_SQL = """
WITH a AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_a),
     b AS (SELECT DISTINCT account_id, full_name, email, notes FROM account_b),
     bound AS (SELECT a.* FROM a LEFT JOIN b USING (account_id)
               WHERE b.account_id IS NULL OR a.full_name IS DISTINCT FROM b.full_name
                  OR a.email IS DISTINCT FROM b.email OR a.notes IS DISTINCT FROM b.notes),
     lim AS (SELECT DISTINCT column_name, data_length, nullable FROM catalog_column
             WHERE side = 'B' AND table_name = 'ACCOUNT' AND column_name IN ('FULL_NAME', 'EMAIL'))
SELECT account_id, 'FULL_NAME' AS column_name, 'TOO_LONG' AS violation FROM bound
WHERE length(full_name) > (SELECT data_length FROM lim WHERE column_name = 'FULL_NAME')
UNION ALL
SELECT account_id, 'FULL_NAME', 'NULL_REQUIRED' FROM bound
WHERE full_name IS NULL AND (SELECT nullable FROM lim WHERE column_name = 'FULL_NAME') = 'N'
UNION ALL
SELECT account_id, 'EMAIL', 'TOO_LONG' FROM bound
WHERE length(email) > (SELECT data_length FROM lim WHERE column_name = 'EMAIL')
UNION ALL
SELECT account_id, 'EMAIL', 'NULL_REQUIRED' FROM bound
WHERE email IS NULL AND (SELECT nullable FROM lim WHERE column_name = 'EMAIL') = 'N'
"""


def _conformance_sql() -> str:
    parts = []
    for t, (f, _) in BUSINESS_KEY_COLUMNS.items():
        for s in ("A", "B"):
            v = f"{f}_{s.lower()}"
            parts.append(f"""
SELECT '{t}' AS table_name, '{s}' AS side, upper(column_name) AS file_col, data_type AS file_type
FROM information_schema.columns WHERE table_name = '{v}'""")
    files = "UNION ALL".join(parts)
    values = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{s}' AS side, upper(col) AS file_col, val "
        f"FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {f}_{s.lower()}) ON COLUMNS(*) INTO NAME col VALUE val) u"
        for t, (f, _) in BUSINESS_KEY_COLUMNS.items() for s in ("A", "B"))
    return f"""
WITH files AS ({files}),
     decl AS (SELECT DISTINCT side, table_name, column_name, column_id, data_type, data_length, nullable
              FROM catalog_column
              WHERE table_name IN ('ACCOUNT', 'PRODUCT', 'PURCHASE', 'PURCHASE_LINE')),
     pairs AS (SELECT d.*, f.file_type FROM decl d
               JOIN files f ON f.table_name = d.table_name AND f.side = d.side AND f.file_col = upper(d.column_name)),
     vals AS ({values})
SELECT d.table_name, d.side, d.column_name, 'MISSING_IN_FILE' AS problem, 0 AS bad_rows FROM decl d
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.table_name = d.table_name AND f.side = d.side
                  AND f.file_col = upper(d.column_name))
UNION ALL
SELECT f.table_name, f.side, f.file_col, 'EXTRA_IN_FILE', 0 FROM files f
WHERE NOT EXISTS (SELECT 1 FROM decl d WHERE d.table_name = f.table_name AND d.side = f.side
                  AND upper(d.column_name) = f.file_col)
UNION ALL
SELECT table_name, side, column_name, 'TYPE_INCOMPATIBLE', 0 FROM pairs
WHERE (data_type = 'NUMBER' AND NOT (file_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT')
                                     OR file_type LIKE 'DECIMAL%'))
   OR (data_type IN ('VARCHAR2', 'NVARCHAR2', 'CHAR', 'CLOB') AND file_type <> 'VARCHAR')
   OR ((data_type = 'DATE' OR data_type LIKE 'TIMESTAMP%') AND file_type NOT LIKE 'TIMESTAMP%')
UNION ALL
SELECT p.table_name, p.side, p.column_name, 'NULL_IN_REQUIRED', count(*) FROM pairs p
JOIN vals v ON v.table_name = p.table_name AND v.side = p.side AND v.file_col = upper(p.column_name)
WHERE p.nullable = 'N' AND v.val IS NULL GROUP BY ALL
UNION ALL
SELECT p.table_name, p.side, p.column_name, 'TOO_LONG', count(*) FROM pairs p
JOIN vals v ON v.table_name = p.table_name AND v.side = p.side AND v.file_col = upper(p.column_name)
WHERE p.data_type IN ('VARCHAR2', 'NVARCHAR2', 'CHAR') AND p.file_type = 'VARCHAR'
  AND length(v.val) > p.data_length GROUP BY ALL
"""


EXPORT_SCHEMA_CONFORMANCE_SQL = _conformance_sql()
