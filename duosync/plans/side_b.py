"""Jobs that make side B ready to sync: filling an empty side and repairing keys that block a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.functions.canonical import key_hash
from duosync.operators.apply import pk_display, row_json, semi_join
from duosync.operators.quality import repeated_keys, row_problems
from duosync.plans.catalog import audit_store
from duosync.plans.context import BUSINESS_TABLES, declared_key, table_context
from duosync.policy import TablePolicy, lookup_policy
from duosync.session import cut_lineage, workspace_dir
from duosync.sources.audit import new_id, utc_now
from duosync.sources.catalog import catalog_columns, forget_lookups, sync_policies
from duosync.sources.files import column_map, read_side, side_file, table_path
from duosync.sources.series import Series

# The parents whose row each business row needs, with the column that names it on both tables.
NEEDED_PARENTS = {
    "PURCHASE": (("ACCOUNT", "account_id"),),
    "PURCHASE_LINE": (("PURCHASE", "purchase_id"), ("PRODUCT", "product_id")),
}


def _to_create(spark: SparkSession, root: str, table: str) -> list[dict]:
    """A's declared columns of a table but those its policy excludes; key columns stay."""
    policy = lookup_policy(sync_policies(spark, root), table) or TablePolicy(table)
    key = {c.upper() for c in declared_key(spark, root, table) or policy.key_columns}
    excluded = {c.strip().upper() for c in policy.excluded_columns} - key
    declared = catalog_columns(spark, root).filter((F.col("side") == "A") & (F.col("table_name") == table))
    return [r.asDict() for r in declared.orderBy("column_id").collect() if r["column_name"].upper() not in excluded]


def provision_side_b(spark: SparkSession, root: str) -> DataFrame:
    """Create the business tables of an empty side B and fill them from A, parents first.

    Repeated rows are loaded once.  A row that the declarations reject, or whose parent is missing
    or was rejected itself, goes to ``<table>_quarantine`` beside the new tables, with its
    ``problems``.  Declared columns that A's data lacks are left out.  One row per table with the
    numbers of rows loaded and quarantined.
    """
    forget_lookups()
    run_id, now = new_id("provision"), utc_now()
    out, audit = f"{workspace_dir(spark)}/tables/{run_id}", audit_store(spark)
    loaded: dict[str, DataFrame] = {}
    report = []
    for order, table in enumerate(BUSINESS_TABLES, start=1):
        rows = read_side(spark, root, table, "A").distinct()
        have = {c.upper() for c in rows.columns}
        declared = [d for d in _to_create(spark, root, table) if d["column_name"].upper() in have]
        columns = column_map(rows, [d["column_name"] for d in declared])
        checked = rows.withColumn("problems", row_problems(rows, declared))
        for parent, column in NEEDED_PARENTS.get(table, ()):
            known = loaded[parent].select(column).distinct().withColumn("found", F.lit(True))
            lost = F.when(F.col("found").isNull(), F.array(F.lit(f"PARENT_MISSING:{parent}"))).otherwise(F.array())
            checked = checked.join(known, column, "left").withColumn("problems", F.concat("problems", lost)).drop("found")
        checked = cut_lineage(checked.select(*columns, "problems"))
        path = table_path(out, side_file(table, "B"))
        checked.filter(F.size("problems") == 0).drop("problems").write.mode("errorifexists").parquet(path)
        checked.filter(F.size("problems") > 0).write.mode("errorifexists").parquet(
            table_path(out, f"{table.lower()}_quarantine"))
        loaded[table] = spark.read.parquet(path)
        n = checked.agg(F.count_if(F.size("problems") == 0), F.count_if(F.size("problems") > 0)).first()
        report.append((table, order, n[0], n[1]))
        audit.append_rows(spark, "event", [{
            "run_id": run_id, "table_name": table, "event_type": "TABLE_CREATED_IN_B", "severity": "WARNING",
            "detail": ",".join(d["column_name"] for d in declared), "logged_at": now}])
        Series(spark, audit, root, "provision_side_b").record(run_id, {(table, "B"): (path,)}, now)
    return spark.createDataFrame(report, "table_name string, load_order int, rows_loaded bigint, rows_quarantined bigint")


def repair_purchase_keys(spark: SparkSession, root: str) -> DataFrame:
    """Give the purchases that B holds with different rows A's row, so that the table can sync again.

    One row per such key: TAKE_A with A's values, or UNDECIDED for a key that A lacks, whose rows B
    keeps.  The replaced rows go to the conflict records; the event KEYS_REPAIRED, or the issue
    KEY_NOT_UNIQUE if keys are undecided, tells whether the table may sync.
    """
    audit = audit_store(spark)
    series = Series(spark, audit, root, "repair_purchase_keys")
    ctx = table_context(spark, root, "PURCHASE", a=series.read("PURCHASE", "A"), b=series.read("PURCHASE", "B"))
    key, values = ["purchase_id"], [c for c in ctx.a.columns if c in ctx.b.columns and c != "purchase_id"]
    torn = repeated_keys(ctx.b, key).filter(F.col("reason") == "KEY_NOT_UNIQUE").select(*key)
    # The least of A's rows, so that the choice is the same each time should A repeat a key.
    source = semi_join(ctx.a, torn, key).groupBy(*key).agg(F.min(F.struct(*values)).alias("row"))
    decided = cut_lineage(torn.join(source, key, "left").select(
        *key, F.when(F.col("row").isNotNull(), "TAKE_A").otherwise("UNDECIDED").alias("resolution"), "row.*"))
    taken = decided.filter("resolution = 'TAKE_A'").drop("resolution")

    run_id, now = new_id("repair"), utc_now()
    path = table_path(f"{workspace_dir(spark)}/tables/{run_id}", side_file("PURCHASE", "B"))
    (semi_join(ctx.b, taken, key, "left_anti").unionByName(taken, allowMissingColumns=True)
     .write.mode("errorifexists").parquet(path))
    replaced = semi_join(ctx.b, taken, key).distinct()
    audit.append("conflict", replaced.select(
        F.lit(run_id).alias("run_id"), F.lit("PURCHASE").alias("table_name"), key_hash(replaced, key).alias("pk_hash_key"),
        pk_display(replaced, key).alias("pk_display"), row_json(replaced, replaced.columns).alias("value_b"),
        F.lit("SOURCE_A_WINS").alias("strategy"), F.lit("A").alias("resolved_side"), F.lit(False).alias("dry_run"),
        F.lit(now.isoformat(sep=" ")).alias("logged_at")))
    common = {"run_id": run_id, "check_id": run_id, "table_name": "PURCHASE", "logged_at": now}
    series.record(run_id, {("PURCHASE", "B"): (path,)}, now)
    if decided.filter("resolution = 'UNDECIDED'").isEmpty():
        audit.append_rows(spark, "event", [{**common, "event_type": "KEYS_REPAIRED", "severity": "INFO"}])
    else:
        audit.append_rows(spark, "issue", [{**common, "issue_type": "KEY_NOT_UNIQUE", "severity": "BLOCKING"}])
    return decided


# Reference SQL (DuckDB dialect) stating what the jobs above return.

REPAIR_PURCHASE_KEYS_SQL = """
WITH torn AS (SELECT purchase_id FROM (SELECT DISTINCT * FROM purchase_b) GROUP BY purchase_id HAVING count(*) > 1)
SELECT DISTINCT purchase_id, CASE WHEN a.status IS NULL THEN 'UNDECIDED' ELSE 'TAKE_A' END AS resolution,
       a.account_id, a.purchased_at, a.status, a.channel
FROM torn LEFT JOIN purchase_a a USING (purchase_id)
"""
