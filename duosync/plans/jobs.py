"""Sync jobs over the business tables of a store, and the reports built on their runs.

Each function takes a session and a store folder.  Jobs that write put new
table copies under ``<workspace>/tables/<run id>`` and audit records under
``<workspace>/audit`` (see ``duosync.session.workspace_dir``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.functions.ranking import global_position
from duosync.functions.times import wall_clock
from duosync.operators import retention
from duosync.operators.apply import apply_changes, change_set, pk_display
from duosync.operators.compat import extend_policies
from duosync.operators.diff import plan_table, sync_counters
from duosync.operators.quality import repeated_keys
from duosync.operators.runs import run_rollup
from duosync.operators.volume import count_gap_detail
from duosync.plans.catalog import audit_store, catalog_issues
from duosync.plans.checks import account_backfill, volume_check
from duosync.plans.context import BUSINESS_TABLES, table_context
from duosync.plans.gaps import FRESHNESS_MAX_AGE_HOURS, FRESHNESS_NOW, stats_freshness, store_gap_report
from duosync.plans.graph import run_options
from duosync.plans.sync import FAILED, Copies, resume_run, sync_all, sync_table, sync_tables
from duosync.policy import INSERT_TO_A, INSERT_TO_B, UPDATE_TO_A, UPDATE_TO_B
from duosync.session import cut_lineage, workspace_dir
from duosync.sources.audit import KINDS, AuditStore, new_id, utc_now
from duosync.sources.catalog import active_policies, catalog_columns, catalog_tables, sync_policies
from duosync.sources.files import read_table, side_file, stored_datasets, try_read_side
from duosync.sources.series import Series

TABLE_LOG_COLUMNS = ("table_name", "load_order", "outcome", "inserts_to_a", "inserts_to_b", "updates_to_a",
                     "updates_to_b", "conflicts")
RESUMED_COLUMNS = "resumed_run_id bigint, table_name string, action string, outcome string"


def _plan_rows(spark: SparkSession, root: str, run, key) -> DataFrame:
    """Every differing key with its planned action, also of a table that the catalog blocks."""
    outcome = run.outcomes[0]
    plan, table = outcome.plan, outcome.table_name
    if plan is None:
        ctx = table_context(spark, root, table, a=run.copies.get(table, "A"), b=run.copies.get(table, "B"))
        plan = plan_table(ctx.a, ctx.b, ctx.spec, ctx.policy.direction, ctx.policy.conflict_strategy).filter(
            F.col("action").isNotNull())
    return plan.select(*key, "action", F.col("logged_strategy").alias("strategy"))


def sync_account_copies(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the account copies under their policy and write both new sides.

    One row per differing account with the action taken, so none when it is called again: the next
    run of a job starts from the sides that its last one wrote.
    """
    run = sync_tables(spark, root, ["ACCOUNT"], expand=False, series="sync_account_copies")
    return _plan_rows(spark, root, run, ["account_id"])


def sync_product_copies(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the product copies; differing products stay as standing conflicts."""
    run = sync_tables(spark, root, ["PRODUCT"], expand=False, series="sync_product_copies")
    return _plan_rows(spark, root, run, ["product_id"])


def sync_purchase_copies(spark: SparkSession, root: str) -> DataFrame:
    """Run the purchase sync; keys held by different rows on a side block it.

    Returns those keys per side with how many different rows hold them; when
    there are none the table has been synced and written.
    """
    run = sync_tables(spark, root, ["PURCHASE"], expand=False, series="sync_purchase_copies")
    ctx = table_context(spark, root, "PURCHASE", a=run.copies.get("PURCHASE", "A"), b=run.copies.get("PURCHASE", "B"))
    parts = []
    for side, df in (("A", ctx.a), ("B", ctx.b)):
        parts.append(repeated_keys(df.select(*ctx.spec.synced), ctx.spec.key)
                     .filter(F.col("reason") == "KEY_NOT_UNIQUE")
                     .select(F.lit(side).alias("side"), "purchase_id", "distinct_rows"))
    return parts[0].unionByName(parts[1])


def sync_purchase_line_copies(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile purchase lines on their composite key, copying missing parents into B first."""
    run = sync_tables(spark, root, ["PURCHASE_LINE"], expand=False, series="sync_purchase_line_copies")
    return _plan_rows(spark, root, run, ["purchase_id", "line_no"])


def _table_log(run) -> DataFrame:
    return run.tables.select(*TABLE_LOG_COLUMNS, "component", F.col("message"))


def sync_business_tables(spark: SparkSession, root: str) -> DataFrame:
    """Sync the purchase lines with all their FK ancestors, parents first; one outcome per table."""
    run = sync_tables(spark, root, ["PURCHASE_LINE"], series="sync_business_tables")
    return run.tables.select("table_name", "load_order", "outcome")


def dry_run_business_tables(spark: SparkSession, root: str) -> DataFrame:
    """Counters the four business table syncs would apply; only audit records are written."""
    run = sync_tables(spark, root, list(BUSINESS_TABLES), dry_run=True)
    return (run.tables.filter(~F.col("outcome").isin("BLOCKED", "NO_DATA"))
            .select("table_name", "inserts_to_a", "inserts_to_b", "updates_to_a", "updates_to_b", "conflicts",
                    F.col("outcome").alias("status")))


def conflict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Conflicts a business-table dry run logs, per table and strategy, largest first."""
    run = sync_tables(spark, root, list(BUSINESS_TABLES), dry_run=True)
    conflicts = audit_store(spark).read(spark, "conflict").filter(F.col("run_id") == run.run_id)
    per = conflicts.groupBy("table_name", "strategy").agg(F.count(F.lit(1)).cast("bigint").alias("conflicts"))
    return global_position(per, [F.col("conflicts").desc(), F.col("table_name").asc(), F.col("strategy").asc()],
                           "rank")


def business_run_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Run status of the business-table sync from its table outcomes."""
    run = sync_tables(spark, root, ["PURCHASE_LINE"], series="business_run_rollup")
    return run_rollup(run.tables).select("total_tables", "excluded_tables", "failed_tables", "run_status")


def sync_rerun_plan(spark: SparkSession, root: str) -> DataFrame:
    """What a second account and product sync would still do after the first applied its plan."""
    parts = []
    for table in ("ACCOUNT", "PRODUCT"):
        ctx = table_context(spark, root, table)
        p = ctx.policy
        plan = cut_lineage(plan_table(ctx.a, ctx.b, ctx.spec, p.direction, p.conflict_strategy))
        new_b = apply_changes(ctx.b, change_set(ctx.a, plan, ctx.spec, [INSERT_TO_B, UPDATE_TO_B]), ctx.spec,
                              INSERT_TO_B, UPDATE_TO_B)
        new_a = apply_changes(ctx.a, change_set(ctx.b, plan, ctx.spec, [INSERT_TO_A, UPDATE_TO_A]), ctx.spec,
                              INSERT_TO_A, UPDATE_TO_A)
        again = plan_table(new_a, new_b, ctx.spec, p.direction, p.conflict_strategy)
        parts.append(again.select(F.lit(table).alias("table_name"),
                                  pk_display(again, list(ctx.spec.key)).alias("pk_display"), "action"))
    return parts[0].unionByName(parts[1])


def account_second_run_counters(spark: SparkSession, root: str) -> DataFrame:
    """What a second account sync would do to the copies that the first one wrote: nothing."""
    run_id = new_id("run")
    copies = Copies(spark, root, f"{workspace_dir(spark)}/tables/{run_id}")
    sync_table(spark, root, table_context(spark, root, "ACCOUNT"), copies=copies, audit=audit_store(spark),
               run_id=run_id, now=utc_now(), check_writes=False, check_keys=False)
    again = table_context(spark, root, "ACCOUNT", a=copies.get("ACCOUNT", "A"), b=copies.get("ACCOUNT", "B"))
    policy = again.policy
    return sync_counters(plan_table(again.a, again.b, again.spec, policy.direction, policy.conflict_strategy),
                         policy.sync_mode)


def sync_all_enabled_tables(spark: SparkSession, root: str) -> DataFrame:
    """Sync every enabled configured table with its ancestors, parents first; one outcome per table."""
    return _table_log(sync_all(spark, root, series="sync_all_enabled_tables"))


def sync_under_options(spark: SparkSession, root: str, tables) -> DataFrame:
    """Sync tables with their ancestors under the run options stored with the tables.

    The options decide whether tables that B lacks are created, whether missing parents are copied,
    whatever became of their own tables, and what FK cycles lead to.  One row per table: its
    outcome, whether this run created it, and how many different rows B then has.
    """
    options = run_options(spark, root)
    try:
        retries = float(options["MAX_FK_RETRY"])
    except ValueError:
        retries = 0
    run = sync_tables(spark, root, tables, series="sync_under_options", cycle_handling=options["CYCLE_HANDLING"],
                      create_missing=options["AUTO_CREATE_MISSING_TABLE"] == "Y",
                      backfill=options["AUTO_BACKFILL_PARENTS"] == "Y" and retries > 1, backfill_closed=True)
    rows = []
    for o in run.outcomes:
        b = run.copies.get(o.table_name, "B")
        rows.append((o.table_name, o.load_order, o.outcome, o.created, None if b is None else b.distinct().count()))
    return spark.createDataFrame(rows, "table_name string, load_order int, outcome string, created boolean, rows_b bigint")


def _with_gap_profile(spark: SparkSession, root: str, candidates: DataFrame) -> DataFrame:
    """The stored policies and the default one for each candidate table without any."""
    policies = sync_policies(spark, root)
    profile = extend_policies(policies, catalog_tables(spark, root), catalog_columns(spark, root)).filter(F.col("is_new"))
    new = profile.join(candidates, "table_name", "left_semi").select(
        "table_name", F.lit("Y").alias("enabled"), "direction", "sync_mode", "conflict_strategy", "priority",
        "excluded_columns", F.col("table_name").alias("raw_name"))
    return policies.unionByName(new, allowMissingColumns=True)


def gap_driven_sync(spark: SparkSession, root: str, real: bool = False) -> DataFrame:
    """Sync only the tables whose row estimates differ between sides.

    Every table with differing estimates is taken, whatever its size; tables without a policy get
    the gap profile (BIDIRECTIONAL, INSERT, ERROR_ON_CONFLICT, priority 10).
    The candidates are always dry-run first; they are written only with
    ``real``.  One row per table and phase.
    """
    candidates = count_gap_detail(catalog_tables(spark, root)).where("flag = 'DIFF'").select("table_name")
    run_policies = cut_lineage(_with_gap_profile(spark, root, candidates))
    names = [r["table_name"] for r in active_policies(run_policies).join(candidates, "table_name", "left_semi")
             .select("table_name").collect()]
    if not names:
        return spark.createDataFrame([], "phase string, table_name string, load_order int, outcome string, "
                                         "inserts_to_a bigint, inserts_to_b bigint, updates_to_a bigint, "
                                         "updates_to_b bigint, conflicts bigint")
    dry = sync_tables(spark, root, names, dry_run=True, policies=run_policies, series="gap_driven_sync")
    out = dry.tables.select(F.lit("DRY_RUN").alias("phase"), *TABLE_LOG_COLUMNS)
    if real:
        done = sync_tables(spark, root, names, policies=run_policies, series="gap_driven_sync")
        out = out.unionByName(done.tables.select(F.lit("REAL").alias("phase"), *TABLE_LOG_COLUMNS))
    return out


def fresh_gap_sync(spark: SparkSession, root: str, now: datetime = FRESHNESS_NOW,
                   max_age_hours: int = FRESHNESS_MAX_AGE_HOURS) -> DataFrame:
    """Dry-run every table whose row estimates differ, provided that the estimates are recent.

    Refused statistics are logged and give no rows.  Otherwise each such table gets one row with its
    gap and outcome: DISABLED by its policies, BLOCKED by the catalog or by conflicting keys, FAILED
    without readable data, else the status of its dry run.  Missing policies are added beside the
    run's tables; no business rows are written.
    """
    audit, run_id, logged = audit_store(spark), new_id("gap-sync"), utc_now()
    fresh = stats_freshness(spark, root, now, max_age_hours).first()
    if not fresh["accepted"]:
        audit.append_rows(spark, "event", [{
            "run_id": run_id, "event_type": "STATISTICS_REFUSED", "severity": "ERROR", "logged_at": logged,
            "detail": f"newest on A {fresh['newest_a']}, on B {fresh['newest_b']}; oldest allowed {max_age_hours} hours"}])
        return spark.createDataFrame([], "table_name string, diff bigint, outcome string")
    gaps = count_gap_detail(catalog_tables(spark, root)).where("flag = 'DIFF'").select("table_name", "diff")
    policies = _with_gap_profile(spark, root, gaps)
    policies.write.mode("errorifexists").parquet(f"{workspace_dir(spark)}/tables/{run_id}/sync_policy.parquet")
    known = sync_policies(spark, root).groupBy("table_name").agg(
        F.bool_or((F.col("enabled") == "Y") & (F.col("direction") != "DISABLED")).alias("active"))
    blocked = catalog_issues(spark, root, check_data=False).filter("severity = 'BLOCKING'").select(
        "table_name", F.lit(True).alias("blocked")).distinct()
    tables = cut_lineage(gaps.join(known, "table_name", "left").join(blocked, "table_name", "left").select(
        "table_name", "diff", F.when(~F.col("active"), "DISABLED").when(F.col("blocked"), "BLOCKED").alias("decided")))

    names = [r["table_name"] for r in tables.filter("decided IS NULL").select("table_name").collect()]
    stored = stored_datasets(spark, root)
    readable = [t for t in names if all(
        side_file(t, side) in stored and try_read_side(spark, root, t, side) is not None for side in ("A", "B"))]
    ran = [(t, FAILED, "no copy of the table in the store") for t in names if t not in readable]
    if readable:
        run = sync_tables(spark, root, readable, dry_run=True, expand=False, policies=policies, audit=audit)
        ran += [(o.table_name, o.outcome, o.message) for o in run.outcomes]
    audit.append_rows(spark, "event", [
        {"run_id": run_id, "table_name": t, "event_type": "TABLE_FAILED", "severity": "ERROR", "detail": message,
         "logged_at": logged} for t, outcome, message in ran if outcome == FAILED])
    outcomes = spark.createDataFrame(ran, "table_name string, outcome string, message string").drop("message")
    return tables.join(outcomes, "table_name", "left").select(
        "table_name", "diff", F.coalesce("decided", "outcome").alias("outcome"))


def resume_recorded_run(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Finish a business-table run of ``audit_run``: one row per table, KEPT as recorded or RUN now.

    Tables that the run has synced stay as they are, though they may receive parents that others
    need; the rest are synced from the store under a new run that names the resumed one.
    """
    if read_table(spark, root, "audit_run").filter(F.col("run_id") == run_id).isEmpty():
        raise ValueError(f"unknown run {run_id}")
    done = {r["table_name"]: r["status"] for r in read_table(spark, root, "audit_table_log").filter(
        (F.col("run_id") == run_id) & F.col("table_name").isin(*BUSINESS_TABLES)
        & F.col("status").isin("SUCCESS", "SUCCESS_WITH_CONFLICTS")).select("table_name", "status").collect()}
    run = sync_tables(spark, root, list(BUSINESS_TABLES), done=frozenset(done), resumes=str(run_id),
                      series="resume_stopped_run")
    return spark.createDataFrame(
        [(run_id, o.table_name, "KEPT" if o.table_name in done else "RUN", done.get(o.table_name, o.outcome))
         for o in run.outcomes if o.table_name in BUSINESS_TABLES], RESUMED_COLUMNS)


def resume_stopped_run(spark: SparkSession, root: str) -> DataFrame:
    """Finish the latest recorded business-table run that an error stopped, if there is one."""
    stopped = read_table(spark, root, "audit_run").filter(
        (F.col("run_type") == "SYNC_TABLES") & (F.col("dry_run") == "N") & (F.col("error_mode") == "STOP")
        & F.col("status").isin("PARTIAL", "FAILED")).agg(F.max("run_id")).first()[0]
    return spark.createDataFrame([], RESUMED_COLUMNS) if stopped is None else resume_recorded_run(spark, root, stopped)


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Run the business-table sync in STOP mode, then resume it by its run id: tables
    synced before the stop are kept (their new copies are read, not rewritten)
    and all others run.  One row per table and attempt."""
    first = sync_tables(spark, root, ["PURCHASE_LINE"], error_mode="STOP", series="resume_after_stop")
    second = resume_run(spark, root, first.run_id)
    return (first.tables.select(F.lit(1).alias("attempt"), "run_id", *TABLE_LOG_COLUMNS)
            .unionByName(second.tables.select(F.lit(2).alias("attempt"), "run_id", *TABLE_LOG_COLUMNS)))


def run_history_of(spark: SparkSession, audit: AuditStore, run_id: str, n: int = 10) -> DataFrame:
    """One run's header and table rows (by component, NULLs first, then load order),
    the last ``n`` runs, and the latest count-gap report id, as tagged records."""
    runs = audit.read(spark, "run").filter(F.col("status") != "RUNNING")
    header = runs.filter(F.col("run_id") == run_id)
    if header.isEmpty():
        raise ValueError(f"unknown run {run_id}")
    logs = audit.read(spark, "table_log").filter(F.col("run_id") == run_id)
    recent = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n)
    latest_gap = audit.read(spark, "gap_report").agg(F.max(F.struct("created_at", "report_id")).alias("m"))
    cols = "record string, seq int, run_id string, table_name string, component string, load_order int, " \
           "status string, started_at timestamp_ntz, report_id string"
    empty = spark.createDataFrame([], cols)
    return empty.unionByName(header.select(
        F.lit("RUN_HEADER").alias("record"), F.lit(0).alias("seq"), "run_id", "status", "started_at"),
        allowMissingColumns=True).unionByName(global_position(logs.select(
            F.lit("TABLE_LOG").alias("record"), "run_id", "table_name", "component", "load_order",
            F.col("outcome").alias("status")), [F.col("component").asc_nulls_first(), F.col("load_order").asc()],
            "seq"), allowMissingColumns=True).unionByName(global_position(recent.select(
                F.lit("RECENT_RUN").alias("record"), "run_id", "status", "started_at"),
                [F.col("started_at").desc(), F.col("run_id").desc()], "seq"),
            allowMissingColumns=True).unionByName(latest_gap.select(
                F.lit("LATEST_GAP_REPORT").alias("record"), F.lit(0).alias("seq"),
                F.col("m.report_id").alias("report_id")), allowMissingColumns=True)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """History view of a business-table dry run and the latest count-gap report."""
    audit = audit_store(spark)
    store_gap_report(spark, root, audit)
    run = sync_tables(spark, root, list(BUSINESS_TABLES), dry_run=True, audit=audit)
    return run_history_of(spark, audit, run.run_id)


def purge_history(spark: SparkSession, root: str, keep_days: int = 30,
                  start: datetime = datetime(2026, 1, 1)) -> DataFrame:
    """Apply audit retention to a history of two dry runs and two gap reports
    ``2 * keep_days`` apart, writing the kept records to a new audit folder.
    One row per record kind with the counts before and after."""
    audit = AuditStore(f"{workspace_dir(spark)}/audit-{new_id('history')}")
    later = start + timedelta(days=2 * keep_days)
    for now in (start, later):
        store_gap_report(spark, root, audit, now=now)
        sync_tables(spark, root, list(BUSINESS_TABLES), dry_run=True, audit=audit, now=now)
    records = {k: audit.read(spark, k) for k in KINDS}
    kept = retention.purge_history(records, keep_days, later + timedelta(days=1))
    target = AuditStore(f"{audit.root}-kept")
    rows = []
    for kind, df in records.items():
        k = kept.get(kind, df)
        target.append(kind, k)
        rows.append((kind, df.count(), target.read(spark, kind).count()))
    return spark.createDataFrame(rows, "kind string, before bigint, after bigint")


def account_conflict_log(spark: SparkSession, root: str) -> DataFrame:
    """Account conflict records of a dry run, appended to the conflict audit under its run id."""
    audit = audit_store(spark)
    run = sync_tables(spark, root, ["ACCOUNT"], expand=False, dry_run=True, audit=audit)
    return (audit.read(spark, "conflict").filter((F.col("run_id") == run.run_id) & (F.col("table_name") == "ACCOUNT"))
            .select(F.regexp_extract("pk_display", r"=(-?\d+)$", 1).cast("bigint").alias("account_id"),
                    "pk_hash_key", "pk_display", "value_a", "value_b", "strategy", "resolved_side"))


def backfill_account_parents(spark: SparkSession, root: str) -> DataFrame:
    """Accounts B must receive from A for the purchases bound for B; copies and
    failures are logged as PARENT_BACKFILLED and PARENT_BACKFILL_FAILED events."""
    copy, failed = account_backfill(spark, root)
    copy = cut_lineage(copy)
    now = utc_now()
    run_id = new_id("backfill", now)
    audit = audit_store(spark)
    audit.append("event", copy.select(
        F.lit(run_id).alias("run_id"), F.lit("ACCOUNT").alias("table_name"),
        F.lit("PARENT_BACKFILLED").alias("event_type"), F.lit("INFO").alias("severity"),
        pk_display(copy, ["account_id"]).alias("reference"), F.lit("for PURCHASE").alias("detail"),
        wall_clock(now).alias("logged_at")))
    audit.append("event", failed.select(
        F.lit(run_id).alias("run_id"), F.lit("PURCHASE").alias("table_name"),
        F.lit("PARENT_BACKFILL_FAILED").alias("event_type"), F.lit("ERROR").alias("severity"),
        pk_display(failed, ["account_id"]).alias("reference"), F.lit("parent missing on A").alias("detail"),
        wall_clock(now).alias("logged_at")))
    return copy


def volume_around_sync(spark: SparkSession, root: str) -> DataFrame:
    """Exact business table sizes before and after the business-table sync."""
    copies = Copies(spark, root, f"{workspace_dir(spark)}/tables/{new_id('run')}",
                    Series(spark, audit_store(spark), root, "volume_around_sync"))

    def sizes() -> DataFrame:
        return volume_check(spark, root, frames={(t, s): copies.get(t, s) for t in BUSINESS_TABLES for s in ("A", "B")})

    before = sizes()
    sync_tables(spark, root, ["PURCHASE_LINE"], copies=copies)
    after = sizes()
    return (before.select(F.lit("BEFORE").alias("phase"), "*")
            .unionByName(after.select(F.lit("AFTER").alias("phase"), "*")))


def business_insert_only_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Counters of the business tables under a run-level INSERT mode override.

    The override wins over each table's policy for this run only; conflicts
    are still counted because they are logged before the mode filter.
    """
    run = sync_tables(spark, root, list(BUSINESS_TABLES), dry_run=True, mode="INSERT")
    return (run.tables.filter(~F.col("outcome").isin("BLOCKED", "NO_DATA"))
            .select("table_name", "inserts_to_a", "inserts_to_b", "updates_to_a", "updates_to_b", "conflicts",
                    F.col("outcome").alias("status")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

def _diff_sql(file: str, key: str, cols: str) -> str:
    on = " AND ".join(f"a.{k} = b.{k}" for k in key.split(", "))
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in cols.split(", "))
    first = key.split(", ")[0]
    keys = ", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in key.split(", "))
    return f"""SELECT {keys},
       CASE WHEN b.{first} IS NULL THEN 'INSERT_TO_B' WHEN a.{first} IS NULL THEN 'INSERT_TO_A'
            ELSE 'CONFLICT_CANDIDATE' END AS diff_type
FROM (SELECT DISTINCT {key}, {cols} FROM {file}_a) a
FULL JOIN (SELECT DISTINCT {key}, {cols} FROM {file}_b) b ON {on}
WHERE a.{first} IS NULL OR b.{first} IS NULL OR {differs}"""


_ACCOUNT = _diff_sql("account", "account_id", "full_name, email, notes")
_PRODUCT = _diff_sql("product", "product_id", "label, unit_price, active")
_LINE = _diff_sql("purchase_line", "purchase_id, line_no", "product_id, quantity")

SYNC_ACCOUNT_COPIES_SQL = f"""
SELECT account_id, CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'UPDATE_TO_B' ELSE diff_type END AS action,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'SOURCE_A_WINS' END AS strategy
FROM ({_ACCOUNT})
"""

SYNC_PRODUCT_COPIES_SQL = f"""
SELECT product_id, CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'CONFLICT' ELSE diff_type END AS action,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'ERROR_ON_CONFLICT' END AS strategy
FROM ({_PRODUCT})
"""

SYNC_PURCHASE_LINE_COPIES_SQL = f"""
SELECT purchase_id, line_no,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'UPDATE_TO_B' ELSE diff_type END AS action,
       CASE WHEN diff_type = 'CONFLICT_CANDIDATE' THEN 'SOURCE_A_WINS' END AS strategy
FROM ({_LINE})
"""

SYNC_PURCHASE_COPIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{s}' AS side, purchase_id, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM purchase_{s.lower()}) GROUP BY purchase_id HAVING count(*) > 1"""
    for s in ("A", "B"))

SYNC_RERUN_PLAN_SQL = f"""
SELECT 'PRODUCT' AS table_name, 'PRODUCT_ID=' || product_id AS pk_display, 'CONFLICT' AS action
FROM ({_PRODUCT}) WHERE diff_type = 'CONFLICT_CANDIDATE'
"""

_PURCHASE_BLOCKED = """EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM purchase_a) GROUP BY purchase_id HAVING count(*) > 1)
   OR EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM purchase_b) GROUP BY purchase_id HAVING count(*) > 1)"""
_PURCHASE = _diff_sql("purchase", "purchase_id", "account_id, purchased_at, status, channel")


def _counters(table: str, diff: str, a_wins: bool) -> str:
    return f"""SELECT '{table}' AS table_name,
       count(*) FILTER (WHERE diff_type = 'INSERT_TO_A') AS inserts_to_a,
       count(*) FILTER (WHERE diff_type = 'INSERT_TO_B') AS inserts_to_b,
       0 AS updates_to_a,
       {"count(*) FILTER (WHERE diff_type = 'CONFLICT_CANDIDATE')" if a_wins else "0"} AS updates_to_b,
       count(*) FILTER (WHERE diff_type = 'CONFLICT_CANDIDATE') AS conflicts
FROM ({diff})"""


DRY_RUN_BUSINESS_TABLES_SQL = f"""
WITH c AS ({_counters("ACCOUNT", _ACCOUNT, True)}
           UNION ALL {_counters("PRODUCT", _PRODUCT, False)}
           UNION ALL SELECT * FROM ({_counters("PURCHASE", _PURCHASE, True)}) WHERE NOT ({_PURCHASE_BLOCKED})
           UNION ALL {_counters("PURCHASE_LINE", _LINE, True)})
SELECT *, CASE WHEN conflicts > 0 THEN 'SUCCESS_WITH_CONFLICTS' ELSE 'SUCCESS' END AS status FROM c
"""

CONFLICT_SUMMARY_SQL = f"""
WITH c AS ({DRY_RUN_BUSINESS_TABLES_SQL}),
     s(table_name, strategy) AS (VALUES ('ACCOUNT', 'SOURCE_A_WINS'), ('PRODUCT', 'ERROR_ON_CONFLICT'),
                                        ('PURCHASE', 'SOURCE_A_WINS'), ('PURCHASE_LINE', 'SOURCE_A_WINS'))
SELECT c.table_name, s.strategy, c.conflicts,
       CAST(row_number() OVER (ORDER BY c.conflicts DESC, c.table_name) AS INTEGER) AS rank
FROM c JOIN s USING (table_name) WHERE c.conflicts > 0
"""

BUSINESS_INSERT_ONLY_DRY_RUN_SQL = f"""
SELECT table_name, inserts_to_a, inserts_to_b, 0 AS updates_to_a, 0 AS updates_to_b, conflicts, status
FROM ({DRY_RUN_BUSINESS_TABLES_SQL})
"""
