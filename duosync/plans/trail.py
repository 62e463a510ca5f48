"""Jobs over the recorded history of a store: its ``audit_run``, ``audit_table_log`` and ``audit_conflict`` tables.

They report what earlier runs did, list conflicts that still stand, undo overwritten values and
drop expired records.  The recorded tables themselves stay as they are: a job that replaces one
writes its successor under ``<workspace>/tables/<run id>``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.functions.ranking import global_position
from duosync.functions.times import wall_clock
from duosync.operators.diff import table_diff
from duosync.plans.catalog import audit_store
from duosync.plans.context import table_context
from duosync.policy import CONFLICT_CANDIDATE, DIRECTION_FORCED
from duosync.session import cut_lineage, workspace_dir
from duosync.sources.audit import new_id, utc_now
from duosync.sources.catalog import active_policies, sync_policies
from duosync.sources.files import read_table, table_path
from duosync.sources.series import Series

# The id and the time of each kind of record.
TRAIL_TABLES = {
    "audit_conflict": ("conflict_id", "recorded_at"),
    "audit_table_log": ("log_id", "started_at"),
    "audit_run": ("run_id", "started_at"),
}


def unexpired(trail: dict[str, DataFrame], now: datetime, keep_days: int) -> dict[str, DataFrame]:
    """The records that a retention of ``keep_days`` days before ``now`` leaves.

    Records of exactly that age stay, and so do those without a time.  An old run header stays
    as long as a log row or conflict record of its run does.
    """
    if not keep_days or keep_days <= 0:
        raise ValueError("keep_days must be > 0")
    cutoff = wall_clock(now - timedelta(days=keep_days))

    def young(table: str) -> Column:
        return F.coalesce(F.col(TRAIL_TABLES[table][1]) >= cutoff, F.lit(True))

    left = {t: trail[t].filter(young(t)) for t in ("audit_conflict", "audit_table_log")}
    used = left["audit_conflict"].select("run_id").union(left["audit_table_log"].select("run_id")).distinct()
    runs = trail["audit_run"].join(used.withColumn("used", F.lit(True)), "run_id", "left")
    left["audit_run"] = runs.filter(young("audit_run") | F.col("used")).select(*trail["audit_run"].columns)
    return left


def purge_audit_trail(spark: SparkSession, root: str, now: datetime = datetime(2026, 1, 1),
                      keep_days: int = 365) -> DataFrame:
    """Replace the recorded trail by its records that have not expired; one row per record left.

    A table without expired records stays as it is.  The others get a successor, which later purges
    and, in a shared series, later reports read.  The numbers of deleted records are logged.
    """
    audit = audit_store(spark)
    series = Series(spark, audit, root, "purge_audit_trail")
    trail = {t: series.read(t) for t in TRAIL_TABLES}
    purge_id, logged = new_id("purge"), utc_now()
    events, copies, left = [], {}, []
    for table, kept in unexpired(trail, now, keep_days).items():
        deleted = trail[table].count() - kept.count()
        written = trail[table]
        if deleted:
            path = table_path(f"{workspace_dir(spark)}/tables/{purge_id}", table)
            kept.write.mode("errorifexists").parquet(path)
            written = spark.read.schema(kept.schema).parquet(path)
            copies[(table, None)] = (path,)
        events.append({"run_id": purge_id, "table_name": table, "event_type": "RECORDS_PURGED", "severity": "INFO",
                       "detail": f"{deleted} records", "logged_at": logged})
        left.append(written.select(F.lit(table).alias("audit_table"), F.col(TRAIL_TABLES[table][0]).alias("record_id")))
    audit.append_rows(spark, "event", events)
    series.record(purge_id, copies, logged)
    return left[0].union(left[1]).union(left[2])


def recorded_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded run with the totals of its records and the status that follows from them."""
    series = Series(spark, audit_store(spark), root, "recorded_run_report")
    sums = ("inserts_to_a", "inserts_to_b", "updates_to_a", "updates_to_b")
    logs = series.read("audit_table_log").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged_tables"), F.count_if(F.col("status") == "FAILED").alias("failed_tables"),
        *[F.sum(c).alias(c) for c in sums])
    conflicts = (series.read("audit_conflict").filter(F.col("strategy") != DIRECTION_FORCED)
                 .groupBy("run_id").agg(F.count(F.lit(1)).alias("conflicts"),
                                        F.count_if(F.col("resolved_side").isNull()).alias("unresolved")))
    counts = ("logged_tables", "failed_tables", *sums, "conflicts", "unresolved")
    runs = (series.read("audit_run").join(logs, "run_id", "left").join(conflicts, "run_id", "left")
            .fillna(0, list(counts)))
    processed = F.col("total_tables") - F.col("tables_excluded")
    derived = (F.when(F.col("ended_at").isNull(), "IN_PROGRESS")
               .when((processed > 0) & (F.col("failed_tables") == processed), "FAILED")
               .when(F.col("failed_tables") > 0, "PARTIAL")
               .when(F.col("conflicts") > 0, "SUCCESS_WITH_CONFLICTS").otherwise("SUCCESS"))
    return runs.select("run_id", "status", derived.alias("derived_status"), *counts)


def _runs_upto(times: DataFrame, runs: DataFrame) -> DataFrame:
    """``table_name, earlier``: how many ``runs`` (``began``) there are up to each table's ``last_success``."""
    asked = times.filter("last_success IS NOT NULL").select(F.col("last_success").alias("at"), "table_name")
    # A table's place among runs and tables, less its place among tables, is the number of runs before it.
    order = [F.asc("at"), F.asc_nulls_first("table_name")]
    both = global_position(asked.union(runs.select("began", F.lit(None).cast("string"))), order, "among_all")
    alone = global_position(asked, order, "among_tables").drop("at")
    return both.join(alone, "table_name").select("table_name", (F.col("among_all") - F.col("among_tables")).alias("earlier"))


def table_sync_health(spark: SparkSession, root: str) -> DataFrame:
    """For every active table, when a real run last synced it and what has gone wrong since.

    ``failures`` are its failed attempts since then, ``last_error`` the message of the last one, and
    ``skipped_runs`` the runs over all tables since then that did not get to it.
    """
    series = Series(spark, audit_store(spark), root, "table_sync_health")
    active = active_policies(sync_policies(spark, root)).select("table_name").distinct()
    real = series.read("audit_run").filter(F.col("dry_run") == "N")
    log = (series.read("audit_table_log").join(real.select("run_id"), "run_id", "left_semi")
           .select("table_name", "run_id", "status", "error_message", F.struct("started_at", "log_id").alias("at")))
    best = log.filter("status <> 'FAILED'").groupBy("table_name").agg(F.max("at").alias("success"))
    tables = cut_lineage(active.join(best, "table_name", "left").withColumn("last_success", F.col("success.started_at")))
    since = log.join(tables, "table_name").filter("success IS NULL OR at > success").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("failures"), F.max(F.struct("at", "error_message")).alias("last"))

    runs = real.filter(F.col("run_type") == "SYNC_ALL").select("run_id", F.col("started_at").alias("began"))
    reached = (log.select("table_name", "run_id").distinct().join(runs, "run_id").join(tables, "table_name")
               .filter("last_success IS NULL OR began > last_success").groupBy("table_name").agg(F.count(F.lit(1)).alias("reached")))
    found = tables
    for part in (since, _runs_upto(tables, runs), reached):
        found = found.join(part, "table_name", "left")
    return found.fillna(0, ["failures", "earlier", "reached"]).select(
        "table_name", "last_success", "failures", F.col("last.error_message").alias("last_error"),
        (F.lit(runs.count()) - F.col("earlier") - F.col("reached")).cast("long").alias("skipped_runs"))


def recorded_conflicts(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """The conflicts of one recorded run per table and strategy, largest first."""
    if read_table(spark, root, "audit_run").filter(F.col("run_id") == run_id).isEmpty():
        raise ValueError(f"unknown run {run_id}")
    return (read_table(spark, root, "audit_conflict")
            .filter((F.col("run_id") == run_id) & (F.col("strategy") != DIRECTION_FORCED))
            .groupBy("table_name", "strategy").agg(F.count(F.lit(1)).alias("conflicts"))
            .orderBy(F.desc("conflicts"), "table_name", "strategy"))


def standing_conflict_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Products whose copies differ now, with how often and since when runs have reported them, oldest first."""
    ctx = table_context(spark, root, "PRODUCT")
    differing = table_diff(ctx.a, ctx.b, ctx.spec).filter(F.col("diff_type") == CONFLICT_CANDIDATE).select("product_id")
    reported = (read_table(spark, root, "audit_conflict")
                .filter((F.col("table_name") == "PRODUCT") & F.col("resolved_side").isNull())
                .groupBy("pk_display").agg(F.countDistinct("run_id").alias("runs"),
                                           F.min("recorded_at").alias("first_seen"), F.max("recorded_at").alias("last_seen")))
    work = (differing.withColumn("pk_display", F.concat(F.lit("PRODUCT_ID="), F.col("product_id").cast("string")))
            .join(reported, "pk_display", "left").drop("pk_display").fillna(0, ["runs"]))
    return global_position(work, [F.asc_nulls_last("first_seen"), F.asc("product_id")], "rank")


def _account_values(record: str) -> tuple[Column, Column, Column]:
    """Whether a recorded account can be read, its full name and its e-mail address."""
    value = F.try_parse_json(record)
    readable = F.schema_of_variant(F.try_variant_get(value, "$.FULL_NAME", "variant")) == "STRING"
    return (F.coalesce(readable, F.lit(False)), F.try_variant_get(value, "$.FULL_NAME", "string"),
            F.try_variant_get(value, "$.EMAIL", "string"))


def overwritten_accounts(spark: SparkSession, root: str, accounts: DataFrame, since: datetime) -> DataFrame:
    """Those of B's ``accounts`` that recorded syncs overwrote since a time, with the values before the first of them.

    ``action`` is RESTORE, CHANGED_SINCE if B no longer holds what the last of them wrote, or
    UNREADABLE if the recorded row has no name.
    """
    real = read_table(spark, root, "audit_run").filter(F.col("dry_run") == "N").select("run_id")
    wrote = read_table(spark, root, "audit_table_log").filter(
        (F.col("table_name") == "ACCOUNT") & (F.col("status") != "FAILED")
        & F.col("sync_mode").isin("UPDATE", "INSERT_UPDATE")).select("run_id")
    records = (read_table(spark, root, "audit_conflict")
               .filter((F.col("table_name") == "ACCOUNT") & (F.col("resolved_side") == "A")
                       & (F.col("recorded_at") >= wall_clock(since)))
               .join(real, "run_id", "left_semi").join(wrote, "run_id", "left_semi")
               .groupBy("pk_display").agg(F.min(F.struct("run_id", "value_b")).alias("first"),
                                          F.max(F.struct("run_id", "value_a")).alias("last")))
    readable, name, email = _account_values("first.value_b")
    _, written_name, written_email = _account_values("last.value_a")
    values = records.select("pk_display", readable.alias("readable"), name.alias("old_name"), email.alias("old_email"),
                            written_name.alias("written_name"), written_email.alias("written_email"))
    held = (accounts.select("account_id", "full_name", "email")
            .withColumn("pk_display", F.concat(F.lit("ACCOUNT_ID="), F.col("account_id").cast("string"))))
    same = F.col("full_name").eqNullSafe(F.col("written_name")) & F.col("email").eqNullSafe(F.col("written_email"))
    found = held.join(values, "pk_display").groupBy("account_id", "readable", "old_name", "old_email").agg(
        F.bool_and(same).alias("same"))
    return found.select(
        "account_id", F.when(F.col("readable"), F.col("old_name")).alias("full_name"),
        F.when(F.col("readable"), F.col("old_email")).alias("email"),
        F.when(~F.col("readable"), "UNREADABLE").when(~F.col("same"), "CHANGED_SINCE").otherwise("RESTORE").alias("action"))


def restore_accounts_b(spark: SparkSession, root: str, since: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Write B's accounts with the values that syncs since a time overwrote, as a run of its own."""
    audit = audit_store(spark)
    series = Series(spark, audit, root, "restore_accounts_b")
    accounts = series.read("ACCOUNT", "B")
    decided = cut_lineage(overwritten_accounts(spark, root, accounts, since))
    back = decided.filter("action = 'RESTORE'").select(
        "account_id", F.col("full_name").alias("old_name"), F.col("email").alias("old_email"), F.lit(True).alias("back"))
    new = accounts.join(back, "account_id", "left").withColumns({
        "full_name": F.when(F.col("back"), F.col("old_name")).otherwise(F.col("full_name")),
        "email": F.when(F.col("back"), F.col("old_email")).otherwise(F.col("email"))}).select(*accounts.columns)
    run_id, now = new_id("restore"), utc_now()
    path = table_path(f"{workspace_dir(spark)}/tables/{run_id}", "account_b")
    new.write.mode("errorifexists").parquet(path)
    restored = back.count()
    series.record(run_id, {("ACCOUNT", "B"): (path,)}, now)
    common = {"run_id": run_id, "table_name": "ACCOUNT", "logged_at": now, "dry_run": False, "updates_to_b": restored}
    audit.append_rows(spark, "table_log", [{**common, "outcome": "SUCCESS", "load_order": 1, "message": "restored"}])
    audit.append_rows(spark, "run", [{**common, "started_at": now, "ended_at": utc_now(), "requested": ["ACCOUNT"],
                                      "status": "SUCCESS", "total_tables": 1}])
    return decided


# Reference SQL (DuckDB dialect) stating what the jobs above return.

PURGE_AUDIT_TRAIL_SQL = """
WITH c AS (SELECT * FROM audit_conflict WHERE recorded_at >= TIMESTAMP '2025-01-01'),
     l AS (SELECT * FROM audit_table_log WHERE started_at >= TIMESTAMP '2025-01-01')
SELECT 'audit_conflict' AS audit_table, conflict_id AS record_id FROM c
UNION ALL SELECT 'audit_table_log', log_id FROM l
UNION ALL SELECT 'audit_run', run_id FROM audit_run
WHERE started_at >= TIMESTAMP '2025-01-01' OR run_id IN (SELECT run_id FROM c) OR run_id IN (SELECT run_id FROM l)
"""

TABLE_SYNC_HEALTH_SQL = """
WITH t AS (SELECT DISTINCT upper(trim(table_name)) AS table_name FROM sync_policy WHERE enabled = 'Y' AND direction <> 'DISABLED'),
     l AS (SELECT l.* FROM audit_table_log l JOIN audit_run r USING (run_id) WHERE r.dry_run = 'N'),
     s AS (SELECT table_name, max((started_at, log_id)) AS at FROM l WHERE status <> 'FAILED' GROUP BY 1),
     f AS (SELECT l.table_name, count(*) AS failures, arg_max(struct_pack(m := error_message), (started_at, log_id)).m AS last_error
           FROM l LEFT JOIN s USING (table_name) WHERE s.at IS NULL OR (l.started_at, l.log_id) > s.at GROUP BY 1),
     u AS (SELECT t.table_name, s.at[1] AS last_success FROM t LEFT JOIN s USING (table_name))
SELECT u.table_name, last_success, coalesce(failures, 0) AS failures, last_error,
       (SELECT count(*) FROM audit_run r WHERE run_type = 'SYNC_ALL' AND dry_run = 'N' AND (last_success IS NULL OR started_at > last_success)
          AND NOT EXISTS (SELECT 1 FROM audit_table_log x WHERE x.run_id = r.run_id AND x.table_name = u.table_name)) AS skipped_runs
FROM u LEFT JOIN f USING (table_name)
"""

RECORDED_RUN_REPORT_SQL = """
WITH l AS (SELECT r.run_id, count(log_id) AS logged_tables, count(*) FILTER (WHERE l.status = 'FAILED') AS failed_tables,
                  coalesce(sum(inserts_to_a), 0)::BIGINT AS inserts_to_a, coalesce(sum(inserts_to_b), 0)::BIGINT AS inserts_to_b,
                  coalesce(sum(updates_to_a), 0)::BIGINT AS updates_to_a, coalesce(sum(updates_to_b), 0)::BIGINT AS updates_to_b
           FROM audit_run r LEFT JOIN audit_table_log l USING (run_id) GROUP BY r.run_id),
     c AS (SELECT r.run_id, count(conflict_id) AS conflicts,
                  count(conflict_id) FILTER (WHERE resolved_side IS NULL) AS unresolved
           FROM audit_run r LEFT JOIN audit_conflict c ON c.run_id = r.run_id AND strategy <> 'DIRECTION_FORCED'
           GROUP BY r.run_id)
SELECT run_id, status,
       CASE WHEN ended_at IS NULL THEN 'IN_PROGRESS'
            WHEN total_tables > tables_excluded AND failed_tables = total_tables - tables_excluded THEN 'FAILED'
            WHEN failed_tables > 0 THEN 'PARTIAL' WHEN conflicts > 0 THEN 'SUCCESS_WITH_CONFLICTS'
            ELSE 'SUCCESS' END AS derived_status,
       logged_tables, failed_tables, inserts_to_a, inserts_to_b, updates_to_a, updates_to_b, conflicts, unresolved
FROM audit_run JOIN l USING (run_id) JOIN c USING (run_id)
"""

STANDING_CONFLICT_WORKLIST_SQL = """
WITH d AS (SELECT DISTINCT a.product_id FROM product_a a JOIN product_b b USING (product_id)
           WHERE (a.label, a.unit_price, a.active) IS DISTINCT FROM (b.label, b.unit_price, b.active)),
     w AS (SELECT d.product_id, count(DISTINCT run_id) AS runs, min(recorded_at) AS first_seen, max(recorded_at) AS last_seen
           FROM d LEFT JOIN audit_conflict c ON c.table_name = 'PRODUCT' AND resolved_side IS NULL
                                            AND pk_display = 'PRODUCT_ID=' || d.product_id
           GROUP BY d.product_id)
SELECT *, CAST(row_number() OVER (ORDER BY first_seen NULLS LAST, product_id) AS INTEGER) AS rank FROM w
"""

RESTORE_ACCOUNTS_B_SQL = """
WITH r AS (SELECT c.pk_display, arg_min(struct_pack(v := CASE WHEN json_valid(value_b) THEN value_b END), c.run_id).v AS old,
                  arg_max(struct_pack(v := CASE WHEN json_valid(value_a) THEN value_a END), c.run_id).v AS written
           FROM audit_conflict c JOIN audit_run h ON h.run_id = c.run_id AND h.dry_run = 'N'
           JOIN audit_table_log l ON l.run_id = c.run_id AND l.table_name = 'ACCOUNT' AND l.status <> 'FAILED'
                                 AND l.sync_mode IN ('UPDATE', 'INSERT_UPDATE')
           WHERE c.table_name = 'ACCOUNT' AND resolved_side = 'A' AND recorded_at >= TIMESTAMP '2025-01-01'
           GROUP BY c.pk_display),
     v AS (SELECT *, coalesce(json_type(old, '$.FULL_NAME') = 'VARCHAR', false) AS readable FROM r)
SELECT DISTINCT account_id, CASE WHEN readable THEN old ->> '$.FULL_NAME' END AS full_name,
       CASE WHEN readable THEN old ->> '$.EMAIL' END AS email,
       CASE WHEN NOT readable THEN 'UNREADABLE'
            WHEN b.full_name IS DISTINCT FROM written ->> '$.FULL_NAME' OR b.email IS DISTINCT FROM written ->> '$.EMAIL'
            THEN 'CHANGED_SINCE' ELSE 'RESTORE' END AS action
FROM v JOIN account_b b ON v.pk_display = 'ACCOUNT_ID=' || b.account_id
"""
