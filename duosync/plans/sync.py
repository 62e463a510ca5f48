"""End-to-end sync jobs: one table, a list of tables with their FK ancestors, or
every enabled table.

Per table the Spark driver runs a fixed sequence of distributed steps: plan
(diff + resolution, checkpointed once), counters and blocking check (one
aggregate over the plan), conflict records, change sets, write checks
(declared lengths, required columns, parent references with parent
backfill), new copies of both sides and audit records.  Only counters and
outcomes reach the Spark driver.  Parquet has no in-place update: new copies are
written to new locations, and both sides are written only after every check
of the table passed.  A run over several tables visits them parents first
and reads the copies earlier tables wrote.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.functions.times import wall_clock
from duosync.operators import graph
from duosync.operators.apply import apply_changes, change_set, conflict_log, pk_display
from duosync.operators.compat import (
    BLOCKING, UNSUPPORTED_CATALOG_TYPES, bootstrap_plan, discover_tables, effective_keys,
)
from duosync.operators.diff import counter_columns, mode_filter, plan_table, row_hashes
from duosync.operators.fingerprint import SyncSpec
from duosync.operators.runs import run_rollup
from duosync.operators.references import fk_violations, missing_parents, write_violations
from duosync.plans.catalog import audit_store, catalog_issues
from duosync.plans.checks import declared_limits, foreign_keys
from duosync.plans.context import TableContext, table_context
from duosync.functions.sizing import measured_bytes
from duosync.policy import (
    CONFLICT_CANDIDATE, INSERT_TO_A, INSERT_TO_B, UPDATE_TO_A, UPDATE_TO_B, policy_from_row,
)
from duosync.session import cut_lineage, workspace_dir
from duosync.sources.audit import AuditStore, new_id, utc_now
from duosync.sources.buckets import Buckets, bucket_of
from duosync.sources.catalog import (
    active_policies, catalog_columns, catalog_tables, fk_constraints, forget_lookups, sync_policies,
)
from duosync.sources.files import column_map, read_copy, side_file, stored_datasets, table_path, try_read_side
from duosync.sources.row_hashes import KeptHashes
from duosync.sources.series import Series

SUCCESS = "SUCCESS"
SUCCESS_WITH_CONFLICTS = "SUCCESS_WITH_CONFLICTS"
FAILED = "FAILED"
BLOCKED = "BLOCKED"
NO_DATA = "NO_DATA"
NOT_RUN = "NOT_RUN"
DONE_EARLIER = "DONE_EARLIER"


class Copies:
    """The current copies of the tables of a run.

    A copy is one or more datasets read together: the newest of the ``series``,
    or the store's own.  Rows that are only added go into a dataset beside
    those already there, up to ``MOST_PARTS``.  The first update of a table of
    several times ``ROWS_PER_BUCKET`` lays its copy out in key buckets; later
    ones rewrite only the buckets they touch.  A write counts once ``put`` names
    its datasets, so a table that fails half-way leaves both sides as they were.
    """

    MOST_PARTS = 16
    ROWS_PER_BUCKET = 1_000_000
    MOST_BUCKETS = 4096

    def __init__(self, spark: SparkSession, root: str, out: str, series: Series | None = None):
        self.spark, self.root, self.out, self.series = spark, root, out, series
        self.frames: dict[tuple[str, str], DataFrame | None] = {}
        self.paths: dict[tuple[str, str], tuple[str, ...]] = {}
        self.writes: dict[tuple[str, str], int] = {}
        self.stored = stored_datasets(spark, root)
        # Tables that B's catalog lacks, since this series created them: A's declarations hold for them.
        self.created: set[str] = set()
        for (table, side), paths in (series.paths() if series else {}).items():
            self.use(table, side, paths)

    def get(self, table: str, side: str) -> DataFrame | None:
        k = (table, side)
        if k not in self.frames:
            held = side_file(table, side) in self.stored
            self.frames[k] = try_read_side(self.spark, self.root, table, side) if held else None
        return self.frames[k]

    def use(self, table: str, side: str, paths) -> None:
        self.paths[(table, side)] = tuple(paths)
        self.frames[(table, side)] = read_copy(self.spark, paths)

    def limits(self, table: str, side: str, df: DataFrame) -> list:
        """What the declarations of a table's side demand of the columns of ``df``."""
        return declared_limits(self.spark, self.root, table, "A" if table in self.created else side, df)

    def put(self, copies: dict, run_id: str, now: datetime) -> None:
        """Put a table's new copies, and those of parents written with it, in force for this and later runs."""
        if self.series and copies:
            self.series.record(run_id, copies, now)
        for (table, side), paths in copies.items():
            self.use(table, side, paths)

    def parts(self, table: str, side: str) -> tuple[str, ...]:
        return self.paths.get((table, side), (table_path(self.root, side_file(table, side)),))

    def _save(self, table: str, side: str, df: DataFrame, layout: Buckets | None) -> tuple[str, ...]:
        n = self.writes[(table, side)] = self.writes.get((table, side), 0) + 1
        path = f"{self.out}/{side_file(table, side)}" + ("" if n == 1 else f".{n - 1}") + ".parquet"
        if layout:
            return layout.write(df, path)
        df.write.mode("errorifexists").parquet(path)
        return (path,)

    def _buckets(self, df: DataFrame) -> int:
        """How many buckets suit a copy; its number of rows stands in the files' footers."""
        return min(df.count() // self.ROWS_PER_BUCKET, self.MOST_BUCKETS)

    def row_hashes(self, df: DataFrame, spec: SyncSpec) -> DataFrame:
        """The hashes of a copy's rows; those of large tables are kept for later runs of any series."""
        if self.series and self._buckets(df) > 1:
            return KeptHashes(f"{self.series.audit.root}/row_hashes").row_hashes(df, spec)
        return row_hashes(df, spec)

    def write(self, table: str, side: str, df: DataFrame, key=()) -> tuple[str, ...]:
        """Write a whole copy, in buckets of ``key`` if the table is large; returns its datasets."""
        buckets = self._buckets(self.get(table, side)) if key else 0
        return self._save(table, side, df, Buckets(tuple(key), buckets) if buckets > 1 else None)

    def add(self, table: str, side: str, rows: DataFrame, key) -> tuple[str, ...]:
        """Write rows of new keys beside the current ones; returns the datasets of the new copy.

        Where ``MOST_PARTS`` datasets have gathered, in a bucket or in the whole copy, they become one.
        """
        parts = self.parts(table, side)
        full = {b for b, n in Counter(map(bucket_of, parts)).items() if n >= self.MOST_PARTS}
        merged = [p for p in parts if bucket_of(p) in full]
        if merged:
            rows = read_copy(self.spark, merged).unionByName(rows)
        return (*(p for p in parts if p not in merged), *self._save(table, side, rows, Buckets.behind(parts, key)))

    def update(self, table: str, side: str, changes: DataFrame, key, applied: Callable[[DataFrame], DataFrame]) -> tuple[str, ...]:
        """Write what ``changes`` touch; ``applied`` gives the new rows for old ones that hold all touched keys."""
        parts, old = self.parts(table, side), self.get(table, side)
        layout = Buckets.behind(parts, key)
        touched = layout.touched(changes, old) if layout else set()
        if not layout or len(touched) == layout.count:
            return self.write(table, side, applied(old), key)
        replaced = [p for p in parts if bucket_of(p) in touched]
        return (*(p for p in parts if p not in replaced), *self._save(table, side, applied(read_copy(self.spark, replaced)), layout))


@dataclass
class TableOutcome:
    table_name: str
    outcome: str
    counters: dict = field(default_factory=dict)
    plan: DataFrame | None = None
    message: str = ""
    paths: dict = field(default_factory=dict)
    component: str | None = None
    load_order: int = 0
    created: bool = False

    def row(self) -> dict:
        c = self.counters
        return {"table_name": self.table_name, "outcome": self.outcome, "message": self.message,
                **{k: c.get(k) for k in ("inserts_to_a", "inserts_to_b", "updates_to_a", "updates_to_b",
                                         "conflicts")}}


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def _align(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rows shaped like the target: its columns (case-insensitive), NULL where missing."""
    have = {c.upper(): c for c in rows.columns}
    return rows.select(*[
        (F.col(have[f.name.upper()]) if f.name.upper() in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields])


def _carries(rows: DataFrame, columns) -> bool:
    """Whether the rows hold every given column (an FK column left out of sync is not checked)."""
    have = {c.upper() for c in rows.columns}
    return all(c.upper() in have for c in columns)


def _backfill(spark, root, copies: Copies, table: str, bound_for_b: DataFrame, closed, seen: frozenset,
              out: dict, problems: list):
    """Parents B lacks for rows bound for B, copied from A, repeated up the FK chain.

    ``out`` collects the rows per parent, ``problems`` one row per reference or value that forbids
    the write: a parent on neither side, a missing row of a ``closed`` table (one that failed or is
    blocked in this run), or a parent row that B's declarations reject.
    """
    for fk in foreign_keys(spark, root, table):
        if fk.parent == table or fk.parent in seen or not _carries(bound_for_b, fk.child_columns):
            continue
        pa, pb = copies.get(fk.parent, "A"), copies.get(fk.parent, "B")
        if pa is None or pb is None:
            continue
        cc = column_map(bound_for_b, fk.child_columns)
        pc = column_map(pa, fk.parent_columns)
        already = out.get(fk.parent)
        known_b = pb if already is None else pb.select(*pc).unionByName(already.select(*pc))
        copy, failed = missing_parents(bound_for_b, cc, pa, known_b, pc)
        problems.append(failed.select(F.lit(f"B:FK:{fk.name}").alias("p")))
        if fk.parent in closed:
            problems.append(copy.select(F.lit(f"B:FK:{fk.name}").alias("p")))
            continue
        copy = _cut(copy)
        spec = table_context(spark, root, fk.parent, a=pa, b=pb).spec
        limits = [x for x in copies.limits(fk.parent, "B", pb) if x.column in spec.synced]
        problems.append(write_violations(copy, list(spec.key), limits).select(
            F.concat(F.lit(f"B:{fk.parent}:"), F.col("violation"), F.lit(":"), F.col("column_name")).alias("p")))
        out[fk.parent] = copy if already is None else already.unionByName(copy)
        _backfill(spark, root, copies, fk.parent, copy, closed, seen | {table}, out, problems)


def sync_table(spark: SparkSession, root: str, ctx: TableContext, *, copies: Copies, audit: AuditStore,
               run_id: str, now: datetime, dry_run: bool = False, mode: str | None = None,
               backfill: bool = True, check_writes: bool = True, check_keys: bool = True,
               closed=frozenset()) -> TableOutcome:
    """Sync one table in both directions under its policy (mode override allowed).

    ``closed`` names tables that may not be written; a row that needs a missing parent from one fails.
    """
    policy = ctx.policy.with_mode(mode)
    spec, a, b = ctx.spec, ctx.a, ctx.b
    key = list(spec.key)
    plan = _cut(plan_table(a, b, spec, policy.direction, policy.conflict_strategy, keep_repeats=True,
                           hashes=copies.row_hashes))
    stats = plan.agg(
        *counter_columns(policy.sync_mode),
        F.count_if(F.coalesce(F.col("conflicting_a"), F.lit(False))
                   | F.coalesce(F.col("conflicting_b"), F.lit(False))).alias("non_unique"),
        F.count_if(F.coalesce(F.col("repeated_a"), F.lit(False))).alias("repeated_a"),
        F.count_if(F.coalesce(F.col("repeated_b"), F.lit(False))).alias("repeated_b"),
        F.count_if(F.col("diff_type") == CONFLICT_CANDIDATE).alias("conflict_candidates"),
    ).first().asDict()
    counters = {k: stats[k] for k in ("inserts_to_a", "inserts_to_b", "updates_to_a", "updates_to_b", "conflicts")}
    plan_rows = plan.filter(F.col("action").isNotNull())
    if check_keys and stats["non_unique"] > 0:
        audit.append_rows(spark, "issue", [{
            "check_id": run_id, "table_name": ctx.name, "issue_type": "KEY_NOT_UNIQUE", "severity": BLOCKING,
            "logged_at": now}])
        return TableOutcome(ctx.name, BLOCKED, counters, plan_rows, f"{stats['non_unique']} keys held by different rows")

    candidates = stats["conflict_candidates"]
    audit.append("conflict", conflict_log(a, b, plan_rows, spec, conflict_rows=candidates).select(
        F.lit(run_id).alias("run_id"), F.lit(ctx.name).alias("table_name"), "pk_hash_key", "pk_display",
        "value_a", "value_b", "strategy", "resolved_side", F.lit(dry_run).alias("dry_run"),
        wall_clock(now).alias("logged_at")))
    status = SUCCESS_WITH_CONFLICTS if counters["conflicts"] > 0 else SUCCESS
    if dry_run:
        return TableOutcome(ctx.name, status, counters, plan_rows, "dry run")

    ops = mode_filter(plan_rows, policy.sync_mode)
    n_to_b = counters["inserts_to_b"] + counters["updates_to_b"]
    n_to_a = counters["inserts_to_a"] + counters["updates_to_a"]
    to_b = _cut(change_set(a, ops, spec, [INSERT_TO_B, UPDATE_TO_B], planned_rows=n_to_b,
                           source_unique=stats["repeated_a"] == 0)) if n_to_b else None
    to_a = _cut(change_set(b, ops, spec, [INSERT_TO_A, UPDATE_TO_A], planned_rows=n_to_a,
                           source_unique=stats["repeated_b"] == 0)) if n_to_a else None

    problems = []
    parent_rows: dict[str, DataFrame] = {}
    if check_writes:
        for side, rows, target in (("A", to_a, a), ("B", to_b, b)):
            if rows is None:
                continue
            limits = [x for x in copies.limits(ctx.name, side, target) if x.column in rows.columns]
            if limits:
                problems.append(write_violations(rows, key, limits).select(
                    F.concat(F.lit(f"{side}:"), F.col("violation"), F.lit(":"), F.col("column_name")).alias("p")))
        # Rows bound for A need their parents on A.  A self reference is
        # checked by the data check of the table, not row by row here.
        for fk in foreign_keys(spark, root, ctx.name):
            pa = copies.get(fk.parent, "A")
            if (to_a is not None and pa is not None and fk.parent != ctx.name
                    and _carries(to_a, fk.child_columns)):
                cc = column_map(to_a, fk.child_columns)
                problems.append(fk_violations(to_a, pa, cc, column_map(pa, fk.parent_columns))
                                .select(F.lit(f"A:FK:{fk.name}").alias("p")))
        if to_b is not None:
            if backfill:
                _backfill(spark, root, copies, ctx.name, to_b, closed, frozenset(), parent_rows, problems)
            else:
                for fk in foreign_keys(spark, root, ctx.name):
                    pb = copies.get(fk.parent, "B")
                    if pb is not None and fk.parent != ctx.name and _carries(to_b, fk.child_columns):
                        cc = column_map(to_b, fk.child_columns)
                        problems.append(fk_violations(to_b, pb, cc, column_map(pb, fk.parent_columns))
                                        .select(F.lit(f"B:FK:{fk.name}").alias("p")))
    found = {}
    if problems:
        u = problems[0]
        for p in problems[1:]:
            u = u.unionByName(p)
        found = {r["p"]: r["n"] for r in u.groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()}
    if found:
        events = [{"run_id": run_id, "table_name": ctx.name,
                   "event_type": "PARENT_BACKFILL_FAILED" if p.startswith("B:FK:") else "WRITE_CHECK_FAILED",
                   "severity": BLOCKING, "reference": p, "detail": f"{n} rows", "logged_at": now}
                  for p, n in sorted(found.items())]
        audit.append_rows(spark, "event", events)
        return TableOutcome(ctx.name, FAILED, counters, plan_rows, "; ".join(sorted(found)))

    paths = {}
    copied = []
    for parent, rows in parent_rows.items():
        if rows.isEmpty():
            continue
        pb = copies.get(parent, "B")
        pspec = table_context(spark, root, parent, a=copies.get(parent, "A"), b=pb).spec
        paths[(parent, "B")] = copies.add(parent, "B", _align(rows.select(*pspec.synced), pb), pspec.key)
        copied.append(rows.select(
            F.lit(run_id).alias("run_id"), F.lit(parent).alias("table_name"),
            F.lit("PARENT_BACKFILLED").alias("event_type"), F.lit("INFO").alias("severity"),
            pk_display(rows, list(pspec.key)).alias("reference"),
            F.lit(f"for {ctx.name}").alias("detail"), wall_clock(now).alias("logged_at")))
    for side, target, rows, insert, update in (("A", a, to_a, INSERT_TO_A, UPDATE_TO_A),
                                               ("B", b, to_b, INSERT_TO_B, UPDATE_TO_B)):
        if rows is None:
            continue
        unique = stats[f"repeated_{side.lower()}"] == 0
        if unique and counters[f"updates_to_{side.lower()}"] == 0:
            paths[(ctx.name, side)] = copies.add(ctx.name, side, _align(rows.drop("action"), target), spec.key)
            continue
        applied = partial(apply_changes, changes=rows, spec=spec, insert_action=insert, update_action=update,
                          target_unique=unique, changes_bytes=measured_bytes(rows))
        # Repeated rows may stand in any bucket, so dropping them takes the whole table.
        paths[(ctx.name, side)] = (copies.update(ctx.name, side, rows, spec.key, applied) if unique
                                   else copies.write(ctx.name, side, applied(target), spec.key))
    for events in copied:
        audit.append("event", events)
    copies.put(paths, run_id, now)
    return TableOutcome(ctx.name, status, counters, plan_rows, "written" if paths else "nothing to write", paths)


@dataclass
class RunResult:
    run_id: str
    status: str
    tables: DataFrame
    outcomes: list
    copies: Copies


def run_scope(spark: SparkSession, root: str, tables, expand: bool = True) -> DataFrame:
    """Requested tables plus, when ``expand``, their transitive FK parents."""
    seeds = spark.createDataFrame([(t.strip().upper(),) for t in tables], "table_name string")
    if not expand:
        return seeds.withColumn("depth", F.lit(0))
    return graph.ancestor_closure(graph.edge_pairs(fk_constraints(spark, root)), seeds)


def _creatable(spark: SparkSession, root: str, policies: DataFrame) -> dict[str, list[str]]:
    """The columns of each table that B lacks and can be given: those with a key that can be compared."""
    tables, columns = catalog_tables(spark, root), catalog_columns(spark, root)
    keys = {r["table_name"]: r["key_columns"] for r in effective_keys(tables, policies).collect()}
    found: dict[str, dict[str, str]] = {}
    for r in bootstrap_plan(tables, columns, policies).orderBy("table_name", "column_id").collect():
        found.setdefault(r["table_name"], {})[r["column_name"].upper()] = r["data_type"]
    return {table: list(types) for table, types in found.items()
            if keys.get(table) and not any(types.get(k.upper()) in UNSUPPORTED_CATALOG_TYPES for k in keys[table])}


def _create_in_b(spark: SparkSession, copies: Copies, name: str, columns: list[str], audit: AuditStore, run_id: str,
                 now: datetime) -> bool:
    """Give B an empty copy of a table that A has data of; the table's own sync then fills it."""
    a = copies.get(name, "A")
    if a is None:
        return False
    kept = a.select(*[c for c in a.columns if c.upper() in columns])
    copies.put({(name, "B"): copies.write(name, "B", kept.filter(F.lit(False)))}, run_id, now)
    copies.created.add(name)
    audit.append_rows(spark, "event", [{
        "run_id": run_id, "table_name": name, "event_type": "TABLE_CREATED_IN_B", "severity": "WARNING",
        "detail": ",".join(kept.columns).upper(), "logged_at": now}])
    return True


def _sync_named(spark: SparkSession, root: str, name: str, policy, *, copies: Copies, **kw) -> TableOutcome:
    a, b = copies.get(name, "A"), copies.get(name, "B")
    if a is None or b is None:
        return TableOutcome(name, NO_DATA, {}, None, "no copy of the table in the store")
    return sync_table(spark, root, table_context(spark, root, name, policy, a, b), copies=copies, **kw)


def sync_tables(spark: SparkSession, root: str, tables, *, dry_run: bool = False, error_mode: str = "CONTINUE",
                mode: str | None = None, expand: bool = True, out: str | None = None,
                audit: AuditStore | None = None, run_id: str | None = None, now: datetime | None = None,
                done: frozenset = frozenset(), copies: Copies | None = None,
                policies: DataFrame | None = None, cycle_handling: str = "DISABLE_FK",
                resumes: str | None = None, series: str = "main", create_missing: bool = False,
                backfill: bool = True, backfill_closed: bool = False) -> RunResult:
    """Sync the listed tables and their ancestors, parents first.

    The run starts from the copies that its ``series`` wrote last (see ``duosync.sources.series``).

    Each requested table must have an active policy.  Ancestors without one
    are enrolled for the run (inherited direction); disabled ones are left
    out.  Tables with a BLOCKING compatibility issue are BLOCKED, though a dry
    run still previews them.  A table whose rows are rejected, or whose sync
    raises an error, is FAILED and leaves both its sides as they were;
    CONTINUE goes on and STOP ends the run, keeping the tables already
    synced.  ``done`` names the tables that the run it ``resumes`` has synced.
    ``cycle_handling`` DISABLE_FK syncs FK cycles and relies on the write
    checks; BLOCK excludes every table of a component holding a cycle that
    is not deferrable.

    With ``create_missing``, a table that B lacks is created in its turn and
    filled like any other; otherwise it is BLOCKED.  With ``backfill``, parents
    that rows bound for B need are copied first, with ``backfill_closed`` also
    into tables that failed or are blocked; without, such rows fail their table.
    """
    if cycle_handling not in ("DISABLE_FK", "BLOCK"):
        raise ValueError("cycle_handling is DISABLE_FK or BLOCK")
    # A run reads the control tables afresh, then reuses per-table metadata.
    forget_lookups()
    if error_mode not in ("CONTINUE", "STOP"):
        raise ValueError("error_mode is CONTINUE or STOP")
    now = now or utc_now()
    run_id = run_id or new_id("run", now)
    audit = audit or audit_store(spark)
    out = out or f"{workspace_dir(spark)}/tables/{run_id}"
    copies = copies or Copies(spark, root, out, Series(spark, audit, root, series))
    policies = policies if policies is not None else sync_policies(spark, root)
    requested = [t.strip().upper() for t in tables]
    act = {r["table_name"] for r in active_policies(policies).select("table_name").distinct().collect()}
    missing = [t for t in requested if t not in act]
    if missing:
        raise ValueError(f"tables without an active policy: {missing}")

    edges = graph.edge_pairs(fk_constraints(spark, root))
    scope = run_scope(spark, root, requested, expand)
    enrolled = graph.lineage_enrollment(edges, scope, policies) if expand else None
    run_policies = active_policies(policies).join(scope, "table_name", "left_semi")
    if enrolled is not None:
        run_policies = run_policies.unionByName(
            enrolled.filter(F.col("action") == "FK_PARENT_ENROLLED").select(
                "table_name", F.lit("Y").alias("enabled"), "direction", "sync_mode", "conflict_strategy",
                "priority"), allowMissingColumns=True)
    run_policies = run_policies.persist()
    nodes = run_policies.groupBy("table_name").agg(F.min("priority").alias("priority"))
    cycle_blocked: set = set()
    if len(requested) == 1 and not expand:
        ordered = [(requested[0], requested[0])]
    else:
        comps = graph.dependency_components(edges, nodes)
        levels = graph.dependency_levels(edges, nodes)
        order = graph.run_order(comps, levels)
        ordered = [(r["table_name"], r["component"]) for r in
                   order.orderBy("cluster_rank", "order_in_cluster").select("table_name", "component").collect()]
        if cycle_handling == "BLOCK":
            report = graph.cycle_report(fk_constraints(spark, root), nodes, levels, comps, handlings=("BLOCK",))
            hit = report.filter(F.col("excluded")).join(comps, "table_name").select("component").distinct()
            cycle_blocked = {r["table_name"] for r in comps.join(hit, "component", "left_semi")
                             .select("table_name").collect()}
    # Keys held by different rows are found by each table's own diff pass.
    issues = catalog_issues(spark, root, check_data=False).join(nodes.select("table_name"), "table_name", "left_semi")
    blocked = {r["table_name"]: set(r["types"]) for r in issues.filter(F.col("severity") == BLOCKING)
               .groupBy("table_name").agg(F.collect_set("issue_type").alias("types")).collect()}
    missing_in_b = {t for t, types in blocked.items() if types == {"MISSING_IN_B"}}
    creatable = _creatable(spark, root, run_policies) if create_missing and missing_in_b and not dry_run else {}
    copies.created |= {t for t in missing_in_b if (t, "B") in copies.paths}
    blocked = blocked.keys() - copies.created - (creatable.keys() & missing_in_b)
    pol_by_name = {r["table_name"]: policy_from_row(r) for r in run_policies.collect()}
    run_policies.unpersist()

    audit.append_rows(spark, "run", [{"run_id": run_id, "started_at": now, "dry_run": dry_run,
                                      "requested": requested, "expanded": expand, "resumed_run_id": resumes, "series": series,
                                      "error_mode": error_mode, "sync_mode": mode, "status": "RUNNING",
                                      "total_tables": len(ordered)}])
    outcomes: list[TableOutcome] = []
    stopped = False
    closed: set = set()
    for load_order, (name, component) in enumerate(ordered, start=1):
        if stopped:
            o = TableOutcome(name, NOT_RUN, {}, None, "run stopped")
        elif name in done:
            o = TableOutcome(name, DONE_EARLIER, {}, None, "synced by the resumed run")
        elif name in blocked and not dry_run:
            o = TableOutcome(name, BLOCKED, {}, None, "blocking compatibility issue")
        elif name in cycle_blocked:
            o = TableOutcome(name, BLOCKED, {}, None, "FK cycle that is not deferrable")
        else:
            created = False
            try:
                if name in creatable.keys() & missing_in_b - copies.created:
                    created = _create_in_b(spark, copies, name, creatable[name], audit, run_id, now)
                o = _sync_named(spark, root, name, pol_by_name[name], copies=copies, audit=audit, run_id=run_id,
                                now=now, dry_run=dry_run, mode=mode, backfill=backfill,
                                closed=frozenset() if backfill_closed else frozenset(closed))
            except Exception as e:
                message = f"{type(e).__name__}: {str(e).partition(chr(10))[0]}"
                o = TableOutcome(name, BLOCKED if name in blocked else FAILED, {}, None, message)
            o.created = created
        stopped = stopped or (o.outcome == FAILED and error_mode == "STOP")
        if o.outcome in (FAILED, BLOCKED):
            closed.add(name)
        o.component = component
        o.load_order = load_order
        outcomes.append(o)

    rows = [{**o.row(), "run_id": run_id, "component": o.component, "load_order": o.load_order,
             "dry_run": dry_run, "logged_at": now,
             "errors": 1 if o.outcome == FAILED else 0} for o in outcomes]
    audit.append_rows(spark, "table_log", rows)
    table_df = audit.read(spark, "table_log").filter(F.col("run_id") == run_id)
    header = run_rollup(table_df).first().asDict()
    audit.append_rows(spark, "run", [{**header, "started_at": now, "ended_at": utc_now(), "dry_run": dry_run,
                                      "requested": requested, "expanded": expand, "resumed_run_id": resumes, "series": series,
                                      "error_mode": error_mode, "sync_mode": mode,
                                      "status": header["run_status"]}])
    return RunResult(run_id, header["run_status"], table_df, outcomes, copies)


def resume_run(spark: SparkSession, root: str, run_id: str, *, audit: AuditStore | None = None,
               error_mode: str = "CONTINUE", policies: DataFrame | None = None) -> RunResult:
    """Finish a recorded run in its series: tables it synced keep their copies, the others are synced."""
    audit = audit or audit_store(spark)
    header = audit.read(spark, "run").filter((F.col("run_id") == run_id) & F.col("requested").isNotNull()).first()
    if header is None:
        raise ValueError(f"unknown run {run_id}")
    done = {r["table_name"] for r in audit.read(spark, "table_log").filter(
        (F.col("run_id") == run_id) & F.col("outcome").isin(SUCCESS, SUCCESS_WITH_CONFLICTS, DONE_EARLIER))
        .select("table_name").collect()}
    return sync_tables(spark, root, header["requested"], dry_run=header["dry_run"], error_mode=error_mode,
                       mode=header["sync_mode"], expand=header["expanded"], audit=audit, done=frozenset(done),
                       policies=policies, resumes=run_id, series=header["series"] or "main")


def sync_all(spark: SparkSession, root: str, **kw) -> RunResult:
    """Every enabled configured table with its ancestors; discovery when nothing is configured."""
    policies = sync_policies(spark, root)
    names = [r["table_name"] for r in active_policies(policies).select("table_name").distinct().collect()]
    if policies.isEmpty():
        found = discover_tables(catalog_tables(spark, root))
        policies = found.withColumn("raw_name", F.col("table_name"))
        names = [r["table_name"] for r in found.select("table_name").collect()]
        kw["policies"] = policies
    return sync_tables(spark, root, names, **kw)
