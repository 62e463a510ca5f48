import pytest

from duosync.plans import checks as k
from duosync.plans import jobs as j
from tests.conftest import assert_same, duck, store

CASES = [
    (j.sync_account_copies, j.SYNC_ACCOUNT_COPIES_SQL),
    (j.sync_product_copies, j.SYNC_PRODUCT_COPIES_SQL),
    (j.sync_purchase_copies, j.SYNC_PURCHASE_COPIES_SQL),
    (j.sync_purchase_line_copies, j.SYNC_PURCHASE_LINE_COPIES_SQL),
    (j.sync_rerun_plan, j.SYNC_RERUN_PLAN_SQL),
    (j.dry_run_business_tables, j.DRY_RUN_BUSINESS_TABLES_SQL),
    (j.conflict_summary, j.CONFLICT_SUMMARY_SQL),
    (j.account_conflict_log, __import__("duosync.plans.compare", fromlist=["x"]).ACCOUNT_CONFLICT_LOG_SQL),
    (j.backfill_account_parents, k.BACKFILL_ACCOUNT_PARENTS_SQL),
    (k.write_violations_accounts, k.WRITE_VIOLATIONS_ACCOUNTS_SQL),
    (j.business_insert_only_dry_run, j.BUSINESS_INSERT_ONLY_DRY_RUN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = store(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_business_run_outcomes(spark):
    root = store("sf0.001")
    out = {r.table_name: (r.load_order, r.outcome) for r in j.sync_business_tables(spark, root).collect()}
    assert [t for t, _ in sorted(out.items(), key=lambda x: x[1][0])] == [
        "ACCOUNT", "PRODUCT", "PURCHASE", "PURCHASE_LINE"]
    roll = j.business_run_rollup(spark, root).first()
    blocked = sum(1 for _, o in out.values() if o == "BLOCKED")
    failed = sum(1 for _, o in out.values() if o == "FAILED")
    assert (roll.total_tables, roll.excluded_tables, roll.failed_tables) == (4, blocked, failed)


def test_volume_around_sync_reports_both_phases(spark):
    rows = j.volume_around_sync(spark, store("sf0.001")).collect()
    phases = {(r.phase, r.table_name): r for r in rows}
    assert {p for p, _ in phases} == {"BEFORE", "AFTER"} and len(rows) == 8
    # The account sync succeeds and inserts both ways, so both sides end with the same keys.
    assert phases[("AFTER", "ACCOUNT")].verdict == "ALIGNED"
