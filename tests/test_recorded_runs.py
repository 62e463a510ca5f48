import os
from datetime import datetime

import pytest

from duosync.plans import jobs
from duosync.plans.catalog import audit_store
from tests.conftest import duck, store
from tests.fixtures import acc, make_store


def test_resumes_the_latest_stopped_run(spark):
    root = store("sf0.01")
    con = duck(root)
    run = con.execute("""SELECT max(run_id) FROM audit_run WHERE run_type = 'SYNC_TABLES' AND dry_run = 'N'
                         AND error_mode = 'STOP' AND status IN ('PARTIAL', 'FAILED')""").fetchone()[0]
    kept = dict(con.execute(f"""SELECT table_name, status FROM audit_table_log
                                WHERE run_id = {run} AND status LIKE 'SUCCESS%'""").fetchall())
    rows = jobs.resume_stopped_run(spark, root).collect()
    assert len(rows) == 4 and {r.resumed_run_id for r in rows} == {run}
    assert {r.table_name: r.outcome for r in rows if r.action == "KEPT"} == kept
    now = {r.table_name: r.outcome for r in jobs.sync_business_tables(spark, root).collect()}
    assert all(r.outcome == now[r.table_name] for r in rows if r.action == "RUN")


def test_resuming_an_unknown_run(spark):
    with pytest.raises(ValueError):
        jobs.resume_recorded_run(spark, store("sf0.001"), -1)


def test_a_second_account_sync_changes_nothing(spark):
    # Made-up rows: one account on each side only, one that differs, one too long a name.
    root = make_store(accounts=([acc(1), acc(2, "Bo", notes=""), acc(4, "x" * 101)], [acc(2, "Bob"), acc(3, None), acc(3, None)]))
    assert tuple(jobs.account_second_run_counters(spark, root).first()) == (0, 0, 0, 0, 0, "SUCCESS")


def test_every_table_with_a_gap_gets_an_outcome(spark):
    root = store("sf0.001")
    rows = {r.table_name: r for r in jobs.fresh_gap_sync(spark, root).collect()}
    diff = duck(root).execute("""
        SELECT a.table_name, max(b.num_rows) - max(a.num_rows) FROM catalog_table a JOIN catalog_table b USING (table_name)
        WHERE a.side = 'A' AND b.side = 'B' GROUP BY 1 HAVING max(a.num_rows) <> max(b.num_rows)""").fetchall()
    assert {t: r["diff"] for t, r in rows.items()} == dict(diff)
    dry = {r.table_name: r.status for r in jobs.dry_run_business_tables(spark, root).collect()}
    for table, r in rows.items():
        if os.path.exists(f"{root}/{table.lower()}_a.parquet"):
            assert r.outcome in (dry.get(table), "BLOCKED")
        else:
            assert r.outcome in ("DISABLED", "BLOCKED", "FAILED")


def test_stale_statistics_are_refused(spark):
    assert jobs.fresh_gap_sync(spark, store("sf0.001"), now=datetime(2030, 1, 1)).count() == 0
    assert audit_store(spark).read(spark, "event").filter("event_type = 'STATISTICS_REFUSED'").count() >= 1
