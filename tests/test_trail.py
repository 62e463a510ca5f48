from datetime import datetime

import pytest

from duosync.plans import trail
from tests.conftest import assert_same, duck, store

CASES = [
    (trail.purge_audit_trail, trail.PURGE_AUDIT_TRAIL_SQL),
    (trail.recorded_run_report, trail.RECORDED_RUN_REPORT_SQL),
    (trail.standing_conflict_worklist, trail.STANDING_CONFLICT_WORKLIST_SQL),
    (trail.table_sync_health, trail.TABLE_SYNC_HEALTH_SQL),
    (trail.restore_accounts_b, trail.RESTORE_ACCOUNTS_B_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = store(scale)
    assert_same(job(spark, root), duck(root), sql)


def small_trail(spark):
    """Made-up records: run 1 is old but has a young conflict, run 2 is old with all it has, run 3 is young."""
    old, cutoff = "2024-12-31 23:59:59", "2025-01-01 00:00:00"

    def rows(ids, name, time):
        return spark.createDataFrame(ids, f"{name} long, run_id long, t string").withColumn(
            time, trail.F.col("t").cast("timestamp_ntz")).drop("t")

    return {"audit_conflict": rows([(10, 1, cutoff), (11, 2, old)], "conflict_id", "recorded_at"),
            "audit_table_log": rows([(20, 1, old), (21, 2, old), (22, 3, None)], "log_id", "started_at"),
            "audit_run": rows([(1, 1, old), (2, 2, old), (3, 3, cutoff)], "id", "started_at").drop("id")}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_old_headers_stay_while_records_refer_to_them(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        left = trail.unexpired(small_trail(spark), datetime(2026, 1, 1), 365)
        again = trail.unexpired(left, datetime(2026, 1, 1), 365)
        for kept in (left, again):
            ids = {t: sorted(r[0] for r in kept[t].select(c).collect()) for t, (c, _) in trail.TRAIL_TABLES.items()}
            assert ids == {"audit_conflict": [10], "audit_table_log": [22], "audit_run": [1, 3]}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("days", [None, 0, -1])
def test_retention_needs_a_positive_age(spark, days):
    with pytest.raises(ValueError):
        trail.unexpired({}, datetime(2026, 1, 1), days)


def test_conflicts_of_an_unknown_run(spark):
    with pytest.raises(ValueError):
        trail.recorded_conflicts(spark, store("sf0.001"), -1)
