from duosync.operators.runs import run_rollup


def _log(spark, rows):
    return spark.createDataFrame(
        [(r, t, o, 1, 1, 0, 0, c) for r, t, o, c in rows],
        "run_id string, table_name string, outcome string, inserts_to_a bigint, inserts_to_b bigint, "
        "updates_to_a bigint, updates_to_b bigint, conflicts bigint")


def test_rollup_statuses(spark):
    log = _log(spark, [
        ("all_failed", "T1", "FAILED", 0), ("all_failed", "T2", "BLOCKED", 0),
        ("partial", "T1", "FAILED", 0), ("partial", "T2", "SUCCESS", 0),
        ("conflicts", "T1", "SUCCESS_WITH_CONFLICTS", 3), ("conflicts", "T2", "SUCCESS", 0),
        ("excluded", "T1", "BLOCKED", 0),
        ("stopped", "T1", "SUCCESS", 0), ("stopped", "T2", "NOT_RUN", 0)])
    got = {r.run_id: (r.total_tables, r.excluded_tables, r.failed_tables, r.run_status)
           for r in run_rollup(log).collect()}
    assert got == {"all_failed": (2, 1, 1, "FAILED"), "partial": (2, 0, 1, "PARTIAL"),
                   "conflicts": (2, 0, 0, "SUCCESS_WITH_CONFLICTS"), "excluded": (1, 1, 0, "SUCCESS"),
                   "stopped": (1, 0, 0, "SUCCESS")}
