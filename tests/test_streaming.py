import os
import tempfile
import time
from datetime import datetime

from duosync.sources.audit import AuditStore
from duosync.streaming.audit_stream import conflict_stream, conflict_stream_counts, conflicts_per_window


def test_conflict_counts_follow_appends(spark):
    audit = AuditStore(tempfile.mkdtemp(prefix="duosync-audit-"))
    t = datetime(2025, 3, 1, 12, 0, 0)

    def append(run, n, table="ACCOUNT"):
        audit.append_rows(spark, "conflict", [
            {"run_id": run, "table_name": table, "pk_hash_key": f"H{i}", "pk_display": f"ID={i}",
             "strategy": "SOURCE_A_WINS", "resolved_side": "A", "dry_run": True, "logged_at": t}
            for i in range(n)])

    append("r1", 3)
    ckpt = tempfile.mkdtemp(prefix="duosync-stream-ckpt-")
    q = (conflicts_per_window(conflict_stream(spark, audit)).writeStream.outputMode("update")
         .format("memory").queryName("conflict_counts").option("checkpointLocation", ckpt).start())
    try:
        q.processAllAvailable()
        append("r2", 2)
        append("r2", 4, table="PRODUCT")
        q.processAllAvailable()
        latest = {}
        for r in spark.sql("SELECT * FROM conflict_counts").collect():
            latest[r.table_name] = max(latest.get(r.table_name, 0), r.conflicts)
        assert latest == {"ACCOUNT": 5, "PRODUCT": 4}
    finally:
        q.stop()


def test_a_file_that_arrives_late_counts_once(spark):
    root = tempfile.mkdtemp(prefix="duosync-late-")
    folder, state = f"{root}/audit_conflict.parquet", f"{root}/state"

    def arrive(table, days_ago):
        before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        spark.createDataFrame([(table, "SOURCE_A_WINS")] * 10, "table_name string, strategy string").coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(f"{folder}/{name}", times=(time.time() - days_ago * 86400,) * 2)

    arrive("ACCOUNT", 0)
    assert conflict_stream_counts(spark, root, state).collect() == [("ACCOUNT", "SOURCE_A_WINS", 10)]
    arrive("ACCOUNT", 30)
    for _ in range(2):
        assert conflict_stream_counts(spark, root, state).collect() == [("ACCOUNT", "SOURCE_A_WINS", 20)]
