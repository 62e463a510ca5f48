"""Retention of the audit trail."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The timestamp that dates each kind of audit record.
RECORD_TIME = {
    "run": "started_at",
    "table_log": "logged_at",
    "conflict": "logged_at",
    "event": "logged_at",
    "copy": "logged_at",
    "issue": "logged_at",
    "gap_report": "created_at",
}


def purge_history(records: dict[str, DataFrame], keep_days: int, now: datetime) -> dict[str, DataFrame]:
    """The records kept by a retention of ``keep_days`` days before ``now``.

    Records strictly older than the cutoff go, except a run header that a
    kept table-log row still refers to; gap report details follow their
    header.
    """
    if keep_days is None or keep_days <= 0:
        raise ValueError("keep_days must be > 0")
    cutoff = F.lit(now - timedelta(days=keep_days)).cast("timestamp_ntz")
    kept = {}
    for kind, df in records.items():
        if kind in RECORD_TIME and kind != "run":
            kept[kind] = df.filter(F.col(RECORD_TIME[kind]) >= cutoff)
    if "run" in records:
        runs = records["run"]
        young = runs.filter(F.col("started_at") >= cutoff)
        referenced = runs.join(kept["table_log"].select("run_id").distinct(), "run_id", "left_semi") \
            if "table_log" in kept else runs.filter(F.lit(False))
        kept["run"] = young.unionByName(referenced).dropDuplicates()
    if "gap_detail" in records and "gap_report" in kept:
        kept["gap_detail"] = records["gap_detail"].join(
            kept["gap_report"].select("report_id").distinct(), "report_id", "left_semi")
    return kept
