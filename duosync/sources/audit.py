"""Append-only audit trail: run headers, table logs, written copies, conflicts, issues, events and gap reports.

Each kind of record is a Parquet dataset under the store's folder,
partitioned by its run (or check, or report) id, so appends never rewrite
earlier records and a run's records are pruned to by partition.  Dry runs
write audit records too; they are marked by ``dry_run``.
"""

from __future__ import annotations

from dataclasses import dataclass
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Record kinds and the id column each is partitioned by.
KINDS = {
    "run": "run_id",
    "table_log": "run_id",
    "conflict": "run_id",
    "event": "run_id",
    "copy": "run_id",
    "issue": "check_id",
    "gap_report": "report_id",
    "gap_detail": "report_id",
}

SCHEMAS = {
    "run": ("run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, dry_run boolean, "
            "requested array<string>, expanded boolean, resumed_run_id string, series string, "
            "error_mode string, sync_mode string, status string, total_tables bigint, "
            "excluded_tables bigint, failed_tables bigint, inserts_to_a bigint, inserts_to_b bigint, "
            "updates_to_a bigint, updates_to_b bigint, conflicts bigint"),
    "table_log": ("run_id string, table_name string, component string, load_order int, outcome string, "
                  "inserts_to_a bigint, inserts_to_b bigint, updates_to_a bigint, updates_to_b bigint, "
                  "conflicts bigint, errors bigint, message string, dry_run boolean, logged_at timestamp_ntz"),
    "conflict": ("run_id string, table_name string, pk_hash_key string, pk_display string, value_a string, "
                 "value_b string, strategy string, resolved_side string, dry_run boolean, "
                 "logged_at timestamp_ntz"),
    "event": ("run_id string, table_name string, event_type string, severity string, reference string, "
              "detail string, logged_at timestamp_ntz"),
    "copy": ("run_id string, store string, series string, table_name string, side string, part int, path string, "
             "written bigint, logged_at timestamp_ntz"),
    "issue": ("check_id string, table_name string, column_name string, issue_type string, severity string, "
              "logged_at timestamp_ntz"),
    "gap_report": ("report_id string, created_at timestamp_ntz, total_tables bigint, equal_tables bigint, "
                   "diff_tables bigint, no_stats_a bigint, no_stats_b bigint"),
    "gap_detail": ("report_id string, table_name string, rows_a bigint, rows_b bigint, diff bigint, "
                   "diff_pct double, flag string, rank int, created_at timestamp_ntz"),
}


def empty(spark: SparkSession, kind: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[kind])


def conform(df: DataFrame, kind: str) -> DataFrame:
    """Select and cast ``df`` to the record schema, NULL for missing fields."""
    spark = df.sparkSession
    target = empty(spark, kind).schema
    have = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(have[f.name]) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields])


@dataclass(frozen=True)
class AuditStore:
    root: str

    def path(self, kind: str) -> str:
        return f"{self.root.rstrip('/')}/{kind}"

    def append(self, kind: str, df: DataFrame) -> None:
        (conform(df, kind).write.mode("append").partitionBy(KINDS[kind]).parquet(self.path(kind)))

    def append_rows(self, spark: SparkSession, kind: str, rows: list[dict]) -> None:
        """Append a few rows as one file, so that readers see all of them or none."""
        if rows:
            schema = empty(spark, kind).schema
            self.append(kind, spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                                    schema).coalesce(1))

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        try:
            df = spark.read.schema(empty(spark, kind).schema).parquet(self.path(kind))
            df.schema
            return df
        except AnalysisException:
            return empty(spark, kind)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def new_id(prefix: str, now: datetime | None = None) -> str:
    stamp = (now or utc_now()).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"
