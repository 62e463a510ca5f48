"""Count-gap jobs over the optimizer row estimates of the two catalogs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.functions.times import wall_clock
from duosync.operators import volume
from duosync.plans.catalog import audit_store
from duosync.sources.audit import AuditStore, new_id, utc_now
from duosync.sources.catalog import catalog_tables

# Defaults of the statistics freshness check: reference instant and maximum age.
FRESHNESS_NOW = datetime(2026, 1, 1)
FRESHNESS_MAX_AGE_HOURS = 720

# Defaults of the gap candidate filters.
GAP_EXCLUDE_PATTERNS = ("SEC\\_%", "%AUDIT%")
GAP_MAX_ROWS = 500000
GAP_MIN_PCT = 5.0
GAP_TOP_K = 50


def store_gap_report(spark: SparkSession, root: str, audit: AuditStore | None = None,
                     report_id: str | None = None, now: datetime | None = None) -> tuple[str, DataFrame]:
    """Compute the count-gap report and store its header and details under a report id."""
    audit = audit or audit_store(spark)
    now = now or utc_now()
    report_id = report_id or new_id("gap", now)
    tables = catalog_tables(spark, root)
    detail = volume.count_gap_detail(tables)
    audit.append("gap_detail", detail.withColumn("report_id", F.lit(report_id))
                 .withColumn("created_at", wall_clock(now)))
    audit.append("gap_report", volume.count_gap_summary(tables).withColumn("report_id", F.lit(report_id))
                 .withColumn("created_at", wall_clock(now)))
    return report_id, audit.read(spark, "gap_detail").filter(F.col("report_id") == report_id)


def count_gap_detail(spark: SparkSession, root: str) -> DataFrame:
    """Tables whose row estimates differ between sides, largest gap first; the report is stored."""
    _, detail = store_gap_report(spark, root)
    return detail.select("table_name", "rows_a", "rows_b", "diff", "diff_pct", "flag", "rank")


def count_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of table counts summarising the count-gap report."""
    return volume.count_gap_summary(catalog_tables(spark, root))


def stats_freshness(spark: SparkSession, root: str, now: datetime = FRESHNESS_NOW,
                    max_age_hours: int = FRESHNESS_MAX_AGE_HOURS) -> DataFrame:
    """Whether both sides' newest statistics are recent enough for a gap report."""
    return volume.stats_freshness(catalog_tables(spark, root), now, max_age_hours)


def gap_candidates(spark: SparkSession, root: str, exclude=GAP_EXCLUDE_PATTERNS, max_rows=GAP_MAX_ROWS,
                   min_pct=GAP_MIN_PCT, k=GAP_TOP_K) -> DataFrame:
    """The biggest count gaps worth a gap-driven sync after name, size and percentage filters."""
    return volume.gap_candidates(volume.count_gap_detail(catalog_tables(spark, root)), exclude, max_rows,
                                 min_pct, k)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_BASE = """base AS (SELECT a.table_name, a.rows_a, b.rows_b
                    FROM (SELECT table_name, max(num_rows) AS rows_a FROM catalog_table WHERE side = 'A' GROUP BY 1) a
                    JOIN (SELECT table_name, max(num_rows) AS rows_b FROM catalog_table WHERE side = 'B' GROUP BY 1) b
                      USING (table_name))"""

COUNT_GAP_DETAIL_SQL = f"""
WITH {_BASE},
     d AS (SELECT table_name, rows_a, rows_b, rows_b - rows_a AS diff,
                  CAST(round(CAST(abs(rows_b - rows_a) AS DECIMAL(38, 10)) * 100 / greatest(rows_a, rows_b), 2)
                       AS DOUBLE) AS diff_pct,
                  CASE WHEN rows_a IS NOT NULL AND rows_b IS NOT NULL THEN 'DIFF'
                       WHEN rows_a IS NULL AND rows_b IS NOT NULL THEN 'NO_STATS_A'
                       WHEN rows_a IS NOT NULL AND rows_b IS NULL THEN 'NO_STATS_B'
                       ELSE 'NO_STATS_BOTH' END AS flag
           FROM base WHERE NOT (rows_a IS NOT NULL AND rows_b IS NOT NULL AND rows_a = rows_b))
SELECT *, CAST(row_number() OVER (ORDER BY abs(diff) DESC NULLS LAST, table_name) AS INTEGER) AS rank FROM d
"""

COUNT_GAP_SUMMARY_SQL = f"""
WITH {_BASE}
SELECT count(*) AS total_tables,
       count(*) FILTER (WHERE rows_a = rows_b) AS equal_tables,
       count(*) FILTER (WHERE rows_a <> rows_b) AS diff_tables,
       count(*) FILTER (WHERE rows_a IS NULL) AS no_stats_a,
       count(*) FILTER (WHERE rows_b IS NULL) AS no_stats_b
FROM base
"""

STATS_FRESHNESS_SQL = """
WITH n AS (SELECT max(last_analyzed) FILTER (WHERE side = 'A') AS newest_a,
                  max(last_analyzed) FILTER (WHERE side = 'B') AS newest_b FROM catalog_table)
SELECT newest_a, newest_b,
       coalesce(newest_a >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 720 HOUR
                AND newest_b >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 720 HOUR, false) AS accepted
FROM n
"""

GAP_CANDIDATES_SQL = f"""
SELECT table_name, rows_a, rows_b, diff, diff_pct,
       CAST(row_number() OVER (ORDER BY abs(diff) DESC, table_name) AS INTEGER) AS rank
FROM ({COUNT_GAP_DETAIL_SQL})
WHERE flag = 'DIFF' AND NOT (upper(table_name) LIKE 'SEC\\_%' ESCAPE '\\')
  AND NOT (upper(table_name) LIKE '%AUDIT%')
  AND greatest(rows_a, rows_b) <= 500000 AND diff_pct >= 5.0
ORDER BY abs(diff) DESC, table_name
LIMIT 50
"""
