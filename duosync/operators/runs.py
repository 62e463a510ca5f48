"""Run-level rollups over the table log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Table outcomes that leave a table out of a run's processed count.
EXCLUDED_OUTCOMES = ("BLOCKED", "NO_DATA")
# Outcomes of tables a run did not attempt (stopped run, or done by an earlier run).
SKIPPED_OUTCOMES = ("NOT_RUN", "DONE_EARLIER")


def run_rollup(table_log: DataFrame) -> DataFrame:
    """One row per run: total, excluded and failed tables, summed counters and status.

    With processed = total - excluded: all processed failed (and processed > 0)
    gives FAILED, any failed PARTIAL, any conflict SUCCESS_WITH_CONFLICTS,
    else SUCCESS (also when every table is excluded).
    """
    counted = table_log.filter(~F.col("outcome").isin(*SKIPPED_OUTCOMES))
    agg = counted.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_tables"),
        F.count_if(F.col("outcome").isin(*EXCLUDED_OUTCOMES)).cast("bigint").alias("excluded_tables"),
        F.count_if(F.col("outcome") == "FAILED").cast("bigint").alias("failed_tables"),
        F.count_if(F.col("outcome") == "SUCCESS_WITH_CONFLICTS").alias("_with_conflicts"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("inserts_to_a", "inserts_to_b", "updates_to_a", "updates_to_b", "conflicts")])
    processed = F.col("total_tables") - F.col("excluded_tables")
    status = (F.when((processed > 0) & (F.col("failed_tables") == processed), F.lit("FAILED"))
              .when(F.col("failed_tables") > 0, F.lit("PARTIAL"))
              .when(F.col("_with_conflicts") > 0, F.lit("SUCCESS_WITH_CONFLICTS"))
              .otherwise(F.lit("SUCCESS")))
    return agg.withColumn("run_status", status).drop("_with_conflicts")
