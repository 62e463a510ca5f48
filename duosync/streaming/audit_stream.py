"""Follow the audit trail as a stream.

Sync runs append conflict records to the audit store; a monitoring job can
read them with Structured Streaming as new files land and keep running
conflict counts per table and strategy, instead of re-reading the whole
trail after every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.session import workspace_dir
from duosync.sources.audit import AuditStore, empty, new_id
from duosync.sources.files import read_table, table_path


# A file counts whenever it arrives; by default Spark skips those a week older than the newest one.
ANY_AGE = "100000d"


def conflict_stream(spark: SparkSession, audit: AuditStore, max_files_per_trigger: int = 100) -> DataFrame:
    """Conflict records as an unbounded stream over the audit store."""
    return (spark.readStream.schema(empty(spark, "conflict").schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", ANY_AGE)
            .option("basePath", audit.path("conflict"))
            .parquet(audit.path("conflict")))


def conflicts_per_window(stream: DataFrame, window: str = "1 day", watermark: str | None = None) -> DataFrame:
    """Conflicts per event-time window, table and strategy, on the record time.

    Every record counts, however late.  Give a ``watermark`` to drop the state of old windows,
    and with it records that arrive later than that."""
    # Watermarks need an instant; record times are wall-clock UTC.
    utc_text = F.concat(F.date_format("logged_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z"))
    timed = stream.withColumn("event_time", utc_text.cast("timestamp"))
    timed = timed.withWatermark("event_time", watermark) if watermark else timed
    return (timed.groupBy(F.window("event_time", window).alias("window"), "table_name", "strategy", "dry_run")
            .agg(F.count(F.lit(1)).alias("conflicts")))


def conflict_stream_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Recorded conflicts per table and strategy, kept up to date as ``audit_conflict`` grows.

    Reads what has arrived since the last call with the same ``state`` folder and returns the counts
    over all records so far.  They are read from the stream's own state, which Spark commits with
    the position in its input: a record counts once, also when a call is stopped and repeated.
    """
    state = state or f"{workspace_dir(spark)}/streams/{new_id('conflicts')}"
    # As a pattern the path may be a folder of files or a single one.
    records = spark.readStream.schema(read_table(spark, root, "audit_conflict").schema).option(
        "maxFileAge", ANY_AGE).parquet(table_path(root, "{audit_conflict}"))
    (records.groupBy("table_name", "strategy").count().writeStream.outputMode("update").format("noop")
     .option("checkpointLocation", state).trigger(availableNow=True).start().awaitTermination())
    return spark.read.format("statestore").load(state).select(
        "key.table_name", "key.strategy", F.col("value.count").alias("conflicts"))


# Reference SQL (DuckDB dialect) stating what the job above returns.

CONFLICT_STREAM_COUNTS_SQL = """
SELECT table_name, strategy, count(*) AS conflicts FROM audit_conflict GROUP BY table_name, strategy
"""
