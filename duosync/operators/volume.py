"""Row counts, count-gap reports, statistics freshness and content checksums."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from duosync.functions.times import wall_clock

from duosync.functions.canonical import comparison_hashes
from duosync.functions.ranking import global_position


def row_counts(frames: dict[tuple[str, str], DataFrame | None]) -> DataFrame:
    """Exact row count per (table_name, side) in one job: a union of global counts.

    A missing copy (None) counts 0 rows.
    """
    parts = []
    spark = None
    for (table, side), df in frames.items():
        if df is None:
            continue
        spark = df.sparkSession
        parts.append(df.select(F.lit(1).alias("__one")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), F.lit(side).alias("side"), "row_count"))
    missing = [(t, s) for (t, s), df in frames.items() if df is None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if missing:
        out = out.unionByName(spark.createDataFrame(missing, "table_name string, side string")
                              .withColumn("row_count", F.lit(0).cast("bigint")))
    return out


def gap_rows(counts: DataFrame) -> DataFrame:
    """From (table_name, rows_a, rows_b): diff = b - a and its percentage of the larger side.

    The percentage is rounded once, half away from zero, to 2 decimals: in hundredths, twice the
    share plus one is halved in whole numbers.  It is NULL if both sides are empty.
    """
    larger = "cast(greatest(rows_a, rows_b) as decimal(25,0))"
    hundredths = F.expr(f"(cast(abs(diff) as decimal(25,0)) * 20000 + {larger}) div (2 * {larger})")
    return (counts.withColumn("diff", (F.col("rows_b") - F.col("rows_a")).cast("bigint"))
            .withColumn("diff_pct", F.when(F.greatest("rows_a", "rows_b") > 0, hundredths.cast("double") / 100)))


def count_gap_base(tables: DataFrame) -> DataFrame:
    """Common tables (a row on A and on B) with each side's estimate."""
    a = tables.filter(F.col("side") == "A").groupBy("table_name").agg(F.max("num_rows").alias("rows_a"))
    b = tables.filter(F.col("side") == "B").groupBy("table_name").agg(F.max("num_rows").alias("rows_b"))
    return a.join(b, "table_name")


def count_gap_detail(tables: DataFrame) -> DataFrame:
    """Common tables whose estimates differ or are missing, largest absolute gap first."""
    g = gap_rows(count_gap_base(tables))
    g = g.filter(~(F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()
                   & (F.col("rows_a") == F.col("rows_b"))))
    flag = (F.when(F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull(), F.lit("DIFF"))
            .when(F.col("rows_a").isNull() & F.col("rows_b").isNotNull(), F.lit("NO_STATS_A"))
            .when(F.col("rows_a").isNotNull() & F.col("rows_b").isNull(), F.lit("NO_STATS_B"))
            .otherwise(F.lit("NO_STATS_BOTH")))
    g = g.withColumn("flag", flag)
    return global_position(g, [F.abs(F.col("diff")).desc_nulls_last(), F.col("table_name").asc()], "rank")


def count_gap_summary(tables: DataFrame) -> DataFrame:
    base = count_gap_base(tables)
    both = F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()
    return base.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_tables"),
        F.count_if(both & (F.col("rows_a") == F.col("rows_b"))).cast("bigint").alias("equal_tables"),
        F.count_if(both & (F.col("rows_a") != F.col("rows_b"))).cast("bigint").alias("diff_tables"),
        F.count_if(F.col("rows_a").isNull()).cast("bigint").alias("no_stats_a"),
        F.count_if(F.col("rows_b").isNull()).cast("bigint").alias("no_stats_b"),
    )


def stats_freshness(tables: DataFrame, now: datetime, max_age_hours: int) -> DataFrame:
    """Newest statistic per side, and whether both are present and recent enough."""
    newest = tables.agg(
        F.max(F.when(F.col("side") == "A", F.col("last_analyzed"))).alias("newest_a"),
        F.max(F.when(F.col("side") == "B", F.col("last_analyzed"))).alias("newest_b"))
    cutoff = wall_clock(now) - F.make_dt_interval(hours=F.lit(max_age_hours))

    def recent(c):
        return F.col(c).isNotNull() & (F.col(c) >= cutoff)

    return newest.withColumn("accepted", F.coalesce(recent("newest_a") & recent("newest_b"), F.lit(False)))


def gap_candidates(detail: DataFrame, exclude=("SEC\\_%", "%AUDIT%"), max_rows: int | None = 500000,
                   min_pct: float | None = 5.0, k: int = 50) -> DataFrame:
    """The k biggest DIFF gaps after name, size and percentage filters (a top-k report)."""
    d = detail.filter(F.col("flag") == "DIFF")
    for pat in exclude:
        d = d.filter(~F.upper(F.col("table_name")).like(pat.upper()))
    if max_rows is not None:
        d = d.filter(F.greatest("rows_a", "rows_b") <= max_rows)
    if min_pct is not None:
        d = d.filter(F.col("diff_pct") >= min_pct)
    order = [F.abs(F.col("diff")).desc(), F.col("table_name").asc()]
    top = d.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "table_name", "rows_a", "rows_b", "diff", "diff_pct", "rank")


def volume_verdicts(counts: DataFrame, present: DataFrame) -> DataFrame:
    """From exact counts per (table_name, side) and presence flags per side:
    rows per side (absent = 0), presence and verdict."""
    piv = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "A", F.col("row_count"))).alias("rows_a"),
        F.sum(F.when(F.col("side") == "B", F.col("row_count"))).alias("rows_b"))
    j = present.join(piv, "table_name", "left")
    ra = F.coalesce(F.col("rows_a"), F.lit(0)).cast("bigint")
    rb = F.coalesce(F.col("rows_b"), F.lit(0)).cast("bigint")
    presence = (F.when(F.col("in_a") & F.col("in_b"), F.lit("BOTH"))
                .when(F.col("in_a"), F.lit("A_ONLY"))
                .when(F.col("in_b"), F.lit("B_ONLY")).otherwise(F.lit("NEITHER")))
    verdict = F.when(ra == rb, F.lit("ALIGNED")).when(rb > ra, F.lit("B_LARGER")).otherwise(F.lit("A_LARGER"))
    return j.select("table_name", ra.alias("rows_a"), rb.alias("rows_b"), presence.alias("presence"),
                    verdict.alias("verdict"))


def table_checksum(df: DataFrame) -> DataFrame:
    """Order-independent (row_count, checksum) of a table over all its columns.

    The checksum sums a 64-bit hash of each row's canonical text as a
    DECIMAL(38,0) (no overflow below 10^19 rows): a partial aggregate,
    insensitive to row and file order, sensitive to every value and to
    repeated rows.
    """
    h, _ = comparison_hashes(df, df.columns)
    part = h.cast("decimal(38,0)")
    return df.select(part.alias("__h")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("__h"), F.lit(0)).cast("decimal(38,0)").alias("checksum"))
