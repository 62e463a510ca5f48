"""Data checks on one copy: key uniqueness, repeated keys and conformance to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duosync.functions.canonical import comparison_hashes
from duosync.functions.dealing import dealt_out
from duosync.operators.apply import pk_display


def key_copies(df: DataFrame, key) -> DataFrame:
    """Per key: ``copies`` (rows holding it) and ``distinct_rows`` (different whole rows).

    Two aggregations on narrow data: (key, row hashes) first, whose partial
    aggregate collapses a hot group of copies inside each task, then key.  The
    rows are dealt out before, so that no task groups those of a whole file.
    """
    key = list(key)
    h1, h2 = comparison_hashes(df, df.columns)
    per_row = (dealt_out(df.select(*key, h1.alias("__h1"), h2.alias("__h2"))).groupBy(*key, "__h1", "__h2")
               .agg(F.count(F.lit(1)).alias("__n")))
    return per_row.groupBy(*key).agg(
        F.sum("__n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))


def conflicting_keys(df: DataFrame, key) -> DataFrame:
    """Keys held by two or more different rows, found in one shuffle."""
    h1, h2 = comparison_hashes(df, df.columns)
    ends = [f(h).alias(f"__{f.__name__}{n}") for n, h in ((1, "__h1"), (2, "__h2")) for f in (F.min, F.max)]
    per_key = df.select(*key, h1.alias("__h1"), h2.alias("__h2")).groupBy(*key).agg(*ends)
    return per_key.filter("__min1 <> __max1 OR __min2 <> __max2").select(*key)


def key_uniqueness(df: DataFrame, key) -> DataFrame:
    """One row: all rows, distinct whole rows, distinct keys (NULL a value), and
    whether every key is held by a single distinct row."""
    per_key = key_copies(df, key)
    return per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
    ).withColumn("unique", F.col("distinct_keys") == F.col("distinct_rows"))


def repeated_keys(df: DataFrame, key) -> DataFrame:
    """Keys held by two or more rows, as REPEATED_ROW (all copies equal) or KEY_NOT_UNIQUE."""
    per_key = key_copies(df, key).filter(F.col("copies") > 1)
    return per_key.select(
        *key, pk_display(per_key, key).alias("pk_display"), "copies", "distinct_rows",
        F.when(F.col("distinct_rows") == 1, F.lit("REPEATED_ROW")).otherwise(F.lit("KEY_NOT_UNIQUE"))
        .alias("reason"))


# Spark types a catalog type family accepts.
_NUMBER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
_TEXT_CATALOG = ("VARCHAR2", "NVARCHAR2", "CHAR", "CLOB")
_BOUNDED_TEXT = ("VARCHAR2", "NVARCHAR2", "CHAR")


def _type_ok(catalog_type: str, dtype: T.DataType) -> bool:
    t = catalog_type.upper()
    if t == "NUMBER":
        return isinstance(dtype, _NUMBER_TYPES)
    if t in _TEXT_CATALOG:
        return isinstance(dtype, T.StringType)
    if t == "DATE" or t.startswith("TIMESTAMP"):
        return isinstance(dtype, (T.TimestampType, T.TimestampNTZType))
    return True


def schema_conformance(df: DataFrame, declared: list[dict]) -> DataFrame:
    """Problems of one file against its declared columns.

    ``declared`` is the side's catalog rows for the table (column metadata,
    a handful of rows).  Schema problems (MISSING_IN_FILE, EXTRA_IN_FILE,
    TYPE_INCOMPATIBLE) come from the file schema; NULL_IN_REQUIRED and
    TOO_LONG are counted over all rows in one aggregate.
    """
    spark = df.sparkSession
    by_upper = {f.name.upper(): f for f in df.schema.fields}
    decl_upper = {d["column_name"].upper() for d in declared}
    schema_rows = []
    checks = []
    for d in sorted(declared, key=lambda r: r["column_id"]):
        name = d["column_name"]
        f = by_upper.get(name.upper())
        if f is None:
            schema_rows.append((name, "MISSING_IN_FILE"))
            continue
        if not _type_ok(d["data_type"], f.dataType):
            schema_rows.append((name, "TYPE_INCOMPATIBLE"))
        col = F.col(f.name)
        if d["nullable"] == "N":
            checks.append((name, "NULL_IN_REQUIRED", col.isNull()))
        if (d["data_type"].upper() in _BOUNDED_TEXT and d["data_length"] is not None
                and isinstance(f.dataType, T.StringType)):
            checks.append((name, "TOO_LONG", F.length(col) > d["data_length"]))
    for f in df.schema.fields:
        if f.name.upper() not in decl_upper:
            schema_rows.append((f.name.upper(), "EXTRA_IN_FILE"))
    out = spark.createDataFrame(schema_rows, "column_name string, problem string").withColumn(
        "bad_rows", F.lit(0).cast("bigint"))
    if checks:
        counts = df.agg(*[F.count_if(cond).cast("bigint").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.lit(p).alias("problem"), F.col(f"c{i}").alias("bad_rows"))
            for i, (n, p, _) in enumerate(checks)])).alias("s")).select("s.*").filter(F.col("bad_rows") > 0)
        out = out.unionByName(stacked)
    return out


def row_problems(df: DataFrame, declared: list[dict]) -> Column:
    """What a target would reject a row for: NULL in a required column or a text longer than declared."""
    by_upper = {f.name.upper(): f for f in df.schema.fields}
    tags = []
    for d in sorted(declared, key=lambda r: r["column_id"]):
        f = by_upper.get(d["column_name"].upper())
        if f is None:
            continue
        col = F.col(f.name)
        if d["nullable"] == "N":
            tags.append(F.when(col.isNull(), F.lit(f"NULL_IN_REQUIRED:{d['column_name']}")))
        if (d["data_type"].upper() in _BOUNDED_TEXT and d["data_length"] is not None
                and isinstance(f.dataType, T.StringType)):
            tags.append(F.when(F.length(col) > d["data_length"], F.lit(f"TOO_LONG:{d['column_name']}")))
    return F.array_compact(F.array(*tags).cast("array<string>"))


def offending_rows(df: DataFrame, declared: list[dict]) -> DataFrame:
    """The rows a target would reject, with the list of ``problems`` found."""
    return df.withColumn("problems", row_problems(df, declared)).filter(F.size("problems") > 0)
