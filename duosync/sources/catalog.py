"""Control tables: column and table catalogs, foreign keys and sync policies.

Readers normalise what every operator relies on: policy names are trimmed
and upper-cased (``table_name``; the stored text stays in ``raw_name``), and
catalog rows repeated by an export are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.sources.files import read_table

# Per-table catalog metadata already fetched in this application: the sync path
# asks for the same table's keys, foreign keys and limits several times.
_LOOKUPS: dict = {}


def forget_lookups() -> None:
    """Drop remembered metadata, so the next lookups read the control tables again."""
    _LOOKUPS.clear()


def remembered(spark: SparkSession, root: str, what: str, table: str, fetch):
    """``fetch()`` once per application, store folder, kind of lookup and table."""
    k = (spark.sparkContext.applicationId, root, what, table)
    if k not in _LOOKUPS:
        _LOOKUPS[k] = fetch()
    return _LOOKUPS[k]


def normalize_name(c) -> F.Column:
    return F.upper(F.trim(c))


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per side, table and column (exact repeats of an export removed)."""
    return read_table(spark, root, "catalog_column").dropDuplicates(["side", "table_name", "column_id"])


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per side and table present on that side."""
    return read_table(spark, root, "catalog_table").dropDuplicates(["side", "table_name"])


def fk_constraints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fk_constraint")


def sync_policies(spark: SparkSession, root: str) -> DataFrame:
    """Policies keyed by the normalised table name; ``raw_name`` keeps the stored text."""
    p = read_table(spark, root, "sync_policy")
    return p.withColumn("raw_name", F.col("table_name")).withColumn(
        "table_name", normalize_name(F.col("table_name")))


def active_policies(policies: DataFrame) -> DataFrame:
    """Enabled policies whose direction is not DISABLED."""
    return policies.filter((F.col("enabled") == "Y") & (F.col("direction") != "DISABLED"))
