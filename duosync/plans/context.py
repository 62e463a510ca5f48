"""Binding one catalog table of a store to its two copies, key, columns and policy.

The key is the table's declared key on side A, else the policy's configured
key; exclusions come from the policy and large objects from A's catalog
types.  Only catalog metadata of the one table reaches the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duosync.operators.compat import LOB_CATALOG_TYPES
from duosync.operators.fingerprint import SyncSpec, sync_projection
from duosync.policy import TablePolicy, lookup_policy
from duosync.sources.catalog import catalog_columns, catalog_tables, remembered, sync_policies
from duosync.sources.files import paired_scan

# The business tables of a store, parents before children.
BUSINESS_TABLES = ("ACCOUNT", "PRODUCT", "PURCHASE", "PURCHASE_LINE")


@dataclass(frozen=True)
class TableContext:
    name: str
    a: DataFrame
    b: DataFrame
    spec: SyncSpec
    policy: TablePolicy


def declared_key(spark: SparkSession, root: str, table: str) -> tuple[str, ...] | None:
    def fetch():
        rows = (catalog_tables(spark, root)
                .filter((F.col("side") == "A") & (F.col("table_name") == table) & F.col("key_columns").isNotNull())
                .select("key_columns").collect())
        return tuple(rows[0][0]) if rows else None
    return remembered(spark, root, "declared_key", table, fetch)


def lob_columns(spark: SparkSession, root: str, table: str) -> tuple[str, ...]:
    def fetch():
        rows = (catalog_columns(spark, root)
                .filter((F.col("side") == "A") & (F.col("table_name") == table)
                        & F.col("data_type").isin(*LOB_CATALOG_TYPES))
                .select("column_name").collect())
        return tuple(r[0] for r in rows)
    return remembered(spark, root, "lob_columns", table, fetch)


def table_context(spark: SparkSession, root: str, table: str, policy: TablePolicy | None = None,
                  a: DataFrame | None = None, b: DataFrame | None = None) -> TableContext:
    """Two copies of ``table`` with the spec and policy the sync uses."""
    table = table.strip().upper()
    if a is None or b is None:
        a, b = paired_scan(spark, root, table)
    if policy is None:
        policy = lookup_policy(sync_policies(spark, root), table) or TablePolicy(table)
    key = declared_key(spark, root, table) or policy.key_columns
    if not key:
        raise ValueError(f"{table}: no declared or configured key")
    spec = sync_projection(a, b, table, key, policy.excluded_columns, lob_columns(spark, root, table))
    return TableContext(table, a, b, spec, policy)
