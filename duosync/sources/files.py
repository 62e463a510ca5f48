"""Readers for a folder of Parquet tables holding two copies of each table.

A *store* is a folder with one Parquet dataset per table.  The two copies of
a catalog table ``NAME`` are ``name_a.parquet`` and ``name_b.parquet``; their
columns carry the catalog column names in lower case.  Control tables
(catalog, foreign keys, policies) sit in the same folder under their own
names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def side_file(table_name: str, side: str) -> str:
    """File name of one side's copy of a catalog table: ``ACCOUNT``, ``A`` -> ``account_a``."""
    return f"{table_name.strip().lower()}_{side.strip().lower()}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_side(spark: SparkSession, root: str, table_name: str, side: str) -> DataFrame:
    return read_table(spark, root, side_file(table_name, side))


def paired_scan(spark: SparkSession, root: str, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Both copies of one table, as lazy full scans; Catalyst prunes columns later."""
    return read_side(spark, root, table_name, "A"), read_side(spark, root, table_name, "B")


def stored_datasets(spark: SparkSession, root: str) -> frozenset[str]:
    """The names of all datasets in a store, from one listing of its folder.

    A catalog can name far more tables than its store holds; asking for each one's files takes longer.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return frozenset(f.getPath().getName().removesuffix(".parquet") for f in found)


def try_read_side(spark: SparkSession, root: str, table_name: str, side: str) -> DataFrame | None:
    """One side's copy, or None when that side has no such table."""
    try:
        df = read_side(spark, root, table_name, side)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def read_copy(spark: SparkSession, paths) -> DataFrame:
    """One copy of a table kept in several datasets of the same columns, read in one scan."""
    first = spark.read.parquet(paths[0])
    return spark.read.schema(first.schema).parquet(*paths) if len(paths) > 1 else first


def column_map(df: DataFrame, names) -> list[str]:
    """Map catalog column names to the DataFrame's own names, case-insensitively."""
    by_upper = {c.upper(): c for c in df.columns}
    out = []
    for n in names:
        if n.upper() not in by_upper:
            raise KeyError(f"column {n!r} not in {df.columns}")
        out.append(by_upper[n.upper()])
    return out
