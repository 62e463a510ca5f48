"""Global 1..n positions without funnelling every row into one task.

``row_number()`` over an unpartitioned window sorts all rows in a single
task.  ``global_position`` instead range-sorts the rows across partitions,
numbers them inside each partition, and adds the row counts of the partitions
before it (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duosync.session import cut_lineage


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1.. in the given order (ties broken by the order only)."""
    tagged = df.orderBy(*order).withColumn("__pid", F.spark_partition_id())
    # Pin the partition layout: counts and rows must see the same partitions.
    tagged = cut_lineage(tagged)
    local = tagged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__n").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn(name, (F.col("__off") + F.col("__rn")).cast("int"))
            .drop("__pid", "__rn", "__off"))
