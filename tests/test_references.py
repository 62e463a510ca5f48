"""Parents to copy, and the filter that thins them out first."""

import pytest
from pyspark.sql import functions as F

from duosync.functions.key_filter import likely_in
from duosync.functions.sizing import MAX_BROADCAST_CONF
from duosync.operators.references import missing_parents
from duosync.operators.volume import row_counts


def test_the_filter_stops_most_other_rows_and_no_match(spark):
    rows = spark.range(200_000).select("id", F.concat(F.lit("k"), "id").alias("name"))
    keys = rows.where("id % 100 = 0").union(spark.sql("SELECT NULL, NULL"))
    passed = likely_in(rows.union(spark.sql("SELECT NULL, 'x'")), keys, ["id"])
    assert passed.where("id % 100 = 0").count() == 2000 and passed.count() < 2100
    assert likely_in(rows, keys, ["id", "name"]).where("id % 100 = 0").count() == 2000
    assert likely_in(rows, keys.limit(0), ["id"]).count() == 0
    # The text 07 equals the number 7, but hashes apart.
    texts = spark.createDataFrame([("07",)], "id string")
    assert likely_in(texts, spark.sql("SELECT 7L AS id"), ["id"]).count() == 1


@pytest.mark.parametrize("limit", ["0", "67108864"])
def test_missing_parents_are_the_same_with_and_without_a_broadcast(spark, limit):
    spark.conf.set(MAX_BROADCAST_CONF, limit)
    try:
        children = spark.createDataFrame([(1,), (1,), (2,), (3,), (9,), (None,)], "parent long")
        a = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d")], "id long, name string")
        copy, failed = missing_parents(children, ["parent"], a, a.where("id = 3"), ["id"])
        plan = copy._jdf.queryExecution().toString()
        assert ("__bits" in plan) == (limit == "0")
        assert sorted(map(tuple, copy.collect())) == [(1, "a"), (2, "b")]
        assert [r.id for r in failed.collect()] == [9]
    finally:
        spark.conf.unset(MAX_BROADCAST_CONF)


def test_rows_are_counted_without_reading_them(spark, tmp_path):
    path = tmp_path / "t.parquet"
    spark.range(1000).selectExpr("id", "'x' AS name").coalesce(1).write.parquet(str(path))
    # Spoil the rows on purpose and leave the footer, which tells how many there are.
    for crc in path.glob(".*.crc"):
        crc.unlink()
    file, = path.glob("*.parquet")
    with open(file, "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * 200)
    table = spark.read.parquet(str(path))
    with pytest.raises(Exception):
        table.agg(F.sum("id")).collect()
    assert row_counts({("T", "A"): table, ("T", "B"): None}).select("side", "row_count").collect() == [("A", 1000), ("B", 0)]
