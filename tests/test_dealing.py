"""Groupings of large files: rows are dealt out before tasks gather them."""

from pyspark.sql import functions as F

from duosync.functions.dealing import dealt_out
from duosync.operators.fingerprint import key_fingerprints
from duosync.operators.quality import conflicting_keys, repeated_keys


def test_rows_of_one_partition_are_dealt_out_evenly(spark):
    one = spark.range(20000).coalesce(1).selectExpr("id", "id % 2 AS half")
    dealt = dealt_out(one)
    assert dealt.columns == one.columns and dealt.agg(F.sum("id")).first()[0] == 199990000
    for grouped in (key_fingerprints(one, ["id"]), repeated_keys(one, ["half"])):
        assert "hashpartitioning(__slice" in grouped._jdf.queryExecution().executedPlan().toString()


def test_only_keys_of_different_rows_conflict(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, None), (None, "x"), (None, "y"), (3, "z")], "id long, v string")
    assert {r.id for r in conflicting_keys(rows, ["id"]).collect()} == {2, None}
