"""Canonical text and fingerprints on edge values built by the tests."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from duosync.functions.canonical import canonical_text, comparison_hashes, key_hash, row_hash
from duosync.operators.apply import apply_changes, change_set
from duosync.operators.diff import plan_table, table_diff
from duosync.operators.fingerprint import SyncSpec
from duosync.policy import INSERT_TO_B, UPDATE_TO_B


def _hashes(df, cols, lobs=()):
    return [r.h for r in df.select(row_hash(df, cols, lobs).alias("h")).collect()]


def test_float_zero_sign_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),), (1e7,)], "x double")
    h = _hashes(df, ["x"])
    assert h[0] == h[1] and h[2] == h[3] and len(set(h)) == 3


def test_decimal_by_value(spark):
    df = spark.createDataFrame([(Decimal("79.90"),), (Decimal("79.9"),), (Decimal("0.00"),), (Decimal("100"),)],
                               "p decimal(10,2)")
    texts = [r.t for r in df.select(canonical_text(df, ["p"]).alias("t")).collect()]
    assert texts == ["79.9", "79.9", "0", "100"]


def test_binary_large_object_edit_changes_the_row_hash(spark):
    df = spark.createDataFrame([(1, bytearray(b"\x00\x01" * 5000)), (1, bytearray(b"\x00\x01" * 4999 + b"\x00\x02")),
                                (1, None)], "id long, blob binary")
    h = _hashes(df, ["id", "blob"], lobs=["blob"])
    assert len(set(h)) == 3
    pair = df.select(*[c.alias(f"h{i}") for i, c in enumerate(comparison_hashes(df, ["id", "blob"], ["blob"]))])
    assert pair.distinct().count() == 3


def test_key_hash_is_plain_decimal_text(spark):
    import hashlib
    df = spark.createDataFrame([(7, 2), (-5, 10)], "purchase_id long, line_no long")
    got = [r.k for r in df.select(key_hash(df, ["purchase_id", "line_no"]).alias("k")).collect()]
    want = [hashlib.sha256(t.encode()).hexdigest().upper() for t in ("7~~2", "-5~~10")]
    assert got == want


def test_instants_do_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 6, 1, 12, 0, 0),)], "ts timestamp_ntz").select(
        F.to_utc_timestamp(F.col("ts").cast("timestamp"), F.current_timezone()).alias("instant"))
    df = df.persist()
    df.count()
    before = _hashes(df, ["instant"])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = _hashes(df, ["instant"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_key_only_table_inserts_work(spark):
    a = spark.createDataFrame([("E1",), ("E2",)], "code string")
    b = spark.createDataFrame([("E2",)], "code string")
    spec = SyncSpec("LOG_EVENT", ("code",), ())
    assert {r.code: r.diff_type for r in table_diff(a, b, spec).collect()} == {"E1": "INSERT_TO_B"}
    plan = plan_table(a, b, spec, "BIDIRECTIONAL", "SOURCE_A_WINS")
    new_b = apply_changes(b, change_set(a, plan, spec, [INSERT_TO_B, UPDATE_TO_B]), spec, INSERT_TO_B, UPDATE_TO_B)
    assert sorted(r.code for r in new_b.collect()) == ["E1", "E2"]


def test_update_to_null_overwrites(spark):
    a = spark.createDataFrame([(1, None)], "id long, v string")
    b = spark.createDataFrame([(1, "old")], "id long, v string")
    spec = SyncSpec("T", ("id",), ("v",))
    plan = plan_table(a, b, spec, "A_TO_B", "SOURCE_A_WINS")
    new_b = apply_changes(b, change_set(a, plan, spec, [UPDATE_TO_B]), spec, INSERT_TO_B, UPDATE_TO_B)
    assert new_b.collect()[0].v is None
