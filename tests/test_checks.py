import pytest

from duosync.plans import checks as k
from tests.conftest import assert_same, duck, store

CASES = [
    (k.key_uniqueness, k.KEY_UNIQUENESS_SQL),
    (k.table_row_counts, k.TABLE_ROW_COUNTS_SQL),
    (k.volume_check_business, k.VOLUME_CHECK_BUSINESS_SQL),
    (k.exact_count_gap_business, k.EXACT_COUNT_GAP_BUSINESS_SQL),
    (k.quarantine_repeated_rows, k.QUARANTINE_REPEATED_ROWS_SQL),
    (k.fk_violations_purchases, k.FK_VIOLATIONS_PURCHASES_SQL),
    (k.fk_violations_purchase_lines, k.FK_VIOLATIONS_PURCHASE_LINES_SQL),
    (k.backfill_account_parents, k.BACKFILL_ACCOUNT_PARENTS_SQL),
    (k.multi_level_backfill_lines, k.MULTI_LEVEL_BACKFILL_LINES_SQL),
    (k.export_schema_conformance, k.EXPORT_SCHEMA_CONFORMANCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = store(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_checksum_ignores_order_and_sees_edits(spark):
    from pyspark.sql import functions as F
    from duosync.operators.volume import table_checksum
    df = spark.read.parquet(store("sf0.001") + "/account_a.parquet")
    base = table_checksum(df).first()
    shuffled = table_checksum(df.repartition(5).orderBy(F.rand(7))).first()
    assert base == shuffled
    edited = df.withColumn("notes", F.when(F.col("account_id") == F.lit(df.first()["account_id"]),
                                           F.concat(F.coalesce("notes", F.lit("")), F.lit("x")))
                           .otherwise(F.col("notes")))
    assert table_checksum(edited).first()["checksum"] != base["checksum"]
    assert table_checksum(df.union(df.limit(1))).first()["checksum"] != base["checksum"]


def test_export_conformance_quarantines_offending_rows(spark, tmp_path):
    from tests.fixtures import acc, make_store
    # Made-up rows: one name over the declared 100 characters, one missing required name.
    root = make_store(accounts=([acc(1, "N" * 101), acc(2, None), acc(3, "ok")], [acc(3, "ok")]))
    out = k.export_schema_conformance(spark, root, quarantine=str(tmp_path / "q"))
    got = {(r.side, r.column_name, r.problem): r.bad_rows for r in out.collect()}
    assert got[("A", "FULL_NAME", "TOO_LONG")] == 1 and got[("A", "FULL_NAME", "NULL_IN_REQUIRED")] == 1
    q = spark.read.parquet(str(tmp_path / "q" / "account_a.parquet"))
    assert sorted(r.account_id for r in q.collect()) == [1, 2]
    assert spark.read.parquet(str(tmp_path / "q" / "account_b.parquet")).count() == 0
