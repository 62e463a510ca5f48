import pytest

from duosync.operators.diff import lob_only_changes
from duosync.operators.drift import drift_by_column
from duosync.operators.fingerprint import SyncSpec
from duosync.plans import compare as c
from tests.conftest import assert_same, duck, store

CASES = [
    (c.account_table_diff, c.ACCOUNT_DIFF_SQL),
    (c.purchase_line_table_diff, c.PURCHASE_LINE_DIFF_SQL),
    (c.direction_filter_a_to_b, c.DIRECTION_FILTER_A_TO_B_SQL),
    (c.account_mode_matrix, c.ACCOUNT_MODE_MATRIX_SQL),
    (c.purchase_line_sync_counters, c.PURCHASE_LINE_SYNC_COUNTERS_SQL),
    (c.account_key_fingerprints, c.ACCOUNT_KEY_FINGERPRINTS_SQL),
    (c.purchase_line_key_fingerprints, c.PURCHASE_LINE_KEY_FINGERPRINTS_SQL),
    (c.resolve_product_conflicts, c.RESOLVE_PRODUCT_CONFLICTS_SQL),
    (c.product_conflict_log, c.PRODUCT_CONFLICT_LOG_SQL),
    (c.account_change_set_to_b, c.ACCOUNT_CHANGE_SET_TO_B_SQL),
    (c.account_conflict_records, c.ACCOUNT_CONFLICT_LOG_SQL),
    (c.apply_inserts_products_b, c.APPLY_INSERTS_PRODUCTS_B_SQL),
    (c.apply_updates_accounts_b, c.APPLY_UPDATES_ACCOUNTS_B_SQL),
    (c.apply_upsert_purchase_lines_a, c.APPLY_UPSERT_PURCHASE_LINES_A_SQL),
    (c.drift_by_column, c.DRIFT_BY_COLUMN_SQL),
    (c.lob_only_account_changes, c.LOB_ONLY_ACCOUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = store(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_mode_matrix_rows(spark):
    rows = {r["mode"]: r for r in c.account_mode_matrix(spark, store("sf0.001")).collect()}
    assert set(rows) == {"INSERT", "UPDATE", "INSERT_UPDATE"}
    assert rows["INSERT"]["updates_to_b"] == 0 and rows["UPDATE"]["inserts_to_b"] == 0
    assert rows["INSERT"]["conflicts"] == rows["UPDATE"]["conflicts"] == rows["INSERT_UPDATE"]["conflicts"]


def test_lob_fingerprint_law(spark):
    # Equal row hashes exactly when the four synced values are equal, on either side.
    df = c.account_lob_fingerprints(spark, store("sf0.01"))
    con = duck(store("sf0.01"))
    n_hash = df.select("row_hash").distinct().count()
    n_rows = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT account_id, full_name, email, notes FROM "
        "(SELECT * FROM account_a UNION ALL SELECT * FROM account_b))").fetchone()[0]
    assert n_hash == n_rows


def test_kinds_of_drift(spark):
    def side(values):
        return spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(values)] + [(99, "x", 1)], "id long, v string, n int")

    a = [("", 1), (None, 1), (" a", 1), ("a ", 1), ("a", 1), ("same", 1), ("É", 1), ("b", 1)]
    b = [(None, 1), ("x", 1), ("a", 1), ("A", 1), ("b", 2), ("same", 1), ("é", 1), ("c", 1)]
    spec, torn = SyncSpec("T", ("id",), ("v", "n")), spark.createDataFrame([(99, "y", 1)], "id long, v string, n int")
    one, other = side(a), side(b).union(torn)
    for x, y in ((one, other), (other, one)):
        assert {tuple(r) for r in drift_by_column(x, y, spec).collect()} == {
            ("V", "EMPTY", 1, 1), ("V", "NULL", 1, 1), ("V", "SPACE", 1, 1), ("V", "CASE", 1, 1), ("V", "VALUE", 3, 2), ("N", "VALUE", 1, 0)}


def test_keys_that_differ_in_large_objects_alone(spark):
    a = [(1, "x", "long"), (2, "x", "same"), (3, "x", None), (4, "x", "n"), (5, "x", "n"), (6, "r", "t"), (6, "r", "t"), (7, None, "")]
    b = [(1, "x", "longer"), (2, "x", "same"), (3, "x", "new"), (4, "y", "m"), (8, "x", "n"), (6, "r", "tt"), (7, None, None)]
    rows = [spark.createDataFrame(side, "id long, name string, notes string") for side in (a, b)]
    found = lob_only_changes(*rows, SyncSpec("T", ("id",), ("name", "notes"), ("notes",)))
    assert sorted(map(tuple, found.select("id", "lob_chars_a", "lob_chars_b").collect())) == [(1, 4, 6), (3, 0, 3), (6, 1, 2), (7, 0, 0)]
