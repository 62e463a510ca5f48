import glob

from duosync.plans import side_b
from duosync.session import workspace_dir
from duosync.sources.files import read_table
from duosync.streaming import audit_stream
from tests.conftest import assert_same, duck, store
from tests.fixtures import acc, make_store, prod, pur


def newest(spark, kind):
    return max(glob.glob(f"{workspace_dir(spark)}/tables/{kind}-*"), key=lambda p: __import__("os").path.getmtime(p))


def test_rejected_rows_take_their_children_along(spark):
    # Made-up rows: account 2 has too long a name, purchase 12 needs it, purchase 13 needs nobody's account.
    root = make_store(accounts=([acc(1), acc(1), acc(2, "x" * 101)], []), products=([prod(5)], []),
                      purchases=([pur(11, 1), pur(12, 2), pur(13, 9)], []),
                      lines=([(11, 1, 5, 1), (11, 2, 6, 1), (12, 1, 5, 1), (13, 1, 6, 1)], []))
    got = {r.table_name: (r.load_order, r.rows_loaded, r.rows_quarantined)
           for r in side_b.provision_side_b(spark, root).collect()}
    assert got == {"ACCOUNT": (1, 1, 1), "PRODUCT": (2, 1, 0), "PURCHASE": (3, 1, 2), "PURCHASE_LINE": (4, 1, 3)}
    out = newest(spark, "provision")
    assert "created_at" not in read_table(spark, out, "account_b").columns
    reasons = {(r.purchase_id, r.line_no): r.problems for r in read_table(spark, out, "purchase_line_quarantine").collect()}
    assert reasons == {(11, 2): ["PARENT_MISSING:PRODUCT"], (12, 1): ["PARENT_MISSING:PURCHASE"],
                       (13, 1): ["PARENT_MISSING:PURCHASE", "PARENT_MISSING:PRODUCT"]}


def test_repaired_keys(spark):
    root = make_store(purchases=([pur(1, 1, "PAID"), pur(2, 1)],
                                 [pur(1, 1), pur(1, 2), pur(2, 1), pur(2, 1), pur(3, 1), pur(3, 2)]))
    got = {r.purchase_id: (r.resolution, r.status) for r in side_b.repair_purchase_keys(spark, root).collect()}
    assert got == {1: ("TAKE_A", "PAID"), 3: ("UNDECIDED", None)}
    kept = read_table(spark, newest(spark, "repair"), "purchase_b")
    assert sorted((r.purchase_id, r.account_id, r.status) for r in kept.collect()) == [
        (1, 1, "PAID"), (2, 1, "OPEN"), (2, 1, "OPEN"), (3, 1, "OPEN"), (3, 2, "OPEN")]


def test_repair_matches_reference_sql(spark):
    root = store("sf0.01")
    assert_same(side_b.repair_purchase_keys(spark, root), duck(root), side_b.REPAIR_PURCHASE_KEYS_SQL)


def test_streamed_counts_go_on_where_they_stopped(spark, tmp_path):
    root, state = store("sf0.001"), str(tmp_path / "state")
    records = read_table(spark, root, "audit_conflict")
    target = f"{tmp_path}/audit_conflict.parquet"
    for part in (0, 1):
        records.filter(records.conflict_id % 2 == part).write.mode("append").parquet(target)
        audit_stream.conflict_stream_counts(spark, str(tmp_path), state)
    again = audit_stream.conflict_stream_counts(spark, str(tmp_path), state)
    assert_same(again, duck(root), audit_stream.CONFLICT_STREAM_COUNTS_SQL)
    assert_same(audit_stream.conflict_stream_counts(spark, root), duck(root), audit_stream.CONFLICT_STREAM_COUNTS_SQL)
