"""Scenario tests of the sync engine on small stores built by the tests."""

import pytest
from pyspark.sql import functions as F

from duosync.plans.sync import Copies, resume_run, sync_tables
from duosync.sources.audit import AuditStore
from duosync.sources.files import read_copy
from duosync.plans.context import table_context
from duosync.operators.diff import table_diff
from tests.fixtures import acc, make_store, prod, pur


def _run(spark, root, tables, tmp_path, **kw):
    audit = AuditStore(str(tmp_path / "audit"))
    run = sync_tables(spark, root, tables, audit=audit, out=str(tmp_path / "out"), **kw)
    return run, {o.table_name: o for o in run.outcomes}, audit


@pytest.mark.parametrize("mode,expected", [
    ("INSERT", (1, 1, 0, 0)), ("UPDATE", (0, 0, 1, 0)), ("INSERT_UPDATE", (1, 1, 1, 0))])
def test_mode_matrix(spark, tmp_path, mode, expected):
    root = make_store(accounts=([acc(9001), acc(9002, "Bob")], [acc(9002, "Robert"), acc(9003)]))
    _, out, _ = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False, dry_run=True, mode=mode)
    c = out["ACCOUNT"].counters
    assert (c["inserts_to_b"], c["inserts_to_a"], c["updates_to_b"], c["updates_to_a"]) == expected
    assert c["conflicts"] == 1


def test_real_sync_writes_both_sides_and_second_run_writes_nothing(spark, tmp_path):
    root = make_store(accounts=([acc(1, "Ann", "a@x"), acc(2, "Bo", "b@x", created=None)],
                                [acc(2, "Bo", "B@X"), acc(3, "Cy", None, notes="x" * 5000)]))
    run, out, audit = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False)
    o = out["ACCOUNT"]
    assert o.outcome == "SUCCESS_WITH_CONFLICTS"
    new_a = read_copy(spark, o.paths[("ACCOUNT", "A")])
    new_b = read_copy(spark, o.paths[("ACCOUNT", "B")])
    got_b = {r.account_id: (r.full_name, r.email) for r in new_b.collect()}
    assert got_b == {1: ("Ann", "a@x"), 2: ("Bo", "b@x"), 3: ("Cy", None)}
    assert {r.account_id for r in new_a.collect()} == {1, 2, 3}
    # Inserted rows get NULL for the excluded column; updates keep the target's value.
    assert new_a.filter("account_id = 3").first().created_at is None
    assert new_a.filter("account_id = 3").first().notes == "x" * 5000
    # Rerun on the written copies: nothing left to do, nothing written.
    copies = Copies(spark, root, str(tmp_path / "out2"))
    copies.use("ACCOUNT", "A", o.paths[("ACCOUNT", "A")])
    copies.use("ACCOUNT", "B", o.paths[("ACCOUNT", "B")])
    again = sync_tables(spark, root, ["ACCOUNT"], expand=False, copies=copies, audit=audit)
    o2 = again.outcomes[0]
    assert o2.outcome == "SUCCESS" and not o2.paths
    assert sum(o2.counters.values()) == 0
    conflicts = audit.read(spark, "conflict").filter(F.col("run_id") == run.run_id).collect()
    assert [c.pk_display for c in conflicts] == ["ACCOUNT_ID=2"]
    assert '"EMAIL":"b@x"' in conflicts[0].value_a and '"EMAIL":"B@X"' in conflicts[0].value_b


def test_standing_conflict_and_resurrection(spark, tmp_path):
    root = make_store(products=([prod(100), prod(101, price="89.90")], [prod(101, price="24.90")]))
    _, out, _ = _run(spark, root, ["PRODUCT"], tmp_path, expand=False)
    o = out["PRODUCT"]
    plan = {r.product_id: (r.action, r.logged_strategy) for r in o.plan.collect()}
    assert plan == {100: ("INSERT_TO_B", None), 101: ("CONFLICT", "ERROR_ON_CONFLICT")}
    new_b = {r.product_id: r.unit_price for r in read_copy(spark, o.paths[("PRODUCT", "B")]).collect()}
    assert float(new_b[101]) == 24.90 and 100 in new_b
    assert ("PRODUCT", "A") not in o.paths


def test_excluded_column_and_decimal_value_are_not_differences(spark, tmp_path):
    from datetime import datetime
    root = make_store(accounts=([acc(1, created=datetime(2020, 1, 1))], [acc(1, created=datetime(2021, 1, 1))]),
                      products=([prod(7, price="79.90")], [prod(7, price="79.9")]))
    for t in ("ACCOUNT", "PRODUCT"):
        ctx = table_context(spark, root, t)
        assert table_diff(ctx.a, ctx.b, ctx.spec).count() == 0


def test_dry_run_writes_only_audit(spark, tmp_path):
    root = make_store(accounts=([acc(99), acc(5, "X")], [acc(5, "Y")]))
    run, out, audit = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False, dry_run=True)
    assert not out["ACCOUNT"].paths
    assert audit.read(spark, "conflict").filter(F.col("run_id") == run.run_id).first().dry_run
    real, out2, _ = _run(spark, root, ["ACCOUNT"], tmp_path / "real", expand=False)
    # Dry-run counters equal the real run's.
    assert out["ACCOUNT"].counters == out2["ACCOUNT"].counters


def test_too_long_name_bound_for_b_fails_the_table(spark, tmp_path):
    root = make_store(accounts=([acc(1, "N" * 101)], []))
    _, out, audit = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False)
    assert out["ACCOUNT"].outcome == "FAILED" and not out["ACCOUNT"].paths
    assert out["ACCOUNT"].plan.count() == 1


def test_backfill_copies_parents_up_the_chain(spark, tmp_path):
    root = make_store(accounts=([acc(901)], []), purchases=([pur(9901, 901)], []),
                      products=([prod(1)], [prod(1)]), lines=([(9901, 1, 1, 2)], []))
    run, out, audit = _run(spark, root, ["PURCHASE_LINE"], tmp_path, expand=False)
    o = out["PURCHASE_LINE"]
    assert o.outcome == "SUCCESS"
    assert read_copy(spark, o.paths[("PURCHASE", "B")]).count() == 1
    assert read_copy(spark, o.paths[("ACCOUNT", "B")]).first().account_id == 901
    events = audit.read(spark, "event").filter(F.col("event_type") == "PARENT_BACKFILLED").collect()
    assert sorted(e.reference for e in events) == ["ACCOUNT_ID=901", "PURCHASE_ID=9901"]


def test_orphan_line_bound_for_a_fails(spark, tmp_path):
    root = make_store(products=([prod(1)], [prod(1)]), lines=([], [(5, 1, 1, 1)]))
    _, out, _ = _run(spark, root, ["PURCHASE_LINE"], tmp_path, expand=False)
    assert out["PURCHASE_LINE"].outcome == "FAILED"


def test_multi_table_run_orders_parents_first_and_blocks_conflicting_keys(spark, tmp_path):
    root = make_store(accounts=([acc(1)], [acc(1)]), purchases=([pur(1, 1)], [pur(1, 1), pur(1, 1, "PAID")]),
                      products=([prod(1)], [prod(1)]), lines=([(1, 1, 1, 1)], [(1, 1, 1, 1)]))
    run, out, _ = _run(spark, root, ["PURCHASE_LINE"], tmp_path)
    order = sorted(out.values(), key=lambda o: o.load_order)
    assert [o.table_name for o in order] == ["ACCOUNT", "PRODUCT", "PURCHASE", "PURCHASE_LINE"]
    assert out["PURCHASE"].outcome == "BLOCKED"
    assert run.status == "SUCCESS"


def test_odd_values_null_keys_separators_and_empty_strings(spark, tmp_path):
    # Values made up to collide under naive concatenation.
    a = [acc(1, "a~~b", "c"), acc(2, "<NULL>", None), acc(3, "x", ""), acc(None, "nk", None)]
    b = [acc(1, "a", "b~~c"), acc(2, "y", None), acc(3, "x", None), acc(None, "nk", None)]
    root = make_store(accounts=(a, b))
    ctx = table_context(spark, root, "ACCOUNT")
    diff = {r.account_id: r.diff_type for r in table_diff(ctx.a, ctx.b, ctx.spec).collect()}
    assert diff == {1: "CONFLICT_CANDIDATE", 2: "CONFLICT_CANDIDATE", 3: "CONFLICT_CANDIDATE"}
    swapped = {r.account_id: r.diff_type for r in table_diff(ctx.b, ctx.a, ctx.spec).collect()}
    assert swapped == diff
    _, out, _ = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False)
    new_b = {r.account_id: r.email for r in read_copy(spark, out["ACCOUNT"].paths[("ACCOUNT", "B")]).collect()}
    assert new_b[3] == "" and new_b[1] == "c" and None in new_b


def test_block_handling_excludes_the_whole_cycle_component(spark, tmp_path):
    import os
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tests.fixtures import FKS
    root = make_store(accounts=([acc(1)], [acc(1)]), purchases=([pur(1, 1)], [pur(1, 1)]))
    # Made-up constraint closing a cycle ACCOUNT -> PURCHASE -> ACCOUNT, not deferrable.
    fks = [(*f, False, "ENABLED") for f in FKS] + [
        ("FK_ACCOUNT_LAST_PURCHASE", "ACCOUNT", "PURCHASE", ["ACCOUNT_ID"], ["PURCHASE_ID"], False, "ENABLED")]
    schema = pq.read_schema(os.path.join(root, "fk_constraint.parquet"))
    cols = list(zip(*fks))
    pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(root, "fk_constraint.parquet"))
    run, out, _ = _run(spark, root, ["PURCHASE"], tmp_path, dry_run=True, cycle_handling="BLOCK")
    assert out["PURCHASE"].outcome == "BLOCKED" and out["ACCOUNT"].outcome == "BLOCKED"
    run2, out2, _ = _run(spark, root, ["PURCHASE"], tmp_path / "disable", dry_run=True)
    assert out2["PURCHASE"].outcome == "SUCCESS" and out2["ACCOUNT"].outcome == "SUCCESS"


def test_one_way_sync_still_blocks_on_conflicting_rows_of_the_other_side(spark, tmp_path):
    # Key 2 lives only on B, held by two different rows; A_TO_B never inserts it into A.
    root = make_store(accounts=([acc(1)], [acc(1), acc(2, "X"), acc(2, "Y")]),
                      policy_rows=__import__("tests.fixtures", fromlist=["x"]).policies(
                          account_direction="A_TO_B"))
    _, out, _ = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False)
    assert out["ACCOUNT"].outcome == "BLOCKED"


def test_gap_driven_sync_dry_runs_then_writes_only_gap_tables(spark, tmp_path):
    import os
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tests.fixtures import CATALOG_COLUMNS, KEYS, T0
    from duosync.plans import jobs
    root = make_store(accounts=([acc(1), acc(2)], [acc(1)]), products=([prod(1)], [prod(1)]))
    # Made-up estimates: only ACCOUNT shows a gap (2 against 1 rows).
    rows = [(side, t, "TABLE", KEYS[t], (2 if side == "A" else 1) if t == "ACCOUNT" else 10, T0)
            for side in ("A", "B") for t in CATALOG_COLUMNS]
    path = os.path.join(root, "catalog_table.parquet")
    schema = pq.read_schema(path)
    cols = list(zip(*rows))
    pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema), path)
    before = spark.conf.get("spark.duosync.workspace", None)
    spark.conf.set("spark.duosync.workspace", str(tmp_path / "ws"))
    try:
        out = {(r.phase, r.table_name): r for r in jobs.gap_driven_sync(spark, root, real=True).collect()}
    finally:
        if before is not None:
            spark.conf.set("spark.duosync.workspace", before)
    assert set(out) == {("DRY_RUN", "ACCOUNT"), ("REAL", "ACCOUNT")}
    assert out[("DRY_RUN", "ACCOUNT")].inserts_to_b == out[("REAL", "ACCOUNT")].inserts_to_b == 1


def _rewrite(root, table, rows):
    import os
    import pyarrow.parquet as pq
    from tests.fixtures import _write
    path = os.path.join(root, f"{table}.parquet")
    _write(path, pq.read_schema(path), rows)


def test_resume_after_stop_keeps_synced_tables_and_runs_all_others(spark, tmp_path):
    from duosync.plans import jobs
    # Made-up rows: the product label bound for B exceeds its declared 200 characters.
    root = make_store(accounts=([acc(1), acc(2)], [acc(1)]), products=([prod(1, "L" * 201)], []),
                      purchases=([pur(1, 1), pur(2, 2)], [pur(1, 1)]), lines=([(1, 1, 1, 1)], []))
    rows = {(r.attempt, r.table_name): r.outcome for r in jobs.resume_after_stop(spark, root).collect()}
    assert rows[(1, "ACCOUNT")] == "SUCCESS" and rows[(1, "PRODUCT")] == "FAILED"
    assert rows[(1, "PURCHASE")] == rows[(1, "PURCHASE_LINE")] == "NOT_RUN"
    assert rows[(2, "ACCOUNT")] == "DONE_EARLIER" and rows[(2, "PRODUCT")] == "FAILED"
    # The line needs the product that was just rejected.
    assert rows[(2, "PURCHASE")] == "SUCCESS" and rows[(2, "PURCHASE_LINE")] == "FAILED"


def test_resuming_by_run_id_finishes_a_repaired_run(spark, tmp_path):
    root = make_store(accounts=([acc(1), acc(2)], [acc(1)]), products=([prod(1, "L" * 201)], []),
                      purchases=([pur(1, 2)], []), lines=([(1, 1, 1, 1)], []))
    run, out, audit = _run(spark, root, ["PURCHASE_LINE"], tmp_path, error_mode="STOP")
    assert out["PRODUCT"].outcome == "FAILED"
    _rewrite(root, "product_a", [prod(1, "Lamp")])
    again = resume_run(spark, root, run.run_id, audit=audit)
    got = {o.table_name: o.outcome for o in again.outcomes}
    assert got == {"ACCOUNT": "DONE_EARLIER", "PRODUCT": "SUCCESS", "PURCHASE": "SUCCESS", "PURCHASE_LINE": "SUCCESS"}
    assert again.copies.get("ACCOUNT", "B").count() == 2 and again.copies.get("PURCHASE_LINE", "B").count() == 1
    assert audit.read(spark, "run").filter(F.col("resumed_run_id") == run.run_id).count() == 2
    with pytest.raises(ValueError):
        resume_run(spark, root, "no-such-run", audit=audit)


def test_rejected_parent_is_not_copied_for_its_child(spark, tmp_path):
    # Made-up name longer than B's 100 characters.
    root = make_store(accounts=([acc(1, "N" * 101)], []), purchases=([pur(1, 1)], []))
    for expand in (True, False):
        _, out, audit = _run(spark, root, ["PURCHASE"], tmp_path / str(expand), expand=expand)
        assert out["PURCHASE"].outcome == "FAILED" and not out["PURCHASE"].paths
    assert audit.read(spark, "event").filter("event_type = 'WRITE_CHECK_FAILED'").first().reference \
        == "B:ACCOUNT:TOO_LONG:FULL_NAME"


def test_blocked_parent_stays_untouched(spark, tmp_path):
    root = make_store(accounts=([acc(1)], [acc(1)]), products=([prod(1)], [prod(1)]),
                      purchases=([pur(1, 1), pur(2, 1)], [pur(1, 1), pur(1, 1, "PAID")]), lines=([(2, 1, 1, 1)], []))
    _, out, audit = _run(spark, root, ["PURCHASE_LINE"], tmp_path)
    assert out["PURCHASE"].outcome == "BLOCKED" and out["PURCHASE_LINE"].outcome == "FAILED"
    assert not out["PURCHASE_LINE"].paths
    assert audit.read(spark, "issue").first().issue_type == "KEY_NOT_UNIQUE"
    assert audit.read(spark, "event").first().event_type == "PARENT_BACKFILL_FAILED"


def test_backfilled_parent_carries_synced_columns_only(spark, tmp_path):
    root = make_store(accounts=([acc(1, "Ann", "a@x"), acc(2)], [acc(2)]), purchases=([pur(1, 1)], []))
    _, out, _ = _run(spark, root, ["PURCHASE"], tmp_path, expand=False)
    row = read_copy(spark, out["PURCHASE"].paths[("ACCOUNT", "B")]).filter("account_id = 1").first()
    assert (row.full_name, row.email, row.created_at) == ("Ann", "a@x", None)


def test_error_in_one_table_fails_only_that_table(spark, tmp_path):
    import os
    root = make_store(accounts=([acc(1)], []), products=([prod(1)], []), purchases=([pur(1, 1)], []))
    # Made-up damage: the file is no Parquet file.
    with open(os.path.join(root, "product_a.parquet"), "w") as f:
        f.write("damaged")
    run, out, audit = _run(spark, root, ["PURCHASE_LINE"], tmp_path)
    assert out["PRODUCT"].outcome == "FAILED" and out["PRODUCT"].message
    assert out["ACCOUNT"].outcome == out["PURCHASE"].outcome == "SUCCESS"
    assert run.status == "PARTIAL"
    assert audit.read(spark, "run").filter("ended_at IS NOT NULL").count() == 1


def test_added_rows_are_written_beside_the_old_copy(spark, tmp_path):
    root = make_store(accounts=([acc(i) for i in range(50)], [acc(i) for i in range(49)]))
    _, out, _ = _run(spark, root, ["ACCOUNT"], tmp_path, expand=False)
    old, new = out["ACCOUNT"].paths[("ACCOUNT", "B")]
    assert old.startswith(root) and spark.read.parquet(new).count() == 1


def test_table_blocked_by_the_catalog_still_shows_its_plan(spark, tmp_path):
    import os
    import pyarrow as pa
    import pyarrow.parquet as pq
    from duosync.plans import jobs
    root = make_store(accounts=([acc(1), acc(2, "Bo")], [acc(2, "Bob")]))
    path = os.path.join(root, "catalog_column.parquet")
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        # Made-up drift: B declares shorter e-mail addresses.
        if (r["side"], r["column_name"]) == ("B", "EMAIL"):
            r["data_length"] = 50
    pq.write_table(pa.Table.from_pylist(rows, schema=pq.read_schema(path)), path)
    assert _run(spark, root, ["ACCOUNT"], tmp_path, expand=False)[1]["ACCOUNT"].outcome == "BLOCKED"
    assert {(r.account_id, r.action) for r in jobs.sync_account_copies(spark, root).collect()} \
        == {(1, "INSERT_TO_B"), (2, "UPDATE_TO_B")}
    preview = {r.table_name: r.conflicts for r in jobs.dry_run_business_tables(spark, root).collect()}
    assert preview["ACCOUNT"] == 1
