"""Runs of one series start from what the last one wrote."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from duosync.plans import jobs, side_b, trail
from duosync.plans.catalog import audit_store
from duosync.plans.sync import Copies, sync_tables
from duosync.sources.audit import AuditStore
from duosync.sources.buckets import Buckets, bucket_of
from duosync.sources.files import read_copy
from duosync.sources.series import SERIES_CONF
from tests.conftest import store
from tests.fixtures import acc, make_store, prod, pur


@pytest.fixture
def shared_series(spark):
    spark.conf.set(SERIES_CONF, "nightly")
    yield
    spark.conf.unset(SERIES_CONF)


def written(spark, root):
    return audit_store(spark).read(spark, "copy").filter(F.col("store") == root).count()


def test_a_second_sync_returns_and_writes_nothing(spark):
    root = make_store(accounts=([acc(1), acc(2, "Bo")], [acc(2, "Bob"), acc(3)]), products=([prod(1), prod(2)], [prod(2, price="1.00")]))
    assert jobs.sync_account_copies(spark, root).count() == 3
    before = written(spark, root)
    assert jobs.sync_account_copies(spark, root).collect() == [] and written(spark, root) == before
    assert jobs.sync_product_copies(spark, root).count() == 2
    # The standing conflict stays.
    assert [tuple(r) for r in jobs.sync_product_copies(spark, root).collect()] == [(2, "CONFLICT", "ERROR_ON_CONFLICT")]
    # Another job has not seen any of this.
    assert {r.table_name: r.conflicts for r in jobs.dry_run_business_tables(spark, root).collect()}["ACCOUNT"] == 1


def test_a_run_that_dies_between_the_sides_leaves_the_old_pair_in_force(spark, tmp_path, monkeypatch):
    root, audit = make_store(accounts=([acc(1)], [acc(2)])), AuditStore(str(tmp_path / "audit"))
    save, sides = Copies._save, []

    def dies(self, table, side, *args, **kw):
        sides.append(side)
        if len(sides) == 2:
            raise KeyboardInterrupt
        return save(self, table, side, *args, **kw)

    monkeypatch.setattr(Copies, "_save", dies)
    with pytest.raises(KeyboardInterrupt):
        sync_tables(spark, root, ["ACCOUNT"], expand=False, audit=audit, out=str(tmp_path / "1"))
    monkeypatch.undo()
    assert sides == ["A", "B"]
    again = sync_tables(spark, root, ["ACCOUNT"], expand=False, audit=audit, out=str(tmp_path / "2")).outcomes[0]
    assert (again.counters["inserts_to_a"], again.counters["inserts_to_b"]) == (1, 1)


def test_many_small_additions_end_in_one_copy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Copies, "MOST_PARTS", 2)
    copies = Copies(spark, make_store(accounts=([acc(0)], [])), str(tmp_path))
    for n in range(1, 5):
        rows = copies.get("ACCOUNT", "A").limit(1).withColumn("account_id", F.lit(n).cast("long"))
        copies.use("ACCOUNT", "A", copies.add("ACCOUNT", "A", rows, ("account_id",)))
        assert len(copies.paths[("ACCOUNT", "A")]) == (2, 1, 2, 1)[n - 1]
        assert sorted(r[0] for r in copies.get("ACCOUNT", "A").collect()) == list(range(n + 1))


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Copies, "ROWS_PER_BUCKET", 10)
    accounts = [acc(n) for n in range(200)]
    root, audit = make_store(accounts=(accounts, [acc(0, "Bo"), *accounts[1:]])), AuditStore(str(tmp_path / "audit"))

    def sync(n):
        run = sync_tables(spark, root, ["ACCOUNT"], expand=False, audit=audit, out=str(tmp_path / str(n)))
        return run.copies, run.outcomes[0].paths.get(("ACCOUNT", "B"), ())

    copies, first = sync(1)
    assert len(first) == 20 and copies.get("ACCOUNT", "B").columns == copies.get("ACCOUNT", "A").columns

    # A changes one account that B has, and gets one that B lacks.
    changed = copies.get("ACCOUNT", "A").withColumn("full_name", F.when(F.col("account_id") == 7, "Cy").otherwise(F.col("full_name")))
    new = changed.where("account_id = 7").withColumn("account_id", F.lit(500).cast("long"))
    copies.put({("ACCOUNT", "A"): copies.write("ACCOUNT", "A", changed.union(new))}, "edit", datetime(2025, 1, 1))
    copies, second = sync(2)
    assert 1 <= len(set(second) - set(first)) <= 2 and len(set(first) - set(second)) <= 2
    in_a, in_b = (sorted(map(tuple, copies.get("ACCOUNT", side).select("account_id", "full_name").collect())) for side in "AB")
    assert in_a == in_b and len(in_b) == 201 and in_b[7][1] == "Cy"
    assert sync(3)[1] == ()


def test_buckets_do_not_depend_on_the_type_of_a_key_and_fill_up_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Copies, "ROWS_PER_BUCKET", 5)
    monkeypatch.setattr(Copies, "MOST_PARTS", 2)
    copies, key = Copies(spark, make_store(accounts=([acc(n) for n in range(20)], [])), str(tmp_path)), ("account_id",)
    old = copies.get("ACCOUNT", "A")
    copies.use("ACCOUNT", "A", copies.write("ACCOUNT", "A", old, key))
    layout = Buckets.behind(copies.parts("ACCOUNT", "A"), key)
    assert layout.count == 4 and Buckets.behind(copies.parts("ACCOUNT", "A"), ("email",)) is None
    for row in old.select("account_id").collect():
        texts = spark.createDataFrame([(str(row.account_id),)], "account_id string")
        held, = layout.touched(texts, old)
        path, = (p for p in copies.parts("ACCOUNT", "A") if p.endswith(f"={held}"))
        assert spark.read.parquet(path).where(F.col("account_id") == row.account_id).count() == 1
    for n in range(100, 104):
        copies.use("ACCOUNT", "A", copies.add("ACCOUNT", "A", old.limit(1).withColumn("account_id", F.lit(n).cast("long")), key))
        assert max(Counter(map(bucket_of, copies.parts("ACCOUNT", "A"))).values()) <= 2
    assert sorted(r.account_id for r in copies.get("ACCOUNT", "A").collect()) == [*range(20), *range(100, 104)]


def test_the_next_sync_sees_repairs(spark, shared_series):
    root = make_store(accounts=([acc(1)], [acc(1)]), purchases=([pur(1, 1, "PAID"), pur(2, 1)], [pur(1, 1), pur(1, 1, "SHIPPED")]))
    assert jobs.sync_purchase_copies(spark, root).count() == 1
    assert side_b.repair_purchase_keys(spark, root).count() == 1
    assert side_b.repair_purchase_keys(spark, root).count() == 0
    assert jobs.sync_purchase_copies(spark, root).count() == 0
    run = sync_tables(spark, root, ["PURCHASE"], expand=False)
    assert run.outcomes[0].outcome == "SUCCESS" and not run.outcomes[0].paths
    assert sorted(r.purchase_id for r in run.copies.get("PURCHASE", "B").collect()) == [1, 2]


def test_restored_accounts_are_restored_once(spark, shared_series):
    root = store("sf0.001")
    first = {r.account_id: r.action for r in trail.restore_accounts_b(spark, root).collect()}
    second = {r.account_id: r.action for r in trail.restore_accounts_b(spark, root).collect()}
    assert first.keys() == second.keys() and "RESTORE" in first.values()
    paths = Copies(spark, root, "unused", trail.Series(spark, audit_store(spark), root, "")).paths[("ACCOUNT", "B")]
    assert read_copy(spark, paths).count() == spark.read.parquet(f"{root}/account_b.parquet").count()


def test_a_second_purge_deletes_nothing_and_reports_follow(spark, shared_series):
    root = store("sf0.001")
    runs = trail.recorded_run_report(spark, root).count()

    def purged():
        left = trail.purge_audit_trail(spark, root).count()
        log = audit_store(spark).read(spark, "event").filter("event_type = 'RECORDS_PURGED'")
        last = log.agg(F.max_by("run_id", F.struct("logged_at", "run_id"))).first()[0]
        return left, {r.table_name: r.detail for r in log.filter(F.col("run_id") == last).collect()}, last

    left, deleted, first = purged()
    assert any(d != "0 records" for d in deleted.values())
    before = written(spark, root)
    assert purged()[0] == left and written(spark, root) == before
    nothing = audit_store(spark).read(spark, "event").filter((F.col("event_type") == "RECORDS_PURGED") & (F.col("run_id") != first))
    assert {r.detail for r in nothing.collect()} == {"0 records"}
    assert trail.recorded_run_report(spark, root).count() < runs
