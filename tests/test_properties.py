"""Properties of the sync on the real test tables."""

import tempfile

from pyspark.sql import functions as F

from duosync.operators.diff import table_diff
from duosync.plans.context import table_context
from duosync.plans.sync import Copies, sync_tables
from duosync.sources.audit import AuditStore
from duosync.sources.files import read_copy
from tests.conftest import store

SWAP = {"INSERT_TO_A": "INSERT_TO_B", "INSERT_TO_B": "INSERT_TO_A", "CONFLICT_CANDIDATE": "CONFLICT_CANDIDATE"}


def test_swapping_sides_mirrors_the_diff(spark):
    ctx = table_context(spark, store("sf0.01"), "PURCHASE_LINE")
    key = list(ctx.spec.key)
    ab = {tuple(r[k] for k in key): r.diff_type for r in table_diff(ctx.a, ctx.b, ctx.spec).collect()}
    ba = {tuple(r[k] for k in key): r.diff_type for r in table_diff(ctx.b, ctx.a, ctx.spec).collect()}
    assert ba == {k: SWAP[v] for k, v in ab.items()}


def test_winner_sync_converges_and_no_key_disappears(spark):
    root = store("sf0.001")
    out = tempfile.mkdtemp(prefix="duosync-prop-")
    audit = AuditStore(out + "/audit")
    dry = sync_tables(spark, root, ["ACCOUNT"], expand=False, dry_run=True, audit=audit, out=out + "/dry")
    real = sync_tables(spark, root, ["ACCOUNT"], expand=False, audit=audit, out=out + "/real")
    o = real.outcomes[0]
    assert dry.outcomes[0].counters == o.counters
    new_a = read_copy(spark, o.paths[("ACCOUNT", "A")])
    new_b = read_copy(spark, o.paths[("ACCOUNT", "B")])
    ctx = table_context(spark, root, "ACCOUNT")
    # No key of either old copy disappears.
    for old, new in ((ctx.a, new_a), (ctx.b, new_b)):
        assert old.select("account_id").subtract(new.select("account_id")).count() == 0
    # Bidirectional insert-and-update with a winner leaves the synced columns equal.
    after = table_context(spark, root, "ACCOUNT", a=new_a, b=new_b)
    assert table_diff(after.a, after.b, after.spec).count() == 0
    copies = Copies(spark, root, out + "/again")
    copies.use("ACCOUNT", "A", o.paths[("ACCOUNT", "A")])
    copies.use("ACCOUNT", "B", o.paths[("ACCOUNT", "B")])
    again = sync_tables(spark, root, ["ACCOUNT"], expand=False, audit=audit, copies=copies)
    assert not again.outcomes[0].paths
    assert audit.read(spark, "conflict").filter(F.col("run_id") == again.run_id).count() == 0
