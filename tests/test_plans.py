"""Checks on physical plans: built-in expressions only, no cartesian product,
one shuffle per diff, pruned scans, and broadcasts only under the size limit."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from duosync.functions.sizing import MAX_BROADCAST_CONF, broadcast_if_small
from duosync.plans import checks, compare
from tests.conftest import store


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", [compare.account_table_diff, compare.purchase_line_sync_counters,
                                 compare.account_change_set_to_b, compare.account_conflict_records,
                                 compare.apply_upsert_purchase_lines_a, checks.multi_level_backfill_lines,
                                 checks.key_uniqueness, checks.fk_violations_purchase_lines])
def test_no_python_udf_and_no_cartesian_product(spark, job):
    text = plan_text(job(spark, store("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_diff_is_one_hash_aggregated_shuffle_over_pruned_scans(spark):
    import re
    text = plan_text(compare.account_table_diff(spark, store("sf0.001")))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert "SortAggregate" not in text
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("created_at" not in s for s in scans)


def test_broadcast_only_under_the_limit(spark):
    df = spark.range(10)
    assert "broadcast" in plan_text(spark.range(100).join(broadcast_if_small(df, 1000), "id"), "extended").lower()
    spark.conf.set(MAX_BROADCAST_CONF, "10")
    try:
        joined = spark.range(100).join(broadcast_if_small(df, 1000), "id")
        assert "ResolvedHint (strategy=broadcast)" not in plan_text(joined, "extended")
    finally:
        spark.conf.unset(MAX_BROADCAST_CONF)


def test_hot_key_collapses_before_the_shuffle(spark):
    # A third of the rows share one key: the partial aggregate leaves one row
    # per task for it, so no task receives the whole group.
    from duosync.operators.fingerprint import SyncSpec
    from duosync.operators.diff import key_states
    n = 30000
    a = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
                              F.lit("x").alias("v")).repartition(8)
    spec = SyncSpec("T", ("k",), ("v",))
    st = key_states(a, a.filter(F.lit(False)), spec)
    text = plan_text(st)
    assert text.index("HashAggregate") < text.index("Exchange")
    hot = st.filter("k = 0").first()
    assert hot.copies_a == n // 3 and hot.a1 == hot.a1x


def test_small_measured_change_set_is_broadcast_into_the_target(spark):
    import re
    from duosync.functions.sizing import measured_bytes
    from duosync.operators.apply import apply_changes, change_set
    from duosync.operators.diff import plan_table
    from duosync.plans.context import table_context
    from duosync.policy import INSERT_TO_B, UPDATE_TO_B
    ctx = table_context(spark, store("sf0.001"), "PURCHASE_LINE")
    plan = plan_table(ctx.a, ctx.b, ctx.spec, "BIDIRECTIONAL", "SOURCE_A_WINS").checkpoint(eager=True)
    to_b = change_set(ctx.a, plan, ctx.spec, [INSERT_TO_B, UPDATE_TO_B]).checkpoint(eager=True)
    new_b = apply_changes(ctx.b, to_b, ctx.spec, INSERT_TO_B, UPDATE_TO_B, target_unique=True,
                          changes_bytes=measured_bytes(to_b))
    text = plan_text(new_b)
    assert "BroadcastHashJoin LeftOuter BuildRight" in text
    assert not re.findall(r"^\(\d+\) Exchange", text, re.M)


def test_sizes_of_large_texts_are_compared_without_moving_the_texts(spark):
    import re
    text = plan_text(compare.lob_only_account_changes(spark, store("sf0.001")))
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", text, re.M)
    assert moved and all("notes" not in columns for columns in moved)
    assert "Join" not in text
