import pytest
from pyspark.sql import functions as F

from duosync.operators import graph
from duosync.session import cut_small


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "child string, parent string")


def _policies(spark, rows):
    return spark.createDataFrame(rows, "table_name string, enabled string, direction string, priority int")


def test_enrollment_children_first_and_disabled(spark):
    # LINES (A_TO_B) -> ORDERS (unconfigured) -> CLIENT (unconfigured); LINES -> PRODUCT (disabled).
    edges = _edges(spark, [("LINES", "ORDERS"), ("ORDERS", "CLIENT"), ("LINES", "PRODUCT")])
    pol = _policies(spark, [("LINES", "Y", "A_TO_B", 20), ("PRODUCT", "N", "BIDIRECTIONAL", 10)])
    seeds = pol.filter("enabled = 'Y'").select("table_name")
    closure = graph.ancestor_closure(edges, seeds)
    assert {r.table_name: r.depth for r in closure.collect()} == {"LINES": 0, "ORDERS": 1, "CLIENT": 2,
                                                                  "PRODUCT": 1}
    out = {r.table_name: r for r in graph.lineage_enrollment(edges, closure, pol).collect()}
    assert out["ORDERS"].action == "FK_PARENT_ENROLLED" and out["ORDERS"].direction == "A_TO_B"
    assert out["CLIENT"].direction == "A_TO_B" and out["CLIENT"].priority == 100
    assert out["PRODUCT"].action == "FK_PARENT_DISABLED" and out["PRODUCT"].direction is None
    assert "LINES" not in out


def test_enrollment_disagreeing_children(spark):
    edges = _edges(spark, [("X", "P"), ("Y", "P")])
    pol = _policies(spark, [("X", "Y", "A_TO_B", 1), ("Y", "Y", "B_TO_A", 1)])
    closure = graph.ancestor_closure(edges, pol.select("table_name"))
    out = {r.table_name: r for r in graph.lineage_enrollment(edges, closure, pol).collect()}
    assert out["P"].direction == "BIDIRECTIONAL"


def test_levels_cycles_and_self_reference(spark):
    # R <- C1 <-> C2 (a two-table cycle) <- D (downstream child); S references itself.
    edges = _edges(spark, [("C1", "R"), ("C1", "C2"), ("C2", "C1"), ("D", "C2"), ("S", "S")])
    nodes = spark.createDataFrame([(n, 10) for n in ("R", "C1", "C2", "D", "S")], "table_name string, priority int")
    lv = {r.table_name: r for r in graph.dependency_levels(edges, nodes).collect()}
    assert lv["R"].level == 0 and lv["R"].position == 1
    assert all(lv[n].level is None for n in ("C1", "C2", "D", "S"))
    assert [lv[n].position for n in ("C1", "C2", "D", "S")] == [2, 3, 4, 5]
    comps = graph.dependency_components(edges, nodes)
    fks = spark.createDataFrame(
        [("C1", "R", False), ("C1", "C2", True), ("C2", "C1", True), ("D", "C2", False), ("S", "S", False)],
        "child_table string, parent_table string, deferrable boolean")
    rep = {(r.table_name, r.handling): r for r in
           graph.cycle_report(fks, nodes, graph.dependency_levels(edges, nodes), comps).collect()}
    assert rep[("C1", "BLOCK")].issue_type == "FK_CYCLE_DEFERRABLE"
    assert rep[("D", "BLOCK")].issue_type == "FK_CYCLE_NOT_DEFERRABLE"
    assert rep[("D", "DISABLE_FK")].issue_type == "FK_CYCLE_HANDLED_BY_DISABLE"
    assert rep[("C1", "BLOCK")].excluded and not rep[("C1", "DISABLE_FK")].excluded
    assert rep[("S", "BLOCK")].excluded


def test_closure_depth_limit(spark):
    chain = _edges(spark, [(f"T{i}", f"T{i + 1}") for i in range(6)])
    seeds = spark.createDataFrame([("T0",)], "table_name string")
    assert graph.ancestor_closure(chain, seeds).agg(F.max("depth")).first()[0] == 6
    with pytest.raises(RuntimeError):
        graph.ancestor_closure(chain, seeds, max_rounds=3)


def test_direction_passes_through_a_cycle_of_unconfigured_tables(spark):
    edges = spark.createDataFrame([("X", "C1"), ("C1", "C2"), ("C2", "C1"), ("C2", "P")], "child string, parent string")
    closure = spark.createDataFrame([(t,) for t in ("X", "C1", "C2", "P")], "table_name string")
    policies = spark.createDataFrame([("X", "Y", "A_TO_B")], "table_name string, enabled string, direction string")
    out = graph.lineage_enrollment(edges, closure, policies).collect()
    assert {r.table_name: r.direction for r in out} == {"C1": "A_TO_B", "C2": "A_TO_B", "P": "A_TO_B"}


def test_cycles_are_told_from_what_hangs_on_them(spark):
    # Two cycles with a bridge, one table in two cycles at once, a self reference, and chains before and behind.
    pairs = [("B", "A"), ("A", "C"), ("C", "B"), ("C", "D"), ("D", "E"), ("E", "D"), ("X", "A"), ("E", "Y"), ("Y", "Z"), ("S", "S"),
             ("S", "Y"), ("D", "D"), ("P", "Q"), ("Q", "P"), ("Q", "R"), ("R", "Q"), ("E", "M"), ("M", "P")]
    want = {**dict.fromkeys("ABC", "A"), "D": "D", "E": "D", "S": "S", **dict.fromkeys("PQR", "P")}
    for edges in (pairs, [(p, c) for c, p in reversed(pairs)]):
        got = graph.strongly_connected(_edges(spark, edges)).collect()
        assert len(got) == len(want) and {r.table_name: r.cycle for r in got} == want
    assert graph.strongly_connected(_edges(spark, [("A", "B"), ("B", "C")])).count() == 0


def test_small_checkpoints_keep_no_empty_partitions(spark):
    kept = cut_small(spark.range(100).groupBy(F.col("id") % 50).count())
    assert kept.rdd.getNumPartitions() == 1 and kept.count() == 50
