"""Operators over a (child, parent) edge DataFrame: closure, enrolment, components,
levels, cycles and run order.

They serve the foreign-key catalog and any other reference graph.  Each is an
iteration of joins to a fixed point; the state is checkpointed every round
so that the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duosync.functions.ranking import global_position
from duosync.session import cut_small

MAX_ROUNDS = 50


def _cut(df: DataFrame) -> DataFrame:
    return cut_small(df)


def edge_pairs(fks: DataFrame) -> DataFrame:
    """Distinct (child, parent) pairs of a constraint DataFrame."""
    return fks.select(F.col("child_table").alias("child"), F.col("parent_table").alias("parent")).distinct()


def ancestor_closure(edges: DataFrame, seeds: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Seeds (``table_name``) and every table reachable by child-to-parent edges,
    with ``depth`` = fewest edges from a seed.  Cycles end the walk; a chain
    deeper than ``max_rounds`` raises.

    One state DataFrame (table, depth) is extended and checkpointed per round.
    """
    e = edges.filter(F.col("child") != F.col("parent")).select("child", "parent")
    visited = _cut(seeds.select("table_name").distinct().withColumn("depth", F.lit(0)))
    for depth in range(1, max_rounds + 2):
        frontier = visited.filter(F.col("depth") == depth - 1)
        nxt = (frontier.join(e, frontier["table_name"] == e["child"])
               .select(F.col("parent").alias("table_name")).distinct()
               .join(visited.select("table_name"), "table_name", "left_anti")
               .withColumn("depth", F.lit(depth)))
        grown = _cut(visited.unionByName(nxt))
        if grown.filter(F.col("depth") == depth).isEmpty():
            break
        if depth > max_rounds:
            raise RuntimeError(f"ancestor chain deeper than {max_rounds} levels")
        visited = grown
    return visited.withColumn("depth", F.col("depth").cast("int"))


def lineage_enrollment(edges: DataFrame, closure: DataFrame, policies: DataFrame) -> DataFrame:
    """Closure tables without an active policy.

    A table with an inactive policy stays disabled (FK_PARENT_DISABLED).  A
    table with none is enrolled (FK_PARENT_ENROLLED) with the one direction
    all its active children share, else BIDIRECTIONAL; children are settled
    before their parents.  When a cycle of unconfigured tables leaves none to
    settle that way, those with an active child take its direction, so that it
    passes through the cycle; without any, the rest become BIDIRECTIONAL.
    """
    active = policies.filter((F.col("enabled") == "Y") & (F.col("direction") != "DISABLED"))
    active_dirs = active.groupBy("table_name").agg(F.first("direction").alias("direction"))
    names = closure.select("table_name").distinct()
    pending = names.join(active_dirs, "table_name", "left_anti")
    with_policy = policies.select("table_name").distinct()
    disabled = pending.join(with_policy, "table_name", "left_semi")
    remaining = _cut(pending.join(with_policy, "table_name", "left_anti"))
    e = (edges.filter(F.col("child") != F.col("parent"))
         .join(names.withColumnRenamed("table_name", "child"), "child", "left_semi"))
    dirs = _cut(active_dirs)
    enrolled = None
    while not remaining.isEmpty():
        waiting = e.join(remaining.withColumnRenamed("table_name", "child"), "child", "left_semi") \
                   .select(F.col("parent").alias("table_name")).distinct()
        ready = remaining.join(waiting, "table_name", "left_anti")
        if ready.isEmpty():
            ready = remaining.join(
                e.join(dirs.withColumnRenamed("table_name", "child"), "child", "left_semi")
                .select(F.col("parent").alias("table_name")), "table_name", "left_semi")
        if ready.isEmpty():
            ready = remaining
        child_dirs = (e.join(ready.withColumnRenamed("table_name", "parent"), "parent", "left_semi")
                      .join(dirs.withColumnRenamed("table_name", "child"), "child")
                      .groupBy("parent").agg(F.collect_set("direction").alias("dirs")))
        new = (ready.join(child_dirs.withColumnRenamed("parent", "table_name"), "table_name", "left")
               .select("table_name",
                       F.when(F.size("dirs") == 1, F.col("dirs")[0]).otherwise(F.lit("BIDIRECTIONAL"))
                       .alias("direction")))
        new = _cut(new)
        enrolled = new if enrolled is None else _cut(enrolled.unionByName(new))
        dirs = _cut(dirs.unionByName(new))
        remaining = _cut(remaining.join(ready, "table_name", "left_anti"))
    out = disabled.select(
        "table_name", F.lit("FK_PARENT_DISABLED").alias("action"), F.lit(None).cast("string").alias("direction"),
        F.lit(None).cast("string").alias("sync_mode"), F.lit(None).cast("string").alias("conflict_strategy"),
        F.lit(None).cast("int").alias("priority"))
    if enrolled is not None:
        out = out.unionByName(enrolled.select(
            "table_name", F.lit("FK_PARENT_ENROLLED").alias("action"), "direction",
            F.lit("INSERT_UPDATE").alias("sync_mode"), F.lit("ERROR_ON_CONFLICT").alias("conflict_strategy"),
            F.lit(100).cast("int").alias("priority")))
    return out


def node_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose child and parent are both nodes."""
    n = nodes.select("table_name")
    return (edges.join(n.withColumnRenamed("table_name", "child"), "child", "left_semi")
            .join(n.withColumnRenamed("table_name", "parent"), "parent", "left_semi"))


def dependency_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Undirected connected components by minimum-label propagation.

    ``nodes`` has ``table_name, priority``.  ``component`` is the smallest
    name of the component; ``mean_priority`` the average priority of its nodes.
    Each round keeps the old label beside the new one, so the change test
    reads the checkpointed state only.
    """
    e = node_edges(edges, nodes)
    und = _cut(e.select(F.col("child").alias("src"), F.col("parent").alias("dst")).unionByName(
        e.select(F.col("parent").alias("src"), F.col("child").alias("dst"))).distinct())
    labels = nodes.select("table_name", F.col("table_name").alias("component")).distinct()
    while True:
        prop = und.join(labels, und["src"] == labels["table_name"]).select(
            F.col("dst").alias("table_name"), F.col("component").alias("offer"))
        best = prop.groupBy("table_name").agg(F.min("offer").alias("offer"))
        new = _cut(labels.join(best, "table_name", "left").select(
            "table_name", F.least("component", F.coalesce("offer", "component")).alias("component"),
            F.col("component").alias("old")))
        labels = new.select("table_name", "component")
        if new.filter(F.col("component") != F.col("old")).isEmpty():
            break
    means = labels.join(nodes.select("table_name", "priority"), "table_name").groupBy("component").agg(
        F.avg("priority").cast("double").alias("mean_priority"))
    return labels.join(means, "component").select("table_name", "component", "mean_priority")


def _least_reaching(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``node, label``: the least label among each node and all that lead to it along ``links`` (``a`` to ``b``)."""
    while True:
        offers = links.join(labels, links["a"] == labels["node"]).groupBy("b").agg(F.min("label").alias("offer"))
        new = _cut(labels.join(offers, labels["node"] == offers["b"], "left").select(
            "node", F.least("label", "offer").alias("label"), F.col("label").alias("old")))
        labels = new.select("node", "label")
        if new.filter(~F.col("label").eqNullSafe(F.col("old"))).isEmpty():
            return labels


def _within_cycles(links: DataFrame) -> DataFrame:
    """``links`` without those that start where none ends or end where none starts, over and over."""
    links, before = _cut(links), -1
    while before != (now := links.count()):
        starts, ends = links.select(F.col("a").alias("b")).distinct(), links.select(F.col("b").alias("a")).distinct()
        links, before = _cut(links.join(starts, "b", "left_semi").join(ends, "a", "left_semi").select("a", "b")), now
    return links


def strongly_connected(edges: DataFrame) -> DataFrame:
    """``table_name, cycle`` of every table that leads back to itself; tables that reach each other share a cycle.

    ``cycle`` is the least of their names.  In each round every table learns the least one that leads
    to it.  Those that lead back to that one without leaving its followers form its cycle, and are
    taken out; so one round finds a cycle in every part of the graph.
    """
    cycles = edges.filter("child = parent").select(F.col("child").alias("node"), F.col("child").alias("cycle")).distinct()
    links = _within_cycles(edges.filter("child <> parent").select(F.col("child").alias("a"), F.col("parent").alias("b")).distinct())
    while not links.isEmpty():
        nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
        least = _least_reaching(links, nodes.withColumn("label", F.col("node")))
        first, second = least.toDF("a", "of_a"), least.toDF("b", "of_b")
        back = _cut(links.join(first, "a").join(second, "b").filter("of_a = of_b").select(F.col("b").alias("a"), F.col("a").alias("b")))
        own = least.select("node", F.when(F.col("node") == F.col("label"), F.col("label")).alias("label"))
        found = _least_reaching(back, own).filter("label IS NOT NULL")
        several = found.groupBy("label").count().filter("count > 1").select("label")
        # A table that refers to itself belongs to the larger cycle it is in.
        larger = found.join(several, "label").select("node", F.col("label").alias("cycle"))
        cycles = _cut(cycles.join(larger, "node", "left_anti").unionByName(larger))
        links = _within_cycles(links.join(found.select(F.col("node").alias("a")), "a", "left_anti")
                               .join(found.select(F.col("node").alias("b")), "b", "left_anti").select("a", "b"))
    return cycles.withColumnRenamed("node", "table_name")


def dependency_levels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Parents-first levels by peeling; a self reference counts as a parent, so cycle
    members and everything downstream of them keep level NULL.  ``position``
    numbers all nodes by level (NULL last), then name.

    One state DataFrame (table, level) is updated and checkpointed per round.
    """
    e = _cut(node_edges(edges, nodes).select("child", "parent").distinct())
    state = nodes.select("table_name").distinct().withColumn("level", F.lit(None).cast("int"))
    level = 0
    while True:
        remaining = state.filter(F.col("level").isNull()).select("table_name")
        blocked = (e.join(remaining.withColumnRenamed("table_name", "parent"), "parent", "left_semi")
                   .select(F.col("child").alias("table_name")).distinct().withColumn("__blocked", F.lit(True)))
        new = _cut(state.join(blocked, "table_name", "left").select(
            "table_name", F.when(F.col("level").isNull() & F.col("__blocked").isNull(), F.lit(level))
            .otherwise(F.col("level")).cast("int").alias("level")))
        state = new
        if new.filter(F.col("level") == level).isEmpty():
            break
        level += 1
    return global_position(state, [F.col("level").asc_nulls_last(), F.col("table_name").asc()], "position")


def cycle_report(fks: DataFrame, nodes: DataFrame, levels: DataFrame, components: DataFrame,
                 handlings=("DISABLE_FK", "BLOCK")) -> DataFrame:
    """Left-over nodes of the peeling, classified per cycle handling.

    A node whose incoming constraints (it is the child, the parent is left
    over too) are all deferrable is FK_CYCLE_DEFERRABLE; otherwise DISABLE_FK
    handles it (WARNING) and BLOCK makes it FK_CYCLE_NOT_DEFERRABLE
    (BLOCKING) and excludes its whole component.
    """
    left = levels.filter(F.col("level").isNull()).select("table_name")
    cons = (fks.select(F.col("child_table").alias("table_name"), F.col("parent_table").alias("parent"),
                       "deferrable")
            .join(left, "table_name", "left_semi")
            .join(left.withColumnRenamed("table_name", "parent"), "parent", "left_semi"))
    per_node = cons.groupBy("table_name").agg(F.bool_and("deferrable").alias("all_deferrable"))
    nodes_c = (left.join(per_node, "table_name", "left")
               .withColumn("all_deferrable", F.coalesce("all_deferrable", F.lit(True)))
               .join(components.select("table_name", "component"), "table_name", "left"))
    comp_blocked = nodes_c.groupBy("component").agg(F.bool_or(~F.col("all_deferrable")).alias("comp_blocking"))
    nodes_c = nodes_c.join(comp_blocked, "component", "left")
    rows = []
    for h in handlings:
        issue = (F.when(F.col("all_deferrable"), F.lit("FK_CYCLE_DEFERRABLE"))
                 .otherwise(F.lit("FK_CYCLE_HANDLED_BY_DISABLE" if h == "DISABLE_FK" else "FK_CYCLE_NOT_DEFERRABLE")))
        sev = F.when(F.col("all_deferrable") | F.lit(h == "DISABLE_FK"), F.lit("WARNING")).otherwise(F.lit("BLOCKING"))
        excluded = F.lit(h == "BLOCK") & F.coalesce(F.col("comp_blocking"), F.lit(False))
        rows.append(nodes_c.select("table_name", F.lit(h).alias("handling"), issue.alias("issue_type"),
                                   sev.alias("severity"), excluded.alias("excluded")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def run_order(components: DataFrame, levels: DataFrame) -> DataFrame:
    """Run slot of every node: components by mean priority then name, and inside a
    component by level (NULL last) then name."""
    comps = components.select("component", "mean_priority").distinct()
    ranked = global_position(comps, [F.col("mean_priority").asc(), F.col("component").asc()], "cluster_rank")
    j = components.select("table_name", "component").join(levels.select("table_name", "level"), "table_name")
    pos = global_position(j, [F.col("component").asc(), F.col("level").asc_nulls_last(),
                              F.col("table_name").asc()], "__pos")
    first = pos.groupBy("component").agg(F.min("__pos").alias("__first"))
    return (pos.join(first, "component").join(ranked.select("component", "cluster_rank"), "component")
            .select("table_name", "component", "cluster_rank",
                    (F.col("__pos") - F.col("__first") + 1).cast("int").alias("order_in_cluster"),
                    "level"))
