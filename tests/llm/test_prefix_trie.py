"""The prefix trie against one built in plain Python, on conversations made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from duosync.llm.prefix_trie import numbered_turns, prefix_trie

# The columns beside those of a turn clash with names the operator uses.
SCHEMA = "conv_id long, turn int, role string, text string, depth int, part string"


def table(spark, convs):
    rows = [(c, n, role, text, 7, "x") for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def plain_trie(convs):
    members, below = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        below[node[:-1] if node else None][0] += 1
    for node, who in members.items():
        for d in range(len(node) + 1):
            below[node[:d]][1] += not below[node][0]
            below[node[:d]][2] += (len(who) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), *below[node],
                   hashlib.sha256(",".join(map(str, sorted(c for c in who if len(convs[c]) == len(node)))).encode()).hexdigest())
                  for node, who in members.items())


def rows_of(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.fixture
def many_partitions(spark):
    """Conversations lie across partitions, as they do in large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_shared_openings_copies_and_a_very_long_conversation(spark, many_partitions):
    draw = random.Random(5)
    convs = {c: [(draw.choice("uv"), draw.choice(["a b", "a", ""])) for _ in range(draw.randint(1, 12))] for c in range(150)}
    convs |= {c: [("u", "one  two"), ("v", "three")] for c in range(200, 1500)}
    convs[-3] = [("u", str(n % 5)) for n in range(900)]
    assert rows_of(prefix_trie(table(spark, convs))) == plain_trie(convs)


def test_numbers_run_on_across_partitions(spark, many_partitions):
    turns = numbered_turns(table(spark, {1: [("u", str(n)) for n in range(500)], 2: [("u", "0")]}))
    assert turns.select("part").distinct().count() > 2
    assert all(r["depth"] == int(r["text"]) + 1 for r in turns.collect())


def test_nulls_ties_and_conversations_without_turns(spark):
    rows = [(1, 2, "u", "b", 0, ""), (1, None, None, None, 0, ""), (1, 2, "u", "a", 0, ""), (1, 2, "u", "a", 0, ""), (None, 1, "u", "a", 0, "")]
    convs = {1: [("", ""), ("u", "a"), ("u", "a"), ("u", "b")], 2: []}
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long"))
    assert rows_of(trie) == plain_trie(convs)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
