"""The trie of conversations against one built turn by turn. All chat turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from loanscope.llm.conversation_trie import prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def plain(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = {}
    for node, convs in sorted(members.items(), key=lambda x: -len(x[0])):
        kids = [k for k in rows if len(k) == len(node) + 1 and k[:-1] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        rows[node] = (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(kids), sum(rows[k][5] for k in kids) or 1,
            (len(convs) - 1) * words + sum(rows[k][6] for k in kids), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return set(rows.values())


@pytest.mark.parametrize("tree_weight", [5, 100_000])
def test_equals_a_plain_trie(spark, tree_weight):
    rng = random.Random(1)
    said = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("user", "a b  c\td"), ("system", "x\ny")]
    conversations = {c: tuple(rng.choice(said) for _ in range(rng.randint(1, 7))) for c in range(100, 160)}
    conversations |= {c: conversations[100] for c in range(1, 30)}
    deep = tuple(rng.choice(said) for _ in range(60))
    conversations |= {200: deep, 201: deep[:40], 202: deep[:50] + deep[:3], 7: deep}
    rows = [(c, d if d else None, *turn, 0) for c, turns in conversations.items() for d, turn in enumerate(turns)]
    rows = [(c, d, r or None, t or None, n) for c, d, r, t, n in rows] + [(None, 1, "user", "nobody's", 0)]
    rng.shuffle(rows)
    conversations |= {3000: (), 0: ()}
    everyone = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    result = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), everyone, tree_weight)
    assert result.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(conversations)


def test_repeated_rows_are_turns(spark):
    df = spark.createDataFrame([(1, 1, "user", "again and", 0)] * 3 + [(2, 5, "user", "again and", 0)], SCHEMA)
    assert {tuple(r)[:7] for r in prefix_trie(df).collect()} == {(1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)}


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_centroid_totals_equal_sums_from_below():
    rng = np.random.default_rng(1)
    for shape in (1, 3, 1000):  # chains, narrow and bushy trees
        parent = np.array([-1] + [max(-1, i - 1 - int(rng.integers(0, shape))) for i in range(1, 800)])
        depth = np.zeros(800, np.int64)
        values = rng.integers(0, 9, (800, 2))
        weight, want = rng.integers(1, 5, 800), values.copy()
        for i in range(800):
            depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 1
        for i in range(799, -1, -1):
            if parent[i] >= 0:
                weight[parent[i]] += weight[i]
                want[parent[i]] += want[i]
        mixed = rng.permutation(800)
        place = np.argsort(mixed)
        moved = np.where(parent[mixed] < 0, -1, place[parent[mixed]])
        assert (subtree_totals(moved, depth[mixed], weight[mixed], values[mixed]) == want[mixed]).all()
