"""Merges conversations that begin alike into a trie of shared turns.

A node stands for the first d turns of all conversations that begin with them.
Training on the trie instead of the conversations reads every shared turn once.

A node is known by a hash of its turns, and so is its parent. What counts the whole
subtree of a node (leaves, tokens saved) is added up by centroid decomposition of
the parent edges, as a conversation may be very long and its trie very deep:

* each tree is cut at its centroid, the deepest node with over half of the weight
  below it, so what remains above and below weighs at most half as much;
* the total of the cut branch goes to every node on the way from the centroid to
  the top, and the parts are decomposed in turn.

The weight of a node is the number of turns in it and below, counted in every
conversation. A node's members give it directly. Trees above a size
are cut by Spark joins, all of them at once in each step; when the parts have
become small, tasks take many at a time and go on alike in arrays.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.common import stored
from loanscope.operators.ordering import positions_within

WORDS = r"[^\x20\x09-\x0D]+"
#: Turns of a conversation, and conversation ids of a node, that are taken together.
BLOCK = 1_000
#: Weight up to which a tree is decomposed within one task.
TREE_WEIGHT = 200_000


def prefix_rows(turns: DataFrame) -> DataFrame:
    """One row for every conversation and depth, with the hashes of the turns up to there.

    Returns conv_id, depth, a and b (hash of the first ``depth`` turns), parent_a and
    parent_b, tree_a and tree_b (hash of the first turn), words (in the last turn),
    length (turns of the conversation). A hash is the exclusive or of its turns'
    hashes with their places, so long conversations are hashed in blocks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("two"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words")
    )
    placed = positions_within(slim, ["conv_id"], ["turn", "one", "two"], out="depth")
    placed = placed.select(
        "conv_id", "depth", "words", F.xxhash64("depth", "one", "two").alias("one"), F.xxhash64("two", "one", "depth").alias("two"), F.expr(f"depth div {BLOCK}").alias("block")
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conv_id", "block").agg(
        F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.max("depth").alias("last"), F.min(F.when(F.col("depth") == 1, F.struct("one", "two"))).alias("first")
    )
    blocks = blocks.select(
        "conv_id", "block",
        F.coalesce(F.bit_xor("one").over(before), F.lit(0)).alias("one_before"), F.coalesce(F.bit_xor("two").over(before), F.lit(0)).alias("two_before"),
        F.max("last").over(whole).alias("length"), F.max("first").over(whole).alias("first"),
    )
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.withColumns({"a": F.bit_xor("one").over(within), "b": F.bit_xor("two").over(within)}).join(blocks, ["conv_id", "block"])
    rows = rows.withColumns({"a": F.col("a").bitwiseXOR(F.col("one_before")), "b": F.col("b").bitwiseXOR(F.col("two_before"))})
    return rows.select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("one")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("two")).alias("parent_b"),
        F.col("first.one").alias("tree_a"), F.col("first.two").alias("tree_b"), "words", "length",
    )


def _cut_large_trees(nodes: DataFrame, prefixes: DataFrame, most: int) -> DataFrame:
    """Cut trees above weight ``most`` at their centroids until none is left.

    Totals of the branches cut off are added to ``leaves_below`` and ``saved_below``.
    The ancestor of a node at some depth is found in the prefixes of its conversation.
    """
    while True:
        heads = nodes.where((F.col("a") == F.col("tree_a")) & (F.col("b") == F.col("tree_b")) & (F.col("weight") > most) & (F.col("weight") > F.col("n_convs")))
        heads = heads.select("tree_a", "tree_b", F.col("weight").alias("whole"))
        if heads.isEmpty():
            return nodes
        upper_half = nodes.join(heads, ["tree_a", "tree_b"]).where(2 * F.col("weight") > F.col("whole"))  # one path from the top
        cuts = upper_half.groupBy("tree_a", "tree_b").agg(F.max_by(F.struct("conv_id", "depth", "a", "b", "weight"), "depth").alias("cut"))
        below_cut = prefixes.select(
            F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("parent_a").alias("_parent_a"), F.col("parent_b").alias("_parent_b")
        )
        marked = nodes.join(cuts, ["tree_a", "tree_b"], "left").join(
            below_cut, (F.col("conv_id") == F.col("_conv")) & (F.col("_depth") == F.col("cut.depth") + 1) & (F.col("depth") >= F.col("_depth")), "left"
        )
        is_cut = F.coalesce((F.col("a") == F.col("cut.a")) & (F.col("b") == F.col("cut.b")), F.lit(False))
        is_below = F.coalesce((F.col("_parent_a") == F.col("cut.a")) & (F.col("_parent_b") == F.col("cut.b")), F.lit(False))
        marked = stored(marked.withColumns({"is_cut": is_cut, "is_below": is_below}).drop("_conv", "_depth", "_parent_a", "_parent_b"), "trie-cut")

        totals = marked.where("is_cut OR is_below").groupBy("tree_a", "tree_b").agg(F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        way_up = cuts.join(prefixes.select("conv_id", "depth", "a", "b"), (F.col("cut.conv_id") == F.col("conv_id")) & (F.col("depth") <= F.col("cut.depth")))
        way_up = way_up.select("tree_a", "tree_b", "a", "b", F.col("cut.weight").alias("less")).join(totals, ["tree_a", "tree_b"])
        added = marked.join(way_up, ["tree_a", "tree_b", "a", "b"], "left")

        def now(column: str, when_cut, when_below) -> Column:
            return F.when(F.col("is_cut"), when_cut).when(F.col("is_below"), when_below).otherwise(F.col(column)).alias(column)

        nodes = stored(
            added.select(
                "conv_id", "depth", "a", "b", "parent_a", "parent_b", "n_convs",
                now("tree_a", F.col("a"), F.col("_a")), now("tree_b", F.col("b"), F.col("_b")),
                F.when(F.col("is_cut"), F.col("n_convs")).otherwise(F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight"),
                now("leaf", F.lit(0), F.col("leaf")), now("saved", F.lit(0), F.col("saved")),  # the centroid's own are in its total
                (F.col("leaves_below") + F.coalesce("more_leaves", F.lit(0))).alias("leaves_below"),
                (F.col("saved_below") + F.coalesce("more_saved", F.lit(0))).alias("saved_below"),
            ),
            "trie-nodes",
        )


def _levels(depth: np.ndarray) -> list[np.ndarray]:
    """Nodes of equal depth, from the top down."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


def _starts(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A place for every node such that its subtree fills ``[start, start + weight)``."""
    order = np.lexsort((np.arange(len(parent)), parent))
    sums = np.cumsum(weight[order]) - weight[order]
    first = np.concatenate(([True], parent[order][1:] != parent[order][:-1]))
    start = np.zeros(len(parent), np.int64)
    start[order] = sums - np.where(parent[order] < 0, 0, np.maximum.accumulate(np.where(first, sums, 0)))
    for level in _levels(depth):
        inner = level[parent[level] >= 0]
        start[inner] += start[parent[inner]] + 1
    return start


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row a node) over every node's subtree, by centroid decomposition of a forest.

    ``parent`` is -1 at the top of a tree. ``weight`` holds sums over subtrees of
    any positive numbers.
    """
    totals = np.zeros_like(values)
    start = _starts(parent, depth, weight)
    end = start + weight
    weight = weight.copy()
    top = np.arange(len(parent))
    nodes = np.argsort(depth, kind="stable")
    for level in _levels(depth):
        inner = level[parent[level] >= 0]
        top[inner] = top[parent[inner]]
    while len(nodes):
        tree = top[nodes]
        centroid = np.full(len(parent), -1)
        heavy = nodes[2 * weight[nodes] > weight[tree]]
        centroid[top[heavy]] = heavy  # in order of depth, so the deepest one stays
        cut = centroid[tree]
        below = (start[nodes] >= start[cut]) & (start[nodes] < end[cut])
        above = (start[nodes] <= start[cut]) & (start[cut] < end[nodes])
        left = nodes != cut
        branch = np.zeros_like(values)
        np.add.at(branch, cut[below], values[nodes[below]])
        totals[nodes[above]] += branch[cut[above]]
        higher = above & left
        weight[nodes[higher]] -= weight[cut[higher]]

        # Every child of a centroid is the top of a new tree. The children of one fill
        # separate ranges, so a node belongs to the last one that starts before it.
        under = nodes[below & left]
        if len(under):
            key = np.unique(top[under], return_inverse=True)[1] * int(end.max()) + start[under]
            is_kid = parent[under] == centroid[top[under]]
            order = np.argsort(key[is_kid])
            top[under] = under[is_kid][order][np.searchsorted(key[is_kid][order], key, side="right") - 1]
        nodes = nodes[left]
    return totals


def _add_up_small_trees(nodes: DataFrame, weight: int, most: int) -> DataFrame:
    """Subtree sums of leaves and tokens saved: a, b, n_leaves, saved_tokens. Each task takes trees of about ``most`` weight."""

    def add(table: pa.Table) -> pa.Table:
        t = table.to_pandas()
        keys = pd.MultiIndex.from_arrays([t["a"], t["b"]])
        is_top = ((t["a"] == t["tree_a"]) & (t["b"] == t["tree_b"])).to_numpy()
        parent = keys.get_indexer(pd.MultiIndex.from_arrays([t["parent_a"], t["parent_b"]]))
        parent[is_top] = -1
        sums = subtree_totals(parent, t["depth"].to_numpy(), t["weight"].to_numpy(), t[["leaf", "saved"]].to_numpy())
        return pa.table({"a": table["a"], "b": table["b"], "n_leaves": sums[:, 0] + t["leaves_below"].to_numpy(), "saved_tokens": sums[:, 1] + t["saved_below"].to_numpy()})

    groups = F.pmod(F.xxhash64("tree_a", "tree_b"), F.lit(max(1, -(-weight // most))))
    return nodes.withColumn("trees", groups).groupBy("trees").applyInArrow(add, "a long, b long, n_leaves long, saved_tokens long")


def _hash_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in each group of a and b, ascending and joined by commas: a, b, ends_sha256.

    Ids are joined in blocks; the blocks of a group then pass one by one, so none is held whole.
    """
    blocks = ends.groupBy("a", "b", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    blocks = blocks.select("a", "b", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        group, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == group:
                    state.update(b",")
                else:
                    if group:
                        done.append((*group, state.hexdigest()))
                    group, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d)) for d in done], schema)
        if group:
            yield pa.RecordBatch.from_pylist([{"a": group[0], "b": group[1], "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(digest, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_weight: int = TREE_WEIGHT) -> DataFrame:
    """The trie of shared beginnings of conversations, one row per node.

    ``turns`` holds conv_id (a whole number), turn, role and text. Turns are ordered
    by ``turn``, nulls first; a null role or text is empty; repeated rows are turns
    of their own, and turns with an equal number follow each other in an order that
    depends on their role and text alone. Turns without a conv_id are left out.
    ``conversations`` (conv_id) may name more conversations, such as those without turns.

    Returns conv_id (smallest member), depth, parent_conv_id (null at the root),
    n_convs (members), n_children, n_leaves (of the subtree), saved_tokens (words
    that need not be read again, in the subtree) and ends_sha256 (hash of the ids
    of the conversations that end here). No conversations give no rows. Trees above
    ``tree_weight`` turns are divided over tasks.
    """
    prefixes = stored(prefix_rows(turns), "trie-prefixes")
    everyone = prefixes.where("depth = 1").select("conv_id")
    turnless = everyone.limit(0)
    if conversations is not None:
        turnless = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(everyone, "conv_id", "left_anti")
        everyone = everyone.unionByName(turnless)
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs")).first()

    node = ["depth", "a", "b"]
    nodes = stored(
        prefixes.groupBy(*node).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
            *(F.min(c).alias(c) for c in ("parent_a", "parent_b", "tree_a", "tree_b", "words")),
        ),
        "trie-all-nodes",
    )
    children = nodes.where("depth > 1").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left").fillna(0, ["n_children"])
    nodes = stored(nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(root["conv_id"]))), "trie-edges")

    weighed = nodes.select(
        "conv_id", "a", "b", "depth", "parent_a", "parent_b", "tree_a", "tree_b", "n_convs", "weight",
        (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
        F.lit(0).cast("long").alias("leaves_below"), F.lit(0).cast("long").alias("saved_below"),
    )
    total = nodes.where("depth = 1").agg(F.sum("weight")).first()[0] or 0
    sums = _add_up_small_trees(_cut_large_trees(weighed, prefixes, tree_weight), total, tree_weight)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    full = stored(nodes.join(sums, ["a", "b"]).select("a", "b", *columns), "trie-sums")
    tops = full.where("depth = 1").agg(F.count(F.lit(1)).alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).first()
    rows = [(0, 0, root["conv_id"], 0, None, root["n_convs"], tops["n"], tops["leaves"] or 1, tops["saved"] or 0)] if root["n_convs"] else []
    full = full.unionByName(turns.sparkSession.createDataFrame(rows, full.schema))

    ends = prefixes.where("depth = length").select("a", "b", "conv_id").unionByName(turnless.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id"))
    return full.join(_hash_members(ends), ["a", "b"], "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
