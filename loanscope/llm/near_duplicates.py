"""Groups near-duplicate documents by MinHash.

Every document's set of word shingles gets many minima under universal hash
functions. Minima are banded; documents that share a band are compared by
signature and then on their full sets, and linked documents are gathered into
components by alternating large-star and small-star steps.

Copies with equal sets are folded into one representative first. In a band value
shared by many, the most typical member is compared with all others, which joins
most of a group of copies at one comparison per member. Members that are still in
different components are then compared by signature in blocks of bounded size, and
those with likely partners on their full sets in the same blocks. A block returns only
links that join components, fewer than it has members, so no link is given up and
the number of rows stays in proportion to the documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.llm.common import documents, stored
from loanscope.llm.words import Words, mix, slices, windows

_RANDOM = np.random.Generator(np.random.PCG64(11))
_FACTORS = _RANDOM.integers(0, 2**31, 1024, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, 1024, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and where each text's set begins.

    A text with fewer words than ``size`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words = Words(texts)
    hashes = windows(words.hashes, size)
    room = np.maximum(words.counts - size + 1, 0)
    starts = np.repeat(words.first[:-1] - np.concatenate(([0], np.cumsum(room)[:-1])), room) + np.arange(room.sum())
    owner = np.repeat(np.arange(len(texts)), room)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [windows(words.hashes[words.first[i] : words.first[i + 1]], words.counts[i])[0] for i in short]
    hashes = np.concatenate((hashes[starts], np.array(whole, np.uint64)))
    owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def _minima(hashes: np.ndarray, count: int) -> np.ndarray:
    """Minima of a set under ``count`` multiply-shift hash functions, in blocks of bounded memory."""
    low = np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), 512):
        block = (hashes[at : at + 512] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, (block[:, None] * _FACTORS[:count] + _SHIFTS[:count]).min(0), out=low)
    return low


def signatures(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Each row's shingle set in short: its size, a hash of the set, one byte of each minimum, and the band hashes."""
    spread = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)

    def sign(batches):
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                hashes, first = shingle_sets(texts, shingle)
                totals, marks, values = [], [], []
                for i in range(len(texts)):
                    own = hashes[first[i] : first[i + 1]]
                    if not len(own):
                        totals.append(None), marks.append(None), values.append(None)
                        continue
                    low = _minima(own, bands * rows)
                    totals.append(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64).view(np.int64))
                    marks.append((low & np.uint32(255)).astype(np.uint8).tobytes())
                    values.append(mix((low.reshape(bands, rows) * spread).sum(1, dtype=np.uint64)).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        batch.column("text_hash").slice(at, len(texts)),
                        pa.array(np.diff(first)),
                        pa.array(totals, pa.int64()),
                        pa.array(marks, pa.binary()),
                        pa.array(values, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "node", "signature", "bands"],
                )

    rows_in = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows_in.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, node long, signature binary, bands array<long>")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b): columns node, root.

    Alternates large-star and small-star until nothing changes. Each step joins
    nodes with the minimum of their neighbours, an aggregate, so a node with very
    many neighbours is never gathered whole.
    """

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if large else pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        moved = both.join(low, both["a"] == low["node"])
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if large else moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("node", "low"))
        return moved.filter("a != b").distinct()

    pairs = stored(edges.select("a", "b").filter("a != b").distinct(), "components")
    seen = None
    while True:
        pairs = stored(star(star(pairs, True), False), "components")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        seen = state


def _least_rate(percent: int, minima: int) -> float:
    """Share of equal minima below which two sets are surely less alike: 4.5 standard errors under the threshold."""
    rate = percent / 100
    return rate - 4.5 * (rate * (1 - rate) / minima) ** 0.5


def _alike(percent: int):
    """Signature verification of one pair a row."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        same = [np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) for a, b in zip(left, right)]
        return pd.Series(np.array(same) >= _least_rate(percent, len(left.iloc[0]) if len(left) else 1))

    return alike


#: What names a pair of blocks of one band value.
_BLOCKS = ["band", "value", "low", "high"]


def _likely_partners(open_members: DataFrame, percent: int, block: int = 2000, block_shingles: int = 4_000_000) -> DataFrame:
    """Members of a band value whose signature matches that of a member with another root.

    ``open_members`` has band, value, node, root, size (its shingles), signature and
    bands (the node's values of all bands). Large band values are cut into blocks, also
    where texts are very long, and each pair of blocks is one group. Returns per group its members with likely partners: node,
    root and ``partners``, each pair held by one of the two. A pair that shares several
    bands is given for the first of them only.
    """

    def compare(table: pa.Table) -> pa.Table:
        nodes, roots, own = (table[c].to_numpy() for c in ("node", "root", "own"))
        low, high, band = table["low"][0].as_py(), table["high"][0].as_py(), table["band"][0].as_py()
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(nodes), -1)
        values = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        partners, met = {}, set()
        for i in left:
            others = right[(roots[right] != roots[i]) & ((low != high) | (nodes[right] > nodes[i]))]
            if not len(others):
                continue
            near = others[(marks[others] == marks[i]).mean(1) >= _least_rate(percent, marks.shape[1])]
            near = near[(values[near] == values[i]).argmax(1) == band]
            if len(near):
                partners[i] = nodes[near]
                met.update((i, *near))
        found = np.array(sorted(met), np.int64)
        lists = pa.array([partners.get(i, ()) for i in found], pa.list_(pa.int64()))
        return pa.table([*(table[c].combine_chunks().take(pa.array(found)) for c in (*_BLOCKS, "node", "root")), lists], [*_BLOCKS, "node", "root", "partners"])

    blocks = open_members.groupBy("band", "value").agg(F.ceil(F.count(F.lit(1)) / block + F.sum("size") / block_shingles).cast("int").alias("blocks"))
    dealt = open_members.join(blocks, ["band", "value"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    groups = dealt.select(*_BLOCKS, "own", "node", "root", "signature", "bands").groupBy(*_BLOCKS)
    return groups.applyInArrow(compare, "band int, value long, low int, high int, node long, root long, partners array<long>")


def _joining_links(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Exact comparison within groups of :func:`_likely_partners` (with ``text``): links (a, b) that join components.

    Partners that other links of the group have joined already need no comparison.
    """

    def compare(table: pa.Table) -> pa.Table:
        nodes, root = table["node"].to_pylist(), dict(zip(table["node"].to_pylist(), table["root"].to_pylist()))
        texts = dict(zip(nodes, table["text"]))
        sets: dict[int, np.ndarray] = {}
        above: dict[int, int] = {}

        def top(x: int) -> int:
            while x in above:
                above[x] = above.get(above[x], above[x])
                x = above[x]
            return x

        def of(node: int) -> np.ndarray:
            if node not in sets:
                sets[node] = shingle_sets(pa.array([texts[node].as_py()]), shingle)[0]
            return sets[node]

        links = []
        for a, partners in zip(nodes, table["partners"].to_pylist()):
            for b in partners:
                here, there = top(root[a]), top(root[b])
                if here == there:
                    continue
                x, y = of(a), of(b)
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    above[here] = there
                    links.append((min(a, b), max(a, b)))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return members.groupBy(*_BLOCKS).applyInArrow(compare, "a long, b long")


def _confirmed(shingle: int, percent: int):
    """Exact comparison of the full shingle sets of two texts."""

    @F.pandas_udf("boolean")
    def confirmed(left: pd.Series, right: pd.Series) -> pd.Series:
        out, last = np.zeros(len(left), bool), None
        for i, (a, b) in enumerate(zip(left, right)):
            if last is None or a != last[0]:
                last = a, shingle_sets(pa.array([a]), shingle)[0]
            x, y = last[1], shingle_sets(pa.array([b]), shingle)[0]
            common = len(np.intersect1d(x, y, assume_unique=True))
            out[i] = 100 * common >= percent * (len(x) + len(y) - common)
        return pd.Series(out)

    return confirmed


def _with(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = 50, rows: int = 7) -> DataFrame:
    """Component of near-duplicates of each document.

    Takes doc_id (integer) and text; other columns are ignored. Two documents are
    linked if their sets of lower-cased word shingles are at least ``percent``
    percent alike (Jaccard). With the default bands a pair right at 80 percent is
    missed with a chance below one in 100,000, more similar ones more rarely.

    Returns one row per input row, repeated rows too: doc_id, n_shingles,
    component_id (smallest doc_id reachable over links) and kept (doc_id is
    component_id). Texts that are null or without words are linked with nothing.
    A null doc_id has a null component unless its text has copies, and is kept.
    """
    signed = stored(signatures(docs, shingle, bands, rows), "near-duplicate-signatures")
    heads = (
        signed.filter("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("head"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    )
    heads = stored(heads, "near-duplicate-heads")

    members = heads.select("node", F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count(F.lit(1)).alias("sharing")).filter("sharing > 1")
    members = members.join(shared, ["band", "value"])
    typical = members.groupBy("node").agg(F.sum(F.log2("sharing")).alias("typical"))
    waiting = stored(members.join(typical, "node").select("band", "value", "node", "typical"), "near-duplicate-bands")
    wanted = waiting.select("node").distinct().join(heads.select("node", "head.*", "signature"), "node")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    nodes = wanted.join(texts, wanted["doc_id"].eqNullSafe(texts["doc_id"]) & (wanted["text_hash"] == texts["text_hash"]))
    nodes = stored(nodes.select("node", "signature", "text").dropDuplicates(["node"]), "near-duplicate-nodes")

    confirmed = _confirmed(shingle, percent)("text_a", "text_b")
    pivots = waiting.groupBy("band", "value").agg(F.max_by("node", F.struct("typical", "node")).alias("pivot"))
    pairs = waiting.join(pivots, ["band", "value"]).filter("node != pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    likely = _with(pairs, nodes, "signature").filter(_alike(percent)("signature_a", "signature_b")).select("a", "b")
    links = stored(_with(likely, nodes, "text").filter(confirmed).select("a", "b"), "near-duplicate-links")

    state = waiting.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = state.groupBy("band", "value").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count(F.lit(1)).alias("members"))
    split = split.filter("least < most and members > 2").select("band", "value")  # two members have met already
    state = state.join(split, ["band", "value"]).join(heads.select("node", "size", "signature", "bands"), "node")
    likely = stored(_likely_partners(state, percent), "near-duplicate-partners")
    more = stored(_joining_links(likely.join(nodes.select("node", "text"), "node"), shingle, percent), "near-duplicate-links")
    roots = components(links.union(more))

    groups = heads.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(least, "root").select("node", "component_id")
    out = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def deduplicate(docs: DataFrame, **settings) -> DataFrame:
    """The documents with one of each group of near-duplicates, the one with the smallest doc_id.

    Repeated rows of that document and rows with a null doc_id stay.
    """
    dropped = near_duplicate_groups(docs, **settings).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir), shingle=4)
