"""Divides documents into shards of near equal size by a k-d tree over their metadata.

Each node of the tree is split at a weighted median along the metadata dimension
that is widest there, until every leaf holds one shard's share of the bytes. All
nodes of a level are split together. The medians come from histograms that Spark
sums over the rows and that narrow by a factor of 1,024 a step, so the driver
sees a bounded number of sums and never a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.common import documents, numbered, stored

_BINS = 1024
_VALUE_BITS, _TIE_BITS = 20, 40


def _medians(rows: DataFrame, spans: dict[int, tuple[str, float]], tolerance: float) -> dict[int, int]:
    """For each node, the key of its dimension below which a given number of bytes lies."""
    low = dict.fromkeys(spans, 0)
    width = dict.fromkeys(spans, 1 << (_VALUE_BITS + _TIE_BITS))
    below = dict.fromkeys(spans, 0)
    cut: dict[int, int] = {}
    while len(cut) < len(spans):
        pick = lambda values: F.element_at(F.create_map(*[F.lit(x) for n, v in values.items() if n not in cut for x in (n, v)]), F.col("node"))
        key = F.coalesce(*[F.when(F.col("node").isin([n for n, (d, _) in spans.items() if d == name]), F.col(name)) for name in {d for d, _ in spans.values()}])
        part = rows.filter(F.col("node").isin([n for n in spans if n not in cut])).select("node", "size", key.alias("key"), pick(low).alias("low"), pick(width).alias("width"))
        inside = part.filter("key >= low and key < low + width")
        sums: dict[int, dict[int, int]] = {}
        for row in inside.groupBy("node", F.expr(f"(key - low) div (width div {_BINS})").alias("bin")).agg(F.sum("size").alias("size")).collect():
            sums.setdefault(row["node"], {})[row["bin"]] = row["size"]
        for node, (_, wanted) in spans.items():
            if node in cut:
                continue
            step = width[node] // _BINS
            for number, size in sorted(sums.get(node, {}).items()):
                if below[node] + size > wanted:
                    break
                below[node] += size
            else:
                cut[node] = low[node] + width[node]
                continue
            low[node] += number * step
            width[node] = step
            if step < _BINS or size <= tolerance:
                cut[node] = low[node]
    return cut


def kd_tree_shards(docs: DataFrame, dimensions: list[str], shards: int, overhead: int = 16) -> DataFrame:
    """Give every document a shard so that the shards' sizes are near equal.

    Takes doc_id, text and the ``dimensions`` columns, of any type: numbers are
    used by value, other columns by a hash that keeps equal values together. Nulls
    come first. A document's size is its UTF-8 length (null text: none) plus
    ``overhead``. Every row gets a place, repeated rows too; rows that are equal in
    the split dimension are divided by a hash of their row number, so a frequent
    value may span shards. Returns doc_id, size, text_crc32, shard and slot (gapless
    from 0 in each shard).
    """
    numbers = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    kinds = dict(docs.dtypes)
    values = [(F.col(c) if kinds[c] in numbers else F.xxhash64(c)).cast("double").alias(f"d{i}") for i, c in enumerate(dimensions)]
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *values, F.monotonically_increasing_id().alias("row"))
    rows = stored(rows.withColumn("part", F.spark_partition_id()), "sharding-rows")
    names = [f"d{i}" for i in range(len(dimensions))]

    limits = rows.agg(F.sum("size").alias("total"), *[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)]).first()
    tie = F.pmod(F.xxhash64("row"), F.lit(1 << _TIE_BITS))
    scaled = []
    for c in names:
        low, high = limits[f"min_{c}"] or 0.0, limits[f"max_{c}"] or 0.0
        share = (F.coalesce(F.col(c), F.lit(low)) - low) / ((high - low) or 1.0)
        scaled.append((F.floor(share * ((1 << _VALUE_BITS) - 1)) * (1 << _TIE_BITS) + tie).cast("long").alias(c))
    keyed = stored(rows.select("doc_id", "size", "text_crc32", "part", *scaled, F.lit(0).alias("node")), "sharding-keys")

    leaves = {0: (0, shards)}  # node: first shard and number of shards below it
    node = F.lit(0)
    tolerance = (limits["total"] or 0) / shards / 2000
    while any(n > 1 for _, n in leaves.values()):
        level = keyed.withColumn("node", node)
        open_nodes = [k for k, (_, n) in leaves.items() if n > 1]
        wide = level.filter(F.col("node").isin(open_nodes)).groupBy("node").agg(F.sum("size").alias("size"), *[F.stddev_pop(F.col(c) / float(1 << (_VALUE_BITS + _TIE_BITS))).alias(c) for c in names])
        spans = {}
        for row in wide.collect():
            share = (leaves[row["node"]][1] // 2) / leaves[row["node"]][1]
            spans[row["node"]] = (max(names, key=lambda c: row[c] or 0.0), row["size"] * share)
        for k in open_nodes:
            spans.setdefault(k, (names[0], 0.0))
        cuts = _medians(level, spans, tolerance)
        grown, side = {k: v for k, v in leaves.items() if v[1] == 1}, None
        for k in open_nodes:
            first, n = leaves[k]
            left, right = 2 * k + 1, 2 * k + 2
            grown[left], grown[right] = (first, n // 2), (first + n // 2, n - n // 2)
            goes = F.when(F.col(spans[k][0]) < cuts[k], left).otherwise(right)
            side = F.when(F.col("node") == k, goes) if side is None else side.when(F.col("node") == k, goes)
        keyed = stored(level.withColumn("node", side.otherwise(F.col("node"))), "sharding-level")
        leaves, node = grown, F.col("node")
    shard = F.element_at(F.create_map(*[F.lit(x) for k, (first, _) in leaves.items() for x in (k, first)]), F.col("node"))
    placed = numbered(keyed.withColumn("shard", shard), "shard", ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("position").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, split by length, language and source."""
    docs = documents(spark, data_dir)
    shards = kd_tree_shards(docs, ["n_chars", "lang", "source"], 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
