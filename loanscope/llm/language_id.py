"""Identifies the language of texts by sparse multinomial logistic regression.

Features are character n-grams (byte pairs to quadruples of the lower-cased
text), hashed into a fixed number of buckets and weighted by TF-IDF. Document
frequencies are counted over all training texts in Spark. The model learns with
follow-the-regularised-leader updates under elastic-net penalties on a bounded
sample of labelled texts, and one temperature, fitted on texts held back from
that sample, calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.llm.common import documents, id_remainder
from loanscope.llm.words import Words, slices

BUCKETS = 1 << 16


def _buckets(words: Words) -> Iterator[np.ndarray]:
    """Bucket of the n-gram that begins at each byte, for 2, 3 and 4 bytes; texts border on zeros."""
    data = np.concatenate((words.bytes, np.zeros(4, np.uint8))).astype(np.uint32)
    n = len(words.bytes)
    gram = data[:n]
    for size in (1, 2, 3):
        gram = gram * np.uint32(0x01000193) + data[size : size + n] + np.uint32(size << 8)
        yield (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each bucket, over all of ``docs``, and the number of texts."""

    def count(batches):
        total, texts_seen = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                words = Words(texts)
                grams = list(_buckets(words))
                for i in range(len(texts)):
                    seen = np.zeros(BUCKETS, bool)
                    for gram in grams:
                        seen[gram[words.offsets[i] : words.offsets[i + 1]]] = True
                    total += seen
                texts_seen += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(BUCKETS), -1)), pa.array(np.append(total, texts_seen))], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(BUCKETS + 1, np.int64)
    table[sums["bucket"]] = sums["n"]  # at most one row per bucket
    return table[:-1], int(table[-1])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, kinds: int, l1: float, l2: float, rate: float = 0.5, epochs: int = 3) -> np.ndarray:
    """Sparse weights (buckets by classes) from (bucket, value) rows by follow-the-regularised-leader."""
    z, n, weights = (np.zeros((BUCKETS, kinds)) for _ in range(3))
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            own_z, own_n = z[at], n[at]
            w = np.where(np.abs(own_z) > l1, -(own_z - np.sign(own_z) * l1) / ((1 + np.sqrt(own_n)) / rate + l2), 0)
            scores = value @ w
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[labels[i]] -= 1
            gradient = value[:, None] * p
            grown = own_n + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(own_n)) / rate * w
            n[at] = grown
    np.copyto(weights, np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0))
    return weights


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-back scores."""

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(1)) - s[np.arange(len(s)), labels]))

    return min(np.geomspace(0.05, 20, 60), key=loss) if len(labels) else 1.0


def _examples(usable: DataFrame, most: int) -> pd.DataFrame:
    """About ``most`` labelled texts, shared evenly among the labels and at least one of each: text, label, place (from 1 in its label)."""
    drawn = usable.withColumn("draw", F.xxhash64("doc_id", "text"))
    sizes = drawn.groupBy("label").agg(F.approx_count_distinct("draw").alias("size")).persist()
    counts = np.array([r["size"] for r in sizes.select("size").collect()])
    quota = max(1, int(np.searchsorted([np.minimum(counts, q).sum() for q in range(1, most + 1)], most, "right")))
    # A share drawn by hash, with room to spare, keeps the ranking of a frequent label small.
    share = F.pmod("draw", F.lit(1 << 31)) / F.lit(1 << 31) * F.col("size") < 1.5 * quota + 50
    drawn = drawn.join(F.broadcast(sizes), "label").filter(share).select("label", "draw", "text").distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    chosen = drawn.withColumn("place", place).filter(F.col("place") <= quota).select("text", "label", "place").toPandas()
    sizes.unpersist()
    return chosen.sort_values(["place", "label"], ignore_index=True)


def identify_languages(docs: DataFrame, train: Column, label: str = "lang", train_rows: int = 4000, l1: float = 0.02, l2: float = 0.1) -> DataFrame:
    """Predict the language of every text: doc_id, learnt, lang_pred and score.

    Takes doc_id, text and the ``label`` column, which is read only where ``train``
    holds and it is not null. Weights come from about ``train_rows`` such texts,
    some of every label (every fifth of a label sets the temperature), document frequencies from all.
    Every row gets a result. Texts that are null or have no letter are ``und`` with
    score 0, and so is everything when there is nothing to learn from.
    """
    rows = docs.select("doc_id", "text", F.col(label).alias("label"), F.coalesce(train, F.lit(False)).alias("learnt"))
    usable = rows.filter("learnt and label is not null and text is not null")
    frequency, seen = _frequencies(usable)
    inverse = np.log((1 + seen) / (1 + frequency)) + 1
    sample = _examples(usable, train_rows)
    kinds = sorted(sample["label"].unique())
    table = np.zeros((BUCKETS, max(len(kinds), 1)))
    if kinds:
        labels = np.searchsorted(kinds, sample["label"].to_numpy())
        vectors = []
        for text in sample["text"]:
            at, count = np.unique(np.concatenate(list(_buckets(Words(pa.array([text]))))), return_counts=True)
            vectors.append((at, count * inverse[at] / max(count.sum(), 1) * 10))
        held = sample["place"].to_numpy() % 5 == 0
        weights = fit_ftrl([v for v, h in zip(vectors, held) if not h], labels[~held], len(kinds), l1, l2)
        scores = np.array([vectors[i][1] @ weights[vectors[i][0]] for i in np.flatnonzero(held)]).reshape(-1, len(kinds))
        table = weights * inverse[:, None] * 10 / fit_temperature(scores, labels[held])
    table = table.astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, best = [], []
        for _, some in slices(pa.array(texts, pa.large_string())):
            words = Words(some)
            total = np.zeros((len(some), table.shape[1]))
            filled = np.flatnonzero(np.diff(words.offsets))
            if len(filled):
                for gram in _buckets(words):
                    for k in range(table.shape[1]):
                        total[filled, k] += np.add.reduceat(table[:, k][gram], words.offsets[filled], dtype=np.float64)
            total /= np.maximum(3 * np.diff(words.offsets), 1)[:, None]
            p = np.exp(total - total.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            for text, row in zip(some.to_pylist(), p):
                known = bool(kinds) and text is not None and any(map(str.isalpha, text))
                names.append(kinds[int(row.argmax())] if known else "und")
                best.append(float(row.max()) if known else 0.0)
        return pd.DataFrame({"lang_pred": names, "score": best})

    return rows.withColumn("found", predict("text")).select("doc_id", "learnt", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learnt from four fifths of them."""
    held_out = id_remainder("doc_id", 5) == 0
    found = identify_languages(documents(spark, data_dir), ~held_out)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "lang_pred", "score")
