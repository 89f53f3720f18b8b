"""Rates document quality by combining a classifier with what its site is like.

A logistic classifier on the shape of the text gives each document's evidence.
Documents are grouped by host and by path within the host, and each group's
share of good documents is a Beta posterior: a host's prior is the share of all
documents, a path's prior is its host. Sparse sites thus stay near the prior and
large ones speak for themselves. The posterior shifts the classifier's log odds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.common import documents, stored
from loanscope.llm.words import Words, per_text_sum, slices
from loanscope.sources.tables import read_table

_KINDS = [list(b"#*$%&|<>"), list(b"!?"), list(b".,;:"), list(range(48, 58)), list(range(65, 91)), list(b"(){}[]=/\\_~^@+"), list(b"\n")]
_TABLES = [np.isin(np.arange(256), kind) for kind in _KINDS]


def text_shape(texts: pa.Array) -> np.ndarray:
    """Features of each text: shares of character kinds, word lengths, variety of words, length."""
    words = Words(texts)
    raw = np.frombuffer(b"".join((t or "").encode() for t in texts.to_pylist()), np.uint8)
    size = np.maximum(np.diff(words.offsets), 1)
    order = np.lexsort((words.hashes, words.owner))
    owner, hashes = words.owner[order], words.hashes[order]
    fresh = np.ones(len(order), np.int64)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    count = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            *(np.sqrt(per_text_sum(table[raw].astype(np.int64), words.offsets) / size) for table in _TABLES),
            per_text_sum(words.ends - words.starts, words.first) / count / 10,
            np.bincount(owner, weights=fresh, minlength=len(texts)) / count,
            np.log1p(words.counts) / 10,
        ]
    )


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack((features, np.ones(len(features))))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) / len(x) + ridge * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, gradient)
    return weights


def _rated(docs: DataFrame, labels: DataFrame, host: Column, path: Column, train_rows: int = 20_000, weight: float = 20.0) -> DataFrame:
    """``docs`` with their quality (0 to 1) as ``_quality``.

    ``labels`` has doc_id and quality (1 good, 0 bad); the classifier learns from at
    most ``train_rows`` labelled texts. ``host`` and ``path`` are columns of ``docs``;
    null ones form groups of their own. ``weight`` is how many documents a prior
    counts for. Every row stays with all its columns. A null or empty text is rated
    by its shape like any other. Without labels of both kinds every document is
    rated by the share of good labels, or 1 without any.
    """

    @F.arrow_udf("array<double>")
    def shape(texts: pa.Array) -> pa.Array:
        return pa.array([row for _, some in slices(texts) for row in text_shape(some)], pa.list_(pa.float64()))

    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id")).limit(train_rows)
    train = docs.select("doc_id", "text").join(known, "doc_id").select(shape("text").alias("shape"), "quality").limit(train_rows).toPandas()
    good = float(train["quality"].mean()) if len(train) else 1.0
    if 0 < good < 1:
        weights = fit_logistic(np.stack(train["shape"].to_numpy()), train["quality"].to_numpy(float))
    else:
        weights = np.append(np.zeros(len(_TABLES) + 3), np.log((good + 1e-3) / (1 - good + 1e-3)))

    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        parts = [text_shape(some) @ weights[:-1] + weights[-1] for _, some in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    log_odds = log_odds.asNondeterministic()  # else a filter on the quality reads every text a second time
    logit = lambda p: F.log(p / (1 - p))
    evidence = docs.select(host.alias("host"), path.alias("path"), (1 / (1 + F.exp(-log_odds("text")))).alias("p"))
    paths = stored(evidence.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count(F.lit(1)).alias("n")), "quality-sites")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    prior = min(max((total["good"] or 0.0) / (total["n"] or 1), 1e-3), 1 - 1e-3)
    hosts = paths.groupBy(F.col("host").alias("site")).agg(((F.sum("good") + weight * prior) / (F.sum("n") + weight)).alias("host_share"))
    share = (F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).select(F.col("host").alias("_host"), F.col("path").alias("_path"), share.alias("_share"))
    rated = docs.withColumn("_odds", log_odds("text"))
    rated = rated.join(sites, host.eqNullSafe(F.col("_host")) & path.eqNullSafe(F.col("_path")), "left")
    shift = logit(F.greatest(F.least(F.col("_share"), F.lit(1 - 1e-3)), F.lit(1e-3))) - float(np.log(prior / (1 - prior)))
    quality = 1 / (1 + F.exp(-(F.col("_odds") + shift)))
    return rated.select(*docs.columns, quality.alias("_quality"))


def rate_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5, **settings) -> DataFrame:
    """doc_id, quality (0 to 1) and kept (quality is ``least`` or more) of every row; settings as in ``good_documents``."""
    return _rated(docs, labels, host, path, **settings).select("doc_id", F.col("_quality").alias("quality"), (F.col("_quality") >= least).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5, **settings) -> DataFrame:
    """The documents whose quality is ``least`` or more, with their own columns.

    ``labels`` has doc_id and quality (1 good, 0 bad), from which at most
    ``train_rows`` texts are learnt. ``weight`` is how many documents a prior counts for.
    """
    return _rated(docs, labels, host, path, **settings).filter(F.col("_quality") >= least).select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, with sources as hosts and languages as their paths."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source", "lang")
    return rate_quality(docs, read_table(spark, data_dir, "labels"), F.col("source"), F.col("lang"))
